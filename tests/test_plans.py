"""Physical plans: filters and column pruning reach the scans, and jobs stay in the JVM."""

import pytest

from bedside.plans import cohort, evaluation, notes, tabular, vitals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(cohort.heart_rate_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(itemid), EqualTo(itemid,220045)]" in plan
    assert "ReadSchema: struct<subject_id:bigint,itemid:int,valuenum:double>" in plan


def test_patient_filter_reaches_both_join_sides(spark, sf001):
    plan = _plan(cohort.patient_demographics(spark, sf001, subject_id=99999001))
    assert plan.count("EqualTo(subject_id,99999001)") == 2


def test_wide_features_push_the_item_list(spark, sf001):
    plan = _plan(vitals.hypertension_vital_sequences(spark, sf001))
    assert "In(itemid, [220045,220181,220210,220277])" in plan


@pytest.mark.parametrize("job", [cohort.vital_range_by_patient_item, vitals.hypertension_vital_sequences,
                                 tabular.scaled_tabular_features, evaluation.univariate_mortality_auc,
                                 notes.tfidf_vectors, notes.note_vocabulary])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
