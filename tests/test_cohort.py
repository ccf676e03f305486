"""Cohort lookups agree with reference SQL over the same tables, and handle one-patient filters."""

import datetime as dt

import pytest

from bedside.plans import cohort
from bedside.functions.columns import seconds_between, year_diff
from tests.conftest import assert_same_rows, duck_query, spark_rows

CASES = [
    (cohort.patient_demographics, cohort.PATIENT_DEMOGRAPHICS_SQL),
    (cohort.admission_overview, cohort.ADMISSION_OVERVIEW_SQL),
    (cohort.patient_age_at_death, cohort.PATIENT_AGE_AT_DEATH_SQL),
    (cohort.diagnosis_decoding, cohort.DIAGNOSIS_DECODING_SQL),
    (cohort.primary_diagnosis, cohort.PRIMARY_DIAGNOSIS_SQL),
    (cohort.icu_stay_lengths, cohort.ICU_STAY_LENGTHS_SQL),
    (cohort.icu_stay_discharge_summaries, cohort.ICU_STAY_DISCHARGE_SUMMARIES_SQL),
    (cohort.icu_stay_admission_summaries, cohort.ICU_STAY_ADMISSION_SUMMARIES_SQL),
    (cohort.heart_rate_range, cohort.HEART_RATE_RANGE_SQL),
    (cohort.vital_range_by_patient_item, cohort.VITAL_RANGE_BY_PATIENT_ITEM_SQL),
    (cohort.patient_timeline, cohort.PATIENT_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_query(sf001, sql))


def test_single_patient_filters(spark, sf001):
    demo = spark_rows(cohort.patient_demographics(spark, sf001))
    sid = int(demo["subject_id"].iloc[0])
    one = spark_rows(cohort.patient_demographics(spark, sf001, subject_id=sid))
    assert len(one) == (demo["subject_id"] == sid).sum()
    missing = spark_rows(cohort.heart_rate_range(spark, sf001, subject_id=-1))
    assert len(missing) == 1 and missing["min_hr"].isna().all() and missing["subject_id"].iloc[0] == -1


def test_year_diff_and_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2000, 12, 31), dt.datetime(2050, 1, 1)), (dt.datetime(2000, 1, 1), None)],
        "dob timestamp_ntz, dod timestamp_ntz")
    got = [r[0] for r in df.select(year_diff("dod", "dob")).collect()]
    assert got == [50, None]
    secs = [r[0] for r in df.select(seconds_between("dod", "dob")).collect()]
    assert secs[0] < 0 and secs[1] is None


def test_many_to_many_stay_note_pairs(spark, tmp_path):
    stays = spark.createDataFrame([(1, 10, 100, "MICU", dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 2)),
                                   (2, 10, 101, "SICU", dt.datetime(2100, 2, 1), None)],
                                  "icustay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string,"
                                  " intime timestamp_ntz, outtime timestamp_ntz")
    notes = spark.createDataFrame(
        [(7, 10, 100, dt.datetime(2100, 1, 2), None, "Discharge summary", "d", None, "a"),
         (8, 10, 101, dt.datetime(2100, 2, 2), None, "Discharge summary", "d", None, "b"),
         (9, 10, 101, dt.datetime(2100, 2, 2), None, "Discharge summary ", "d", None, "c")],
        "row_id bigint, subject_id bigint, hadm_id bigint, chartdate timestamp_ntz, charttime timestamp_ntz,"
        " category string, description string, iserror int, text string")
    stays.write.parquet(str(tmp_path / "icustays.parquet"))
    notes.write.parquet(str(tmp_path / "noteevents.parquet"))
    pairs = cohort.icu_stay_discharge_summaries(spark, str(tmp_path)).collect()
    assert len(pairs) == 4
    assert {r.stay_seconds for r in pairs} == {86400, None}
    same = cohort.icu_stay_admission_summaries(spark, str(tmp_path)).collect()
    assert sorted((r.icustay_id, r.note_row_id) for r in same) == [(1, 7), (2, 8)]
