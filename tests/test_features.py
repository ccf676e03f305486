"""Feature tables, sequences and scaling statistics agree with reference SQL and small exact cases."""

import datetime as dt

import pytest

from bedside.operators.features import apply_scaler, build_sequences, fit_mean_std, fit_min_max, wide_item_stats
from bedside.plans import tabular, vitals
from bedside.plans.vitals import standardised_sequences, train_item_stats, vitals_features
from bedside.plans.training_sets import training_set_shapes
from bedside.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_query, spark_rows

CASES = [
    (vitals.icu_vital_hours, vitals.ICU_VITAL_HOURS_SQL),
    (vitals.vitals_group_stats, vitals.VITALS_GROUP_STATS_SQL),
    (vitals.hypertension_vitals_features, vitals.HYPERTENSION_VITALS_FEATURES_SQL),
    (vitals.stay_vital_features, vitals.STAY_VITAL_FEATURES_SQL),
    (vitals.item_zscore_stats, vitals.ITEM_ZSCORE_STATS_SQL),
    (vitals.hypertension_vital_sequences, vitals.HYPERTENSION_VITAL_SEQUENCES_SQL),
    (vitals.stay_vital_sequences, vitals.STAY_VITAL_SEQUENCES_SQL),
    (vitals.feature_set_complete_cases, vitals.FEATURE_SET_COMPLETE_CASES_SQL),
    (tabular.tabular_minmax_stats, tabular.TABULAR_MINMAX_STATS_SQL),
    (tabular.tabular_zscore_stats, tabular.TABULAR_ZSCORE_STATS_SQL),
    (tabular.scaled_tabular_features, tabular.SCALED_TABULAR_FEATURES_SQL),
    (tabular.split_sizes, tabular.SPLIT_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_query(sf001, sql), rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(spark_rows(job(spark, odd)), duck_query(odd, sql), rel=1e-9, abs_tol=1e-9)


def _fixture(spark):
    # Heart rate and respiratory rate rows for four admissions; admission 4 has no cohort row.
    t = lambda h: dt.datetime(2100, 1, 1, h)
    charts = spark.createDataFrame(
        [(1, 220045, t(2), 90.0), (1, 220045, t(0), 70.0), (1, 220045, t(1), 80.0), (1, 220210, t(0), 18.0),
         (2, 220045, t(0), 60.0), (2, 220045, t(1), None), (3, 220045, t(0), 100.0), (3, 220045, t(1), 120.0),
         (4, 220045, t(0), 50.0), (4, 220045, t(1), 52.0)],
        "hadm_id bigint, itemid int, charttime timestamp_ntz, valuenum double")
    cohort = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 1, 0)], "hadm_id bigint, hypertension int, train int")
    return charts, cohort


def test_small_feature_table(spark):
    charts, cohort = _fixture(spark)
    rows = {r.hadm_id: r for r in vitals_features(charts, cohort).collect()}
    assert (rows[1].heartrate_min, rows[1].heartrate_max, rows[1].heartrate_mean) == (70.0, 90.0, 80.0)
    assert rows[1].rbpm_min is None
    assert (rows[2].heartrate_min, rows[2].heartrate_mean) == (60.0, 60.0)
    assert rows[4].train is None and rows[4].hypertension is None
    train = vitals_features(charts, cohort).where("train = 1")
    stats = fit_min_max(train, ["heartrate_mean"])
    scaled = {r.hadm_id: r.heartrate_mean for r in apply_scaler(vitals_features(charts, cohort), stats).collect()}
    assert scaled[1] == 1.0 and scaled[2] == 0.0 and scaled[3] == 2.5


def test_small_sequences(spark):
    charts, cohort = _fixture(spark)
    stats = {r.itemid: r for r in train_item_stats(charts, cohort).collect()}
    assert stats[220045].mean_value == pytest.approx(75.0)
    assert stats[220045].std_value == pytest.approx(12.909944, abs=1e-6)
    seqs = {(r.hadm_id, r.itemid): r for r in standardised_sequences(charts, cohort,
                                                                     train_item_stats(charts, cohort)).collect()}
    assert seqs[(1, 220045)].seq == pytest.approx([-0.387298, 0.387298, 1.161895], abs=1e-6)
    assert (1, 220210) not in seqs and (4, 220045) not in seqs
    assert seqs[(2, 220045)].n_values == 1


def test_constant_column_scales_to_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    for fit in (fit_min_max, fit_mean_std):
        out = apply_scaler(df, fit(df, ["a", "b"])).collect()
        assert all(r.a is None for r in out)
    filled = apply_scaler(df, fit_min_max(df, ["a"]), fill_undefined=0.0).collect()
    assert all(r.a == 0.0 for r in filled)


def test_sequence_ties_and_missing(spark):
    df = spark.createDataFrame([(1, 2, 5.0), (1, 1, None), (1, 2, 3.0), (1, 0, 9.0)], "k int, t int, v double")
    row = build_sequences(df, ["k"], ["t", "v"], "v", min_rows=2).first()
    assert row.seq == [9.0, 3.0, 5.0] and row.n_rows == 4 and row.n_values == 3


def test_wide_stats_drop_small_groups(spark):
    df = spark.createDataFrame([(1, 220045, 1.0), (2, 220045, 1.0), (2, 220045, None)], "k int, itemid int, v double")
    rows = wide_item_stats(df, "k", "itemid", "v", {220045: "heartrate"}).collect()
    assert [(r.k, r.heartrate_mean) for r in rows] == [(2, 1.0)]


def test_sequence_chunks_rebuild_full_sequences(spark, sf001):
    full = {(r.icustay_id, r.itemid): r.seq for r in vitals.stay_vital_sequences(spark, sf001).collect()}
    chunks = vitals.stay_vital_sequence_chunks(spark, sf001, chunk_size=7).collect()
    rebuilt = {}
    for r in sorted(chunks, key=lambda r: (r.icustay_id, r.itemid, r.chunk)):
        assert 0 < r.n_values <= 7
        rebuilt.setdefault((r.icustay_id, r.itemid), []).extend(r.seq)
    assert rebuilt == full


def test_training_set_shapes(spark, sf001):
    got = {r.training_set: (r.n_rows, r.n_columns) for r in training_set_shapes(spark, sf001).collect()}
    tables = {name: read_table(spark, sf001, name).where("train = 1").count() for name in ("adult_icu", "adult_notes")}
    assert got.pop("tabular") == (tables["adult_icu"], 57) and got.pop("text") == (tables["adult_notes"], 4)
    assert {name: columns for name, (_, columns) in got.items()} == {
        "heartrate": 3, "rbpm": 3, "spo2": 3, "bpmm": 3, "all": 12}
    assert 0 < got["all"][0] <= min(rows for rows, _ in got.values())


def test_hours_fill_gaps_and_end_with_the_stay(spark, tmp_path):
    t = lambda h, m=0: dt.datetime(2100, 1, 1, h, m)
    stays = [(1, t(0, 30), t(3, 30)), (2, t(0), None), (3, t(5), t(5)), (4, t(5), None), (5, t(0), t(0, 1))]
    events = [(1, 220045, t(0, 29), 1.0), (1, 220045, t(0, 30), 80.0), (1, 220045, t(1, 29), 90.0), (1, 220210, t(2, 30), 20.0),
              (1, 220045, t(3, 30), 5.0), (2, 220277, t(1), 97.0), (2, 220045, t(1), None), (2, 1, t(4), 7.0)]
    spark.createDataFrame(stays, "icustay_id long, intime timestamp_ntz, outtime timestamp_ntz").write.parquet(
        str(tmp_path / "icustays.parquet"))
    spark.createDataFrame(events, "icustay_id long, itemid int, charttime timestamp_ntz, valuenum double").write.parquet(
        str(tmp_path / "chartevents.parquet"))
    got = sorted(tuple(r) for r in vitals.icu_vital_hours(spark, str(tmp_path)).collect())
    assert got == [(1, 0, 85.0, None, None, None, 2), (1, 1, 85.0, None, None, None, 0), (1, 2, 85.0, 20.0, None, None, 1),
                   (2, 0, None, None, None, None, 0), (2, 1, None, None, 97.0, None, 1), (5, 0, None, None, None, None, 0)]
