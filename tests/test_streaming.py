"""Streaming jobs end equal to their batch counterparts, across batch splits and a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bedside.plans import cohort, vitals
from bedside.sources.tables import read_table
from bedside.streaming import jobs
from bedside.streaming.jobs import StreamPaths
from bedside.streaming.upsert import UpsertLog
from tests.conftest import assert_same_rows, spark_rows


def _split_into_files(spark, base, name, folder, parts, order="row_id"):
    """Write a table as ``parts`` files in arrival order, to be streamed file by file."""
    df = read_table(spark, base, name)
    bucket = F.ntile(parts).over(Window.orderBy(order))
    tagged = df.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, parts + 1)]


def _arrive(spark, parts, inbox, upto):
    for i, src in enumerate(parts[:upto]):
        target = f"{inbox}/f{i:03d}.parquet"
        if not os.path.exists(target):
            f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
            os.link(f"{src}/{f}", target)


@pytest.mark.parametrize("job,batch_job,key", [
    (jobs.streaming_heart_rate_range, cohort.heart_rate_range, "subject_id"),
    (jobs.streaming_stay_vital_features, vitals.stay_vital_features, "icustay_id"),
])
def test_chart_streams_match_batch_after_restart(spark, sf001, tmp_path, job, batch_job, key):
    parts = _split_into_files(spark, sf001, "chartevents", str(tmp_path / "parts"), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    paths = StreamPaths.under(str(tmp_path / "stream"))
    _arrive(spark, parts, inbox, 2)
    job(spark, sf001, paths=paths, source_dir=str(inbox), max_files=1)
    _arrive(spark, parts, inbox, 4)
    got = job(spark, sf001, paths=paths, source_dir=str(inbox), max_files=1)
    expected = batch_job(spark, sf001) if batch_job is cohort.heart_rate_range else batch_job(
        spark, sf001, str(tmp_path / "batch"))
    cols = expected.columns
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(expected), rel=1e-9, abs_tol=1e-9)


def test_vitals_upsert_matches_batch(spark, sf001, tmp_path):
    parts = _split_into_files(spark, sf001, "hypertension_charts", str(tmp_path / "parts"), 3, order="charttime")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _arrive(spark, parts, inbox, 3)
    got = jobs.vitals_features_streaming_upsert(spark, sf001, paths=StreamPaths.under(str(tmp_path / "s")),
                                                source_dir=str(inbox), max_files=1)
    expected = vitals.hypertension_vitals_features(spark, sf001, str(tmp_path / "batch"))
    assert_same_rows(spark_rows(got), spark_rows(expected), rel=1e-9, abs_tol=1e-9)


def test_streams_read_table_folders_and_restart(spark, sf0001, tmp_path):
    base = str(tmp_path / "tables")
    for name in ("chartevents", "noteevents", "adult_notes", "hypertension_charts", "hypertension_patients"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    for job in (jobs.streaming_heart_rate_range, jobs.streaming_stay_vital_features,
                jobs.vitals_features_streaming_upsert, jobs.streaming_note_cleaning):
        paths = StreamPaths.under(str(tmp_path / job.__name__))
        assert_same_rows(spark_rows(job(spark, base, paths=paths)), spark_rows(job(spark, sf0001)))
        assert job(spark, base, paths=paths).count() == job(spark, sf0001).count()


def test_restarted_scores_keep_the_saved_model(spark, sf0001, tmp_path):
    paths = StreamPaths.under(str(tmp_path / "scores"))
    jobs.streaming_note_mortality_scores(spark, sf0001, paths=paths)
    before = sorted(os.listdir(f"{paths.table}_model/meta"))
    again = jobs.streaming_note_mortality_scores(spark, sf0001, paths=paths)
    assert sorted(os.listdir(f"{paths.table}_model/meta")) == before
    assert again.count() == read_table(spark, sf0001, "noteevents").count()


def test_compacted_log_keeps_the_latest_rows(spark, tmp_path):
    log = UpsertLog(str(tmp_path / "log"), ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c")], [(3, "d")]]):
        log.write_batch(spark.createDataFrame(rows, "k int, v string"), batch)
    small = log.compact(spark, str(tmp_path / "small"))
    assert sorted(small.current(spark).collect()) == sorted(log.current(spark).collect())
    small.write_batch(spark.createDataFrame([(3, "e")], "k int, v string"), 2)
    assert sorted(map(tuple, small.current(spark).collect())) == [(1, "a"), (2, "c"), (3, "e")]
