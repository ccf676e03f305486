"""Extracts built from hospital tables match SQL and hand-written cases; CSV extracts come back unchanged."""

import datetime as dt

import pytest

from bedside.plans import extracts
from bedside.sources.schemas import SCHEMAS
from bedside.sources.sinks import write_extract, write_table
from bedside.sources.tables import read_extract
from tests.conftest import assert_same_rows, duck_query, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (extracts.adult_icu_extract_build, extracts.ADULT_ICU_EXTRACT_BUILD_SQL),
    (extracts.adult_notes_extract_build, extracts.ADULT_NOTES_EXTRACT_BUILD_SQL),
    (extracts.hypertension_extract_build, extracts.HYPERTENSION_EXTRACT_BUILD_SQL)])
def test_builds_match_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, base)), duck_query(base, sql))


def test_first_day_ends_after_24_hours(spark):
    start = dt.datetime(2150, 1, 1, 18, 30)
    stays = spark.createDataFrame([(1, start)], "icustay_id long, intime timestamp_ntz")
    hours = [(-0.1, 1.0), (0, 70.0), (23.9, 90.0), (24, 500.0), (40, 600.0)]
    events = spark.createDataFrame([(1, 220045, start + dt.timedelta(hours=h), v) for h, v in hours]
                                   + [(1, 223761, start, 98.6), (1, 220277, start, None)],
                                   "icustay_id long, itemid int, charttime timestamp_ntz, valuenum double")
    row = extracts.first_day_vitals(stays, events).first()
    assert (row.heartrate_min, row.heartrate_max, row.heartrate_mean) == (70.0, 90.0, 80.0)
    assert row.tempc_mean == pytest.approx(37.0) and row.spo2_mean is None


def test_csv_extracts_come_back_unchanged(spark, tmp_path):
    # Made-up texts for the test: quotes, backslashes, line breaks of each kind, and spaces only.
    texts = ['a "quoted" word', "back\\slash\\", '\\"', '"', "one\ntwo", "one\r\ntwo", "\r", "\n", "  ", " pad ", "a,b",
             "#x", "é µ °", "NULL", None, "a", "a"]
    notes = spark.createDataFrame([(i, 1, None, t) for i, t in enumerate(texts)], SCHEMAS["adult_notes"])
    write_extract(notes, str(tmp_path / "n.csv.gz"))
    back = read_extract(spark, str(tmp_path / "n.csv.gz"), SCHEMAS["adult_notes"], multiline=True)
    assert [r.chartext for r in back.orderBy("icustay_id").collect()] == texts
    charts = [(1, 220045, dt.datetime(2150, 1, 1, 1, 2, 3, 456789), 0.1 + 0.2), (1, None, None, -1e-300)]
    frame = spark.createDataFrame(charts, SCHEMAS["hypertension_charts"])
    write_extract(frame, str(tmp_path / "c.csv.gz"))
    back = read_extract(spark, str(tmp_path / "c.csv.gz"), SCHEMAS["hypertension_charts"], multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(charts, key=str)


def test_import_profiles_columns_of_empty_tables_too(spark, tmp_path):
    for name in extracts.EXTRACTS:
        write_extract(spark.createDataFrame([], SCHEMAS[name]), str(tmp_path / "in" / f"{name}.csv.gz"))
    notes = [(1, 1, 0, "x"), (1, 1, 0, "x"), (2, None, 0, ""), (3, 0, 1, None)]
    write_extract(spark.createDataFrame(notes, SCHEMAS["adult_notes"]), str(tmp_path / "in" / "adult_notes.csv.gz"))
    rows = extracts.import_extracts(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    got = {(r.dataset, r.column_name): (r.n_rows, r.n_values, r.n_distinct) for r in rows}
    assert len(got) == sum(len(SCHEMAS[n]) for n in extracts.EXTRACTS)
    assert got["adult_notes", "chartext"] == (4, 2, 1) and got["adult_notes", "icustay_id"] == (4, 4, 3)
    assert got["hypertension_charts", "valuenum"] == (0, 0, 0)
    assert spark.read.parquet(str(tmp_path / "out" / "adult_notes.parquet")).count() == 4


def test_zero_and_minus_zero_are_one_value(spark, tmp_path):
    table = write_table(spark.createDataFrame([(0.0,), (-0.0,), (1.5,)], "v double"), str(tmp_path / "t"))
    assert extracts.column_profile(table, "t").first().n_distinct == 2
