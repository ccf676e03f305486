"""Extract checks agree with reference SQL; sketches stay within their stated error."""

import math
import re

import numpy as np
import pytest

from bedside.plans import quality
from bedside.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_query, spark_rows

CASES = [
    (quality.adult_icu_extract_validation, quality.ADULT_ICU_EXTRACT_VALIDATION_SQL),
    (quality.adult_notes_extract_validation, quality.ADULT_NOTES_EXTRACT_VALIDATION_SQL),
    (quality.hypertension_extract_validation, quality.HYPERTENSION_EXTRACT_VALIDATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chartevents_quality_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(quality.chartevents_quality(spark, base)),
                     duck_query(base, quality.CHARTEVENTS_QUALITY_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checks_match_reference_sql(spark, data_root, job, sql, folder, tmp_path):
    base = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, base, str(tmp_path / "out"))), duck_query(base, sql))


def test_curated_and_quarantine_split(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    quality.adult_icu_extract_validation(spark, base, str(tmp_path / "v"))
    curated = spark.read.parquet(str(tmp_path / "v" / "curated")).count()
    quarantined = spark.read.parquet(str(tmp_path / "v" / "quarantine"))
    total = read_table(spark, base, "adult_icu").count()
    assert curated + quarantined.count() == total
    assert quarantined.where("size(failed_checks) = 0").count() == 0


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.itemid: r for r in quality.approx_vital_quantiles(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "chartevents").select("itemid", "valuenum").toPandas().dropna()
    for item, grp in pdf.groupby("itemid"):
        vals = np.sort(grp["valuenum"].to_numpy())
        n = len(vals)
        assert got[item].n_values == n
        for q, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert v in vals and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_distinct_admissions_within_five_percent(spark, sf001):
    got = {r.itemid: r for r in quality.approx_distinct_admissions_per_item(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "chartevents").select("itemid", "hadm_id").toPandas()
    for item, grp in pdf.groupby("itemid"):
        exact = grp["hadm_id"].dropna().nunique()
        assert got[item].n_rows == len(grp)
        assert abs(got[item].n_admissions_approx - exact) <= 0.05 * exact


def test_repeats_are_counted_from_two_numbers_a_row(spark):
    rows = [(1, None, "a", 0.0), (1, None, "a", -0.0), (None, 1, "a", 0.0), (1, None, None, 0.0), (1, None, None, 0.0),
            (1, None, None, 0.0), (None, None, "a", float("nan")), (None, None, "a", float("nan")), (2, 1, "", None), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "x int, y int, text string, value double")
    repeats = quality.repeat_rows(df, df.columns)
    assert repeats.first()["n"] == 4
    keys = re.findall(r"hashpartitioning\((.*?), \d+", repeats._jdf.queryExecution().executedPlan().toString())
    assert keys and all(re.fullmatch(r"_a#\d+L, _b#\d+L", k) for k in keys)
