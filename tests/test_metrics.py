"""ROC, AUC, accuracy and F-score: exact small cases, brute-force pairs and reference SQL."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from bedside.functions.columns import apply_threshold
from bedside.operators.metrics import accuracy, f_score, roc_auc, roc_curve
from bedside.operators.ordering import dense_positions, running_totals
from bedside.plans import evaluation
from tests.conftest import assert_same_rows, duck_query, spark_rows

SCORES = [(1, 0.9), (0, 0.6), (1, 0.6), (1, 0.4), (0, 0.4), (0, 0.1)]


def test_small_scores(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    pts = sorted((r.fpr, r.tpr) for r in roc_curve(df, "label", "score", drop_intermediate=False).collect())
    flat = [x for p in pts for x in p]
    assert flat == pytest.approx([0, 0, 0, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 1, 1, 1])
    assert roc_auc(df, "label", "score").first().auc == pytest.approx(7 / 9)
    pred = df.withColumn("p", apply_threshold("score", 0.5))
    assert accuracy(pred, "label", "p").first().accuracy == pytest.approx(2 / 3)
    strict = df.withColumn("p", apply_threshold("score", 0.4))
    assert f_score(strict, "label", "p").first().f1 == pytest.approx(2 / 3)


def test_one_class_gives_null_auc_and_no_points(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    assert roc_auc(df, "label", "score").first().auc is None
    assert roc_curve(df, "label", "score").count() == 0


def _brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_matches_all_pairs_with_many_buckets(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 300))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double")
    assert roc_auc(df, "label", "score").first().auc == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_running_totals_match_sorted_prefix(spark):
    rng = random.Random(3)
    vals = rng.sample(range(100000), 5000)
    df = spark.createDataFrame([(v, 1) for v in vals], "v long, w long")
    got = {r.v: (r.position, r.cum_w) for r in running_totals(df, [], [F.col("v")], ["w"]).collect()}
    for i, v in enumerate(sorted(vals), start=1):
        assert got[v] == (i, i)


def test_running_totals_over_a_million_values_lose_no_row(spark):
    df = spark.range(1_200_000).select((F.col("id") * 7919 % 1_200_007).alias("v"), F.lit(1).alias("w"))
    got = running_totals(df, [], [F.col("v")], ["w"])
    expected = df.groupBy().agg(F.count("*").alias("n"), F.sum("v").alias("s")).first()
    row = got.agg(F.count("*").alias("n"), F.sum("v").alias("s"), F.countDistinct("position").alias("d"),
                  F.max("position").alias("top"), F.count_if(F.col("position") != F.col("cum_w")).alias("bad")).first()
    assert (row.n, row.s, row.d, row.top, row.bad) == (expected.n, expected.s, expected.n, expected.n, 0)
    ordered = got.selectExpr("count_if(v - position > 7 or v + 1 < position) as off").first()
    assert ordered.off == 0


def test_hot_group_is_cut_into_ranges(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise("cold").alias("g"), "id")
    got = running_totals(df, ["g"], [F.col("id")], []).groupBy("g").agg(
        F.max("position").alias("top"), F.countDistinct("position").alias("d"))
    assert {r.g: (r.top, r.d) for r in got.collect()} == {"hot": (18000, 18000), "cold": (2000, 2000)}


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_neighbours_cross_range_borders(spark, ranges):
    rng = random.Random(ranges)
    rows = [(g, v, rng.randint(0, 9)) for g, size in (("hot", 500), ("one", 1), ("few", 3)) for v in range(size)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        df = spark.createDataFrame(rows, "g string, v int, w long")
        got = running_totals(df, ["g"], [F.col("v")], ["w"], with_neighbours=True).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    weights = {(g, v): w for g, v, w in rows}
    assert len(got) == len(rows)
    for r in got:
        own = [w for (g, _), w in weights.items() if g == r.g]
        assert (r.before_w, r.all_w, r.n_rows) == (weights.get((r.g, r.v - 1)), sum(own), len(own))


def test_roc_curve_joins_no_score_to_its_neighbour(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    plan = roc_curve(df, "label", "score")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # of scores with the offsets of their range


def test_dense_positions_follow_code_points(spark):
    words = ["b", "a", "ab", "é", "Z", "zz", "a", "abcdefghij", "abcdefghi", "µ", "_"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = {r.t: r.position0 for r in dense_positions(df, "t").collect()}
    assert got == {w: i for i, w in enumerate(sorted(set(words)))}


SQL_CASES = [
    (evaluation.univariate_mortality_auc, evaluation.UNIVARIATE_MORTALITY_AUC_SQL),
    (evaluation.vital_hypertension_auc, evaluation.VITAL_HYPERTENSION_AUC_SQL),
    (evaluation.lactate_mortality_roc, evaluation.LACTATE_MORTALITY_ROC_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_query(sf001, sql), rel=1e-9, abs_tol=1e-12)


def test_roc_drops_equal_step_points(spark, sf001):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = spark_rows(roc_curve(df, "label", "score"))
    expected = duck_query(sf001, evaluation.roc_sql(
        "SELECT * FROM (VALUES " + ", ".join(f"({s}, {l})" for l, s in rows) + ") v(score, label)"))
    assert_same_rows(got, expected)


def test_grouped_roc_and_auc_match_sql(spark):
    import duckdb
    rng = random.Random(21)
    rows = [(g, rng.randint(0, 1), float(rng.randint(0, 40))) for g in ("a", "b", "c") for _ in range(150)]
    rows += [("d", 1, 0.5), ("d", 1, 0.7)]  # a group with one class: no points, NULL AUC
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = spark_rows(roc_curve(df, "label", "score", ["g"]).select("g", "threshold", "fpr", "tpr"))
    con = duckdb.connect()
    con.register("scores", df.toPandas())
    expected = con.execute(evaluation.roc_sql("SELECT g, score, label FROM scores", ["g"])).df()
    assert_same_rows(got, expected)
    aucs = {r.g: r.auc for r in roc_auc(df, "label", "score", ["g"]).collect()}
    for g in ("a", "b", "c"):
        assert aucs[g] == pytest.approx(_brute_auc([(l, s) for gg, l, s in rows if gg == g]), abs=1e-12)
    assert aucs["d"] is None


def test_feature_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([(1, 0.9, None), (0, 0.1, None)], "label int, a double, b double")
    got = {r.feature: (r.n_pos, r.n_neg, r.auc) for r in evaluation.feature_auc(df, ["a", "b"], "label").collect()}
    assert got == {"a": (1, 1, 1.0), "b": (0, 0, None)}
