"""Single-feature discrimination jobs: per-feature AUC and the ROC curve of one lab value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.metrics import roc_auc, roc_curve
from bedside.plans.vitals import HYPERTENSION_VITALS_FEATURES_SQL, vitals_features
from bedside.presets import HYPERTENSION_FEATURE_SETS, MORTALITY_FEATURES
from bedside.sources.tables import read_table


def feature_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """AUC of each feature used as a score for ``label``, over rows with the feature present.

    The features are stacked into one long (feature, value, label) table so a
    single grouped computation scores all of them. A feature without any value
    keeps its row, with counts of 0 and no AUC.
    """
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    long = df.where(F.col(label).isin(0, 1)).select(F.col(label).alias("_label"),
                                                    F.explode(F.array(*entries)).alias("_e"))
    long = long.select("_label", "_e.feature", "_e.value")
    scored = roc_auc(long, "_label", "value", ["feature"])
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(scored, on="feature", how="left").fillna(0, ["n_pos", "n_neg"])


def univariate_mortality_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each of the 57 mortality features alone ranks deaths above survivors."""
    return feature_auc(read_table(spark, base_dir, "adult_icu"), MORTALITY_FEATURES, "mort_icu")


def vital_hypertension_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each aggregated vital feature alone ranks hypertensive admissions."""
    features = vitals_features(read_table(spark, base_dir, "hypertension_charts"),
                               read_table(spark, base_dir, "hypertension_patients"))
    return feature_auc(features, HYPERTENSION_FEATURE_SETS["all"], "hypertension")


def lactate_mortality_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of lactate used directly as a mortality score."""
    icu = read_table(spark, base_dir, "adult_icu")
    return roc_curve(icu, "mort_icu", "lactate")


def auc_sql(source: str, features: Sequence[str], label: str) -> str:
    """Reference SQL for per-feature AUC over ``source`` (a table name or a parenthesised query)."""
    stacked = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, {label} AS label FROM {source} src"
        f" WHERE {label} IN (0, 1) AND {f} IS NOT NULL" for f in features)
    return f"""
WITH s AS ({stacked}),
d AS (SELECT feature, value, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY feature, value),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM d),
f AS (SELECT unnest([{', '.join(f"'{f}'" for f in features)}]) AS feature)
SELECT feature, CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM f LEFT JOIN c USING (feature) GROUP BY feature
"""


def roc_sql(scores: str, group_cols: Sequence[str] = ()) -> str:
    """Reference SQL for ROC points over a query with columns ``score`` and ``label`` (and groups)."""
    g = list(group_cols)
    gsel = "".join(f"{c}, " for c in g)
    part = f"PARTITION BY {', '.join(g)} " if g else ""
    on = " AND ".join(f"k.{c} = t.{c}" for c in g) or "TRUE"
    return f"""
WITH s AS ({scores}),
v AS (SELECT * FROM s WHERE label IN (0, 1) AND score IS NOT NULL),
t AS (SELECT {gsel}count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
      FROM v {'GROUP BY ' + ', '.join(g) if g else ''}),
d AS (SELECT {gsel}score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM v GROUP BY {gsel}score),
c AS (SELECT {gsel}score,
             sum(pos) OVER ({part}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER ({part}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
      FROM d),
k AS (SELECT *, lag(tp) OVER ({part}ORDER BY score DESC) AS tp_prev, lag(fp) OVER ({part}ORDER BY score DESC) AS fp_prev,
             lead(tp) OVER ({part}ORDER BY score DESC) AS tp_next, lead(fp) OVER ({part}ORDER BY score DESC) AS fp_next
      FROM c)
SELECT {''.join(f'k.{c}, ' for c in g)}CAST(k.score AS DOUBLE) AS threshold, k.fp / t.N AS fpr, k.tp / t.P AS tpr
FROM k JOIN t ON {on}
WHERE t.P > 0 AND t.N > 0 AND (k.tp_prev IS NULL OR k.tp_next IS NULL
      OR k.tp - k.tp_prev <> k.tp_next - k.tp OR k.fp - k.fp_prev <> k.fp_next - k.fp)
UNION ALL
SELECT {''.join(f't.{c}, ' for c in g)}CAST(NULL AS DOUBLE), 0.0, 0.0 FROM t WHERE t.P > 0 AND t.N > 0
"""


UNIVARIATE_MORTALITY_AUC_SQL = auc_sql("adult_icu", MORTALITY_FEATURES, "mort_icu")
VITAL_HYPERTENSION_AUC_SQL = auc_sql(f"({HYPERTENSION_VITALS_FEATURES_SQL})", HYPERTENSION_FEATURE_SETS["all"],
                                     "hypertension")
LACTATE_MORTALITY_ROC_SQL = roc_sql("SELECT lactate AS score, mort_icu AS label FROM adult_icu")
