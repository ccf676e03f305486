"""Tabular mortality extract jobs: training-split statistics, scaled features and split sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.features import ColumnStats, apply_scaler, fit_min_max, long_stats
from bedside.presets import BINARY_FEATURES, SCALED_FEATURES
from bedside.sources.tables import read_table


def tabular_minmax_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-split minimum and maximum of each of the 45 scaled features."""
    train = read_table(spark, base_dir, "adult_icu").where(F.col("train") == 1)
    return long_stats(train, SCALED_FEATURES, {"min_value": F.min, "max_value": F.max})


def _per_feature_sql(select: str) -> str:
    return "\nUNION ALL\n".join(
        select.format(f=f) + " FROM adult_icu WHERE train = 1" for f in SCALED_FEATURES)


TABULAR_MINMAX_STATS_SQL = _per_feature_sql("SELECT '{f}' AS feature, min({f}) AS min_value, max({f}) AS max_value")


def tabular_zscore_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-split count, mean and sample deviation of each scaled feature."""
    train = read_table(spark, base_dir, "adult_icu").where(F.col("train") == 1)
    return long_stats(train, SCALED_FEATURES, {"n_values": F.count, "mean_value": F.avg,
                                              "std_value": F.stddev_samp})


TABULAR_ZSCORE_STATS_SQL = _per_feature_sql(
    "SELECT '{f}' AS feature, count({f}) AS n_values, avg({f}) AS mean_value, "
    "CASE WHEN count({f}) >= 2 THEN stddev_samp({f}) END AS std_value")


def fit_tabular_scaler(adult_icu: DataFrame) -> ColumnStats:
    """Min-max statistics of the scaled features over training rows."""
    return fit_min_max(adult_icu.where(F.col("train") == 1), SCALED_FEATURES)


def scaled_tabular_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mortality feature table with continuous features min-max scaled by training statistics."""
    icu = read_table(spark, base_dir, "adult_icu")
    stats = fit_tabular_scaler(icu)
    kept = icu.where(F.col("train").isin(0, 1))
    return apply_scaler(kept, stats).select("icustay_id", "train", "mort_icu", *BINARY_FEATURES, *SCALED_FEATURES)


def _scaled_sql() -> str:
    cols = ", ".join(
        f"CASE WHEN s.max_{i} > s.min_{i} THEN (a.{f} - s.min_{i}) / (s.max_{i} - s.min_{i}) END AS {f}"
        for i, f in enumerate(SCALED_FEATURES))
    stats = ", ".join(f"min({f}) AS min_{i}, max({f}) AS max_{i}" for i, f in enumerate(SCALED_FEATURES))
    flags = ", ".join(f"a.{f}" for f in BINARY_FEATURES)
    return (f"WITH s AS (SELECT {stats} FROM adult_icu WHERE train = 1)\n"
            f"SELECT a.icustay_id, a.train, a.mort_icu, {flags}, {cols}\n"
            "FROM adult_icu a, s WHERE a.train IN (0, 1)")


SCALED_TABULAR_FEATURES_SQL = _scaled_sql()

_SPLIT_SOURCES = {"adult_icu": "mort_icu", "adult_notes": "mort_icu", "hypertension_patients": "hypertension"}


def split_counts(df: DataFrame, dataset: str, label: str, flag: str = "train") -> DataFrame:
    """Rows and positive rows per split ('train', 'test', 'neither') of one dataset, all three always present."""
    conds = {"train": F.col(flag) == 1, "test": F.col(flag) == 0}
    conds["neither"] = ~F.coalesce(F.col(flag).isin(0, 1), F.lit(False))
    aggs, entries = [], []
    for split, cond in conds.items():
        aggs += [F.count_if(cond).alias(f"{split}_n"), F.count_if(cond & (F.col(label) == 1)).alias(f"{split}_p")]
        entries.append(F.struct(F.lit(dataset).alias("dataset"), F.lit(split).alias("split"),
                                F.col(f"{split}_n").alias("n_rows"), F.col(f"{split}_p").alias("n_positive")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and positives in the train split, the test split and neither, for each extract."""
    parts = [split_counts(read_table(spark, base_dir, name), name, label) for name, label in _SPLIT_SOURCES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _split_sql() -> str:
    parts = []
    for name, label in _SPLIT_SOURCES.items():
        for split, cond in (("train", "train = 1"), ("test", "train = 0"),
                            ("neither", "train IS NULL OR train NOT IN (0, 1)")):
            parts.append(f"SELECT '{name}' AS dataset, '{split}' AS split, count(*) FILTER (WHERE {cond}) AS n_rows,"
                         f" count(*) FILTER (WHERE ({cond}) AND {label} = 1) AS n_positive FROM {name}")
    return "\nUNION ALL\n".join(parts)


SPLIT_SIZES_SQL = _split_sql()
