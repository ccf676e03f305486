"""Vital-sign feature jobs: grouped statistics, wide feature tables and ordered sequences.

Two sources feed them: the hypertension chart extract (keyed by admission)
and the raw bedside chart events (keyed by ICU stay). The wide tables come
from one conditional aggregation per entity, so each is a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.operators.cohort import all_present
from bedside.operators.features import build_sequences, group_stats, wide_item_stats
from bedside.operators.ordering import running_totals
from bedside.presets import HYPERTENSION_FEATURE_SETS, VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.sinks import write_table
from bedside.sources.tables import read_table

_ITEM_LIST = ", ".join(str(i) for i in VITAL_ITEMS)
_WIDE_COLUMNS = [f"{n}_{s}" for n in VITAL_ITEMS.values() for s in ("min", "max", "mean")]


def vitals_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, min, max and mean per admission and item, for groups with at least two rows."""
    charts = read_table(spark, base_dir, "hypertension_charts")
    return group_stats(charts, ["hadm_id", "itemid"], "valuenum", min_rows=2)


VITALS_GROUP_STATS_SQL = """
SELECT hadm_id, itemid, count(*) AS n_rows, min(valuenum) AS min_value, max(valuenum) AS max_value,
       avg(valuenum) AS mean_value
FROM hypertension_charts GROUP BY hadm_id, itemid HAVING count(*) >= 2
"""


def vitals_features(charts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Wide per-admission vital features with the cohort's label and split attached.

    The aggregate is already hash-partitioned on ``hadm_id``, so the left join
    to the cohort shuffles only the cohort side (or broadcasts it when small).
    """
    wide = wide_item_stats(charts, "hadm_id", "itemid", "valuenum", VITAL_ITEMS, min_rows=2)
    labels = cohort.select("hadm_id", "hypertension", "train")
    return wide.join(labels, on="hadm_id", how="left").select("hadm_id", *_WIDE_COLUMNS, "hypertension", "train")


def hypertension_vitals_features(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Build and write the wide hypertension feature table; returns the written table."""
    charts = read_table(spark, base_dir, "hypertension_charts")
    cohort = read_table(spark, base_dir, "hypertension_patients")
    features = vitals_features(charts, cohort)
    return write_table(features, output_path or work_path(spark, "hypertension_vitals_features"))


def _wide_sql(source: str, key: str, extra_filter: str = "") -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN itemid = {code} THEN {stat}_value END) AS {name}_{stat}"
        for code, name in VITAL_ITEMS.items() for stat in ("min", "max", "mean"))
    return f"""
WITH g AS (
  SELECT {key}, itemid, min(valuenum) AS min_value, max(valuenum) AS max_value, avg(valuenum) AS mean_value
  FROM {source} WHERE itemid IN ({_ITEM_LIST}) {extra_filter}
  GROUP BY {key}, itemid HAVING count(*) >= 2)
SELECT {key},
       {cols}
FROM g GROUP BY {key}"""


HYPERTENSION_VITALS_FEATURES_SQL = f"""
WITH w AS ({_wide_sql('hypertension_charts', 'hadm_id')})
SELECT w.*, p.hypertension, p.train FROM w LEFT JOIN hypertension_patients p ON w.hadm_id = p.hadm_id
"""


def stay_vital_features(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Wide min, max and mean of the four vitals per ICU stay from raw chart events; written as a table."""
    events = read_table(spark, base_dir, "chartevents")
    wide = wide_item_stats(events, "icustay_id", "itemid", "valuenum", VITAL_ITEMS, min_rows=2)
    return write_table(wide, output_path or work_path(spark, "stay_vital_features"))


STAY_VITAL_FEATURES_SQL = _wide_sql("chartevents", "icustay_id", "AND icustay_id IS NOT NULL")


def train_item_stats(charts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per-item count, mean and sample deviation of training-split values of the four vitals.

    A semi-join keeps chart rows of training admissions without duplicating
    them. Grouping by item creates a few very large groups, which partial
    aggregation reduces to one row per item and task before the shuffle.
    """
    train_ids = cohort.where(F.col("train") == 1).select("hadm_id")
    rows = charts.where(F.col("itemid").isin(list(VITAL_ITEMS))).join(train_ids, on="hadm_id", how="left_semi")
    return rows.groupBy("itemid").agg(
        F.count("valuenum").alias("n_values"), F.avg("valuenum").alias("mean_value"),
        F.stddev_samp("valuenum").alias("std_value"))


def item_zscore_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-item mean and sample deviation of training-split chart values."""
    return train_item_stats(read_table(spark, base_dir, "hypertension_charts"),
                            read_table(spark, base_dir, "hypertension_patients"))


ITEM_ZSCORE_STATS_SQL = f"""
SELECT itemid, count(valuenum) AS n_values, avg(valuenum) AS mean_value,
       CASE WHEN count(valuenum) >= 2 THEN stddev_samp(valuenum) END AS std_value
FROM hypertension_charts
WHERE itemid IN ({_ITEM_LIST})
  AND hadm_id IN (SELECT hadm_id FROM hypertension_patients WHERE train = 1)
GROUP BY itemid
"""


def standardised_sequences(charts: DataFrame, cohort: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Time-ordered z-scored value lists per admission and item, labelled and split.

    ``item_stats`` holds one row per item (train-fitted mean and deviation)
    and is broadcast. Groups need two rows, missing values and repeats
    included; equal times are ordered by raw value.
    """
    labelled = (charts.where(F.col("itemid").isin(list(VITAL_ITEMS)))
                .join(cohort.where(F.col("train").isin(0, 1) & F.col("hypertension").isNotNull())
                      .select("hadm_id", "hypertension", "train"), on="hadm_id", how="inner"))
    stats = F.broadcast(item_stats.select("itemid", "mean_value", "std_value"))
    z = F.when(F.col("std_value") != 0, (F.col("valuenum") - F.col("mean_value")) / F.col("std_value"))
    scored = labelled.join(stats, on="itemid", how="left").withColumn("z", z)
    seqs = build_sequences(scored, ["hadm_id", "itemid", "hypertension", "train"], ["charttime", "valuenum"], "z",
                           min_rows=2)
    return seqs.select("hadm_id", "itemid", "hypertension", "train", "seq", "n_values")


def hypertension_vital_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised vital sequences per admission and item for the labelled cohort."""
    charts = read_table(spark, base_dir, "hypertension_charts")
    cohort = read_table(spark, base_dir, "hypertension_patients")
    return standardised_sequences(charts, cohort, train_item_stats(charts, cohort))


HYPERTENSION_VITAL_SEQUENCES_SQL = f"""
WITH s AS ({ITEM_ZSCORE_STATS_SQL}),
r AS (
  SELECT c.hadm_id, c.itemid, c.charttime, c.valuenum, p.hypertension, p.train,
         CASE WHEN s.std_value <> 0 THEN (c.valuenum - s.mean_value) / s.std_value END AS z
  FROM hypertension_charts c
  JOIN hypertension_patients p ON c.hadm_id = p.hadm_id
  LEFT JOIN s ON c.itemid = s.itemid
  WHERE c.itemid IN ({_ITEM_LIST}) AND p.train IN (0, 1) AND p.hypertension IS NOT NULL),
g AS (
  SELECT hadm_id, itemid, hypertension, train,
         coalesce(list(z ORDER BY charttime, valuenum) FILTER (WHERE z IS NOT NULL), []) AS seq
  FROM r GROUP BY hadm_id, itemid, hypertension, train HAVING count(*) >= 2)
SELECT hadm_id, itemid, hypertension, train, seq, CAST(len(seq) AS INTEGER) AS n_values
FROM g WHERE len(seq) > 0
"""


def stay_vital_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric value of the four vitals per ICU stay and item, ordered by time then row id.

    There is no truncation, so one row holds a stay's whole history for an
    item; the list is assembled from per-task partial lists.
    """
    events = read_table(spark, base_dir, "chartevents").where(
        F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("icustay_id").isNotNull() & F.col("valuenum").isNotNull())
    seqs = build_sequences(events, ["icustay_id", "itemid"], ["charttime", "row_id"], "valuenum")
    return seqs.select("icustay_id", "itemid", "seq", F.col("n_values").cast("bigint").alias("n_values"))


STAY_VITAL_SEQUENCES_SQL = f"""
SELECT icustay_id, itemid, list(valuenum ORDER BY charttime, row_id) AS seq, count(*) AS n_values
FROM chartevents
WHERE itemid IN ({_ITEM_LIST}) AND icustay_id IS NOT NULL AND valuenum IS NOT NULL
GROUP BY icustay_id, itemid
"""


def complete_case_counts(features: DataFrame) -> DataFrame:
    """Rows complete in each feature set and the label, per split, in one pass over the table."""
    aggs, entries = [], []
    for name, cols in HYPERTENSION_FEATURE_SETS.items():
        complete = all_present(cols + ["hypertension"])
        for split, flag in (("train", 1), ("test", 0)):
            alias = f"{name}__{split}"
            aggs.append(F.count_if(complete & (F.col("train") == flag)).alias(alias))
            entries.append(F.struct(F.lit(name).alias("feature_set"), F.lit(split).alias("split"),
                                    F.col(alias).alias("n_complete")))
    return features.agg(*aggs).select(F.inline(F.array(*entries)))


def feature_set_complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows per hypertension feature set and split after dropping incomplete rows."""
    features = vitals_features(read_table(spark, base_dir, "hypertension_charts"),
                               read_table(spark, base_dir, "hypertension_patients"))
    return complete_case_counts(features)


def _complete_sql() -> str:
    parts = []
    for name, cols in HYPERTENSION_FEATURE_SETS.items():
        cond = " AND ".join(f"{c} IS NOT NULL" for c in cols + ["hypertension"])
        for split, flag in (("train", 1), ("test", 0)):
            parts.append(f"SELECT '{name}' AS feature_set, '{split}' AS split, "
                         f"count(*) FILTER (WHERE {cond} AND train = {flag}) AS n_complete FROM f")
    return f"WITH f AS ({HYPERTENSION_VITALS_FEATURES_SQL})\n" + "\nUNION ALL\n".join(parts)


FEATURE_SET_COMPLETE_CASES_SQL = _complete_sql()


def stay_vital_sequence_chunks(spark: SparkSession, base_dir: str, chunk_size: int = 10000) -> DataFrame:
    """The full time-ordered value lists of :func:`stay_vital_sequences`, cut into bounded chunks.

    Each row holds at most ``chunk_size`` consecutive values of one stay and
    item; concatenating a group's chunks in ``chunk`` order gives its whole
    sequence. Positions come from running totals over ranges of chart time,
    so a stay holding a large share of all events is spread over many tasks
    instead of being gathered into one row.
    """
    events = read_table(spark, base_dir, "chartevents").where(
        F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("icustay_id").isNotNull() & F.col("valuenum").isNotNull())
    events = events.select("icustay_id", "itemid", "charttime", "row_id", "valuenum")
    ranked = running_totals(events, ["icustay_id", "itemid"], [F.col("charttime"), F.col("row_id")], [])
    chunked = ranked.withColumn("chunk", ((F.col("position") - 1) / chunk_size).cast("bigint"))
    entry = F.struct(F.col("position").alias("p"), F.col("valuenum").alias("v"))
    out = chunked.groupBy("icustay_id", "itemid", "chunk").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return out.select("icustay_id", "itemid", "chunk", F.transform("_e", lambda e: e["v"]).alias("seq"),
                      F.size("_e").cast("bigint").alias("n_values"))


def icu_vital_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means of the four vital signs over every ICU stay, with gaps filled from the hour before.

    A stay has each hour that begins before it ends or, without an end, each up
    to its last value. ``n_values`` counts the values charted in the hour. Values
    are combined by hour before anything is ordered, so a window holds no more
    rows than a stay has hours.
    """
    stays = read_table(spark, base_dir, "icustays").select("icustay_id", "intime", "outtime")
    events = read_table(spark, base_dir, "chartevents").where(
        F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("valuenum").isNotNull())
    hour = F.floor(F.timestamp_diff("MICROSECOND", F.col("intime"), F.col("charttime")) / 3_600_000_000).cast("int")
    means = [F.avg(F.when(F.col("itemid") == code, F.col("valuenum"))).alias(name) for code, name in VITAL_ITEMS.items()]
    charted = events.join(stays, on="icustay_id").where("charttime >= intime").groupBy(
        "icustay_id", hour.alias("hour")).agg(*means, F.count("*").alias("n_values"))
    charted = write_table(charted, work_path(spark, "charted_hours"))
    last = charted.groupBy("icustay_id").agg((F.max("hour") + 1).alias("seen"))
    length = F.ceil(F.timestamp_diff("MICROSECOND", F.col("intime"), F.col("outtime")) / 3_600_000_000).cast("int")
    hours = stays.join(last, on="icustay_id", how="left").withColumn(
        "hours", F.when(F.col("outtime").isNull(), F.col("seen")).otherwise(length)).where("hours > 0")
    grid = hours.select("icustay_id", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("hour"))
    so_far = Window.partitionBy("icustay_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(charted, on=["icustay_id", "hour"], how="left").select(
        "icustay_id", "hour", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in VITAL_ITEMS.values()],
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"))


_HOUR_MEANS = ", ".join(f"avg(valuenum) FILTER (itemid = {code}) AS {name}" for code, name in VITAL_ITEMS.items())
_FILLED = ", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in VITAL_ITEMS.values())
ICU_VITAL_HOURS_SQL = f"""
WITH v AS (
  SELECT s.icustay_id, ((epoch_us(charttime) - epoch_us(intime)) // 3600000000)::INT AS hour, {_HOUR_MEANS}, count(*) AS n
  FROM chartevents c JOIN icustays s ON c.icustay_id = s.icustay_id
  WHERE itemid IN ({_ITEM_LIST}) AND valuenum IS NOT NULL AND charttime >= intime GROUP BY ALL),
h AS (
  SELECT icustay_id, unnest(range(CASE WHEN outtime IS NULL
    THEN (SELECT max(hour) + 1 FROM v WHERE v.icustay_id = s.icustay_id)
    ELSE (epoch_us(outtime) - epoch_us(intime) + 3599999999) // 3600000000 END))::INT AS hour
  FROM icustays s)
SELECT h.icustay_id, h.hour, {_FILLED}, coalesce(n, 0) AS n_values
FROM h LEFT JOIN v ON h.icustay_id = v.icustay_id AND h.hour = v.hour
WINDOW so_far AS (PARTITION BY h.icustay_id ORDER BY h.hour ROWS UNBOUNDED PRECEDING)
"""
