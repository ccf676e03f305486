"""Extract validation jobs: per-check failure counts plus curated and quarantined copies.

Extracts are read with their declared schemas; each job reports every check
(zero counts included) and writes curated output under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.validation import check_counts, curate, not_flag, occurs_more_than_once
from bedside.presets import LATE_HOURS, MORTALITY_FEATURES, SENTINEL_VALUES, VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.sinks import write_table
from bedside.sources.tables import read_table


def adult_icu_checks() -> dict:
    checks = {"duplicate_icustay_id": F.col("_dup"), "train_invalid": not_flag("train"),
              "label_invalid": not_flag("mort_icu")}
    checks.update({f"null_{f}": F.col(f).isNull() for f in MORTALITY_FEATURES})
    return checks


def adult_icu_extract_validation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the tabular mortality extract; write valid rows and quarantined rows with their failures."""
    out = output_dir or work_path(spark, "adult_icu_validation")
    icu = occurs_more_than_once(read_table(spark, base_dir, "adult_icu"), "icustay_id", "_dup")
    annotated = write_table(icu, f"{out}/annotated")
    checks = adult_icu_checks()
    curate(annotated, checks, f"{out}/curated", f"{out}/quarantine")
    return check_counts(annotated, checks)


def _adult_icu_sql() -> str:
    parts = ["SELECT 'rows' AS \"check\", count(*) AS n_rows FROM adult_icu",
             "SELECT 'duplicate_icustay_id', count(*) FROM adult_icu WHERE icustay_id IN "
             "(SELECT icustay_id FROM adult_icu GROUP BY icustay_id HAVING count(*) > 1)",
             "SELECT 'train_invalid', count(*) FILTER (WHERE train IS NULL OR train NOT IN (0, 1)) FROM adult_icu",
             "SELECT 'label_invalid', count(*) FILTER (WHERE mort_icu IS NULL OR mort_icu NOT IN (0, 1)) FROM adult_icu"]
    parts += [f"SELECT 'null_{f}', count(*) FILTER (WHERE {f} IS NULL) FROM adult_icu" for f in MORTALITY_FEATURES]
    return "\nUNION ALL\n".join(parts)


ADULT_ICU_EXTRACT_VALIDATION_SQL = _adult_icu_sql()

_NOTE_COLUMNS = ["icustay_id", "train", "mort_icu", "chartext"]


def repeat_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows equal in ``cols`` to an earlier row: a value occurring k times contributes k - 1 (NULLs equal).

    Rows are compared by a 128-bit digest of their values, texts entering it by
    their own 256-bit hash. So tasks hold and shuffle two numbers for a row,
    however many columns it has.
    """
    kinds = dict(df.dtypes)
    values = [F.sha2(c, 256) if kinds[c] == "string" else F.col(c) for c in cols]
    # The hash passes over NULLs, so where they stand enters it as well.
    parts = [part for c, value in zip(cols, values) for part in (F.isnull(c), value)]
    digests = df.select(F.xxhash64(*parts).alias("_a"), F.xxhash64(F.lit(1), *parts).alias("_b"))
    return digests.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n"))


def adult_notes_extract_validation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the notes extract; write curated notes and quarantine rows with an invalid split or label."""
    out = output_dir or work_path(spark, "adult_notes_validation")
    notes = read_table(spark, base_dir, "adult_notes")
    known = read_table(spark, base_dir, "adult_icu").select("icustay_id").distinct().withColumn("_known", F.lit(True))
    tagged = notes.join(known, on="icustay_id", how="left")
    checks = {"train_invalid": not_flag("train"), "label_invalid": not_flag("mort_icu"),
              "null_text": F.col("chartext").isNull(),
              "blank_text": F.col("chartext").isNotNull() & ~F.col("chartext").rlike(r"[\p{L}\p{N}]"),
              "orphan_stay": F.col("_known").isNull()}
    gate = {k: checks[k] for k in ("train_invalid", "label_invalid")}
    curate(notes, gate, f"{out}/curated", f"{out}/quarantine")
    counts = check_counts(tagged, checks)
    repeats = repeat_rows(notes, _NOTE_COLUMNS).select(F.lit("repeat_rows").alias("check"), F.col("n").alias("n_rows"))
    return counts.unionByName(repeats)


ADULT_NOTES_EXTRACT_VALIDATION_SQL = r"""
SELECT 'rows' AS "check", count(*) AS n_rows FROM adult_notes
UNION ALL SELECT 'repeat_rows', coalesce(sum(k - 1), 0)
  FROM (SELECT count(*) AS k FROM adult_notes GROUP BY icustay_id, train, mort_icu, chartext)
UNION ALL SELECT 'train_invalid', count(*) FILTER (WHERE train IS NULL OR train NOT IN (0, 1)) FROM adult_notes
UNION ALL SELECT 'label_invalid', count(*) FILTER (WHERE mort_icu IS NULL OR mort_icu NOT IN (0, 1)) FROM adult_notes
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE chartext IS NULL) FROM adult_notes
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE chartext IS NOT NULL
  AND NOT regexp_matches(chartext, '[\p{L}\p{N}]')) FROM adult_notes
UNION ALL SELECT 'orphan_stay', count(*) FROM adult_notes n
  WHERE NOT EXISTS (SELECT 1 FROM adult_icu a WHERE a.icustay_id = n.icustay_id)
"""


def hypertension_extract_validation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the hypertension cohort and chart extract; write curated copies of both."""
    out = output_dir or work_path(spark, "hypertension_validation")
    charts = read_table(spark, base_dir, "hypertension_charts")
    cohort = read_table(spark, base_dir, "hypertension_patients")
    write_table(charts, f"{out}/hypertension_charts")
    write_table(cohort, f"{out}/hypertension_patients")
    known = cohort.select("hadm_id").distinct().withColumn("_known", F.lit(True))
    chart_counts = check_counts(charts.join(known, on="hadm_id", how="left"), {
        "null_value": F.col("valuenum").isNull(),
        "other_item": ~F.coalesce(F.col("itemid").isin(list(VITAL_ITEMS)), F.lit(False)),
        "orphan_admission_rows": F.col("_known").isNull()}, total="chart_rows")
    repeats = repeat_rows(charts, charts.columns).select(F.lit("chart_repeat_rows").alias("check"),
                                                        F.col("n").alias("n_rows"))
    singles = charts.groupBy("hadm_id", "itemid").agg(F.count(F.lit(1)).alias("_k")).agg(
        F.count_if(F.col("_k") == 1).alias("n_rows")).select(F.lit("single_row_groups").alias("check"), "n_rows")
    cohort_counts = check_counts(occurs_more_than_once(cohort, "hadm_id", "_dup"), {
        "cohort_duplicate_hadm": F.col("_dup"), "cohort_train_invalid": not_flag("train"),
        "cohort_label_invalid": not_flag("hypertension")}, total="cohort_rows")
    return chart_counts.unionByName(repeats).unionByName(singles).unionByName(cohort_counts)


HYPERTENSION_EXTRACT_VALIDATION_SQL = f"""
SELECT 'chart_rows' AS "check", count(*) AS n_rows FROM hypertension_charts
UNION ALL SELECT 'chart_repeat_rows', coalesce(sum(k - 1), 0)
  FROM (SELECT count(*) AS k FROM hypertension_charts GROUP BY hadm_id, itemid, charttime, valuenum)
UNION ALL SELECT 'null_value', count(*) FILTER (WHERE valuenum IS NULL) FROM hypertension_charts
UNION ALL SELECT 'other_item', count(*) FILTER (WHERE itemid IS NULL OR itemid NOT IN
  ({', '.join(str(i) for i in VITAL_ITEMS)})) FROM hypertension_charts
UNION ALL SELECT 'orphan_admission_rows', count(*) FROM hypertension_charts c
  WHERE NOT EXISTS (SELECT 1 FROM hypertension_patients p WHERE p.hadm_id = c.hadm_id)
UNION ALL SELECT 'single_row_groups', count(*) FROM
  (SELECT hadm_id, itemid FROM hypertension_charts GROUP BY hadm_id, itemid HAVING count(*) = 1)
UNION ALL SELECT 'cohort_rows', count(*) FROM hypertension_patients
UNION ALL SELECT 'cohort_duplicate_hadm', count(*) FROM hypertension_patients WHERE hadm_id IN
  (SELECT hadm_id FROM hypertension_patients GROUP BY hadm_id HAVING count(*) > 1)
UNION ALL SELECT 'cohort_train_invalid', count(*) FILTER (WHERE train IS NULL OR train NOT IN (0, 1))
  FROM hypertension_patients
UNION ALL SELECT 'cohort_label_invalid', count(*) FILTER (WHERE hypertension IS NULL OR hypertension NOT IN (0, 1))
  FROM hypertension_patients
"""


def approx_vital_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of numeric values per chart item.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    few very large item groups never gather their values in one place. With
    ``accuracy`` 10000 the rank error is at most one in ten thousand.
    """
    events = read_table(spark, base_dir, "chartevents").where(F.col("valuenum").isNotNull())
    q = F.percentile_approx("valuenum", [0.5, 0.9], accuracy)
    return events.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "itemid", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_admissions_per_item(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog-estimated distinct admissions per chart item."""
    events = read_table(spark, base_dir, "chartevents")
    return events.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.approx_count_distinct("hadm_id", rsd).alias("n_admissions_approx"))


def chartevents_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure counts of the raw chart events, checked before features are built from them.

    'resent_rows' counts rows equal to an earlier row in everything but
    ``row_id`` (k copies contribute k - 1); 'late_rows' were stored more than
    ``LATE_HOURS`` after charting; 'outside_stay' were charted before their
    stay began or after it ended; 'unknown_stay' name a stay absent from the
    ICU stays table. One join to the stays table (by key) and one grouping of
    the row content give every count.
    """
    events = read_table(spark, base_dir, "chartevents")
    stays = read_table(spark, base_dir, "icustays").select("icustay_id", "intime", "outtime",
                                                          F.lit(True).alias("_known"))
    joined = events.join(stays, on="icustay_id", how="left")
    outside = F.col("_known") & ((F.col("charttime") < F.col("intime")) |
                                 (F.col("outtime").isNotNull() & (F.col("charttime") > F.col("outtime"))))
    counts = check_counts(joined, {
        "late_rows": F.col("storetime") > F.col("charttime") + F.expr(f"INTERVAL {LATE_HOURS} HOURS"),
        "outside_stay": F.coalesce(outside, F.lit(False)),
        "unknown_stay": F.col("icustay_id").isNotNull() & F.col("_known").isNull(),
        "null_value": F.col("valuenum").isNull(),
        "sentinel_value": F.coalesce(F.col("valuenum").isin(SENTINEL_VALUES), F.lit(False)),
        "error_flagged": F.coalesce(F.col("error") == 1, F.lit(False)),
    })
    content = [c for c in events.columns if c != "row_id"]
    resent = repeat_rows(events, content).select(F.lit("resent_rows").alias("check"), F.col("n").alias("n_rows"))
    return counts.unionByName(resent)


CHARTEVENTS_QUALITY_SQL = f"""
WITH j AS (SELECT c.*, s.intime, s.outtime, s.icustay_id AS known FROM chartevents c
           LEFT JOIN icustays s ON c.icustay_id = s.icustay_id)
SELECT 'rows' AS "check", count(*) AS n_rows FROM j
UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE storetime > charttime + INTERVAL {LATE_HOURS} HOUR) FROM j
UNION ALL SELECT 'outside_stay', count(*) FILTER (WHERE known IS NOT NULL
  AND (charttime < intime OR (outtime IS NOT NULL AND charttime > outtime))) FROM j
UNION ALL SELECT 'unknown_stay', count(*) FILTER (WHERE icustay_id IS NOT NULL AND known IS NULL) FROM j
UNION ALL SELECT 'null_value', count(*) FILTER (WHERE valuenum IS NULL) FROM j
UNION ALL SELECT 'sentinel_value', count(*) FILTER (WHERE valuenum IN ({', '.join(str(v) for v in SENTINEL_VALUES)}))
  FROM j
UNION ALL SELECT 'error_flagged', count(*) FILTER (WHERE error = 1) FROM j
UNION ALL SELECT 'resent_rows', coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM chartevents
  GROUP BY subject_id, hadm_id, icustay_id, itemid, charttime, storetime, cgid, value, valuenum, valueuom,
  warning, error)
"""
