"""Building the analysis extracts from the hospital tables, and importing extracts delivered as gzip CSV.

Train and test are split by patient: the first hexadecimal digit of the MD5 of
the patient's id decides, so that a patient is never in both, every run gives
the same split, and the tabular and note extracts agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.presets import ADMISSION_TYPES, ETHNICITIES, EXTRACT_VITALS, HYPERTENSION_CODES, VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.schemas import SCHEMAS
from bedside.sources.sinks import write_extract, write_table
from bedside.sources.tables import read_extract, read_table

EXTRACTS = ["adult_icu", "adult_notes", "hypertension_patients", "hypertension_charts"]
MIN_AGE = 15
MICROS_PER_YEAR = 365.2425 * 86_400 * 1_000_000


def train_flag(subject_id: str) -> Column:
    """1 for 13 of 16 patients, else 0."""
    return (F.substring(F.md5(F.col(subject_id).cast("string")), 1, 1) >= "3").cast("int")


def adult_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """ICU stays of known admissions and patients aged 15 or more, with split, death label and age."""
    stays = read_table(spark, base_dir, "icustays").select("icustay_id", "subject_id", "hadm_id", "intime", "outtime")
    births = read_table(spark, base_dir, "patients").select("subject_id", "dob")
    deaths = read_table(spark, base_dir, "admissions").select("hadm_id", "deathtime")
    age = F.timestamp_diff("MICROSECOND", F.col("dob"), F.col("intime")) / F.lit(MICROS_PER_YEAR)
    died = (F.col("deathtime") >= F.col("intime")) & (
        F.col("outtime").isNull() | (F.col("deathtime") <= F.col("outtime")))
    known = stays.join(births, on="subject_id").withColumn("age", age).where(F.col("age") >= MIN_AGE)
    return known.join(deaths, on="hadm_id").select(
        "icustay_id", "subject_id", "hadm_id", "intime", "outtime", train_flag("subject_id").alias("train"),
        F.coalesce(died.cast("int"), F.lit(0)).alias("mort_icu"), "age")


def _earliest(df: DataFrame, group: str, time: str, key: str, flag: str) -> DataFrame:
    """``key`` of each group's first row by time (unknown times last, then lowest key), marked by ``flag`` 1."""
    first = F.min(F.struct(F.col(time).isNull(), time, key))[key]
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(first.alias(key)).select(
        key, F.lit(1).alias(flag))


def first_day_vitals(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Lowest, highest and mean value of each vital sign in the 24 hours from a stay's ``intime``.

    Stays meet their events on stay and calendar day. A first day touches two
    dates, so events of other days never join, and a stay of many months that
    owns a large share of all events is spread over its days.
    """
    items = [item for _, codes in EXTRACT_VITALS for item in codes]
    end = F.col("intime") + F.expr("INTERVAL 24 HOURS")
    days = stays.select("icustay_id", "intime", F.explode(F.array(
        F.to_date("intime"), F.date_add(F.to_date("intime"), 1))).alias("day"))
    charted = events.where(F.col("itemid").isin(items) & F.col("valuenum").isNotNull()).select(
        "icustay_id", "itemid", "charttime", "valuenum", F.to_date("charttime").alias("day"))
    early = charted.join(days, on=["icustay_id", "day"]).where(
        (F.col("charttime") >= F.col("intime")) & (F.col("charttime") < end))
    stats = []
    for name, codes in EXTRACT_VITALS:
        value = (F.col("valuenum") - 32.0) / 1.8 if name == "tempc" else F.col("valuenum")
        own = F.when(F.col("itemid").isin(codes), value)
        stats += [F.min(own).alias(f"{name}_min"), F.max(own).alias(f"{name}_max"), F.avg(own).alias(f"{name}_mean")]
    return early.groupBy("icustay_id").agg(*stats)


def adult_icu_extract_build(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The tabular mortality extract without laboratory results, also written as gzip CSV."""
    out = output_dir or work_path(spark, "adult_icu_extract")
    admissions = read_table(spark, base_dir, "admissions")
    stays = adult_stays(spark, base_dir)
    vitals = first_day_vitals(stays, read_table(spark, base_dir, "chartevents"))
    first_hosp = _earliest(admissions, "subject_id", "admittime", "hadm_id", "first_hosp_stay")
    first_icu = _earliest(read_table(spark, base_dir, "icustays"), "hadm_id", "intime", "icustay_id", "first_icu_stay")
    group = F.lower("ethnicity")
    ethnic = {f"eth_{e}": F.coalesce(group.startswith(e), F.lit(False)) for e in ETHNICITIES}
    named = F.coalesce(F.greatest(*[group.startswith(e) for e in ETHNICITIES]), F.lit(False))
    kinds = {f"admType_{t}": F.coalesce(F.col("admission_type") == t, F.lit(False)) for t in ADMISSION_TYPES}
    flags = {name: test.cast("int") for name, test in (ethnic | {"eth_other": ~named} | kinds).items()}
    described = admissions.select("hadm_id", *[test.alias(name) for name, test in flags.items()])
    full = (stays.join(described, on="hadm_id").join(first_hosp, on="hadm_id", how="left")
            .join(first_icu, on="icustay_id", how="left").join(vitals, on="icustay_id", how="left")
            .withColumn("adult_icu", F.lit(1)).fillna(0, subset=["first_hosp_stay", "first_icu_stay"]))
    columns = [c for c in SCHEMAS["adult_icu"].names if c in full.columns]
    built = write_table(full.select(*columns), f"{out}/table")
    write_extract(built, f"{out}/csv")
    return built


_VITALS_SQL = ", ".join(
    f"{stat}({value}) FILTER (WHERE itemid IN ({', '.join(map(str, codes))})) AS {name}_{label}"
    for name, codes in EXTRACT_VITALS
    for value in ["(valuenum - 32.0) / 1.8" if name == "tempc" else "valuenum"]
    for stat, label in (("min", "min"), ("max", "max"), ("avg", "mean")))

_ADULT_STAYS_SQL = """
stays AS (SELECT s.icustay_id, s.subject_id, s.hadm_id, s.intime, s.outtime,
                 (md5(s.subject_id::VARCHAR)[1] >= '3')::INT AS train,
                 coalesce(a.deathtime >= s.intime AND (s.outtime IS NULL OR a.deathtime <= s.outtime), false)::INT
                   AS mort_icu,
                 date_diff('microsecond', p.dob, s.intime) / (365.2425 * 86400 * 1000000) AS age,
                 a.ethnicity, a.admission_type
          FROM icustays s JOIN patients p USING (subject_id) JOIN admissions a ON a.hadm_id = s.hadm_id
          WHERE date_diff('microsecond', p.dob, s.intime) / (365.2425 * 86400 * 1000000) >= 15)"""

ADULT_ICU_EXTRACT_BUILD_SQL = f"""
WITH {_ADULT_STAYS_SQL},
first_hosp AS (SELECT hadm_id FROM admissions
               QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) = 1),
first_icu AS (SELECT icustay_id FROM icustays
              QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime, icustay_id) = 1),
vitals AS (SELECT s.icustay_id, {_VITALS_SQL}
           FROM stays s JOIN chartevents c ON c.icustay_id = s.icustay_id
             AND c.charttime >= s.intime AND c.charttime < s.intime + INTERVAL 24 HOURS
           GROUP BY s.icustay_id)
SELECT icustay_id, subject_id, hadm_id, train, mort_icu,
       (hadm_id IN (FROM first_hosp))::INT AS first_hosp_stay,
       (icustay_id IN (FROM first_icu))::INT AS first_icu_stay, 1 AS adult_icu,
       coalesce(ethnicity ILIKE 'asian%', false)::INT AS eth_asian,
       coalesce(ethnicity ILIKE 'black%', false)::INT AS eth_black,
       coalesce(ethnicity ILIKE 'hispanic%', false)::INT AS eth_hispanic,
       (NOT coalesce(regexp_matches(lower(ethnicity), '^(asian|black|hispanic|white)'), false))::INT AS eth_other,
       coalesce(ethnicity ILIKE 'white%', false)::INT AS eth_white,
       coalesce(admission_type = 'ELECTIVE', false)::INT AS "admType_ELECTIVE",
       coalesce(admission_type = 'EMERGENCY', false)::INT AS "admType_EMERGENCY",
       coalesce(admission_type = 'NEWBORN', false)::INT AS "admType_NEWBORN",
       coalesce(admission_type = 'URGENT', false)::INT AS "admType_URGENT",
       age, v.* EXCLUDE (icustay_id)
FROM stays LEFT JOIN vitals v USING (icustay_id)
"""


def adult_notes_extract_build(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Notes charted during each adult ICU stay, with the stay's split and label, also written as gzip CSV."""
    out = output_dir or work_path(spark, "adult_notes_extract")
    stays = adult_stays(spark, base_dir).select("icustay_id", "hadm_id", "intime", "outtime", "train", "mort_icu")
    notes = read_table(spark, base_dir, "noteevents").where(F.col("charttime").isNotNull()).select(
        "hadm_id", "charttime", F.col("row_id").alias("note_row_id"), F.col("text").alias("chartext"))
    during = (F.col("charttime") >= F.col("intime")) & (
        F.col("outtime").isNull() | (F.col("charttime") <= F.col("outtime")))
    joined = notes.join(stays, on="hadm_id").where(during)
    built = write_table(joined.select("icustay_id", "note_row_id", "train", "mort_icu", "chartext"), f"{out}/table")
    write_extract(built.select(*SCHEMAS["adult_notes"].names), f"{out}/csv")
    return built


ADULT_NOTES_EXTRACT_BUILD_SQL = f"""
WITH {_ADULT_STAYS_SQL}
SELECT icustay_id, n.row_id AS note_row_id, train, mort_icu, n.text AS chartext
FROM stays s JOIN noteevents n ON n.hadm_id = s.hadm_id
  AND n.charttime >= s.intime AND (s.outtime IS NULL OR n.charttime <= s.outtime)
"""


def hypertension_extract_build(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Admissions with an ICU stay, labelled by their hypertension codes, and the size of their chart extract.

    Writes the cohort and the chart rows of its four vital signs as gzip CSV.
    """
    out = output_dir or work_path(spark, "hypertension_extract")
    stays = read_table(spark, base_dir, "icustays").select("hadm_id")
    coded = read_table(spark, base_dir, "diagnoses_icd").where(
        F.substring("icd9_code", 1, 3).isin(HYPERTENSION_CODES)).select("hadm_id").distinct()
    cohort = read_table(spark, base_dir, "admissions").join(stays, on="hadm_id", how="left_semi").select(
        "hadm_id", train_flag("subject_id").alias("train"))
    labelled = cohort.join(coded.withColumn("hypertension", F.lit(1)), on="hadm_id", how="left").fillna(
        0, subset=["hypertension"])
    events = read_table(spark, base_dir, "chartevents").where(F.col("itemid").isin(list(VITAL_ITEMS)))
    sizes = events.groupBy("hadm_id").agg(F.count("*").alias("n_chart_rows"))
    built = write_table(labelled.join(sizes, on="hadm_id", how="left").fillna(0, subset=["n_chart_rows"]).select(
        "hadm_id", "hypertension", "train", "n_chart_rows"), f"{out}/table")
    write_extract(built.select(*SCHEMAS["hypertension_patients"].names), f"{out}/cohort_csv")
    write_extract(events.join(built, on="hadm_id", how="left_semi").select(*SCHEMAS["hypertension_charts"].names),
                  f"{out}/charts_csv")
    return built


HYPERTENSION_EXTRACT_BUILD_SQL = """
SELECT hadm_id,
       (hadm_id IN (SELECT hadm_id FROM diagnoses_icd
                    WHERE regexp_matches(icd9_code, '^40[1-5]') AND hadm_id IS NOT NULL))::INT AS hypertension,
       (md5(subject_id::VARCHAR)[1] >= '3')::INT AS train,
       (SELECT count(*) FROM chartevents c
        WHERE c.hadm_id = a.hadm_id AND itemid IN (220045, 220210, 220277, 220181)) AS n_chart_rows
FROM admissions a WHERE hadm_id IN (SELECT hadm_id FROM icustays)
"""


def column_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Rows, values and distinct values of every column; a table without rows gives zeros.

    Values are compared by a 256-bit hash, so long texts are not shuffled.
    """
    def value(name: str, kind: str) -> Column:
        plain = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
        return F.struct(F.lit(name).alias("column_name"), F.sha2(plain.cast("string"), 256).alias("value"))

    cells = df.select(F.explode(F.array(*[value(*c) for c in df.dtypes])).alias("c")).select("c.*")
    counted = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_values"),
        F.count("value").alias("n_distinct"))
    columns = df.sparkSession.createDataFrame([(dataset, c) for c in df.columns], "dataset string, column_name string")
    return columns.join(found, on="column_name", how="left").fillna(0).select(
        "dataset", "column_name", "n_rows", "n_values", "n_distinct")


def import_extracts(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """Import the four extracts from ``csv_dir/<name>.csv.gz`` (a file or a folder of files) and profile them.

    Writes one typed Parquet table for each, which all other jobs can read
    from ``output_dir``. Returns ``dataset, column_name, n_rows, n_values, n_distinct``.
    """
    out = output_dir or work_path(spark, "extracts")
    profiles = []
    for name in EXTRACTS:
        rows = read_extract(spark, f"{csv_dir.rstrip('/')}/{name}.csv.gz", SCHEMAS[name], multiline=True)
        profiles.append(column_profile(write_table(rows, f"{out}/{name}.parquet"), name))
    return profiles[0].union(profiles[1]).union(profiles[2]).union(profiles[3])
