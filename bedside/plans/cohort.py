"""Cohort lookups over the hospital tables: demographics, diagnoses, ICU stays, chart ranges.

Each job takes the folder holding the tables and an optional ``subject_id``
that restricts it to one patient. The patient filter is a plain predicate, so
Catalyst pushes it into the Parquet scans of both join sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions.columns import seconds_between, year_diff
from bedside.operators.cohort import decode
from bedside.operators.ordering import running_totals
from bedside.presets import DISCHARGE_SUMMARY, HEART_RATE_ITEM
from bedside.sources.tables import read_table


def _for_patient(df: DataFrame, subject_id: int | None) -> DataFrame:
    return df if subject_id is None else df.where(F.col("subject_id") == F.lit(subject_id))


def patient_demographics(spark: SparkSession, base_dir: str, subject_id: int | None = None) -> DataFrame:
    """One row per admission of an existing patient, with demographics and year-based age at death."""
    patients = _for_patient(read_table(spark, base_dir, "patients"), subject_id)
    admissions = _for_patient(read_table(spark, base_dir, "admissions"), subject_id)
    joined = admissions.join(patients, on="subject_id", how="inner")
    return joined.select(
        "subject_id", "hadm_id", "ethnicity", "gender", "language", "insurance", "religion",
        "marital_status", year_diff("dod", "dob").alias("age"))


PATIENT_DEMOGRAPHICS_SQL = """
SELECT a.subject_id, a.hadm_id, a.ethnicity, p.gender, a.language, a.insurance, a.religion,
       a.marital_status, CAST(year(p.dod) - year(p.dob) AS INTEGER) AS age
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
"""


def patient_age_at_death(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-based age at death for every patient, NULL for the living."""
    patients = read_table(spark, base_dir, "patients")
    return patients.select("subject_id", "gender", year_diff("dod", "dob").alias("age"))


PATIENT_AGE_AT_DEATH_SQL = """
SELECT subject_id, gender, CAST(year(dod) - year(dob) AS INTEGER) AS age FROM patients
"""

_DIAGNOSIS_COLUMNS = ["row_id", "subject_id", "hadm_id", "seq_num", "icd9_code", "dict_row_id",
                      "short_title", "long_title"]


def diagnosis_decoding(spark: SparkSession, base_dir: str, subject_id: int | None = None,
                       seq_num: int | None = None) -> DataFrame:
    """Every coded diagnosis (or only rank ``seq_num``) with its dictionary titles."""
    diagnoses = _for_patient(read_table(spark, base_dir, "diagnoses_icd"), subject_id)
    if seq_num is not None:
        diagnoses = diagnoses.where(F.col("seq_num") == F.lit(seq_num))
    dictionary = read_table(spark, base_dir, "d_icd_diagnoses")
    return decode(diagnoses, dictionary, "icd9_code").select(*_DIAGNOSIS_COLUMNS)


def primary_diagnosis(spark: SparkSession, base_dir: str, subject_id: int | None = None) -> DataFrame:
    """The rank-1 diagnoses of each admission with their dictionary titles."""
    return diagnosis_decoding(spark, base_dir, subject_id=subject_id, seq_num=1)


DIAGNOSIS_DECODING_SQL = """
SELECT d.row_id, d.subject_id, d.hadm_id, d.seq_num, d.icd9_code, k.row_id AS dict_row_id,
       k.short_title, k.long_title
FROM diagnoses_icd d JOIN d_icd_diagnoses k ON d.icd9_code = k.icd9_code
"""

PRIMARY_DIAGNOSIS_SQL = DIAGNOSIS_DECODING_SQL + "WHERE d.seq_num = 1\n"


def icu_stay_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every ICU stay in whole seconds."""
    stays = read_table(spark, base_dir, "icustays")
    return stays.select("icustay_id", "subject_id", "hadm_id", "first_careunit",
                        seconds_between("intime", "outtime").alias("stay_seconds"))


_STAY_SECONDS_SQL = "CAST(trunc((epoch_us(s.outtime) - epoch_us(s.intime)) / 1000000.0) AS BIGINT)"

ICU_STAY_LENGTHS_SQL = f"""
SELECT s.icustay_id, s.subject_id, s.hadm_id, s.first_careunit, {_STAY_SECONDS_SQL} AS stay_seconds
FROM icustays s
"""


def _discharge_summaries(spark: SparkSession, base_dir: str, subject_id: int | None) -> DataFrame:
    notes = _for_patient(read_table(spark, base_dir, "noteevents"), subject_id)
    return notes.where(F.col("category") == F.lit(DISCHARGE_SUMMARY))


def icu_stay_discharge_summaries(spark: SparkSession, base_dir: str, subject_id: int | None = None) -> DataFrame:
    """Each ICU stay paired with every discharge summary of the same patient, with stay length.

    The pairing is on patient only, so a summary written for one admission
    also pairs with the patient's stays in other admissions.
    """
    stays = _for_patient(read_table(spark, base_dir, "icustays"), subject_id)
    notes = _discharge_summaries(spark, base_dir, subject_id).select(
        F.col("row_id").alias("note_row_id"), "subject_id", "category", "text")
    joined = stays.join(notes, on="subject_id", how="inner")
    return joined.select("icustay_id", "note_row_id", "subject_id", "intime", "outtime",
                         seconds_between("intime", "outtime").alias("stay_seconds"), "category", "text")


ICU_STAY_DISCHARGE_SUMMARIES_SQL = f"""
SELECT s.icustay_id, n.row_id AS note_row_id, s.subject_id, s.intime, s.outtime,
       {_STAY_SECONDS_SQL} AS stay_seconds, n.category, n.text
FROM icustays s JOIN noteevents n ON s.subject_id = n.subject_id
WHERE n.category = 'Discharge summary'
"""


def icu_stay_admission_summaries(spark: SparkSession, base_dir: str, subject_id: int | None = None) -> DataFrame:
    """Each ICU stay paired only with discharge summaries of its own admission."""
    stays = _for_patient(read_table(spark, base_dir, "icustays"), subject_id)
    notes = _discharge_summaries(spark, base_dir, subject_id).select(
        F.col("row_id").alias("note_row_id"), "subject_id", "hadm_id", "text")
    joined = stays.join(notes, on=["subject_id", "hadm_id"], how="inner")
    return joined.select("icustay_id", "note_row_id", "subject_id", "hadm_id", "intime", "outtime",
                         seconds_between("intime", "outtime").alias("stay_seconds"), "text")


ICU_STAY_ADMISSION_SUMMARIES_SQL = f"""
SELECT s.icustay_id, n.row_id AS note_row_id, s.subject_id, s.hadm_id, s.intime, s.outtime,
       {_STAY_SECONDS_SQL} AS stay_seconds, n.text
FROM icustays s JOIN noteevents n ON s.subject_id = n.subject_id AND s.hadm_id = n.hadm_id
WHERE n.category = 'Discharge summary'
"""


def heart_rate_range(spark: SparkSession, base_dir: str, subject_id: int | None = None) -> DataFrame:
    """Lowest and highest charted heart rate per patient, with no value cleaning.

    With ``subject_id`` the result is exactly one row for that patient, NULLs
    when nothing matches. Map-side partial aggregation keeps a patient with a
    very long stay from concentrating its rows in one task.
    """
    events = read_table(spark, base_dir, "chartevents").where(F.col("itemid") == F.lit(HEART_RATE_ITEM))
    if subject_id is not None:
        one = events.where(F.col("subject_id") == F.lit(subject_id))
        return one.agg(F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr")).select(
            F.lit(subject_id).cast("bigint").alias("subject_id"), "min_hr", "max_hr")
    return events.groupBy("subject_id").agg(F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr"))


HEART_RATE_RANGE_SQL = """
SELECT subject_id, min(valuenum) AS min_hr, max(valuenum) AS max_hr
FROM chartevents WHERE itemid = 220045 GROUP BY subject_id
"""


def vital_range_by_patient_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, numeric count, minimum and maximum per patient and chart item."""
    events = read_table(spark, base_dir, "chartevents")
    return events.groupBy("subject_id", "itemid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("valuenum").alias("n_values"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"))


VITAL_RANGE_BY_PATIENT_ITEM_SQL = """
SELECT subject_id, itemid, count(*) AS n_rows, count(valuenum) AS n_values,
       min(valuenum) AS min_value, max(valuenum) AS max_value
FROM chartevents GROUP BY subject_id, itemid
"""


def admission_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per admission of a known patient, with diagnosis, ICU time, summaries and heart-rate range.

    Every table is reduced to one row per admission before it is joined, so
    several stays, notes or diagnoses never multiply each other.
    """
    people = read_table(spark, base_dir, "patients").select("subject_id", "gender", year_diff("dod", "dob").alias("age"))
    admissions = read_table(spark, base_dir, "admissions").select("hadm_id", "subject_id", "ethnicity")
    diagnoses = decode(read_table(spark, base_dir, "diagnoses_icd").where(F.col("seq_num") == 1),
                       read_table(spark, base_dir, "d_icd_diagnoses"), "icd9_code")
    per_admission = [
        diagnoses.groupBy("hadm_id").agg(F.array_sort(F.collect_list("long_title")).alias("primary_diagnoses")),
        read_table(spark, base_dir, "icustays").groupBy("hadm_id").agg(
            F.count("*").alias("n_stays"), F.sum(seconds_between("intime", "outtime")).alias("icu_seconds")),
        read_table(spark, base_dir, "noteevents").where(F.col("category") == DISCHARGE_SUMMARY).groupBy("hadm_id").agg(
            F.count("*").alias("n_discharge_summaries")),
        read_table(spark, base_dir, "chartevents").where(F.col("itemid") == HEART_RATE_ITEM).groupBy("hadm_id").agg(
            F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr")),
    ]
    out = admissions.join(people, on="subject_id")
    for table in per_admission:
        out = out.join(table, on="hadm_id", how="left")
    return out.select(
        "hadm_id", "subject_id", "gender", "ethnicity", "age",
        F.coalesce("primary_diagnoses", F.array().cast("array<string>")).alias("primary_diagnoses"),
        F.coalesce("n_stays", F.lit(0)).alias("n_stays"), F.col("icu_seconds").cast("bigint").alias("icu_seconds"),
        F.coalesce("n_discharge_summaries", F.lit(0)).alias("n_discharge_summaries"), "min_hr", "max_hr")


ADMISSION_OVERVIEW_SQL = f"""
SELECT a.hadm_id, a.subject_id, p.gender, a.ethnicity, CAST(year(p.dod) - year(p.dob) AS INTEGER) AS age,
       coalesce((SELECT list(d.long_title ORDER BY d.long_title) FROM diagnoses_icd c JOIN d_icd_diagnoses d
                 ON c.icd9_code = d.icd9_code WHERE c.hadm_id = a.hadm_id AND c.seq_num = 1), []) AS primary_diagnoses,
       (SELECT count(*) FROM icustays i WHERE i.hadm_id = a.hadm_id) AS n_stays,
       (SELECT CAST(sum({_STAY_SECONDS_SQL}) AS BIGINT) FROM icustays s WHERE s.hadm_id = a.hadm_id) AS icu_seconds,
       (SELECT count(*) FROM noteevents n WHERE n.hadm_id = a.hadm_id AND n.category = '{DISCHARGE_SUMMARY}')
           AS n_discharge_summaries,
       (SELECT min(valuenum) FROM chartevents e WHERE e.hadm_id = a.hadm_id AND e.itemid = {HEART_RATE_ITEM}) AS min_hr,
       (SELECT max(valuenum) FROM chartevents e WHERE e.hadm_id = a.hadm_id AND e.itemid = {HEART_RATE_ITEM}) AS max_hr
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
"""


#: Dated events: name, table, its key, time, and what is kept as code and value.
_TIMELINE = [
    ("dob", "patients", "subject_id", "dob", "NULL", "NULL"),
    ("dod", "patients", "subject_id", "dod", "NULL", "NULL"),
    ("admittime", "admissions", "hadm_id", "admittime", "admission_type", "NULL"),
    ("dischtime", "admissions", "hadm_id", "dischtime", "NULL", "NULL"),
    ("deathtime", "admissions", "hadm_id", "deathtime", "NULL", "NULL"),
    ("intime", "icustays", "icustay_id", "intime", "first_careunit", "NULL"),
    ("outtime", "icustays", "icustay_id", "outtime", "NULL", "NULL"),
    ("chart", "chartevents", "row_id", "charttime", "itemid", "valuenum"),
    ("note", "noteevents", "row_id", "coalesce(charttime, chartdate)", "category", "NULL"),
]


def patient_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything dated about every patient in one order: by time, then kind of event, then source row.

    ``position`` counts from 1 within a patient. It comes from running totals
    over range partitions, so a patient may own any share of the events.
    """
    events = None
    for event, table, key, time, code, value in _TIMELINE:
        hadm = "NULL" if table == "patients" else "hadm_id"
        rows = read_table(spark, base_dir, table).selectExpr(
            "subject_id", f"{time} AS time", f"'{event}' AS event", f"CAST({key} AS BIGINT) AS source_id",
            f"CAST({hadm} AS BIGINT) AS hadm_id", f"CAST({code} AS STRING) AS code", f"CAST({value} AS DOUBLE) AS valuenum")
        events = rows if events is None else events.union(rows)
    placed = running_totals(events.where("time IS NOT NULL"), ["subject_id"], [F.col(c) for c in (
        "time", "event", "source_id")], [])
    return placed.select("subject_id", "position", "time", "event", "source_id", "hadm_id", "code", "valuenum")


_TIMELINE_ROWS = " UNION ALL ".join(
    f"SELECT subject_id, {time} AS time, '{event}' AS event, {key} AS source_id, "
    f"{'NULL' if table == 'patients' else 'hadm_id'} AS hadm_id, {code}::VARCHAR AS code, {value}::DOUBLE AS valuenum FROM {table}"
    for event, table, key, time, code, value in _TIMELINE)
PATIENT_TIMELINE_SQL = f"""
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY time, event, source_id) AS position,
       time, event, source_id, hadm_id, code, valuenum
FROM ({_TIMELINE_ROWS}) WHERE time IS NOT NULL
"""
