"""Declared schemas of the hospital tables and analysis extracts.

Reading with a declared schema keeps column types stable whatever the files
hold, and lets the scan prune columns and push filters without inference.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from bedside.presets import BINARY_FEATURES, SCALED_FEATURES

_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
          "timestamp": TimestampNTZType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


PATIENTS = _schema("subject_id bigint, gender string, dob timestamp, dod timestamp, expire_flag int")
ADMISSIONS = _schema(
    "hadm_id bigint, subject_id bigint, admittime timestamp, dischtime timestamp, deathtime timestamp,"
    " admission_type string, insurance string, language string, religion string, marital_status string,"
    " ethnicity string, hospital_expire_flag int")
ICUSTAYS = _schema("icustay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string,"
                   " intime timestamp, outtime timestamp")
DIAGNOSES_ICD = _schema("row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string")
D_ICD_DIAGNOSES = _schema("row_id bigint, icd9_code string, short_title string, long_title string")
CHARTEVENTS = _schema(
    "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid int, charttime timestamp,"
    " storetime timestamp, cgid int, value string, valuenum double, valueuom string, warning int, error int")
NOTEEVENTS = _schema(
    "row_id bigint, subject_id bigint, hadm_id bigint, chartdate timestamp, charttime timestamp,"
    " category string, description string, iserror int, text string")
ADULT_ICU = StructType(
    [StructField(n, LongType(), True) for n in ("icustay_id", "subject_id", "hadm_id")]
    + [StructField(n, IntegerType(), True) for n in ["train", "mort_icu"] + BINARY_FEATURES]
    + [StructField(n, DoubleType(), True) for n in SCALED_FEATURES])
ADULT_NOTES = _schema("icustay_id bigint, train int, mort_icu int, chartext string")
HYPERTENSION_PATIENTS = _schema("hadm_id bigint, hypertension int, train int")
HYPERTENSION_CHARTS = _schema("hadm_id bigint, itemid int, charttime timestamp, valuenum double")

SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "chartevents": CHARTEVENTS,
    "noteevents": NOTEEVENTS,
    "adult_icu": ADULT_ICU,
    "adult_notes": ADULT_NOTES,
    "hypertension_patients": HYPERTENSION_PATIENTS,
    "hypertension_charts": HYPERTENSION_CHARTS,
}
