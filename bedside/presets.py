"""Clinical constants shared by the jobs: feature lists, chart item codes, keywords, stop words."""

from __future__ import annotations

# Binary indicator columns of the tabular mortality extract; they enter the model unscaled.
BINARY_FEATURES = [
    "first_hosp_stay", "first_icu_stay", "adult_icu",
    "eth_asian", "eth_black", "eth_hispanic", "eth_other", "eth_white",
    "admType_ELECTIVE", "admType_EMERGENCY", "admType_NEWBORN", "admType_URGENT",
]

# First-day vital signs; each appears as <vital>_min, <vital>_max and <vital>_mean.
VITALS = ["heartrate", "sysbp", "diasbp", "meanbp", "resprate", "tempc", "spo2", "glucose"]
VITAL_FEATURES = [f"{v}_{s}" for v in VITALS for s in ("min", "max", "mean")]

# Laboratory values of the tabular mortality extract.
LAB_FEATURES = [
    "aniongap", "albumin", "bicarbonate", "bilirubin", "creatinine", "chloride", "glucose",
    "hematocrit", "hemoglobin", "lactate", "magnesium", "phosphate", "platelet", "potassium",
    "ptt", "inr", "pt", "sodium", "bun", "wbc",
]

# The 45 continuous features that are scaled before model fitting.
SCALED_FEATURES = ["age"] + VITAL_FEATURES + LAB_FEATURES
# All 57 model features, in extract order.
MORTALITY_FEATURES = BINARY_FEATURES + SCALED_FEATURES

# Chart item codes of the four vital signs used for hypertension, with their feature names.
VITAL_ITEMS = {220045: "heartrate", 220210: "rbpm", 220277: "spo2", 220181: "bpmm"}
HEART_RATE_ITEM = 220045

# Chart item codes of each first-day vital sign in the mortality extract; temperature is charted in Fahrenheit.
EXTRACT_VITALS = [
    ("heartrate", [220045]), ("sysbp", [220050, 220179]), ("diasbp", [220051, 220180]), ("meanbp", [220052, 220181]),
    ("resprate", [220210, 224690]), ("tempc", [223761]), ("spo2", [220277]), ("glucose", [220621]),
]
ETHNICITIES = ["asian", "black", "hispanic", "white"]
ADMISSION_TYPES = ["ELECTIVE", "EMERGENCY", "NEWBORN", "URGENT"]
# First three characters of the ICD-9 codes of hypertensive disease.
HYPERTENSION_CODES = ["401", "402", "403", "404", "405"]
VITAL_STATS = ("min", "max", "mean")

# Hypertension feature sets: each vital alone, then all twelve columns.
HYPERTENSION_FEATURE_SETS = {
    **{name: [f"{name}_{s}" for s in VITAL_STATS] for name in VITAL_ITEMS.values()},
    "all": [f"{name}_{s}" for name in VITAL_ITEMS.values() for s in VITAL_STATS],
}

# Keywords whose related terms the topic report looks up.
TOPIC_KEYWORDS = ["respiratory", "vomiting", "urine", "pulse"]
TOPIC_COUNTS = (20, 50, 100)
DISCHARGE_SUMMARY = "Discharge summary"

# English stop words (153 words), matched exactly against tokens.
STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these those
am is are was were be been being have has had having do does did doing a an the and but if or because
as until while of at by for with about against between into through during before after above below to
from up down in out on off over under again further then once here there when where why how all any
both each few more most other some such no nor not only own same so than too very s t can will just don
should now d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
shouldn wasn weren won wouldn
""".split()

# Placeholder values that bedside devices and manual entry leave in numeric chart values.
SENTINEL_VALUES = [-1.0, 0.0, 9999.0, 999999.0]
# A chart row stored more than this many hours after it was charted counts as late.
LATE_HOURS = 24
