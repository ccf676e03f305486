"""Size of every training set that the mortality and hypertension models use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.cohort import dataset_shape
from bedside.plans.vitals import feature_set_complete_cases
from bedside.presets import HYPERTENSION_FEATURE_SETS, MORTALITY_FEATURES
from bedside.sources.schemas import ADULT_NOTES
from bedside.sources.tables import read_table


def training_set_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``training_set, n_rows, n_columns`` of the tabular, text and hypertension training sets.

    The hypertension sets count the admissions that are complete in the set's
    features and the label; the label is not among the columns.
    """
    def shape(table: str, columns: list[str], name: str) -> DataFrame:
        rows = dataset_shape(read_table(spark, base_dir, table).where(F.col("train") == 1), columns)
        return rows.select(F.lit(name).alias("training_set"), "n_rows", F.col("n_cols").alias("n_columns"))

    sizes = F.create_map(*[F.lit(x) for name, cols in HYPERTENSION_FEATURE_SETS.items() for x in (name, len(cols))])
    vitals = feature_set_complete_cases(spark, base_dir).where(F.col("split") == "train").select(
        F.col("feature_set").alias("training_set"), F.col("n_complete").alias("n_rows"),
        sizes[F.col("feature_set")].alias("n_columns"))
    return shape("adult_icu", MORTALITY_FEATURES, "tabular").unionByName(
        shape("adult_notes", ADULT_NOTES.names, "text")).unionByName(vitals)
