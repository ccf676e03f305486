"""Fitted statistics come from training rows only: rewriting test rows leaves them unchanged."""

from pyspark.sql import functions as F

from bedside.plans.notes import fit_note_idf
from bedside.plans.tabular import fit_tabular_scaler
from bedside.plans.vitals import train_item_stats
from bedside.presets import SCALED_FEATURES
from bedside.sources.tables import read_table


def test_test_rows_do_not_move_fitted_statistics(spark, sf0001):
    icu = read_table(spark, sf0001, "adult_icu")
    altered = icu.withColumns({c: F.when(F.col("train") == 0, F.col(c) * 10 + 1).otherwise(F.col(c))
                               for c in SCALED_FEATURES})
    assert fit_tabular_scaler(icu).stats == fit_tabular_scaler(altered).stats

    notes = read_table(spark, sf0001, "adult_notes")
    # Made-up replacement text for the test split.
    rewritten = notes.withColumn("chartext", F.when(F.col("train") == 0, F.lit("invented words only"))
                                 .otherwise(F.col("chartext")))
    before = sorted(tuple(r) for r in fit_note_idf(notes).collect())
    after = sorted(tuple(r) for r in fit_note_idf(rewritten).collect())
    assert before == after

    charts = read_table(spark, sf0001, "hypertension_charts")
    cohort = read_table(spark, sf0001, "hypertension_patients")
    test_ids = cohort.where("train = 0").select("hadm_id", F.lit(True).alias("_test"))
    shifted = charts.join(test_ids, on="hadm_id", how="left").withColumn(
        "valuenum", F.when(F.col("_test"), F.col("valuenum") + 1000).otherwise(F.col("valuenum"))).drop("_test")
    a = sorted(tuple(r) for r in train_item_stats(charts, cohort).collect())
    b = sorted(tuple(r) for r in train_item_stats(shifted, cohort).collect())
    assert a == b
