"""Hypertension models from aggregated vitals: one L2 logistic model per feature set.

The wide feature table is built and written once, then all feature sets are
fitted together in passes over the stored table: each set drops its own
incomplete rows, fits min-max statistics on its training rows, fits
``0.5|w|^2 + 3 * sum log-loss`` and scores its test rows at the strict 0.4
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.operators.cohort import all_present
from bedside.operators.features import fit_min_max_sets, wide_item_stats
from bedside.operators.linear import LinearModel, fit_logistic_sets
from bedside.operators.metrics import f_score, roc_auc, roc_curve
from bedside.plans.vitals import vitals_features
from bedside.presets import HYPERTENSION_CODES, HYPERTENSION_FEATURE_SETS, VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.sinks import write_table
from bedside.sources.tables import read_table

VITALS_C = 3.0
VITALS_THRESHOLD = 0.4


@dataclass
class FeatureSetFit:
    name: str
    model: LinearModel
    scores: DataFrame


def fit_feature_sets(features: DataFrame, names: Sequence[str] = tuple(HYPERTENSION_FEATURE_SETS)) -> list[FeatureSetFit]:
    """Fit the named feature sets over the stored feature table in shared passes, and score their test rows."""
    sets = {name: HYPERTENSION_FEATURE_SETS[name] for name in names}
    labelled = features.where(F.col("hypertension").isin(0, 1))
    train = labelled.where(F.col("train") == 1)
    models = fit_logistic_sets(train, sets, "hypertension", C=VITALS_C, scalers=fit_min_max_sets(train, sets))
    fits = []
    for name, cols in sets.items():
        test = labelled.where(all_present(cols) & (F.col("train") == 0))
        scores = models[name].score(test, threshold=VITALS_THRESHOLD).select(
            F.lit(name).alias("feature_set"), "hadm_id", "hypertension", "probability", "prediction")
        fits.append(FeatureSetFit(name, models[name], scores))
    return fits


def fit_all_sets(spark: SparkSession, base_dir: str, output_dir: str) -> tuple[list[FeatureSetFit], DataFrame]:
    features = write_table(vitals_features(read_table(spark, base_dir, "hypertension_charts"),
                                           read_table(spark, base_dir, "hypertension_patients")),
                           f"{output_dir}/features")
    fits = fit_feature_sets(features)
    LinearModel.save_all(spark, {fit.name: fit.model for fit in fits}, f"{output_dir}/models")
    scores = fits[0].scores
    for fit in fits[1:]:
        scores = scores.unionByName(fit.scores)
    return fits, write_table(scores, f"{output_dir}/scores")


def set_metrics(spark: SparkSession, fits: list[FeatureSetFit], scores: DataFrame) -> DataFrame:
    """n_train, n_test, AUC and positive-class F-score per feature set."""
    trained = spark.createDataFrame([(f.name, f.model.n_train) for f in fits], "feature_set string, n_train bigint")
    counts = scores.groupBy("feature_set").agg(F.count(F.lit(1)).alias("n_test"))
    auc = roc_auc(scores, "hypertension", "probability", ["feature_set"]).select("feature_set", "auc")
    f1 = f_score(scores, "hypertension", "prediction", ["feature_set"])
    out = trained.join(counts, on="feature_set", how="left").join(auc, on="feature_set", how="left").join(
        f1, on="feature_set", how="left")
    return out.select("feature_set", "n_train", F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
                      "auc", F.coalesce(F.col("f1"), F.lit(0.0)).alias("f1"))


def hypertension_vitals_models(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit, persist and evaluate one model per vital feature set."""
    out = output_dir or work_path(spark, "hypertension_vitals")
    fits, scores = fit_all_sets(spark, base_dir, out)
    return write_table(set_metrics(spark, fits, scores), f"{out}/metrics")


def hypertension_vitals_scores(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test-admission probabilities and predictions for each feature set."""
    return fit_all_sets(spark, base_dir, output_dir or work_path(spark, "hypertension_vitals"))[1]


def hypertension_vitals_roc(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """ROC points per feature set on test admissions."""
    _, scores = fit_all_sets(spark, base_dir, output_dir or work_path(spark, "hypertension_vitals"))
    return roc_curve(scores, "hypertension", "probability", ["feature_set"]).select(
        "feature_set", "threshold", "fpr", "tpr")


def plausible_values(events: DataFrame, charts: DataFrame) -> DataFrame:
    """``events`` with NULL for each value outside the range that ``charts`` has of its item; no row is lost."""
    ranges = charts.where(F.col("itemid").isin(list(VITAL_ITEMS))).groupBy("itemid").agg(
        F.min("valuenum").alias("_least"), F.max("valuenum").alias("_most"))
    known = events.join(F.broadcast(ranges), on="itemid", how="left")
    value = F.when(F.col("valuenum").between(F.col("_least"), F.col("_most")), F.col("valuenum"))
    return known.withColumn("valuenum", value).drop("_least", "_most")


def uncoded_hypertension_review(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Likely hypertension that no diagnosis code names, for every charted admission with all vital features.

    ``hadm_id, probability, coded, review``: the probability of the model of all
    vital features, whether a hypertension code exists, and whether to look at
    the admission again. Without training rows of both classes there are no rows.
    """
    out = output_dir or work_path(spark, "uncoded_hypertension")
    charts = read_table(spark, base_dir, "hypertension_charts")
    cohort = write_table(vitals_features(charts, read_table(spark, base_dir, "hypertension_patients")), f"{out}/cohort")
    columns = HYPERTENSION_FEATURE_SETS["all"]
    classes = cohort.where(all_present(columns) & (F.col("train") == 1) & F.col("hypertension").isin(0, 1))
    if classes.select("hypertension").distinct().count() < 2:
        return spark.createDataFrame([], "hadm_id long, probability double, coded int, review int")
    model = fit_feature_sets(cohort, ["all"])[0].model
    model.save(spark, f"{out}/model")
    events = plausible_values(read_table(spark, base_dir, "chartevents").select("hadm_id", "itemid", "valuenum"), charts)
    wide = wide_item_stats(events, "hadm_id", "itemid", "valuenum", VITAL_ITEMS, min_rows=2).where(all_present(columns))
    codes = read_table(spark, base_dir, "diagnoses_icd").where(F.left("icd9_code", F.lit(3)).isin(HYPERTENSION_CODES))
    coded = codes.select("hadm_id", F.lit(1).alias("coded")).distinct()
    scored = model.score(wide, threshold=VITALS_THRESHOLD).join(coded, on="hadm_id", how="left").fillna(0, ["coded"])
    review = ((F.col("prediction") == 1) & (F.col("coded") == 0)).cast("int")
    return write_table(scored.select("hadm_id", "probability", "coded", review.alias("review")), f"{out}/review")
