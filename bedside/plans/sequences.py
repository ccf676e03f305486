"""Per-signal recurrent hypertension models over standardised vital sequences, and their reports.

One model per vital item is trained on the training split's sequences and
scored on the test split. Scores stay keyed by admission, so metrics never
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions.columns import apply_threshold
from bedside.operators.metrics import f_score, roc_auc, roc_curve
from bedside.operators.sequence import SequenceModel, fit_sequence_classifiers
from bedside.plans.hypertension import fit_all_sets, set_metrics
from bedside.plans.mortality import fit_tabular_model, text_model
from bedside.plans.vitals import hypertension_vital_sequences
from bedside.presets import VITAL_ITEMS
from bedside.session import work_path
from bedside.sources.sinks import write_table
from bedside.sources.tables import read_table

SEQUENCE_THRESHOLD = 0.5


def train_item_models(spark: SparkSession, base_dir: str, output_dir: str, epochs: int = 5, batch_size: int = 1,
                      seed: int = 0) -> tuple[dict[int, SequenceModel], DataFrame, DataFrame]:
    """Train and persist one model per item; returns models, stored sequences and stored test scores."""
    seqs = write_table(hypertension_vital_sequences(spark, base_dir), f"{output_dir}/sequences")
    trained = fit_sequence_classifiers(seqs.where(F.col("train") == 1), "itemid", ["hadm_id"], "hypertension",
                                       epochs=epochs, batch_size=batch_size, seed=seed)
    models, nothing = {}, seqs.where(F.lit(False)).select("hadm_id", "itemid", "hypertension")
    scores = [nothing.withColumns({"probability": F.lit(0.0), "signal": F.lit("")})]
    for code, name in VITAL_ITEMS.items():
        if str(code) not in trained:
            continue
        model = trained[str(code)]
        model.save(spark, f"{output_dir}/models/{name}")
        models[code] = model
        item = seqs.where((F.col("itemid") == code) & (F.col("train") == 0))
        scored = model.score(item, ["hadm_id", "itemid", "hypertension"])
        scores.append(scored.withColumn("signal", F.lit(name)))
    out = scores[0]
    for s in scores[1:]:
        out = out.unionByName(s)
    out = out.withColumn("prediction", apply_threshold("probability", SEQUENCE_THRESHOLD))
    return models, seqs, write_table(out, f"{output_dir}/scores")


def sequence_metrics(spark: SparkSession, models: dict[int, SequenceModel], scores: DataFrame) -> DataFrame:
    trained = spark.createDataFrame([(VITAL_ITEMS[c], c, m.n_train) for c, m in models.items()],
                                    "signal string, itemid int, n_train bigint")
    counts = scores.groupBy("signal").agg(F.count(F.lit(1)).alias("n_test"))
    auc = roc_auc(scores, "hypertension", "probability", ["signal"]).select("signal", "auc")
    f1 = f_score(scores, "hypertension", "prediction", ["signal"])
    return (trained.join(counts, on="signal", how="left").join(auc, on="signal", how="left")
            .join(f1, on="signal", how="left")
            .select("signal", "itemid", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    "auc", F.coalesce("f1", F.lit(0.0)).alias("f1")))


def hypertension_sequence_models(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Held-out AUC and F-score of one recurrent classifier per vital item."""
    out = output_dir or work_path(spark, "hypertension_sequences")
    models, _, scores = train_item_models(spark, base_dir, out)
    return write_table(sequence_metrics(spark, models, scores), f"{out}/metrics")


def hypertension_sequence_roc(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """ROC curve of each recurrent classifier on the test admissions."""
    out = output_dir or work_path(spark, "hypertension_sequence_roc")
    _, _, scores = train_item_models(spark, base_dir, out)
    return roc_curve(scores, "hypertension", "probability", ["signal"]).select("signal", "threshold", "fpr", "tpr")


def sequence_model_persistence(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save each trained model as a table, reload it, and compare test scores of both copies."""
    out = output_dir or work_path(spark, "sequence_persistence")
    models, seqs, scores = train_item_models(spark, base_dir, out)
    rows = [scores.where(F.lit(False)).select("hadm_id", F.col("probability").alias("reloaded"), "signal")]
    for code, name in VITAL_ITEMS.items():
        if code not in models:
            continue
        reloaded = SequenceModel.load(spark, f"{out}/models/{name}")
        again = reloaded.score(seqs.where((F.col("itemid") == code) & (F.col("train") == 0)), ["hadm_id"])
        rows.append(again.withColumnRenamed("probability", "reloaded").withColumn("signal", F.lit(name)))
    reloaded = rows[0]
    for r in rows[1:]:
        reloaded = reloaded.unionByName(r)
    both = scores.select("signal", "hadm_id", "probability").join(reloaded, on=["signal", "hadm_id"], how="full")
    return both.groupBy("signal").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.max(F.abs(F.col("probability") - F.col("reloaded"))).alias("max_abs_diff"),
        F.count_if(F.col("probability").isNull() | F.col("reloaded").isNull()).alias("n_unmatched"))


def model_fit_diagnostics(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Iterations of every logistic fit and per-epoch loss and accuracy of every sequence model."""
    out = output_dir or work_path(spark, "fit_diagnostics")
    rows = []
    tabular = fit_tabular_model(read_table(spark, base_dir, "adult_icu"))
    rows.append(("logistic", "tabular_mortality", None, tabular.iterations, tabular.objective_history[-1], None))
    text = text_model(read_table(spark, base_dir, "adult_notes"))
    rows.append(("logistic", "text_mortality", None, text.iterations, text.loss, None))
    fits, _ = fit_all_sets(spark, base_dir, f"{out}/vitals")
    for f in fits:
        rows.append(("logistic", f"vitals_{f.name}", None, f.model.iterations, f.model.objective_history[-1], None))
    models, _, _ = train_item_models(spark, base_dir, f"{out}/sequences")
    for code, m in models.items():
        for epoch, loss, acc in m.history:
            rows.append(("sequence", f"sequence_{VITAL_ITEMS[code]}", epoch, None, loss, acc))
    return spark.createDataFrame(rows, "kind string, model string, epoch int, iterations int, loss double, "
                                       "accuracy double")


def hypertension_study(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Aggregated-vitals models and per-item sequence models, with AUC and F-score for each."""
    out = output_dir or work_path(spark, "hypertension_study")
    fits, scores = fit_all_sets(spark, base_dir, f"{out}/vitals")
    vitals = set_metrics(spark, fits, scores).select(
        F.lit("aggregated_vitals").alias("family"), F.col("feature_set").alias("model"), "n_train", "n_test",
        "auc", "f1")
    models, _, seq_scores = train_item_models(spark, base_dir, f"{out}/sequences")
    seqs = sequence_metrics(spark, models, seq_scores).select(
        F.lit("sequence").alias("family"), F.col("signal").alias("model"), "n_train", "n_test", "auc", "f1")
    return write_table(vitals.unionByName(seqs), f"{out}/metrics")
