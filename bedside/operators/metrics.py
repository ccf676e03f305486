"""Exact evaluation of scores: ROC curve, area under it, accuracy and F-score.

Scores are first aggregated to one row per distinct score (map-side combined),
and the running counts along the score order come from range-partitioned
running totals, so neither the ROC curve nor the AUC needs a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.operators.ordering import running_totals


def _by_score(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    valid = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    return valid.groupBy(*groups, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))


def roc_auc(df: DataFrame, label: str, score: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group, with ``n_pos`` and ``n_neg``.

    The AUC is the probability that a random positive outscores a random
    negative, a tie counting one half: the sum over distinct scores of
    ``pos * (negatives below + neg / 2)`` divided by ``P * N``. It is NULL when
    either class is absent.
    """
    groups = list(group_cols)
    agg = _by_score(df, label, score, groups)
    cum = running_totals(agg, groups, [F.col("_score")], ["_neg"])
    contrib = F.col("_pos") * ((F.col("cum__neg") - F.col("_neg")) + F.col("_neg") / 2.0)
    out = cum.groupBy(*groups).agg(F.sum(contrib).alias("_u"), F.sum("_pos").alias("n_pos"),
                                   F.sum("_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(*groups, F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str, group_cols: Sequence[str] = (),
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: ``threshold``, ``fpr``, ``tpr`` for the rule ``score >= threshold``.

    One candidate per distinct score in descending order. With
    ``drop_intermediate`` an interior candidate is dropped when its false- and
    true-positive steps from the previous candidate both equal those to the
    next one (the three points are collinear with equal spacing). The origin,
    with a NULL threshold, is added. Groups missing a class give no points.
    """
    groups = list(group_cols)
    rows = running_totals(_by_score(df, label, score, groups), groups, [F.col("_score")], ["_pos", "_neg"],
                          with_neighbours=True).where("all__pos > 0 AND all__neg > 0")
    top = F.col("position") == F.col("n_rows")
    if drop_intermediate:
        # In ascending order, a row's own counts are the step to it and those of the row before the step after it.
        same_steps = (F.col("_pos") == F.col("before__pos")) & (F.col("_neg") == F.col("before__neg"))
        rows = rows.where(top | (F.col("position") == 1) | ~same_steps)

    def rate(kind: str) -> Column:
        return (F.col(f"all_{kind}") - F.col(f"cum_{kind}") + F.col(kind)) / F.col(f"all_{kind}")

    point = F.struct(F.col("_score").cast("double").alias("threshold"), rate("_neg").alias("fpr"), rate("_pos").alias("tpr"))
    origin = F.struct(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return rows.select(*groups, F.inline(F.when(top, F.array(origin, point)).otherwise(F.array(point))))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def f_score(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """F-score of the positive class, ``2TP / (2TP + FP + FN)``; 0 when undefined."""
    tp = F.count_if((F.col(label) == 1) & (F.col(prediction) == 1))
    fp = F.count_if((F.col(label) == 0) & (F.col(prediction) == 1))
    fn = F.count_if((F.col(label) == 1) & (F.col(prediction) == 0))
    out = df.groupBy(*group_cols).agg(tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))
    denom = 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")
    f1 = F.when(denom > 0, 2.0 * F.col("_tp") / denom).otherwise(F.lit(0.0))
    return out.select(*group_cols, f1.alias("f1"))
