"""Logistic models: fitting, scoring with column expressions, influence rankings.

Objectives are stated in summed form, ``penalty + C * sum of log-losses``.
Models of a few hundred named columns are fitted by Newton steps: one pass over
the rows sums the gradient and second moments of every model at once, and only
these sums reach the driver. The sparse L1 text model is fitted with MLlib, which
minimises the mean loss plus ``regParam * penalty``; dividing by ``C * n``
gives ``regParam = 1 / (C * n)`` with standardisation off.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.functions.columns import apply_threshold, logistic
from bedside.operators.features import ColumnStats, apply_scaler, scaled_column


@dataclass
class LinearModel:
    """A fitted dense logistic model over named columns, with its training scaler."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    n_train: int
    iterations: int
    scaler: ColumnStats | None = None
    objective_history: list[float] = field(default_factory=list)

    def margin(self) -> Column:
        out = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            out = out + F.col(name) * F.lit(float(w))
        return out

    def score(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Adds ``probability`` and ``prediction`` (probability strictly above ``threshold``)."""
        scaled = apply_scaler(df, self.scaler, fill_undefined=0.0) if self.scaler else df
        prob = logistic(self.margin())
        return (scaled.withColumn("probability", prob)
                .withColumn("prediction", apply_threshold("probability", threshold)))

    def coefficient_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.features, [float(w) for w in self.coefficients])),
                                     "feature string, coef double")

    def _parts(self) -> list[tuple]:
        rows = [("coef", f, float(w), None) for f, w in zip(self.features, self.coefficients)]
        rows.append(("intercept", "", float(self.intercept), None))
        rows.append(("meta", "n_train", float(self.n_train), None))
        rows.append(("meta", "iterations", float(self.iterations), None))
        if self.scaler:
            rows += [(f"scale_{self.scaler.kind}", f, a, b) for f, (a, b) in self.scaler.stats.items()]
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Store weights, intercept and scaler as one small Parquet table."""
        spark.createDataFrame(self._parts(), "part string, name string, a double, b double").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def save_all(spark: SparkSession, models: Mapping[str, "LinearModel"], path: str) -> None:
        """Store several models in one job; each can be loaded from its folder ``<path>/model=<name>``."""
        rows = [(name, *part) for name, model in models.items() for part in model._parts()]
        spark.createDataFrame(rows, "model string, part string, name string, a double, b double").coalesce(
            1).write.partitionBy("model").mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        rows = spark.read.parquet(path).collect()
        coefs = [(r["name"], r["a"]) for r in rows if r["part"] == "coef"]
        meta = {r["name"]: r["a"] for r in rows if r["part"] == "meta"}
        scale = [r for r in rows if r["part"].startswith("scale_")]
        scaler = ColumnStats(scale[0]["part"][6:], {r["name"]: (r["a"], r["b"]) for r in scale}) if scale else None
        intercept = next(r["a"] for r in rows if r["part"] == "intercept")
        return LinearModel([c for c, _ in coefs], [w for _, w in coefs], intercept, int(meta["n_train"]),
                           int(meta["iterations"]), scaler)


def logistic_estimator(n_rows: int, C: float, penalty: str, fit_intercept: bool, max_iter: int, tol: float,
                       features_col: str = "features", label_col: str = "label") -> LogisticRegression:
    """An MLlib estimator minimising ``penalty(w) + C * sum of log-losses`` over ``n_rows`` rows."""
    if n_rows <= 0:
        raise ValueError("no training rows")
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=1.0 / (C * n_rows),
                              elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
                              fitIntercept=fit_intercept, maxIter=max_iter, tol=tol, family="binomial")


def _training_columns(train: DataFrame, sets: Mapping[str, Sequence[str]], label: str,
                      scalers: Mapping[str, ColumnStats]) -> DataFrame:
    """The 0/1 label and the scaled features, set after set; missing values are NULL."""
    columns = [F.col(label).cast("double").alias("label")]
    for name, features in sets.items():
        for c in features:
            value = F.col(c).cast("double")
            if name in scalers and c in scalers[name].stats:
                value = F.when(value.isNotNull(), F.coalesce(scaled_column(c, scalers[name]), F.lit(0.0)))
            columns.append(value.alias(f"x{len(columns)}"))
    return train.where(F.col(label).isin(0, 1)).select(*columns)


def _loss_sums(rows: DataFrame, spans: Mapping[str, tuple[int, int]], weights: Mapping[str, np.ndarray]
               ) -> dict[str, np.ndarray]:
    """For each set, summed over its rows: count, positives, log-loss, gradient and second moments, in one pass."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {name: 0.0 for name in weights}
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            for name, w in weights.items():
                x = values[:, slice(*spans[name])]
                known = ~np.isnan(x).any(axis=1)
                x, y = np.c_[x[known], np.ones(known.sum())], values[known, 0]
                z = x @ w
                p = np.exp(-np.logaddexp(0, -z))
                moments = x.T @ (x * (p * (1 - p))[:, None])
                totals[name] += np.r_[len(y), y.sum(), (np.logaddexp(0, z) - y * z).sum(), x.T @ (p - y), moments.ravel()]
        for name, total in totals.items():
            if np.ndim(total):
                yield pd.DataFrame({"name": name, "cell": np.arange(len(total)), "value": total})

    sums = {name: np.zeros(3 + len(w) + len(w) ** 2) for name, w in weights.items()}
    cells = rows.mapInPandas(partial, "name string, cell int, value double").groupBy("name", "cell").agg(F.sum("value"))
    for name, cell, value in cells.collect():
        sums[name][cell] = value
    return sums


def fit_logistic_sets(train: DataFrame, sets: Mapping[str, Sequence[str]], label: str, C: float = 1.0,
                      scalers: Mapping[str, ColumnStats] | None = None, max_iter: int = 100,
                      tol: float = 1e-9) -> dict[str, LinearModel]:
    """One logistic model for each named set of feature columns, minimising ``|w|^2 / 2 + C * sum of log-losses``.

    A set is fitted on the rows of ``train`` with a label of 0 or 1 and every
    column of the set present, scaled by its entry of ``scalers`` (undefined
    scales give 0). The intercept is not penalised. All sets share their
    passes over the rows, so the number of jobs is that of the slowest fit. A
    step that does not lower the objective is halved; a fit ends when the next
    step would lower it by less than ``tol``. If all labels of a set are equal, its
    coefficients are 0 and its intercept is infinite. A set without rows is an error.
    """
    scalers, spans, at = scalers or {}, {}, 1
    for name, features in sets.items():
        spans[name] = (at, at + len(features))
        at += len(features)
    rows = _training_columns(train, sets, label, scalers).persist()
    base = {name: np.zeros(len(features) + 1) for name, features in sets.items()}
    step = {name: np.zeros(len(w)) for name, w in base.items()}
    history: dict[str, list[float]] = {name: [] for name in sets}
    counts: dict[str, int] = {}
    active = set(sets)
    try:
        for _ in range(max_iter):
            sums = _loss_sums(rows, spans, {name: base[name] + step[name] for name in sorted(active)})
            for name, total in sums.items():
                n, positive, loss = total[:3]
                if n == 0:
                    raise ValueError(f"no training rows for {name}")
                counts[name] = int(n)
                if positive in (0, n):
                    base[name][-1] = np.inf if positive else -np.inf
                    history[name].append(0.0)
                    active.discard(name)
                    continue
                w = base[name] + step[name]
                penalised = np.r_[w[:-1], 0.0]
                value = (penalised @ penalised / 2 + C * loss) / (C * n)
                if history[name] and value > history[name][-1] * (1 + 1e-12):
                    step[name] = step[name] / 2
                    continue
                history[name].append(float(value))
                size = len(w)
                gradient = penalised + C * total[3:3 + size]
                curvature = C * total[3 + size:].reshape(size, size) + np.diag(np.r_[np.ones(size - 1), 0.0])
                base[name], step[name] = w, -np.linalg.solve(curvature, gradient)
                if -gradient @ step[name] < 2 * tol:
                    base[name] = w + step[name]
                    active.discard(name)
            if not active:
                break
    finally:
        rows.unpersist()
    return {name: LinearModel(list(features), base[name][:-1].tolist(), float(base[name][-1]), counts[name],
                              len(history[name]), scalers.get(name), history[name]) for name, features in sets.items()}


def rank_influence(coefs: DataFrame, name: str = "feature", k: int = 5) -> DataFrame:
    """Top ``k`` largest, smallest and nearest-zero coefficients as (kind, rank, name, coef); ties by name.

    Each list is a distributed top-k (``orderBy`` then ``limit``), so the
    coefficient table never has to be collected.
    """
    orders = {"high": [F.col("coef").desc(), F.col(name)], "low": [F.col("coef"), F.col(name)],
              "zero": [F.abs("coef"), F.col(name)]}
    parts = []
    for kind, order in orders.items():
        top = coefs.orderBy(*order).limit(k).withColumn("kind", F.lit(kind))
        parts.append(top)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(
        F.when(F.col("kind") == "high", -F.col("coef")).when(F.col("kind") == "low", F.col("coef"))
        .otherwise(F.abs("coef")), F.col(name)))
    return out.select("kind", rank.cast("int").alias("rank"), name, "coef")
