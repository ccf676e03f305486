"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every document is reduced to a few transformed statistics (word length,
character mix, repetition). Each class gets a Gaussian whose covariance is shrunk towards
the pooled one; the score is the posterior probability of the good class, from
Mahalanobis distances taken with Cholesky factors kept in the model. The fit
needs only counts, sums and products of the statistics, which add up across
tasks, so it uses every labelled document and gathers a few hundred numbers.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, fold, one_label_per_document

_PLAIN_MARKS = b".,;:'\"-?()"
_UPPER, _LOWER, _DIGITS = (s.encode() for s in (string.ascii_uppercase, string.ascii_lowercase, string.digits))
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_PLAIN_MARKS))
STATISTICS = ["word_length", "upper", "digits", "symbols", "marks", "repeats"]


def text_statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of one whole UTF-8 text; NULL counts as the empty text.

    Shares are smoothed by 40 characters or words of usual prose, so that a
    short text is not judged by a single mark.
    """
    text = text or b""
    words = text.split()

    def share(count: int, of: int, usual: float) -> float:
        return np.log((count + 40 * usual) / (of + 40))

    def held(chars: bytes, usual: float) -> float:
        return share(len(text) - len(text.translate(None, chars)), len(text), usual)

    return [np.log((len(text) + 6 * 40) / (len(words) + 40)), held(_UPPER, 0.02), held(_DIGITS, 0.002),
            held(_SYMBOLS, 0.002), held(_PLAIN_MARKS, 0.03), share(sum(map(eq, words, words[1:])), len(words), 0.01)]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors and log weights; ``log_weight`` joins prior and determinant."""

    means: np.ndarray
    whiten: np.ndarray
    log_weight: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row of statistics."""
        dens = [w - 0.5 * np.square((x - m) @ inv.T).sum(axis=1)
                for m, inv, w in zip(self.means, self.whiten, self.log_weight)]
        return 1.0 / (1.0 + np.exp(np.clip(dens[0] - dens[1], -500, 500)))

    def score(self, text: str) -> Column:
        """Score the text column ``text``, between 0 and 1."""
        model = self

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                x = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
                yield pd.Series(model.probability(x))

        return probability(F.col(text).cast("binary"))


def _moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Per class, the sum of ``z z'`` with ``z = (1, statistics)``, over all rows of (label, x)."""
    width = len(STATISTICS) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            z = np.column_stack([np.ones(len(batch)), np.stack(batch["x"])]) if len(batch) else np.zeros((0, width))
            for label in (0, 1):
                rows = z[batch["label"].to_numpy() == label]
                sums[label] += rows.T @ rows
        yield pd.DataFrame({"label": np.repeat([0, 1], width * width), "cell": np.tile(np.arange(width * width), 2),
                            "value": sums.ravel()})

    cells = labelled.mapInPandas(partial, "label int, cell int, value double")
    total = np.zeros((2, width * width))
    for row in cells.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        total[row.label, row.cell] = row.value
    return {label: total[label].reshape(width, width) for label in (0, 1)}


def fit_quality(docs: DataFrame, labels: DataFrame, pooled: float = 0.05, ridge: float = 1e-3
                ) -> QuadraticDiscriminant:
    """Fit on the documents of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    A class covariance is ``(1 - pooled)`` of its own and ``pooled`` of the
    common one, plus ``ridge`` times the common variances on the diagonal. Each
    class counts one document more than it has, placed at the common mean, so
    a class without documents, or an empty table, still gives a defined model.
    """
    statistics = F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")
    measured = docs.select("doc_id", statistics(F.col("text").cast("binary")).alias("x"))
    moments = _moments(measured.join(labels, on="doc_id").select("label", "x"))
    both = moments[0] + moments[1]
    n = max(both[0, 0], 1.0)
    centre = both[0, 1:] / n
    spread = both[1:, 1:] / n - np.outer(centre, centre)
    variances = np.diag(np.maximum(np.diag(spread), 1e-6))
    means, covariances, counts = [], [], []
    for label in (0, 1):
        own = moments[label]
        count = own[0, 0] + 1.0
        mean = (own[0, 1:] + centre) / count
        covariances.append((own[1:, 1:] + np.outer(centre, centre) + variances) / count - np.outer(mean, mean))
        means.append(mean)
        counts.append(count)
    common = (covariances[0] * counts[0] + covariances[1] * counts[1]) / sum(counts)
    whiten, weights = [], []
    for count, own in zip(counts, covariances):
        factor = np.linalg.cholesky((1 - pooled) * own + pooled * common + ridge * variances)
        whiten.append(np.linalg.inv(factor))
        weights.append(np.log(count / sum(counts)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(whiten), np.array(weights))


def training_model(docs: DataFrame, labels: DataFrame, folds: int = 5) -> QuadraticDiscriminant:
    """The model fitted outside fold 0, which stays unseen for evaluation."""
    known = one_label_per_document(labels, "quality").where(fold("doc_id", folds) != 0)
    return fit_quality(docs, known)


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    A document with a NULL id is scored too and never counts as held out.
    """
    docs = corpus_table(spark, base_dir, "documents")
    model = training_model(docs, corpus_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` scored at or above ``threshold``, with their columns unchanged."""
    return docs.where(training_model(docs, labels).score("text") >= threshold)
