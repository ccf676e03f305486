"""Language identification by the nearest of several centroids per language.

A text is the vector of its hashed letter trigrams, weighted by TF-IDF and
normalised. The training texts of each language are clustered on the sphere,
so that a language may have several centroids; a text gets the language of the
centroid with the largest cosine, and is marked as rejected where even that one
is farther away than nearly all training texts were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, fold, stored

WIDTH = 4096
UNDETERMINED = "und"
#: ASCII letters lower-cased, other ASCII as spaces, bytes of further characters kept.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed byte trigrams, one row a text; trigrams do not cross texts."""
    counts = np.zeros((len(texts), WIDTH), dtype=np.float32)
    for row, text in enumerate(texts):
        raw = np.frombuffer(b" " + (text or "").lower().encode().translate(_LETTERS) + b" ", dtype=np.uint8)
        codes = raw.astype(np.uint32)
        grams = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        counts[row] = np.bincount(grams[codes[1:-1] != 32], minlength=WIDTH)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, begun at points far from each other."""
    centres = [vectors[0]]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[int(np.argmin((vectors @ np.array(centres).T).max(axis=1)))])
    found = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(axis=1)
        found = _unit(np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else found[c]
                                for c in range(len(found))]))
    return found


@dataclass(frozen=True)
class LanguageCentroids:
    """``centroids`` and their languages; ``floor`` is the least usual cosine of each language."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floor: np.ndarray

    def predict(self, text: str, batch: int = 200) -> Column:
        """Struct of ``lang``, ``score`` (cosine) and ``rejected`` for a text column."""
        model = self

        @F.pandas_udf("lang string, score double, rejected boolean")
        def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows, out = texts.tolist(), [pd.DataFrame({"lang": [], "score": [], "rejected": []})]
                for at in range(0, len(rows), batch):
                    vectors = _unit(trigram_counts(rows[at:at + batch]) * model.idf)
                    cosine = vectors @ model.centroids.T
                    best = cosine.argmax(axis=1)
                    score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0.0, 1.0)
                    out.append(pd.DataFrame({"lang": [model.languages[b] for b in best], "score": score,
                                             "rejected": score < model.floor[best]}))
                yield pd.concat(out[1:] or out, ignore_index=True)

        return nearest(F.col(text))


def _document_frequency(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each trigram, over all rows."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WIDTH + 1)
        for batch in batches:
            rows = batch["text"].tolist()
            for at in range(0, len(rows), 200):
                total[:WIDTH] += (trigram_counts(rows[at:at + 200]) > 0).sum(axis=0)
            total[WIDTH] += len(rows)
        yield pd.DataFrame({"gram": np.arange(WIDTH + 1), "n": total})

    found = np.zeros(WIDTH + 1)
    for row in texts.mapInPandas(partial, "gram int, n double").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        found[row.gram] = row.n
    return int(found[WIDTH]), found[:WIDTH]


def fit_languages(docs: DataFrame, clusters: int = 3, sample: int = 400) -> LanguageCentroids | None:
    """Fit on the rows of ``docs`` (doc_id, text, lang) with a text and a language; None if there are none.

    Document frequencies cover all rows. Centroids are clustered from about
    ``sample`` texts of each language, picked by a hash of id and text.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    n, frequency = _document_frequency(known.select("text"))
    if not n:
        return None
    idf = (np.log((1.0 + n) / (1.0 + frequency)) + 0.1).astype(np.float32)
    # Written, the table of languages has a known size, so the join filters texts before any are shuffled.
    counts = stored(docs.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("_n")), "languages")
    drawn = known.join(counts, on="lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < (1 << 30) * F.lit(float(sample)) / F.col("_n"))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(trigram_counts(rows.sort_values(["doc_id", "text"])["text"].tolist()) * idf)
        found = cluster(vectors, clusters)
        floor = float(np.quantile((vectors @ found.T).max(axis=1), 0.01))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found.astype(float)), "floor": floor})

    rows = drawn.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<double>, floor double").collect()
    rows.sort(key=lambda r: r.lang)
    return LanguageCentroids(idf, [r.lang for r in rows], np.array([r.centroid for r in rows], dtype=np.float32),
                             np.array([r.floor for r in rows])) if rows else None


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, rejected``.

    Texts that are NULL or have no letter are ``und`` with score 0. The model
    is fitted outside fold 2 of 4.
    """
    docs = corpus_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    guess = model.predict("text") if model else unknown
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        written.alias("written"), guess.alias("guess"))
    best = F.when(F.col("written"), F.col("guess")).otherwise(unknown)
    return found.select("doc_id", "held_out", best["lang"].alias("lang_pred"), best["score"].alias("score"),
                        best["rejected"].alias("rejected"))
