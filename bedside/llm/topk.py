"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are ordered so that similar ones are near each other and cut into
blocks. Each block keeps the largest and smallest value of every component and
a forward index of its vectors. From those extremes follows the highest score
that a block can hold for a query. Every task takes the blocks in the order of
these bounds, and leaves a query alone once the next bound falls below the
lowest score that still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored
from bedside.session import work_path
from bedside.sources.sinks import write_table

LOWEST = -(1 << 62)


def integer_codes(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def build_blocks(vectors: DataFrame, width: int, block: int = 512) -> DataFrame:
    """One row per block of (vec_id, codes): ``ids`` in ascending order, ``codes``, ``highest`` and ``lowest``."""
    strongest = F.array_max(F.transform("codes", lambda x, at: F.struct(
        F.abs(x).alias("size"), at.alias("at"), (x < 0).alias("negative"))))
    ordered = vectors.repartitionByRange(strongest["at"], strongest["negative"], strongest["size"], "vec_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["codes"], width)
            top = np.abs(matrix).argmax(axis=1) if width else np.zeros(len(batch), dtype=int)
            order = np.lexsort([np.sign(matrix[np.arange(len(batch)), top]), top]) if width else np.arange(len(batch))
            for at in range(0, len(batch), block):
                rows = order[at:at + block]
                rows = rows[np.argsort(batch["vec_id"].to_numpy()[rows], kind="stable")]
                part = matrix[rows]
                yield pd.DataFrame({"ids": [batch["vec_id"].to_numpy()[rows]], "codes": [part.ravel()],
                                    "highest": [part.max(axis=0)], "lowest": [part.min(axis=0)]})

    return ordered.select("vec_id", "codes").mapInPandas(
        cut, "ids array<long>, codes array<double>, highest array<double>, lowest array<double>")


def best_scores(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    order = np.lexsort([ids, -scores], axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def search_blocks(blocks: pd.DataFrame, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and vector ids of each query among some blocks; ``LOWEST`` fills rows with fewer.

    ``least`` is a score known to be reached ``k`` times for the query; lower ones don't count.
    """
    scores = np.full((len(ids), k), LOWEST, dtype=np.int64)
    found = np.full((len(ids), k), np.iinfo(np.int64).max)
    bounds = (np.maximum(queries, 0) @ np.stack(blocks["highest"]).T
              + np.minimum(queries, 0) @ np.stack(blocks["lowest"]).T)
    order = np.argsort(-bounds, axis=1)
    for turn in range(len(blocks)):
        bound = np.take_along_axis(bounds, order[:, turn:turn + 1], axis=1)[:, 0]
        open_ = np.flatnonzero(bound >= np.maximum(scores[:, -1], least))
        if not len(open_):
            break
        for block in np.unique(order[open_, turn]):
            rows = open_[order[open_, turn] == block]
            members = np.asarray(blocks["ids"].iloc[block])
            values = queries[rows] @ np.asarray(blocks["codes"].iloc[block]).reshape(len(members), -1).T
            values = np.where(members[None, :] == ids[rows, None], LOWEST, values.astype(np.int64))
            better = (values >= np.maximum(scores[rows, -1], least[rows])[:, None]).any(axis=1)
            rows, values = rows[better], values[better]
            if values.shape[1] > k:
                # Members are in ascending order, so taking k above a cut and the first at it keeps ties right.
                cut = np.partition(values, -k, axis=1)[:, -k][:, None]
                rank = np.where(values > cut, 0, np.where(values == cut, 1, 2)).astype(np.int8)
                pick = np.argsort(rank, axis=1, kind="stable")[:, :k]
                values, members = np.take_along_axis(values, pick, axis=1), members[pick]
            else:
                members = np.broadcast_to(members, values.shape)
            scores[rows], found[rows] = best_scores(np.hstack([scores[rows], values]), np.hstack([found[rows], members]), k)
    return scores, found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, batch: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with ``vectors``.

    Both tables hold (vec_id, codes) with whole numbers; queries need not be
    among the vectors. Rows with a NULL id or vector take no part, and repeated
    rows count once. Vectors with the query's id are its own and not matched;
    ties go to the smaller id. The queries go to the tasks about ``batch`` at a
    time, each time over all blocks, and their matches are written before the
    next ones follow.
    """
    vectors = stored(vectors.where("vec_id is not null and codes is not null").distinct(), "vectors")
    asked = queries.where("vec_id is not null and codes is not null").distinct()
    batches = max(1, -(-asked.count() // batch))
    asked = stored(asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(batches))), "queries")
    sizes = vectors.select("codes").union(asked.select("codes"))
    width = sizes.agg(F.coalesce(F.max(F.size("codes")), F.lit(0))).first()[0]
    blocks = stored(build_blocks(vectors, width), "blocks")
    known = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(1024).toPandas()
    known_ids, known = known["vec_id"].to_numpy(dtype=np.int64), _matrix(known["codes"], width)
    written = work_path(vectors.sparkSession, "matches")
    for part in range(batches):
        rows = asked.where(F.col("part") == part).select("vec_id", "codes").toPandas()
        ids, matrix = rows["vec_id"].to_numpy(dtype=np.int64), _matrix(rows["codes"], width)
        least = reached(matrix, ids, known, known_ids, k)

        def search(frames: Iterator[pd.DataFrame], ids: np.ndarray = ids, matrix: np.ndarray = matrix,
                   least: np.ndarray = least) -> Iterator[pd.DataFrame]:
            for frame in frames:
                scores, found = search_blocks(frame, ids, matrix, least, k)
                kept = (scores != LOWEST) & (scores >= least[:, None])
                yield pd.DataFrame({"query_id": np.repeat(ids, k)[kept.ravel()], "vec_id": found[kept],
                                    "score": scores[kept]})

        hits = blocks.mapInPandas(search, "query_id long, vec_id long, score long")
        write_table(hits, f"{written}/part={part}")
    found = vectors.sparkSession.read.parquet(written)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def reached(queries: np.ndarray, ids: np.ndarray, known: np.ndarray, known_ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th best score of each query among some vectors, a floor for its best among all of them."""
    if len(known_ids) <= k or len(np.unique(known_ids)) < len(known_ids):
        return np.full(len(ids), LOWEST, dtype=np.int64)
    values = np.where(ids[:, None] == known_ids, LOWEST, (queries @ known.T).astype(np.int64))
    return np.partition(values, -k, axis=1)[:, -k]


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five best matches, among all embeddings, of those whose id is divisible by ``every``."""
    vectors = corpus_table(spark, base_dir, "embeddings").select("vec_id", integer_codes("embedding").alias("codes"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0))
