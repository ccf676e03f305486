"""Near-copies among embeddings: groups of equally labelled vectors whose cosine reaches a threshold.

Equal vectors are compared once. The rest is cut into blocks, and the blocks of
a label are compared pair by pair, except where the angle between two blocks
alone keeps all their vectors apart. Vectors are scaled to length 1 and rounded
to whole numbers from -127 to 127. The length of what rounding took away is
kept for every vector; with it, a product of rounded vectors bounds the cosine
from above. Only pairs that could reach the threshold are computed in double
precision. A block pair gives counts and a star per group, never all its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.llm.corpus import corpus_table, stored
from bedside.llm.vectors import equal_length

TILE = 1024
BLOCK = ("label long, block long, ids array<long>, copies array<long>, vectors binary, codes binary, "
         "scales array<double>, lost array<double>, centre array<double>, radius double")


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length 1 as 8-bit numbers, the value of one step, and the length of what rounding took away."""
    scales = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit - codes * scales[:, None], axis=1)


def linked(a: pd.Series, b: pd.Series, threshold: float) -> np.ndarray:
    """Which vectors of two blocks have a cosine of at least ``threshold``, as a matrix."""
    rows, columns = len(a["ids"]), len(b["ids"])
    out = np.zeros((rows, columns), dtype=bool)
    left, right = np.frombuffer(a["vectors"]).reshape(rows, -1), np.frombuffer(b["vectors"]).reshape(columns, -1)
    # Products of 8-bit numbers are exact in single precision up to about a thousand components.
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    small = [np.frombuffer(x["codes"], dtype=np.int8).reshape(n, -1).astype(kind) for x, n in ((a, rows), (b, columns))]
    for top in range(0, rows, TILE):
        for side in range(0, columns, TILE):
            i, j = slice(top, top + TILE), slice(side, side + TILE)
            lost_a, lost_b = a["lost"][i][:, None], b["lost"][j][None, :]
            most = (small[0][i] @ small[1][j].T) * (a["scales"][i][:, None] * b["scales"][j][None, :])
            who, whom = np.nonzero(most + lost_a + lost_b + lost_a * lost_b + 1e-6 >= threshold)
            for at in range(0, len(who), 100_000):
                p, q = who[at:at + 100_000] + top, whom[at:at + 100_000] + side
                out[p, q] = np.einsum("ij,ij->i", left[p], right[q]) >= threshold
    return out


def stars(links: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of every vector to the smallest of those that ``links`` connect with it."""
    left, right = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    links, ids, other_ids = links[np.ix_(left, right)], ids[left], other_ids[right]
    open_rows, open_columns = np.ones(len(ids), dtype=bool), np.ones(len(other_ids), dtype=bool)
    for start in range(len(ids)):
        if not open_rows[start]:
            continue
        rows, members = np.array([start]), []
        while len(rows):
            open_rows[rows] = False
            columns = np.flatnonzero(links[rows].any(axis=0) & open_columns)
            open_columns[columns] = False
            members += [ids[rows], other_ids[columns]]
            rows = np.flatnonzero(links[:, columns].any(axis=1) & open_rows)
        members = np.unique(np.concatenate(members))
        yield from ((int(m), int(members[0])) for m in members)


def _blocks(vectors: DataFrame, block: int) -> DataFrame:
    """Distinct vectors (vec_id, label, vector, copies) of each label in blocks of neighbours."""
    strongest = F.array_max(F.transform("vector", lambda x, at: F.struct(F.abs(x).alias("size"), at.alias("at"), x.alias("x"))))
    order = [F.col("label"), F.col("near"), F.col("vec_id")]
    near = vectors.withColumn("near", 2 * strongest["at"] + (strongest["x"] < 0).cast("int"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, group in batch.groupby("label", sort=False):
                for at in range(0, len(group), block):
                    part = group.iloc[at:at + block]
                    unit = np.stack(part["vector"]).astype(float)
                    unit /= np.abs(unit).max(axis=1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    codes, scales, lost = quantised(unit)
                    centre = unit.sum(axis=0)
                    centre /= max(np.linalg.norm(centre), 1e-300)
                    yield pd.DataFrame({
                        "label": [label], "block": [part["vec_id"].iloc[0]], "ids": [part["vec_id"].to_numpy()],
                        "copies": [part["copies"].to_numpy()], "vectors": [unit.tobytes()], "codes": [codes.tobytes()],
                        "scales": [scales], "lost": [lost], "centre": [centre],
                        "radius": [np.arccos(np.clip(unit @ centre, -1, 1)).max()]})

    dealt = near.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.select("vec_id", "label", "vector", "copies").mapInPandas(pack, BLOCK), "blocks")


def near_copies(vectors: DataFrame, threshold: float = 0.98, block: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id`` for the rows of ``vectors`` (vec_id, label, vector).

    Two rows are linked if their labels are equal and their cosine is at least
    ``threshold``, which is above 0. ``n_links`` counts the other rows linked to
    a row, ``component_id`` is the smallest id that links reach, its own included. Rows
    with a NULL label, and vectors that are NULL, zero or hold NULL or
    non-finite components, are linked to nothing. Shorter vectors end in zeros.
    Every row is a vector, also one that repeats another with its id; rows
    without an id have neither links nor a component.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    marked = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            "vector", usable.alias("usable"))
    rows = marked.where("usable").withColumns({"h": F.xxhash64("vector"), "g": F.xxhash64(F.lit(1), "vector")})
    distinct = stored(rows.groupBy("label", "h", "g").agg(
        F.min("vec_id").alias("first"), F.first("vector").alias("vector"), F.count("*").alias("copies")), "distinct")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = _blocks(distinct.select(F.col("first").alias("vec_id"), "label", equal_length("vector", width).alias("vector"),
                                     "copies"), block)

    one, other = [blocks.select("label", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "centre", "radius")])
                  for side in "ab"]
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))) - F.col("radius_a") - F.col("radius_b")
    pairs = one.join(other, on="label").where((F.col("block_a") <= F.col("block_b")) & (
        (F.col("block_a") == F.col("block_b")) | (apart <= float(np.arccos(threshold)) + 1e-6)))
    sides = pairs.select("block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        a, b = pair.iloc[0], pair.iloc[-1]
        links = linked(a, b, threshold)
        if len(pair) == 1:
            np.fill_diagonal(links, False)
        sides = [(a["ids"], links @ b["copies"])] + ([(b["ids"], a["copies"] @ links)] if len(pair) > 1 else [])
        counts = pd.DataFrame({"vec_id": np.concatenate([i for i, _ in sides]), "n": np.concatenate([n for _, n in sides])})
        counts = counts[counts["n"] > 0].assign(least=pd.NA)
        edges = pd.DataFrame(stars(links, a["ids"], b["ids"]), columns=["vec_id", "least"]).assign(n=0)
        return pd.concat([counts, edges]).astype({"vec_id": "int64", "n": "int64", "least": "Int64"})

    heavy = blocks.select("block", "ids", "copies", "vectors", "codes", "scales", "lost")
    found = stored(sides.join(heavy, on="block").groupBy("block_a", "block_b").applyInPandas(
        compare, "vec_id long, n long, least long"), "links")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    edges = found.where("least is not null").select(F.col("vec_id").alias("a"), F.col("least").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "first")
    named = distinct.drop("vector").join(links, on="first", how="left").join(components, on="first", how="left")
    members = rows.select("vec_id", "label", "h", "g").join(named, on=["label", "h", "g"])
    done = members.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "first").alias("component_id"))
    return done.union(marked.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))


def embedding_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copies among all embeddings; one vector of each group is to be ``kept``."""
    vectors = corpus_table(spark, base_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return near_copies(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
