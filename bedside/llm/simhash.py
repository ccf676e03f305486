"""SimHash near-duplicates: 64-bit fingerprints linked by an exact search for few differing bits.

The search follows the general pigeonhole principle. The 64 bits are grouped
into partitions of correlated bits, and each partition gets its own threshold;
if the thresholds add up to ``distance - partitions + 1``, two fingerprints
within the distance agree within the threshold on some partition. Thresholds
(-1 leaves a partition out) and the number of partitions are those with the
lowest estimated number of probes and candidates. Every candidate is verified.

A value that very many fingerprints share would give a pair for every two of
them. Fingerprints that meet in such a crowded value are linked through their
one-bit neighbours instead: two fingerprints differ in at most two bits exactly
if some value lies within one bit of both. That takes 65 rows a fingerprint,
however many meet, and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.components import connected_components
from bedside.llm.corpus import corpus_table, stored

BITS = 64


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of one whole text; 0 without words.

    A bit is set if more than half of the shingles have it set in their XXH64.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    width = min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.r_[0, ends[:len(parts) - width]].tolist()
    shingles = [joined[s:e] for s, e in zip(starts, (ends[width - 1:] - 1).tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=len(shingles))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 20_000):
        octets = hashes[at:at + 20_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: str, words: int = 3) -> Column:
    """Fingerprint of a text column."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(F.col(text).cast("binary"))


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each two bits set together."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["print"].to_numpy(dtype="<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    cells = prints.select("print").mapInPandas(partial, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for row in cells.collect():
        together[row.cell] = row.n
    return prints.count(), together.reshape(BITS, BITS)


def partition_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal partitions, each grown from a free bit by its strongest correlations."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        for _ in range(round((len(free) + 1) / left) - 1):
            best = max(sorted(free), key=lambda b: linked[b, group].mean())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Lowest estimated cost and the thresholds that reach it, adding up to ``distance - partitions + 1``.

    A partition costs one row for each probe, and one for each candidate pair
    expected from how often two fingerprints disagree on its bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])
        for p in 2 * share[group] * (1 - share[group]):
            differ = np.convolve(differ, [1 - p, p])
        costs = {-1: 0.0} | {t: n * sum(comb(len(group), d) for d in range(t + 1)) + n * n / 2 * differ[:t + 1].sum()
                             for t in range(min(distance, len(group)) + 1)}
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in costs.items():
                if used + t not in step or cost + more < step[used + t][0]:
                    step[used + t] = (cost + more, [*chosen, t])
        best = step
    return best[distance - len(groups) + 1]


def search_plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of bits with their thresholds, for the cheapest number of partitions."""
    n, together = bit_agreement(prints)
    share = np.diag(together) / max(n, 1)
    plans = []
    for parts in range(1, distance + 2):
        groups = partition_bits(n, together, parts)
        cost, thresholds = allocate_thresholds(n, share, groups, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits."""
    masks = [()]
    for _ in range(most):
        masks = list({tuple(sorted({*m, b})) for m in masks for b in bits} | {*masks})
    return sorted(map(_mask, masks))


def link_fingerprints(prints: DataFrame, distance: int = 2, crowded: int = 50) -> DataFrame:
    """Links ``a, b`` among the distinct fingerprints ``print`` for a ``distance`` of at most 2 bits.

    The links join exactly the fingerprints that steps of up to ``distance``
    bits connect. Values that more than ``crowded`` fingerprints have in common
    are linked through one-bit neighbours, with one link a neighbour.
    """
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints can be linked within 0, 1 or 2 bits")
    keys = []
    for part, (bits, threshold) in enumerate(search_plan(prints, distance)):
        own = F.col("print").bitwiseAND(F.lit(_mask(bits)).cast("long"))
        masks = F.array(*[F.lit(m).cast("long") for m in _flips(bits, threshold)])
        keys.append(prints.select("print", F.lit(part).alias("part"), F.explode(F.transform(
            masks, lambda m: own.bitwiseXOR(m))).alias("value"), own.alias("own")))
    rows = keys[0]
    for more in keys[1:]:
        rows = rows.union(more)
    rows = stored(rows, "probes")
    sizes = rows.groupBy("part", "value").agg(F.count("*").alias("n"), F.count_if(F.col("own") == F.col("value")
                                                                                  ).alias("members"))
    met = stored(sizes.where((F.col("n") > 1) & (F.col("members") > 0)), "values").select("part", "value", "n")
    probes = rows.join(met, on=["part", "value"])
    few = probes.where(F.col("n") <= crowded)
    members = few.where(F.col("own") == F.col("value")).select("part", "value", F.col("print").alias("b"))
    pairs = few.select("part", "value", F.col("print").alias("a")).join(members, on=["part", "value"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    near = F.array(*[F.lit(m).cast("long") for m in _flips(list(range(BITS)), 1 if distance else 0)])
    many = probes.where(F.col("n") > crowded).select("print").distinct()
    around = many.select("print", F.explode(F.transform(near, lambda m: F.col("print").bitwiseXOR(m))).alias("hub"))
    if distance == 1:
        around = around.join(many.select(F.col("print").alias("hub")), on="hub", how="left_semi")
    first = around.groupBy("hub").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(first, on="hub").where(F.col("print") != F.col("b")).select(F.col("print").alias("a"), "b")
    return pairs.union(stars)


def near_duplicate_groups(hashed: DataFrame, distance: int = 2) -> DataFrame:
    """``print, component, component_id`` for the distinct fingerprints of (doc_id, print).

    ``component`` is the smallest fingerprint reachable by links and tells
    groups apart. ``component_id`` is the smallest document id of the group,
    NULL if none of its documents has an id; groups can have it in common.
    """
    prints = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    linked = connected_components(link_fingerprints(prints, distance))
    linked = linked.withColumnRenamed("node", "print")
    named = prints.join(linked, on="print", how="left").withColumn("component", F.coalesce("component", "print"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, on="component").select("print", "component", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    Three-word shingles, linked at two differing bits. Texts without words,
    NULL ones included, have fingerprint zero and are linked like any other.
    """
    docs = corpus_table(spark, base_dir, "documents")
    hashed = stored(docs.select("doc_id", simhash("text").alias("print")), "hashed")
    grouped = hashed.join(near_duplicate_groups(hashed), on="print")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest document id.

    Rows without an id give way to rows with one. Among rows with equal id and
    fingerprint any one stays; columns are unchanged. Texts without words are
    near-duplicates of each other.
    """
    hashed = stored(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", simhash("text").alias("print"),
                                F.monotonically_increasing_id().alias("row")), "hashed")
    keys = hashed.select("doc_id", "print", "row")
    members = keys.join(near_duplicate_groups(keys, distance), on="print")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "print", "row")).alias("first")
    kept = members.groupBy("component").agg(first).select("first.row")
    gone = stored(keys.join(kept, on="row", how="left_anti").select("row"), "gone")
    return hashed.join(gone, on="row", how="left_anti").select("document.*")
