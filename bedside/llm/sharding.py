"""Sharding by rendezvous hashing of record keys over weighted shards.

Every shard draws a number from the record's key, and the shard with the best
draw takes the record. The draw of one shard doesn't depend on the others, so a
new shard takes records only into itself, and a removed one gives up only its
own. Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored
from bedside.operators.ordering import running_totals


def uniform(*values: Column) -> Column:
    """A number strictly between 0 and 1 that the values decide."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + 0.5) / float(1 << 53)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number, from 0, of a key; a shard's share of the keys follows its positive weight.

    Records with one key, NULL included, go to one shard.
    """
    draws = [F.struct((-F.log(uniform(key, F.lit(shard))) / weight).alias("draw"), F.lit(shard).alias("shard"))
             for shard, weight in enumerate(weights) if weight > 0]
    return F.array_min(F.array(*draws))["shard"]


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Place every document into one of ``shards`` equal shards by its id.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the size is the
    text's UTF-8 bytes plus 1 (1 for a NULL text, whose checksum is NULL),
    ``slot`` numbers the documents of a shard from 0 without gaps, and
    ``grown_shard`` is the document's shard if there were one more.
    """
    docs = corpus_table(spark, base_dir, "documents")
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"))
    placed = stored(placed, "placed")
    slots = running_totals(placed, ["shard"], [F.xxhash64("doc_id"), F.col("row")], [])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("position") - 1).alias("slot"),
                        "grown_shard")
