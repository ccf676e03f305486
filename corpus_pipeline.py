"""A training corpus from the documents table: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` names the stages in order. Each takes the session, the documents
that the stage before it kept, and the folder with the other tables. All but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored
from bedside.llm.decontamination import drop_contaminated
from bedside.llm.mixing import mixed_documents
from bedside.llm.quality import keep_good_documents
from bedside.llm.sharding import rendezvous_shard
from bedside.llm.simhash import keep_one_per_group


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard, 0 to 15, that their id decides."""
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * 16))


STAGES = [("quality classifier", quality), ("near-duplicates", near_duplicates), ("decontamination", decontamination),
          ("source mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to the shared folder before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage{at}")
    return docs
