"""How texts reach Python workers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from bedside.llm.corpus import BATCH_BYTES, bound_batches, corpus_table


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("word "), 500).alias("text"))
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    together = F.pandas_udf(lambda batch: pd.Series([len(batch)] * len(batch)), "long")
    docs = corpus_table(spark, str(tmp_path), "documents")
    most = docs.select(together("text").alias("n")).agg(F.max("n")).first()[0]
    assert most * 2500 < 2_000_000


def test_a_batch_size_of_the_session_is_kept(spark):
    own = spark.newSession()
    own.conf.set(BATCH_BYTES[0], "7m")
    bound_batches(own)
    assert own.conf.get(BATCH_BYTES[0]) == "7m"
