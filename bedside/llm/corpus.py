"""Reading corpus tables, fixed hold-out folds, and text as bytes for Python workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import work_path
from bedside.sources.sinks import write_table


#: The setting for how many bytes of rows Spark sends to Python at once, and the size used here.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")


def bound_batches(spark: SparkSession) -> None:
    """Have texts sent to Python in small batches, unless the session names a size of its own.

    Spark's usual batch is 10,000 rows. Of long texts that is a lot of memory:
    a task holds them as rows until Python has answered, and the worker as well.
    """
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``; NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back, which cuts its lineage."""
    bound_batches(df.sparkSession)
    return write_table(df, work_path(df.sparkSession, name))


def one_label_per_document(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and a 0/1 ``label``; documents with a NULL id, other values or contradicting labels are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    agreed = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
    return agreed.where(F.col("label") == F.col("_most")).select("doc_id", "label")
