"""A keyed result table maintained from a streaming aggregation without a transactional table format.

Each micro-batch writes the rows whose key changed into its own partition,
``_batch=<id>``, replacing that partition if the batch is replayed after a
failure, so replays never duplicate rows. The current table is the latest
row per key. Reading it is a grouped ``max_by`` over the log, which Spark
combines map-side; ``compact`` starts a new log from a snapshot of this one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertLog:
    def __init__(self, path: str, key: Sequence[str], transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.transform = transform

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store this batch's changed rows under its batch id."""
        rows = self.transform(batch) if self.transform else batch
        rows.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.key and c != "_batch"]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, path: str) -> UpsertLog:
        """Write the latest row of every key to a new log at ``path`` and return that log.

        The snapshot counts as older than any batch, so a batch that is
        replayed after the change of logs adds to it. This log stays as it is.
        """
        self.current(spark).write.parquet(f"{path.rstrip('/')}/_batch=-1")
        return UpsertLog(path, self.key, self.transform)
