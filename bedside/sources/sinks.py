"""Writing result tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading the written files.

    Returning the stored copy cuts the lineage: later jobs scan the table
    instead of recomputing the plan that produced it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip CSV files with a header, which ``read_extract`` gives back unchanged.

    Texts are quoted where needed with inner quotes doubled, line breaks and
    spaces are kept, NULL is an empty field, and times keep their microseconds.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("compression", "gzip")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))
