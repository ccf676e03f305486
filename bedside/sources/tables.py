"""Reading tables and extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from bedside.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(base_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL so that aggregates skip missing values."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) for c in doubles})


def read_extract(spark: SparkSession, path: str, schema: StructType, multiline: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Read a CSV extract (optionally gzip-compressed) with a header and a declared schema.

    Quotes are escaped by doubling, as spreadsheet tools and pandas write them,
    and ``multiline`` keeps a quoted text with line breaks as one record.
    Compressed files cannot be split, so ``partitions`` spreads the rows out
    again after the read.
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("escape", '"')
          .option("multiLine", multiline)
          .option("lineSep", "\n")
          .option("mode", "PERMISSIVE")
          .csv(path))
    df = nan_to_null(df)
    if partitions:
        df = df.repartition(partitions)
    return df
