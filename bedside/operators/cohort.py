"""Relational building blocks for cohort work: complete rows, code lookups, shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(cols: Sequence[str]) -> Column:
    """Column that is true when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def decode(facts: DataFrame, dictionary: DataFrame, code: str, dict_id: str = "row_id",
           dict_id_as: str = "dict_row_id") -> DataFrame:
    """Inner-join coded rows to a code dictionary by exact string equality.

    Rows with a NULL or unknown code drop out. The dictionary's own id is
    renamed so it does not clash with the facts' id. Spark broadcasts the
    dictionary when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    dictionary = dictionary.withColumnRenamed(dict_id, dict_id_as)
    return facts.join(dictionary, on=code, how="inner")


def dataset_shape(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and feature columns of a training set."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(cols)))
