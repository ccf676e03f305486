"""Helpers for columns of vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_length(vector: str, width: int) -> Column:
    """The vector with zeros behind it up to ``width`` components."""
    zero = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.lit(0))
    return F.when(F.size(vector) >= width, F.col(vector)).otherwise(
        F.concat(vector, F.slice(zero, 1, width - F.size(vector))))
