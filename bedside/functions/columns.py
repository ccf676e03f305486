"""Scalar column expressions: dates, durations, thresholds and the logistic link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_diff(end: str | Column, start: str | Column) -> Column:
    """Calendar year of ``end`` minus calendar year of ``start``; month and day are ignored."""
    return (F.year(end) - F.year(start)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier, NULL if either is."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end).cast("bigint")


def apply_threshold(score: str | Column, threshold: float) -> Column:
    """1 when the score is strictly above ``threshold``, else 0 (NULL stays NULL)."""
    score = F.col(score) if isinstance(score, str) else score
    return (score > F.lit(threshold)).cast("int")


def logistic(margin: Column) -> Column:
    """The logistic function 1 / (1 + exp(-margin))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
