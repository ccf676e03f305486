"""Row-level data checks: name each failing check per row, then count, curate and quarantine.

Every check is a boolean column. The counts come from one aggregation of
conditional counts, so a report always lists every check (zero included) and
costs a single pass. Rows are split into a curated table (no failing check)
and a quarantine table that records which checks each row failed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.sources.sinks import write_table


def not_flag(c: str) -> Column:
    """True when a 0/1 column is NULL or holds any other value."""
    return ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))


def occurs_more_than_once(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Adds ``alias``: true for rows whose ``key`` value occurs on more than one row.

    Key counts are aggregated map-side and joined back; a heavily repeated
    key is one row on the count side, and adaptive execution splits the large
    side of the join if that key is skewed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        key, F.lit(True).alias(alias))
    return df.join(counts, on=key, how="left").withColumn(alias, F.coalesce(F.col(alias), F.lit(False)))


def check_counts(df: DataFrame, checks: Mapping[str, Column], total: str = "rows") -> DataFrame:
    """One row per check with ``n_rows``, the rows failing it; ``total`` counts all rows."""
    aggs = [F.count(F.lit(1)).alias("_c0")]
    entries = [F.struct(F.lit(total).alias("check"), F.col("_c0").alias("n_rows"))]
    for i, (name, cond) in enumerate(checks.items(), start=1):
        aggs.append(F.count_if(cond).alias(f"_c{i}"))
        entries.append(F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("n_rows")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Array of the names of the checks a row fails."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull())


def curate(df: DataFrame, checks: Mapping[str, Column], curated_path: str, quarantine_path: str,
           quarantine_checks: Mapping[str, Column] | None = None) -> None:
    """Write rows failing none of ``quarantine_checks`` (default: all checks) to the curated table,
    and the others, with the names of the checks they failed, to the quarantine table.

    Helper columns (names starting with an underscore) are not written."""
    gate = quarantine_checks if quarantine_checks is not None else checks
    tagged = df.withColumn("failed_checks", failed_checks(gate))
    tagged = tagged.drop(*[c for c in df.columns if c.startswith("_")])
    write_table(tagged.where(F.size("failed_checks") == 0).drop("failed_checks"), curated_path)
    write_table(tagged.where(F.size("failed_checks") > 0), quarantine_path)
