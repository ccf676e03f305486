"""Running totals and positions in a global order, computed without a single-task window.

A window ordered over a whole table (no partition) sends every row to one
task. Instead, rows are dealt to range partitions, whose number Spark derives
from its shuffle settings, and written down together with their partition
number. Running totals are taken within each partition, and each partition's
offset is the sum of the totals of those before it. Both branches read the
written table, so they always agree on where a partition begins, whatever is
recomputed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.session import work_path
from bedside.sources.sinks import write_table


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                   sum_cols: Sequence[str], with_neighbours: bool = False) -> DataFrame:
    """Add inclusive running sums ``cum_<col>`` and a 1-based ``position`` per group.

    ``order_cols`` must order rows totally within a group. Group columns hold
    no NULL. A group may own any share of the rows: ranges cut through it.

    ``with_neighbours`` also adds ``before_<col>``, the summed column of the row
    before (NULL for the first), ``all_<col>``, its sum over the group, and
    ``n_rows``. Each range hands its last row to the next one, so no row is
    joined to another; this needs ascending ``order_cols``.
    """
    groups = list(group_cols)
    dealt = (df.repartitionByRange(*groups, *order_cols)
             .withColumns({"_part": F.spark_partition_id(), "_one": F.lit(1).cast("bigint")}))
    dealt = write_table(dealt, work_path(df.sparkSession, "ordered"))
    cols = [*sum_cols, "_one"]
    keys = [*groups, "_part"]
    parts = [F.sum(c).alias(f"_tot_{c}") for c in cols]
    if with_neighbours:
        parts.append(F.max_by(F.struct(*sum_cols), F.struct(*order_cols)).alias("_end"))
    totals = dealt.groupBy(*keys).agg(*parts)
    ranges = Window.partitionBy(*groups).orderBy("_part")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = [F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols]
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    local = [F.coalesce(F.sum(c).over(within.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias(f"_loc_{c}")
             for c in cols]
    if with_neighbours:
        offsets += [F.sum(f"_tot_{c}").over(whole).alias("n_rows" if c == "_one" else f"all_{c}") for c in cols]
        offsets.append(F.lag("_end").over(ranges).alias("_end"))
        local.append(F.lag(F.struct(*sum_cols)).over(within).alias("_last"))
    out = dealt.select("*", *local).join(totals.select(*keys, *offsets), on=keys, how="inner")
    named = {("position" if c == "_one" else f"cum_{c}"): F.col(f"_off_{c}") + F.col(f"_loc_{c}") for c in cols}
    if with_neighbours:
        named |= {f"before_{c}": F.coalesce("_last", "_end")[c] for c in sum_cols}
    return out.withColumns(named).drop("_part", "_one", "_last", "_end", *[f"_{p}_{c}" for p in ("off", "loc") for c in cols])


def dense_positions(df: DataFrame, col: str, out: str = "position0") -> DataFrame:
    """0-based position of each distinct value of a string column in code-point order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = running_totals(distinct, [], [F.col(col)], [])
    return ranked.select(col, (F.col("position") - 1).cast("int").alias(out))


def spread_keys(spark: SparkSession, n: int) -> list[int]:
    """``n`` numbers that ``repartition(n, ...)`` by a long column sends to a partition each.

    Groups numbered 0 to n - 1 would share some partitions and leave others
    empty, and the fullest one decides how long a stage takes.
    """
    part = F.pmod(F.hash("id"), F.lit(n)).alias("part")
    found = spark.range(40 * n + 100).groupBy(part).agg(F.min("id").alias("id")).orderBy("part").collect()
    return [r["id"] for r in found]
