"""Event-to-feature operators: grouped statistics, wide pivots, ordered sequences and scalers.

All statistics are built-in aggregates, so Spark combines them map-side
before the shuffle: an entity owning a large share of the events (one very
long ICU stay, say) contributes one partial row per task rather than all of
its events to a single reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.operators.cohort import all_present


def group_stats(df: DataFrame, keys: Sequence[str], value: str, min_rows: int = 2) -> DataFrame:
    """Rows, minimum, maximum and mean of ``value`` per group, for groups of at least ``min_rows`` rows.

    Rows count whether or not the value is missing; the statistics skip
    missing values, so an all-missing group keeps NULL statistics.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), F.avg(value).alias("mean_value"))
    return stats.where(F.col("n_rows") >= min_rows)


def wide_item_stats(df: DataFrame, key: str, item: str, value: str, items: Mapping[int, str],
                    min_rows: int = 2) -> DataFrame:
    """One row per entity with ``<name>_min``, ``<name>_max`` and ``<name>_mean`` for each item.

    This is the pivot of :func:`group_stats` done in a single aggregation: each
    item's statistics are conditional aggregates over the entity's rows, so
    there is one shuffle (on ``key``) instead of one for the grouped
    statistics and another for the pivot. An item group with fewer than
    ``min_rows`` rows gives NULLs, and entities without any kept group are
    dropped.
    """
    codes = list(items)
    events = df.where(F.col(item).isin(codes) & F.col(key).isNotNull())
    aggs = []
    for code, name in items.items():
        hit = F.col(item) == F.lit(code)
        v = F.when(hit, F.col(value))
        aggs += [F.count(F.when(hit, F.lit(1))).alias(f"_{name}_n"), F.min(v).alias(f"_{name}_min"),
                 F.max(v).alias(f"_{name}_max"), F.avg(v).alias(f"_{name}_mean")]
    grouped = events.groupBy(key).agg(*aggs)
    kept_any = F.lit(False)
    cols = [F.col(key)]
    for name in items.values():
        kept = F.col(f"_{name}_n") >= min_rows
        kept_any = kept_any | kept
        cols += [F.when(kept, F.col(f"_{name}_{s}")).alias(f"{name}_{s}") for s in ("min", "max", "mean")]
    return grouped.where(kept_any).select(*cols)


def build_sequences(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    min_rows: int = 1, drop_empty: bool = True) -> DataFrame:
    """One time-ordered list of ``value`` per group, with ``n_rows`` and ``n_values``.

    ``order`` lists the sort columns (time first, then tie-breakers). The group
    size counts every row, including those whose value is missing; the list
    holds only present values. No padding, resampling or truncation.
    """
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), entry))).alias("_entries"))
    out = grouped.where(F.col("n_rows") >= min_rows).withColumn("seq", F.transform("_entries", lambda e: e["_v"]))
    out = out.withColumn("n_values", F.size("seq"))
    if drop_empty:
        out = out.where(F.col("n_values") > 0)
    return out.drop("_entries")


@dataclass(frozen=True)
class ColumnStats:
    """Fitted per-column statistics: ``stats[column] = (a, b)``.

    For min-max scaling ``a`` is the minimum and ``b`` the maximum; for
    z-scores ``a`` is the mean and ``b`` the sample deviation. The values are
    one pair per feature, so they are small enough to keep on the driver.
    """

    kind: str
    stats: Mapping[str, tuple[float | None, float | None]]


def fit_min_max(train: DataFrame, cols: Sequence[str]) -> ColumnStats:
    """Minimum and maximum of each column over the training rows, in one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"a{i}"), F.max(c).alias(f"b{i}")]
    row = train.agg(*aggs).first()
    return ColumnStats("min_max", {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(cols)})


def fit_min_max_sets(train: DataFrame, sets: Mapping[str, Sequence[str]]) -> dict[str, ColumnStats]:
    """For each named set of columns, their minimum and maximum over the rows complete in the set, in one aggregation."""
    whole = {name: F.when(all_present(cols), F.struct(*cols)) for name, cols in sets.items()}
    aggs = [F.struct(*[F.struct(F.min(whole[name][c]), F.max(whole[name][c])) for c in cols]).alias(name)
            for name, cols in sets.items()]
    row = train.agg(*aggs).first()
    return {name: ColumnStats("min_max", {c: tuple(pair) for c, pair in zip(cols, row[name])})
            for name, cols in sets.items()}


def fit_mean_std(train: DataFrame, cols: Sequence[str]) -> ColumnStats:
    """Mean and sample standard deviation (divisor n - 1) of each column, in one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"b{i}")]
    row = train.agg(*aggs).first()
    return ColumnStats("mean_std", {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(cols)})


def scaled_column(c: str, stats: ColumnStats) -> Column:
    """The scaled expression of one column; NULL where the scale is zero or unknown."""
    a, b = stats.stats[c]
    if stats.kind == "min_max":
        offset, scale = a, (None if a is None or b is None else b - a)
    else:
        offset, scale = a, b
    if offset is None or scale is None or scale == 0:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(float(offset))) / F.lit(float(scale))


def apply_scaler(df: DataFrame, stats: ColumnStats, fill_undefined: float | None = None) -> DataFrame:
    """Scale the fitted columns of ``df`` in place, passing other columns through.

    No clipping: test values may fall outside the training range. A column
    whose scale is zero gives NULL, or ``fill_undefined`` where the value is
    present and a number is needed downstream.
    """
    out = {}
    for c in stats.stats:
        expr = scaled_column(c, stats)
        if fill_undefined is not None:
            expr = F.when(F.col(c).isNotNull(), F.coalesce(expr, F.lit(float(fill_undefined))))
        out[c] = expr
    return df.withColumns(out)


def long_stats(df: DataFrame, cols: Sequence[str], aggs: Mapping[str, callable]) -> DataFrame:
    """Per-column statistics as one row per column, computed in a single aggregation.

    ``aggs`` maps an output column name to a function of a column name that
    returns the aggregate expression.
    """
    exprs = []
    for i, c in enumerate(cols):
        exprs += [fn(c).alias(f"_{i}_{name}") for name, fn in aggs.items()]
    wide = df.agg(*exprs)
    entries = [F.struct(F.lit(c).alias("feature"), *[F.col(f"_{i}_{name}").alias(name) for name in aggs])
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))
