"""Exact percentiles of groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import nearest_rank
from spanlake.sources.scratch import materialize

_BAND_BITS = 12


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with `sums` and the nearest-rank `percentiles` of a 32-bit integer column.

    Nulls are excluded from ranking. A group with only nulls has null percentiles.
    """
    return values_at_ranks(
        df,
        keys,
        value_col,
        {name: partial(nearest_rank, p) for name, p in percentiles.items()},
        sums,
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `exact_percentiles`, but for arbitrary ascending ranks, each a function of the group's non-null count.

    Spark's built-in exact percentile collects each group's values in one task. This instead counts each distinct
    value, sums the counts into bands of 4,096 values to locate the band containing each target rank, and sorts
    only those bands. Regardless of group size, no task sorts more than a group's bands or the values of one
    band. `df` is scanned once.
    """
    sums = sums or {}
    band_number = F.shiftright(value_col, _BAND_BITS).alias("_number")
    group_window = Window.partitionBy(*keys)
    aggregates = F.count(value_col).alias("_size"), *(
        F.sum(sums[name]).alias(name) for name in sums
    )
    value_counts = materialize(df.groupBy(*keys, value_col).agg(*aggregates))
    bands = (
        value_counts.groupBy(*keys, band_number)
        .agg(*(F.sum(name).alias(name) for name in ("_size", *sums)))
        .select(
            F.struct(*keys, "_number").alias("_band"),
            "_size",
            (
                F.sum("_size").over(group_window.orderBy("_number")) - F.col("_size")
            ).alias("_below"),
            F.sum("_size").over(group_window).alias("_all"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
    ranks_in_band = {
        name: rank_fn(F.col("_all")) - F.col("_below")
        for name, rank_fn in rank_fns.items()
    }
    contains_target_rank = reduce(
        or_, (rank.between(1, F.col("_size")) for rank in ranks_in_band.values())
    )
    target_bands = bands.filter(contains_target_rank | (F.col("_all") == 0))

    band_key = F.struct(*keys, band_number).alias("_band")
    values = value_counts.select(
        band_key, F.col(value_col).alias("_value"), F.col("_size").alias("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_band").orderBy("_value")
    )
    return (
        values.join(target_bands, "_band")
        .withColumn("_reached", cumulative_count)
        .groupBy(*(F.col("_band")[key].alias(key) for key in keys))
        .agg(
            *(F.max(name).alias(name) for name in sums),
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col("_value")))
                .cast("long")
                .alias(name)
                for name, rank in ranks_in_band.items()
            ),
        )
    )
