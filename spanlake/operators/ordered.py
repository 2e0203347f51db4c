"""Running aggregates over ordered groups, including skewed groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.operators.joins import null_safe_join
from spanlake.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    is_hot_key: Column | None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` over each group's preceding rows (0 and null for the first row).

    Uses a single window if `is_hot_key` is None. Otherwise range partitioning splits hot keys into
    evenly sized slices regardless of their value distribution; see `with_sliced_running_aggregates`.
    """
    if is_hot_key is None:
        return _apply_running_window(df, keys, order_by, sums or {}, maxima or {})
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = materialize(
        partitioned.withColumn("_slice", F.when(is_hot_key, F.spark_partition_id()))
    )
    return with_sliced_running_aggregates(
        sliced, keys, "_slice", order_by, sums, maxima
    ).drop("_slice")


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `with_running_aggregates`, for groups already split into consecutive slices.

    Each slice is a separate window partition, combined with the aggregates of the preceding slices.
    `slice_col` is null for groups that are not split.
    """
    sums, maxima = sums or {}, maxima or {}
    slice_key = [*keys, slice_col]
    slice_totals = (
        df.filter(F.col(slice_col).isNotNull())
        .groupBy(*slice_key)
        .agg(
            *(F.sum(value).alias(f"_before_{name}") for name, value in sums.items()),
            *(F.max(value).alias(f"_before_{name}") for name, value in maxima.items()),
        )
    )
    preceding_totals = _apply_running_window(
        slice_totals,
        keys,
        [slice_col],
        {f"_before_{name}": F.col(f"_before_{name}") for name in sums},
        {f"_before_{name}": F.col(f"_before_{name}") for name in maxima},
    )
    combined_cols = {
        name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in sums
    }
    combined_cols |= {name: F.greatest(name, f"_before_{name}") for name in maxima}
    within_slice = _apply_running_window(df, slice_key, order_by, sums, maxima)
    return (
        null_safe_join(within_slice, preceding_totals, slice_key, "left")
        .withColumns(combined_cols)
        .select(*within_slice.columns)
    )


def _apply_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(preceding_window) for name, value in maxima.items()}
    )


def consecutive_run_id(sequence_number: Column, *keys: Column | str) -> Column:
    """Return a gaps-and-islands id shared by a group's rows with consecutive `sequence_number` values.

    The values must be distinct within a group. Intended for hourly or daily rows, where group size
    is bounded.
    """
    return sequence_number - F.row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_number)
    )


def share_of_group(value_col: str, *keys: str) -> Column:
    """Return `value_col` as a fraction of its group total, or null if the total is 0.

    Intended for aggregated data with few rows per group.
    """
    return F.try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))
