"""Overlap, coverage and critical paths for groups of intervals with `start` and `end` in microseconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.measures import integer_divide
from spanlake.operators.chains import NODE_KEY, subtree_sums
from spanlake.operators.ordered import with_running_aggregates
from spanlake.operators.skew import get_hot_key_threshold, detect_hot_keys, look_up
from spanlake.sources.scratch import materialize

# Grouping key for spans that share a parent.
SIBLING_KEY = ["trace_id", "parent_span_id"]

_MAX_SIBLINGS_PER_ROW = 1000
_MINUTE_MICROS = 60_000_000


def peak_overlap(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's maximum number of concurrent intervals (`peak`) and when it first occurs (`peak_at`).

    Intervals are half-open, so adjacent ones do not overlap. Peaks are first computed per minute,
    relative to the start of that minute, so the group-wide window sorts only one row per minute.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", integer_divide(F.col("time"), _MINUTE_MICROS))
    )
    earliest_peak = F.max(F.struct("level", (-F.col("time")).alias("earliness")))
    peak_aggs = [
        earliest_peak["level"].alias("peak"),
        (-earliest_peak["earliness"]).alias("peak_at"),
    ]
    minute_window = Window.partitionBy("minute", *keys).orderBy("time")
    minute_peaks = (
        deltas.withColumn("level", F.sum("change").over(minute_window))
        .groupBy("minute", *keys)
        .agg(F.sum("change").alias("change"), *peak_aggs)
    )
    open_at_minute_start = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("minute")
    ) - F.col("change")
    return (
        minute_peaks.select(
            *keys,
            (open_at_minute_start + F.col("peak")).alias("level"),
            F.col("peak_at").alias("time"),
        )
        .groupBy(*keys)
        .agg(*peak_aggs)
    )


def covered_length(
    intervals: DataFrame, keys: Sequence[str], is_hot_key: Column | None
) -> DataFrame:
    """Return each group's number of `intervals` and the length of their union (`covered`).

    Each interval contributes the part that extends past all earlier-starting intervals. Intervals
    that end before they start contribute no length.
    """
    longest_per_start = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.count("*").alias("intervals")
    )
    with_max_end = with_running_aggregates(
        longest_per_start, keys, ["start"], is_hot_key, maxima={"reach": F.col("end")}
    )
    added_length = F.greatest(F.col("end") - F.greatest("start", "reach"), F.lit(0))
    return with_max_end.groupBy(*keys).agg(
        F.sum("intervals").alias("intervals"), F.sum(added_length).alias("covered")
    )


def critical_chain(children: DataFrame) -> DataFrame:
    """Return the spans on the critical path of each `SIBLING_KEY` group.

    Starts from the child that ends last, then repeatedly picks the latest-ending sibling that ends
    at or before the previous one's start. Ties are broken by the smallest span id. Intervals must be
    non-empty. `children` is read several times.
    """
    max_group_size = min(_MAX_SIBLINGS_PER_ROW, get_hot_key_threshold(children))
    large_groups = materialize(
        children.groupBy(*SIBLING_KEY).count().filter(F.col("count") > max_group_size)
    )
    if large_groups.isEmpty():
        return _chain_by_scanning(children)
    with_group_size = materialize(
        look_up(
            children, large_groups, SIBLING_KEY, detect_hot_keys(children, *SIBLING_KEY)
        )
    )
    small_group_rows, large_group_rows = (
        with_group_size.filter(condition).drop("count")
        for condition in (F.isnull("count"), F.isnotnull("count"))
    )
    return _chain_by_scanning(small_group_rows).unionByName(
        _chain_by_pointer_doubling(large_group_rows)
    )


def _chain_by_scanning(children: DataFrame) -> DataFrame:
    """Find the critical path of bounded-size groups in one pass over a sibling array, latest end first."""
    sortable_child = F.struct(
        (-F.col("end")).alias("earliness"),
        "span_id",
        F.struct(*children.columns).alias("row"),
    )

    def extend_chain(chain: Column, sibling: Column) -> Column:
        is_predecessor = sibling["end"] <= F.element_at(chain, -1)["start"]
        return F.when(is_predecessor, F.concat(chain, F.array(sibling))).otherwise(
            chain
        )

    return (
        children.groupBy(*SIBLING_KEY)
        .agg(
            F.sort_array(F.collect_list(sortable_child))
            .getField("row")
            .alias("siblings")
        )
        .select(
            F.inline(F.aggregate("siblings", F.slice("siblings", 1, 1), extend_chain))
        )
    )


def _chain_by_pointer_doubling(children: DataFrame) -> DataFrame:
    """Find the critical path of groups of any size by following each child's link to its predecessor."""
    candidates = materialize(
        children.groupBy("end", *SIBLING_KEY)
        .agg(F.min_by(F.struct(*children.columns), "span_id").alias("row"))
        .select("row.*")
    )
    endpoints = F.array(
        F.struct(F.col("end").alias("time"), F.lit(False).alias("is_start")),
        F.struct(F.col("start").alias("time"), F.lit(True).alias("is_start")),
    )
    predecessors = with_running_aggregates(
        candidates.select(*SIBLING_KEY, "span_id", F.inline(endpoints)),
        SIBLING_KEY,
        ["time", "is_start", "span_id"],
        detect_hot_keys(candidates, *SIBLING_KEY),
        maxima={"ended": F.when(~F.col("is_start"), F.struct("time", "span_id"))},
    ).filter(F.col("is_start"))
    last_children = candidates.groupBy(*SIBLING_KEY).agg(
        F.max_by("span_id", "end").alias("span_id"), F.lit(1).alias("mark")
    )
    links = materialize(
        predecessors.join(last_children, NODE_KEY, "left").select(
            *NODE_KEY,
            F.col("ended.span_id").alias("next_id"),
            F.zeroifnull("mark").alias("mark"),
        )
    )
    return candidates.join(
        subtree_sums(links, ["mark"]).filter(F.col("mark") > 0), NODE_KEY, "left_semi"
    )
