"""Span tree reports: parent links, depth, self time, subtree cost, critical paths and root causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.measures import has_failed, is_kind
from spanlake.operators.chains import (
    NODE_KEY,
    resolve_chains,
    shortest_hops,
    subtree_sums,
)
from spanlake.operators.intervals import SIBLING_KEY, covered_length, critical_chain
from spanlake.operators.joins import null_safe_join
from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.operators.spans import end_ts, start_ts, tree_nodes
from spanlake.sources.scratch import materialize


def _has_non_self_parent() -> Column:
    return F.col("parent_span_id") != F.col("span_id")


def _is_root_conversation() -> Column:
    return is_kind("conversation") & F.col("parent_span_id").isNull()


def _with_parent(
    nodes: DataFrame, is_hot_key: Column | None, *columns: str
) -> DataFrame:
    """Add a `parent` struct containing the parent's `columns`, or null if the parent is missing."""
    parents = nodes.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.struct(*columns).alias("parent"),
    )
    return look_up(nodes, parents, SIBLING_KEY, is_hot_key)


def _aggregate_by_parent(children: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate child spans by parent, returning the parent's ID as `span_id`."""
    return children.groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(
        *aggregates
    )


def _timed_nodes(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    time_columns = F.unix_micros(start_ts()).alias("start"), F.unix_micros(
        end_ts()
    ).alias("end")
    return tree_nodes(bronze, *time_columns, *columns).withColumn(
        "total_us", F.col("end") - F.col("start")
    )


def parent_links(bronze: DataFrame) -> DataFrame:
    """Classify each span's parent `link` (top, self, linked or orphan) and count its children."""
    nodes = materialize(tree_nodes(bronze, "span_kind"))
    child_counts = _aggregate_by_parent(
        nodes.filter(_has_non_self_parent()), F.count("*").alias("children")
    )
    link_type = (
        F.when(F.col("parent_span_id").isNull(), "top")
        .when(~_has_non_self_parent(), "self")
        .when(F.col("parent").isNotNull(), "linked")
        .otherwise("orphan")
    )
    return (
        _with_parent(nodes, detect_hot_keys(nodes, *SIBLING_KEY), "span_kind")
        .join(child_counts, NODE_KEY, "left")
        .select(
            *NODE_KEY,
            "span_kind",
            link_type.alias("link"),
            F.when(_has_non_self_parent(), F.col("parent.span_kind")).alias(
                "parent_kind"
            ),
            F.zeroifnull("children").alias("child_count"),
        )
    )


def self_times(bronze: DataFrame) -> DataFrame:
    """Split each span's duration into time covered by its children and self time."""
    nodes = materialize(_timed_nodes(bronze).filter(F.col("total_us") >= 0))
    is_hot_key = detect_hot_keys(nodes, *SIBLING_KEY)
    clipped_intervals = (
        _with_parent(nodes, is_hot_key, "start", "end")
        .filter(_has_non_self_parent() & F.col("parent").isNotNull())
        .select(
            *SIBLING_KEY,
            F.greatest("start", "parent.start").alias("start"),
            F.least("end", "parent.end").alias("end"),
        )
    )
    child_coverage = covered_length(clipped_intervals, SIBLING_KEY, is_hot_key)
    return nodes.join(
        child_coverage.withColumnRenamed("parent_span_id", "span_id"), NODE_KEY, "left"
    ).select(
        *NODE_KEY,
        F.zeroifnull("intervals").alias("children"),
        "total_us",
        F.zeroifnull("covered").alias("covered_us"),
        (F.col("total_us") - F.zeroifnull("covered")).alias("self_us"),
    )


def ancestry(bronze: DataFrame) -> DataFrame:
    """Resolve each span's topmost ancestor, depth, path and state (rooted, detached or cyclic)."""
    nodes = tree_nodes(bronze, F.coalesce("span_name", F.lit("?")).alias("name_path"))
    state = (
        F.when(F.col("end_id").isNull(), "cyclic")
        .when(F.col("next_id").isNull(), "rooted")
        .otherwise("detached")
    )
    return resolve_chains(
        nodes.withColumnRenamed("parent_span_id", "next_id"), path="name_path"
    ).select(
        *NODE_KEY,
        state.alias("state"),
        F.col("end_id").alias("top_span_id"),
        F.col("steps").alias("depth"),
        "name_path",
    )


def subtree_costs(bronze: DataFrame) -> DataFrame:
    """Roll up span counts, tokens and cost over the subtree of each conversation and agent run.

    Leaves are pre-aggregated into their parents, so the iterations only process the few internal nodes.
    """
    is_llm_call = is_kind("llm_call")
    metrics = {
        "spans": F.lit(1),
        "llm_calls": is_llm_call.cast("int"),
        "total_tokens": F.zeroifnull(
            F.when(is_llm_call, F.col("llm_usage.total_tokens"))
        ),
        "cost_usd": F.zeroifnull(F.when(is_llm_call, F.col("llm_usage.cost_usd"))),
    }
    nodes = materialize(
        tree_nodes(
            bronze,
            "agent_name",
            "span_kind",
            *(value.alias(name) for name, value in metrics.items()),
        )
    )
    child_totals = _aggregate_by_parent(
        nodes, *(F.sum(name).alias(name) for name in metrics)
    )
    internal_nodes = materialize(
        child_totals.join(
            nodes.select(*NODE_KEY, F.col("parent_span_id").alias("next_id")), NODE_KEY
        )
    )
    descendant_totals = subtree_sums(internal_nodes, list(metrics)).select(
        *NODE_KEY, "on_cycle", F.struct(*metrics).alias("below")
    )
    direct_costs = internal_nodes.select(*NODE_KEY, F.col("cost_usd").alias("direct"))

    def sum_with_descendants(name: str) -> Column:
        # A span in a cycle is its own descendant, so avoid double counting it.
        self_value = F.when(F.col("on_cycle"), 0).otherwise(F.col(name))
        return (self_value + F.zeroifnull(f"below.{name}")).alias(name)

    return (
        nodes.filter(is_kind("conversation", "agent_run"))
        .join(descendant_totals, NODE_KEY, "left")
        .join(direct_costs, NODE_KEY, "left")
        .select(
            *NODE_KEY,
            "agent_name",
            "span_kind",
            *map(sum_with_descendants, metrics),
            F.zeroifnull("direct").alias("direct_cost_usd"),
        )
    )


def critical_paths(bronze: DataFrame) -> DataFrame:
    """Return the spans on each conversation's critical path and the latency each one contributes.

    The chain of blocking children is computed for all spans at once, even those off the critical path.
    A span is on the critical path if following those chains upward reaches a root conversation.
    """
    nodes = _timed_nodes(bronze, "span_name", _is_root_conversation().alias("is_root"))
    nodes = materialize(nodes.filter(F.col("total_us") > 0))
    blocking_children = critical_chain(nodes.filter(_has_non_self_parent()))
    candidates = nodes.filter(F.col("is_root")).unionByName(blocking_children)
    critical_spans = resolve_chains(
        candidates.select(
            *NODE_KEY,
            "parent_span_id",
            "span_name",
            "total_us",
            F.col("parent_span_id").alias("next_id"),
        )
    ).filter(F.col("next_id").isNull())
    wait_times = _aggregate_by_parent(
        critical_spans.filter(F.col("steps") > 0), F.sum("total_us").alias("waited")
    )
    return critical_spans.join(wait_times, NODE_KEY, "left").select(
        *NODE_KEY,
        F.col("end_id").alias("root_span_id"),
        "span_name",
        F.col("steps").alias("depth"),
        "total_us",
        (F.col("total_us") - F.zeroifnull("waited")).alias("own_us"),
    )


def failure_root_causes(bronze: DataFrame) -> DataFrame:
    """Find each failed conversation's root cause by following the failed child that ended last at each level."""
    origin_columns = [
        "span_id",
        "agent_name",
        "span_kind",
        "span_name",
        "error_message",
    ]
    failed_spans = materialize(
        tree_nodes(bronze, *origin_columns[1:], end_ts(), where=has_failed("status"))
    )
    latest_first = F.struct(F.isnull("end_ts"), -F.unix_micros("end_ts"), "span_id")
    last_failed_children = _aggregate_by_parent(
        failed_spans.filter(_has_non_self_parent()),
        F.min_by("span_id", latest_first).alias("next_id"),
    )
    failure_chains = resolve_chains(
        failed_spans.select(*NODE_KEY, _is_root_conversation().alias("is_root")).join(
            last_failed_children, NODE_KEY, "left"
        )
    )
    return (
        failure_chains.filter(F.col("is_root"))
        .select(
            "trace_id",
            F.col("span_id").alias("root_span_id"),
            F.col("end_id").alias("span_id"),
            "steps",
        )
        .join(failed_spans, NODE_KEY)
        .select(
            "trace_id",
            "root_span_id",
            *(F.col(name).alias(f"origin_{name}") for name in origin_columns),
            F.col("steps").alias("depth"),
        )
    )


def agent_dependencies(bronze: DataFrame) -> DataFrame:
    """List each agent's direct and transitive dependencies per tenant, with the minimum hop count."""
    nodes = materialize(tree_nodes(bronze, "agent_name", "customer_id"))
    call_edges = materialize(
        _with_parent(nodes, detect_hot_keys(nodes, *SIBLING_KEY), "agent_name")
        .filter(F.col("agent_name") != F.col("parent.agent_name"))
        .groupBy(
            "customer_id",
            F.col("parent.agent_name").alias("source"),
            F.col("agent_name").alias("target"),
        )
        .count()
    )
    shortest_paths = shortest_hops(call_edges, ["customer_id"])
    return null_safe_join(
        shortest_paths, call_edges, ["customer_id", "source", "target"], "left"
    ).select(
        "customer_id",
        F.col("source").alias("agent_name"),
        F.col("target").alias("depends_on"),
        "hops",
        F.zeroifnull("count").alias("direct_calls"),
    )
