"""Traverse span links to any depth using pointer doubling.

A node is keyed by `trace_id` and `span_id`, and `next_id` points to a node in the same trace. Each
iteration joins the unresolved nodes to their targets, doubling the distance covered. A chain of a
million links takes twenty iterations, most nodes resolve in the first, and no trace is ever
collected into a single task. Every iteration is materialized to shared storage.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.operators.joins import null_safe_join, filter_matching_rows
from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.sources.scratch import Scratch

NODE_KEY = ["trace_id", "span_id"]
_LINK_KEY = ["trace_id", "next_id"]


def _key_as_targets(nodes: DataFrame, *columns: str) -> DataFrame:
    """Alias `span_id` to the join key `next_id` and pack `columns` into a `target` struct."""
    return nodes.select(
        "trace_id",
        F.col("span_id").alias("next_id"),
        F.struct(*columns).alias("target"),
    )


def _join_targets(
    nodes: DataFrame, node_count: int | None, targets: DataFrame, how: str
) -> DataFrame:
    """Join nodes to their link targets, handling skew when many nodes share a target."""
    return look_up(
        nodes,
        targets,
        _LINK_KEY,
        detect_hot_keys(nodes, *_LINK_KEY, count=node_count),
        how,
    )


def resolve_chains(nodes: DataFrame, path: str | None = None) -> DataFrame:
    """Resolve each node to the terminal node of its chain, preserving other columns.

    Adds `end_id` (the terminal node) and `steps` (the hop count); both are null if the chain enters
    a cycle. `next_id` is set to the terminal node's value: null, or the id of a missing node.
    If given, the `path` column becomes the names from the terminal node down to this one, joined by `>`.
    """
    is_resolved = F.col("ended")
    initial_cols = {
        "end_id": F.col("span_id"),
        "steps": F.lit(0),
        "ended": F.col("next_id").isNull(),
    }
    jump_cols = {
        "next_id": F.when(F.col("target").isNull(), F.col("next_id")).otherwise(
            F.col("target.next_id")
        ),
        "end_id": F.coalesce("target.end_id", "end_id"),
        "steps": F.col("steps") + F.coalesce(F.col("target.steps") + 1, F.lit(0)),
        "ended": F.coalesce("target.ended", F.lit(True)),
    }
    if path:
        jump_cols[path] = F.concat_ws(">", f"target.{path}", path)
    resolved_target = F.when(F.col("target.ended"), F.struct("next_id", "target"))
    metric_exprs = {
        "unfinished": F.count_if(~is_resolved),
        "longest": F.max(F.when(is_resolved, F.col("steps") + 1).otherwise(0)),
    }

    scratch = Scratch(nodes.sparkSession)
    current_df, metrics = scratch.keep_measured(
        nodes.withColumns(initial_cols), **metric_exprs
    )
    resolved_dfs = []
    targets = _key_as_targets(current_df, *jump_cols)
    # A longer acyclic chain has a suffix of every shorter length. If no long enough suffix was
    # resolved, the remaining nodes all lead to cycles.
    while (
        metrics["unfinished"] and metrics["longest"] >= 2 ** len(resolved_dfs) // 2 - 1
    ):
        resolved_dfs.append(current_df.filter(is_resolved))
        joined = _join_targets(
            current_df.filter(~is_resolved), metrics["unfinished"], targets, "left"
        )
        materialized, metrics = scratch.keep_measured(
            joined.withColumns(jump_cols | {"met": resolved_target}).drop("target"),
            **metric_exprs,
        )
        # Nodes inherit their target's link, so the next iteration needs only those previously resolved
        # nodes that matched in this one. Iterations therefore shrink with the unresolved node count.
        current_df = materialized.drop("met")
        retained_targets = (
            materialized.filter(F.col("met").isNotNull())
            .select("trace_id", "met.*")
            .distinct()
        )
        targets = _key_as_targets(current_df, *jump_cols).union(retained_targets)

    result_cols = ["end_id", "steps", *([path] if path else [])]
    all_nodes = reduce(DataFrame.unionByName, resolved_dfs, current_df)
    return all_nodes.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in result_cols}
    ).drop("ended")


def subtree_sums(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum the non-null `value_cols` over each node and all of its descendants.

    After k iterations a node holds the sum over the nodes fewer than 2**k links below it and
    propagates it to the node 2**k links above, so ancestor-descendant pairs are never enumerated.
    A node flagged `on_cycle` gets the total of all nodes on and below its cycle, each counted once.
    `nodes` is read several times.
    """
    scratch = Scratch(nodes.sparkSession)
    nodes = nodes.select(*NODE_KEY, "next_id", *value_cols)
    sums = [F.sum(name).alias(name) for name in value_cols]
    contributions = []
    active_nodes = nodes.filter(F.col("next_id").isNotNull()).withColumn(
        "lowest", F.col("span_id")
    )
    active_count = previous_state = None
    while True:
        contributions.append(
            active_nodes.select(
                "trace_id", F.col("next_id").alias("span_id"), *value_cols
            )
        )
        incoming_sums = (
            contributions[-1].groupBy(*NODE_KEY).agg(F.struct(*sums).alias("received"))
        )
        updated_nodes = (
            _join_targets(
                active_nodes,
                active_count,
                _key_as_targets(active_nodes, "next_id", "lowest"),
                "inner",
            )
            .join(incoming_sums, NODE_KEY, "left")
            .select(
                *NODE_KEY,
                "target.next_id",
                *(
                    (F.col(name) + F.zeroifnull(f"received.{name}")).alias(name)
                    for name in value_cols
                ),
                F.least("lowest", "target.lowest").alias("lowest"),
                F.col("target.lowest").alias("cycle"),
                (F.col("target.lowest") < F.col("lowest")).alias("lowered"),
                F.col("received").isNotNull().alias("reached"),
            )
        )
        active_nodes, metrics = scratch.keep_measured(
            updated_nodes,
            linked=F.count("*"),
            reached=F.count_if("reached"),
            lowered=F.count_if("lowered"),
        )
        # At convergence, only chains that enter a cycle remain. Nodes still flagged `reached` are on
        # a cycle, and `cycle` is the minimum span id of the cycle that a node leads to.
        active_count = metrics["linked"]
        if (
            not active_count
            or (active_count, metrics["reached"], metrics["lowered"]) == previous_state
        ):
            break
        previous_state = (active_count, metrics["reached"], 0)

    node_values = nodes.drop("next_id")
    cycle_assignments = active_nodes.select(*NODE_KEY, "cycle", "reached")
    cycle_totals = (
        cycle_assignments.join(node_values, NODE_KEY)
        .groupBy("trace_id", "cycle")
        .agg(*sums)
    )
    cycle_nodes = (
        cycle_assignments.filter("reached")
        .join(cycle_totals, ["trace_id", "cycle"])
        .select(*node_values.columns)
    )
    parts = [
        node_values.withColumn("part", F.lit("own")),
        cycle_nodes.withColumn("part", F.lit("cycle")),
        *(df.withColumn("part", F.lit("handed")) for df in contributions),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy(*NODE_KEY)
        .agg(
            F.bool_or(F.col("part") == "own").alias("exists"),
            F.bool_or(F.col("part") == "cycle").alias("on_cycle"),
            *(
                F.coalesce(
                    F.max(F.when(F.col("part") == "cycle", F.col(name))), F.sum(name)
                ).alias(name)
                for name in value_cols
            ),
        )
        .filter(F.col("exists"))
        .drop("exists")
    )


def shortest_hops(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute the minimum `hops` from each `source` to every other reachable `target`, per graph.

    Runs a breadth-first search from all sources at once, expanding only the frontier at each step.
    """
    scratch = Scratch(edges.sparkSession)
    pair_key = [*graph_keys, "source", "target"]
    next_edges = edges.select(*graph_keys, F.col("source").alias("via"), "target")
    visited = frontier = edges.select(*pair_key, F.lit(1).alias("hops"))
    while True:
        candidates = (
            null_safe_join(
                frontier.withColumnRenamed("target", "via"),
                next_edges,
                [*graph_keys, "via"],
            )
            .filter(F.col("source") != F.col("target"))
            .select(*pair_key, (F.col("hops") + 1).alias("hops"))
            .distinct()
        )
        unvisited = filter_matching_rows(
            candidates, visited.select(*pair_key), negate=True
        )
        frontier, metrics = scratch.keep_measured(unvisited, routes=F.count("*"))
        if not metrics["routes"]:
            return visited
        visited = visited.unionByName(frontier)
