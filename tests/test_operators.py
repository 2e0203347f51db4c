"""Compare operators that split large groups across tasks with plain Python implementations on random rows."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from spanlake.operators.chains import resolve_chains, shortest_hops, subtree_sums
from spanlake.operators.intervals import covered_length, critical_chain, peak_overlap
from spanlake.operators.ordered import with_running_aggregates
from spanlake.operators.percentiles import exact_percentiles
from spanlake.operators.skew import HOT_KEY_ROWS, detect_hot_keys, look_up
from spanlake.schemas import INT, LONG, STRING, struct_schema
from spanlake.session import settings
from tests.support import assert_same_rows, make_df, records, values

NODES = struct_schema(trace_id=STRING, span_id=STRING, next_id=STRING, weight=LONG)
INTERVALS = struct_schema(
    trace_id=STRING, parent_span_id=STRING, span_id=STRING, start=LONG, end=LONG
)


@pytest.fixture
def small_groups_are_hot(spark):
    with settings(
        spark,
        {HOT_KEY_ROWS: "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


def group_rows(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def make_linked_nodes(chain_length: int) -> list[dict]:
    """Build a chain, a path leading into a cycle, and random graphs with cycles and dangling references."""
    rng = Random(chain_length)
    graphs = {
        "chain": [None, *range(chain_length - 1)],
        "ring": [4, *range(11)],
        **{
            f"random-{n}": [rng.choice([None, *range(13)]) for _ in range(12)]
            for n in range(12)
        },
    }
    return [
        {
            "trace_id": trace,
            "span_id": f"s{n}",
            "next_id": None if target is None else f"s{target}",
            "weight": n + 1,
        }
        for trace, targets in graphs.items()
        for n, target in enumerate(targets)
    ]


def walk(nodes: list[dict], node: dict) -> tuple[list[dict], bool]:
    """Return the distinct nodes reachable from `node` and whether the path terminates without a cycle."""
    by_id = {
        other["span_id"]: other
        for other in nodes
        if other["trace_id"] == node["trace_id"]
    }
    visited = []
    while node and node not in visited:
        visited.append(node)
        node = by_id.get(node["next_id"])
    return visited, node is None


@pytest.mark.parametrize("chain_length", [16, 17, 70])
def test_resolve_chains_follows_links_to_terminal_node(spark, chain_length):
    nodes = make_linked_nodes(chain_length)
    expected = []
    for node in nodes:
        visited, terminates = walk(nodes, node)
        ids = [step["span_id"] for step in reversed(visited)]
        expected_chain = (
            (ids[0], len(ids) - 1, ">".join(ids)) if terminates else (None, None, None)
        )
        expected.append((node["trace_id"], node["span_id"], *expected_chain))

    resolved_df = resolve_chains(
        make_df(spark, nodes, NODES).withColumn("path", F.col("span_id")), "path"
    )
    assert values(
        resolved_df, "trace_id", "span_id", "end_id", "steps", "path"
    ) == sorted(expected)


@pytest.mark.parametrize("chain_length", [3, 70])
def test_subtree_sums_count_each_descendant_once(spark, chain_length):
    nodes = make_linked_nodes(chain_length)
    expected = defaultdict(int)
    for node in nodes:
        for ancestor in walk(nodes, node)[0]:
            expected[ancestor["trace_id"], ancestor["span_id"]] += node["weight"]

    sums_df = subtree_sums(make_df(spark, nodes, NODES), ["weight"])
    assert {
        (trace, node): total
        for trace, node, total in values(sums_df, "trace_id", "span_id", "weight")
    } == expected


def test_shortest_hops_are_computed_per_graph(spark):
    cycle = [(None, n, (n + 1) % 6) for n in range(6)]
    edges_df = spark.createDataFrame(
        [*cycle, ("other", 0, 5)], "graph string, source int, target int"
    )
    expected = [
        (None, a, b, (b - a) % 6) for a in range(6) for b in range(6) if a != b
    ] + [("other", 0, 5, 1)]
    assert (
        values(shortest_hops(edges_df, ["graph"]), "graph", "source", "target", "hops")
        == expected
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(5)
    groups = {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(300)],
        "dense": [rng.randint(-5000, 9000) for _ in range(2000)],
        "repeats": rng.choices([4095, 4096, None], k=100),
        "nulls": [None, None],
        None: [7],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key, group in groups.items():
        ranked = sorted(value for value in group if value is not None) or [None]
        percentile_values = {
            name: ranked[math.ceil(p * len(ranked) / 100) - 1]
            for name, p in percentiles.items()
        }
        expected.append({"key": key, "rows": len(group)} | percentile_values)

    rows = [
        {"key": key, "value": value} for key, group in groups.items() for value in group
    ]
    df = make_df(spark, rows, struct_schema(key=STRING, value=INT))
    assert_same_rows(
        records(
            exact_percentiles(df, ["key"], "value", percentiles, {"rows": F.lit(1)})
        ),
        expected,
    )


def test_running_aggregates_carry_across_hot_key_partitions(
    spark, small_groups_are_hot
):
    rng = Random(6)
    keys = ["hot"] * 30 + [None, *map(str, range(30))]
    rows = [
        {"key": rng.choice(keys), "time": time, "value": rng.randint(-9, time)}
        for time in range(400)
    ]
    expected = []
    for group in group_rows(rows, "key").values():
        for position, row in enumerate(group):
            preceding = [other["value"] for other in group[:position]]
            expected.append(
                row | {"total": sum(preceding), "most": max(preceding, default=None)}
            )

    df = make_df(spark, rows, struct_schema(key=STRING, time=INT, value=INT))
    is_hot = detect_hot_keys(df, "key")
    assert values(df.filter(is_hot).select("key").distinct(), "key") == ["hot"]
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["time"],
        is_hot,
        {"total": F.col("value")},
        {"most": F.col("value")},
    )
    assert_same_rows(records(actual_df), expected)


def test_lookup_distributes_hot_key_across_tasks_and_preserves_rows(
    spark, small_groups_are_hot
):
    skewed_df = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        joined_df = look_up(
            skewed_df, lookup_df, ["key"], detect_hot_keys(skewed_df, "key")
        )
        assert_same_rows(
            records(joined_df), records(skewed_df.join(lookup_df, "key", "left"))
        )
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 1500
        )


@pytest.fixture
def intervals() -> list[dict]:
    """Return intervals aligned to 20-second boundaries around the epoch, half of them sharing one parent span."""
    rng, rows = Random(7), []
    for n in range(300):
        start = rng.randint(-150, 150) * 20_000_000
        parent = "hot" if n % 2 else f"p{rng.randrange(12)}"
        bounds = {"start": start, "end": start + rng.choice([1, 1, 2, 9]) * 20_000_000}
        rows.append(
            {"trace_id": "t", "parent_span_id": parent, "span_id": f"s{n}"} | bounds
        )
    return rows


def test_peak_overlap(spark, intervals):
    expected = []
    for parent, group in group_rows(intervals, "parent_span_id").items():
        concurrency = {
            row["start"]: sum(o["start"] <= row["start"] < o["end"] for o in group)
            for row in group
        }
        peak_at = max(sorted(concurrency), key=concurrency.get)
        expected.append(
            {"parent_span_id": parent, "peak": concurrency[peak_at], "peak_at": peak_at}
        )
    assert_same_rows(
        records(peak_overlap(make_df(spark, intervals, INTERVALS), ["parent_span_id"])),
        expected,
    )


def test_covered_length(spark, intervals, small_groups_are_hot):
    expected = []
    for parent, group in group_rows(intervals, "parent_span_id").items():
        buckets = {
            bucket
            for row in group
            for bucket in range(row["start"], row["end"], 20_000_000)
        }
        expected.append(
            {
                "parent_span_id": parent,
                "intervals": len(group),
                "covered": len(buckets) * 20_000_000,
            }
        )
    df = make_df(spark, intervals, INTERVALS)
    assert_same_rows(
        records(
            covered_length(
                df, ["parent_span_id"], detect_hot_keys(df, "parent_span_id")
            )
        ),
        expected,
    )


def test_critical_chain(spark, intervals, small_groups_are_hot):
    expected = []
    for candidates in group_rows(intervals, "parent_span_id").values():
        while candidates:
            latest = min(candidates, key=lambda row: (-row["end"], row["span_id"]))
            expected.append(latest["span_id"])
            candidates = [row for row in candidates if row["end"] <= latest["start"]]
    assert values(
        critical_chain(make_df(spark, intervals, INTERVALS)), "span_id"
    ) == sorted(expected)
