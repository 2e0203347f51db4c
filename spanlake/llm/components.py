"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.operators.skew import detect_hot_keys, look_up
from spanlake.sources.scratch import Scratch


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node` and `root`, the smallest node in its component, for every non-root node in `pairs`.

    `pairs` is a two-column edge list. The edge count never grows, and a path graph converges in a logarithmic
    number of iterations. Each is checkpointed to scratch space, so losing an executor recomputes at most one.
    """
    scratch, (src, dst) = Scratch(pairs.sparkSession), pairs.columns
    oriented_edges = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high > low")
    edges, metrics = scratch.keep_measured(
        oriented_edges, "0", edges=F.count("*"), moved=F.count("*")
    )
    iteration = 0
    while metrics["moved"]:
        iteration += 1
        next_edges = _small_star(_large_star(edges, metrics["edges"]))
        edges, metrics = scratch.keep_measured(
            next_edges, str(iteration), edges=F.count("*"), moved=F.count_if("moved")
        )
        scratch.remove(scratch.path(str(iteration - 1)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest neighbour, if smaller. High-degree nodes are salted."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("below"))
        .withColumnRenamed("high", "low")
    )
    joined = look_up(
        edges.select("high", "low"),
        min_neighbours,
        ["low"],
        detect_hot_keys(edges, "low", count=num_edges),
    )
    return joined.select(
        "high",
        F.coalesce("below", "low").alias("low"),
        F.isnotnull("below").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("least")), "high")
    needs_relink = F.col("low") > F.col("least")
    endpoints = F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias(
        "high"
    ), F.col("least").alias("low")
    relinked = joined.select(*endpoints, (needs_relink | F.col("moved")).alias("moved"))
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
