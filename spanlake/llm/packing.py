"""Bin packing of document pieces into training sequences without splitting any piece (after Ding et al., 2024).

Packing is global: Spark builds a histogram of piece lengths, `plan_packing` assigns rank ranges of each length
to sequences, and Spark ranks the pieces and joins them to that plan. Only the histogram and the plan, whose
sizes depend on the capacity, pass through the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.columns import collection_literal
from spanlake.llm.packing_plan import Placement, plan_packing, sequences_used
from spanlake.llm.tables import MAX_BROADCAST_ROWS
from spanlake.operators.ordered import with_sliced_running_aggregates
from spanlake.sources.scratch import materialize

# Pieces of equal length are ranked in slices that fill at most this fraction of a shuffle partition.
_SLICE_FRACTION = 0.25
_PIECE_KEY_COLUMNS = ("doc_id", "piece", "ids_crc32")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 256,
    small_thresholds: Sequence[float] = (0.25, 0.35, 0.45),
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_split`, packing contiguously from offset 0.

    Every row is placed, including duplicates. Pieces of equal length are ordered only by their column values, so
    the result is deterministic. The best cutoff between small and large pieces depends on the length distribution,
    so each of the `small_thresholds` (fractions of `capacity`) is tried and the plan with the fewest sequences is used.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {capacity} tokens")

    best_plan = min(
        (plan_packing(histogram, groups, threshold) for threshold in small_thresholds),
        key=sequences_used,
    )
    placements = np.array(best_plan, np.int64).reshape(-1, len(Placement._fields))
    plan = spark.createDataFrame(pa.table(list(placements.T), Placement._fields))
    slice_size = (
        int(
            _SLICE_FRACTION
            * histogram.sum()
            / int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        + 1
    )
    num_slices = collection_literal(
        (histogram // slice_size + 1).tolist(), "array<int>"
    )[F.col("length").cast("int")]
    sliced = pieces.select(
        "length",
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), num_slices).alias("slice"),
    )
    ranked = with_sliced_running_aggregates(
        sliced,
        ["length"],
        "slice",
        [f"row.{name}" for name in _PIECE_KEY_COLUMNS],
        sums={"rank": F.lit(1)},
    )

    joined = ranked.join(
        F.broadcast(plan) if len(placements) <= MAX_BROADCAST_ROWS else plan, "length"
    )
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces per `sequence_id`, with each piece's start offset in `boundaries`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    aggregated = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return aggregated.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS boundaries"
    )
