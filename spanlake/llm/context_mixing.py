"""Language-model scoring by online logistic context mixing (Mahoney, 2005).

Five predictors count which bits follow their contexts across all training texts. Each document is then scored
sequentially. A logistic mixer combines the five predictions for each bit using weights selected by a gate, an
adaptive probability map refines the result, and both are updated online within the document. No state is shared
between scored documents, so a score is independent of the other documents and of the partitioning.

Text is normalized by lowercasing A to Z, joining the words with single spaces and appending an end-of-text marker.

Every context keeps its own counts, so the model grows with the corpus. The most frequent contexts are broadcast.
The rest stay in a partitioned table, and each text is joined to those it needs. Scores are the same either way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm import bit_mixing
from spanlake.llm.batches import blocks, flatten_to_bytes
from spanlake.llm.columns import select_id_and_text, text_hash, sanitize_text
from spanlake.llm.context_table import (
    ContextTable,
    Tally,
    hash_to_bucket,
    find_run_starts,
)
from spanlake.session import settings
from spanlake.sources.scratch import Scratch, materialize

_END_OF_TEXT = "\n"
_BLOCK_BYTES = 2 << 20
_STEP = 1 << 14
# A task aggregates its buffered counts at this many cells, and flushes them if over two thirds are distinct.
_TALLY_CELLS = 3 << 20
# Counts are aggregated in stripes (hash buckets of contexts). The stripe count scales with the training data to bound their size.
_BYTES_PER_STRIPE = 2 << 20
_MIN_STRIPES = 256
# 112 MiB at 28 bytes per context.
_MAX_BROADCAST_CONTEXTS = 1 << 22
# Let Spark clean up shuffle files once a step's result is materialized, so they do not accumulate across steps.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: the prefix `code`, and predictions for the `common` contexts and any remaining `rare` ones."""

    code: list[bytes]
    common: ContextTable
    rare: DataFrame | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `score` (the log10 probability of the text) and `bits_per_byte` for each row.

        Bytes are counted after normalization, so a text without words still has one: the end-of-text marker.
        """
        code = self.code
        common_broadcast = docs.sparkSession.sparkContext.broadcast(self.common)

        def find_rare_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _BLOCK_BYTES):
                keys = _find_missing_keys(
                    *_build_contexts(block["text"], code), common_broadcast.value
                )
                yield pa.record_batch({"row": block["row"], "keys": keys})

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, _BLOCK_BYTES):
                data, offsets = _to_padded_bytes(block["text"])
                stream, nibble_offsets = encode_nibbles(data, offsets, code)
                rare_table = ContextTable(
                    flatten_to_bytes(block["rare"].flatten())[0]
                    .view(np.uint64)
                    .reshape(-1, 3)
                )
                bits = bit_mixing.compute_code_lengths(
                    bit_mixing.Contexts(stream, data),
                    nibble_offsets,
                    [common_broadcast.value, rare_table],
                )
                scores = {
                    "score": -bits * np.log10(2),
                    "bits_per_byte": bits / (np.diff(offsets) - bit_mixing.HISTORY),
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "text_hash": block["text_hash"]}
                    | scores
                )

        texts_df = select_id_and_text(docs, text_hash())
        spark = docs.sparkSession
        schema = "doc_id long, text_hash long, score double, bits_per_byte double"
        if self.rare is None:
            return texts_df.withColumn(
                "rare", F.lit(None).cast("array<binary>")
            ).mapInArrow(score_batches, schema)

        # Hash collisions on this join key are harmless: the rows just receive extra entries they do not need.
        texts_df = texts_df.withColumn("row", F.xxhash64("doc_id", "text_hash"))
        rare_entries_df = (
            texts_df.select("row", "text")
            .mapInArrow(find_rare_keys, "row long, keys array<long>")
            .select("row", F.explode("keys").alias("key"))
            .join(self.rare.hint("shuffle_hash"), "key")
            .groupBy("row")
            .agg(F.collect_set("entry").alias("rare"))
        )
        with settings(spark, _LOW_DISK_USAGE_CONF), Scratch(spark) as scratch:
            return materialize(
                texts_df.join(scratch.keep(rare_entries_df), "row", "left").mapInArrow(
                    score_batches, schema
                )
            )


def fit_context_mixing(
    training_df: DataFrame, broadcast_contexts: int = _MAX_BROADCAST_CONTEXTS
) -> ContextMixingModel:
    """Fit a model by counting the contexts of every byte in `training_df`. Duplicate rows count each time.

    At most `broadcast_contexts` contexts are broadcast to the workers. If there are more, scoring shuffles the texts
    once to join with the rest. With no training texts, every binary decision costs one bit.
    """
    if broadcast_contexts < 0:
        raise ValueError("broadcast_contexts must not be negative")
    texts_df = training_df.select(sanitize_text().alias("text"))
    byte_counts = _count_bytes(texts_df)
    code = bit_mixing.build_prefix_code(byte_counts)
    num_stripes = max(int(byte_counts.sum()) // _BYTES_PER_STRIPE, _MIN_STRIPES)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, counts in _iter_context_counts(
            _build_contexts(block["text"], code)
            for block in blocks(batches, _BLOCK_BYTES)
        ):
            yield from _serialize_stripes(cells, counts, num_stripes)

    def add_lower_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_stripe = groupby(_rows(batches), lambda row: row["stripe"])
        for merged in _merge_partial_counts(
            bit_mixing.split_order_and_word_cells(*_sum_stripe_counts(rows))
            for _, rows in by_stripe
        ):
            for cells, counts in _add_lower_order_counts(*merged):
                yield from _serialize_stripes(cells, counts, num_stripes)

    # Derive shorter contexts once from the corpus-wide counts of the longest, rather than in every map task.
    schema = "stripe long, cells binary, counts binary"
    longest_counts_df = (
        texts_df.mapInArrow(count_contexts, schema)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    counts_by_stripe = longest_counts_df.mapInArrow(add_lower_orders, schema).groupBy(
        "stripe"
    )
    with settings(training_df.sparkSession, _LOW_DISK_USAGE_CONF):
        contexts_df = materialize(
            counts_by_stripe.applyInArrow(_predict, "key long, seen long, entry binary")
        )
    num_common, max_rare_frequency = 0, 0
    for frequency, num_contexts in sorted(
        contexts_df.groupBy("seen").count().collect(), reverse=True
    ):
        if num_common + num_contexts > broadcast_contexts:
            max_rare_frequency = frequency
            break
        num_common += num_contexts
    is_rare = F.col("seen") <= max_rare_frequency
    rare_df = contexts_df.filter(is_rare).drop("seen") if max_rare_frequency else None
    return ContextMixingModel(
        code, _collect_context_table(contexts_df.filter(~is_rare), num_common), rare_df
    )


def encode_nibbles(
    data: np.ndarray, offsets: np.ndarray, code: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode bytes with the prefix code, returning the nibble stream and each text's offset into it."""
    _, codeword_offsets, nibbles = pa.array(code, pa.binary()).take(data).buffers()
    offsets = np.frombuffer(codeword_offsets, np.int32)[offsets].astype(np.int64)
    return np.frombuffer(nibbles, np.uint8)[: offsets[-1]], offsets


def _count_bytes(texts_df: DataFrame) -> np.ndarray:
    def count_partition_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for block in blocks(batches, _BLOCK_BYTES // 16):
            counts += np.bincount(
                flatten_to_bytes(pc.ascii_lower(block["text"]))[0], minlength=256
            )
        yield pa.record_batch({"byte": np.arange(256), "count": counts})

    byte_counts = dict(
        texts_df.mapInArrow(count_partition_bytes, "byte long, count long")
        .groupBy("byte")
        .sum("count")
        .collect()
    )
    return np.array([byte_counts.get(byte, 0) for byte in range(256)])


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the normalized texts, each left-padded with `HISTORY` spaces, and the text offsets."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return flatten_to_bytes(
        pc.binary_join_element_wise(
            " " * bit_mixing.HISTORY, pc.binary_join(words, " "), _END_OF_TEXT, ""
        )
    )


def _build_contexts(
    texts: pa.Array, code: list[bytes]
) -> tuple[bit_mixing.ByteContexts, np.ndarray]:
    data, offsets = _to_padded_bytes(texts)
    return bit_mixing.ByteContexts(data, code), offsets


def _iter_chunks(offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices sized for the CPU cache, each with a mask of the coded bytes (all but the padding)."""
    coded_mask = np.ones(offsets[-1], bool)
    coded_mask[offsets[:-1, None] + np.arange(bit_mixing.HISTORY)] = False
    for start in range(bit_mixing.HISTORY, len(coded_mask), _STEP):
        chunk = slice(start, min(start + _STEP, len(coded_mask)))
        yield chunk, coded_mask[chunk]


def _iter_context_counts(
    streams: Iterable[tuple[bit_mixing.ByteContexts, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cells of the longest contexts and their counts, in chunks of bounded size."""
    return _merge_partial_counts(
        _count_longest_contexts(contexts, offsets) for contexts, offsets in streams
    )


def _merge_partial_counts(
    partials: Iterable[list[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate highest-order and word counts separately, over as many `partials` as fit in a task's buffer."""
    accumulators = [Tally(), Tally()]
    for partial in partials:
        for kind, cell_counts in enumerate(partial):
            if len(accumulators[kind].add(*cell_counts)) >= _TALLY_CELLS:
                cell_counts = accumulators[kind].summed()
                if 3 * len(accumulators[kind]) > 2 * _TALLY_CELLS:
                    accumulators[kind] = Tally()
                    yield cell_counts
    while accumulators:
        yield accumulators.pop().summed()


def _add_lower_order_counts(
    cells: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the aggregated input counts, then the short-word and lower-order counts rolled up from the highest order."""
    yield cells, counts
    (cells, counts), word_counts = (
        bit_mixing.split_order_and_word_cells(cells, counts)[0],
        Tally(),
    )
    for start in range(0, len(cells), _STEP):
        word_counts.add(
            *bit_mixing.derive_short_word_cells(
                cells[start : start + _STEP], counts[start : start + _STEP]
            )
        )
    yield word_counts.summed()
    for order in bit_mixing.ORDERS[-2::-1]:
        cells, counts = (
            Tally().add(bit_mixing.truncate_to_order(cells, order), counts).summed()
        )
        yield cells, counts


def _count_longest_contexts(
    contexts: bit_mixing.ByteContexts, offsets: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return cells and counts for the highest order and for the words that it does not cover."""
    ngrams, word_cells = [], []
    for chunk, coded_mask in _iter_chunks(offsets):
        for arrays, chunk_values in zip(
            (ngrams, word_cells), contexts.longest(chunk, coded_mask)
        ):
            arrays.append(chunk_values)
    value_counts = []
    for arrays in (ngrams, word_cells):
        values = np.concatenate(arrays)
        arrays.clear()
        values.sort()
        starts = find_run_starts(values)
        value_counts.append((values.take(starts), np.diff(starts, append=len(values))))
    return [contexts.cells(*value_counts[0]), value_counts[1]]


def _serialize_stripes(
    cells: np.ndarray, counts: np.ndarray, num_stripes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize counts as one row per non-empty stripe. Bytes are grouped by significance for better compression."""
    stripe_ids = hash_to_bucket(cells & bit_mixing.KEY_MASK, num_stripes).astype(
        np.min_scalar_type(num_stripes)
    )
    order = np.argsort(stripe_ids, kind="stable")

    def serialize(values: np.ndarray) -> bytes:
        return np.ascontiguousarray(
            values.view(np.uint8).reshape(len(values), -1).T
        ).tobytes()

    if stripe_indices := np.split(order, find_run_starts(stripe_ids[order]))[1:]:
        downcast_counts = (
            values.astype(np.min_scalar_type(values.max()))
            for values in map(counts.take, stripe_indices)
        )
        columns = {
            "cells": [serialize(cells.take(indices)) for indices in stripe_indices],
            "counts": list(map(serialize, downcast_counts)),
        }
        yield pa.record_batch(
            {"stripe": [int(stripe_ids[indices[0]]) for indices in stripe_indices]}
            | columns
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for block in blocks(batches, _BLOCK_BYTES, "cells")
        for row in block.to_pylist()
    )


def _sum_stripe_counts(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells in a stripe's `rows`, and their total counts."""

    def deserialize(data: bytes, size: int) -> np.ndarray:
        return (
            np.frombuffer(data, np.uint8)
            .reshape(-1, size)
            .T.ravel()
            .view(f"u{len(data) // size}")
        )

    accumulator = Tally()
    for row in rows:
        size = len(row["cells"]) // 8
        accumulator.add(
            deserialize(row["cells"], size),
            deserialize(row["counts"], size).astype(np.int64),
        )
    return accumulator.summed()


def _predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `key`, frequency (`seen`) and `ContextTable` `entry` of each context in a stripe."""
    cells, counts = _sum_stripe_counts(_rows(batches))
    run_starts = find_run_starts(cells & bit_mixing.KEY_MASK)
    for start in range(0, len(run_starts), _STEP):
        chunk = slice(
            run_starts[start],
            run_starts[start + _STEP] if start + _STEP < len(run_starts) else None,
        )
        keys = cells[run_starts[start : start + _STEP]] & bit_mixing.KEY_MASK
        nibble_counts = np.zeros((len(keys), bit_mixing.NIBBLES), np.int64)
        nibble_counts[
            np.searchsorted(keys, cells[chunk], "right") - 1,
            cells[chunk] & ~bit_mixing.KEY_MASK,
        ] = counts[chunk]
        buffer = pa.py_buffer(
            np.column_stack(
                [keys, bit_mixing.counts_to_predictions(nibble_counts)]
            ).tobytes()
        )
        entries = pa.Array.from_buffers(pa.binary(24), len(keys), [None, buffer]).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "seen": nibble_counts.sum(axis=1),
                "entry": entries,
            }
        )


def _collect_context_table(contexts_df: DataFrame, num_contexts: int) -> ContextTable:
    """Collect the `num_contexts` contexts into a lookup table that probes the more frequent ones first."""

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            priority = np.log2(batch["seen"].to_numpy()).astype(np.uint8)
            yield pa.record_batch(
                {
                    "found": [flatten_to_bytes(batch["entry"])[0].tobytes()],
                    "priority": [priority.tobytes()],
                }
            )

    entries = np.empty((num_contexts, 3), np.uint64)
    priorities = np.empty(num_contexts, np.uint8)
    offset = 0
    packed_df = contexts_df.select("entry", "seen").mapInArrow(
        pack_entries, "found binary, priority binary"
    )
    for entry_bytes, priority_bytes in packed_df.toLocalIterator(
        prefetchPartitions=True
    ):
        entries[offset : offset + len(priority_bytes)] = np.frombuffer(
            entry_bytes, np.uint64
        ).reshape(-1, 3)
        priorities[offset : offset + len(priority_bytes)] = np.frombuffer(
            priority_bytes, np.uint8
        )
        offset += len(priority_bytes)
    return ContextTable(entries, priorities)


def _find_missing_keys(
    contexts: bit_mixing.ByteContexts, offsets: np.ndarray, common_table: ContextTable
) -> pa.ListArray:
    """Return each text's distinct context keys that are missing from `common_table`.

    A context's suffix is at least as frequent as the full context, so shorter ones are checked only after a long one misses.
    """
    candidates = []
    for chunk, coded_mask in _iter_chunks(offsets):
        has_miss = np.zeros(len(coded_mask), bool)
        keys, byte_indices = contexts.rarest(chunk)
        has_miss[byte_indices.take(common_table.unknown(keys))] = True
        candidates.append(chunk.start + np.flatnonzero(has_miss & coded_mask))
    candidates = np.concatenate(candidates)
    text_indices = []
    missing_keys = []
    for candidate_chunk in np.split(candidates, range(_STEP, len(candidates), _STEP)):
        keys, positions = contexts.keys(candidate_chunk)
        missing_indices = common_table.unknown(keys)
        text_indices.append(
            np.searchsorted(
                offsets, positions[missing_indices % len(positions)], "right"
            )
            - 1
        )
        missing_keys.append(keys.take(missing_indices).view(np.int64))
    text_indices = np.concatenate(text_indices)
    missing_keys = np.concatenate(missing_keys)
    order = np.lexsort((missing_keys, text_indices))
    is_first = np.zeros(len(order), bool)
    is_first[find_run_starts(text_indices[order])] = is_first[
        find_run_starts(missing_keys[order])
    ] = True
    distinct = order[is_first]
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[distinct], np.arange(len(offsets))),
        missing_keys[distinct],
    )
