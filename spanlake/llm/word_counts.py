"""Exact corpus word counts and an add-one smoothed unigram baseline for evaluating language models."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.batches import (
    blocks,
    flatten_to_bytes,
    lengths_to_offsets,
    split_words,
    sum_segments,
)
from spanlake.llm.columns import select_id_and_text, text_hash, sanitize_text
from spanlake.llm.context_table import Tally, find_run_starts
from spanlake.operators.joins import null_safe_join
from spanlake.sources.scratch import Scratch

_ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_BLOCK_BYTES = 8 << 20
# Each task aggregates and flushes its partial counts once it has buffered this many words.
_HELD_WORDS = 2 << 20
_BATCH_WORDS = 1 << 16
# Words of up to eight bytes are space-padded and packed into a uint64: sorting integers is faster than hashing strings.
_UINT64_BYTES = 8
_PREFIX_MASKS = np.array(
    [256**size - 1 for size in range(_UINT64_BYTES + 1)], np.uint64
)
_SPACE_PADDING = np.uint64(int.from_bytes(b" " * _UINT64_BYTES))
# Short words with at least this share of all tokens are broadcast. There are at most 2**21 of them, and
# none of the others is frequent enough to be a hot key.
_COMMON_SHARE = 2.0**-21
_MAX_COMMON_WORD_BYTES = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Return each `word` and its total `count`, splitting on ASCII whitespace and lower-casing only A to Z."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_chunks = (
            split_words(pc.ascii_lower(block["text"]))[0]
            for block in blocks(batches, _BLOCK_BYTES // 2)
        )
        for counts in _aggregate_word_counts(word_chunks):
            yield from counts.to_batches(_BATCH_WORDS)

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _aggregate_word_counts(word_chunks: Iterable[pa.Array]) -> Iterator[pa.Table]:
    """Yield partial word counts for `word_chunks`, flushing whenever the task's buffer is full."""
    short_counts, long_words = Tally(), []
    for words in filter(len, word_chunks):
        data, offsets = flatten_to_bytes(words)
        lengths = np.diff(offsets)
        short_indices = np.flatnonzero(lengths <= _UINT64_BYTES)
        windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, _UINT64_BYTES)), strides=(1,)
        )
        packed_words = (
            windows[offsets.take(short_indices)] ^ _SPACE_PADDING
        ) & _PREFIX_MASKS.take(lengths.take(short_indices))
        packed_words.sort()
        run_starts = find_run_starts(packed_words)
        short_counts.add(
            packed_words.take(run_starts), np.diff(run_starts, append=len(packed_words))
        )
        long_words.append(words.take(np.flatnonzero(lengths > _UINT64_BYTES)))
        if len(short_counts) + sum(map(len, long_words)) >= _HELD_WORDS:
            yield from _build_count_tables(short_counts, long_words)
            short_counts, long_words = Tally(), []
    if long_words:
        yield from _build_count_tables(short_counts, long_words)


def _build_count_tables(
    short_counts: Tally, long: list[pa.Array]
) -> Iterator[pa.Table]:
    packed_words, counts = short_counts.summed()
    padded_words = pa.Array.from_buffers(
        pa.binary(_UINT64_BYTES),
        len(packed_words),
        [None, pa.py_buffer(packed_words ^ _SPACE_PADDING)],
    )
    yield pa.table(
        {
            "word": pc.ascii_rtrim_whitespace(padded_words.cast(long[0].type)),
            "count": counts,
        }
    )
    yield pa.table(pc.value_counts(pa.chunked_array(long)).flatten(), ["word", "count"])


def compute_unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Score documents with an add-one unigram model fitted on `train_docs`. Tokens are the words plus one EOS token.

    Returns `doc_id`, `text_hash`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and
    `base_score`, the log10 probability. Rows are deduplicated by id and text. If the training set is
    empty, every token maps to the unknown token and every score is 0.
    """
    scratch = Scratch(docs.sparkSession)
    metrics = {"words": F.zeroifnull(F.sum("count")), "distinct": F.count("*")}
    counts, totals = scratch.keep_measured(count_words(train_docs), **metrics)
    n_eos = train_docs.count()
    train_tokens = totals["words"] + n_eos
    vocab_size = totals["distinct"] + bool(n_eos)

    is_common = (F.col("count") >= train_tokens * _COMMON_SHARE) & (
        F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    common_scores = scratch.keep(
        _lookup_common_words(
            select_id_and_text(docs, text_hash()), counts.filter(is_common).toArrow()
        )
    )
    rare_scores = (
        common_scores.select(*_ROW_KEY_COLUMNS, F.explode("rare").alias("word"))
        .join(counts.filter(~is_common).hint("shuffle_hash"), "word")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    deduplicated = (
        common_scores.drop("rare")
        .groupBy(*_ROW_KEY_COLUMNS, "words", "known", "logs")
        .count()
    )

    def average_over_duplicates(col_name: str):
        return F.zeroifnull(col_name) / F.col("count")

    n_tokens = F.col("words") + 1
    log_count_sum = (
        F.col("logs")
        + average_over_duplicates("rare_logs")
        + float(np.log10(n_eos + 1))
    )
    return null_safe_join(deduplicated, rare_scores, _ROW_KEY_COLUMNS, "left").select(
        *_ROW_KEY_COLUMNS,
        n_tokens.alias("n_tokens"),
        (
            F.col("known")
            + average_over_duplicates("rare_known").cast("long")
            + int(n_eos > 0)
        ).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - n_tokens * float(np.log10(train_tokens + vocab_size + 1))
        ).alias("base_score"),
    )


def _lookup_common_words(docs: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Return each row's total (`words`) and common (`known`) word counts, log count sum (`logs`) and `rare` words."""
    log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 1), 0.0)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (common_counts["word"].combine_chunks(), log_counts)
    )

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, word_log_counts = broadcast_lookup.value
        for block in blocks(batches, _BLOCK_BYTES // 2):
            words, offsets = split_words(pc.ascii_lower(block["text"]))
            indices = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
            n_words = np.diff(offsets).astype(np.int64)
            n_rare = sum_segments(indices < 0, offsets)
            result_columns = {
                "words": n_words,
                "known": n_words - n_rare,
                "logs": sum_segments(word_log_counts[indices], offsets),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), words.filter(indices < 0)
                ),
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text_hash": block["text_hash"]}
                | result_columns
            )

    schema = "doc_id long, text_hash long, words long, known long, logs double, rare array<string>"
    return docs.mapInArrow(lookup_partition, schema)
