"""Tokenize documents and split them into pieces that fit in a training sequence."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from spanlake.llm.batches import (
    blocks,
    concat_segments,
    lengths_to_offsets,
    split_words,
)
from spanlake.llm.columns import select_id_and_text

_BLOCK_BYTES = 4 << 20
_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 900_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split rows longer than `max_length` into pieces of that length.

    Returns one row per piece with `doc_id`, `piece` (0-based), `start` (token offset), `length`, `ids_crc32` (over
    the ids as little-endian int32) and, if `with_ids` is set, `ids`. An empty text yields one piece with only `end_id`.

    `tokenizer_path` points to a `tokenizers` library file. Set `by_word` if that tokenizer discards whitespace:
    each worker then caches token ids per word, which produces the same output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        local_tokenizer, cache = broadcast_state.value
        for block in blocks(batches, _BLOCK_BYTES):
            texts = block["text"]
            ids = (
                _tokenize_by_word(local_tokenizer, texts, cache)
                if by_word
                else _tokenize(local_tokenizer, texts)
            )
            pieces = _build_piece_batch(block["doc_id"], ids, max_length, end_id)
            yield pieces if with_ids else pieces.drop_columns("ids")

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, np.int32) for encoding in encodings],
        pa.list_(pa.int32()),
    )


def _tokenize_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> pa.ListArray:
    """Tokenize each text by concatenating the token ids of its words. `cache` retains the earliest words seen."""
    words, offsets = split_words(texts)
    cached_words, cached_ids = cache.get("words") or (
        words[:0],
        pa.array([], pa.list_(pa.int32())),
    )
    encoded = pc.dictionary_encode(pa.concat_arrays([cached_words, words]))
    ids = pa.concat_arrays(
        [
            cached_ids,
            _tokenize_words(tokenizer, encoded.dictionary[len(cached_words) :]),
        ]
    )
    cache["words"] = encoded.dictionary[:_MAX_CACHED_WORDS], ids[:_MAX_CACHED_WORDS]
    return concat_segments(ids, encoded.indices[len(cached_words) :], offsets)


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids. Words are batched with a newline separator token, which no word can contain."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    batches = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
    )
    ids = (
        _tokenize(
            tokenizer,
            pc.binary_join_element_wise(pc.binary_join(batches, "\n"), "", "\n"),
        )
        .flatten()
        .to_numpy()
    )
    is_newline = ids == tokenizer.token_to_id("\n")
    return pa.ListArray.from_arrays(
        np.append(0, np.flatnonzero(is_newline) - np.arange(len(words))),
        ids[~is_newline],
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype("<i4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    piece_offsets = lengths_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids_crc32": [
                zlib.crc32(flat_ids[start:end])
                for start, end in pairwise(piece_offsets.tolist())
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, flat_ids),
        }
    )
