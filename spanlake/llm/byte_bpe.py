"""Byte-level BPE from a rank file: encoding by merge replay over the corpus, and decoding.

Texts are not encoded individually. Each task splits its partition into words, block by block, and
replays all merges once over the distinct words of a block. Words are tokenized independently, so the result
matches a single replay over the whole corpus, without a shuffle and in bounded memory.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.batches import blocks, flatten_to_bytes, concat_segments
from spanlake.llm.columns import select_id_and_text
from spanlake.llm.merge_replay import build_merge_table, replay_merges

# Pre-tokenization pattern used by the published 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 8 << 20
_ROWS_PER_BATCH = 256


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each row. Empty text yields no ids, and there are no special tokens.

    A word that is in the vocabulary is encoded as a single token. With `round_trip`, the ids are also
    decoded in the same pass into the binary column `decoded`.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs all 256 bytes, but {len(missing)} are missing"
        )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (_tokens_by_id(ranks), (byte_ids, *build_merge_table(ranks)))
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokens, merges), splitter = vocab_broadcast.value, regex.compile(pattern)
        for block in blocks(batches, _BLOCK_BYTES):
            words, word_ids, offsets = _dictionary_encode_words(block["text"], splitter)
            encodings, encoding_indices = _encode_words(words, tokens, merges)
            for start in range(0, block.num_rows, _ROWS_PER_BATCH):
                bounds = offsets[start : start + _ROWS_PER_BATCH + 1]
                ids = concat_segments(
                    encodings,
                    encoding_indices[word_ids[bounds[0] : bounds[-1]]],
                    bounds - bounds[0],
                )
                columns = {"doc_id": block["doc_id"].slice(start, len(ids)), "ids": ids}
                yield pa.record_batch(
                    columns
                    | ({"decoded": _decode_ids(ids, tokens)} if round_trip else {})
                )

    return select_id_and_text(docs).mapInArrow(
        encode_blocks, "doc_id long, ids array<int>" + ", decoded binary" * round_trip
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`. Null lists decode as empty, unknown ids as U+FFFD."""
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        _tokens_by_id(ranks)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_ids(batch["ids"], vocab_broadcast.value),
                }
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.array()).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return tokens indexed by id, with nulls for unused ids and a trailing null for out-of-range ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def _dictionary_encode_words(
    texts: pa.Array, splitter: "regex.Pattern"
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the word id of each occurrence, and each text's offset into those ids."""
    word_to_id = defaultdict(count().__next__)
    word_ids = array("i")
    offsets = [0]
    for text in texts:
        word_ids.extend(map(word_to_id.__getitem__, splitter.findall(text.as_py())))
        offsets.append(len(word_ids))
    return (
        pa.array(list(word_to_id), pa.string()).cast(pa.binary()),
        np.asarray(word_ids),
        np.array(offsets),
    )


def _encode_words(
    words: pa.Array, tokens: pa.Array, merges: tuple
) -> tuple[pa.ListArray, np.ndarray]:
    """Return an array of token id lists and each word's index into that array."""
    vocab_ids = pc.index_in(words, tokens).fill_null(-1).to_numpy()
    single_token_lists = pa.ListArray.from_arrays(
        np.arange(len(tokens) + 1), np.arange(len(tokens), dtype=np.int32)
    )
    encodings = pa.concat_arrays(
        [single_token_lists, replay_merges(words.filter(vocab_ids < 0), *merges)]
    )
    return encodings, np.where(
        vocab_ids < 0, len(tokens) + np.cumsum(vocab_ids < 0) - 1, vocab_ids
    )


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    bounds = ids.offsets.to_numpy()
    token_indices = np.where(
        (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
    )
    data, offsets = flatten_to_bytes(
        tokens.fill_null("\ufffd".encode()).take(token_indices)
    )
    buffers = [
        None,
        pa.py_buffer(offsets[bounds - bounds[0]].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
