"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and last where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def blocks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks with about `size` bytes of text, which bounds a task's memory. No row is split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + size)), batch.num_rows
            )
            yield batch.slice(start, end - start)
            start = end
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts in order, and the offsets of each text's words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.offsets.to_numpy()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of each text's bytes."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch of `values`; 0 for an empty one."""
    sums = np.add.reduceat(np.append(values, 0), offsets)[:-1]
    return np.where(np.diff(offsets) > 0, sums, 0)


def concat_segments(
    parts: pa.Array, chosen: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each stretch of `chosen`, the lists of `parts` at those places joined into one."""
    taken = parts.take(chosen)
    return pa.ListArray.from_arrays(taken.offsets.take(offsets), taken.values)
