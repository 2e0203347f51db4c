"""Numerical routines for context mixing: context keys, bit predictions, the mixer and its adaptive probability map.

Bytes are first encoded with a prefix code of one to three nibbles, shortest for the most frequent, and each nibble
is predicted as four binary decisions. Each context has a key whose lowest four bits are reserved for a nibble; a key
combined with a nibble is a "cell". Training counts cells. Scoring looks up the logits ("stretch") ln(p / (1 - p)) of
a context's decisions, quantized to one byte each, so a single lookup provides the mixer inputs for four bits.

Predictions are signed toward the observed bit before mixing. The mixer and the probability map are symmetric
in 0 and 1, so the two probabilities always sum to one.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from spanlake.llm.context_table import ContextTable, find_run_starts

# The contexts are the last 2, 3, 4 and 6 complete bytes, and up to `HISTORY` bytes of the current word. Each also
# includes the partial code: the nibbles of the current byte seen so far.
ORDERS = (2, 3, 4, 6)
PREDICTORS = len(ORDERS) + 1
HISTORY = 8
NIBBLES = 16
# Escape nibbles: in first position, they signal that one or two more nibbles follow.
_ONE_MORE, _TWO_MORE = 14, 15

_STRETCH_STEPS = 12
_PSEUDO_COUNT = 0.125

# Separate weight sets for the first byte of a word, the next two bytes and the rest.
_GATE_BOUNDARIES = np.array([0, 1, 3, HISTORY + 1], np.uint8)
# Indexed by gate and offset within the word. One byte per decision: 1 where the gate is active.
_GATES = np.diff(
    np.arange(HISTORY + 1) < _GATE_BOUNDARIES[:, None], axis=0
) * np.uint32(0x01010101)
_INITIAL_WEIGHTS = np.array(
    [[0.05, 0.1, 0.2, 0.3, 0.35], [0, 0.1, 0.2, 0.2, 0.5], [0, 0.1, 0.3, 0.3, 0.35]],
    np.float32,
)
_LEARNING_RATE = 1.0
# Clip updates, or repeated confident mispredictions (e.g. on foreign text) would make the weights oscillate and diverge.
_MAX_WEIGHT_UPDATE = 0.05 / _STRETCH_STEPS

# The mixer output is quantized to these logit levels, each with a prior worth `_REFINING_PRIOR` observations.
_LEVELS_PER_UNIT = 4
_LEVELS = (
    np.arange(-10 * _LEVELS_PER_UNIT, 10 * _LEVELS_PER_UNIT + 1, dtype=np.float32)
    / _LEVELS_PER_UNIT
)
_REFINING_PRIOR = 500.0

_INITIAL_STEP_SIZE = 96
_MAX_STEP_SIZE = 12_288

# Positions per chunk, sized so the working set fits in the CPU cache.
_PART = 1 << 14
# To find duplicates, nibbles are ordered by a sort key whose lowest bits hold their position.
_POSITION_BITS = 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_LSB_MASK = 0x0101010101010101
_HIGHEST_ORDER_MASK = np.uint64(256 ** ORDERS[-1] - 1)

# A key stores its order in the bits above the context. A word does not fit, so its key is a flag and a 59-bit hash.
_ORDER_SHIFT, _CONTEXT_SHIFT = 58, 10
_WORD_FLAG = np.uint64(1 << 63)
KEY_MASK = ~np.uint64(NIBBLES - 1)
# Indexed by the previous stored nibble: the key bits for the current byte's partial code, or 0 at a byte boundary.
_PARTIAL_CODE_BITS = np.array(
    [
        prev << 4 if prev in (_ONE_MORE, _TWO_MORE) or prev >> 4 == 2 else 0
        for prev in range(64)
    ],
    "u8",
)

# Four bytes per nibble, one per decision: 1 where the bit is 0, and -1 where it is 1.
_SIGNS = (
    (1 - 2 * (np.arange(NIBBLES)[:, None] >> np.arange(3, -1, -1) & 1))
    .astype(np.int8)
    .view(np.uint32)
    .ravel()
)


def build_prefix_code(byte_counts: np.ndarray) -> list[bytes]:
    """Return the codeword for each byte. Each nibble takes one byte, with its index in the high bits; a space is 0."""
    code = [
        bytes([_TWO_MORE, 0x20 | byte >> 4, 0x30 | byte & 15]) for byte in range(256)
    ]
    by_frequency = sorted(
        range(256), key=lambda byte: (byte != ord(" "), -byte_counts[byte])
    )
    for rank, byte in enumerate(by_frequency[: _ONE_MORE + NIBBLES]):
        code[byte] = bytes(
            [rank] if rank < _ONE_MORE else [_ONE_MORE, 0x10 | rank - _ONE_MORE]
        )
    return code


class Contexts:
    """Contexts for the nibble `stream` that encodes `data`, starting after the first `HISTORY` bytes."""

    def __init__(self, stream: np.ndarray, data: np.ndarray):
        self._stream = stream
        self._windows = _windows(data)
        is_last_nibble = (stream < _ONE_MORE) | (stream & 0x10 > 0)
        self._bytes_done = np.cumsum(is_last_nibble, dtype=np.int32)

    def __len__(self) -> int:
        return len(self._stream)

    def keys(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each predictor's keys at `positions`, and each nibble's byte offset within its word."""
        history = self._windows[self._bytes_done.take(positions - 1) - HISTORY].astype(
            np.uint64
        )
        return _context_keys(
            history, _PARTIAL_CODE_BITS.take(self._stream.take(positions - 1))
        )

    def spans(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """For each position in a range, return the history bytes used by any context, and the partial code plus nibble."""
        byte_indices = self._bytes_done[start - 1 : end - 1]
        prev_nibbles = self._stream[start - 1 : end - 1]
        history = self._windows[
            byte_indices[0] - HISTORY : byte_indices[-1] - HISTORY + 1
        ].astype(np.uint64)
        history &= _current_word_mask(history) | _HIGHEST_ORDER_MASK
        code_bits = (
            _PARTIAL_CODE_BITS.take(prev_nibbles, mode="clip")
            | self._stream[start:end] & NIBBLES - 1
        )
        return history.take(byte_indices - byte_indices[0], mode="clip"), code_bits


class ByteContexts:
    """Byte-indexed variant of `Contexts` for order-independent work. Only the required bytes are expanded to nibbles."""

    def __init__(self, data: np.ndarray, code: list[bytes]):
        # Represent each byte by the rank of its codeword, so sorted bytes produce sorted cells.
        codewords = sorted(code)
        self._windows = _windows(data)
        self._ranks = np.frombuffer(
            data.tobytes().translate(bytes(map(codewords.index, code))), np.uint8
        )
        self._lengths = np.array(list(map(len, codewords)), np.uint8)
        padded = np.array(
            [list((b"\0" + codeword).ljust(4, b"\0")) for codeword in codewords],
            np.uint8,
        ).T
        self._current = np.ascontiguousarray(
            _PARTIAL_CODE_BITS[padded[:-1]] | padded[1:] & NIBBLES - 1
        )
        self._last_begun = (
            self._current[self._lengths - 1, np.arange(len(code))] & KEY_MASK
        )

    def keys(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each predictor's keys for all nibbles of the bytes at `positions`, and each nibble's byte position."""
        byte_indices, code_bits = self._spelled(self._ranks.take(positions))
        positions = positions.take(byte_indices)
        return (
            _context_keys(
                self._windows[positions - HISTORY].astype(np.uint64),
                code_bits & KEY_MASK,
            )[0],
            positions,
        )

    def rarest(self, chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the longest contexts for each byte's last nibble, and each key's byte index.

        Every other context of a byte occurs at least as often as one of these.
        """
        history, long_word_indices, words = self._behind(chunk)
        partial_code = self._last_begun.take(self._ranks[chunk])
        keys = _highest_order_keys(history, partial_code), _word_keys(
            words, partial_code.take(long_word_indices)
        )
        return np.concatenate(keys), np.concatenate(
            [np.arange(len(history)), long_word_indices]
        )

    def longest(
        self, chunk: slice, coded_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-gram ending at each byte in `coded_mask`, and the cells of words it does not cover.

        All other contexts are suffixes of the highest order: see `truncate_to_order` and `derive_short_word_cells`.
        """
        (history, long_word_indices, words), ranks = (
            self._behind(chunk),
            self._ranks[chunk],
        )
        is_coded = coded_mask.take(long_word_indices)
        byte_indices, code_bits = self._spelled(ranks.take(long_word_indices[is_coded]))
        ngrams = (history & _HIGHEST_ORDER_MASK) << np.uint64(8) | ranks
        return (
            ngrams[coded_mask],
            _word_keys(words[is_coded].take(byte_indices), code_bits & KEY_MASK)
            | code_bits & ~KEY_MASK,
        )

    def cells(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand n-gram counts into highest-order cells and their counts. The cells may contain duplicates."""
        ngram_indices, code_bits = self._spelled(ngrams.astype(np.uint8))
        return _highest_order_keys(
            ngrams.take(ngram_indices) >> np.uint64(8), code_bits
        ), counts.take(ngram_indices)

    def _behind(self, chunk: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each byte's history, the indices whose highest-order context has no space, and the words at those indices."""
        history = self._windows[chunk.start - HISTORY : chunk.stop - HISTORY].astype(
            np.uint64
        )
        word_mask = _current_word_mask(history)
        long_word_indices = np.flatnonzero(word_mask >= _HIGHEST_ORDER_MASK)
        return history, long_word_indices, (history & word_mask).take(long_word_indices)

    def _spelled(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and the partial code plus nibble for all first, then second, then third nibbles."""
        lengths = self._lengths.take(ranks)
        byte_indices = [
            np.flatnonzero(lengths > nibble_index)
            for nibble_index in range(len(self._current))
        ]
        code_bits = [
            by_rank.take(ranks.take(indices))
            for by_rank, indices in zip(self._current, byte_indices)
        ]
        return np.concatenate(byte_indices), np.concatenate(code_bits)


def _windows(data: np.ndarray) -> np.ndarray:
    """Return sliding windows of `HISTORY` bytes as integers, with spaces mapped to 0."""
    return np.ndarray(len(data) - HISTORY + 1, ">u8", data ^ ord(" "), strides=(1,))


def _context_keys(
    history: np.ndarray, partial_code: np.ndarray, orders: Sequence[int] = ORDERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys for `orders` and for the word context, and the byte offset within the current word."""
    word_mask = _current_word_mask(history)
    full_context = history << np.uint64(_CONTEXT_SHIFT) | partial_code
    keys = *(truncate_to_order(full_context, order) for order in orders), _word_keys(
        history & word_mask, partial_code
    )
    return np.stack(keys), np.bitwise_count(word_mask) >> 3


def _current_word_mask(history: np.ndarray) -> np.ndarray:
    """Return a mask that keeps only the bytes after the last space."""
    spaces = (history.view(np.uint8) == 0).view(np.uint64)
    return spaces ^ (spaces - np.uint64(1))


def _highest_order_keys(history: np.ndarray, partial_code: np.ndarray) -> np.ndarray:
    return truncate_to_order(
        history << np.uint64(_CONTEXT_SHIFT) | partial_code, ORDERS[-1]
    )


def _word_keys(words: np.ndarray, partial_code: np.ndarray) -> np.ndarray:
    hashes = words * _HASH_MULTIPLIER
    return (
        hashes ^ hashes >> np.uint64(32) ^ partial_code
    ) * _HASH_MULTIPLIER & KEY_MASK | _WORD_FLAG


def split_order_and_word_cells(
    cells: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split sorted cells and their counts into fixed-order contexts and word contexts."""
    split_index = np.searchsorted(cells, _WORD_FLAG)
    return [
        (cells[:split_index], counts[:split_index]),
        (cells[split_index:], counts[split_index:]),
    ]


def derive_short_word_cells(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For highest-order cells that contain a space, return the cells of the word following it, and their counts."""
    history = cells >> np.uint64(_CONTEXT_SHIFT)
    word_mask = _current_word_mask(history)
    is_short = word_mask < _HIGHEST_ORDER_MASK
    code_bits = cells[is_short] & np.uint64((1 << _CONTEXT_SHIFT) - 1)
    return (
        _word_keys((history & word_mask)[is_short], code_bits & KEY_MASK)
        | code_bits & ~KEY_MASK,
        counts[is_short],
    )


def truncate_to_order(keys: np.ndarray, order: int) -> np.ndarray:
    """Truncate higher-order keys or cells to `order`."""
    return keys & np.uint64((256**order << _CONTEXT_SHIFT) - 1) | np.uint64(
        order << _ORDER_SHIFT
    )


def counts_to_predictions(counts: np.ndarray) -> np.ndarray:
    """Convert each context's 16 counts into two halves of eight quantized logits that a bit is 0.

    A nibble's first bit selects the half, which holds the first decision and the seven that can follow it.
    """
    child_counts = counts.astype(np.float64)
    levels = []
    for width in (8, 4, 2, 1):
        zeros = child_counts[:, ::2]
        ones = child_counts[:, 1::2]
        logits = np.log(zeros + _PSEUDO_COUNT) - np.log(ones + _PSEUDO_COUNT)
        quantized = np.rint(logits * _STRETCH_STEPS).clip(-127, 127).astype(np.int8)
        levels.append(
            quantized.reshape(-1, 2, width // 2)
            if width > 1
            else quantized[:, None].repeat(2, axis=1)
        )
        child_counts = zeros + ones
    return np.concatenate(levels[::-1], axis=2).view(np.uint64)[..., 0]


def _lookup_predictions(
    keys: np.ndarray, nibbles: np.ndarray, tables: Sequence[ContextTable]
) -> np.ndarray:
    """Return each nibble's four bit predictions from the first table that contains its context, or 0 if none does."""
    first_bits = (nibbles >> 3).astype(np.int64)
    halves, missing = tables[0].look_up(keys, first_bits)
    for table in filter(len, tables[1:]):
        halves.ravel()[missing], still_missing = table.look_up(
            keys.take(missing), first_bits.take(missing % nibbles.size)
        )
        missing = missing[still_missing]
    low_bits = halves.astype(np.uint32)
    high_bits = (halves >> np.uint64(32)).astype(np.uint32)
    third = low_bits >> (2 * (nibbles & 4)).astype(np.uint32) & np.uint32(0xFF0000)
    fourth = high_bits >> (4 * (nibbles & 6)).astype(np.uint32) << np.uint32(24)
    return (low_bits & np.uint32(0xFFFF) | third | fourth).view(np.int8) * _SIGNS.take(
        nibbles
    ).view(np.int8)


class MixerInputs:
    """Mixer inputs and gates for every position in a stream.

    Positions with the same nibble and history are sorted together and share a row, so their contexts are looked up
    once. Sorting uses hashes, but deduplication compares the actual bytes.
    """

    def __init__(self, contexts: Contexts, tables: Sequence[ContextTable]):
        self._row_at = np.empty(len(contexts), np.int32)
        self._rows = _allocate_aligned_rows(len(contexts), PREDICTORS + len(_GATES))
        next_row = 1
        self._row_at[:HISTORY] = self._rows[0] = 0
        for positions, history, code_bits in _group_by_context(contexts):
            is_new = np.ones(len(positions), bool)
            is_new[1:] = (history[1:] != history[:-1]) | (
                code_bits[1:] != code_bits[:-1]
            )
            row_ids = is_new.astype(np.int32)
            row_ids[0] = next_row
            self._row_at[positions] = row_ids.cumsum(dtype=np.int32, out=row_ids)
            starts = np.flatnonzero(is_new)
            self._rows[next_row : next_row + len(starts)] = _build_inputs_and_gates(
                history.take(starts), code_bits.take(starts), tables
            ).T
            next_row += len(starts)

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs shaped (text, predictor, bit) and gates shaped (text, gate, bit). No gate is active at position 0."""
        rows = self._rows.take(
            self._row_at.take(positions, mode="clip"), axis=0, mode="clip"
        )
        values = (
            np.ascontiguousarray(rows.swapaxes(1, 2)).view(np.int8).astype(np.float32)
        )
        return values[:, :PREDICTORS], values[:, PREDICTORS:]


def _allocate_aligned_rows(rows: int, columns: int) -> np.ndarray:
    """Allocate an uninitialized uint32 matrix aligned to a cache line, so an eight-column row takes a single read."""
    buffer = np.empty(rows * columns + 16, np.uint32)
    return buffer[-buffer.ctypes.data % 64 // buffer.itemsize :][
        : rows * columns
    ].reshape(rows, columns)


def _group_by_context(
    contexts: Contexts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of positions and their spans, sorted by code bits, lower-order history hash and full history hash."""
    code_shift = np.uint64(64 - _CONTEXT_SHIFT)
    for block_start in range(HISTORY, len(contexts), 1 << _POSITION_BITS):
        sort_keys = np.arange(
            min(1 << _POSITION_BITS, len(contexts) - block_start), dtype=np.uint64
        )
        histories = np.empty_like(sort_keys)
        for start in range(0, len(sort_keys), _PART):
            end = min(start + _PART, len(sort_keys))
            history, code_bits = contexts.spans(block_start + start, block_start + end)
            # The low half of the product depends only on the last four bytes. Take 19 bits from it and 13 from the high half.
            product = history * _HASH_MULTIPLIER
            hashes = product & np.uint64(0xFFFFE000) | product >> np.uint64(51)
            sort_keys[start:end] |= code_bits << code_shift | hashes << np.uint64(
                _POSITION_BITS
            )
            histories[start:end] = history
        sort_keys.sort()
        for chunk in np.split(sort_keys, range(4 * _PART, len(sort_keys), 4 * _PART)):
            indices = chunk.view(np.int64) & (1 << _POSITION_BITS) - 1
            yield block_start + indices, histories.take(
                indices, mode="clip"
            ), chunk >> code_shift


def _build_inputs_and_gates(
    history: np.ndarray, code_bits: np.ndarray, tables: Sequence[ContextTable]
) -> np.ndarray:
    """Return four bytes per span for each predictor, then each gate. Adjacent spans with equal suffixes share lower-order lookups."""
    nibbles = code_bits.astype(np.uint8) & NIBBLES - 1
    long_keys, word_offsets = _context_keys(history, code_bits & KEY_MASK, ORDERS[-1:])
    starts = find_run_starts(truncate_to_order(long_keys[0], ORDERS[-2]) | nibbles)
    run_keys = long_keys[0].take(starts)
    short_logits = _lookup_predictions(
        np.stack([truncate_to_order(run_keys, order) for order in ORDERS[:-1]]),
        nibbles.take(starts),
        tables,
    )
    run_ids = np.arange(len(starts)).repeat(np.diff(starts, append=len(history)))
    long_logits = _lookup_predictions(long_keys, nibbles, tables).view(np.uint32)
    return np.concatenate(
        [
            short_logits.view(np.uint32).take(run_ids, axis=1),
            long_logits,
            _GATES.take(word_offsets, axis=1),
        ]
    )


def compute_code_lengths(
    contexts: Contexts, offsets: np.ndarray, tables: Sequence[ContextTable]
) -> np.ndarray:
    """Return the code length in bits of each text in a stream. Each text starts with `HISTORY` uncoded padding spaces.

    Each text has its own mixer. Texts are processed in batches, with a step size that grows with the offset,
    and a mixer trains on each step only after predicting it.
    """
    inputs = MixerInputs(contexts, tables)
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][order, None] + HISTORY
    ends = offsets[1:][order, None]
    mixers = _Mixers(len(order))
    bits = np.zeros(len(order))
    offset = 0
    while num_active := np.count_nonzero(starts + offset < ends):
        step = min(max(offset // 4, _INITIAL_STEP_SIZE), _MAX_STEP_SIZE)
        batch_size = 2 * _PART // step or 1
        for batch_start in range(0, num_active, batch_size):
            batch = slice(batch_start, min(batch_start + batch_size, num_active))
            positions = starts[batch] + np.arange(
                offset,
                min(offset + step, ends[batch_start, 0] - starts[batch_start, 0]),
            )
            in_bounds = positions < ends[batch]
            bits[batch] += mixers.predict_and_learn(
                batch, *inputs.at(positions * in_bounds), in_bounds
            )
        offset += step
    return bits[np.argsort(order)]


class _Mixers:
    """Per-text state: the gated weights of a logistic mixer and the counts of its adaptive probability map."""

    def __init__(self, num_texts: int):
        self._weights = np.tile(_INITIAL_WEIGHTS / _STRETCH_STEPS, (num_texts, 1, 1))
        self._tallies = np.zeros((num_texts, len(_LEVELS)), np.float32)

    def predict_and_learn(
        self, batch: slice, inputs: np.ndarray, gates: np.ndarray, in_bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's code length for one step and update its mixer. `inputs` is shaped (text, predictor, bit).

        No gate is active past the end of a text, so each padding nibble costs exactly four bits, which are subtracted.
        """
        mixed = self._weights[batch] @ inputs
        logits = np.einsum("tgb,tgb->tb", mixed, gates)
        logits.clip(_LEVELS[0], _LEVELS[-1], out=logits)

        rate = _LEARNING_RATE / (inputs.shape[-1] * _STRETCH_STEPS**2)
        odds = np.exp(logits)
        odds += 1
        errors = np.multiply(gates, np.divide(rate, odds, out=odds)[:, None], out=mixed)
        self._weights[batch] += (errors @ inputs.swapaxes(1, 2)).clip(
            -_MAX_WEIGHT_UPDATE, _MAX_WEIGHT_UPDATE
        )
        return self._refined_bits(batch, logits) - 4 * np.count_nonzero(
            ~in_bounds, axis=1
        )

    def _refined_bits(self, batch: slice, logits: np.ndarray) -> np.ndarray:
        """Return code lengths calibrated by each logit level's accuracy earlier in the text. Overwrites `logits`."""
        level_counts = self._tallies[batch]
        center_bins = np.arange(
            len(_LEVELS) // 2, level_counts.size, len(_LEVELS), dtype=np.float32
        )[:, None]
        logits *= _LEVELS_PER_UNIT
        bins = np.add(np.rint(logits, out=logits), center_bins, out=logits).astype(
            np.intp
        )
        step_counts = (
            np.bincount(bins.ravel(), minlength=level_counts.size)
            .reshape(level_counts.shape)
            .astype(np.float32)
        )
        probs = (level_counts + _REFINING_PRIOR / (1 + np.exp(-_LEVELS))) / (
            level_counts + level_counts[:, ::-1] + _REFINING_PRIOR
        )
        level_counts += step_counts
        return -(step_counts * np.log2(probs)).sum(axis=1, dtype=np.float64)
