"""Task-local storage for context counts and predictions. Full keys are stored, so contexts never share a slot."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash keys uniformly into buckets. `num_buckets` must be less than 2 ** 32."""
    hashes = keys * _HASH_MULTIPLIER
    hashes >>= np.uint64(32)
    hashes *= np.uint64(num_buckets)
    hashes >>= np.uint64(32)
    return hashes.view(np.int64)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


class Tally:
    """Per-cell counts, buffered in batches and aggregated on demand."""

    def __init__(self):
        self._cells = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]

    def __len__(self) -> int:
        return sum(map(len, self._cells))

    def add(self, cells: np.ndarray, counts: np.ndarray) -> "Tally":
        """Buffer `counts` for `cells`, which may contain duplicates."""
        self._cells.append(cells)
        self._counts.append(counts)
        return self

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct cells and their total counts, compacting the buffer to that result."""
        cells, self._cells = np.concatenate(self._cells), []
        counts, self._counts = np.concatenate(self._counts), []
        order = np.argsort(cells, kind="stable")
        cells = cells.take(order, mode="clip")
        prefix_sums = np.zeros(len(order) + 1, np.int64)
        counts.take(order, out=prefix_sums[1:], mode="clip")
        del order, counts
        run_starts = find_run_starts(cells)
        cells = cells.take(run_starts, mode="clip")
        prefix_sums = prefix_sums.cumsum(out=prefix_sums).take(
            np.append(run_starts, len(prefix_sums) - 1), mode="clip"
        )
        counts = np.diff(prefix_sums)
        self.add(cells, counts)
        return cells, counts


class ContextTable:
    """A hash table mapping non-zero context keys to the two halves of their predictions.

    Each input row holds a key and two halves. The entry with the highest `priority` in a bucket takes the bucket's
    home slot, so most lookups need a single memory access. Colliding entries are chained through free slots.
    """

    def __init__(self, entries: np.ndarray, priority: np.ndarray | int = 0):
        self._size = len(entries)
        slots = hash_to_bucket(entries[:, 0], self._size)
        order = np.argsort((slots << 8) - priority)
        slots = slots.astype(np.int32).take(order)
        is_free = np.ones(self._size, bool)
        is_collision = slots[1:] == slots[:-1]
        is_free[slots] = False
        slots[1:][is_collision] = np.flatnonzero(is_free)
        self._next = np.full(self._size + 1, self._size, np.int32)
        self._next[slots[:-1][is_collision]] = slots[1:][is_collision]
        order[slots] = order.copy()
        del slots, is_free, is_collision
        self._entries = np.zeros((self._size + 1, 3), np.uint64)
        entries.take(order, axis=0, out=self._entries[:-1], mode="clip")

    def __len__(self) -> int:
        return self._size

    def __setstate__(self, state: dict) -> None:
        # Copy the arrays: NumPy only requests huge pages, which speed up random access, for memory it allocates.
        self._size, self._next, self._entries = (
            state["_size"],
            state["_next"].copy(),
            state["_entries"].copy(),
        )

    def look_up(
        self, keys: np.ndarray, half_indices: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected half for each key (0 if missing) and the flat indices of the missing keys."""
        offsets, missing_indices = self._find(keys.ravel())
        return (
            self._entries.ravel().take(
                offsets.reshape(keys.shape) + (1 + half_indices), mode="clip"
            ),
            missing_indices,
        )

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat indices of the keys that are missing from the table."""
        return self._find(keys.ravel())[1]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's flat offset (the all-zero sentinel row if missing) and the indices of the missing keys."""
        flat_entries = self._entries.ravel()
        slots = hash_to_bucket(keys, self._size)
        offsets = 3 * slots
        initial_misses = pending = np.flatnonzero(
            flat_entries.take(offsets, mode="clip") != keys
        )
        slots = slots.take(pending)
        keys = keys.take(pending)
        while len(pending):
            slots = self._next.take(slots, mode="clip").astype(np.int64)
            offsets[pending] = probe_offsets = 3 * slots
            unresolved = np.flatnonzero(
                (flat_entries.take(probe_offsets, mode="clip") != keys)
                & (slots < self._size)
            )
            pending = pending.take(unresolved)
            slots = slots.take(unresolved)
            keys = keys.take(unresolved)
        return offsets, initial_misses[offsets.take(initial_misses) == 3 * self._size]
