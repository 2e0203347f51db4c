"""Vectorised byte-pair encoding (BPE) of a batch of words by replaying the merges in rank order."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from spanlake.llm.batches import flatten_to_bytes

_SENTINEL = np.iinfo(np.int32).max
_ID_BITS = 32


def build_merge_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all mergeable token pairs and the rank of each merged token."""
    merges = {
        ranks[token[:split]] << _ID_BITS | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    pair_keys = sorted(merges)
    return np.array([*pair_keys, np.iinfo(np.int64).max]), np.array(
        [*map(merges.get, pair_keys), _SENTINEL], np.int32
    )


def replay_merges(
    words: pa.Array,
    byte_ids: np.ndarray,
    pair_keys: np.ndarray,
    merge_ranks: np.ndarray,
) -> pa.ListArray:
    """Encode each word as token ids, merging the lowest-rank pair first and breaking ties left to right."""
    data, offsets = flatten_to_bytes(words)
    state = _MergeState(
        np.insert(byte_ids[data], offsets, _SENTINEL), pair_keys, merge_ranks
    )
    while state.queue:
        state.merge_lowest_rank()
    tokens = state.tokens[state.tokens >= 0]
    return pa.ListArray.from_arrays(
        np.flatnonzero(tokens == _SENTINEL) - np.arange(len(offsets)),
        tokens[tokens != _SENTINEL],
    )


class _MergeState:
    """A doubly linked list of the tokens of all words, with a sentinel before and after each word.

    `index` is an inverted index from a pair's rank to its start positions. A merge visits only those positions
    and re-ranks only the adjacent pairs. Entries it makes stale are skipped lazily.
    """

    def __init__(
        self, tokens: np.ndarray, pair_keys: np.ndarray, merge_ranks: np.ndarray
    ):
        self.tokens = tokens
        self._pairs = pair_keys
        self._merged = merge_ranks
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._gaps = np.flatnonzero(tokens == _SENTINEL)
        self._pending = np.full(len(tokens), _SENTINEL, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._post(positions[:-1], self._rank(tokens[:-1], tokens[1:]))

    def merge_lowest_rank(self) -> None:
        """Apply the lowest-rank queued merge at every eligible position."""
        rank = heapq.heappop(self.queue)
        positions = np.concatenate(self.index.pop(rank))
        positions = np.sort(positions[self._pending[positions] == rank])
        if not len(positions):
            return
        if len(positions) > 1:
            positions = self._due(self._apart(positions), rank)
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        (
            self.tokens[positions],
            self.tokens[right_positions],
            self._pending[right_positions],
        ) = (rank, -1, _SENTINEL)
        self._after[positions], self._before[next_positions] = next_positions, positions
        affected = np.concatenate([self._before[positions], positions])
        self._post(
            affected,
            self._rank(self.tokens[affected], self.tokens[self._after[affected]]),
        )

    def _rank(
        self, left: np.ndarray | np.int32, right: np.ndarray | np.int32
    ) -> np.ndarray:
        keys = left.astype(np.int64) << _ID_BITS | right
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], _SENTINEL)

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._pending[positions] = ranks
        order = np.flatnonzero(ranks != _SENTINEL)
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        boundaries = (
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            if len(ranks)
            else []
        )
        for rank, start, end in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:end])

    def _apart(self, positions: np.ndarray) -> np.ndarray:
        """Deduplicate positions and, where pairs overlap as in `aaaa`, keep every other pair from the left."""
        if not (self._after[positions[:-1]] >= positions[1:]).any():
            return positions
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions to merge now.

        If a merge creates a lower-rank pair, that pair must be merged first, so the rest of the word is deferred.
        """
        word_ids = self._gaps.searchsorted(positions)
        non_final = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        if not len(non_final):
            return positions
        pair_starts = positions[non_final]
        merged_token = np.int32(rank)
        follows_merge = (
            self._before[self._before[pair_starts]] == positions[non_final - 1]
        )
        left_ranks = self._rank(
            np.where(
                follows_merge, merged_token, self.tokens[self._before[pair_starts]]
            ),
            merged_token,
        )
        right_ranks = self._rank(
            merged_token, self.tokens[self._after[self._after[pair_starts]]]
        )
        preempting = non_final[np.minimum(left_ranks, right_ranks) < rank]
        if not len(preempting):
            return positions
        deferred_word_ids = np.zeros_like(word_ids)
        deferred_word_ids[preempting + 1] = word_ids[preempting]
        is_deferred = np.maximum.accumulate(deferred_word_ids) == word_ids
        word_ends = self._gaps[np.unique(word_ids[is_deferred])]
        # Pairs skipped as overlapping may become eligible again, so requeue all pairs of this rank in those words.
        for start, end in zip(
            self._gaps[self._gaps.searchsorted(word_ends) - 1], word_ends
        ):
            requeue_positions = start + np.flatnonzero(self._pending[start:end] == rank)
            self._post(requeue_positions, self._pending[requeue_positions])
        return positions[~is_deferred]
