"""Byte-pair encoding: merge the lowest-ranked adjacent pair first, taking the leftmost on ties."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max

# Vectorised merging takes time quadratic in a piece's byte length, so longer pieces use a heap.
_MATRIX_WIDTH = 96


class BpeMerger:
    """Encode pieces as token ids. ``ranks`` maps each token to its id, also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        tokens_by_id = dict(zip(ranks.values(), ranks))
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE], np.int32)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Pieces already in the vocabulary map directly to one id."""
        data, offsets = arrays.flatten_bytes(pieces)
        vocab_ids = pc.index_in(pieces, value_set=self.tokens).fill_null(-1).to_numpy()
        widths = np.where(vocab_ids < 0, np.diff(offsets), 0)
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])]
        for piece_index in np.flatnonzero(widths > _MATRIX_WIDTH):
            results.append(
                (
                    [piece_index],
                    np.array([self._merge_long(pieces[piece_index].as_py())]),
                )
            )
            widths[piece_index] = 0
        results += self._merge_short(data, offsets, widths)

        token_counts = np.zeros(len(pieces), np.int64)
        for piece_indices, ids in results:
            token_counts[piece_indices] = ids.shape[1]
        token_offsets = arrays.sizes_to_offsets(token_counts)
        flat_ids = np.empty(token_offsets[-1], np.int32)
        for piece_indices, ids in results:
            flat_ids[token_offsets[piece_indices, None] + np.arange(ids.shape[1])] = ids
        return arrays.as_lists(flat_ids, token_offsets)

    def _merge_short(self, data: np.ndarray, offsets: np.ndarray, widths: np.ndarray):
        """Merge pieces in batches of equal width, yielding finished ``(piece indices, ids)``.

        Each step applies one merge per piece and adds the results to the next narrower batch.
        """
        max_width = widths.max(initial=1)
        piece_indices = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(widths == width)
            new_ids = self._byte_ids[
                data[offsets[new_indices, None] + np.arange(width)]
            ]
            piece_indices = np.append(piece_indices, new_indices)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank(new_ids[:, :-1], new_ids[:, 1:])])
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ranks)), positions]
            can_merge = min_ranks != _NO_MERGE
            yield piece_indices[~can_merge], ids[~can_merge]
            piece_indices = piece_indices[can_merge]
            ids, ranks = self._merge_at(
                ids[can_merge],
                ranks[can_merge],
                positions[can_merge],
                min_ranks[can_merge],
            )
        yield piece_indices, ids

    def _merge_at(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        merged_ids: np.ndarray,
    ):
        is_before_merge = np.arange(ranks.shape[1]) < positions[:, None]
        ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[np.arange(len(ids)), positions] = merged_ids
        for columns in (positions - 1, positions):
            rows = np.flatnonzero((columns >= 0) & (columns < ranks.shape[1]))
            ranks[rows, columns[rows]] = self._rank(
                ids[rows, columns[rows]], ids[rows, columns[rows] + 1]
            )
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge with a heap of ``(rank, start, end)`` over a linked list of token boundaries."""
        size, heap = len(piece), []
        next_boundary = list(range(1, size + 3))
        prev_boundary = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= size and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_boundary[start]
            if middle and next_boundary[middle] == end:
                next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_boundary[start], end)
                push_candidate(start, next_boundary[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_boundary[:size])
            if end
        ]
