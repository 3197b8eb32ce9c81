"""Byte-level BPE vocabulary and the merge algorithms that encode pre-tokenized pieces as tokens."""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from mainbank.filesystem import SharedPath

_NO_TOKEN = np.iinfo(np.int32).max
# Vectorized merging is quadratic in piece length, so longer pieces use a heap-based merge that gives the same result.
_MAX_VECTORIZED_BYTES = 48


class Vocabulary:
    """BPE tokens indexed by rank. The adjacent pair forming the lowest-ranked token merges first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_TOKEN)]
        ).T.copy()

    def merge(self, pieces: Sequence[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each piece with its token ids packed as little-endian 32-bit integers. Input order is not preserved."""
        pieces_by_length = defaultdict(list)
        for piece in pieces:
            if piece in self._ranks:
                yield piece, self._ranks[piece].to_bytes(4, "little")
            elif len(piece) > _MAX_VECTORIZED_BYTES:
                yield piece, np.array(self._merge_by_heap(piece), "<i4").tobytes()
            else:
                pieces_by_length[len(piece)].append(piece)
        yield from self._merge_in_lockstep(pieces_by_length)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token for each pair, or ``_NO_TOKEN`` if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_TOKEN
        ).astype(np.int32)

    def _merge_in_lockstep(
        self, pieces_by_length: dict[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Apply one vectorized merge to all pieces of ``width`` tokens, batch them with those of ``width - 1``, and repeat.

        Each row of ``tokens`` is a piece with a sentinel at both ends. ``merge_ranks`` holds the rank of the token that
        each adjacent pair would form.
        """
        max_length = max(pieces_by_length, default=0)
        pieces = np.empty(0, object)
        tokens = np.empty((0, max_length + 2), np.int32)
        merge_ranks = np.empty((0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            new_tokens = self._byte_ranks[
                np.frombuffer(b"".join(pieces_by_length[width]), np.uint8)
            ].reshape(-1, width)
            new_tokens = np.pad(new_tokens, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
            pieces = np.concatenate([pieces, np.array(pieces_by_length[width], object)])
            tokens = np.vstack([tokens, new_tokens])
            merge_ranks = np.vstack(
                [merge_ranks, self._merged(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            is_done = merge_ranks.min(axis=1) == _NO_TOKEN
            yield from zip(
                pieces[is_done],
                tokens[is_done, 1:-1]
                .astype("<i4")
                .view(f"V{4 * width}")[:, 0]
                .tolist(),
            )
            pieces = pieces[~is_done]
            tokens = tokens[~is_done]
            merge_ranks = merge_ranks[~is_done]

            rows = np.arange(len(pieces))
            merge_indices = merge_ranks.argmin(axis=1)
            tokens[rows, merge_indices] = merge_ranks[rows, merge_indices]
            tokens = _drop_column_per_row(tokens, merge_indices + 1)
            merge_ranks = _drop_column_per_row(merge_ranks, merge_indices)
            for left in (merge_indices - 1, merge_indices):
                merge_ranks[rows, left] = self._merged(
                    tokens[rows, left], tokens[rows, left + 1]
                )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Encode one piece using a linked list of token offsets and a min-heap of candidate merges, which may go stale."""
        size = len(piece)
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                middle = next_start[start]
                end = next_start[next_start[start]]
                if piece[start:end] in self._ranks:
                    heapq.heappush(
                        heap, (self._ranks[piece[start:end]], start, middle, end)
                    )

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, -1, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_start)
            if end >= 0
        ]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in SharedPath(spark, path).read_text().splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not ranks:
        raise FileNotFoundError(f"no vocabulary at {path}")
    return Vocabulary(ranks)


def _drop_column_per_row(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``column_indices[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < column_indices[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )
