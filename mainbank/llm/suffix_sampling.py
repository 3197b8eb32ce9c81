"""Sample the suffixes to index without missing any long match.

Each substring of ``length`` bytes (a *window*) selects one of its positions as its *anchor*: the one whose next eight
bytes have the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the window's
bytes, so identical windows have anchors at the same offset, and the suffixes there share their first ``depth`` bytes.
Adjacent windows usually select the same anchor: with the defaults, about one suffix in 85 is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mainbank.llm.blocks import TextBlock
from mainbank.llm.vectors import is_run_start, mix_hashes

_NGRAM_BYTES = 8
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Windows per chunk, small enough that a position fits in 16 bits and can be packed with a 16-bit hash.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays of each anchor's text index, block offset, and the starts of the first and last window selecting it."""

    owners: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray

    def __getitem__(self, key: np.ndarray | slice) -> Anchors:
        return Anchors(*(column[key] for column in vars(self).values()))


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampler for matches of at least ``length`` bytes. Suffixes are sorted by their first ``depth`` bytes."""

    length: int = 200
    depth: int = 32

    def __post_init__(self) -> None:
        if not _NGRAM_BYTES <= self.depth <= self.length <= _STRIDE:
            raise ValueError(f"need {_NGRAM_BYTES} <= depth <= length <= {_STRIDE}")

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.depth

    def anchors(self, block: TextBlock) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        n_windows = max(len(block.data) - self.length + 1, 0)
        positions = np.empty(n_windows, np.int32)
        for start in range(0, n_windows, _STRIDE):
            positions[start : start + _STRIDE] = start + self._elect(
                block.data[start : start + _STRIDE + self.length - 1]
            )

        text_boundaries = np.concatenate(
            [block.bounds, block.bounds - self.length + 1]
        ).clip(0, n_windows)
        split_points = np.union1d(
            np.flatnonzero(is_run_start(positions)), text_boundaries
        )
        first_windows = split_points[:-1]
        last_windows = split_points[1:] - 1
        text_indices = block.owners(first_windows)
        return Anchors(
            text_indices, positions[first_windows], first_windows, last_windows
        )[first_windows + self.length <= block.bounds[text_indices + 1]]

    def prefixes(self, block: TextBlock, positions: np.ndarray) -> np.ndarray:
        """Return the first ``depth`` bytes of the suffixes at ``positions``."""
        return byte_rows(block.data, positions, self.depth).view(f"S{self.depth}")[:, 0]

    def _elect(self, data: np.ndarray) -> np.ndarray:
        ngrams = np.ndarray(len(data) - self.depth + 1, "<u8", data, strides=1)
        packed_keys = ((ngrams * _GOLDEN_RATIO_64) >> 48).astype(
            np.uint32
        ) << 16 | np.arange(len(ngrams), dtype=np.uint32)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
            window_size += step
        return packed_keys & 0xFFFF


def byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix whose rows are the ``width`` bytes at each start offset."""
    return (
        sliding_window_view(data, width)[starts]
        if len(starts)
        else np.empty((0, width), np.uint8)
    )


def prefix_hashes(prefixes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each fixed-width byte string, for use as a partition key."""
    matrix = (
        np.ascontiguousarray(prefixes).view(np.uint8).reshape(-1, prefixes.itemsize)
    )
    return mix_hashes(
        np.einsum(
            "ij,j->i", matrix, np.cumprod(np.full(prefixes.itemsize, _GOLDEN_RATIO_64))
        )
    )
