"""Batch texts into contiguous UTF-8 byte arrays of about 1 MB for vectorized processing within tasks.

Texts are never split, so task memory scales with the longest text rather than with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from mainbank.llm.vectors import to_binary_array, iter_batch_slices

BLOCK_BYTES = 1 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class ByteRanges:
    """Non-overlapping byte ranges in a block, such as words. Text ``i`` contains ranges ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of ranges in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each range."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def values(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(np.arange(len(self.starts)) * 2)


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, mask: np.ndarray) -> ByteRanges:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return ByteRanges(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> ByteRanges:
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    def between(self, lowest: str, highest: str) -> np.ndarray:
        """Return a mask of the bytes between ``lowest`` and ``highest``, inclusive."""
        return (self.data >= ord(lowest)) & (self.data <= ord(highest))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield block-sized slices of the record batches, each paired with a ``TextBlock`` of its ``text`` column."""
    for batch in batches:
        for row_slice in _block_slices(batch["text"]):
            yield batch[row_slice], TextBlock.of(batch["text"][row_slice])


def make_text_udf(
    block_fn: Callable[[TextBlock], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Wrap ``block_fn``, which returns one result per text, as an Arrow UDF over a non-null text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                block_fn(TextBlock.of(texts[row_slice]))
                for row_slice in _block_slices(texts)
            ]
        )

    return arrow_udf(apply, result_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured; Spark's default suits short rows, not documents."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def _block_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
