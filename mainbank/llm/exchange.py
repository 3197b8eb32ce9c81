"""Shuffle utilities for large numbers of small records.

One Spark row per window of a corpus would cost several times its payload in both space and time. Tasks therefore pack
fixed-width records into binary *pages* keyed by *bucket*. Spark shuffles the pages, and each task then reads one bucket
at a time as NumPy arrays. The number of buckets scales with the input, so bucket size stays bounded.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mainbank.llm.blocks import TextBlock
from mainbank.llm.vectors import to_binary_array, expand_ranges, is_run_start

# ``kind`` identifies the record dtype, and ``page`` preserves the order in which the records were packed.
PAGE_SCHEMA = "bucket bigint, kind bigint, page bigint, records binary"
PAGE_BYTES = 1 << 14
LOT_BYTES = 24 << 20


def bucket_count(spark: SparkSession, records: float, per_bucket: int) -> int:
    """Return the bucket count for about ``per_bucket`` records each, with at least four per shuffle partition."""
    return max(
        int(records) // per_bucket + 1,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup records into single-dtype batches of about ``LOT_BYTES``. Tasks combine duplicates within a batch."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for part in parts:
        buffers[part.dtype].append(part)
        buffered_bytes[part.dtype] += part.nbytes
        if buffered_bytes[part.dtype] >= LOT_BYTES:
            del buffered_bytes[part.dtype]
            yield concatenate(buffers.pop(part.dtype))
    yield from map(concatenate, buffers.values())


def concatenate(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate same-dtype arrays as raw bytes, which is faster than field by field and preserves byte order."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def pack_pages(kind: int, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Group records by bucket and serialize them into pages."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    run_starts = np.flatnonzero(is_run_start(buckets))
    records_per_page = PAGE_BYTES // records.itemsize + 1
    run_ids, page_ids = expand_ranges(
        np.zeros_like(run_starts),
        -(-np.diff(run_starts, append=len(buckets)) // records_per_page),
    )
    page_starts = run_starts[run_ids] + page_ids * records_per_page
    payload = to_binary_array(
        records.take(order).view(np.uint8),
        np.append(page_starts, len(buckets)) * records.itemsize,
    )
    columns = [
        buckets[page_starts],
        np.full(len(page_starts), kind),
        page_ids,
        payload.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "kind", "page", "records"])


def unpack_pages(pages: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records of one ``kind``. Records from a single ``pack_pages`` call keep their original order."""
    payload = pages.filter(pc.equal(pages["kind"], kind)).sort_by("page")["records"]
    return TextBlock.of(payload.combine_chunks()).data.copy().view(dtype)


def apply_per_bucket(
    pages: DataFrame, func: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Shuffle ``pages`` by bucket and apply ``func`` to each bucket's pages."""
    return pages.groupBy("bucket").applyInArrow(
        lambda bucket: pa.Table.from_batches(func(bucket)), schema
    )
