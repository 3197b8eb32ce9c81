"""Utilities for merging the spans to remove from documents and joining them back to the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    lit,
    zip_with,
)

from mainbank.llm.documents import ROW_KEY
from mainbank.llm.exchange import pack_pages, apply_per_bucket, unpack_pages
from mainbank.llm.vectors import (
    to_list_array,
    to_record_array,
    is_run_start,
    mix_hashes,
    to_struct_array,
)
from mainbank.workspace import materialize_to_parquet

SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("row_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
SPAN_KIND = -1
SPANS_TYPE = "array<struct<start: int, end: int>>"


def make_spans(records: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build one span per record, keyed by the record's document."""
    return to_record_array(
        SPAN_DTYPE,
        doc=records["doc"],
        row_hash=records["row_hash"],
        start=starts,
        end=ends,
    )


def document_buckets(records: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        mix_hashes(
            mix_hashes(records["doc"].astype(np.uint64))
            + records["row_hash"].astype(np.uint64)
        )
        % n_buckets
    )


def pack_spans(spans: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Merge spans locally and pack them into shuffle pages, bucketed by document."""
    spans = merge_spans(spans)
    return pack_pages(SPAN_KIND, spans, document_buckets(spans, n_buckets))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, and sort them by document and start."""
    spans = spans.take(np.lexsort((spans["start"], spans["row_hash"], spans["doc"])))
    doc_offsets = np.cumsum(is_run_start(spans["doc"], spans["row_hash"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (doc_offsets + spans["start"])[1:] > running_max_end[:-1]
    merged = spans.compress(is_new_span)
    merged["end"] = (running_max_end - doc_offsets)[np.roll(is_new_span, -1)]
    return merged


def with_removed_spans(corpus: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``removed`` column to ``corpus`` with each row's sorted, merged spans from ``pages``, or an empty array."""
    joined = corpus.join(spans_by_document(pages), list(ROW_KEY), "left")
    return joined.withColumn("removed", spans_or_empty(col("removed")))


def spans_by_document(pages: DataFrame) -> DataFrame:
    """Return the row key and the sorted, merged spans (``removed``) of each document that has spans in ``pages``."""
    return materialize_to_parquet(
        apply_per_bucket(
            pages,
            _group_by_document,
            f"doc bigint, row_hash bigint, removed {SPANS_TYPE}",
        ),
        "removed_spans",
    )


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(position, size)`` to the gap before each sorted span and after the last. Positions are 1-based."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def _group_by_document(pages: pa.Table) -> Iterator[pa.RecordBatch]:
    spans = merge_spans(unpack_pages(pages, SPAN_KIND, SPAN_DTYPE))
    doc_starts = np.flatnonzero(is_run_start(spans["doc"], spans["row_hash"]))
    removed = to_list_array(
        to_struct_array(start=spans["start"], end=spans["end"]),
        np.append(doc_starts, len(spans)),
    )
    yield pa.record_batch(
        [spans["doc"][doc_starts], spans["row_hash"][doc_starts], removed],
        [*ROW_KEY, "removed"],
    )
