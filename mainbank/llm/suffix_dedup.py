"""Suffix-array deduplication: remove every long byte string that occurs more than once.

The index (``suffix_index``) finds suffixes that share a prefix. This module extends those seeds to exact matches. The
*context* of an anchor is the text covered by all windows that select it. Contexts with the same prefix are shuffled to
the same bucket, where they are aligned at the anchor and their windows are compared byte by byte.

A prefix with too many occurrences for one task is a skewed key, flagged as ``crowded``. Each of its windows is shuffled
separately as a 128-bit digest, which spreads the load across all buckets and finds the same matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from mainbank.filesystem import ScratchFolder
from mainbank.llm.blocks import TextBlock, iter_text_blocks, limit_arrow_batch_size
from mainbank.llm.documents import ROW_KEY, text_or_empty
from mainbank.llm.exchange import (
    PAGE_SCHEMA,
    bucket_count,
    concatenate,
    pack_pages,
    apply_per_bucket,
    rebatch_records,
    unpack_pages,
)
from mainbank.llm.spans import (
    SPAN_DTYPE,
    SPAN_KIND,
    map_span_gaps,
    pack_spans,
    make_spans,
    total_length,
    with_removed_spans,
)
from mainbank.llm.suffix_index import SuffixIndex, to_keyed_bytes, estimate_shard_count
from mainbank.llm.suffix_sampling import (
    Anchors,
    SuffixSampling,
    byte_rows,
    prefix_hashes,
)
from mainbank.llm.vectors import (
    matrix_to_binary_array,
    factorize,
    is_first_occurrence,
    is_repeated,
    iter_batch_slices,
    expand_ranges,
    to_record_array,
)
from mainbank.workspace import get_checkpoint_dir, materialize_to_parquet

SKEW_THRESHOLD = 50_000

_CONTEXT_KIND, _DIGEST_KIND = 0, 1
_DIGEST_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("content", "u1", 16)])
_BUCKET_BYTES = 8 << 20
_WINDOWS_PER_BATCH = 1 << 15


def remove_repeated_bytes(
    docs_df: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = 4,
    crowd_limit: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``sampling.length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal byte
    intervals, zero-based and end-exclusive) and ``kept_bytes``, which is binary because a span may split a character.

    Documents are added to a temporary index in the given number of ``batches``. To maintain the index incrementally,
    use ``SuffixIndex`` and ``remove_indexed_repeats``. Neither ``batches`` nor ``crowd_limit`` affects the result.

    Null text is treated as empty, texts shorter than ``sampling.length`` are unchanged, and long texts are never
    truncated. Each row is a separate document even if its id is null or duplicated, so duplicate rows count as repeated
    text. Other columns are ignored, and empty input produces empty output.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = docs_df.sparkSession
    n_bytes = docs_df.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    temp_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
    try:
        index = SuffixIndex(
            spark,
            temp_dir.path,
            estimate_shard_count(spark, n_bytes, sampling),
            sampling,
        )
        for batch_id in range(batches):
            index.add(
                docs_df.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id)
            )
        doc_seeds_df = _seeds_by_document(index, crowd_limit)
    finally:
        temp_dir.remove()
    return _extend_seeds_and_remove_spans(docs_df, doc_seeds_df, sampling)


def remove_indexed_repeats(
    docs_df: DataFrame, index: SuffixIndex, crowd_limit: int = SKEW_THRESHOLD
) -> DataFrame:
    """Like ``remove_repeated_bytes``, but reuse ``index``. ``docs_df`` must contain exactly the batches added to it."""
    return _extend_seeds_and_remove_spans(
        docs_df, _seeds_by_document(index, crowd_limit), index.sampling
    )


def _seeds_by_document(index: SuffixIndex, crowd_limit: int) -> DataFrame:
    seeds_df = index.seeds()
    prefixes_df = seeds_df.groupBy("prefix_hash").agg(
        (F.sum("copies") > crowd_limit).alias("crowded")
    )
    # Materialize the skewed prefixes so Spark knows their size and, if small, broadcasts them instead of shuffling seeds.
    skewed_prefixes_df = materialize_to_parquet(
        prefixes_df.filter("crowded"), "crowded_prefixes"
    )
    is_regular = col("crowded").isNull()
    doc_seeds_df = (
        seeds_df.join(skewed_prefixes_df, "prefix_hash", "left")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(when(is_regular, col("start"))).alias("ordinary"),
            collect_set(when(~is_regular, col("start"))).alias("crowded"),
            F.sum(when(is_regular, col("copies"))).alias("ordinary_copies"),
            F.sum(when(~is_regular, col("copies"))).alias("crowded_copies"),
        )
    )
    return materialize_to_parquet(doc_seeds_df, "suffix_seeds")


def _extend_seeds_and_remove_spans(
    docs_df: DataFrame, doc_seeds_df: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    limit_arrow_batch_size(docs_df.sparkSession)
    corpus_df = to_keyed_bytes(docs_df)
    n_regular, n_skewed = (
        n or 0
        for n in doc_seeds_df.agg(
            F.sum("ordinary_copies"), F.sum("crowded_copies")
        ).first()
    )
    shuffle_bytes = (
        n_regular * 2 * sampling.length
        + n_skewed * (sampling.reach + 1) * _DIGEST_DTYPE.itemsize
    )
    shuffle = _SeedExtensionShuffle(
        sampling, bucket_count(docs_df.sparkSession, shuffle_bytes, _BUCKET_BYTES)
    )
    contexts_df = (
        corpus_df.join(doc_seeds_df, list(ROW_KEY))
        .select(*ROW_KEY, "text", "ordinary", "crowded")
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(shuffle.deal, PAGE_SCHEMA)
    )

    text = col("text")
    removed_spans = col("removed")
    kept_segments = map_span_gaps(
        removed_spans,
        F.length(text),
        lambda start, size: substring(text, start, size).cast("string"),
    )
    return with_removed_spans(
        corpus_df, apply_per_bucket(contexts_df, shuffle.compare, PAGE_SCHEMA)
    ).select(
        "doc_id",
        F.length(text).cast("bigint").alias("n_bytes"),
        total_length(removed_spans).alias("n_removed"),
        removed_spans,
        array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
    )


@dataclass(frozen=True)
class _SeedExtensionShuffle:
    """Map and reduce sides of the shuffle that extends seeds to spans of duplicate windows."""

    sampling: SuffixSampling
    buckets: int

    @property
    def width(self) -> int:
        """Context width in bytes. The anchor is at offset ``reach``, and bytes outside its windows are zeroed."""
        return self.sampling.reach + self.sampling.length

    @property
    def layout(self) -> np.dtype:
        """Context record dtype: a span plus ``content``, the context bytes followed by the first and last window offsets."""
        return np.dtype([*SPAN_DTYPE.descr, ("content", "u1", self.width + 4)])

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in rebatch_records(
            chunk
            for rows, block in iter_text_blocks(batches)
            for chunk in self._records(rows, block)
        ):
            distinct, duplicate_spans = _deduplicate_by_content(records)
            yield pack_spans(duplicate_spans, self.buckets)
            if records.dtype == _DIGEST_DTYPE:
                yield pack_pages(
                    _DIGEST_KIND,
                    distinct,
                    _column_hashes(distinct, 0, 16) % self.buckets,
                )
            else:
                yield pack_pages(
                    _CONTEXT_KIND,
                    distinct,
                    self._anchor_hashes(distinct) % self.buckets,
                )

    def compare(self, pages: pa.Table) -> Iterator[pa.RecordBatch]:
        _, digest_matches = _deduplicate_by_content(
            unpack_pages(pages, _DIGEST_KIND, _DIGEST_DTYPE)
        )
        contexts, context_matches = _deduplicate_by_content(
            unpack_pages(pages, _CONTEXT_KIND, self.layout)
        )
        candidates = contexts.compress(
            is_repeated(factorize(self._anchor_hashes(contexts))[0])
        )
        spans = [
            unpack_pages(pages, SPAN_KIND, SPAN_DTYPE),
            digest_matches,
            context_matches,
            self._partly_equal(candidates),
        ]
        yield pack_spans(concatenate(spans), self.buckets)

    def _records(self, rows: pa.RecordBatch, block: TextBlock) -> Iterator[np.ndarray]:
        anchors = self.sampling.anchors(block)
        prefixes = self.sampling.prefixes(block, anchors.positions)
        padded = np.pad(block.data, self.sampling.reach)
        for column, encode in (
            ("ordinary", self._contexts),
            ("crowded", self._digests),
        ):
            starts = rows[column]
            seed_positions = (
                np.repeat(block.bounds[:-1], starts.value_lengths())
                + starts.flatten().to_numpy()
            )
            seed_anchors = anchors[
                np.isin(prefixes, self.sampling.prefixes(block, seed_positions))
            ]
            for batch_slice in iter_batch_slices(
                seed_anchors.last_windows - seed_anchors.first_windows + 1,
                _WINDOWS_PER_BATCH,
            ):
                dtype, record_anchors, content = encode(
                    padded, seed_anchors[batch_slice]
                )
                doc_offsets = block.bounds[record_anchors.owners]
                yield to_record_array(
                    dtype,
                    **{
                        name: rows[name].to_numpy()[record_anchors.owners]
                        for name in ROW_KEY
                    },
                    start=record_anchors.first_windows - doc_offsets,
                    end=record_anchors.last_windows
                    - doc_offsets
                    + self.sampling.length,
                    content=content,
                )

    def _contexts(
        self, padded: np.ndarray, anchors: Anchors
    ) -> tuple[np.dtype, Anchors, np.ndarray]:
        window_starts = np.column_stack([anchors.first_windows, anchors.last_windows])
        window_offsets = (
            window_starts - anchors.positions[:, None] + self.sampling.reach
        ).astype("<u2")
        byte_offsets = np.arange(self.width, dtype=np.uint16)
        in_window = (byte_offsets >= window_offsets[:, :1]) & (
            byte_offsets < window_offsets[:, 1:] + self.sampling.length
        )
        context_bytes = byte_rows(padded, anchors.positions, self.width) * in_window
        return (
            self.layout,
            anchors,
            np.hstack([context_bytes, window_offsets.view(np.uint8)]),
        )

    def _digests(
        self, padded: np.ndarray, anchors: Anchors
    ) -> tuple[np.dtype, Anchors, np.ndarray]:
        anchor_indices, starts = expand_ranges(
            anchors.first_windows, anchors.last_windows - anchors.first_windows + 1
        )
        data = memoryview(padded[self.sampling.reach :])
        length = self.sampling.length
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(data[start : start + length])
                for start in starts.tolist()
            ]
        )
        windows = Anchors(
            anchors.owners[anchor_indices],
            anchors.positions[anchor_indices],
            starts,
            starts,
        )
        return _DIGEST_DTYPE, windows, np.frombuffer(digests, np.uint8).reshape(-1, 16)

    def _anchor_hashes(self, contexts: np.ndarray) -> np.ndarray:
        return _column_hashes(contexts, self.sampling.reach, self.sampling.depth)

    def _partly_equal(self, contexts: np.ndarray) -> np.ndarray:
        """Return one span per context with duplicate windows. The windows all contain the anchor, so they overlap."""
        content = contexts["content"]
        length = self.sampling.length
        first_window, last_window = (
            content[:, self.width :].copy().view("<u2").astype(np.int32).T
        )
        first_match = np.full(len(contexts), self.width)
        last_match = np.full(len(contexts), -1)
        for offset in range(
            first_window.min(initial=self.width), last_window.max(initial=0) + 1
        ):
            context_indices = np.flatnonzero(
                (first_window <= offset) & (offset <= last_window)
            )
            codes, _ = factorize(
                matrix_to_binary_array(
                    content[context_indices, offset : offset + length]
                )
            )
            matched_indices = context_indices[is_repeated(codes)]
            first_match[matched_indices] = np.minimum(
                first_match[matched_indices], offset
            )
            last_match[matched_indices] = offset
        base_offsets = contexts["start"] - first_window
        return make_spans(
            contexts, base_offsets + first_match, base_offsets + last_match + length
        ).compress(last_match >= 0)


def _deduplicate_by_content(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first record for each distinct content, and the full spans of all records with duplicated content."""
    codes, _ = factorize(matrix_to_binary_array(records["content"]))
    spans = make_spans(records, records["start"], records["end"])
    return records.compress(is_first_occurrence(codes)), spans.compress(
        is_repeated(codes)
    )


def _column_hashes(records: np.ndarray, offset: int, width: int) -> np.ndarray:
    return prefix_hashes(
        records["content"][:, offset : offset + width].copy().view(f"S{width}")[:, 0]
    )
