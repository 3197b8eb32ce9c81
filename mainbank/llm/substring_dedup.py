"""Substring deduplication: keep only the first occurrence of every window of consecutive words.

Windows are shuffled by their 128-bit Rabin-Karp hash, and all but the earliest occurrence of each hash are merged into
maximal intervals to remove. Within a bucket 80 bits are compared, and the remaining bits select the bucket, so the
probability of any hash collision among 10^13 windows is less than one in 100,000.

Each task deduplicates its own windows map-side and shuffles only the earliest occurrences. This limits skew: a passage
shared by a third of all documents reaches its bucket once per batch of windows rather than once per document.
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
    count_distinct,
    flatten,
    lit,
    octet_length,
)

from mainbank.llm.blocks import TextBlock, iter_text_blocks, limit_arrow_batch_size
from mainbank.llm.documents import (
    ROW_KEY,
    doc_sort_key,
    row_hash,
    text_or_empty,
    split_words,
)
from mainbank.llm.exchange import (
    PAGE_SCHEMA,
    bucket_count,
    concatenate,
    pack_pages,
    apply_per_bucket,
    rebatch_records,
    unpack_pages,
)
from mainbank.llm.sieve import bitmap_filtered_left_join
from mainbank.llm.spans import (
    SPAN_DTYPE,
    SPAN_KIND,
    map_span_gaps,
    spans_or_empty,
    pack_spans,
    make_spans,
    spans_by_document,
    total_length,
)
from mainbank.llm.vectors import (
    factorize,
    is_repeated,
    expand_ranges,
    to_record_array,
    is_run_start,
    mix_hashes,
)
from mainbank.operators.combine import union_by_name
from mainbank.workspace import materialize_to_parquet

# Storing start as big-endian keeps the rarely changing bytes contiguous, which improves shuffle compression.
_WINDOW_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("row_hash", "<i8"),
        ("start", ">i4"),
        ("hash", "<u8"),
        ("check", "<u2"),
    ]
)
_WINDOW_KIND = 0
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_BYTES_PER_WORD = 6
_WINDOWS_PER_BUCKET = 400_000


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document, based on the unmodified input. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals of zero-based word
    indices, end exclusive) and ``kept_text`` (the remaining words, joined by a single space).

    The hash space is split into ``passes`` shards that are processed sequentially. Each pass rereads the texts and
    frees its shuffle files, so more passes use less disk without changing the result.

    Null text is treated as empty, and nothing is removed from text shorter than the window. Long text is never
    truncated. Null ids sort last. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    n_bytes, has_unique_ids = docs.agg(
        F.sum(octet_length(text_or_empty())), F.count("*") == count_distinct("doc_id")
    ).first()
    # When ids are unique, a constant row hash saves eight incompressible bytes per window.
    corpus = docs.select(
        "doc_id",
        doc_sort_key(),
        lit(0).cast("bigint").alias("row_hash") if has_unique_ids else row_hash(),
        text_or_empty().alias("text"),
    )
    # Sort so that a retried task combines the same windows regardless of input row order.
    sorted_corpus = corpus.drop("doc_id").sortWithinPartitions(*ROW_KEY)
    n_buckets = bucket_count(
        spark, (n_bytes or 0) / _BYTES_PER_WORD / passes, _WINDOWS_PER_BUCKET
    )
    shards = [
        _WindowHashShuffle(window, n_buckets, shard_index, passes)
        for shard_index in range(passes)
    ]
    duplicate_pages = union_by_name(
        materialize_to_parquet(
            apply_per_bucket(
                sorted_corpus.mapInArrow(shard.deal, PAGE_SCHEMA),
                shard.count,
                PAGE_SCHEMA,
            ),
            "repeated_windows",
        )
        for shard in shards
    ).mapInArrow(shards[0].address, PAGE_SCHEMA)

    words, removed = col("words"), col("removed")
    kept_segments = map_span_gaps(
        removed, F.size(words), lambda start, size: F.slice(words, start, size)
    )
    return (
        bitmap_filtered_left_join(corpus, spans_by_document(duplicate_pages), ROW_KEY)
        .withColumns(
            {"words": split_words(col("text")), "removed": spans_or_empty(removed)}
        )
        .select(
            "doc_id",
            F.size(words).cast("bigint").alias("n_words"),
            total_length(removed).alias("n_removed"),
            removed,
            array_join(flatten(kept_segments), " ").alias("kept_text"),
        )
    )


def rolling_hashes(symbols: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of every window of ``symbols`` using prefix sums. ``base`` must be odd."""
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers)])
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(base, -1, 2**64), np.uint64)
    )


@dataclass(frozen=True)
class _WindowHashShuffle:
    """Map and reduce sides of the shuffle that finds duplicate windows in hash shard ``share`` of ``shares``."""

    window: int
    buckets: int
    share: int
    shares: int

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in rebatch_records(
            self._windows(batch, block) for batch, block in iter_text_blocks(batches)
        ):
            is_duplicate = _has_earlier_occurrence(windows["window"])
            yield pack_spans(
                self._spans(windows["window"].compress(is_duplicate)), self.buckets
            )
            yield pack_pages(
                _WINDOW_KIND,
                windows["window"].compress(~is_duplicate),
                windows["bucket"][~is_duplicate],
            )

    def count(self, pages: pa.Table) -> Iterator[pa.RecordBatch]:
        windows = unpack_pages(pages, _WINDOW_KIND, _WINDOW_DTYPE)
        duplicate_spans = self._spans(
            windows.compress(_has_earlier_occurrence(windows))
        )
        spans = concatenate(
            [duplicate_spans, unpack_pages(pages, SPAN_KIND, SPAN_DTYPE)]
        )
        yield pack_pages(SPAN_KIND, spans, np.zeros(len(spans), int))

    def address(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rebucket spans by document, batching across hash buckets because each yields too few to fill a page."""
        for spans in rebatch_records(
            unpack_pages(pa.table(batch), SPAN_KIND, SPAN_DTYPE) for batch in batches
        ):
            yield pack_spans(spans, self.buckets)

    def _windows(self, batch: pa.RecordBatch, block: TextBlock) -> np.ndarray:
        words = block.words()
        word_ids, vocabulary = factorize(words.values())
        digests = b"".join(
            map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
        )
        halves = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        hash1, hash2 = (
            rolling_hashes(half[word_ids], self.window, base)
            for half, base in zip(halves, _HASH_BASES)
        )

        doc_indices, starts = expand_ranges(
            words.bounds[:-1], np.maximum(words.counts() - self.window + 1, 0)
        )
        in_shard = np.flatnonzero((hash1[starts] >> 32) % self.shares == self.share)
        doc_indices, starts = doc_indices[in_shard], starts[in_shard]
        hash2 = mix_hashes(hash2[starts])
        windows = to_record_array(
            _WINDOW_DTYPE,
            **{name: batch[name].to_numpy()[doc_indices] for name in ROW_KEY},
            start=starts - words.bounds[doc_indices],
            hash=hash1[starts],
            check=hash2 & 0xFFFF,
        )
        bucketed_dtype = np.dtype([("window", _WINDOW_DTYPE), ("bucket", "<u4")])
        return to_record_array(
            bucketed_dtype, window=windows, bucket=(hash2 >> 16) % self.buckets
        )

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        return make_spans(windows, windows["start"], windows["start"] + self.window)


def _has_earlier_occurrence(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the windows whose hash also occurs at an earlier position."""
    candidate_indices = np.flatnonzero(
        is_repeated(factorize(np.ascontiguousarray(windows["hash"]))[0])
    )
    keys = [
        windows[name][candidate_indices]
        for name in ("hash", "check", "doc", "row_hash", "start")
    ]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    dense_rank = np.cumsum(is_run_start(*keys))
    earliest_rank = np.maximum.accumulate(dense_rank * is_run_start(*keys[:2]))
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidate_indices[order]] = dense_rank > earliest_rank
    return is_duplicate
