"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), linked through anchor points (``covering``)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from mainbank.llm.blocks import TextBlock, limit_arrow_batch_size, make_text_udf
from mainbank.llm.covering import contract_edges, link_near_fingerprints
from mainbank.llm.documents import doc_sort_key, row_hash, text_or_empty
from mainbank.llm.vectors import sizes_to_offsets, to_list_array, expand_ranges
from mainbank.operators.combine import with_group_totals
from mainbank.operators.components import connected_components
from mainbank.workspace import materialize_to_parquet

HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size``, ``kept`` (true for that document) and ``row_hash``, which ``documents.filter_kept_documents`` uses
    to apply the result. Exact duplicates share a fingerprint, and only distinct fingerprints are compared.

    Null text is treated as empty, and text without words has fingerprint 0, which links like any other. Long text is
    never truncated. Null ids sort last, so ``component_id`` is null only if every id in the group is null. Rows with
    the same id and text get the same result; different texts with the same id are separate rows, with a hash as the
    tiebreaker. Other columns are ignored. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize_to_parquet(
        docs.select("doc_id", row_hash(), fingerprint), "fingerprints"
    )
    edges = materialize_to_parquet(
        link_near_fingerprints(fingerprints, max_distance), "fingerprint_links"
    )
    roots = connected_components(
        contract_edges(edges), "one", "other"
    ).withColumnRenamed("node", "fingerprint")

    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sort_key = struct(doc_sort_key(), "row_hash", "doc_id")
    groups = with_group_totals(
        with_roots,
        ["root"],
        {"first": (F.min, sort_key), "group_size": (F.sum, lit(1))},
        "row_hash",
    )
    return groups.select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == col("first")).alias("kept"),
        "row_hash",
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are all sequences of ``shingle_words`` consecutive words, including duplicates, ASCII-lowercased and joined
    by a single space. A text with fewer words forms one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> pa.Array:
    words = TextBlock(
        block.data + block.between("A", "Z") * np.uint8(32), block.bounds
    ).words()
    joined = pc.binary_join(
        to_list_array(words.values(), words.bounds[[0, -1]]),
        pa.scalar(b" ", pa.large_binary()),
    )
    text = joined[0].as_py()
    word_starts = sizes_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = words.counts() - widths + (widths > 0)
    doc_indices, first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    byte_ranges = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + widths[doc_indices]] - 1).tolist(),
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(text[start:end], HASH_SEED) for start, end in byte_ranges),
        "<u8",
        len(first_words),
    )

    # A per-document histogram of each hash byte gives the votes for eight bits at once.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(block))
        for byte in hash_bytes
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(
            2 * votes > shingle_counts[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    )
