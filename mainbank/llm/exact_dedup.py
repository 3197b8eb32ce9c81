"""Exact deduplication using content-defined chunking, implemented with native Spark expressions only.

Each text is split at content-defined boundaries. Every distinct chunk gets an identifier that is verified against its
bytes, so two texts are equal if and only if their *signatures* (ordered lists of chunk identifiers) are equal. Chunks
are shuffled once, for that verification, after map-side deduplication. Whole documents are never shuffled.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    decode,
    encode,
    explode,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mainbank.llm.documents import WHITESPACE, doc_sort_key, row_hash, text_or_empty
from mainbank.operators.combine import with_group_totals
from mainbank.workspace import materialize_to_parquet


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Chunks are about ``min_bytes + 2 ** boundary_bits`` bytes long, capped at ``max_bytes``.

    These settings do not affect which texts are duplicates. Lowering ``hash_bits`` only causes more hash collisions.
    """

    min_bytes: int = 1024
    boundary_bits: int = 8
    max_bytes: int = 8192
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            1 <= self.boundary_bits <= 32
            and 1 <= self.min_bytes <= self.max_bytes - self.boundary_bits
        ):
            raise ValueError(
                "need 1 <= boundary_bits <= 32 and 1 <= min_bytes <= max_bytes - boundary_bits"
            )

    def cut(self, content: Column) -> Column:
        """Split a binary value into content-defined chunks.

        A boundary follows any ``boundary_bits`` bytes whose tabulation hash (one bit per byte and position) is all ones.
        The check uses regex character classes on the bytes decoded as Latin-1, so it is independent of writing system.
        """
        boundary = "".join(
            _random_byte_class(position) for position in range(self.boundary_bits)
        )
        max_extra = self.max_bytes - self.min_bytes
        pattern = f"(?s).{{1,{self.min_bytes}}}+(?:.{{0,{max_extra - self.boundary_bits}}}?{boundary}|.{{0,{max_extra}}})"
        chunks = regexp_extract_all(decode(content, "ISO-8859-1"), lit(pattern), 0)
        return transform(chunks, lambda chunk: encode(chunk, "ISO-8859-1"))

    def hash(self, chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - self.hash_bits)


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group documents whose texts are identical after removing all characters in ``ignored_chars``.

    Each group keeps the row with the most code points in its original text, breaking ties by smallest id. Returns one
    row per input row: ``doc_id``, ``keep_id`` (the id of the kept row), ``group_size``, ``kept``, ``text_sha256`` (of
    the normalized text) and ``row_hash``, which ``documents.filter_kept_documents`` uses to apply the result.

    Null texts are treated as empty, and all empty texts form one group. Texts are never truncated. Null ids sort last
    in ties and are reported as null. Duplicate rows are all counted and at most one is kept; different texts with the
    same id are separate rows, with a hash as the final tie-breaker. Other columns are ignored, and empty input gives
    empty output.
    """
    chunks = _chunk_documents(docs, ignored_chars, chunking)
    signatures = materialize_to_parquet(
        _build_chunk_signatures(
            chunks,
            materialize_to_parquet(_resolve_hash_collisions(chunks), "chunk_variants"),
        ),
        "chunk_recipes",
    )

    sort_key = struct(
        (-col("code_points")).alias("shortness"), doc_sort_key(), "row_hash", "doc_id"
    )
    aggregations = {"keeper": (F.min, sort_key), "group_size": (F.sum, "repeats")}
    groups = with_group_totals(
        signatures, ["recipe"], aggregations, spread_by="row_hash"
    )
    return groups.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((sort_key == col("keeper")) & (col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "row_hash",
    )


def _chunk_documents(
    docs: DataFrame, ignored_chars: str, chunking: ChunkingConfig
) -> DataFrame:
    """Return one row per chunk, with its document's metadata. An empty text gives one row with a null chunk."""
    normalized = text_or_empty()
    for character in ignored_chars:
        normalized = replace(normalized, lit(character))
    texts = docs.select(
        "doc_id",
        row_hash(),
        length(text_or_empty()).alias("code_points"),
        normalized.cast("binary").alias("compared"),
    )
    chunked = texts.withColumns(
        {"text_sha256": sha2("compared", 256), "chunks": chunking.cut(col("compared"))}
    )
    exploded = chunked.select(
        "*", posexplode_outer("chunks").alias("place", "chunk")
    ).drop("compared", "chunks")
    return exploded.withColumn("chunk_hash", chunking.hash(col("chunk")))


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign a ``variant`` index to chunks that share a hash but differ in bytes. The result is usually empty."""
    chunks_by_hash = chunks.groupBy("chunk_hash").agg(
        collect_set("chunk").alias("contents")
    )
    collisions = chunks_by_hash.filter(size("contents") > 1)
    return collisions.select(
        "chunk_hash", posexplode(sort_array("contents")).alias("variant", "chunk")
    )


def _build_chunk_signatures(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return each distinct row's signature of chunk hashes and variants (``recipe``) and its count (``repeats``)."""
    with_variants = chunks.join(collisions, ["chunk_hash", "chunk"], "left").fillna(
        0, ["place", "variant"]
    )
    signature_entry = when(
        col("chunk").isNotNull(), struct("place", "chunk_hash", "variant")
    )
    return (
        with_variants.withColumn("step", signature_entry)
        .groupBy("doc_id", "row_hash", "code_points", "text_sha256")
        .agg(
            sort_array(collect_set("step")).alias("recipe"),
            count_if(col("place") == 0).alias("repeats"),
        )
    )


def _random_byte_class(position: int) -> str:
    """Build a regex character class with one pseudorandom byte from each adjacent pair, seeded by ``position``."""
    random_bytes = hashlib.shake_128(bytes([position])).digest(128)
    return (
        "["
        + "".join(
            f"\\x{2 * pair + random_byte % 2:02X}"
            for pair, random_byte in enumerate(random_bytes)
        )
        + "]"
    )
