"""Document helpers shared by all operators: text access, word splitting and row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from mainbank.operators.ordered import top_n_per_group

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1

# Rows that share this composite key have the same id and text. See ``doc_sort_key`` and ``row_hash``.
ROW_KEY = ("doc", "row_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key named ``doc``, with null ids sorting last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("doc")


def row_hash() -> Column:
    """Hash the id and text to distinguish and order different texts with duplicate or null ids."""
    return xxhash64(col("doc_id").cast("bigint"), text_or_empty()).alias("row_hash")


def row_struct(docs: DataFrame, but: Sequence[str] = ()) -> Column:
    """Pack all columns not listed in ``but`` into a struct to avoid name collisions. Supports any column name."""
    return struct(*(f"`{name.replace('`', '``')}`" for name in docs.drop(*but).columns))


def filter_kept_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked ``kept`` in ``filter_results``, matched on ``doc_id`` and ``row_hash``.

    Rows are deduplicated by id and text. Texts are shuffled once, after map-side deduplication within each task.
    """
    keyed_docs = docs.select(doc_sort_key(), row_hash(), struct("*").alias("row"))
    deduplicated = top_n_per_group(
        keyed_docs, ROW_KEY, [xxhash64(col("row").cast("string"))], 1
    )
    kept_keys = filter_results.filter("kept").select(doc_sort_key(), "row_hash")
    return deduplicated.join(kept_keys, list(ROW_KEY), "left_semi").select("row.*")
