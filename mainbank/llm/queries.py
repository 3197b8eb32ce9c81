"""Queries that run each operator with its production settings on a full table from a directory of Parquet tables.

Each query returns one compact row per document or conversation, with counts, flags and digests for auditing a run or
comparing it with another. Use the operators directly to get the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from mainbank.llm import recipe
from mainbank.llm.chat import ChatTemplate, format_conversations
from mainbank.llm.exact_dedup import find_exact_duplicates
from mainbank.llm.quality_rules import classify_by_rules
from mainbank.llm.secret_scan import KNOWN_PATTERNS, RANDOM_KIND, scan_secrets
from mainbank.llm.simhash import find_near_duplicates
from mainbank.llm.substring_dedup import remove_repeated_windows
from mainbank.llm.suffix_dedup import remove_repeated_bytes
from mainbank.llm.tables import read_table


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a mixture by source, language and topic."""
    return recipe.mixed(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    return classify_by_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format all conversations and return an audit row for each."""
    return audit_formatting(read_table(spark, sf_dir, "conversations"))


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format ``turns``, then parse the output to summarize each conversation's turns and the text in its loss mask.

    Digests cover whole conversations, so unlike the operator this needs all parts of a conversation in one task.
    Repartitioning up front lets the formatting and the digests share a single shuffle.
    """
    parts = format_conversations(turns.repartition("conv_id"), template, turns_per_part)
    parsed_parts = parts.withColumn("turns", template.read_turns(col("formatted")))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part_texts = struct(
        "part",
        array_join(lines, "").alias("transcript"),
        template.read_loss_text(col("formatted"), col("loss_spans")).alias("loss_text"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(part_texts)).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    loss_text = array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def byte_bpe(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return recipe.tokenize_round_trip(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those that match a known pattern."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(pattern.kind)).alias(f"n_{pattern.kind}")
            for pattern in KNOWN_PATTERNS
        ),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    return remove_repeated_windows(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = toxic, 1 = junk, 2 = clean) and whether it is classified as clean."""
    return recipe.fit_and_grade(read_table(spark, sf_dir, "documents"), sf_dir).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and whether it is kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "row_hash"
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")
