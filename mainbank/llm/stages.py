"""Pipeline stages that wrap the operators. Each stage consumes the output of the previous one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mainbank.filesystem import ScratchFolder, SharedPath
from mainbank.llm import recipe
from mainbank.llm.documents import filter_kept_documents, row_struct, text_or_empty
from mainbank.llm.exact_dedup import find_exact_duplicates
from mainbank.llm.simhash import find_near_duplicates
from mainbank.llm.tables import read_table
from mainbank.workspace import new_scratch_path, releasing_shuffles

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source", "lang", "topic")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and keep the documents it classifies as clean."""
    return _filter_by_operator(
        docs, lambda df: recipe.fit_and_grade(df, sf_dir), "kept"
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (SimHash of 4-word shingles, Hamming distance up to 4)."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture of sources, languages and topics."""
    return _filter_by_operator(docs, recipe.mixed, "sampled")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_to_text``."""
    encoded = recipe.tokenize_round_trip(
        _with_original_row(docs, ("text", "token_ids", "n_tokens", "decodes_to_text"))
    )
    return encoded.select(
        "original.*",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("decodes_to_text"),
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    sf_dir: str,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Run ``stages`` on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Results are written under ``checkpoint_dir``, which defaults to a new directory in the shared folder. Pass the
    directory of an earlier run with the same input and stages to resume it, skipping the completed stages.

    Nulls, empty and very long texts, ties and duplicate rows are handled as each operator documents, except that both
    dedup stages collapse duplicate rows into one. Every stage passes other columns through regardless of name, except
    for the three that ``tokenize`` adds. Empty input gives empty output.
    """
    checkpoint_dir = checkpoint_dir or new_scratch_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        success_marker = SharedPath(spark, f"{checkpoint_dir}/{number}_{name}/finished")
        attempt = success_marker.read_text()
        if not attempt:
            output = ScratchFolder(spark, f"{checkpoint_dir}/{number}_{name}")
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result.write.mode("append").parquet(output.path)
            success_marker.write_text(attempt := output.name)
        docs = spark.read.parquet(f"{checkpoint_dir}/{number}_{name}/{attempt}")
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    return operator(_with_original_row(docs)).filter(flag_col).select("original.*")


def _with_original_row(docs: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the operator input columns and nest the row in an ``original`` struct to avoid column name collisions."""
    input_cols = [
        name for name in docs.columns if name.lower() in _OPERATOR_INPUT_COLUMNS
    ]
    return docs.select(*input_cols, row_struct(docs, exclude).alias("original"))
