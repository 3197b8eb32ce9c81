"""Pipeline that turns raw documents into token IDs for a training data mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainbank.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_classifier", stages.keep_good_documents),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("source_mixing", stages.draw_mixture),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Pass the ``run_dir`` of an interrupted run to resume it."""
    return stages.run_stages(spark, STAGES, sf_dir, run_dir)
