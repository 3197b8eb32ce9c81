"""Production settings for operators that have no sensible defaults."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mainbank.llm.bpe import encode_and_decode
from mainbank.llm.documents import text_or_empty
from mainbank.llm.mixing import Margin, Mixture, mix_documents, vocabulary_topic
from mainbank.llm.quality_classifier import (
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
)
from mainbank.llm.tables import read_table
from mainbank.llm.vocabulary import Vocabulary, read_vocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Sample half of the tokens, downweighting large sources more than large languages and topics.
MIXTURE = Mixture(
    (
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
        Margin("topic", exponent=0.7),
    ),
    token_share=0.5,
)


def fit_and_grade(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality model on the ``labels`` table in ``data_dir`` and use it to grade ``docs``."""
    ratings = ratings_from_labels(read_table(docs.sparkSession, data_dir, "labels"))
    return grade_documents(docs, fit_quality_model(docs, ratings))


def mixed(docs: DataFrame) -> DataFrame:
    """Flag the documents sampled for ``MIXTURE``, inferring ``topic`` from vocabulary if the column is missing."""
    if "topic" not in map(str.lower, docs.columns):
        docs = docs.withColumn("topic", vocabulary_topic(text_or_empty()))
    return mix_documents(docs, MIXTURE)


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``docs`` with their ``token_ids``, ``token_offsets`` and the bytes ``decoded`` from those ids."""
    return encode_and_decode(
        docs, load_production_vocabulary(docs.sparkSession, tokenizer_dir)
    )


def load_production_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load ``VOCABULARY_FILE`` from a Spark-readable directory, defaulting to the local path in ``$TOKENIZER_DIR``."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return read_vocabulary(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")
