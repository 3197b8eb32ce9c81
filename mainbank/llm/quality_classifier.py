"""Document quality classifier using ordinal regression (``ordinal``) on hashed text features (``text_features``)."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    size,
    when,
    xxhash64,
)

from mainbank.llm.blocks import TextBlock, limit_arrow_batch_size, make_text_udf
from mainbank.llm.documents import row_hash, text_or_empty
from mainbank.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    feature_prior_scales,
)
from mainbank.llm.text_features import build_hashed_features
from mainbank.llm.vectors import sizes_to_offsets, to_list_array, to_struct_array
from mainbank.workspace import materialize_to_parquet

TOXIC, JUNK, CLEAN = range(3)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` (``TOXIC``, ``JUNK`` or ``CLEAN``) from the ``toxic`` and ``quality`` flags.

    A null ``toxic`` is treated as not toxic. Non-toxic rows with a null ``quality`` get a null grade.
    """
    quality = col("quality")
    grade = (
        when(col("toxic") > 0, TOXIC).when(quality <= 0, JUNK).when(quality > 0, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    max_feature_values: int = 8_000_000,
    width: int = 1 << 18,
) -> OrdinalModel:
    """Fit a model with ``width`` hashed features to ``ratings`` (``doc_id`` and an integer ``grade``, higher is better).

    Training uses a deterministic sample based on a hash of the ids: at most ``max_examples`` untruncated rated documents,
    with at most ``max_feature_values`` feature values in total. Only this sample is collected to the driver.

    Ratings with a null id or grade, or with no matching document, are dropped. A document with multiple ratings gets the
    lowest, and every row with a rated id counts as a training example.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .dropna()
    )
    id_hash = xxhash64("doc_id")
    sample = (
        doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    features_udf = make_text_udf(
        partial(_extract_features, width=width),
        "struct<columns: array<int>, values: array<float>>",
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = materialize_to_parquet(
        texts.select(
            "doc_id",
            row_hash(),
            "grade",
            features_udf(text_or_empty()).alias("features"),
        ),
        "examples",
    )

    # Include or exclude duplicate rows as a group, so that both limits hold however often an id is duplicated.
    sort_keys = (id_hash, "row_hash")
    sizes = examples.groupBy("doc_id", "row_hash").agg(
        count("*").alias("rows"), F.sum(size("features.columns")).alias("values")
    )
    cumulative_rows, cumulative_values = (
        F.sum(name).over(Window.orderBy(*sort_keys)) for name in ("rows", "values")
    )
    within_limits = (cumulative_rows <= max_examples) & (
        cumulative_values <= max_feature_values
    )
    selected = (
        sizes.orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    table = (
        examples.join(broadcast(selected), ["doc_id", "row_hash"], "left_semi")
        .toArrow()
        .sort_by("row_hash")
    )

    columns, values = table["features"].combine_chunks().flatten()
    features = SparseRows(
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
        sizes_to_offsets(columns.value_lengths()),
    )
    grades = table["grade"].to_numpy()
    return fit_ordinal(features, grades, feature_prior_scales(features, grades, width))


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``kept`` to every document, without a shuffle.

    The tail probability is ``P(grade >= min_grade)``, and a document is kept if that is at least ``min_probability``.
    A model trained on fewer than two grades cannot discriminate: it keeps all documents, with null for both estimates.

    Null texts are treated as empty and graded normally, and texts are never truncated. Each row is graded independently,
    regardless of its id. Other columns are passed through unless an output column has the same name, and empty input
    gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    score = make_text_udf(
        partial(_score_block, weights=model.weights.astype(np.float32)), "double"
    )(text_or_empty())
    expected_grade = tail_prob = lit(None).cast("double")
    if model.thresholds:
        tail_probs = [
            lit(1.0),
            *(
                1 / (1 + exp(threshold - col("quality_score")))
                for threshold in model.thresholds
            ),
        ]
        increments = (higher - lower for lower, higher in pairwise((0, *model.grades)))
        expected_grade = sum(
            increment * prob for increment, prob in zip(increments, tail_probs)
        )
        tail_prob = next(
            (
                prob
                for grade, prob in zip(model.grades, tail_probs)
                if grade >= min_grade
            ),
            lit(0.0),
        )
    return docs.withColumn("quality_score", score).withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": coalesce(tail_prob >= min_probability, lit(True)),
        }
    )


def _extract_features(block: TextBlock, width: int) -> pa.Array:
    features = build_hashed_features(block, width)
    return to_struct_array(
        columns=to_list_array(features.columns, features.bounds),
        values=to_list_array(features.values, features.bounds),
    )


def _score_block(block: TextBlock, weights: np.ndarray) -> pa.Array:
    return pa.array(
        build_hashed_features(block, len(weights)).times(weights), pa.float64()
    )
