"""Quality filtering by weak supervision: rule votes are weighted by each rule's learned accuracy.

Unlike a filter where every rule must pass, no single rule can veto a document. Texts are scanned once. Only document
counts per vote pattern are collected to the driver, and ``r`` rules give at most ``3^r`` patterns for any corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, struct, when

from mainbank.llm.blocks import limit_arrow_batch_size
from mainbank.llm.documents import text_or_empty
from mainbank.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from mainbank.llm.text_stats import text_statistics
from mainbank.workspace import materialize_to_parquet

MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function of SQL predicates on ``text_stats.STATISTICS``. Checks ``bad``, then ``good``, else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .alias(self.name)
        )


# Prose indicators can vote good or bad. Single-defect rules abstain when their defect is absent, since that does not
# rule out other defects.
RULES = (
    Rule(
        "stop_words",
        bad="n_words >= 50 AND n_stop_words < 0.02 * n_words",
        good="n_stop_words > 0.08 * n_words",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.65 * n_words",
        good="n_plain_words > 0.8 * n_words",
    ),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    Rule(
        "sentence_ends",
        bad="n_closed_lines < 0.25 * n_lines",
        good="n_closed_lines > 0.75 * n_lines",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * n_letters"),
    Rule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.35 * n_words"),
)
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def classify_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_failure: str = BASE_FAILURE,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``votes``, ``quality_probability``, ``base_failed`` and ``kept`` for every row.

    The probability is the posterior of a label model fitted to the votes on all ``docs``. A document is kept if its
    probability is at least ``min_probability`` and it does not match the ``base_failure`` predicate.

    Null texts are treated as empty. All counts are 0 for an empty text, so the rules abstain and it fails the default
    base check. Texts are never truncated. Every row is classified and contributes to the fit, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    limit_arrow_batch_size(docs.sparkSession)
    stats = docs.select(
        "doc_id", text_statistics(text_or_empty()).alias("counts")
    ).select("doc_id", "counts.*")
    with_votes = materialize_to_parquet(stats, "text_statistics").withColumn(
        "votes", struct(*(rule.vote() for rule in rules))
    )

    model = fit_to_votes(with_votes.select("votes.*"))
    vote_log_odds = sum(
        col("votes")[rule.name] * weight
        for rule, weight in zip(rules, model.vote_weights)
    )
    scored = with_votes.withColumns(
        {
            "quality_probability": 1 / (1 + exp(-model.prior_log_odds - vote_log_odds)),
            "base_failed": expr(base_failure),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def fit_to_votes(votes: DataFrame) -> LabelModel:
    """Fit a label model, including per-rule accuracies, to a DataFrame with one vote column per rule."""
    pattern_counts = np.array(
        sorted(votes.groupBy(*votes.columns).count().collect())
    ).reshape(-1, len(votes.columns) + 1)
    return fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])
