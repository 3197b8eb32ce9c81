"""Secret detection using known patterns and randomness tests, implemented entirely as Spark expressions.

Every long run of encoding characters is a candidate and goes through the tests in ``randomness``. A candidate is
discarded if the tests reject randomness, and reported otherwise. The threshold is set by the Benjamini-Hochberg
procedure over all distinct candidates in the corpus, which bounds the expected fraction of discarded candidates that
are truly random. The tests gain power with length, so each power-of-two length class has its own threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from mainbank.llm.documents import text_or_empty
from mainbank.llm.expressions import let, prefix_scan
from mainbank.llm.randomness import run_randomness_tests
from mainbank.workspace import materialize_to_parquet

RANDOM_KIND = "random"

# Round p-values up to a log-scale grid with this many steps per halving, to bound the histogram size for any corpus.
_STEPS_PER_HALVING = 16
_MIN_P_VALUE = 2.0**-64
_LENGTH_CLASSES = 32


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. The full match is reported if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id`` and ``spans`` for every input row.

    Each span has ``kind``, ``start``, ``end``, ``encoding`` and ``p_value``. Offsets are zero-based code points, end
    exclusive. Each pattern yields its leftmost non-overlapping matches, which are always reported. Random-looking runs
    of at least ``min_length`` characters are added with kind ``random``, unless fully contained in a pattern's span.
    Spans are sorted by start, then by pattern order. The secret values are never returned or persisted.

    Null or empty text has no spans, and long text is never truncated. Every row gets its own result, even with a null
    or duplicate id; duplicate strings count as one test. Other columns are ignored. Empty input gives empty output.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_length must be at least 2, and false_discovery_rate between 0 and 1"
        )
    text = col("text")
    candidate_pattern = SecretPattern(
        RANDOM_KIND, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}", min_length
    )
    spans = concat(
        *(
            _spans(text, pattern, rank, tested=False)
            for rank, pattern in enumerate(patterns)
        ),
        _spans(text, candidate_pattern, len(patterns), tested=True),
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    candidates = materialize_to_parquet(
        texts.select("doc_id", sort_array(spans).alias("spans")), "secret_candidates"
    )
    thresholds = lit(_benjamini_hochberg_thresholds(candidates, false_discovery_rate))

    def to_finding(span: Column, prev_max_end: Column) -> Column:
        test = span["test"]
        is_secret = test.isNull() | (
            (span["end"] > prev_max_end)
            & (_p_value_step(span) < thresholds[_length_class(span)])
        )
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return when(
            is_secret,
            struct(
                *fields,
                test["encoding"].alias("encoding"),
                test["p_value"].alias("p_value"),
            ),
        )

    prev_max_ends = F.slice(
        prefix_scan(array_prepend("spans.end", 0), greatest), 1, size("spans")
    )
    return candidates.select(
        "doc_id",
        array_compact(zip_with("spans", prev_max_ends, to_finding)).alias("spans"),
    )


def _spans(text: Column, pattern: SecretPattern, rank: int, tested: bool) -> Column:
    """Return the pattern's match spans. Spark has no function for their offsets, so sum the gap and match lengths."""
    regex = lit(pattern.regex)

    def build_span(match: Column, end: Column) -> Column:
        def summarize_tests(results: Column) -> Column:
            result_fields = (
                results[name].alias(name) for name in ("encoding", "p_value")
            )
            return struct(*result_fields, xxhash64(match).alias("value_hash"))

        test = (
            let(run_randomness_tests(match), summarize_tests) if tested else lit(None)
        )
        fields = {
            "start": end - length(match),
            "rank": rank,
            "kind": pattern.kind,
            "end": end,
            "test": test,
        }
        return struct(*(lit(field).alias(name) for name, field in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        valid_spans = zip_with(
            zip_with(matches, prefix_scan(segment_lengths), build_span),
            (
                regexp_extract_all(text, regex, pattern.group)
                if pattern.group
                else matches
            ),
            lambda span, value: when(length(value) >= pattern.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans)).otherwise(array())

    return let(regexp_extract_all(text, regex, 0), locate_matches)


def _length_class(span: Column) -> Column:
    return length(F.bin(span["end"] - span["start"]))


def _p_value_step(span: Column) -> Column:
    """Quantize the span's p-value to a grid step. Larger steps correspond to smaller p-values."""
    return floor(
        -_STEPS_PER_HALVING * log2(greatest(span["test"]["p_value"], lit(_MIN_P_VALUE)))
    )


def _benjamini_hochberg_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> list[float]:
    """Return each length class's lowest step at which Benjamini-Hochberg rejects randomness, or infinity if none."""
    span = col("span")
    histogram = (
        candidates.select(explode("spans").alias("span"))
        .filter(span["test"].isNotNull())
        .groupBy(
            _length_class(span).alias("length_class"), _p_value_step(span).alias("step")
        )
        .agg(count_distinct("span.test.value_hash").alias("tests"))
    )
    class_window = Window.partitionBy("length_class")
    rank = F.sum("tests").over(class_window.orderBy(desc("step")))
    critical_value = false_discovery_rate * rank / F.sum("tests").over(class_window)
    significant = histogram.withColumn(
        "passes", F.pow(2.0, -col("step") / _STEPS_PER_HALVING) <= critical_value
    ).filter("passes")
    min_steps = dict(significant.groupBy("length_class").agg(F.min("step")).collect())
    return [
        float(min_steps.get(length_class, "inf"))
        for length_class in range(_LENGTH_CLASSES)
    ]
