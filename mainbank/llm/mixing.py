"""Corpus mixing to target weights by iterative proportional fitting (raking), using native Spark expressions only.

Tokens are counted per *cell*, a combination of margin values (e.g. source, language and topic). Cell weights are raked
to each margin in turn until all targets are met, and each document is then sampled with its cell's weight as the
probability. Cells stay in a DataFrame throughout, so there is no limit on their number.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from mainbank.llm.documents import WORD_PATTERN, row_hash, row_struct, text_or_empty
from mainbank.operators.combine import with_group_totals
from mainbank.workspace import materialize_to_parquet

_log = logging.getLogger(__name__)

_SWEEPS_PER_CHECK = 8
_PROBABILITY_SQL = "least(weight, 1D)"
# Cap weights to prevent overflow: the weight of a cell that cannot meet its target grows without bound.
_MAX_WEIGHT = 1e100

# Adds one column per named SQL expression, holding its sum over all cells with the same value of the key.
_GroupSumFn = Callable[[DataFrame, str, Mapping[str, str]], DataFrame]


@dataclass(frozen=True)
class Margin:
    """Target distribution of sampled tokens over the values of ``column``. Null is treated as a regular value.

    Values listed in ``shares`` get that share. The others split the remainder in proportion to their token counts raised
    to ``exponent``: 1 keeps their natural proportions and 0 makes them uniform. Shares are renormalized over the values
    present.
    """

    column: str
    shares: Mapping[str | None, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up to more than 1"
            )


@dataclass(frozen=True)
class Mixture:
    """Target ``margins``, the fraction of corpus tokens to sample (``token_share``), and stopping criteria for raking.

    Up to ``cells_in_one_task`` cells are raked without a shuffle. Larger inputs are distributed, with the same result.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 48
    cells_in_one_task: int = 200_000

    def __post_init__(self) -> None:
        if not self.margins or not 0 < self.token_share <= 1 or self.max_sweeps < 1:
            raise ValueError(
                "a mixture needs a margin, a sweep, and a token_share above 0 and at most 1"
            )

    @property
    def keys(self) -> list[str]:
        return [f"margin_{i}" for i in range(len(self.margins))]


def mix_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add ``n_tokens``, the calibrated sampling ``probability`` and a ``sampled`` flag to every document.

    ``token_count`` defaults to the word count plus one end-of-document token. Sampling uses a hash of the seed, id and
    text, so it is deterministic across reruns and task retries. It is without replacement: a cell that is too small for
    its target is included in full and other cells compensate. If they cannot, a warning is logged and the first margin
    is matched most closely.

    Null texts are treated as empty, null counts as 0, and nulls in a margin column as a separate value. Texts are never
    truncated. Rows with the same id (including null) and text are all counted and get the same random value. Other
    columns are passed through unless an output column has the same name, and empty input gives empty output.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1
        if token_count is None
        else token_count
    )
    keys = [
        _null_safe_key(col(margin.column)).alias(key)
        for margin, key in zip(mixture.margins, mixture.keys)
    ]
    n_tokens = coalesce(token_count.cast("bigint"), lit(0)).alias("n_tokens")
    passthrough = row_struct(docs, but=("n_tokens", "probability", "sampled"))
    keyed_docs = docs.select(*keys, n_tokens, row_hash(), passthrough.alias("row"))

    cells = rake(
        keyed_docs.groupBy(*mixture.keys).agg(F.sum("n_tokens").alias("tokens")),
        mixture,
    )
    random_value = shiftrightunsigned(xxhash64(lit(seed), "row_hash"), 11) / 2.0**53
    return keyed_docs.join(cells, mixture.keys, "left").select(
        "row.*",
        "n_tokens",
        "probability",
        (random_value < col("probability")).alias("sampled"),
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each cell's sampling ``probability``. ``cells`` must have the mixture's key columns and ``tokens``."""
    initial_columns = {
        "weight": lit(float(mixture.token_share)),
        "corpus": lit(0),
        "cell": xxhash64(*mixture.keys),
    }
    cells = materialize_to_parquet(cells.withColumns(initial_columns), "mixture_cells")
    sum_by_key = (
        _sum_in_single_partition
        if cells.count() <= mixture.cells_in_one_task
        else _sum_with_salting
    )
    for key, margin in zip(mixture.keys, mixture.margins):
        cells = _with_target(cells, key, margin, mixture.token_share, sum_by_key)

    for completed_sweeps in range(0, mixture.max_sweeps, _SWEEPS_PER_CHECK):
        for _ in range(min(_SWEEPS_PER_CHECK, mixture.max_sweeps - completed_sweeps)):
            cells = _run_raking_sweep(cells, mixture.keys, sum_by_key)
        cells = materialize_to_parquet(cells, "mixture_cells")
        convergence = cells.selectExpr(
            "max(gap)", f"max(abs({_PROBABILITY_SQL} - before))"
        ).first()
        max_error, max_change = (value or 0.0 for value in convergence)
        if (
            max_error <= mixture.tolerance
            or max_change <= mixture.tolerance * mixture.token_share / 100
        ):
            break
    if max_error > mixture.tolerance:
        _log.warning(
            "the mixture's targets are not all met: one is off by %.1f%%",
            100 * max_error,
        )
    return materialize_to_parquet(
        cells.selectExpr(*mixture.keys, f"{_PROBABILITY_SQL} AS probability"),
        "mixture_probabilities",
    )


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a proxy topic label for an unlabelled corpus by bucketing the MinHash of each text's long words.

    Two texts share a MinHash with probability equal to the Jaccard similarity of their long words. Returns null for a
    text with no long words.
    """
    long_words = regexp_extract_all(text, lit(r"(?<![^\x20\x09-\x0D])\p{L}{9,}"), 0)
    min_hash = array_min(transform(long_words, lambda word: xxhash64(word)))
    return concat(lit("topic_"), pmod(min_hash, lit(num_topics)).cast("string"))


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that equi-joins also match nulls."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _sum_in_single_partition(
    cells: DataFrame, key: str, sums: Mapping[str, str]
) -> DataFrame:
    window = Window.partitionBy(key)
    return cells.coalesce(1).withColumns(
        {name: F.sum(F.expr(expr)).over(window) for name, expr in sums.items()}
    )


def _sum_with_salting(cells: DataFrame, key: str, sums: Mapping[str, str]) -> DataFrame:
    aggregations = {name: (F.sum, F.expr(expr)) for name, expr in sums.items()}
    return with_group_totals(
        materialize_to_parquet(cells, "mixture_cells"),
        [key],
        aggregations,
        spread_by="cell",
    )


def _with_target(
    cells: DataFrame,
    key: str,
    margin: Margin,
    token_share: float,
    sum_by_key: _GroupSumFn,
) -> DataFrame:
    """Add ``<key>_target``, the number of tokens to sample across all cells with the same value of the margin."""
    shares = map_from_arrays(
        array(*(_null_safe_key(lit(value)) for value in margin.shares)).cast(
            "array<string>"
        ),
        array(*map(lit, margin.shares.values())).cast("array<double>"),
    )
    share = try_element_at(shares, key)
    weighted_cells = sum_by_key(cells, key, {"available": "tokens"}).withColumns(
        {
            "fixed": share,
            "pull": when(
                share.isNull() & (col("available") > 0),
                F.pow("available", margin.exponent),
            ),
        }
    )
    # Weight each cell by its fraction of the margin value's tokens, so that summing over cells counts each value once.
    margin_sums = {
        f"all_{name}": f"{name} * try_divide(tokens, available)"
        for name in ("fixed", "pull")
    }
    totals = sum_by_key(
        weighted_cells, "corpus", {**margin_sums, "all_tokens": "tokens"}
    )

    remaining_share = when(
        col("all_pull") > 0, max(1 - sum(margin.shares.values()), 0.0)
    ).otherwise(0.0)
    target_share = coalesce("fixed", remaining_share * try_divide("pull", "all_pull"))
    target = try_divide(
        target_share * token_share * col("all_tokens"),
        coalesce("all_fixed", lit(0.0)) + remaining_share,
    )
    return totals.select(
        *cells.columns, coalesce(target, lit(0.0)).alias(f"{key}_target")
    )


def _run_raking_sweep(
    cells: DataFrame, keys: Sequence[str], sum_by_key: _GroupSumFn
) -> DataFrame:
    """Rake the weights to each margin in reverse order. ``gap`` records the largest relative correction applied."""
    cells = cells.withColumns({"before": F.expr(_PROBABILITY_SQL), "gap": lit(0.0)})
    for key in reversed(keys):
        factor = f"coalesce(try_divide({key}_target, reached), 1D)"
        cells = sum_by_key(
            cells, key, {"reached": f"{_PROBABILITY_SQL} * tokens"}
        ).selectExpr(
            "* EXCEPT (weight, gap, reached)",
            f"least(weight * {factor}, {_MAX_WEIGHT}) AS weight",
            f"greatest(gap, abs({factor} - 1)) AS gap",
        )
    return cells
