"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = [
    "ta",
    "ri",
    "mon",
    "el",
    "qu",
    "é",
    "ñu",
    "sch",
    "an",
    "o",
    "ße",
    "lo",
    "vi",
    "ka",
    "nd",
    "st",
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row_hash",
    "row",
    "position",
    "removed",
    "words",
    "bucket",
    "kept",
    "fingerprint",
    "root",
    "recipe",
    "n_words",
    "n_tokens",
    "probability",
    "spans",
    "start",
    "part",
    "cell",
    "grading",
    "encoded",
    "_salt",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with English stop words."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to", "in", "that"])
            if rng.random() < 0.25
            else pseudoword
        )
        separator = (
            ".\n" if i % 36 == 35 else ". " if i % 12 == 11 or i == n_words - 1 else " "
        )
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).rstrip()


def generate_junk_text(seed: int, n_words: int) -> str:
    """Generate spam-like text from uppercase words, symbols and numbers."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['BUY', '$$', '#', 'WIN!', '>>', '|'])}{rng.randrange(999)}"
        for _ in range(n_words)
    )


def generate_edge_case_docs(seed: int = 0) -> list[Row]:
    """Generate exact and near duplicates, shared passages, nulls, empty and periodic texts, and duplicate IDs and rows."""
    rng = random.Random(seed)
    passage = generate_prose(seed + 500, 70)
    texts = [generate_prose(seed * 100 + i, rng.randint(1, 250)) for i in range(24)]
    texts += [
        f"{generate_prose(seed + 600 + i, 30)} {passage} {generate_prose(seed + 700 + i, i)}"
        for i in range(5)
    ]
    texts += [
        texts[0],
        texts[1].replace(" ", "\t \n"),
        texts[2][:-9] + " edited",
        texts[3][::-1],
        passage[:230],
    ]
    texts += [
        None,
        "",
        " \n\t",
        "one",
        "ab " * 300,
        "x" * 450,
        "\0" * 260,
        "日本語 😀 " * 60,
        f"{texts[4]} {texts[4]}",
    ]
    ids = rng.sample(range(-20, 500), len(texts))
    duplicate_row = (900, generate_prose(seed + 800, 90))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (901, generate_prose(seed + 801, 80)),
        (901, generate_prose(seed + 802, 80)),
        (None, passage),
        (None, generate_prose(seed + 803, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Row], tasks: int = 3) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(tasks)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, allowing nulls and mixed types."""
    return sorted(map(tuple, rows), key=repr)


def find_marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
