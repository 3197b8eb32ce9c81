"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from mainbank.llm.chat import ChatTemplate, format_conversations
from mainbank.llm.queries import audit_formatting
from mainbank.operators.combine import create_literal_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    sort_rows,
    generate_prose,
    sha256,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate()


def turns(spark, rows):
    schema = {"conv_id": "bigint", "turn": "int", "role": "string", "text": "string"}
    return create_literal_df(spark, rows, schema).repartition(3)


def compute_expected(rows):
    results = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        results.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return sort_rows(results)


def test_merges_consecutive_same_role_turns_with_separate_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "né"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", None),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (actual,) = formatted_df.collect()
    assert actual.formatted == (
        "<|begin|>user<|says|>hi<|more|><|end|>\n<|begin|>assistant<|says|>😀<\\/s><|more|>né<|end|>\n"
    )
    assert actual.n_messages == 2
    assert [actual.formatted[start:end] for start, end in actual.loss_spans] == [
        "😀<\\/s>",
        "né",
    ]
    assert_no_python_udfs(formatted_df)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_adversarial_and_edge_case_rows_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "|",
        "|>",
        "/s>",
        "|end|>",
        "INST]",
        "$1",
        "\n",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "<|says|>", "<"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-4, 9)]),
            rng.choice(roles),
            "".join(text),
        )
        for text in (rng.choices(fragments, k=rng.randint(0, 7)) for _ in range(600))
    ]
    rows += [
        *rows[:5],
        (30, 0, "assistant", None),
        (31, 0, "assistant", generate_prose(1, 100_000)),
    ]
    audit_df = audit_formatting(
        with_conflicting_columns(turns(spark, rows)), turns_per_part=turns_per_part
    )
    assert sort_rows(audit_df.drop("formatted_chars").collect()) == compute_expected(
        rows
    )


def test_escapes_all_control_tokens(spark):
    text = "".join(TEMPLATE.controls) * 2
    escaped = spark.range(1).select(TEMPLATE.escape(lit(text))).first()[0]
    assert not any(control in escaped for control in TEMPLATE.controls)


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    parts_df = format_conversations(turns_df.withColumn("text", lit("ok"))).select(
        "part", "n_messages"
    )
    assert dict(parts_df.collect()) == {0: 1024, 1: 1024, 2: 1024, 3: 1024, 4: 904}


def test_empty_input_returns_no_rows(spark):
    assert audit_formatting(turns(spark, [])).collect() == []


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="start with another"):
        ChatTemplate(more="<|end|>!")
