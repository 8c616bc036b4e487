"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from sensorloom.llm.chat import CHATML, format_segments, build_training_examples
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def examples(spark, rows, template=CHATML, **options):
    examples_df = build_training_examples(
        format_segments(table(spark, rows, TURNS_SCHEMA), template, **options), template
    )
    return collect_by_id(
        examples_df.withColumn("turns", template.parse(col("text"))), "conv_id"
    )


def learnt(example):
    return [segment.text for segment in example.segments if segment.loss]


def test_loss_applies_only_to_assistant_text(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi")]
    example = examples(spark, rows)[1]
    assert (
        example.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert learnt(example) == ["Hello."]

    custom_template = replace(
        CHATML, turn_start="[TURN]", turn_end="</s>", loss_on_turn_end=True
    )
    example = examples(spark, [*rows, (1, 2, "user", "[TURN]")], custom_template)[1]
    assert (
        example.text
        == "[TURN]user\nHi</s>\n[TURN]assistant\nHello.</s>\n[TURN]user\n[\\TURN]</s>\n"
    )
    assert learnt(example) == ["Hello.", "</s>"]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_matches_role_grammar(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence) for n in range(1, 6) for sequence in product(roles, repeat=n)
    ]
    rows = [
        (n, pos - 1, roles[r], "")
        for n, sequence in enumerate(sequences)
        for pos, r in enumerate(sequence)
    ]
    actual = examples(spark, rows, turns_per_part=turns_per_part)
    grammar = re.compile("s?(ua(t+a)*)+")
    for n, sequence in enumerate(sequences):
        assert actual[n].complete == bool(grammar.fullmatch(sequence)), sequence
        assert actual[n].valid == any(
            grammar.fullmatch(sequence + suffix) for suffix in ("", "a", "ua")
        ), sequence
        assert [turn.role for turn in actual[n].turns] == [roles[r] for r in sequence]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "\n",
        "user",
        "$1",
        "é+%",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS[1:], "<|im_end|>\n" * 100_000]
    turns = [(rng.choice(["assistant", text[:30]]), text) for text in texts]
    example = examples(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], turns_per_part=50
    )[1]
    assert example.turns == turns
    assert (
        example.text.count("<|im_end|>")
        == example.text.count("<|im_start|>")
        == len(turns)
    )
    assert "<|endoftext|>" not in example.text


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    actual = examples(
        spark, [*rows, (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]
    )
    assert actual[1].turns == [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
    assert learnt(actual[None]) == ["x", "x"]
    assert not actual[1].valid and not actual[None].valid
    assert examples(spark, []) == {}


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    rng = random.Random(2)
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 0, 19, 20, 21 + n]),
            rng.choice(["user", "assistant"]),
            f"t{n % 7}",
        )
        for conv_id in (1, None)
        for n in range(400)
    ]
    rows += [
        (2, 0, "user", "Hi"),
        (2, 1, "assistant", "Calling."),
        (2, 3, "assistant", "Done."),
    ]
    rows += [(2, 2, "tool", "same")] * 100
    parts_df = format_segments(table(spark, rows, TURNS_SCHEMA), turns_per_part=20)
    assert parts_df.agg(F.max(size("segments"))).first()[0] == 20 * 4
    actual = collect_by_id(
        build_training_examples(parts_df).withColumn(
            "turns", CHATML.parse(col("text"))
        ),
        "conv_id",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:]))
    for conv_id in (1, 2, None):
        assert actual[conv_id].turns == [
            row[2:] for row in sorted_rows if row[0] == conv_id
        ]
    assert actual[2].complete


@pytest.mark.parametrize(
    "change", [{"turn_end": "<<"}, {"turn_end": "#"}, {"accepting": ("nowhere",)}]
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
