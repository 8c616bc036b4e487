"""Tests for conversation repair against a brute-force edit script search. All turns and defects are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from sensorloom.llm.conversation_repair import (
    DEFECT_TYPES,
    repair_conversations,
    build_repair_report,
)
from sensorloom.llm.edit_search import EditCosts, EditSearch
from sensorloom.sources.scratch import spool
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_random_text,
    table,
    split_words,
)
from tests.metering import measure_stage_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_repair(turns, costs=EditCosts(), merge=True):
    """Return the minimum (cost, edits, repaired turns) over all valid edit scripts for (role, text, defect) rows.

    With `merge`, only the best script so far is kept for each last role.
    """

    def prune_scripts(scripts):
        best = {}
        for script in sorted(scripts):
            initials = "".join(role[:1] or "?" for role, _ in script[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best.setdefault(initials[-1:] if merge else script, script)
        return list(best.values())

    def expand_with_insertions(scripts):
        insertions = [
            roles
            for n in range(3)
            for roles in product(["user", "assistant"], repeat=n)
        ]
        return [
            (
                cost + costs.insert * len(roles),
                edits + "I" * len(roles),
                (*repaired_turns, *product(roles, [""])),
            )
            for (cost, edits, repaired_turns), roles in product(scripts, insertions)
        ]

    scripts = [(0, "", ())]
    for role, text, defect in turns:
        options = [(costs.delete, "D", ())]
        if defect not in ("blank", "duplicate"):
            penalty = costs.truncated * (defect == "truncated")
            options += [(penalty, "K", ((role, text),))]
            options += [
                (penalty + costs.rerole, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        candidates = product(expand_with_insertions(scripts), options)
        scripts = prune_scripts(
            tuple(a + b for a, b in zip(script, option))
            for script, option in candidates
        )
    return min(
        script
        for script in expand_with_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in script[2]))
    )


def build_expected_report(rows):
    """Build the expected report row, without `conv_id`, from one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    seen, turns = set(), []
    for *_, role, text in rows:
        words = split_words(text)
        defect_flags = (
            not words,
            (role, text) in seen,
            words and words[-1][-1] not in ".!?",
        )
        turns.append(
            (
                role,
                text,
                next(
                    (
                        defect
                        for defect, flag in zip(DEFECT_TYPES, defect_flags)
                        if flag
                    ),
                    None,
                ),
            )
        )
        seen.add((role, text))
    turn_numbers = {row[1] for row in rows} - {None}
    defect_counts = Counter(defect for *_, defect in turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edits, repaired_turns = find_min_cost_repair(turns)
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
    ).hexdigest()
    return (
        gaps,
        *(defect_counts[defect] for defect in DEFECT_TYPES),
        invalid_transitions,
        cost,
        edits,
        digest,
    )


def assert_reports(report_df, rows, conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    reports = {
        conv_id: row[1:] for conv_id, row in collect_by_id(report_df, "conv_id").items()
    }
    assert reports == {
        conv_id: build_expected_report(turns)
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(2, 5, 1, 3)]
)
def test_search_returns_lexicographically_first_min_cost_script(costs):
    rng = random.Random(1)
    for _ in range(150):
        roles = rng.choices("suuaax", k=rng.randrange(5))
        turns = [(role, "", rng.choice([*DEFECT_TYPES, None, None])) for role in roles]
        encoded_turns = "".join(role + (defect or "-")[0] for role, _, defect in turns)
        expected = find_min_cost_repair(turns, costs, merge=False)
        assert (
            EditSearch(encoded_turns, costs).cheapest() == expected[:2]
            and find_min_cost_repair(turns, costs) == expected
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(4, 1, 3, 2), EditCosts(2, 5, 1, 3)]
)
def test_heuristic_preserves_optimality_on_longer_conversations(costs):
    rng = random.Random(2)
    for _ in range(150):
        turns = [
            (role, "", rng.choice([*DEFECT_TYPES, *[None] * 6]))
            for role in rng.choices("suuuaaax", k=25)
        ]
        encoded_turns = "".join(role + (defect or "-")[0] for role, _, defect in turns)
        assert (
            EditSearch(encoded_turns, costs).cheapest()
            == find_min_cost_repair(turns, costs)[:2]
        )


@pytest.mark.parametrize("part_turns", [1, 3, 64])
def test_reports_match_brute_force_for_any_part_size(spark, part_turns):
    rng = random.Random(part_turns)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, "Again.", "Sure? \n", "No space.\xa0"]
    rows = [
        (
            conv_id,
            rng.choice([None, *[turn, turn, 2 * turn] * 5]),
            rng.choice(roles),
            text,
        )
        for conv_id, length in [
            (None, 5),
            (-1, 150),
            *[(n, 1 + n % 9) for n in range(200)],
        ]
        for turn in range(length)
        for text in [
            rng.choice(
                [
                    rng.choice(texts),
                    f"{make_random_text(rng, 2)}.",
                    f"{make_random_text(rng, 2)}!",
                ]
            )
        ]
    ]
    rows += [*rng.sample(rows, 60), (7, 99, "user", make_random_text(rng, 200_000))]
    edits_df = repair_conversations(
        table(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    )
    edits_df = spool(edits_df)
    expected_ids_df = table(spark, [(500,), (500,), (1,)], "conv_id long")
    assert_reports(build_repair_report(edits_df, expected_ids_df), rows, [500])
    assert_reports(
        build_repair_report(edits_df, expected_ids_df, block_steps=part_turns),
        rows,
        [500],
    )


def test_edit_rows_contain_repaired_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("assistant", "Hello."),
    ]
    turns += [("assistant", "Are you well?"), ("assistant", "Yes."), ("user", "Bye.")]
    edits_df = repair_conversations(
        table(spark, [(1, 10 * n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    assert [row[1:] for row in edits_df.orderBy("step").collect()] == [
        (1, "K", 0, "system", None, 0, "system", "Be brief."),
        (2, "K", 10, "user", "truncated", 1, "user", "Hi"),
        (3, "D", 20, "user", "duplicate", 3, "user", "Hi"),
        (4, "K", 30, "assistant", None, 0, "assistant", "Hello."),
        (5, "R", 40, "assistant", None, 2, "user", "Are you well?"),
        (6, "K", 50, "assistant", None, 0, "assistant", "Yes."),
        (7, "K", 60, "user", None, 0, "user", "Bye."),
        (8, "I", None, None, None, 2, "assistant", ""),
    ]


def test_long_conversation_is_searched_in_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    incomplete_df = turns_df.filter("turn % 1000 != 501")
    edits = []
    stages = measure_stage_rows(
        spark, lambda: edits.extend(repair_conversations(incomplete_df).collect())
    )
    assert Counter(row.edit for row in edits) == {"K": 19_980, "I": 20}
    assert sorted(row.step for row in edits if row.edit == "I") == list(
        range(502, 20_000, 1000)
    )
    assert max(stage["written"] for stage in stages) == -(-19_980 // 64)


def test_long_conversation_is_preaggregated_before_shuffle(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant')"
    edits_df = spark.range(0, 25_600, numPartitions=4).selectExpr(
        *[
            "1 AS conv_id",
            "id + 1 AS step",
            "'K' AS edit",
            "2 * id AS turn",
            f"{role_expr} AS sent_role",
        ],
        *[
            "'truncated' AS fault",
            "1 AS cost",
            f"{role_expr} AS role",
            "string(id) AS text",
        ],
    )
    lines = (f"{'assistant' if n % 2 else 'user'}:{n}" for n in range(25_600))
    reports = []
    stages = measure_stage_rows(
        spark, lambda: reports.extend(build_repair_report(edits_df).collect())
    )
    digest = sha256("\n".join(lines).encode()).hexdigest()
    assert reports == [(1, 25_599, 0, 0, 25_600, 0, 25_600, "K" * 25_600, digest)]
    assert max(stage["shuffled"] for stage in stages) == 25_600 // 128


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(
        repair_conversations(table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
