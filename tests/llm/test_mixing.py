"""Tests for mixing sources to target weights."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from sensorloom.llm import queries
from sensorloom.llm.mixing import assign_round_robin_weights, mix_sources
from tests.compare import get_test_data_dir
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    collect_by_id,
    documents,
    make_random_text,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def allocate_budget_by_bisection(sizes, weights, budget):
    """Return capped per-source targets, bisecting on words per unit weight to exhaust the budget."""

    def compute_targets(words_per_weight):
        return {
            source: min(2 * size, words_per_weight * weights[source])
            for source, size in sizes.items()
        }

    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        meets_budget = sum(compute_targets(mid).values()) >= budget * sum(
            sizes.values()
        )
        low, high = (low, mid) if meets_budget else (mid, high)
    return compute_targets(high)


def test_threshold_sampling_matches_sorting_by_hash(spark):
    rng = random.Random(1)
    sources = ["b"] * 300 + ["B"] * 5 + ["é"] * 80 + ["a"] * 40 + [None] * 60
    docs = documents(
        spark,
        [
            (n, make_random_text(rng, rng.randrange(40)), s)
            for n, s in enumerate(sources)
        ],
    )
    weights = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == weights

    budgets = [0.3, 1.0, 1.5, 3.0]
    mixed_df = mix_sources(
        docs.repartition(7),
        assign_round_robin_weights(docs, (5, 2, 1)),
        budgets,
        bucket_bits=4,
    )
    actual = {(row.doc_id, row.budget): row for row in mixed_df.collect()}
    sorted_rows = docs.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).collect()
    sizes = Counter()
    for row in sorted_rows:
        sizes[row.source] += len(split_words(row.text))
    for budget in budgets:
        targets = allocate_budget_by_bisection(sizes, weights, budget)
        remaining = {
            source: target % sizes[source] for source, target in targets.items()
        }
        for row in sorted_rows:
            size = len(split_words(row.text))
            epochs = targets[row.source] // sizes[row.source]
            copies = epochs + (2 * remaining[row.source] >= size) if size else 0
            remaining[row.source] -= size
            assert actual[row.doc_id, budget].target == pytest.approx(
                targets[row.source]
            )
            assert actual[row.doc_id, budget].copies == copies


def test_sample_corpus_mix_meets_targets(spark):
    rows = collect_by_id(
        queries.source_mix(spark, get_test_data_dir("sf0.01"))
    ).values()
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    for source, target in allocate_budget_by_bisection(sizes, weights, 1.5).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z " * 200_000, "a"),
    ]
    rows += [(4, "x", "unlisted"), (5, "x", "unweighted")]
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("empty", 1.0), ("unweighted", None)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(documents(spark, rows), weights, [2.0])
    actual = Counter((row.doc_id, row.copies) for row in mixed_df.collect())
    assert actual == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 2): 2,
        (None, 2): 1,
        (4, 0): 1,
        (5, 0): 1,
    }

    empty_df = documents(spark, [])
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()


def test_passthrough_columns_handle_name_collisions(spark):
    docs = documents(spark, [(1, "x y z")])
    mixed_df = mix_sources(
        docs,
        spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA),
        [2.0],
        passed_on=docs.columns,
    )
    (row,) = mixed_df.collect()
    assert len(set(mixed_df.columns)) == len(mixed_df.columns)
    assert (row.text, row.source, row.size, row.target, row.copies) == (
        "x y z",
        "web",
        3,
        6,
        2,
    )
    assert {name for name in COLLIDING_COLUMNS if row[name] != "extra"} == {
        "size",
        "target",
        "copies",
    }


def test_rejects_zero_bucket_bits(spark):
    with pytest.raises(ValueError, match="bucket_bits"):
        mix_sources(
            documents(spark, []),
            spark.createDataFrame([], WEIGHTS_SCHEMA),
            bucket_bits=0,
        )
