"""Tests for the filter audit against a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_contains, lit

from sensorloom.llm import queries
from sensorloom.llm.filter_audit import (
    audit_filters,
    evaluate_filters,
    get_standard_filters,
)
from tests.compare import assert_same_rows, get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failures(doc_id, text, rows):
    words, text = split_words(text), text or ""
    matching_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and None not in (doc_id, other_id)
    ]
    failed = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(other_id < doc_id for other_id in matching_ids),
    }
    return {name for name in failed if failed[name]}


def brute_force_audit(rows, labels):
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (doc_id, lang or "", failures(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley = {}, Counter()
    for group in {group for _, group, _ in evaluated}:
        group_rows = [
            (doc_id, failed) for doc_id, lang, failed in evaluated if lang == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[1]]
                failure_sets = [failed for _, failed in group_rows if name in failed]
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (high_quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                )
                steps[group, order, step] = (*counts, *removed_by_label)
                shapley[group, name] += len(removed_ids)
    return sorted(
        (*key, *counts, shapley[key[0], key[1][key[2] - 1]])
        for key, counts in steps.items()
    )


def test_every_step_matches_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, make_random_text(rng, 200_000, 10**9)]
    for _ in range(60):
        text = make_random_text(
            rng, rng.choice([20, 150]), rng.choice([9, 10**6])
        ) + rng.choice(["", "", "#"])
        texts.append(rng.choice([text, text, text.upper()]))
    rows = [
        (n, text, rng.choice(["en", "en", "de", "", None]))
        for n, text in enumerate(texts + texts[::2])
    ]
    rows += [
        rows[10],
        *[(None, texts[11], "en")] * 2,
        (-1, make_random_text(rng, 100, 10**9), "clean"),
    ]
    labels = [
        (rng.choice([None, *range(90)]), *rng.choices([0, 1, None], k=2))
        for _ in range(120)
    ]
    corpus_df = table(spark, rows, "doc_id long, text string, lang string")
    actual = audit_filters(corpus_df, table(spark, labels, LABELS_SCHEMA)).collect()
    assert sorted(row[:10] for row in actual) == brute_force_audit(rows, labels)


def test_each_filter_passes_at_its_threshold(spark):
    def make_distinct_words(n):
        return " ".join(f"w{i:03}" for i in range(n))

    texts = [
        make_distinct_words(100),
        make_distinct_words(99),
        f"{make_distinct_words(80)} {make_distinct_words(20)}",
        f"{make_distinct_words(79)} {make_distinct_words(21)}",
    ]
    texts += [
        *(f"{make_distinct_words(108)} {'X' * n}" for n in (60, 61)),
        f"{make_distinct_words(100)}|",
        make_distinct_words(100),
    ]
    actual = collect_by_id(
        evaluate_filters(documents(spark, enumerate(texts)), get_standard_filters())
    )
    assert [actual[n].failed for n in range(len(texts))] == [0, 1, 0, 2, 0, 4, 8, 16]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_audit_matches_reference_sql_on_sample_documents(spark, name):
    data_dir = get_test_data_dir(name)
    with duckdb.connect() as connection:
        for view in ("documents", "labels"):
            connection.sql(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        expected = pa.table(connection.sql(queries.FILTER_INTERACTIONS_SQL))
    assert_same_rows(queries.filter_interactions(spark, data_dir), expected)


def test_handles_custom_filters_and_empty_tables(spark):
    corpus_df = documents(spark, enumerate(["x", "x y", "x y", "y", "z"]))
    labels_df = table(spark, [], LABELS_SCHEMA)
    filters = {name: array_contains("words", name) for name in "xy"} | {
        "n": lit(None).cast("boolean")
    }
    actual = audit_filters(corpus_df, labels_df, filters, "source").collect()
    assert len(actual) == 18
    assert {(row.part, row.filter_name, row.shapley_value) for row in actual} == {
        ("web", "x", 2),
        ("web", "y", 2),
        ("web", "n", 0),
    }
    assert audit_filters(documents(spark, []), labels_df).isEmpty()
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(corpus_df, labels_df, {"long name": lit(True)})
