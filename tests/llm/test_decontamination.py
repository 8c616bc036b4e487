"""Tests for greedy string tiling against a naive cubic-time reference. The benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from sensorloom.llm import queries
from sensorloom.llm.decontamination import find_contamination, greedy_string_tiling
from tests.compare import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokens_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_tiling(item, text, min_tile_length=4):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in ((i, j) for i in range(len(item)) for j in range(len(text))):
            n = 0
            while (
                i + n < len(item)
                and j + n < len(text)
                and item[i + n] == text[j + n] is not None
            ):
                n += 1
            longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_tile_length:
            return sorted(tiles)
        item[i : i + n] = text[j : j + n] = [None] * n
        tiles.append(longest_match)


def test_tiling_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = (
            rng.integers(1, 4, rng.integers(30)).astype(np.uint64) for _ in range(2)
        )
        assert greedy_string_tiling(
            item, text, np.arange(len(text)), 2
        ) == brute_force_tiling(item, text, 2)


def test_leaks_match_all_pairs_tiling(spark):
    rng = random.Random(2)
    template = make_random_text(rng, 7)
    items = [make_random_text(rng, rng.randrange(3, 20), 3) for _ in range(12)]
    items += [f"{template} {make_random_text(rng, n)}" for n in (2, 7, 8, 12, 30)]
    items = ["w2", "w1 w1", "w0 w2 w1", *items]
    texts = [
        *EDGE_CASE_TEXTS,
        template,
        *(make_random_text(rng, rng.randrange(40), 3) for _ in range(40)),
    ]
    texts += [f"{' '.join(item.split()[-4:])} gap {template}" for item in items[-3:]]
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    actual = collect_by_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    )
    for doc_id, text in enumerate(texts):
        tokenized_items = enumerate(map(tokens_of, items))
        tilings = [
            (n, brute_force_tiling(item, tokens_of(text), min(len(item), 4)))
            for n, item in tokenized_items
        ]
        leaks = [
            (n, sum(t[2] for t in tiles) / len(tokens_of(items[n])), tiles)
            for n, tiles in tilings
        ]
        assert actual[doc_id].leaks == [leak for leak in leaks if leak[1] >= 0.5]
        assert actual[doc_id].contaminated == bool(actual[doc_id].leaks)


def test_detects_reordered_and_reformatted_item_in_long_document(spark):
    rng = random.Random(3)
    first, second, third = (make_random_text(rng, 6) for _ in range(3))
    text = f"{make_random_text(rng, 200_000)} {third.upper()}! ({first.replace(' ', '-')}) so, {second}"
    benchmark_df = table(spark, [(9, f"{first}. {second}, {third}?")], ITEMS_SCHEMA)
    (row,) = find_contamination(documents(spark, [(1, text)]), benchmark_df).collect()
    assert row.leaks == [(9, 1.0, [(0, 200_006, 6), (6, 200_013, 6), (12, 200_000, 6)])]


def test_detects_short_items_and_items_in_languages_without_spaces(spark):
    items = [
        "Name three moons",
        "长江流经哪些省份？青海和四川。",
        "แม่น้ำสายใดยาวที่สุดในโลก",
    ]
    texts = ["Please name three moons.", "Name three planets and moons."]
    texts += [
        items[1],
        "答案是青海和四川，题目问长江流经哪些省份呢",
        "黄河也流经青海，但不经过湖北省份。",
    ]
    texts += [f"คำถามคือ{items[2]}ครับ", "แม่ของฉันชอบน้ำที่เย็นสุดในตู้"]
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    actual = collect_by_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert [[leak.item_id for leak in actual[n].leaks] for n in range(7)] == [
        [0],
        [],
        [1],
        [1],
        [],
        [2],
        [],
    ]


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    data_dir = get_test_data_dir("sf0.01")
    items, texts = (
        {row[0]: f" {' '.join(tokens_of(row.text))} " for row in df.collect()}
        for df in (
            queries.read_corpus_table(spark, data_dir, name)
            for name in ("benchmark", "documents")
        )
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    assert (
        expected_ids
        and {doc_id for doc_id in texts if actual[doc_id].contaminated} == expected_ids
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = documents(
        spark,
        [(1, "a b c d"), (1, "a b c d"), (1, "clean"), (None, "a b c d"), (2, "x y z")],
    )
    benchmark_df = table(
        spark,
        [(None, "a b c d"), (None, "a b c d"), (3, None), (4, ""), (5, "x y z")],
        ITEMS_SCHEMA,
    )
    actual = Counter(
        (row.doc_id, len(row.leaks))
        for row in find_contamination(docs_df, benchmark_df).collect()
    )
    assert actual == {(1, 2): 2, (1, 0): 1, (None, 2): 1, (2, 1): 1}
    assert [
        row.contaminated
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [False] * 5
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
