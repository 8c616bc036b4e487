"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from sensorloom.llm import jaccard_join, queries
from sensorloom.llm.jaccard_join import (
    SizeClassCost,
    choose_boundary,
    group_similar_documents,
    find_similar_pairs,
)
from sensorloom.llm.shingles import JaccardSimilarity
from tests.compare import get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)


def brute_force_jaccard_join(rows, similarity):
    """Return the similar pairs with their Jaccard scores, and each document's shingle count and component ID."""
    shingle_size = similarity.shingle_words
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    pairs, components = {}, {doc_id: doc_id for doc_id in shingle_sets}
    for (i, a), (j, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            pairs[i, j] = overlap / (len(a) + len(b) - overlap)
            low, high = sorted([components[i], components[j]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return pairs, {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def collect_components(result_df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(result_df).items()
    }


def make_near_duplicate_corpus(seed):
    """Generate near-duplicates of varied lengths via chained edits and truncation, with many pairs near any threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words"]
    footer = make_random_text(rng, 90)
    for length in (6, 12, 25, 40, 60, 150, 600):
        variants = [make_random_text(rng, length)]
        for _ in range(6):
            variants.append(
                replace_random_words(rng, rng.choice(variants), 1 + length // 100)
            )
        texts += [
            *variants,
            variants[0].upper(),
            *(variants[0].split(" ", n)[-1] for n in (1, 2, length // 7)),
        ]
    texts += [f"{make_random_text(rng, n)} {footer}" for n in range(1, 25)]
    texts += [make_random_text(rng, rng.randrange(8, 90), 3) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [(JaccardSimilarity(3, 90), 0), (JaccardSimilarity(), 38)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, boundary):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda size_classes: boundary)
    rows = make_near_duplicate_corpus(boundary)
    assert (
        collect_components(group_similar_documents(documents(spark, rows), similarity))
        == brute_force_jaccard_join(rows, similarity)[1]
    )


@pytest.mark.parametrize("boundary", [0, 22, 10_000])
def test_finds_all_similar_pairs_for_any_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda size_classes: boundary)
    rows = make_near_duplicate_corpus(boundary)
    similarity = JaccardSimilarity(3, 75)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), similarity)
    set_ids = {row.set_id for row in members_df.collect()}
    expected = {
        pair: score
        for pair, score in brute_force_jaccard_join(rows, similarity)[0].items()
        if set_ids >= {*pair}
    }
    assert len(expected) > 300
    assert {
        tuple(sorted(row[:2])): row.jaccard for row in pairs_df.collect()
    } == pytest.approx(expected)


def test_groups_match_brute_force_on_sample_documents(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert (
        collect_components(queries.near_duplicate_groups(spark, data_dir))
        == brute_force_jaccard_join(rows, JaccardSimilarity(3, 90))[1]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verify
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rng = random.Random(1)
    base_text = make_random_text(rng, 200)
    rows = [(n, replace_random_words(rng, base_text, 1)) for n in range(1500)]
    assert {
        row.component_id
        for row in group_similar_documents(documents(spark, rows)).collect()
    } == {0}
    assert sum(candidate_counts) < 20 * len(rows)


@pytest.fixture
def meetings_by_cell(monkeypatch):
    """Lower the posting list split threshold to 20 unclustered entries and count candidate pairs per join cell."""
    original_join = jaccard_join._meetings
    pair_counts = Counter()

    def join_spy(smaller_df, larger_df, similarity):
        left_counts, right_counts = (
            Counter(df.select("list", "cell").collect())
            for df in (smaller_df, larger_df)
        )
        pair_counts.update(
            {cell: left_counts[cell] * right_counts[cell] for cell in left_counts}
        )
        return original_join(smaller_df, larger_df, similarity)

    monkeypatch.setattr(jaccard_join, "_meetings", join_spy)
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 20)
    return pair_counts


def test_templated_documents_are_partitioned_across_cells_without_losing_pairs(
    spark, meetings_by_cell
):
    rng = random.Random(3)
    similarity = JaccardSimilarity(3, 90)
    template_segments = [make_random_text(rng, 20) for _ in range(14)]
    rows = [
        (n, " ".join(f"{words} slot{rng.randrange(3)}" for words in template_segments))
        for n in range(400)
    ]
    expected_pairs, expected_groups = brute_force_jaccard_join(rows, similarity)
    assert (
        collect_components(group_similar_documents(documents(spark, rows), similarity))
        == expected_groups
    )

    meetings_by_cell.clear()
    pairs_df, _ = find_similar_pairs(documents(spark, rows), similarity)
    assert (
        sorted(tuple(sorted(row[:2])) for row in pairs_df.collect())
        == sorted(expected_pairs)
        != []
    )
    pair_counts_by_list = Counter()
    for cell, pair_count in meetings_by_cell.items():
        pair_counts_by_list[cell.list] += pair_count
    assert 6 * max(meetings_by_cell.values()) < max(pair_counts_by_list.values())


def test_cluster_that_cannot_be_contracted_is_joined_in_cells(spark, meetings_by_cell):
    rng = random.Random(4)
    similarity = JaccardSimilarity(3, 96)
    template_segments = [make_random_text(rng, 20) for _ in range(14)]
    rows = [
        (n, " ".join(f"{words} slot{rng.randrange(2)}" for words in template_segments))
        for n in range(400)
    ]
    expected_pairs, expected_groups = brute_force_jaccard_join(rows, similarity)
    assert (
        expected_pairs
        and collect_components(
            group_similar_documents(documents(spark, rows), similarity)
        )
        == expected_groups
    )
    assert max(cell.cell for cell in meetings_by_cell) == 15


def test_cluster_missed_by_initial_centers_is_contracted_in_later_round(
    spark, monkeypatch, meetings_by_cell
):
    find_center_edges = jaccard_join._spokes
    calls = []

    def drop_edges_on_first_call(entries_df, similarity):
        calls.append(entries_df)
        return find_center_edges(entries_df, similarity).filter(f"{len(calls)} > 1")

    monkeypatch.setattr(jaccard_join, "_spokes", drop_edges_on_first_call)
    rng = random.Random(5)
    base_text = make_random_text(rng, 200)
    rows = [(n, replace_random_words(rng, base_text, 1)) for n in range(600)]
    assert {
        row.component_id
        for row in group_similar_documents(documents(spark, rows)).collect()
    } == {0}
    assert meetings_by_cell.total() < 20 * len(rows)


def test_size_boundary_is_chosen_by_estimated_cost():
    def compute_boundary(list_length, subset_list_length=1):
        size_classes = [(20, 4, 6), (100, 12, 66), (5000, 502, 125_751)]
        return choose_boundary(
            SizeClassCost(
                size,
                size,
                subsets,
                subsets * subset_list_length,
                prefix,
                prefix * list_length,
            )
            for size, prefix, subsets in size_classes
        )

    assert [compute_boundary(length) for length in (2, 100, 1000, 10**9)] == [
        0,
        20,
        100,
        100,
    ]
    assert compute_boundary(1000, subset_list_length=900) == 0


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rng = random.Random(2)
    long_text = make_random_text(rng, 100_000)
    rows = [
        (None, "a b c d"),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a"),
        (3, "a b c"),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, long_text),
        (7, replace_random_words(rng, long_text, 50)),
    ]
    actual = collect_by_id(
        group_similar_documents(documents(spark, rows), JaccardSimilarity(1, 80))
    )
    assert {n: row.component_id for n, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
    }
    assert group_similar_documents(documents(spark, [])).isEmpty()
