"""Tests for the Pitman-Yor language model: sampling, numerical accuracy and model quality."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sensorloom.llm import language_model, parcels, queries
from sensorloom.llm.language_model import SamplingConfig, fit_language_model
from sensorloom.llm.parcels import Inbox, Message, pack_message
from sensorloom.llm.seating import sample_new_table_rate, sample_table_counts
from sensorloom.llm.stirling import log_stirling, log_stirling_table
from sensorloom.llm.workload import plan_replication
from tests.compare import assert_same_rows, get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    split_words,
)

END_TOKEN = ""
SHORT_CHAIN = SamplingConfig(burn_in=0, samples=2, max_common=20)


def tokenize_text(text):
    return [*split_words(text, lower=True), END_TOKEN]


def assert_base_scores(actual, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    total = counts.total()
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        row, frequencies = actual[doc_id], [
            counts[token] for token in tokenize_text(text)
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        expected_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for n in frequencies
        )
        assert row.base_score == pytest.approx(expected_score, rel=1e-10)


def test_message_serialization_round_trips():
    columns = [np.array([-(2**63), 0, 7]), np.array([0.1, -np.inf, 3e300])]
    assert np.array_equal(pack_message(0, "any", columns).columns(), columns)
    assert [
        len(column)
        for column in pack_message(
            0, "any", [column[:0] for column in columns]
        ).columns()
    ] == [0, 0]


def test_sampler_matches_chinese_restaurant_process_distribution():
    discount = 0.6
    strength = 1.5
    parent_probs = np.array([0.2, 0.7])
    word_ids = [0, 1, 0, 0, 1, 0, 1]
    exact_weights = Counter()
    for new_table_flags in product([False, True], repeat=len(word_ids)):
        customer_counts = [0, 0]
        table_counts = [0, 0]
        weight = 1.0
        for word_id, is_new_table in zip(word_ids, new_table_flags):
            new_table_weight = (strength + discount * sum(table_counts)) * parent_probs[
                word_id
            ]
            weight *= (
                new_table_weight
                if is_new_table
                else customer_counts[word_id] - discount * table_counts[word_id]
            )
            customer_counts[word_id] += 1
            table_counts[word_id] += is_new_table
        exact_weights[tuple(table_counts)] += weight

    rng = np.random.default_rng(1)
    table_counts = np.array([1, 1])
    state_counts = Counter()
    for _ in range(8000):
        rates = (
            sample_new_table_rate(table_counts.sum(), discount, strength, rng)
            * parent_probs
        )
        table_counts = sample_table_counts(np.bincount(word_ids), rates, discount, rng)
        state_counts[tuple(table_counts)] += 1
    for state, weight in exact_weights.items():
        assert state_counts[state] / state_counts.total() == pytest.approx(
            weight / exact_weights.total(), abs=0.02
        )


@pytest.mark.parametrize(
    ("discount", "rate"), [(0.5, 0.01), (0.5, 3.0), (0.9, 40.0), (0.75, 5000.0)]
)
def test_table_counts_match_exact_distribution_for_frequent_words(discount, rate):
    n_customers = 1000
    table_counts = np.arange(n_customers + 1)
    log_weights = log_stirling_table(n_customers, discount)[
        n_customers
    ] + table_counts * np.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, n_customers),
        np.full(20_000, rate),
        discount,
        np.random.default_rng(2),
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        np.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1
    )
    valid_bins = probs * len(samples) > 10
    observed = np.bincount(samples, minlength=len(table_counts))[valid_bins]
    expected = probs[valid_bins] * len(samples)
    assert ((observed - expected) ** 2 / expected).sum() < len(observed) + 4 * np.sqrt(
        2 * len(observed)
    )


@pytest.mark.parametrize("discount", [0.01, 0.5, 0.8, 0.97])
def test_stirling_numbers_from_integral_satisfy_recurrence(discount):
    lookup_table = log_stirling_table(1500, discount)
    for n in (257, 1500):
        actual = log_stirling(
            np.full(n, n), np.arange(1, n + 1), discount
        ) + math.lgamma(n)
        assert np.allclose(actual, lookup_table[n, 1 : n + 1], rtol=0, atol=1e-9)

    n = np.full(50, 10**7)
    table_counts = np.geomspace(2, 10**7, 50).astype(int)
    existing_table_term = log_stirling(n, table_counts, discount) + np.log(
        n - discount * table_counts
    )
    expected = np.logaddexp(
        log_stirling(n, table_counts - 1, discount), existing_table_term
    ) - np.log(n)
    assert np.allclose(
        log_stirling(n + 1, table_counts, discount), expected, rtol=0, atol=1e-6
    )


def test_table_counts_are_valid_for_extreme_counts_and_rates():
    customer_counts, rates = (
        grid.ravel()
        for grid in np.meshgrid(10 ** np.arange(3, 13), np.logspace(-9, 12, 8))
    )
    table_counts = sample_table_counts(
        customer_counts, rates, 0.8, np.random.default_rng(4)
    )
    assert (1 <= table_counts).all() and (table_counts <= customer_counts).all()
    assert (np.diff(table_counts.reshape(8, -1), axis=0) >= 0).all()


def test_scores_average_predictions_over_valid_posterior_samples(spark):
    rng = random.Random(5)
    config = SamplingConfig(0.6, 2.0, 0.3, 4.0, burn_in=1, samples=3)
    training_texts = [
        make_random_text(rng, rng.randrange(30), 12) for _ in range(60)
    ] + ["w1 " * 400]
    model = fit_language_model(documents(spark, enumerate(training_texts)), config)
    grid = model.franchise.grid

    def extract_bigrams(text):
        ids, keys, _ = grid.read_pairs(pa.array([text], pa.string()))
        return list(zip(ids[keys // len(ids)], ids[keys % len(ids)]))

    def collect_inboxes(messages_df):
        return [
            Inbox(n, messages_df.filter(messages_df.place == n).toArrow())
            for n in range(grid.size)
        ]

    bigram_counts = Counter(
        bigram for text in training_texts for bigram in extract_bigrams(text)
    )
    samples = []
    tiles = collect_inboxes(model.tiles)
    shards = collect_inboxes(model.shards)
    for topic in ("sample 0", "sample 1", "sample 2"):
        table_counts, parent_table_counts = Counter(set(bigram_counts)), Counter()
        for tile in tiles:
            dict.update(
                table_counts,
                zip(zip(*tile.columns("repeated", 3)[:2]), *tile.columns(topic, 1)),
            )
        for shard in shards:
            dict.update(
                parent_table_counts,
                zip(shard.columns("lexicon", 4)[0], shard.columns(topic, 3)[2]),
            )
        assert all(
            1 <= table_counts[bigram] <= bigram_counts[bigram]
            for bigram in table_counts
        )
        samples.append((table_counts, parent_table_counts))
    assert samples[0] != samples[1] != samples[2]

    def predict(context, word, table_counts, parent_table_counts):
        parent_customers = sum(
            n for bigram, n in table_counts.items() if bigram[1] == word
        )
        base_weight = (4 + 0.3 * parent_table_counts.total()) / (
            len(parent_table_counts) + 1
        )
        parent_prob = (
            parent_customers - 0.3 * parent_table_counts[word] + base_weight
        ) / (4 + table_counts.total())
        context_count, context_tables = (
            sum(counts[bigram] for bigram in counts if bigram[0] == context)
            for counts in (bigram_counts, table_counts)
        )
        discounted_count = (
            bigram_counts[context, word] - 0.6 * table_counts[context, word]
        )
        return (discounted_count + (2 + 0.6 * context_tables) * parent_prob) / (
            2 + context_count
        )

    texts = [*training_texts[-9:], *(make_random_text(rng, 20, 15) for _ in range(9))]
    actual = collect_by_id(model.score(documents(spark, enumerate(texts))))
    for n, text in enumerate(texts):
        mean_probs = [
            np.mean([predict(*bigram, *sample) for sample in samples])
            for bigram in extract_bigrams(text)
        ]
        assert actual[n].score == pytest.approx(np.log10(mean_probs).sum(), rel=1e-10)


def test_scores_are_independent_of_partitioning_and_routing(
    spark, configure, monkeypatch
):
    rng = random.Random(6)
    corpus_df = documents(
        spark, enumerate(make_random_text(rng, 80, 30) for _ in range(100))
    )
    baseline_df = fit_language_model(corpus_df, SHORT_CHAIN).score(corpus_df)
    configure("spark.sql.shuffle.partitions", 9)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    assert_same_rows(
        fit_language_model(corpus_df.repartition(7), SHORT_CHAIN).score(corpus_df, 500),
        baseline_df,
    )


def test_small_model_scores_large_skewed_corpus_with_bounded_partition_size(
    spark, monkeypatch
):
    rng, partition_sizes = random.Random(7), Counter()
    training_texts = [make_random_text(rng, 20, 50) for _ in range(10)]
    rows = list(
        enumerate(
            [
                *(make_random_text(rng, 500, 500) for _ in range(200)),
                *["new pair " * 500] * 100,
            ]
        )
    )

    def deliver_spy(step, bigrams_df, model_df):
        for row in bigrams_df.collect():
            partition_sizes[row.place] += len(Message(*row).columns()[0])
        return parcels.deliver_together(step, bigrams_df, model_df)

    monkeypatch.setattr(language_model, "deliver_together", deliver_spy)
    model = fit_language_model(documents(spark, enumerate(training_texts)), SHORT_CHAIN)
    assert_base_scores(
        collect_by_id(model.score(documents(spark, rows), place_pairs=5000)),
        rows,
        training_texts,
    )
    assert (
        partition_sizes.total() == 200_300
        and max(partition_sizes.values()) <= 1.5 * 5000
    )


def test_scores_match_closed_form_when_table_counts_are_deterministic(spark):
    model = fit_language_model(
        documents(spark, [(1, "A b")]), SamplingConfig(0.5, 1.0, 0.25, 2.0, 0, 1)
    )
    actual = collect_by_id(
        model.score(
            documents(
                spark, [(1, "a b"), (2, "b new"), (3, None), (3, ""), (None, "a")]
            )
        )
    )
    unknown_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    known_prob = 0.75 / (2 + 3) + unknown_prob
    seen_bigram_prob = (0.5 + 1.5 * known_prob) / 2
    unseen_bigram_prob = 1.5 * known_prob / 2
    assert {doc_id: 10**row.score for doc_id, row in actual.items()} == pytest.approx(
        {
            1: seen_bigram_prob**3,
            2: unseen_bigram_prob * (1.5 * unknown_prob / 2) * known_prob,
            3: unseen_bigram_prob**2,
        }
    )
    assert actual[1].perplexity == pytest.approx(1 / seen_bigram_prob)
    assert model.score(documents(spark, [])).isEmpty()


def test_text_probabilities_sum_to_one(spark):
    training_texts = (
        [None] * 400 + ["a"] * 300 + ["b"] * 40 + ["a b"] * 10 + ["b b a"] * 2
    )
    model = fit_language_model(documents(spark, enumerate(training_texts)), SHORT_CHAIN)
    texts = [
        " ".join(words)
        for n in range(10)
        for words in product(["a", "b", "unknown"], repeat=n)
    ]
    total = sum(
        10**row.score
        for row in model.score(documents(spark, enumerate(texts))).collect()
    )
    assert 0.999 < total <= 1


def test_learns_word_order_from_skewed_corpus_with_edge_cases(spark):
    rng = random.Random(3)

    def make_random_walk_text():
        positions = np.cumsum([rng.randrange(200), *rng.choices([1, 2], k=50)])
        return " ".join(f"w{position % 200}" for position in positions)

    training_texts = [
        *EDGE_CASE_TEXTS,
        "la " * 100_000,
        *(make_random_walk_text() for _ in range(200)),
    ]
    rows = list(
        enumerate(
            [make_random_walk_text(), make_random_text(rng, 51, 200), *training_texts],
            start=-5,
        )
    )
    model = fit_language_model(documents(spark, enumerate(training_texts)), SHORT_CHAIN)
    actual = collect_by_id(model.score(documents(spark, rows), place_pairs=30_000))
    assert (
        plan_replication(documents(spark, rows), model.franchise.grid, 30_000)
        .busy.value[0]
        .size
    )
    assert_base_scores(actual, rows, training_texts)
    assert actual[-5].perplexity < 4 and actual[-4].perplexity > 100


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_language_model(
        documents(spark, []), SamplingConfig(burn_in=0, samples=1)
    )
    assert_base_scores(
        collect_by_id(model.score(documents(spark, [(1, "a b")]))), [(1, "a b")], []
    )


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    actual = collect_by_id(queries.language_model_scores(spark, data_dir))
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out_ids
    assert_base_scores(
        actual, rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
