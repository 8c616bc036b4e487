"""A hierarchical Pitman-Yor bigram model for computing text perplexity.

The model follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"
(2006), and uses its Chinese restaurant process terminology. Each token has a context restaurant for
the tokens that follow it. Every table there is a customer of the single parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown token.

A Gibbs sweep resamples all context restaurants in parallel over the tiles of `word_pairs`, using the
parent's predictions from the previous sweep, and then resamples the parent shard by shard. No bigram
or token is pruned, and a task holds only one tile or shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from sensorloom.llm.batches import map_batches
from sensorloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    ShuffleRoute,
    messages_to_columns,
    shuffle_and_apply,
    deliver_together,
    filter_by_topics,
    pack_message,
    scatter,
    sum_notes_by_topic,
)
from sensorloom.llm.seating import sample_new_table_rate, sample_table_counts
from sensorloom.llm.word_pairs import TileGrid, count_pairs, lookup_sorted, plan_grid
from sensorloom.llm.workload import ReplicationPlan, plan_replication
from sensorloom.sources.scratch import Spool, spool, working_tables

_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Priors and chain length for the Gibbs sampler.

    If `discount` is not set, the context restaurants' discount is estimated from the number of
    bigrams that occur once and twice. `max_common` bounds the broadcast table of short token ids.
    """

    discount: float | None = None
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    max_common: int = 2**22


class _FranchiseParams(NamedTuple):
    """Global model parameters shared by all tasks."""

    sampling: SamplingConfig
    grid: TileGrid
    discount: float
    n_tokens: int
    n_types: int


class _ParentTotals(NamedTuple):
    """The parent restaurant's totals after one sweep."""

    customers: int
    tables: int

    def predict(
        self, params: _FranchiseParams, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return the predictive probability of tokens with the given customer and table counts."""
        discount = params.sampling.parent_discount
        strength = params.sampling.parent_strength
        base_mass = (strength + discount * self.tables) / (params.n_types + 1)
        return (customers - discount * tables + base_mass) / (strength + self.customers)


@dataclass(frozen=True)
class PitmanYorModel:
    """Sampled seatings, stored as messages in shared scratch storage. Created by `fit_language_model`."""

    franchise: _FranchiseParams
    parents: Sequence[_ParentTotals]
    tiles: DataFrame
    shards: DataFrame

    def score(self, documents: DataFrame, place_pairs: int = 2_500_000) -> DataFrame:
        """Score texts, with each token's probability averaged over the sampled seatings.

        Returns a row per `doc_id`: `n_tokens`, `n_known` (tokens seen in training), the model's
        `train_tokens`, the text's log10 probability as `score`, its `perplexity`, and the baseline
        `base_score`, the log10 probability under a unigram model with add-0.5 smoothing.
        A worker holds about `place_pairs` input bigrams at a time; this does not affect the scores.

        A null or empty text is just the end token; long texts are not truncated. Rows with a null
        `doc_id` are dropped, and counts and scores are summed over rows that share a `doc_id`. Other
        columns are ignored, regardless of their names. Empty input gives an empty result.
        """
        params = self.franchise
        parents = self.parents
        grid = self.franchise.grid
        texts = documents.select("doc_id", "text").dropna(subset="doc_id")
        replication = plan_replication(texts, grid, place_pairs)
        route = ShuffleRoute.to(replication.n_places)
        pairs = route.arrive(
            map_batches(
                texts,
                partial(_route_pairs_to_tiles, grid, replication, route),
                MESSAGE_SCHEMA,
            )
        )
        requests = shuffle_and_apply(partial(_request_token_stats, grid), pairs)
        # Replicate the shards so that each block of `grid.size` partitions queries its own copy.
        offsets = explode(sequence(lit(0), lit(route.n_places - 1), lit(grid.size)))
        shards = self.shards.withColumn("shift", offsets).withColumn(
            "place", col("place") + col("shift")
        )
        responses = shuffle_and_apply(
            partial(_lookup_token_stats, len(parents)), requests, shards.drop("shift")
        )
        model_stats = route.spread(
            replication.copied(self.tiles).unionByName(responses)
        )
        sums = route.arrive(
            deliver_together(
                partial(_score_tile, params, parents, route), pairs, model_stats
            )
        )
        return spool(
            sums.groupBy("place").applyInArrow(_sum_by_document, _SCORE_SUMS_SCHEMA)
        ).withColumns(
            {
                "train_tokens": lit(params.n_tokens).cast("long"),
                "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
            }
        )


def fit_language_model(
    documents: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit a model on the full `text` of every row. The same seed gives the same model in any session.

    A-Z are lower-cased, words are split on ASCII whitespace, and each text ends with an end token.
    Null texts are treated as empty, and duplicate rows are all counted. With empty input, all tokens
    are unknown.
    """
    grid = plan_grid(documents, sampling.max_common)
    with working_tables(documents.sparkSession) as materialize:
        pair_counts = materialize(count_pairs(documents, grid), "topic")
        lexicon = materialize(
            shuffle_and_apply(
                _merge_marginals, filter_by_topics(pair_counts, "margins")
            )
        )
        n_once, n_twice, n_tokens = sum_notes_by_topic(
            pair_counts, "once", "twice", "load"
        )
        discount = sampling.discount or (n_once + 1) / (n_once + 2 * n_twice + 2)
        params = _FranchiseParams(
            sampling, grid, discount, n_tokens, *sum_notes_by_topic(lexicon, "lexicon")
        )

        parents, tiles, shards = (
            [],
            filter_by_topics(pair_counts, "once", "repeated"),
            lexicon,
        )
        chain = _run_gibbs_chain(params, pair_counts, lexicon, materialize)
        for parent, context_state, parent_state in islice(
            chain, sampling.burn_in, sampling.burn_in + sampling.samples
        ):
            topic = lit(f"sample {len(parents)}")
            tiles = tiles.unionByName(
                filter_by_topics(context_state, "seating").withColumn("topic", topic)
            )
            shards = shards.unionByName(
                filter_by_topics(parent_state, "seating").withColumn("topic", topic)
            )
            parents.append(parent)
        return PitmanYorModel(params, parents, spool(tiles), spool(shards))


def _run_gibbs_chain(
    params: _FranchiseParams,
    pair_counts: DataFrame,
    lexicon: DataFrame,
    materialize: Spool,
) -> Iterator[tuple[_ParentTotals, DataFrame, DataFrame]]:
    """Yield the parent totals, context seatings and parent seating after each Gibbs sweep.

    The chain starts with one table per distinct bigram, which is interpolated Kneser-Ney.
    """
    sampling = params.sampling

    def resample_parent(
        sweep: int, tables: int, *deltas: DataFrame
    ) -> tuple[_ParentTotals, DataFrame]:
        rng = np.random.default_rng([sampling.seed, sweep])
        new_table_rate = sample_new_table_rate(
            tables, sampling.parent_discount, sampling.parent_strength, rng
        )
        step = partial(_resample_parent_shard, params, sweep, new_table_rate)
        parent_state = materialize(
            shuffle_and_apply(
                step, lexicon, filter_by_topics(pair_counts, "request"), *deltas
            ),
            "topic",
        )
        return (
            _ParentTotals(*sum_notes_by_topic(parent_state, "customers", "seating")),
            parent_state,
        )

    parent, parent_state = resample_parent(0, params.n_types)
    for sweep in count(1):
        step = partial(_resample_context_tile, params, sweep, parent)
        context_state = materialize(
            shuffle_and_apply(
                step,
                filter_by_topics(pair_counts, "repeated"),
                filter_by_topics(parent_state, "answer"),
            ),
            "topic",
        )
        parent, parent_state = resample_parent(
            sweep, parent.tables, filter_by_topics(context_state, "extra_tables")
        )
        yield parent, context_state, parent_state


def _merge_marginals(inbox: Inbox) -> Iterator[Message]:
    """Build a shard's `lexicon`: sorted tokens with their occurrence, follower and context counts."""
    tokens, *marginals = inbox.columns("margins", 4)
    tokens, rows = np.unique(tokens, return_inverse=True)
    totals = [_add_at(np.zeros_like(tokens), rows, marginal) for marginal in marginals]
    yield pack_message(inbox.place, "lexicon", [tokens, *totals], len(tokens))


def _resample_parent_shard(
    params: _FranchiseParams, sweep: int, new_table_rate: float, inbox: Inbox
) -> Iterator[Message]:
    """Resample one shard of the parent, and send the tiles the statistics for the next sweep.

    For each token, `context_tables` counts the tables in its own restaurant, and `customers` counts
    the tables assigned to it across all context restaurants, which are its customers in the parent.
    """
    sampling = params.sampling
    rng = np.random.default_rng([sampling.seed, sweep, inbox.place, 1])
    tokens, _, context_tables, customers = inbox.columns("lexicon", 4)
    changed_tokens, extra_tables, extra_customers = inbox.columns("extra_tables", 3)
    rows = tokens.searchsorted(changed_tokens)
    context_tables = _add_at(context_tables, rows, extra_tables)
    customers = _add_at(customers, rows, extra_customers)

    rates = np.full(len(tokens), new_table_rate / (params.n_types + 1))
    tables = sample_table_counts(customers, rates, sampling.parent_discount, rng)
    yield pack_message(
        inbox.place, "seating", [context_tables, customers, tables], tables.sum()
    )
    yield pack_message(inbox.place, "customers", note=customers.sum())

    context_rates = sample_new_table_rate(
        context_tables, params.discount, sampling.strength, rng
    )
    for request in inbox.parcels["request"]:
        (requested,) = request.columns()
        yield pack_message(
            request.note,
            "answer",
            [
                requested,
                *lookup_sorted(tokens, requested, context_rates, customers, tables),
            ],
        )


def _resample_context_tile(
    params: _FranchiseParams, sweep: int, parent: _ParentTotals, inbox: Inbox
) -> Iterator[Message]:
    """Resample table counts for one tile's repeated bigrams. A bigram seen once always has one table."""
    rng = np.random.default_rng([params.sampling.seed, sweep, inbox.place, 2])
    contexts, words, counts = inbox.columns("repeated", 3)
    tokens, context_rates, customers, parent_tables = _sort_by_first_column(
        inbox.columns("answer", 4)
    )
    parent_probs = parent.predict(params, customers, parent_tables)
    rows = tokens.searchsorted(contexts)
    columns = tokens.searchsorted(words)
    tables = sample_table_counts(
        counts, context_rates[rows] * parent_probs[columns], params.discount, rng
    )
    yield pack_message(inbox.place, "seating", [tables])

    extra_tables, customers = (
        _add_at(np.zeros_like(tokens), indices, tables - 1)
        for indices in (rows, columns)
    )
    changed = np.flatnonzero(extra_tables + customers)
    deltas = [tokens[changed], extra_tables[changed], customers[changed]]
    yield from scatter(params.grid.shards(deltas[0]), "extra_tables", deltas)


def _route_pairs_to_tiles(
    grid: TileGrid,
    replication: ReplicationPlan,
    route: ShuffleRoute,
    batch: pa.RecordBatch,
) -> dict:
    """Route each bigram and its `doc_id` to one replica of its tile."""
    ids, keys, lengths = grid.read_pairs(batch["text"])
    order = keys.argsort(kind="stable")
    contexts = ids[keys[order] // len(ids)]
    words = ids[keys[order] % len(ids)]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)[order]
    partitions = replication.places(
        grid.tiles(contexts, words), xxhash.xxh32_intdigest(batch["doc_id"].to_numpy())
    )
    return messages_to_columns(
        route.send(partitions, "pairs", [contexts, words, doc_ids])
    )


def _request_token_stats(grid: TileGrid, inbox: Inbox) -> Iterator[Message]:
    token_columns = [
        column for message in inbox.parcels["pairs"] for column in message.columns()[:2]
    ]
    requested = np.sort(pa.chunked_array(token_columns).unique().to_numpy())
    return scatter(
        grid.shards(requested) + inbox.place // grid.size * grid.size,
        "request",
        [requested],
        inbox.place,
    )


def _lookup_token_stats(n_samples: int, inbox: Inbox) -> Iterator[Message]:
    """Respond with each token's count, plus its context tables, customers and parent tables per sample."""
    tokens, counts, _, _ = inbox.columns("lexicon", 4)
    seatings = [
        column for n in range(n_samples) for column in inbox.columns(f"sample {n}", 3)
    ]
    for request in inbox.parcels["request"]:
        (requested,) = request.columns()
        yield pack_message(
            request.note,
            "answer",
            [requested, *lookup_sorted(tokens, requested, counts, *seatings)],
        )


def _score_tile(
    params: _FranchiseParams,
    parents: Sequence[_ParentTotals],
    route: ShuffleRoute,
    inbox: Inbox,
) -> Iterator[Message]:
    """Score the bigrams in one tile and emit partial sums per document."""
    if not inbox.parcels["pairs"]:
        return
    discount = params.discount
    strength = params.sampling.strength
    tokens, counts, *seatings = _sort_by_first_column(
        inbox.columns("answer", 2 + 3 * len(parents))
    )
    base_scores = np.log10(
        (counts + 0.5) / (params.n_tokens + 0.5 * (params.n_types + 1))
    )
    new_table_weights = np.column_stack(
        [strength + discount * context_tables for context_tables in seatings[::3]]
    )
    parent_probs = np.column_stack(
        [
            parent.predict(params, customers, tables)
            for parent, customers, tables in zip(
                parents, seatings[1::3], seatings[2::3]
            )
        ]
    )
    indexer = pd.Index(tokens).get_indexer
    keys, seating_weights = _compute_seating_weights(
        indexer, len(tokens), discount, len(parents), inbox
    )

    sums, doc_id_chunks = [], []
    for message in inbox.parcels["pairs"]:
        contexts, words, doc_ids = message.columns()
        rows, columns = indexer(contexts), indexer(words)
        weight = lookup_sorted(keys, rows * len(tokens) + columns, seating_weights)[0]
        weight += np.einsum(
            "ij,ij->i", new_table_weights[rows], parent_probs[columns]
        ) / len(parents)
        scores = np.log10(weight / (strength + counts[rows]))
        doc_codes, unique_doc_ids = pd.factorize(doc_ids)
        terms = (None, counts[columns] > 0, base_scores[columns], scores)
        sums.append(np.column_stack([np.bincount(doc_codes, term) for term in terms]))
        doc_id_chunks.append(unique_doc_ids)
    doc_ids = np.concatenate(doc_id_chunks)
    partitions = (pd.util.hash_array(doc_ids) % route.n_places).astype(np.int64)
    yield from route.send(partitions, "sums", [doc_ids, *np.concatenate(sums).T])


def _sum_by_document(messages: pa.Table) -> pa.Table:
    doc_ids, *terms = Inbox(0, messages).columns("sums", 5)
    doc_codes, unique_doc_ids = pd.factorize(doc_ids)
    n_tokens, n_known, base_score, score = (
        np.bincount(doc_codes, term) for term in terms
    )
    return pa.table(
        {
            "doc_id": unique_doc_ids,
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": score,
        }
    )


def _compute_seating_weights(
    indexer: Callable, n_tokens: int, discount: float, n_samples: int, inbox: Inbox
) -> list[np.ndarray]:
    """Return the sorted keys of a tile's known bigrams and their mean existing-table weights."""
    mean_tables = np.mean(
        [inbox.columns(f"sample {n}", 1)[0] for n in range(n_samples)], axis=0
    )
    keys, weights = [], []
    for topic, tables in (("once", 1), ("repeated", mean_tables)):
        contexts, words, counts = inbox.columns(topic, 3)
        rows, columns = indexer(contexts), indexer(words)
        is_requested = (rows >= 0) & (columns >= 0)
        keys.append((rows * n_tokens + columns)[is_requested])
        weights.append((counts - discount * tables)[is_requested])
    return _sort_by_first_column([np.concatenate(keys), np.concatenate(weights)])


def _sort_by_first_column(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    order = columns[0].argsort(kind="stable")
    return [column[order] for column in columns]


def _add_at(totals: np.ndarray, rows: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    np.add.at(totals, rows, amounts)
    return totals
