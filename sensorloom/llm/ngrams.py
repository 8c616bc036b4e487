"""Text features from hashed words, word bigrams and character n-grams.

Feature hashing uses fixed-size count tables, so there is no vocabulary to build or prune. Counts from
labelled examples give each feature a naive Bayes weight. Counts from the whole corpus measure how
common a text's words and character n-grams are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorloom.llm.batches import (
    RollingHash,
    to_code_points,
    sorted_unique,
    slice_batch_by_bytes,
    map_batches,
    mix_hashes,
    split_words,
    tokenize_words,
)
from sensorloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Message,
    messages_to_columns,
    pack_message,
)
from sensorloom.sources.scratch import working_tables

# Words, character n-grams and word bigrams each have 2**20 buckets.
FAMILIES, _BITS = 3, 20
_TABLE_SIZE = FAMILIES << _BITS
_CHAR_NGRAM_SIZE = 5
# Training needs far more memory per text than scoring, so it processes this many bytes of text at a time.
EXAMPLE_BYTES = 2**19
# Feature weights are smoothed with this many pseudo-examples, distributed according to the class priors.
_PRIOR_EXAMPLES = 8
# Wilson z-score: a feature indicates label 1 only if its positive rate beats the prior by this many standard errors.
_WILSON_Z = 3


class NgramFeatures:
    """Hash buckets for a batch of texts: distinct tokens, their character n-grams, and word bigrams."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts, self.split = texts, split_words(texts)
        self.tokens = tokens = tokenize_words(self.split)
        self.lengths = np.diff(tokens.bounds)
        self._hashes = tokens.fingerprints()
        self.words = _hash_to_buckets(self._hashes, 0)

        padded = pc.utf8_rpad(
            pc.binary_join_element_wise("<", tokens.distinct, ">", ""), _CHAR_NGRAM_SIZE
        )
        self.n_grams = pc.utf8_length(padded).to_numpy() - (_CHAR_NGRAM_SIZE - 1)
        self.gram_owners = np.repeat(np.arange(len(padded)), self.n_grams)
        starts = np.arange(len(self.gram_owners)) + self.gram_owners * (
            _CHAR_NGRAM_SIZE - 1
        )
        ngram_hashes = RollingHash(to_code_points(padded).astype(np.uint64)).windows(
            _CHAR_NGRAM_SIZE
        )[starts]
        self.spellings = _hash_to_buckets(mix_hashes(ngram_hashes), 1)

    def pairs(self) -> np.ndarray:
        """Return the bigram bucket at each token position. A text's last token is paired with an end marker."""
        terminated = np.insert(
            self._hashes[self.tokens.codes], self.tokens.bounds[1:], 0
        )
        return _hash_to_buckets(
            (mix_hashes(terminated[:-1]) + terminated[1:])[terminated[:-1] != 0], 2
        )

    def present(self) -> np.ndarray:
        """Return the feature buckets of all texts, deduplicated within each text."""
        n_words = len(self.words)
        token_text_ids = self.tokens.owners
        word_text_ids, codes = np.divmod(
            sorted_unique(token_text_ids * n_words + self.tokens.codes), n_words
        )
        sizes = self.n_grams[codes]
        ends = np.cumsum(self.n_grams)[codes]
        ngram_indices = np.arange(sizes.sum()) + np.repeat(
            ends - np.cumsum(sizes), sizes
        )
        text_ids = np.concatenate(
            [word_text_ids, np.repeat(word_text_ids, sizes), token_text_ids]
        )
        buckets = np.concatenate(
            [self.words[codes], self.spellings[ngram_indices], self.pairs()]
        )
        return sorted_unique(text_ids * _TABLE_SIZE + buckets) % _TABLE_SIZE

    def by_token(self, ngram_values: np.ndarray) -> np.ndarray:
        """Average character n-gram values for each distinct token."""
        return np.bincount(self.gram_owners, ngram_values) / self.n_grams

    def by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's token positions, or 0 for a text without tokens."""
        return self._reduced(np.add, token_values) / np.maximum(self.lengths, 1)

    def most_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Return the maximum over each text's token positions, or 0 for a text without tokens."""
        return self._reduced(np.maximum, token_values)

    def _reduced(self, ufunc: np.ufunc, token_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(np.append(token_values, 0.0), self.tokens.bounds[:-1]) * (
            self.lengths > 0
        )


class CorpusFrequencies(NamedTuple):
    """Corpus-wide word and character n-gram counts per bucket."""

    counts: np.ndarray

    def familiarity(self, features: NgramFeatures) -> list[np.ndarray]:
        """Return each text's mean log frequency for words and for character n-grams."""
        word_logs, ngram_logs = (
            np.log(np.maximum(self.counts[idx], 1))
            for idx in (features.words, features.spellings)
        )
        return [
            features.by_text(logs[features.tokens.codes])
            for logs in (word_logs, features.by_token(ngram_logs))
        ]


class NaiveBayes(NamedTuple):
    """Per-bucket document frequencies and total example counts for labels 0 and 1.

    For texts in the training set, pass their label as `training_label` to get leave-one-out scores.
    """

    counts: np.ndarray
    examples: np.ndarray

    def style(
        self, features: NgramFeatures, training_label: int | None = None
    ) -> list[np.ndarray]:
        """Return each text's mean log-likelihood ratio for words, character n-grams and word bigrams."""

        def log_ratios(buckets: np.ndarray) -> np.ndarray:
            negatives, positives = (
                self._seen(buckets, training_label) / self._shares[:, None]
            )
            return np.log((positives + _PRIOR_EXAMPLES) / (negatives + _PRIOR_EXAMPLES))

        token_weights = log_ratios(features.words), features.by_token(
            log_ratios(features.spellings)
        )
        means = [
            features.by_text(weight[features.tokens.codes]) for weight in token_weights
        ]
        return [*means, features.by_text(log_ratios(features.pairs()))]

    def giveaways(
        self, features: NgramFeatures, training_label: int | None = None
    ) -> list[np.ndarray]:
        """Return max- and mean-pooled scores for tokens that strongly indicate label 1, such as insults.

        Tokens are scored by word, by character n-grams, and by both. A text with no such token scores 0 on all.
        """

        def indicator_scores(buckets: np.ndarray) -> np.ndarray:
            excess_rate = (
                _wilson_lower_bound(*self._seen(buckets, training_label))
                - self._shares[1]
            )
            return np.maximum(excess_rate, 0) / self._shares[0]

        word_scores = indicator_scores(features.words)
        ngram_scores = features.by_token(indicator_scores(features.spellings))
        signals = (
            scores[features.tokens.codes]
            for scores in (
                word_scores,
                ngram_scores,
                np.sqrt(word_scores * ngram_scores),
            )
        )
        return [
            np.sqrt(pool(signal))
            for signal in signals
            for pool in (features.most_by_text, features.by_text)
        ]

    @property
    def _shares(self) -> np.ndarray:
        return np.float32((self.examples + 1) / (self.examples.sum() + 2))

    def _seen(self, buckets: np.ndarray, training_label: int | None) -> np.ndarray:
        held_out = np.float32([[training_label == 0], [training_label == 1]])
        return np.maximum(self.counts.take(buckets, axis=1) - held_out, 0)


def count_corpus_frequencies(documents: DataFrame) -> CorpusFrequencies:
    """Count the words and character n-grams in the `text` column."""
    return CorpusFrequencies(
        _aggregate_bucket_counts(documents, _accumulate_term_frequencies).astype(
            np.float32
        )
    )


def fit_naive_bayes(examples: DataFrame) -> NaiveBayes:
    """Fit naive Bayes feature counts on texts with a `label` of 0 or 1."""
    class_dfs = [examples.filter(col("label") == label) for label in (0, 1)]
    class_sizes = np.array([df.count() for df in class_dfs])
    counts = [
        _aggregate_bucket_counts(df, _accumulate_document_frequencies).astype(
            np.min_scalar_type(class_sizes.max())
        )
        for df in class_dfs
    ]
    return NaiveBayes(np.stack(counts), class_sizes)


def _wilson_lower_bound(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for the positive rate."""
    margin = _WILSON_Z * np.sqrt(
        positives * negatives / np.maximum(positives + negatives, 1) + _WILSON_Z**2 / 4
    )
    return (positives + _WILSON_Z**2 / 2 - margin) / (
        positives + negatives + _WILSON_Z**2
    )


def _hash_to_buckets(hashes: np.ndarray, family: int) -> np.ndarray:
    return (hashes >> (64 - _BITS)).astype(np.int64) + (family << _BITS)


def _accumulate_term_frequencies(batch: pa.RecordBatch, table: np.ndarray) -> None:
    features = NgramFeatures(batch["text"])
    token_counts = np.bincount(features.tokens.codes, minlength=len(features.words))
    np.add.at(table, features.words, token_counts)
    np.add.at(table, features.spellings, token_counts[features.gram_owners])


def _accumulate_document_frequencies(batch: pa.RecordBatch, table: np.ndarray) -> None:
    for sub_batch in slice_batch_by_bytes(batch, EXAMPLE_BYTES):
        np.add.at(table, NgramFeatures(sub_batch["text"]).present(), 1)


def _aggregate_bucket_counts(
    texts: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Accumulate counts in a local table per task, then sum the non-empty buckets in Spark."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_batches, count), "bucket int, count long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("count").alias("count"))
    with working_tables(texts.sparkSession) as materialize:
        messages = materialize(
            map_batches(totals, _pack_totals, MESSAGE_SCHEMA)
        ).collect()
    table = np.zeros(_TABLE_SIZE, np.int64)
    for buckets, counts in (Message(*row).columns() for row in messages):
        table[buckets] = counts
    return table


def _pack_totals(batch: pa.RecordBatch) -> dict:
    return messages_to_columns(
        [pack_message(0, "totals", [column.to_numpy() for column in batch.columns])]
    )


def _count_batches(
    count: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = np.zeros(_TABLE_SIZE, np.int64)
    for batch in batches:
        count(batch, table)
    nonzero_buckets = np.flatnonzero(table)
    yield pa.record_batch(
        {"bucket": nonzero_buckets.astype(np.int32), "count": table[nonzero_buckets]}
    )
