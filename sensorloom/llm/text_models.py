"""Text classifiers: logistic regressions on shape and hashed n-gram features, trained on labelled texts."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, xxhash64

from sensorloom.llm.batches import (
    RollingHash,
    slice_batch_by_bytes,
    map_batches,
    mix_hashes,
    split_words,
    tokenize_words,
)
from sensorloom.llm.ngrams import (
    EXAMPLE_BYTES,
    FAMILIES,
    NgramFeatures,
    count_corpus_frequencies,
    fit_naive_bayes,
)
from sensorloom.llm.shapes import shape_features
from sensorloom.llm.text import WORD_PATTERN, deduplicate_by_id
from sensorloom.sources.scratch import Spool, working_tables

# Computes a batch's feature columns from its n-grams and the training label they were counted under, if any.
FeatureExtractor = Callable[[NgramFeatures, int | None], list[np.ndarray]]

_REGULARISATION = 1e-4
# Must be finite: MLlib scales a coefficient's bound by the feature's standard deviation, which can be 0.
_NO_BOUND = -1e12
# Prior probability that a text is gibberish.
_GIBBERISH_RATE = 0.05
# MinHash LSH: two examples are near-duplicates if they share any band, each made of two MinHash values.
_SKETCH_BANDS, _SHINGLE_TOKENS = 4, 5


class _LogisticModel(NamedTuple):
    features: FeatureExtractor
    coefficients: np.ndarray
    intercept: float

    def log_probability(self, ngrams: NgramFeatures) -> np.ndarray:
        return -np.logaddexp(
            0, -self.coefficients @ self.features(ngrams, None) - self.intercept
        )


class TextModel(NamedTuple):
    """A binary classifier that multiplies the probabilities of its `conditions`. `unseen` is the prior log odds."""

    conditions: list[_LogisticModel]
    unseen: float

    def log_odds(self, ngrams: NgramFeatures) -> np.ndarray | float:
        """Return the log odds of the positive class for each text."""
        if not self.conditions:
            return self.unseen
        joint_log_prob = np.minimum(
            sum(model.log_probability(ngrams) for model in self.conditions), -1e-300
        )
        return joint_log_prob - np.log(-np.expm1(joint_log_prob))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> TextModel:
    """Train a document quality classifier on shape, style and word familiarity features.

    Labels rarely cover gibberish, so a second regression separates positive examples from copies with
    shuffled letters. It uses only the familiarity features, which are computed over all `documents`.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    with working_tables(documents.sparkSession) as materialize:
        examples = materialize(
            _sample_training_examples(documents, labels, max_rows, materialize)
        )
        naive_bayes = broadcast(
            fit_naive_bayes(_drop_near_duplicates(examples, materialize))
        )
        if not naive_bayes.value.examples.all():
            return _build_text_model(examples)
        corpus_frequencies = broadcast(count_corpus_frequencies(documents))

        def extract_familiarity_features(
            ngrams: NgramFeatures, label: int | None
        ) -> list[np.ndarray]:
            return corpus_frequencies.value.familiarity(ngrams)

        def extract_all_features(
            ngrams: NgramFeatures, label: int | None
        ) -> list[np.ndarray]:
            shape = shape_features(ngrams.texts, ngrams.split)
            return [
                *naive_bayes.value.style(ngrams, label),
                *extract_familiarity_features(ngrams, label),
                *shape,
            ]

        positives = examples.filter(col("label") == 1).select("text", "label")
        gibberish = map_batches(
            positives, _shuffle_letters_batch, "text string"
        ).withColumn("label", lit(0))
        gibberish_filter = _fit_logistic_regression(
            positives.union(gibberish), extract_familiarity_features, materialize
        )
        adjusted_intercept = gibberish_filter.intercept + math.log(
            (1 - _GIBBERISH_RATE) / _GIBBERISH_RATE
        )
        quality_model = _fit_logistic_regression(
            examples, extract_all_features, materialize, rising=slice(FAMILIES)
        )
        return _build_text_model(
            examples,
            quality_model,
            gibberish_filter._replace(intercept=adjusted_intercept),
        )


def fit_flag_model(documents: DataFrame, labels: DataFrame, max_rows: int) -> TextModel:
    """Train a classifier for a keyword-driven label, such as toxicity. Keywords can only increase the odds."""
    with working_tables(documents.sparkSession) as materialize:
        examples = materialize(
            _sample_training_examples(documents, labels, max_rows, materialize)
        )
        naive_bayes = documents.sparkSession.sparkContext.broadcast(
            fit_naive_bayes(_drop_near_duplicates(examples, materialize))
        )
        if not naive_bayes.value.examples.all():
            return _build_text_model(examples)

        def extract_keyword_features(
            ngrams: NgramFeatures, label: int | None
        ) -> list[np.ndarray]:
            return naive_bayes.value.giveaways(ngrams, label)

        return _build_text_model(
            examples,
            _fit_logistic_regression(examples, extract_keyword_features, materialize),
        )


def score_texts(df: DataFrame, models: Mapping[str, TextModel]) -> DataFrame:
    """Replace `text` with a log-odds column named after each model. Scores are null for texts with no words."""
    schema = ", ".join(f"{name} double" for name in models)
    return map_batches(
        df, partial(_score_batch, models), schema, *df.drop("text").columns
    )


def _build_text_model(examples: DataFrame, *conditions: _LogisticModel) -> TextModel:
    n_negative, n_positive = examples.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    return TextModel(list(conditions), math.log((n_positive + 1) / (n_negative + 1)))


def _fit_logistic_regression(
    examples: DataFrame,
    extract_features: FeatureExtractor,
    materialize: Spool,
    rising: slice = slice(None),
) -> _LogisticModel:
    """Fit a logistic regression on `label`, constraining the coefficients in `rising` to be non-negative."""

    def featurize(label: int) -> DataFrame:
        def featurize_batch(batch: pa.RecordBatch) -> dict:
            chunk_features = (
                extract_features(NgramFeatures(chunk["text"]), label)
                for chunk in slice_batch_by_bytes(batch, EXAMPLE_BYTES)
            )
            return {
                "values": [
                    row
                    for columns in chunk_features
                    for row in np.column_stack(columns)
                ]
            }

        return map_batches(
            examples.filter(col("label") == label),
            featurize_batch,
            "values array<double>",
            "label",
        )

    train_df = materialize(featurize(0).union(featurize(1)).hint("rebalance"))
    lower_bounds = np.full(len(train_df.first()["values"]), _NO_BOUND)
    lower_bounds[rising] = 0
    bounds_matrix = Matrices.dense(1, len(lower_bounds), lower_bounds)
    regression = LogisticRegression(
        regParam=_REGULARISATION, tol=1e-5, lowerBoundsOnCoefficients=bounds_matrix
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(col("values")))
    )
    return _LogisticModel(
        extract_features, model.coefficients.toArray(), model.intercept
    )


def _score_batch(models: Mapping[str, TextModel], batch: pa.RecordBatch) -> dict:
    has_words = pc.match_substring_regex(
        batch["text"].fill_null(""), WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    scores = {name: np.zeros(len(batch)) for name in models}
    if has_words.any():
        ngrams = NgramFeatures(batch["text"].filter(has_words))
        for name, model in models.items():
            scores[name][has_words] = model.log_odds(ngrams)
    return {name: pa.array(scores[name], mask=~has_words) for name in models}


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, materialize: Spool
) -> DataFrame:
    """Sample up to `max_rows` texts with their `label`. IDs are sampled first to avoid sorting the text."""
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    )
    texts = deduplicate_by_id(documents.join(sampled_labels, "doc_id", "semi")).join(
        sampled_labels, "doc_id"
    )
    return texts.filter(col("text").rlike(WORD_PATTERN))


def _drop_near_duplicates(examples: DataFrame, materialize: Spool) -> DataFrame:
    """Keep the first of any near-duplicates with the same label, as a large cluster would bias its word counts."""
    sketches = materialize(
        map_batches(
            examples, _compute_minhash_bands, "sketch array<long>", "doc_id", "label"
        )
    )
    bands = sketches.select("doc_id", "label", explode("sketch").alias("band"))
    first_per_band = bands.groupBy("label", "band").agg(F.min("doc_id").alias("first"))
    duplicates = materialize(
        bands.join(first_per_band, ["label", "band"]).filter(
            col("doc_id") > col("first")
        )
    )
    return examples.join(duplicates, ["doc_id", "label"], "anti")


def _compute_minhash_bands(batch: pa.RecordBatch) -> dict:
    """Compute each text's MinHash LSH bands, which near-duplicates are likely to share."""
    tokens = tokenize_words(split_words(batch["text"]))
    sketches = []
    for token_hashes in np.split(
        tokens.fingerprints()[tokens.codes], tokens.bounds[1:-1]
    ):
        shingle_hashes, minhashes = (
            RollingHash(token_hashes).windows(_SHINGLE_TOKENS),
            [],
        )
        while len(shingle_hashes) and len(minhashes) < 2 * _SKETCH_BANDS:
            shingle_hashes = mix_hashes(shingle_hashes)
            minhashes.append(int(shingle_hashes.view(np.int64).min()))
        sketches.append(
            [first ^ second for first, second in zip(minhashes[::2], minhashes[1::2])]
        )
    return {"sketch": sketches}


def _shuffle_letters_batch(batch: pa.RecordBatch) -> dict:
    return {"text": [_shuffle_text_letters(text) for text in batch["text"].to_pylist()]}


def _shuffle_text_letters(text: str) -> str:
    """Shuffle the letters of a text deterministically, leaving all other characters in place."""
    characters = np.frombuffer(text.encode("utf-32-le"), "<U1").copy()
    is_letter = np.char.isalpha(characters)
    rng = np.random.default_rng(xxhash.xxh3_64_intdigest(text.encode()))
    characters[is_letter] = rng.permutation(characters[is_letter])
    return characters.tobytes().decode("utf-32-le")
