"""Language-independent text shape features, vectorised over an Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorloom.llm.batches import (
    RollingHash,
    WordBatch,
    to_code_points,
    sorted_unique,
    mix_hashes,
)

_NGRAM_SIZE = 3
_PUNCTUATION_GROUPS = ("#*$%&|<>", "!?", ".,")


def shape_features(texts: pa.Array, words: WordBatch) -> list[np.ndarray]:
    """Compute length, repetition and character class features. Every text must contain at least one word."""
    n_words = np.diff(words.bounds)
    code_points = to_code_points(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    n_characters, (n_lines, n_distinct_lines) = words.sum_by_text(
        lengths
    ), _count_lines(texts)

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        counts_by_word = np.bincount(word_indices[mask], minlength=len(lengths))
        return (
            np.add.reduceat(counts_by_word[words.codes], words.bounds[:-1])
            / n_characters
        )

    symbol_ratio, *punct_ratios = (
        char_ratio(np.isin(code_points, [*map(ord, group)]))
        for group in _PUNCTUATION_GROUPS
    )
    class_ratios = [
        char_ratio(predicate(code_points.view("<U1")))
        for predicate in (np.char.isupper, np.char.isdecimal)
    ]
    repeat_ratio = (
        np.add.reduceat(_in_repeated_ngram(words), words.bounds[:-1], dtype=np.int64)
        / n_words
    )
    log_sizes = np.log([n_words, n_characters / n_words, n_words / n_lines])
    return [
        *log_sizes,
        repeat_ratio,
        repeat_ratio**4,
        1 - n_distinct_lines / n_lines,
        np.sqrt(symbol_ratio),
        *class_ratios,
        *punct_ratios,
    ]


def _count_lines(texts: pa.Array) -> list[np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    return [
        np.bincount(text_indices),
        np.bincount(sorted_unique(text_indices * len(codes) + codes) // len(codes)),
    ]


def _in_repeated_ngram(words: WordBatch) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram occurring more than once in the same text."""
    starts = words.window_starts(_NGRAM_SIZE)
    is_repeated = np.zeros(len(words.codes), bool)
    text_word_hashes = mix_hashes(
        mix_hashes((words.owners * len(words.distinct) + words.codes).astype(np.uint64))
    )
    ngram_hashes = RollingHash(text_word_hashes).windows(_NGRAM_SIZE)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    is_duplicate = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    is_repeated[
        starts[is_duplicate.to_numpy(zero_copy_only=False), None]
        + np.arange(_NGRAM_SIZE)
    ] = True
    return is_repeated
