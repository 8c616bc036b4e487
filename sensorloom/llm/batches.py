"""Vectorised tokenization and hashing over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Any odd number with well mixed bits can be the base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# For scripts without spaces. The first pattern matches a standalone token (a character, or a leading vowel
# with its consonant); the second matches the end of a token (a letter with vowel signs or tone marks).
_UNSPACED_SCRIPT_PATTERN = r"(?:[\p{Han}\p{Hiragana}\p{Katakana}]|[เ-ไເ-ໄ]\pL)\pM*"
_MARKED_SYLLABLE_PATTERN = r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}][\pMะาำະາຳ]+"


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text i is `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that do not cross a text boundary."""
        positions = np.arange(len(self.codes))
        return positions[
            positions + width <= np.repeat(self.bounds[1:], np.diff(self.bounds))
        ]

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one integer per distinct word, over the words of each text."""
        return np.diff(np.append(0, np.cumsum(word_values[self.codes]))[self.bounds])


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings.
    empty_positions = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = word_lists.offsets.to_numpy()
    return WordBatch(
        encoded.dictionary,
        np.delete(codes, empty_positions),
        offsets - empty_positions.searchsorted(offsets),
    )


def tokenize_words(words: WordBatch) -> WordBatch:
    """Split words into lowercase alphanumeric tokens.

    Chinese and Japanese are split into characters, and Thai, Lao, Khmer and Burmese roughly into
    syllables. Each distinct word is normalised once, and every occurrence is replaced by its tokens.
    """
    pattern = (
        rf"({_UNSPACED_SCRIPT_PATTERN})|({_MARKED_SYLLABLE_PATTERN})|[^\pL\pM\pN]+"
    )
    tokens = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), pattern, r"\2 \1 ")
    )
    token_counts = np.diff(tokens.bounds)[words.codes]
    offsets = np.append(0, np.cumsum(token_counts))
    token_indices = np.arange(offsets[-1]) + np.repeat(
        tokens.bounds[words.codes] - offsets[:-1], token_counts
    )
    return WordBatch(
        tokens.distinct, tokens.codes[token_indices], offsets[words.bounds]
    )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of the concatenated strings."""
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings), ""
    ).to_pylist()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4")


def sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array of non-negative numbers."""
    sorted_numbers = np.sort(numbers)
    return sorted_numbers[np.diff(sorted_numbers, prepend=-1) != 0]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hashes so that every input bit affects the high bits of the output."""
    return (hashes ^ hashes >> 31) * np.uint64(_HASH_BASE)


class RollingHash:
    """Karp-Rabin hashes for sliding windows of any width, computed from a single prefix sum."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(values), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full window of `width` values."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._shifts[: len(sums)]


def group_values_by_text(
    values: np.ndarray, positions: np.ndarray, words: WordBatch
) -> pa.Array:
    """Group `values` into one list per text, given their word `positions` in ascending order."""
    return pa.ListArray.from_arrays(positions.searchsorted(words.bounds), values)


def slice_batch_by_bytes(
    batch: pa.RecordBatch, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with roughly `target_bytes` of `text` each."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        // target_bytes
    )
    offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must return the columns of `schema`, keyed by name.

    If `func` returns one row per input row, `passthrough_cols` can copy input columns to the output.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = pa.RecordBatch.from_pydict(func(batch), schema=arrow_schema)
            columns = [*batch.select(passthrough_cols).columns, *result.columns]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, *arrow_schema.names]
            )

    return df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )
