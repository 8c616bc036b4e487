"""Text metrics used by the quality rules to filter out low-quality documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorloom.llm.text import WORD_PATTERN, count_matches, covered_length, let, words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, computed per row.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: characters typical of markup and spam.
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many duplicate an earlier line.
    - `n_repeat_words`: words covered by trigrams that occur more than once.
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_matches(text, _SYMBOL_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_ngram_hashes(tokens), _count_repeated_words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _ngram_hashes(tokens: Column) -> Column:
    first_words = F.slice(tokens, 1, greatest(size(tokens) - (_NGRAM_SIZE - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: xxhash64(word, *[tokens[i + k] for k in range(1, _NGRAM_SIZE)]),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)
            after = get(sorted_ngrams, i + 1)
            return (ngram["hash"] == before["hash"]) | (ngram["hash"] == after["hash"])

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    ngrams = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    n_repeated = covered_length(
        let(sort_array(ngrams), find_duplicate_starts), _NGRAM_SIZE
    )
    return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(0)
