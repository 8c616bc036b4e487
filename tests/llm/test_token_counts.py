"""Tests comparing the longest-match automaton with naive greedy matching and a WordPiece tokenizer."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers.models import WordPiece

from sensorloom.llm import queries
from sensorloom.llm.token_counts import (
    WORD_START,
    LongestMatchAutomaton,
    count_tokens,
    read_pieces,
)
from tests.compare import get_test_data_dir
from tests.llm.corpora import collect_by_id, documents, split_words


def count_greedy_tokens(word, vocab):
    remaining, count = WORD_START + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in vocab), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def make_random_word(rng, max_length):
    return "".join(rng.choices("abé", k=rng.randint(1, max_length)))


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_wordpiece_tokenizer(tmp_path, seed):
    rng = random.Random(seed)
    vocab = sorted(
        {
            rng.choice(["", "##", "##"]) + make_random_word(rng, 4)
            for _ in range(10 + 4 * seed)
        }
    )
    (path := tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    automaton = LongestMatchAutomaton(read_pieces(str(path)))
    tokenizer = WordPiece({piece: n for n, piece in enumerate(["[UNK]", *vocab])})
    for word in (make_random_word(rng, 12) for _ in range(500)):
        assert automaton.count(word.encode()) == sum(
            token.id > 0 for token in tokenizer.tokenize(word)
        )


def test_byte_level_vocabulary_tokenizes_any_word():
    vocab = set(
        read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    )
    automaton = LongestMatchAutomaton(vocab)
    for word in ("the", "unbelievably", "Grüße", "\U0001f600\x00", "a" * 300):
        assert (
            automaton.count(word.encode())
            == count_greedy_tokens(word.encode(), vocab)
            > 0
        )


def test_sample_corpus_counts_match_greedy_tokenization(spark):
    data_dir = get_test_data_dir("sf0.001")
    vocab = set(
        read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    actual = collect_by_id(queries.token_counts(spark, data_dir))
    for row in queries.read_corpus_table(spark, data_dir).collect():
        words = split_words(row.text)
        assert actual[row.doc_id][1:] == (
            len(words),
            sum(count_greedy_tokens(w.encode(), vocab) for w in words),
            0,
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    vocab = [b" a", b"aa", b"a"]
    rows = [
        (1, None),
        (2, ""),
        (3, " aaa\tb "),
        (3, " aaa\tb "),
        (None, "a" * 1_000_001),
    ]
    actual = Counter(map(tuple, count_tokens(documents(spark, rows), vocab).collect()))
    assert actual == {
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (3, 2, 3, 1): 2,
        (None, 1, 500_001, 0): 1,
    }
    assert count_tokens(documents(spark, []), vocab).isEmpty()
