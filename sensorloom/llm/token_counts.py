"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), storing only the length
of each list of failure pops.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sensorloom.llm.batches import map_batches, split_words
from sensorloom.sources.scratch import spool

WORD_START = b" "

_ROOT, _STUCK = 0, -1
# The automaton has at most one state per vocabulary byte and is serialized to every executor.
_MAX_VOCABULARY_BYTES = 8 * 1024 * 1024


class LongestMatchAutomaton:
    """A trie of vocabulary pieces with failure links. Word-initial pieces are prefixed with `WORD_START`.

    When a state has no transition for the next byte, greedy matching emits `pops[state]` pieces and
    continues from `links[state]`, the state for the unmatched suffix. The input is never backtracked.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        terminal_states = set()
        for piece in pieces:
            state = _ROOT
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            terminal_states.add(state)

        self.edges: dict[int, int] = {}
        self.links = [_STUCK] * len(children)
        self.pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                self.edges[parent << 8 | byte] = state
                queue.append(state)
                if state in terminal_states:
                    self.links[state], self.pops[state] = _ROOT, 1
                    continue
                fallback = self.links[parent]
                n_pops = self.pops[parent]
                while fallback != _STUCK and byte not in children[fallback]:
                    fallback, n_pops = (
                        self.links[fallback],
                        n_pops + self.pops[fallback],
                    )
                if fallback != _STUCK:
                    self.links[state], self.pops[state] = (
                        children[fallback][byte],
                        n_pops,
                    )

    def count(self, word: bytes) -> int:
        """Return a word's token count under greedy longest matching, or 0 if it cannot be tokenized."""
        get_transition = self.edges.get
        links = self.links
        pops = self.pops
        state, n_tokens = _ROOT, 0
        for byte in WORD_START + word:
            while (next_state := get_transition(state << 8 | byte)) is None:
                state, n_tokens = links[state], n_tokens + pops[state]
                if state == _STUCK:
                    return 0
            state = next_state
        while state > _ROOT:
            state, n_tokens = links[state], n_tokens + pops[state]
        return n_tokens if state == _ROOT else 0


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a SentencePiece `.model`, a `.tiktoken` rank file or a WordPiece `.txt`."""
    file = Path(path)
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
        ]
    if file.suffix == ".txt":
        raw_pieces = file.read_bytes().split()
        return [
            piece[2:] if piece.startswith(b"##") else WORD_START + piece
            for piece in raw_pieces
        ]
    if file.suffix != ".model":
        raise ValueError(f"Not a known kind of vocabulary file: {path}")
    model = SentencePieceProcessor(model_file=path)
    pieces = []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.append(piece.encode().replace("▁".encode(), WORD_START))
    return pieces


def count_tokens(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Count the tokens in each document using greedy longest-match tokenization.

    Words are split on ASCII whitespace. Returns one row per input row: `doc_id`, `n_words`,
    `n_tokens` and `n_unknown`, the number of untokenizable words, which count as one token each.
    No shuffle is required, and each distinct word is tokenized once per batch.

    Null and empty texts have zero counts. Long texts and words are not truncated. Duplicate rows
    and rows with a null `doc_id` are kept. Other columns are ignored regardless of name. Empty
    input returns an empty DataFrame.
    """
    pieces = list(pieces)
    if sum(map(len, pieces)) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"The vocabulary is larger than {_MAX_VOCABULARY_BYTES} bytes")
    automaton = LongestMatchAutomaton(pieces)

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(automaton.count, distinct_words), np.int64, len(distinct_words)
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_tokens": words.sum_by_text(np.maximum(token_counts, 1)),
            "n_unknown": words.sum_by_text(token_counts == 0),
        }

    schema = "n_words long, n_tokens long, n_unknown long"
    return spool(
        map_batches(documents.select("doc_id", "text"), count_batch, schema, "doc_id")
    )
