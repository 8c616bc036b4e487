"""Tokenize documents and split the token IDs into pieces that each fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sensorloom.llm.batches import slice_batch_by_bytes, split_words

SEQUENCE_TOKENS = 4096
MAX_TOKENIZER_BYTES = 64 * 2**20

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-worker byte limits for the text encoded at a time and for the cache of words and their token IDs.
_STEP_BYTES, _MEMO_BYTES = 4 * 2**20, 64 * 2**20
_EMPTY_WORD_CACHE = pa.schema(
    {"word": pa.string(), "ids": pa.large_binary()}
).empty_table()
_WORDS_PER_CALL, _SEPARATOR = 256, "\x01"
# Sample texts used to detect whether the presence or amount of whitespace affects a tokenizer's output.
_PROBE_TEXTS = ("a b", " it's  A-1\t2\n", "x.\r\n\ny\x0bz\x0c!")


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Encode each `text` with a `tokenizers` JSON file, append `end_id`, and split every `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), its `start` in the document, its `length`,
    and its `ids` as little-endian unsigned 32-bit integers. All but a document's last piece are full.

    A null or empty text yields one piece containing only `end_id`; long texts are not truncated.
    Duplicate rows and null `doc_id`s are preserved. Other columns are ignored regardless of name.
    Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to broadcast")
    encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text("utf-8"))
    )
    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    return documents.select("doc_id", "text").mapInArrow(
        partial(_chunk_batches, encoder, capacity, end_id), schema
    )


class _Encoder:
    """Encodes each distinct word once if the tokenizer ignores whitespace, otherwise encodes whole texts.

    When used as a broadcast value, its word cache persists across tasks.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _EMPTY_WORD_CACHE
        probes = [
            *_PROBE_TEXTS,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        wordwise_ids = [sum(self._ids(text.split()), []) for text in probes]
        [self._separator] = self._ids([_SEPARATOR])
        self._goes_by_word = (
            self._ids(probes) == wordwise_ids and len(self._separator) == 1
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as bytes."""
        if not self._goes_by_word:
            return [
                np.array(*self._ids([text or ""]), _TOKEN_ID_DTYPE).tobytes()
                for text in texts.to_pylist()
            ]
        words = split_words(texts)
        ids_by_text = pa.LargeListArray.from_arrays(
            words.bounds, self._look_up(words.distinct).take(words.codes)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, encoding and caching any cache misses."""
        cache = self._memo if self._memo.nbytes < _MEMO_BYTES else _EMPTY_WORD_CACHE
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            [words.take(misses), self._spell(words.take(misses))],
            schema=_EMPTY_WORD_CACHE.schema,
        )
        self._memo = pa.concat_tables([cache, new_entries])
        ids = pa.concat_arrays(
            cache["ids"].filter(word_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        return ids.take(np.append(hits, misses).argsort())

    def _spell(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited batches, or one by one if a word also yields the separator ID."""
        [separator_id], word_list, ids = (
            self._separator,
            words.to_numpy(zero_copy_only=False).tolist(),
            [],
        )
        for batch in (
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_list), _WORDS_PER_CALL)
        ):
            batch_ids = np.array(*self._ids([f" {_SEPARATOR} ".join([*batch, ""])]))
            batch_ids[batch_ids == separator_id] = -1
            is_unambiguous = np.count_nonzero(batch_ids < 0) == len(batch)
            ids += (
                [batch_ids]
                if is_unambiguous
                else [[*word_ids, -1] for word_ids in self._ids(batch)]
            )
        delimited = np.concatenate([[-1], *ids])
        offsets = (
            np.flatnonzero(delimited < 0) - np.arange(len(word_list) + 1)
        ) * _TOKEN_ID_DTYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(delimited[delimited >= 0].astype(_TOKEN_ID_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(word_list), buffers)

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode one text per call so that `tokenizers` does not start threads on other Spark tasks' cores."""
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


def _chunk_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * _TOKEN_ID_DTYPE.itemsize
    for batch in (
        sub_batch
        for batch in batches
        for sub_batch in slice_batch_by_bytes(batch, _STEP_BYTES)
    ):
        encoded = [ids + end_token for ids in encoder.value.encode(batch["text"])]
        splits = [
            (row, offset)
            for row, ids in enumerate(encoded)
            for offset in range(0, len(ids), piece_bytes)
        ]
        pieces, starts = [
            encoded[row][offset : offset + piece_bytes] for row, offset in splits
        ], np.array(splits)[:, 1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take([row for row, _ in splits]),
                "piece": (starts // piece_bytes).astype(np.int32),
                "start": starts // _TOKEN_ID_DTYPE.itemsize,
                "length": [len(piece) // _TOKEN_ID_DTYPE.itemsize for piece in pieces],
                "ids": pieces,
            }
        )
