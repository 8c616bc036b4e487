"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

Each window of `min_words` words selects its n-gram with the minimum hash as its anchor (Schleimer
et al., "Winnowing", 2003). Identical windows select identical anchors, so no duplicate is missed,
and adjacent windows usually share an anchor, so anchors are sparse. A *seed* pairs an occurrence of
an anchor with its *leader*, an occurrence in the first document that contains the anchor.

Seeds are shuffled as integers, without text. Seeds at the same offset from one *block* of the leader's
words form a *run*. Its passage is extracted once, regardless of seed count, and joined to that block.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from sensorloom.llm.batches import (
    RollingHash,
    WordBatch,
    group_values_by_text,
    map_batches,
    split_words,
)
from sensorloom.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_matches,
    remove_spans,
    let,
    merge_spans,
    deduplicate_by_id,
    span,
    text_or_empty,
    words,
)
from sensorloom.operators.joins import join_summary
from sensorloom.sources.scratch import Spool, spool, working_tables

_ANCHORS_SCHEMA = (
    "n_words int, digest binary, anchors array<long>, positions array<int>"
)
_LOCATION_COLUMNS = ("doc_id", "leader", "start", "offset")
_EXTENSIONS_SCHEMA = "doc_id long, start int, end int, anchor long, hash long"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_BLOCK_WORDS = 64


class _Winnowing(NamedTuple):
    min_words: int
    anchor_words: int

    def picks(self, ngram_hashes: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        """Return the anchor position of each window, given the n-gram hash at every position."""
        if not len(window_starts):
            return window_starts
        candidates = sliding_window_view(
            ngram_hashes, self.min_words - self.anchor_words + 1
        )
        return window_starts + candidates[window_starts].argmin(axis=1)

    def around(self, first_pos: Column, last_pos: Column) -> list[Column]:
        """Return the `start` and `end` covering all windows with an anchor in this position range."""
        start = greatest(first_pos - (self.min_words - self.anchor_words), lit(0))
        return [start.alias("start"), (last_pos + self.min_words).alias("end")]


def remove_duplicate_passages(
    documents: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input, and repetition within a single document is kept. `anchor_words` only affects
    performance. Returns one row per document: `doc_id`, `n_words`, `n_removed`, `repeats` (maximal
    end-exclusive (`start`, `end`) word spans) and `kept_text`, which retains its original whitespace.

    Null text is treated as empty, and long texts are not truncated. Rows with a null `doc_id` are
    dropped, and rows with the same `doc_id` are deduplicated to the one with the maximum text. Other
    columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = deduplicate_by_id(documents)
    winnowing = _Winnowing(min_words, anchor_words)
    with working_tables(documents.sparkSession) as materialize:
        doc_anchors = materialize(
            map_batches(
                texts, partial(_extract_anchors, winnowing), _ANCHORS_SCHEMA, "doc_id"
            )
        )
        exact_duplicates = spool(
            _find_exact_duplicates(doc_anchors.filter(col("n_words") >= min_words))
        )
        runs = spool(
            _build_runs(
                _find_seeds(
                    doc_anchors.join(exact_duplicates, "doc_id", "anti"), materialize
                ),
                winnowing,
            )
        )

    # The three joins below are in the same query plan and reuse this single shuffle of the texts.
    texts = texts.filter(col("doc_id").isNotNull()).repartition("doc_id")
    blocks = _extract_passages(texts, _fetch_blocks(runs, winnowing))
    matches = _find_matches(_extract_passages(texts, runs), blocks, winnowing).union(
        exact_duplicates
    )
    repeats_by_doc = matches.groupBy("doc_id").agg(
        merge_spans(collect_list("match")).alias("repeats")
    )

    text = text_or_empty()
    repeats = coalesce("repeats", array().cast(_SPANS_SCHEMA))
    n_removed = aggregate(
        repeats, lit(0), lambda acc, repeat: acc + repeat["end"] - repeat["start"]
    )
    padded_words = regexp_extract_all(
        text, lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    deduplicated_text = when(size(repeats) > 0, remove_spans(padded_words, repeats))
    return texts.join(repeats_by_doc, "doc_id", "left").select(
        "doc_id",
        count_matches(text, WORD_PATTERN).alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        repeats.alias("repeats"),
        deduplicated_text.otherwise(text).alias("kept_text"),
    )


def _extract_anchors(winnowing: _Winnowing, batch: pa.RecordBatch) -> dict:
    """Return each text's word count, digest of all words, anchor hashes and anchor positions."""
    word_batch = split_words(batch["text"])
    word_hashes = word_batch.fingerprints()[word_batch.codes]
    ngram_hashes = RollingHash(word_hashes).windows(winnowing.anchor_words)
    anchor_indices = winnowing.picks(
        ngram_hashes, word_batch.window_starts(winnowing.min_words)
    )
    anchor_indices = anchor_indices[np.diff(anchor_indices, prepend=-1) != 0]
    positions = (
        anchor_indices - word_batch.bounds[word_batch.owners[anchor_indices]]
    ).astype(np.int32)
    return {
        "n_words": np.diff(word_batch.bounds),
        "digest": [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(word_hashes, word_batch.bounds[1:-1])
        ],
        "anchors": group_values_by_text(
            ngram_hashes[anchor_indices].view(np.int64), anchor_indices, word_batch
        ),
        "positions": group_values_by_text(positions, anchor_indices, word_batch),
    }


def _find_exact_duplicates(doc_anchors: DataFrame) -> DataFrame:
    """Return a full-length `match` for each word-for-word copy of an earlier document. These need no seeds."""
    digest_stats = doc_anchors.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicates = join_summary(
        doc_anchors, digest_stats.filter(col("copies") > 1), ["digest"]
    )
    full_span = span(lit(0), col("n_words")).alias("match")
    return duplicates.filter(col("doc_id") > col("first")).select("doc_id", full_span)


def _find_seeds(doc_anchors: DataFrame, materialize: Spool) -> DataFrame:
    """Join each occurrence of an anchor shared by multiple documents to its leader only."""
    exploded_anchors = inline(arrays_zip("anchors", "positions")).alias("anchor", "at")
    anchors = doc_anchors.select("doc_id", exploded_anchors)
    leaders = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("leader"),
        min_by("at", "doc_id").alias("leader_at"),
        F.max("doc_id").alias("last"),
    )
    shared_anchors = materialize(
        leaders.filter(col("leader") < col("last")).drop("last")
    )
    is_leader = (col("doc_id") == col("leader")) & (col("at") == col("leader_at"))
    return anchors.join(shared_anchors, "anchor").filter(~is_leader)


def _build_runs(seeds: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Group seeds by document, leader block and `shift` into word ranges from `start` to `end`."""
    block = floor(col("leader_at") / _BLOCK_WORDS).cast("int").alias("block")
    shift = (col("at") - col("leader_at")).alias("shift")
    return seeds.groupBy("doc_id", "leader", block, shift).agg(
        *winnowing.around(F.min("at"), F.max("at"))
    )


def _fetch_blocks(runs: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the word range of each leader block referenced by a run."""
    block_start = col("block") * _BLOCK_WORDS
    referenced_blocks = runs.select(col("leader").alias("doc_id"), "block").distinct()
    return referenced_blocks.select(
        "*", *winnowing.around(block_start, block_start + _BLOCK_WORDS - 1)
    )


def _extract_passages(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a `passage` column with the words of each range, joined by spaces."""
    range_struct = struct(*ranges.drop("doc_id").columns)
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(range_struct).alias("wanted")
    )

    def with_passage(word_range: Column, doc_words: Column) -> Column:
        passage_words = F.slice(
            doc_words, word_range["start"] + 1, word_range["end"] - word_range["start"]
        )
        return word_range.withField(
            "passage", concat_ws(" ", passage_words)
        ).dropFields("end")

    passages = let(
        words(text_or_empty()),
        lambda doc_words: transform("wanted", lambda x: with_passage(x, doc_words)),
    )
    return texts.join(ranges_by_doc, "doc_id").select("doc_id", inline(passages))


def _extend_seeds(winnowing: _Winnowing, batch: pa.RecordBatch) -> dict:
    """Extend each run's seeds in both directions until the first mismatch with the leader.

    Returns the `start` and `end` of extensions with at least `min_words` words. Windows that contain a
    seed but are not within such an extension are also returned, with their `hash` and `anchor` hash.
    """
    width, n_runs = winnowing.min_words, len(batch)
    doc_ids, leaders, starts, offsets = (
        batch[name].to_numpy() for name in _LOCATION_COLUMNS
    )
    all_words = split_words(pa.concat_arrays([batch["passage"], batch["led"]]))
    run_words = WordBatch(
        all_words.distinct,
        all_words.codes[: all_words.bounds[n_runs]],
        all_words.bounds[: n_runs + 1],
    )
    run_ids = run_words.owners
    positions = np.arange(len(run_ids)) - run_words.bounds[run_ids]

    block_start = all_words.bounds[n_runs + run_ids]
    block_end = all_words.bounds[n_runs + run_ids + 1]
    leader_indices = block_start + positions + offsets[run_ids]
    out_of_bounds = (leader_indices < block_start) | (leader_indices >= block_end)
    cum_mismatches = np.append(
        0,
        np.cumsum(
            out_of_bounds
            | (run_words.codes != all_words.codes.take(leader_indices, mode="clip"))
        ),
    )
    windows = run_words.window_starts(width)
    is_match = cum_mismatches[windows + width] == cum_mismatches[windows]
    matched = windows[is_match & (doc_ids > leaders)[run_ids[windows]]]
    is_span_start = (np.diff(matched, prepend=-2) > 1) | (positions[matched] == 0)
    first_windows = matched[is_span_start]
    last_windows = matched[np.roll(is_span_start, -1)]

    rolling_hash = RollingHash(run_words.fingerprints()[run_words.codes])
    ngram_hashes = rolling_hash.windows(winnowing.anchor_words)
    anchor_indices = winnowing.picks(ngram_hashes, windows[~is_match])
    is_seed = (
        cum_mismatches[anchor_indices + winnowing.anchor_words]
        == cum_mismatches[anchor_indices]
    )
    unmatched = windows[~is_match][is_seed]
    null_hashes = pa.nulls(len(first_windows), pa.int64())
    first_windows = np.append(first_windows, unmatched)
    last_windows = np.append(last_windows, unmatched)
    return {
        "doc_id": doc_ids[run_ids[first_windows]],
        "start": starts[run_ids[first_windows]] + positions[first_windows],
        "end": starts[run_ids[first_windows]] + positions[last_windows] + width,
        "anchor": pa.concat_arrays(
            [
                null_hashes,
                pa.array(ngram_hashes[anchor_indices[is_seed]].view(np.int64)),
            ]
        ),
        "hash": pa.concat_arrays(
            [
                null_hashes,
                pa.array(rolling_hash.windows(width)[unmatched].view(np.int64)),
            ]
        ),
    }


def _find_matches(
    runs: DataFrame, blocks: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Find each `match` between a run and its leader, or between runs that both differ from the leader.

    To avoid comparing such runs pairwise, each emits its remaining windows of `min_words` words, and
    an aggregation groups the identical ones. Every occurrence of such a window is included, since
    none of them can have matched its anchor's leader.
    """
    leaders = blocks.withColumnsRenamed(
        {"doc_id": "leader", "start": "block_start", "passage": "led"}
    )
    offset = col("start") - col("shift") - col("block_start")
    aligned = runs.join(leaders, ["leader", "block"]).withColumn("offset", offset)
    extensions = map_batches(
        aligned.select(*_LOCATION_COLUMNS, "passage", "led"),
        partial(_extend_seeds, winnowing),
        _EXTENSIONS_SCHEMA,
    )

    unmatched = extensions.filter(col("hash").isNotNull())
    join_keys = ["anchor", "hash"]
    doc_id_bounds = unmatched.groupBy(join_keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = join_summary(
        unmatched, doc_id_bounds.filter(col("first") < col("last")), join_keys
    )
    matches = duplicates.filter(col("doc_id") > col("first")).unionByName(
        extensions.filter(col("hash").isNull()), allowMissingColumns=True
    )
    return matches.select("doc_id", span(col("start"), col("end")).alias("match"))
