"""Detect benchmark contamination in documents with greedy string tiling, which tolerates reordering.

The algorithm follows Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching" (1993).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
)

from sensorloom.llm.batches import (
    RollingHash,
    group_values_by_text,
    map_batches,
    split_words,
    tokenize_words,
)
from sensorloom.llm.text import covered_length, let
from sensorloom.operators.joins import join_summary
from sensorloom.sources.scratch import spool, working_tables

# The Bloom filter of benchmark seeds takes 8 MiB regardless of benchmark size.
_FILTER_BITS = 26
_TILES_SCHEMA = "array<struct<item_start: int, start: int, length: int>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_percent: int = 50
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) that have leaked into each document.

    Texts are tokenized with `tokenize_words`. Documents are joined to items on seeds, which are hashed
    n-grams of `min_tile` tokens. Pairs whose shared seeds could reach the coverage threshold are then
    tiled: the longest common run of unmarked tokens is marked repeatedly, down to length `min_tile`.
    An item has leaked if tiles cover at least `min_percent` of its tokens, in any order. Raw text is
    never shuffled.

    Returns one row per input row: `doc_id`, `n_tokens`, `contaminated`, and `leaks`, an array of
    (`item_id`, `coverage`, `tiles`). A tile is (`item_start`, `start`, `length`), measured in tokens.

    An item shorter than `min_tile` is a single seed and tile, and matches wherever it appears in full.
    An item that is just a common phrase therefore flags every document containing that phrase.

    Null and empty texts are never flagged, and items with no letters or digits match nothing. Long
    texts are searched in full. Ties between runs of equal length are broken by position in the item,
    then in the document. Duplicate rows and null ids are preserved for both inputs. Extra columns are
    ignored regardless of name. Empty `documents` produces empty output, and an empty `benchmark`
    flags nothing.
    """
    spark = documents.sparkSession
    with working_tables(spark) as materialize:
        items = map_batches(
            benchmark.select("item_id", "text"),
            partial(_tokenize_items, min_tile),
            "item_tokens array<long>, seeds array<long>",
            "item_id",
        )
        min_covered = ceil(size("item_tokens") * (lit(min_percent).cast("long")) / 100)
        items = materialize(
            items.withColumns(
                {"item": monotonically_increasing_id(), "needed": min_covered}
            )
        )
        seed_filter = spark.sparkContext.broadcast(_build_seed_filter(items))
        [seed_widths] = items.agg(
            collect_set(least(size("item_tokens"), lit(min_tile)))
        ).first()
        scanned_docs = map_batches(
            documents.select("doc_id", "text"),
            partial(
                _scan_documents, sorted({min_tile, *seed_widths} - {0}), seed_filter
            ),
            "n_tokens long, seeds array<long>, tokens array<long>, positions array<int>",
            "doc_id",
        )
        scanned_docs = spool(
            scanned_docs.withColumn("row", monotonically_increasing_id())
        )
        pairs = (
            _find_candidate_pairs(
                scanned_docs, _build_seed_index(items, min_tile), min_tile
            )
            .join(scanned_docs.select("row", "tokens", "positions"), "row")
            .join(items.drop("seeds"), "item")
        )
        schema = f"covered int, coverage double, tiles {_TILES_SCHEMA}"
        tiled = map_batches(
            pairs, partial(_tile_pairs, min_tile), schema, "row", "item_id", "needed"
        )
        leaks = spool(
            tiled.filter(col("covered") >= col("needed"))
            .groupBy("row")
            .agg(
                sort_array(collect_list(struct("item_id", "coverage", "tiles"))).alias(
                    "leaks"
                )
            )
        )
    return scanned_docs.join(leaks, "row", "left").select(
        "doc_id",
        "n_tokens",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def greedy_string_tiling(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    positions: np.ndarray,
    min_tile: int,
) -> list[tuple[int, int, int]]:
    """Tile `item_tokens` with `doc_tokens`, whose document offsets are the ascending `positions`.

    The longest unmarked match is found by binary search on its length, using Karp-Rabin hashes. All
    matches of that length are then verified token by token and marked, unless they overlap a tile.
    """
    item_hasher = RollingHash(item_tokens)
    doc_hasher = RollingHash(doc_tokens)
    item_unmarked = np.ones(len(item_tokens), bool)
    doc_unmarked = np.ones(len(doc_tokens), bool)

    def find_matches(length: int) -> tuple[np.ndarray, ...]:
        """Return starts and hashes of unmarked item windows, and of document windows that match one."""
        item_starts = _find_unmarked_windows(
            item_unmarked, np.arange(len(item_tokens)), length
        )
        doc_starts = _find_unmarked_windows(doc_unmarked, positions, length)
        item_hashes = item_hasher.windows(length)[item_starts]
        doc_hashes = doc_hasher.windows(length)[doc_starts]
        is_match = np.isin(doc_hashes, item_hashes, kind="sort")
        return item_starts, item_hashes, doc_starts[is_match], doc_hashes[is_match]

    tiles = []
    max_length = min(len(item_tokens), len(doc_tokens))
    while max_length >= min_tile and len(find_matches(min_tile)[2]):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if len(find_matches(mid)[2]) else (length, mid - 1)
            )
        item_starts, item_hashes, doc_starts, doc_hashes = (
            column.tolist() for column in find_matches(length)
        )
        doc_starts_by_hash: dict[int, list[int]] = {}
        for doc_start, window_hash in zip(reversed(doc_starts), reversed(doc_hashes)):
            doc_starts_by_hash.setdefault(window_hash, []).append(doc_start)
        for item_start, window_hash in zip(item_starts, item_hashes):
            item_span = slice(item_start, item_start + length)
            while (
                doc_starts_by_hash.get(window_hash) and item_unmarked[item_span].all()
            ):
                doc_start = doc_starts_by_hash[window_hash].pop()
                doc_span = slice(doc_start, doc_start + length)
                if doc_unmarked[doc_span].all() and np.array_equal(
                    item_tokens[item_span], doc_tokens[doc_span]
                ):
                    item_unmarked[item_span] = doc_unmarked[doc_span] = False
                    tiles.append((item_start, int(positions[doc_start]), length))
        max_length = length - 1
    return sorted(tiles)


def _find_unmarked_windows(
    unmarked: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the start index of every window of `length` contiguous unmarked tokens."""
    indices = np.flatnonzero(unmarked)
    ends = indices[length - 1 :]
    starts = indices[: len(ends)]
    return starts[positions[ends] - positions[starts] == length - 1]


def _tokenize_items(min_tile: int, batch: pa.RecordBatch) -> dict:
    words = tokenize_words(split_words(batch["text"]))
    tokens = words.fingerprints()[words.codes]
    widths = np.minimum(np.diff(words.bounds), min_tile)
    hasher = RollingHash(tokens)
    seeds = np.zeros_like(tokens)
    is_start = np.zeros(len(tokens), bool)
    for width in np.unique(widths[widths > 0]).tolist():
        starts = words.window_starts(width)
        starts = starts[widths[words.owners[starts]] == width]
        seeds[starts], is_start[starts] = hasher.windows(width)[starts], True
    return {
        "item_tokens": pa.ListArray.from_arrays(words.bounds, tokens.view(np.int64)),
        "seeds": group_values_by_text(
            seeds[is_start].view(np.int64), np.flatnonzero(is_start), words
        ),
    }


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter keyed on each seed's leading bits. It has false positives but no false negatives."""
    bit_index = shiftrightunsigned("seed", 64 - _FILTER_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_slots = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftright(bit_index, 6).alias("slot"))
        .agg(bit_or(bit_mask).alias("flags"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (_FILTER_BITS - 6), np.int64)
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["flags"].to_numpy()
    return bitmap.view(np.uint64)


def _scan_documents(
    widths: Sequence[int], seed_filter: Broadcast, batch: pa.RecordBatch
) -> dict:
    """Extract each document's candidate seeds and the tokens they span. No other token can be in a tile."""
    words = tokenize_words(split_words(batch["text"]))
    tokens = words.fingerprints()[words.codes]
    hasher = RollingHash(tokens)

    def find_candidate_seeds(width: int) -> tuple[np.ndarray, ...]:
        starts = words.window_starts(width)
        seeds = hasher.windows(width)[starts]
        bit_indices = seeds >> (64 - _FILTER_BITS)
        hits = np.flatnonzero(
            seed_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        )
        return (
            seeds[hits],
            starts[hits],
            (starts[hits, None] + np.arange(width)).ravel(),
        )

    seeds, starts, token_indices = map(
        np.concatenate, zip(*map(find_candidate_seeds, widths))
    )
    order = starts.argsort(kind="stable")
    token_indices = np.unique(token_indices)
    doc_offsets = words.bounds[words.bounds.searchsorted(token_indices, "right") - 1]
    return {
        "n_tokens": np.diff(words.bounds),
        "seeds": group_values_by_text(
            seeds[order].view(np.int64), starts[order], words
        ),
        "tokens": group_values_by_text(
            tokens[token_indices].view(np.int64), token_indices, words
        ),
        "positions": group_values_by_text(
            (token_indices - doc_offsets).astype(np.int32), token_indices, words
        ),
    }


def _build_seed_index(items: DataFrame, min_tile: int) -> DataFrame:
    """Build an inverted index from seeds to items, with the number of tokens matches `must_cover`.

    A seed shared by many items, such as one from a prompt template, would join every document that
    contains it to all of those items. To limit this fan-out, each item drops its most frequent seeds,
    as long as they cover too few tokens to be a leak on their own, and counts those tokens as matched.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
    with_frequency = join_summary(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), ["seed"]
    )
    seeds_by_item = with_frequency.groupBy("item", "needed").agg(
        sort_array(collect_list(struct("start", "seed", "uses"))).alias("seeds")
    )
    seeds = col("seeds")
    min_covered = col("needed")
    max_frequency_by_token = let(
        seeds["uses"],
        lambda frequencies: transform(
            sequence(lit(1), size(frequencies) + min_tile - 1),
            lambda pos: array_max(
                F.slice(
                    frequencies,
                    greatest(pos - min_tile + 1, lit(1)),
                    least(pos, lit(min_tile)),
                )
            ),
        ),
    )
    cutoff = explode(
        F.slice(sort_array(max_frequency_by_token, asc=False), min_covered, 1)
    )
    dropped_starts = F.filter(seeds, lambda seed: seed["uses"] > col("cutoff"))["start"]
    return (
        seeds_by_item.withColumn("cutoff", cutoff)
        .withColumn(
            "must_cover", min_covered - covered_length(dropped_starts, min_tile)
        )
        .select("item", "must_cover", "cutoff", inline(seeds))
        .filter(col("uses") <= col("cutoff"))
    )


def _find_candidate_pairs(
    scanned_docs: DataFrame, seed_index: DataFrame, min_tile: int
) -> DataFrame:
    """Return the (`row`, `item`) pairs whose shared seeds could reach the item's coverage threshold."""
    return (
        scanned_docs.select("row", explode(array_distinct("seeds")).alias("seed"))
        .join(seed_index, "seed")
        .groupBy("row", "item", "must_cover")
        .agg(collect_list("start").alias("starts"))
        .filter(covered_length(col("starts"), min_tile) >= col("must_cover"))
        .select("row", "item")
    )


def _tile_pairs(min_tile: int, batch: pa.RecordBatch) -> dict:
    tilings = [
        greedy_string_tiling(
            item_tokens.values.to_numpy().view(np.uint64),
            doc_tokens.values.to_numpy().view(np.uint64),
            positions.values.to_numpy(),
            min(min_tile, len(item_tokens)),
        )
        for item_tokens, doc_tokens, positions in zip(
            batch["item_tokens"], batch["tokens"], batch["positions"]
        )
    ]
    covered = np.array(
        [sum(length for _, _, length in tiles) for tiles in tilings], np.int32
    )
    item_lengths = batch["item_tokens"].value_lengths().to_numpy()
    return {"covered": covered, "coverage": covered / item_lengths, "tiles": tilings}
