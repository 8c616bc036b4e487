"""Partition a corpus's bigrams over a 2D grid and count them.

Each bigram is assigned to the *tile* in its context's row and its word's column, which limits skew
by spreading a frequent token over a whole row and column. Per-token statistics are stored in *shards*.
The number of shards equals the number of tiles and depends only on the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorloom.llm.batches import map_batches, split_words
from sensorloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Message,
    ShuffleRoute,
    messages_to_columns,
    messages_to_table,
    group_by_destination,
    pack_message,
    scatter,
)
from sensorloom.sources.scratch import working_tables

# End-of-text token, also used as the context of a text's first word.
_BOUNDARY_TOKEN_ID = 0
_TOKENS_PER_TILE, _FEWEST_TILES = 1_500_000, 4


@dataclass(frozen=True)
class TileGrid:
    """A square grid of tiles and the mapping from tokens to IDs.

    A token's ID is its 64-bit hash, except that tokens in `common` are ranked from 1 by descending
    frequency. This only reduces message size: rare and common tokens are modelled the same way.
    """

    side: int
    common: Broadcast

    @property
    def size(self) -> int:
        """The number of tiles, which is also the number of shards."""
        return self.side**2

    def tiles(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the tile ID of each bigram."""
        return contexts % self.side * self.side + words % self.side

    def shards(self, tokens: np.ndarray) -> np.ndarray:
        """Return the shard ID of each token. Each grid row or column maps to only `side` shards."""
        return tokens % self.size

    def read_pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct token IDs, a key for each bigram, and the bigram count per text.

        Each key is `context_index * len(token_ids) + word_index`, with indices into the token IDs.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.fingerprints().view(np.int64)
        common_hashes, common_ranks = self.common.value
        ranks = lookup_sorted(common_hashes, hashes, common_ranks)[0]
        token_ids, indices = np.unique(
            np.append(np.where(ranks > 0, ranks, hashes), _BOUNDARY_TOKEN_ID),
            return_inverse=True,
        )
        tokens = np.insert(indices[words.codes], words.bounds[1:], indices[-1])
        return (
            token_ids,
            np.roll(tokens, 1) * len(token_ids) + tokens,
            np.diff(words.bounds) + 1,
        )


def lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up `query_keys` in the sorted `keys` and return the values of `columns`, or zero if not found."""
    if not len(keys):
        return [np.zeros(len(query_keys), column.dtype) for column in columns]
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return [column[indices] * found for column in columns]


def plan_grid(documents: DataFrame, max_common: int) -> TileGrid:
    """Size the grid for a corpus. Words with a relative frequency of at least `1 / max_common` are `common`."""
    spark = documents.sparkSession
    with working_tables(spark) as materialize:
        counts = map_batches(
            documents.select("text"), _count_words, "hash long, count long"
        )
        counts = materialize(counts.groupBy("hash").agg(F.sum("count").alias("count")))
        n_words = counts.agg(F.sum("count")).first()[0] or 0
        common = (
            counts.filter(col("count") >= n_words / max_common)
            .toArrow()
            .sort_by("hash")
        )
    ranks = 1 + (-common["count"].to_numpy()).argsort(kind="stable").argsort().astype(
        np.int32
    )
    side = math.ceil(math.sqrt(max(n_words / _TOKENS_PER_TILE, _FEWEST_TILES)))
    return TileGrid(
        side, spark.sparkContext.broadcast((common["hash"].to_numpy(), ranks))
    )


def count_pairs(documents: DataFrame, grid: TileGrid) -> DataFrame:
    """Count all bigrams and return messages with the following topics:

    - `once` and `repeated`, per tile: sorted (context, word, count) columns for bigrams seen once and
      more than once, respectively. `note` holds the number of bigrams.
    - `twice` and `load`, per tile: only `note`, holding the number of bigrams seen twice and the token total.
    - `margins`, per shard: tokens with their count and numbers of distinct successors and predecessors.
    - `request`, per shard: the tokens in a tile's repeated bigrams. `note` holds the tile ID.
    """
    route = ShuffleRoute.to(grid.size)
    partial_counts = map_batches(
        documents.select("text"),
        partial(_route_pair_counts, grid, route),
        MESSAGE_SCHEMA,
    )
    return (
        route.arrive(partial_counts)
        .sortWithinPartitions("place")
        .mapInArrow(partial(_merge_counts, grid), MESSAGE_SCHEMA)
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = split_words(pc.ascii_lower(batch["text"]))
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    return {"hash": words.fingerprints().view(np.int64), "count": counts}


def _route_pair_counts(
    grid: TileGrid, route: ShuffleRoute, batch: pa.RecordBatch
) -> dict:
    token_ids, keys, _ = grid.read_pairs(batch["text"])
    keys, counts = np.unique(keys, return_counts=True)
    contexts = token_ids[keys // len(token_ids)]
    words = token_ids[keys % len(token_ids)]
    return messages_to_columns(
        route.send(grid.tiles(contexts, words), "pairs", [contexts, words, counts])
    )


def _merge_counts(
    grid: TileGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each tile's partial counts incrementally, so memory use scales with its distinct bigrams."""
    for tile_id, messages in group_by_destination(batches):
        partial_counts, n_unmerged = [], 0
        for message in messages:
            partial_counts.append(message.columns())
            n_unmerged += len(partial_counts[-1][0])
            if n_unmerged > _TOKENS_PER_TILE + len(partial_counts[0][0]):
                partial_counts = [_sum_by_pair(partial_counts)]
                n_unmerged = 0
        yield from messages_to_table(
            _emit_tile_statistics(grid, tile_id, *_sum_by_pair(partial_counts))
        ).to_batches()


def _sum_by_pair(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    contexts, words, counts = map(np.concatenate, zip(*partial_counts))
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    group_starts = np.flatnonzero(
        np.append(True, (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1]))
    )
    return [
        contexts[group_starts],
        words[group_starts],
        np.add.reduceat(counts[order], group_starts),
    ]


def _emit_tile_statistics(
    grid: TileGrid,
    tile_id: int,
    contexts: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> Iterator[Message]:
    is_repeated = counts > 1
    for topic, mask in (("once", ~is_repeated), ("repeated", is_repeated)):
        yield pack_message(
            tile_id, topic, [contexts[mask], words[mask], counts[mask]], mask.sum()
        )
    yield pack_message(tile_id, "twice", note=(counts == 2).sum())
    yield pack_message(tile_id, "load", note=counts.sum())
    requested_tokens = np.union1d(contexts[is_repeated], words[is_repeated])
    yield from scatter(
        grid.shards(requested_tokens), "request", [requested_tokens], tile_id
    )

    # Every token occurs equally often as a context and as a word, so summing over contexts is enough.
    tokens, starts, n_successors = np.unique(
        contexts, return_index=True, return_counts=True
    )
    marginals = [
        tokens,
        np.add.reduceat(counts, starts),
        n_successors,
        np.zeros_like(tokens),
    ]
    yield from scatter(grid.shards(tokens), "margins", marginals)
    tokens, n_predecessors = np.unique(words, return_counts=True)
    marginals = [tokens, np.zeros_like(tokens), np.zeros_like(tokens), n_predecessors]
    yield from scatter(grid.shards(tokens), "margins", marginals)
