"""Load-balance scoring by the size and skew of the scored corpus, independently of the training corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, sequence

from sensorloom.llm.batches import map_batches
from sensorloom.llm.word_pairs import TileGrid, lookup_sorted
from sensorloom.sources.scratch import working_tables

# Caps the hot tile broadcast at 24 MiB. Above this limit, the default replication factor is raised instead.
_MAX_HOT_TILES = 2**20
# Bigrams are assigned round-robin to a tile's replicas in contiguous runs, about this many per replica.
_RUNS_PER_REPLICA = 8


@dataclass(frozen=True)
class ReplicationPlan:
    """An assignment of bigrams to tile replicas for scoring. Each replica gets a bounded share of its tile's bigrams.

    `copies` is the default replication factor. `busy` lists hot tiles with their first replica ID and replica count.
    """

    place_pairs: int
    n_places: int
    copies: int
    busy: Broadcast

    def places(self, tiles: np.ndarray, salt: int) -> np.ndarray:
        """Return the destination replica ID of each bigram in a batch, given its tile."""
        replica_ids, n_replicas = self._copies_of(tiles)
        salted_indices = np.flatnonzero(n_replicas > 1)
        salted_indices = salted_indices[tiles[salted_indices].argsort(kind="stable")]
        run_ids = np.arange(len(salted_indices)) * _RUNS_PER_REPLICA // self.place_pairs
        replica_ids[salted_indices] += (salt + run_ids) % n_replicas[salted_indices]
        return replica_ids

    def copied(self, tiles: DataFrame) -> DataFrame:
        """Copy each tile's messages to all of its replicas."""

        def get_replica_ranges(batch: pa.RecordBatch) -> dict:
            first_replica, n_replicas = self._copies_of(batch["place"].to_numpy())
            return {"first": first_replica, "last": first_replica + n_replicas - 1}

        replica_ranges = map_batches(
            tiles, get_replica_ranges, "first int, last int", *tiles.columns
        )
        return replica_ranges.withColumn(
            "place", explode(sequence("first", "last"))
        ).select(tiles.columns)

    def _copies_of(self, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hot_tile_ids, *columns = self.busy.value
        first_replica, n_replicas = lookup_sorted(hot_tile_ids, tiles, *columns)
        return np.where(n_replicas, first_replica, tiles * self.copies), np.where(
            n_replicas, n_replicas, self.copies
        )


def plan_replication(
    texts: DataFrame, grid: TileGrid, pairs_per_replica: int
) -> ReplicationPlan:
    """Count the bigrams of `texts` in each tile and allocate one replica per `pairs_per_replica` bigrams."""
    with working_tables(texts.sparkSession) as materialize:
        tile_loads = map_batches(
            texts.select("text"),
            partial(_count_pairs_per_tile, grid),
            "tile long, load long",
        )
        required_replicas = materialize(
            tile_loads.groupBy("tile").agg(
                ceil(F.sum("load") / pairs_per_replica).alias("copies")
            )
        )
        default_replicas = 1
        while (
            required_replicas.filter(col("copies") > default_replicas).count()
            > _MAX_HOT_TILES
        ):
            default_replicas *= 2
        hot_tiles = (
            required_replicas.filter(col("copies") > default_replicas)
            .toArrow()
            .sort_by("tile")
        )
    hot_tile_ids, replica_counts = (column.to_numpy() for column in hot_tiles.columns)
    offsets = grid.size * default_replicas + np.append(0, np.cumsum(replica_counts))
    hot_tiles_broadcast = texts.sparkSession.sparkContext.broadcast(
        (hot_tile_ids, offsets[:-1], replica_counts)
    )
    return ReplicationPlan(
        pairs_per_replica, int(offsets[-1]), default_replicas, hot_tiles_broadcast
    )


def _count_pairs_per_tile(grid: TileGrid, batch: pa.RecordBatch) -> dict:
    token_ids, keys, _ = grid.read_pairs(batch["text"])
    tile_counts = pa.array(
        grid.tiles(token_ids[keys // len(token_ids)], token_ids[keys % len(token_ids)])
    ).value_counts()
    return {"tile": tile_counts.field("values"), "load": tile_counts.field("counts")}
