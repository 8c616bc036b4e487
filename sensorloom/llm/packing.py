"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into *shards* of bounded size with the same length distribution. Each
shard is solved by several *islands* of the genetic algorithm in `bin_evolution`. An island is a Spark
group; after every epoch a shuffle migrates its best packing to the next island in a ring topology.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorloom.llm.bin_evolution import Island
from sensorloom.llm.passing import (
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from sensorloom.llm.pieces import SEQUENCE_TOKENS
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import Spool, spool, working_tables

_POPULATION_SCHEMA = "shard long, island int, sizes array<int>, packings array<array<int>>, rank array<long>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island produces `generations` offspring per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shard_pieces < 2 or min(self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "A shard needs two pieces, and at least one island, packing and epoch"
            )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that each sequence's total `length` fits `capacity`.

    The search uses only the lengths. Each shard's result is at least as good as best-fit decreasing.
    The least-filled sequences of all shards are then packed together, so sharding wastes very little.

    Offsets are contiguous from 0, longest piece first. Duplicate rows are placed separately, and
    pieces of equal length are interchangeable. All columns are passed through, including nulls; the
    two new columns replace any with the same name. Both are null if `length` is null or outside 1 to
    `capacity`. Empty input gives empty output. The result is deterministic for a given seed and
    input partitioning.
    """
    row_id = monotonically_increasing_id().alias("row")
    length = col("length").cast("long")
    indexed = spool(
        pieces.select(*alias_passthrough_columns(pieces.columns), row_id, length)
    )
    with working_tables(pieces.sparkSession) as materialize:
        partial_pieces = indexed.filter(length.between(1, capacity - 1)).select(
            "row", "length"
        )
        placements = spool(_place(partial_pieces, capacity, evolution, materialize))
    is_full = length == capacity
    return restore_passthrough_columns(
        indexed.join(placements, "row", "left"),
        pieces.columns,
        when(is_full, col("row")).otherwise(col("sequence_id")).alias("sequence_id"),
        when(is_full, 0).otherwise(col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, `length`, and `pieces` for attention masks."""
    metadata_columns = ("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(*metadata_columns, "ids"))).alias(
        "pieces"
    )
    assigned = packed.filter(col("sequence_id").isNotNull())
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _place(
    items: DataFrame, capacity: int, evolution: EvolutionConfig, materialize: Spool
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`row`, `length`). A sequence's ID is one of its row IDs."""
    n_shards = max(-(-items.count() // evolution.shard_pieces), 1)
    largest_first = sort_array(collect_list(struct("length", "row")), asc=False).alias(
        "items"
    )
    shards = materialize(
        items.groupBy(pmod(xxhash64("row"), lit(n_shards)).alias("shard")).agg(
            largest_first
        )
    )

    sequence_window = Window.partitionBy("shard", "bin").orderBy(desc("length"), "row")
    placements = (
        shards.join(_find_best_packings(shards, n_shards, capacity, evolution), "shard")
        .select(
            "shard",
            array_max("bin").alias("emptiest"),
            inline(arrays_zip("items", "bin")),
        )
        .select("*", "items.*")
        .select(
            "row",
            "length",
            first("row").over(sequence_window).alias("sequence_id"),
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
            (col("bin") == col("emptiest")).alias("is_remainder"),
        )
    )
    if n_shards == 1:
        return placements.select("row", "sequence_id", "offset")

    placements = materialize(placements)
    remainders = (
        placements.filter("is_remainder").groupBy("sequence_id").agg(F.sum("length"))
    )
    repacked = _place(
        remainders.toDF("row", "length"), capacity, evolution, materialize
    )
    return placements.join(
        materialize(repacked.toDF("sequence_id", "host", "shift")),
        "sequence_id",
        "left",
    ).select(
        "row",
        coalesce("host", "sequence_id").alias("sequence_id"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each shard's `bin` assignments from the best packing found by any of its islands."""
    islands = shards.select(
        "shard",
        explode(lit(list(range(evolution.islands)))).alias("island"),
        col("items.length").cast("array<int>").alias("sizes"),
        array().cast("array<array<int>>").alias("packings"),
    )
    # Islands are small but CPU-heavy, so adaptive query execution must not coalesce their partitions.
    n_partitions = min(
        n_shards * evolution.islands, get_shuffle_partitions(shards.sparkSession)
    )
    for epoch in range(evolution.epochs):
        grouped = islands.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_step(capacity, evolution, epoch), _POPULATION_SCHEMA
        )
    best_packing = F.min(struct("rank", col("packings")[0].alias("bin")))["bin"]
    return islands.groupBy("shard").agg(best_packing.alias("bin"))


def _make_epoch_step(capacity: int, evolution: EvolutionConfig, epoch: int):
    """Build the function that evolves an island's population and incoming migrant for one epoch.

    The RNG seed includes the shard, island and epoch, so task retries are deterministic.
    """

    def evolve_island(key: tuple, table: pa.Table) -> pa.Table:
        shard, island_id = (part.as_py() for part in key)
        sizes = table["sizes"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([evolution.seed, shard, island_id, epoch])
        island = Island(sizes.astype(np.int64), capacity, rng)
        population = [
            packing.values.to_numpy()
            for packing in table["packings"].combine_chunks().flatten()
        ]
        evolve = partial(
            island.evolve, count=evolution.population, generations=evolution.generations
        )
        packings = [
            packing.astype(np.int32)
            for packing in evolve(population or island.founders(evolution.population))
        ]
        return pa.table(
            {
                "shard": [shard, shard],
                "island": pa.array(
                    [island_id, (island_id + 1) % evolution.islands], pa.int32()
                ),
                "sizes": [sizes, None],
                "packings": [packings, packings[:1]],
                "rank": [island.rank(packings[0])] * 2,
            }
        )

    return evolve_island
