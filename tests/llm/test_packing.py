"""Tests for document chunking and sequence packing, checking round trips and optimality."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorloom.llm import packing, queries
from sensorloom.llm.bin_evolution import Island
from sensorloom.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from sensorloom.llm.pieces import tokenize_and_chunk
from tests.compare import get_test_data_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text, table


def build_expected_pieces(rows, tokenizer_name, capacity):
    """Tokenize each full text and yield (`doc_id`, `piece`, `start`, `length`, `ids`) per piece."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            yield doc_id, piece_index, piece_index * capacity, len(
                piece_ids
            ), piece_ids.tobytes()


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(sizes, capacity):
    residual_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (residual for residual in residual_capacities if residual >= size),
            default=None,
        )
        if best_fit is not None:
            residual_capacities.remove(best_fit)
        residual_capacities.append((best_fit or capacity) - size)
    return len(residual_capacities)


def test_island_finds_optimal_packing_for_small_inputs():
    @cache
    def count_min_bins(sizes, residual):
        candidates = [
            (size, sizes[:i] + sizes[i + 1 :]) for i, size in enumerate(sizes)
        ]
        bin_counts = [
            count_min_bins(rest, residual - size)
            for size, rest in candidates
            if size <= residual
        ]
        return (
            min(bin_counts)
            if bin_counts
            else 1 + count_min_bins(sizes, 100) if sizes else 0
        )

    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = -np.sort(-rng.integers(15, 55, rng.integers(1, 11)))
        island = Island(sizes, 100, rng)
        bin_loads = np.bincount(island.evolve(island.founders(4), 4, 20)[0], sizes)
        assert bin_loads.max() <= 100 and len(bin_loads) == count_min_bins(
            tuple(sizes.tolist()), 0
        )


def test_crossover_injects_fuller_bins_and_reinserts_displaced_items():
    island = Island(np.array([9, 6, 5, 4, 3, 2]), 10, np.random.default_rng(2))
    child = island.cross(
        mother=np.array([0, 1, 2, 2, 1, 3]), father=np.array([2, 0, 1, 0, 1, 1])
    )
    assert sorted(sorted(island.sizes[child == n]) for n in set(child)) == [
        [2, 3, 5],
        [4, 6],
        [9],
    ]


def test_elite_survives_selection_and_migrates_to_next_island():
    sizes = [5, 4, 3, 3, 3, 2]
    elite = [0, 1, 0, 1, 1, 0]
    input_table = pa.table(
        {"sizes": [None, sizes], "packings": [[elite], [[0, 0, 1, 1, 1, 2]]]}
    )
    evolve = packing._make_epoch_step(
        10, EvolutionConfig(islands=3, population=1, generations=0), epoch=1
    )
    output_rows = evolve((pa.scalar(7), pa.scalar(2)), input_table).to_pylist()
    assert [(row["island"], row["packings"]) for row in output_rows] == [
        (2, [elite]),
        (0, [elite]),
    ]


def test_sharded_evolution_beats_best_fit_and_is_deterministic(spark):
    sizes = np.random.default_rng(3).integers(550, 2700, 3000).tolist()
    pieces = table(spark, enumerate(sizes), "doc_id long, length int")
    first_run, second_run = (
        sorted(pack_pieces(pieces, evolution=EvolutionConfig(500)).collect())
        for _ in range(2)
    )
    assert first_run == second_run and [row.length for row in first_run] == sizes
    assert (
        count_sequences(first_run, 4096)
        <= 1.004 * sum(sizes) / 4096
        < best_fit_decreasing(sizes, 4096)
    )


def test_shard_remainders_are_packed_together(spark):
    pieces = table(spark, [(None, 1)] * 200, "doc_id long, length long")
    packed_rows = pack_pieces(
        pieces, 300, EvolutionConfig(shard_pieces=8, islands=1, epochs=1)
    ).collect()
    assert len(packed_rows) == 200 and count_sequences(packed_rows, 300) == 1
    assert {row.row for row in packed_rows} == {"extra"}


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b 's ΟΔΟΣ e ́ İ",
        "a " * 63,
        "a " * 64,
        make_random_text(rng, 20_000),
    ]
    texts += [
        "".join(rng.choices("aB's \n.1é́ \x85\x1c字", k=40)) for _ in range(100)
    ] + ["a \x01 b\x01"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), queries.tokenizer_path(name), 64), 64
    )
    sequences = assemble_sequences(packed_df).collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences)
    assert Counter(
        (
            doc_id,
            piece,
            64 * piece,
            length,
            bytes(row.ids[4 * offset : 4 * (offset + length)]),
        )
        for row in sequences
        for offset, length, doc_id, piece in row.pieces
    ) == Counter(build_expected_pieces(rows, name, 64))


def test_sample_corpus_packs_into_minimum_sequence_count(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in build_expected_pieces(rows, queries.TOKENIZER_FILE, 4096)
    ]
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert count_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


def test_invalid_lengths_get_null_offsets_and_empty_input_returns_no_rows(spark):
    packed_rows = pack_pieces(
        table(spark, [(None,), (0,), (11,), (10,)], "length long"), 10
    ).collect()
    assert {row.length: row.offset for row in packed_rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    empty_df = tokenize_and_chunk(
        documents(spark, []), queries.tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert pack_pieces(empty_df).isEmpty()
