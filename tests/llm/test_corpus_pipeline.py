"""Tests for the corpus pipeline with injected defects. The texts and the credential are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from sensorloom.sources.scratch import get_checkpoint_dir, spool
from tests.llm.corpora import documents, replace_random_words, make_random_text, table

BENCHMARK_ITEM = make_random_text(random.Random(0), 30)


def write_corpus_folder(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_handles_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = {n: make_random_text(rng, 200) for n in range(20)}
    suffix = make_random_text(rng, 100)
    dirty_docs = {
        20: "too short",
        21: "spam " * 99,
        22: clean_docs[0],
        23: replace_random_words(rng, clean_docs[1], 2),
        24: None,
    }
    dirty_docs |= {
        25: f"{make_random_text(rng, 99)} {BENCHMARK_ITEM}",
        26: f"password=madeUpForTheTest {suffix}",
    }
    result_df = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, (clean_docs | dirty_docs).items())
    )
    rows = result_df.collect()
    assert result_df.columns == [*COLUMNS, "epoch"]
    assert {row.doc_id: row.text for row in rows} == clean_docs | {
        26: f"password=[REDACTED] {suffix}"
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    assert (
        abs(sum(len(row.text.split()) for row in rows) - 1.5 * (20 * 200 + 101)) <= 100
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(2)
    duplicate_text = make_random_text(rng, 60)
    data_dir = write_corpus_folder(spark, tmp_path, [])
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, make_random_text(rng, 60)),
        (5, make_random_text(rng, 60)),
    ]
    docs_df = documents(spark, [*rows, (4, make_random_text(rng, 100_000), None)])
    input_counts = {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, None: 1}
    expected = {
        "quality_rules": {3: 2, 4: 1, 5: 1, None: 1},
        "near_duplicates": {1: 1, 2: 1, 3: 1, 4: 1, 5: 1},
        "decontamination": input_counts,
        "secret_scan": input_counts,
        "source_mix": {3: 4, 4: 1, 5: 2, None: 2},
    }
    for name, stage in STAGES:
        result_df = spool(stage(spark, docs_df, data_dir))
        assert [
            column for column in result_df.dtypes if column[0] != "epoch"
        ] == docs_df.select(*COLUMNS).dtypes
        assert (
            Counter(row.doc_id for row in result_df.collect()) == expected[name]
        ), name


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [])
    ).isEmpty()


def test_intermediate_checkpoints_are_deleted(spark, tmp_path, monkeypatch):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    checkpoint_counts = []
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))

    def instrument_stage(stage):
        def wrapper(*args):
            checkpoint_counts.append(
                len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers)
            )
            return stage(*args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, instrument_stage(stage)) for name, stage in STAGES],
    )
    rng = random.Random(3)
    data_dir = write_corpus_folder(
        spark, tmp_path, [(n, make_random_text(rng, 60)) for n in range(4)]
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        checkpoint_counts == [0, 1, 1, 1, 1]
        and len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1
    )
    assert result_df.count() == 6
