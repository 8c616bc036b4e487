"""Predefined `(spark, data_dir)` jobs that apply each corpus operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from sensorloom.llm.decontamination import find_contamination
from sensorloom.llm.filter_audit import audit_filters
from sensorloom.llm.jaccard_join import group_similar_documents
from sensorloom.llm.language_model import fit_language_model
from sensorloom.llm.mixing import assign_round_robin_weights, mix_sources
from sensorloom.llm.packing import pack_pieces
from sensorloom.llm.pieces import tokenize_and_chunk
from sensorloom.llm.quality_classifier import classify_quality
from sensorloom.llm.quality_rules import apply_quality_rules
from sensorloom.llm.secret_scan import GENERIC_RULES, SecretLedger
from sensorloom.llm.shingles import JaccardSimilarity
from sensorloom.llm.substring_dedup import remove_duplicate_passages
from sensorloom.llm.text import is_held_out, words
from sensorloom.llm.token_counts import count_tokens, read_pieces
from sensorloom.sources.scratch import make_scratch_folder
from sensorloom.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """Return the path of the named file in `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass a tokenizer's file, or set TOKENIZER_DIR to a folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the 80% training split and score every document."""
    documents = read_corpus_table(spark, data_dir)
    scores = fit_language_model(documents.filter(~is_held_out())).score(documents)
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash of the generic findings."""
    ledger = SecretLedger(spark, make_scratch_folder(spark, "ledger"))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda hit: hit["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda hit: concat_ws(":", hit["kind"], hit["start"], hit["end"])
        )
        return concat_ws(",", spans)

    return ledger.scan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "blob_id",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return group_similar_documents(
        read_corpus_table(spark, data_dir),
        JaccardSimilarity(shingle_words=3, percent=90),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results per document. `base_failed` flags short or repetitive text."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to 1.5 times the corpus size. `taken` is the number of words each document contributes."""
    documents = read_corpus_table(spark, data_dir)
    mix = mix_sources(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS), [MIX_BUDGET]
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word passages and return each document's removal counts and a hash of the remaining text."""
    return remove_duplicate_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words(col("kept_text"))), 256).alias("kept_sha256"),
        size("repeats").cast("long").alias("n_repeats"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, training on the labels that are not held out.

    Each source is treated as a host, and each language within it as a path.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = classify_quality(
        read_corpus_table(spark, data_dir), labels, flag_label="toxic"
    )
    scores = scores.withColumnsRenamed(
        {"flag_probability": "toxic_probability", "flagged": "toxic"}
    )
    return scores.withColumn("held_out", is_held_out())


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document. The vocabulary defaults to a file in `$TOKENIZER_DIR`."""
    pieces = read_pieces(vocabulary or tokenizer_path(VOCABULARY_FILE))
    return count_tokens(read_corpus_table(spark, data_dir), pieces)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, with the leaked items and maximum coverage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("max_coverage"),
        size("leaks").cast("long").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias(
            "leaked_items"
        ),
        "n_tokens",
    )


FILTER_INTERACTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS MATERIALIZED (
    SELECT doc_id, part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM split),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps)
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       shapley / 120 AS shapley_value, letter AS filter_name
FROM applied
GROUP BY part, filter_order, step, letter
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what the five standard filters remove at each step of every filter ordering."""
    return audit_filters(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token ID checksum."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir), tokenizer or tokenizer_path(TOKENIZER_FILE)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
