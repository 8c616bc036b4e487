"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage returns the `documents` schema, and the last also adds `epoch`. Extra columns are dropped
regardless of name. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sensorloom.llm.decontamination import find_contamination
from sensorloom.llm.jaccard_join import group_similar_documents
from sensorloom.llm.mixing import assign_round_robin_weights, mix_sources
from sensorloom.llm.quality_rules import apply_quality_rules
from sensorloom.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, read_corpus_table
from sensorloom.llm.secret_scan import SecretLedger, redact
from sensorloom.llm.text import deduplicate_by_id
from sensorloom.session import build_session
from sensorloom.sources.scratch import (
    make_scratch_folder,
    scratch_scope,
    spool,
    working_tables,
)
from sensorloom.sources.tables import replace_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Spark config key for the directory that persists the secret scan ledger across runs.
SECRET_LEDGER_CONF_KEY = "spark.sensorloom.secretLedger"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are
    evaluated independently.
    """
    return apply_quality_rules(docs, passed_on=COLUMNS).filter("kept").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster linked by 80% Jaccard similarity of 5-word shingles.

    Null and empty texts never match and are kept. Rows with a null `doc_id` are dropped. Rows that
    share a `doc_id` are first deduplicated to the one whose text sorts last.
    """
    unique_docs = deduplicate_by_id(docs, *COLUMNS[2:])
    duplicates = group_similar_documents(unique_docs).filter(
        col("doc_id") != col("component_id")
    )
    return unique_docs.join(spool(duplicates.select("doc_id")), "doc_id", "anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows and rows with nulls in other columns are
    evaluated independently.
    """
    contamination = find_contamination(
        _select_keyed_text(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _join_results(
        docs, contamination.filter("contaminated").select("doc_id"), "anti"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted texts.

    All rows are kept, including duplicates and rows with nulls. A null text stays null.
    """
    ledger_dir = spark.conf.get(SECRET_LEDGER_CONF_KEY, None) or make_scratch_folder(
        spark, "ledger"
    )
    findings = (
        SecretLedger(spark, ledger_dir)
        .scan(_select_keyed_text(docs))
        .filter(size("findings") > 0)
    )
    n_chars = when(col("findings").isNotNull(), length("text")).otherwise(
        col("n_chars")
    )
    return (
        _join_results(docs, findings.select("doc_id", "findings"), "left")
        .withColumn("text", redact(col("text"), col("findings")))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering copies by `epoch`.

    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows are sampled together.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    passthrough_cols = [name for name in COLUMNS if name != "source"]
    sampled = mix_sources(
        docs, weights, [MIX_BUDGET], passed_on=passthrough_cols
    ).filter(col("copies") > 0)
    return sampled.select(*COLUMNS, explode(sequence(lit(1), "copies")).alias("epoch"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir)
    output_dir = make_scratch_folder(spark, "mix")
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as previous_stack:
        for _, stage in upstream_stages:
            with ExitStack() as current_stack, scratch_scope(spark):
                docs = current_stack.enter_context(working_tables(spark))(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        with scratch_scope(spark):
            return replace_table(
                final_stage(spark, docs, sf_dir), output_dir, compression="zstd"
            )


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when `doc_id` is null or duplicated.

    Rows with the same key get the same result.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results to `docs`, materializing them first so Spark can tell when to broadcast them."""
    materialized = spool(results.withColumnRenamed("doc_id", "key").distinct())
    return docs.select(*COLUMNS).join(materialized, _row_key() == col("key"), how)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)
