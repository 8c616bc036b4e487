"""Rule-based quality checks for documents and their hosts. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    when,
)

from sensorloom.llm.measures import compute_text_metrics
from sensorloom.llm.passing import (
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from sensorloom.llm.shrinkage import estimate_prior_strength, posterior_mean_rate
from sensorloom.llm.text import extract_host, text_or_empty
from sensorloom.sources.scratch import spool


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    min_mean_word_length: int = 2
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition on the text metrics that is true when the rule fails."""
        n_words = col("n_words")
        min_length = self.min_mean_word_length
        max_length = self.max_mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": (
                100 * col("n_dup_lines")
                > self.max_duplicate_line_percent * col("n_lines")
            ),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_column: str = "source",
    passed_on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each document on its own text and on its host's failure rate.

    `host_column` holds URLs or host names. Returns one row per input row: the `passed_on` columns,
    `host`, the counts from `compute_text_metrics`, `failed_rules`, `host_failure_rate`,
    `host_rejected`, and `kept`, which is true if all rules pass and the host is not rejected.

    A null text is treated as empty and fails `too_short`. Long texts are not truncated. A row without
    a host is evaluated on its text alone and has a null rate. Duplicate rows are counted separately,
    and a null `doc_id` is preserved. Other columns are ignored regardless of name, and a result column
    replaces any `passed_on` column with the same name. Empty input gives empty output.
    """
    metrics = documents.select(
        *alias_passthrough_columns(passed_on),
        extract_host(col(host_column)).alias("host"),
        inline(array(compute_text_metrics(text_or_empty()))),
    )
    violations = [when(condition, name) for name, condition in rules.failures().items()]
    evaluated = spool(
        metrics.withColumn("failed_rules", array_compact(array(*violations)))
    )
    host_verdicts = spool(aggregate_host_verdicts(evaluated, rules))
    is_host_rejected = coalesce("host_rejected", lit(False))
    return restore_passthrough_columns(
        evaluated.join(host_verdicts, "host", "left"),
        passed_on,
        *evaluated.columns[len(passed_on) :],
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        ((size("failed_rules") == 0) & ~is_host_rejected).alias("kept"),
    )


def aggregate_host_verdicts(
    evaluated: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `failed_rules` by `host`, for example from the output of `apply_quality_rules`.

    Returns `n_documents`, `n_failed`, a `failed_<rule>` count per rule, `host_failure_rate` and
    `host_rejected`. The rate is shrunk toward a beta prior fitted to all hosts, so a small host is
    not rejected because of a few bad documents.
    """
    rule_counts = [
        count_if(array_contains("failed_rules", name)).alias(f"failed_{name}")
        for name in rules.failures()
    ]
    host_stats = spool(
        evaluated.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
            *rule_counts,
        )
    )
    n_failed = col("n_failed")
    n_documents = col("n_documents")
    prior_mean = lit(host_stats.agg(avg(n_failed / n_documents)).first()[0] or 0.0)
    rate = posterior_mean_rate(
        n_failed,
        n_documents,
        prior_mean,
        estimate_prior_strength(host_stats, n_failed, n_documents, prior_mean),
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )
