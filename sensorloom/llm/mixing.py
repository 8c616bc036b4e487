"""Mix sources to target weights using hash-threshold sampling. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sensorloom.llm.passing import (
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from sensorloom.llm.text import WORD_PATTERN, count_matches, text_or_empty
from sensorloom.operators.joins import join_null_safe
from sensorloom.operators.ranking import add_row_numbers
from sensorloom.sources.scratch import spool

_HASH_BITS = 60


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = documents.select("source").distinct().withColumn("all", lit(True))
    ranked = add_row_numbers(sources, "all", ["source"], "rank")
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    bucket_bits: int = 12,
    passed_on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget is a multiple of the corpus word count. It is split across sources by `weights`
    (`source`, `weight`), with each source capped at `max_epochs` times its size and the excess
    redistributed. Each source contributes full epochs, plus the documents whose hash is below a
    threshold. The threshold comes from a histogram of word counts by hash bucket, in which only the
    boundary bucket is refined, so no documents are sorted. A source misses its target by at most
    half a document, and the mix for a smaller budget is a subset of that for a larger one.

    Returns a row per input row and budget: the `passed_on` columns, `source`, `budget`, `size` in
    words, `source_size`, the source's `target`, and `copies`. The result is deterministic
    regardless of partitioning.

    Null and empty texts have size 0 and no copies; long texts are never truncated. A null source is
    treated like any other, and a source without a positive weight gets no copies. Duplicate rows
    have the same hash, so they are included or excluded together. A null `doc_id` is passed through.
    Other columns are ignored, regardless of their names, and a result column replaces a `passed_on`
    column of the same name. Empty input gives an empty result.
    """
    if bucket_bits < 1:
        raise ValueError("bucket_bits must be at least 1")
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    doc_sizes = spool(
        documents.select(
            *alias_passthrough_columns(passed_on),
            "source",
            count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
            shiftrightunsigned(row_hash, 64 - _HASH_BITS).alias("hash"),
        )
    )
    targets = _compute_word_targets(doc_sizes, weights, budgets, max_epochs)
    thresholds = _compute_hash_thresholds(
        doc_sizes.filter(col("size") > 0), targets, bucket_bits
    )
    plan = spool(join_null_safe(targets, thresholds, ["source", "budget"], "left"))
    copies = col("epochs") + (col("hash") < col("threshold")).cast("long")
    return restore_passthrough_columns(
        join_null_safe(doc_sizes, plan, ["source"], "inner"),
        passed_on,
        "source",
        "budget",
        "size",
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def _compute_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the `target` word count and the number of full `epochs` per source and budget."""
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", col("weight").cast("double")), allowMissingColumns=True
    )
    sources = spool(
        sizes_and_weights.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size")
        .withColumn("ceiling", col("source_size") * float(max_epochs))
    )
    allocations = [
        struct(
            lit(float(budget)).alias("budget"),
            least(
                "ceiling", col("weight") * _solve_words_per_weight(sources, budget)
            ).alias("target"),
        )
        for budget in dict.fromkeys(budgets)
    ]
    targets = sources.select("source", "source_size", inline(array(*allocations)))
    return targets.withColumn("epochs", floor(try_divide("target", "source_size")))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words allocated per unit of weight by water-filling.

    The budget left over by capped sources is redistributed until no further source reaches its cap.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("ceiling") <= col("weight") * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, col("ceiling")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _compute_hash_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Compute the hash `threshold` that selects the final, partial epoch per source and budget."""
    remaining_words = col("target") - col("epochs") * col("source_size")
    boundaries = targets.select(
        "source", "budget", lit(0).alias("bucket"), remaining_words.alias("wanted")
    )
    candidates = doc_sizes.withColumn("bucket", lit(0))
    shift = _HASH_BITS
    while True:
        shift = max(shift - bucket_bits, 0)
        boundaries = spool(_refine_boundary_buckets(candidates, boundaries, shift))
        if boundaries.filter(col("lowest") < col("highest")).isEmpty():
            break
        bucketed = doc_sizes.withColumn("bucket", shiftright("hash", shift))
        candidates = join_null_safe(bucketed, boundaries, ["source", "bucket"], "semi")
    round_up = (2 * col("wanted") >= col("words")).cast("long")
    return boundaries.select(
        "source", "budget", (col("lowest") + round_up).alias("threshold")
    )


def _refine_boundary_buckets(
    candidates: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the cumulative word count crosses `wanted`."""
    histogram = candidates.groupBy(
        "source", "bucket", shiftright("hash", shift).alias("part")
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("part")
    )
    return (
        join_null_safe(
            histogram,
            boundaries.drop("words", "lowest", "highest"),
            ["source", "bucket"],
            "inner",
        )
        .withColumns(
            {
                "wanted": col("wanted") - (cumulative_words - col("words")),
                "bucket": col("part"),
            }
        )
        .filter((col("wanted") >= 0) & (col("wanted") < col("words")))
        .drop("part")
    )
