"""Count what each filter removes under every filter ordering, and attribute removals by Shapley value.

A *coalition* is a subset of the filters, encoded as a bitmask. Its value in the *removal game* is the
number of documents that fail at least one of its filters. Each step of an ordering adds one filter to a
coalition, so step metrics are differences of coalition values. Shapley values use the potential function
of Hart and Mas-Colell, "Potential, Value, and Consistency" (1989). Everything runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from sensorloom.functions.columns import quoted_col, alias_columns, once
from sensorloom.llm.text import count_matches, text_or_empty, words
from sensorloom.operators.joins import join_summary
from sensorloom.sources.scratch import spool

# The output has one row per ordering and step, which is 4,320 rows per corpus partition at this limit.
MAX_FILTERS = 6
# Sentinel for the exact-duplicate filter, which cannot be written as a row-level expression.
EARLIER_COPY = "earlier copy"

# SQL predicates that select the documents counted in each game.
_GAME_CONDITIONS = {"removed": "true", "good_lost": "good", "toxic_lost": "toxic"}


def get_standard_filters() -> dict[str, Column | str]:
    """Return the default filters: A (short), B (repetitive), C (excess uppercase), D (markup), E (duplicate)."""
    n_words = F.size("words").cast("long")
    text = col("text")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(array_distinct("words")).cast("long") < 80 * n_words,
        "C": 10 * count_matches(text, "[A-Z]") > length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": EARLIER_COPY,
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | str] | None = None,
    part_column: str = "lang",
) -> DataFrame:
    """Evaluate every ordering of the filters on each partition of a corpus, scanning the texts once.

    `filters` maps single-letter names to conditions accepted by `evaluate_filters`. `labels` contains
    `doc_id`, `quality` and `toxic`. Returns one row per `part`, `filter_order` and `step`, with the
    step's `filter_name` and these document counts:

    - `kept` after the step and `removed` by it; `good_lost` and `toxic_lost` are subsets of `removed`.
    - `redundant` (fail this filter but were already removed) and `unique_fails` (fail only this filter).
    - `shapley` (the filter's removals summed over all orderings) and `shapley_value` (their mean).

    Null texts and partition values are treated as empty strings, and long texts are evaluated in full.
    Duplicate rows are each counted. Rows with a null `doc_id` are unlabeled. Null labels count as 0,
    and a label with several rows is 1 if any of them is 1. Extra columns are ignored regardless of
    name. Empty input produces empty output.
    """
    filters = get_standard_filters() if filters is None else filters
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"Name 1 to {MAX_FILTERS} filters, each by a single letter")
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    filter_results = evaluate_filters(documents, filters, part_column)
    games = _build_removal_games(
        join_summary(filter_results, label_flags, ["doc_id"], "left"), len(filters)
    )
    return _expand_filter_steps(_with_potentials(games, len(filters)), list(filters))


def evaluate_filters(
    documents: DataFrame, filters: Mapping[str, Column | str], part_column: str = "lang"
) -> DataFrame:
    """Return one row per document with `doc_id`, `part`, and a bitmask of the filters it `failed`.

    A condition can reference the `text` and `words` columns, and a document fails when it is true.
    `EARLIER_COPY` fails documents whose text also appears under a smaller `doc_id` in any partition.
    Rows with the same id are therefore not duplicates of each other, and rows with a null id are
    excluded from duplicate detection.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    row_filters = {
        name: condition
        for name, condition in filters.items()
        if isinstance(condition, Column)
    }
    if any(filters[name] != EARLIER_COPY for name in filters.keys() - row_filters):
        raise ValueError("A filter is a column or EARLIER_COPY")
    part = coalesce(quoted_col(part_column).cast("string"), lit(""))
    texts = documents.select(
        "doc_id", part.alias("part"), text_or_empty().alias("text")
    )
    failed_mask = sum(
        (
            when(condition, bits[name]).otherwise(0)
            for name, condition in row_filters.items()
        ),
        lit(0),
    )
    evaluated = texts.withColumn("words", once(words(col("text")))).select(
        "doc_id",
        "part",
        failed_mask.alias("failed"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    if not (dedup_bits := sum(bits[name] for name in filters.keys() - row_filters)):
        return evaluated.drop("digest")
    evaluated = spool(evaluated)
    id_ranges = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_mask = when(col("doc_id") > col("first"), dedup_bits).otherwise(0)
    joined = join_summary(
        evaluated, id_ranges.filter(col("first") < col("last")), ["digest"], "left"
    )
    return joined.select(
        "doc_id", "part", (col("failed") + duplicate_mask).alias("failed")
    )


def _build_removal_games(filter_results: DataFrame, n_filters: int) -> DataFrame:
    """Compute each corpus partition's `total` and, per game, an array of values indexed by coalition."""
    counts = {
        game: count_if(expr(condition)) for game, condition in _GAME_CONDITIONS.items()
    }
    patterns = filter_results.groupBy("part", "failed").agg(*alias_columns(counts))
    parts = patterns.groupBy("part").agg(
        F.sum("removed").alias("total"),
        collect_list(struct("failed", *_GAME_CONDITIONS)).alias("patterns"),
    )

    def coalition_values(game: str) -> Column:
        def coalition_value(coalition: Column) -> Column:
            matching = F.filter(
                "patterns", lambda pattern: pattern["failed"].bitwiseAND(coalition) != 0
            )
            return aggregate(
                matching[game], lit(0).cast("long"), lambda acc, x: acc + x
            )

        return transform(sequence(lit(0), lit(2**n_filters - 1)), coalition_value)

    return parts.select(
        "part",
        "total",
        *[coalition_values(game).alias(game) for game in _GAME_CONDITIONS],
    )


def _with_potentials(games: DataFrame, n_filters: int) -> DataFrame:
    """Add each coalition's `potential`, scaled by the factorial of its size to keep it an integer.

    The potential is P(S) = (v(S) + sum of P(S - {i}) for i in S) / |S|, where v is the coalition value.
    Each pass computes the coalitions of one size from the results of the previous pass.
    """
    potential = col("potential")

    def update_potentials(size: int) -> Column:
        def compute_potential(current: Column, coalition: Column) -> Column:
            subset_potentials = (
                when(
                    coalition.bitwiseAND(bit) != 0, potential[coalition - bit]
                ).otherwise(0)
                for bit in (1 << i for i in range(n_filters))
            )
            scaled_value = factorial(size - 1) * col("removed")[coalition]
            return when(
                bit_count(coalition) == size, sum(subset_potentials, scaled_value)
            ).otherwise(current)

        return transform(potential, compute_potential)

    games = games.withColumn(
        "potential", array_repeat(lit(0).cast("long"), 2**n_filters)
    )
    for size in range(1, n_filters + 1):
        games = games.withColumn("potential", once(update_potentials(size)))
    return games


def _expand_filter_steps(games: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand to one row per `part`, ordering and step. Adding a step's filter `bit` gives coalition `after`."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    step_records = [
        {
            "filter_order": "".join(order),
            "step": step,
            "filter_name": name,
            "bit": bits[name],
            "after": after,
        }
        for order in permutations(names)
        for step, (name, after) in enumerate(
            zip(order, accumulate(map(bits.get, order))), start=1
        )
    ]
    steps_schema = "array<struct<filter_order: string, step: int, filter_name: string, bit: int, after: int>>"
    bit = col("bit")
    after = col("after")
    grand_coalition = sum(bits.values())
    values = col("removed")
    potential = col("potential")
    marginals = {
        game: col(game)[after] - col(game)[after - bit] for game in _GAME_CONDITIONS
    }
    shapley = potential[grand_coalition] - len(names) * potential[grand_coalition - bit]
    metrics = {
        "kept": col("total") - values[after],
        "removed": marginals["removed"],
        "redundant": values[bit] - marginals["removed"],
        "unique_fails": values[grand_coalition] - values[grand_coalition - bit],
        **marginals,
        "shapley": shapley,
        "shapley_value": shapley / factorial(len(names)),
    }
    steps = games.select(
        "*", inline(from_json(lit(json.dumps(step_records)), steps_schema))
    )
    return steps.select(
        "part", "filter_order", "step", *alias_columns(metrics), "filter_name"
    )
