"""Repair conversations with missing, blank, duplicate, truncated or mislabeled turns.

Spark sorts the turns, detects their faults and groups them into *parts* of bounded length. Most
conversations fit in one part and need a single search. For longer ones, each part is searched between
every pair of role automaton states, and the resulting edit paths (`crossings`) are chained together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_count,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from sensorloom.functions.columns import ColumnOrName, alias_columns, once
from sensorloom.llm.edit_search import (
    ACCEPTING_STATES,
    ANSWERED,
    ASKED,
    VALID_ROLE_PAIRS,
    START,
    STATES,
    EditCosts,
    EditSearch,
)
from sensorloom.llm.text import WORD_PATTERN, text_or_empty
from sensorloom.operators.joins import join_null_safe, join_summary
from sensorloom.operators.ranking import add_row_numbers
from sensorloom.sources.scratch import spool

Fold = Callable[[Iterable[dict]], Iterator[dict]]

DEFECT_TYPES = ("blank", "duplicate", "truncated")

# Sort by turn number, nulls first, and break ties by role and text.
_TURN_SORT_COLUMNS = ("numbered", "turn", "role", "text")
_WHITESPACE = " \t\n\x0b\x0c\r"
_EDIT_PATHS_SCHEMA = "array<struct<entry: int, exit: int, cost: long, edits: string>>"
_COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "audit string, repaired_sha256 string",
    ]
)
_ROWS_PER_BATCH = 4096


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 64
) -> DataFrame:
    """Edit turns (`conv_id`, `turn`, `role`, `text`) so that user and assistant roles alternate.

    A repaired conversation is either empty, or an optional system turn followed by complete
    user/assistant exchanges. Roles are identified by their first letter. A turn's `fault` is the first
    match among `blank`, `duplicate` (same role and text as an earlier turn) and `truncated` (does not
    end in one of `.!?`). Blank and duplicate turns are always deleted. Ties between minimum-cost
    repairs are broken by the lexicographic order of their edits. `part_turns` limits the number of
    turns per search and does not affect the result.

    Returns one row per edit: `conv_id`, `step` (1-based), `edit` (D, I, K or R), `turn`, `sent_role`,
    `fault`, `cost`, and the repaired `role` and `text`. Filter out D rows to get the repaired turns.

    Null roles and texts are treated as empty, and long texts are compared in full. Null turn numbers
    sort first and ties are broken by role, then text, so a repeated row counts as a duplicate. Rows
    with a null `conv_id` form one conversation. Extra columns are ignored regardless of name. Empty
    input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn")
    normalized = {
        "role": coalesce("role", lit("")),
        "text": text_or_empty(),
        "numbered": isnotnull("turn"),
    }
    rows = turns.select("conv_id", "turn", *alias_columns(normalized))
    long_conversations = spool(
        rows.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    single_part_edits = _repair_single_part(
        join_null_safe(rows, long_conversations, ["conv_id"], "anti"), costs
    )
    if long_conversations.isEmpty():
        return single_part_edits
    multi_part_turns = join_null_safe(rows, long_conversations, ["conv_id"], "inner")
    return single_part_edits.union(
        _repair_multi_part(multi_part_turns, costs, part_turns)
    )


def build_repair_report(
    edits: DataFrame, expected: DataFrame | None = None, block_steps: int = 128
) -> DataFrame:
    """Aggregate the `edits` from `repair_conversations` into one row per conversation.

    Returns `gaps` (turn numbers missing between the minimum and maximum), a count per fault type,
    `illegal` (adjacent turns with an invalid role transition), `cost`, the edit sequence as `audit`,
    and `repaired_sha256`, the hash of the repaired turns as `role:text` lines. Every `conv_id` in
    `expected` is reported, even if it has no turns.

    Edits are pre-aggregated in blocks of `block_steps`, which spreads the work across tasks and does
    not affect the result. The blocks of a longer conversation are hashed incrementally, so they are
    never all held in memory.
    """
    if block_steps < 1:
        raise ValueError("A block needs at least one step")
    if expected is not None:
        edits = edits.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    is_single_block = (col("block") == 0) & (length("audit") < block_steps)
    digest_columns = {"repaired_sha256": when(is_single_block, sha2("lines", 256))}
    digest_columns["lines"] = when(~is_single_block, col("lines"))
    blocks = spool(_summarize_blocks(edits, block_steps).withColumns(digest_columns))

    reports = blocks.filter(is_single_block).select(
        "conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256"
    )
    if (blocks_to_merge := blocks.filter(~is_single_block)).isEmpty():
        return reports
    return reports.union(
        _fold_by_conversation(
            blocks_to_merge, "block", _merge_block_reports, _REPORT_SCHEMA
        )
    )


def _repair_single_part(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair single-part conversations. Sorting, duplicate detection and grouping share one shuffle."""
    ranked = turns.withColumn(
        "position",
        row_number().over(Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)),
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    parts = _collect_part_turns(
        ranked.withColumn("first_said", first_position), "conv_id"
    )
    with_paths = parts.select(
        "*", inline(_min_cost_edit_paths(costs, lit(True), lit(True)))
    )
    return _explode_edits(
        with_paths.withColumn("steps_before", lit(0).cast("long")), costs
    )


def _repair_multi_part(
    turns: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Repair conversations whose turn `count` exceeds `part_turns`, holding one part's texts at a time."""
    ranked = add_row_numbers(
        turns, "conv_id", _TURN_SORT_COLUMNS, "position"
    ).withColumns(
        {
            "said": unhex(sha2(to_json(struct("conv_id", "role", "text")), 256)),
            "part": call_function("div", col("position") - 1, lit(part_turns)),
        }
    )
    first_positions = ranked.groupBy("said").agg(F.min("position").alias("first_said"))
    parts = _collect_part_turns(
        join_summary(ranked, first_positions, ["said"]), "conv_id", "part", "count"
    )
    edit_paths = _min_cost_edit_paths(
        costs, col("part") == 0, (col("part") + 1) * part_turns >= col("count")
    )
    parts = spool(parts.withColumn("crossings", edit_paths))
    candidates = parts.select("conv_id", "part", "crossings")
    best = _fold_by_conversation(
        candidates,
        desc("part"),
        _backward_pass,
        f"part long, crossings {_EDIT_PATHS_SCHEMA}",
    )
    selected = _fold_by_conversation(
        best,
        "part",
        _forward_pass,
        "part long, entry int, edits string, steps_before long",
    )
    return _explode_edits(
        join_null_safe(parts, selected, ["conv_id", "part"], "inner"), costs
    )


def _collect_part_turns(ranked: DataFrame, *keys: str) -> DataFrame:
    """Collect each part's turns into a sorted `turns` array, labeling each with its fault."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(~col("text").rlike(WORD_PATTERN), "blank")
        .when(col("position") > col("first_said"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    turn = struct("position", "turn", "role", "text", fault.alias("fault"))
    return ranked.groupBy(*keys).agg(sort_array(collect_list(turn)).alias("turns"))


def _min_cost_edit_paths(costs: EditCosts, is_first: Column, is_last: Column) -> Column:
    """Return the minimum-cost edit paths for a part's `turns`. Only role and fault initials leave the JVM."""
    return_type = DataType.fromDDL(_EDIT_PATHS_SCHEMA)

    def find_paths(
        signature: str, is_first_part: bool, is_last_part: bool
    ) -> list[tuple]:
        goals = (
            {ANSWERED: ACCEPTING_STATES}
            if is_last_part
            else {state: [state] for state in STATES}
        )
        searches = {
            goal: EditSearch(signature, costs, exits, is_last_part)
            for goal, exits in goals.items()
        }
        return [
            (entry, goal, *best)
            for entry, goal in product([START] if is_first_part else STATES, goals)
            if (best := searches[goal].cheapest(entry))
        ]

    @arrow_udf(return_type)
    def find_paths_udf(
        signatures: pa.Array, first_flags: pa.Array, last_flags: pa.Array
    ) -> pa.Array:
        paths = map(
            cache(find_paths),
            signatures.to_pylist(),
            first_flags.to_pylist(),
            last_flags.to_pylist(),
        )
        return pa.array(paths, to_arrow_type(return_type))

    def encode_turn(turn: Column) -> Column:
        return concat(
            *[rpad(coalesce(turn[name], lit("")), 1, "-") for name in ("role", "fault")]
        )

    return find_paths_udf(
        concat_ws("", transform("turns", encode_turn)), is_first, is_last
    )


def _backward_pass(parts: Iterable[dict]) -> Iterator[dict]:
    """Scan parts in reverse, keeping the path with the lowest total remaining cost per entry state.

    In every part but the last, a path ends on the part's final turn. No path is therefore a prefix of
    another, and ties can be broken one part at a time.
    """
    cost_to_go = {ANSWERED: 0}
    for part in parts:
        feasible = (path for path in part["crossings"] if path["exit"] in cost_to_go)
        candidates = [
            path | {"cost": path["cost"] + cost_to_go[path["exit"]]}
            for path in feasible
        ]
        best = {
            path["entry"]: path
            for path in sorted(
                candidates, key=itemgetter("cost", "edits"), reverse=True
            )
        }
        cost_to_go = {entry: path["cost"] for entry, path in best.items()}
        yield part | {"crossings": list(best.values())}


def _forward_pass(parts: Iterable[dict]) -> Iterator[dict]:
    """Scan parts in order, selecting the path whose entry state matches the previous exit state."""
    state, step_offset = START, 0
    for part in parts:
        [selected] = (path for path in part["crossings"] if path["entry"] == state)
        yield selected | {"part": part["part"], "steps_before": step_offset}
        state, step_offset = selected["exit"], step_offset + len(selected["edits"])


def _explode_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each part's `edits` string into one row per edit, with the turn it applies to."""
    edit, source_turn = col("edit"), col("sent")

    def count_prior_edits_except(edit_code: str) -> Column:
        return length(translate(left("edits", "index"), edit_code, ""))

    # A kept system turn is the only turn that does not advance the user/assistant alternation.
    n_leading_deletes = length("edits") - length(ltrim("edits", lit("D")))
    has_system_turn = col("edits").rlike(r"\AD*K") & get("turns", n_leading_deletes)[
        "role"
    ].startswith("s")
    role_index = (
        count_prior_edits_except("D")
        - has_system_turn.cast("int")
        + (col("entry") == ASKED).cast("int")
    )
    expected_role = when(role_index % 2 == 0, "user").otherwise("assistant")
    base_cost = lit([costs.delete, costs.insert, 0, costs.rerole])[
        instr(lit("DIKR"), edit) - 1
    ]
    penalty = when(
        (edit != "D") & (source_turn["fault"] == "truncated"), costs.truncated
    ).otherwise(0)
    columns = {
        "step": col("steps_before") + col("index") + 1,
        "edit": edit,
        "turn": source_turn["turn"],
        "sent_role": source_turn["role"],
        "fault": source_turn["fault"],
        "cost": base_cost + penalty,
        "role": when(edit.isin("I", "R"), expected_role).otherwise(source_turn["role"]),
        "text": coalesce(source_turn["text"], lit("")),
    }
    steps = parts.select("*", posexplode(split("edits", "")).alias("index", "edit"))
    steps = steps.withColumn(
        "sent", once(when(edit != "I", get("turns", count_prior_edits_except("I"))))
    )
    return steps.select("conv_id", *alias_columns(columns))


def _summarize_blocks(edits: DataFrame, block_steps: int) -> DataFrame:
    """Build a partial report per `block`, with its repaired `lines` and original role `initials` and turn range."""
    edit = col("edit")
    turn_number = col("turn").cast("long")
    initial = when(edit != "I", rpad("sent_role", 1, "-")).alias("initial")
    line = when(edit != "D", concat_ws(":", "role", "text")).alias("line")
    block = call_function("div", coalesce("step", lit(1)) - 1, lit(block_steps)).alias(
        "block"
    )
    aggregates = {
        **{fault: count_if(col("fault") == fault) for fault in DEFECT_TYPES},
        "cost": coalesce(F.sum("cost"), lit(0)),
        "first_turn": F.min(turn_number),
        "last_turn": F.max(turn_number),
    }
    steps = sort_array(
        collect_list(struct("step", "edit", "turn", initial, line))
    ).alias("steps")

    initials = concat_ws("", "steps.initial")
    n_valid_pairs = regexp_count(initials, lit(f"(?={'|'.join(VALID_ROLE_PAIRS)})."))
    n_distinct_turns = size(array_distinct(array_compact("steps.turn")))
    sequence_columns = {
        "gaps": coalesce(
            col("last_turn") - col("first_turn") + 1 - n_distinct_turns, lit(0)
        ),
        "illegal": greatest(length(initials) - 1 - n_valid_pairs, lit(0)).cast("long"),
        "audit": concat_ws("", "steps.edit"),
        "initials": initials,
        "lines": concat_ws("\n", "steps.line"),
    }
    blocks = edits.groupBy("conv_id", block).agg(*alias_columns(aggregates), steps)
    return blocks.select(
        "conv_id", "block", *aggregates, *alias_columns(sequence_columns)
    )


def _merge_block_reports(blocks: Iterable[dict]) -> Iterator[dict]:
    """Merge a conversation's blocks in order, counting gaps and invalid role transitions at their boundaries."""
    counts = Counter()
    audit = []
    digest = hashlib.sha256()
    last_initial = None
    last_turn = None
    separator = ""
    for block in blocks:
        counts.update({name: block[name] for name in _COUNT_COLUMNS})
        audit.append(block["audit"])
        if block["lines"]:
            digest.update(f"{separator}{block['lines']}".encode())
            separator = "\n"
        if block["initials"]:
            if last_initial:
                counts["illegal"] += (
                    last_initial + block["initials"][0] not in VALID_ROLE_PAIRS
                )
            last_initial = block["initials"][-1]
        if block["first_turn"] is not None:
            if last_turn is not None:
                counts["gaps"] += max(block["first_turn"] - last_turn - 1, 0)
            last_turn = block["last_turn"]
    yield {**counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _fold_by_conversation(
    df: DataFrame, order_by: ColumnOrName, fold: Fold, schema: str
) -> DataFrame:
    """Stream each conversation's rows, sorted by `order_by`, through `fold`, which yields rows of `schema`."""
    output_schema = StructType([df.schema["conv_id"], *StructType.fromDDL(schema)])
    sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", order_by)
    return sorted_df.mapInArrow(
        partial(_fold_batches, fold, to_arrow_schema(output_schema)), output_schema
    )


def _fold_batches(
    fold: Fold, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    results = (
        row | {"conv_id": conv_id}
        for conv_id, rows in conversations
        for row in fold(rows)
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
