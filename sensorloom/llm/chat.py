"""Format conversations as training text with a loss mask. Runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)

from sensorloom.functions.columns import alias_columns
from sensorloom.llm.text import text_or_empty
from sensorloom.operators.joins import join_null_safe
from sensorloom.operators.ranking import add_row_numbers
from sensorloom.sources.scratch import spool

REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles included in the loss, and the allowed turn order.

    A turn is formatted as `turn_start`, the role, a newline, the text, `turn_end` and a newline.
    `transitions` maps each state and role to the next state. The first state listed is the initial
    state, and a role with no transition from the current state permanently rejects the conversation.

    Turn markers and `reserved` strings in a text are escaped by inserting a backslash after their
    first character. Already escaped occurrences get an extra backslash, so escaping is reversible.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        target_states = {
            state for targets in self.transitions.values() for state in targets.values()
        }
        if unknown := target_states.union(self.accepting).difference(self.transitions):
            raise ValueError(f"States without transitions: {sorted(unknown)}")
        forbidden_chars = {"\\", *(control[:1] for control in self._controls)}
        for control in self._controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars.intersection(control[1:])
            ):
                raise ValueError(f"{control!r} cannot be escaped reversibly")

    @property
    def states(self) -> list[str]:
        """All states, with the initial state first and the terminal rejected state last."""
        return [*self.transitions, REJECTED_STATE]

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        return regexp_replace(text, self._break_points(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, self._break_points(r"\\"), "")

    def run(self, start_state: Column, roles: Column) -> Column:
        """Run the state machine over `roles` from the index `start_state` and return the final state index."""
        state_index = self.states.index

        def next_state(current: Column, role: Column) -> Column:
            branches = [
                when(
                    (current == state_index(source)) & (role == role_name),
                    state_index(target),
                )
                for source, targets in self.transitions.items()
                for role_name, target in targets.items()
            ]
            return coalesce(*branches, lit(state_index(REJECTED_STATE)))

        return aggregate(roles, start_state, next_state)

    def segments(self, turn: Column) -> Column:
        """Format a (`role`, `text`) struct as an array of (`text`, `loss`) segments."""
        is_loss_role = turn["role"].isin(*self.loss_roles)
        header = concat(lit(self.turn_start), url_encode(turn["role"]), lit("\n"))
        segments = [
            (header, lit(False)),
            (self.escape(turn["text"]), is_loss_role),
            (lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)),
            (lit("\n"), lit(False)),
        ]
        return array(
            *[struct(text.alias("text"), loss.alias("loss")) for text, loss in segments]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (`role`, `text`) turns."""
        pattern = rf"(?s)\Q{self.turn_start}\E(.*?)\Q{self.turn_end}\E\n"
        bodies = regexp_extract_all(formatted, lit(pattern), 1)
        return transform(
            transform(bodies, lambda body: split(body, "\n", 2)),
            lambda fields: struct(
                url_decode(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def _break_points(self, escape_pattern: str) -> str:
        return "|".join(
            rf"(?<=\Q{c[0]}\E){escape_pattern}(?=\\*+\Q{c[1:]}\E)"
            for c in self._controls
        )


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=("<|endoftext|>",),
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=("answered",),
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as segments and run the state machine.

    Returns one row per conversation part of at most `turns_per_part` turns: `conv_id`, the sort key
    `part`, `segments` of (`text`, `loss`), and `exits`, the part's end state for each start state.
    Parts are independent, so a long conversation is distributed across tasks even if its turn
    numbers are all equal or null. Conversations with an invalid turn order are formatted too;
    `validate_turn_order` and `build_training_examples` flag them.

    Null texts and roles become empty strings, and no state accepts an empty role. Null turn numbers
    sort last, and ties are broken by role, then text. Duplicate rows are kept as separate turns, and
    rows with a null `conv_id` form one conversation. Long texts are not truncated. Other columns are
    ignored, regardless of their names. Empty input produces empty output.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalised_df = turns.select(
        "conv_id",
        floor(turn_number / turns_per_part).alias("range"),
        turn_number.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _split_oversized_ranges(normalised_df, turns_per_part).groupBy(
        "conv_id", "range", "piece"
    )

    state_indices = sequence(lit(0), lit(len(template.states) - 1))
    sorted_turns = col("turns")
    return parts.agg(_collect_sorted("turn", "role", "text").alias("turns")).select(
        "conv_id",
        struct("range", "piece").alias("part"),
        flatten(transform(sorted_turns, template.segments)).alias("segments"),
        transform(
            state_indices, lambda state: template.run(state, sorted_turns["role"])
        ).alias("exits"),
    )


def validate_turn_order(
    parts: DataFrame, template: ChatTemplate = CHATML, **extra_aggs: Column
) -> DataFrame:
    """Compute each conversation's `final_state` by chaining its parts' `exits`, and add any `extra_aggs`.

    A conversation is `valid` unless it was rejected, and `complete` if it ends in an accepting state.
    """
    final_index = aggregate(
        _collect_sorted("part", "exits"),
        lit(0),
        lambda state, part: part["exits"][state],
    )
    final_state = col("final_state")
    return (
        parts.groupBy("conv_id")
        .agg(
            lit(template.states)[final_index].alias("final_state"),
            *alias_columns(extra_aggs),
        )
        .withColumns(
            {
                "valid": final_state != REJECTED_STATE,
                "complete": final_state.isin(*template.accepting),
            }
        )
    )


def build_training_examples(
    parts: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return the output of `validate_turn_order` with all `segments` and their concatenated `text`.

    Each conversation must fit in a single row.
    """
    conversations = validate_turn_order(
        parts,
        template,
        segments=flatten(_collect_sorted("part", "segments")["segments"]),
    )
    return conversations.withColumn("text", concat_ws("", col("segments.text")))


def audit_examples(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse the output of `build_training_examples` and compute checksums to compare with the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline, as parsed from
    the formatted text. `loss_chars` and `loss_sha256` cover the unescaped text included in the loss.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = examples.withColumns(
        {
            "turns": template.parse(col("text")),
            "learnt": concat_ws("", transform(loss_texts, template.unescape)),
        }
    )
    serialised_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", serialised_turns), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
        "final_state",
    )


def _split_oversized_ranges(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a `piece` column that splits each `range` of turn numbers into groups of at most `max_turns` turns.

    Only duplicate or null turn numbers can make a range oversized, and only those ranges are sorted here.
    """
    key_cols = ["conv_id", "range"]
    oversized_keys = spool(
        df.groupBy(key_cols).count().filter(col("count") > max_turns).select(key_cols)
    )
    unsplit_df = df.withColumn("piece", lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_df
    oversized_df = join_null_safe(df, oversized_keys, key_cols, "semi")
    numbered_df = add_row_numbers(
        oversized_df, "conv_id", ["turn", "role", "text"], "place"
    )
    split_df = numbered_df.select(
        *df.columns, floor((col("place") - 1) / max_turns).alias("piece")
    )
    return join_null_safe(unsplit_df, oversized_keys, key_cols, "anti").unionByName(
        split_df
    )


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))
