"""Column expressions for text, words and spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_parse_url,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Catalyst would otherwise inline it into the lambdas in `body` and re-evaluate it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def covered_length(starts: Column, width: int) -> Column:
    """Count the positions covered by at least one window of `width` beginning at one of `starts`."""

    def sum_coverage(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda pos, i: least(pos - get(sorted_starts, i - 1), lit(width)),
        )
        return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)

    return let(sort_array(starts), sum_coverage)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (`start`, `end`) structs into sorted spans. Ends are exclusive."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = [
        sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    ]
    return let(struct(*sorted_bounds), merge)


def span(start: Column, end: Column) -> Column:
    """Build a (`start`, `end`) struct."""
    return struct(start.alias("start"), end.alias("end"))


def remove_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate an array of strings, omitting the elements in `spans`, which must already be merged."""

    def concat_remaining(items: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(size(items)))
        segments = zip_with(
            starts, ends, lambda a, b: concat_ws("", F.slice(items, a + 1, b - a))
        )
        return concat_ws("", segments)

    return let(tokens, concat_remaining)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without `www.`, or the input unchanged if no host can be parsed."""
    host = lower(try_parse_url(url, lit("HOST")))
    return coalesce(regexp_replace(host, r"^www\.", ""), url)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set excluded from all training. False for null."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)


def deduplicate_by_id(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the maximum by `text` and then `columns`.

    Only those columns are selected. Uniqueness is checked first to avoid shuffling text when no ID is duplicated.
    """
    df = documents.select("doc_id", "text", *columns).dropna(subset="doc_id")
    if df.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 1:
        return df
    max_row = F.max(struct("text", *columns)).alias("row")
    return df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")
