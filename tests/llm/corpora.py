"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally or in their output, added to inputs to catch name collisions.
COLLIDING_COLUMNS = (
    "anchor blob_id copies count epoch features findings group hash host kept key leaks n_words "
    "part path place repeats row score segments set_id size start target valid weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "É é x y \x1c \U0001f600 \x00",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split `text` on ASCII whitespace, optionally lowercasing A-Z first."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with `COLLIDING_COLUMNS` added."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (`doc_id`, `text`) or (`doc_id`, `text`, `source`) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect `df` into a dict of rows by `key`, asserting that the key is unique."""
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}
