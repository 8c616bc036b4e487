"""Incremental secret scanning, backed by a ledger of previous scans. Runs entirely in the JVM."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from sensorloom.llm.text import let, merge_spans, text_or_empty
from sensorloom.operators.joins import join_summary
from sensorloom.sources import files
from sensorloom.sources.scratch import spool, working_tables

# Redaction splits each text into blocks of this many code points.
_BLOCK_CHARS = 256
_FINDINGS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "found array<struct<rule_version: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches contain secrets.

    The secret is capture group `group`, which must end the match and have at least `min_length` characters.
    The pattern must not produce empty matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return an identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Credentials in well-known formats: PEM keys, JSON web tokens, prefixed service tokens, URL passwords.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        # The body may contain headers (as in encrypted keys) and may be escaped or quoted line by line.
        r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
        r"""(?:[\w+/=\s\\:,.()"']++|-(?!----))++-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----""",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """A Parquet table that records which blobs were scanned with which rule versions, and the findings.

    Blobs are content-addressed by SHA-256, so a text is scanned once regardless of how many paths and
    revisions contain it, and only changed rules are rerun. Each row stores a scan together with its
    findings, so an interrupted run can safely be retried. The ledger stores only offsets, never
    the secrets themselves. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with `blob_id`, `rule_versions` and `found`."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Incrementally scan `versions` and return the findings for all of its rows.

        `keys` are the columns that locate a `text`, such as a path and a revision. Returns one row per
        input row: `keys`, `blob_id`, and `findings`, an array of (`start`, `end`, `kind`) with code point
        offsets and exclusive ends. Findings are sorted by start, with ties broken by the order of `rules`.

        Null text is treated as empty and has no findings; long texts are not truncated. Null keys and
        duplicate rows are preserved. Other columns are ignored, regardless of name. Empty input produces
        empty output.
        """
        blobs = versions.select(
            struct(*keys).alias("place"),
            unhex(sha2(text_or_empty(), 256)).alias("blob_id"),
            text_or_empty().alias("text"),
        )
        locations = spool(blobs.drop("text"))
        # Stored keys are nullable. Cast up front, since a cast in the join would shuffle the texts a second time.
        blobs = blobs.withColumn(
            "place", col("place").cast(locations.schema["place"].dataType)
        )
        with working_tables(self.spark) as materialize:
            unscanned = blobs.join(
                materialize(self._unseen(locations, rules)), ["blob_id", "place"]
            )
            scans = _scan_blobs(unscanned.dropDuplicates(["blob_id", "place"]), rules)
            materialize(scans).write.mode("append").parquet(self.folder)
        return join_summary(
            locations, self._findings(rules), ["blob_id"], "left"
        ).select(
            "place.*",
            lower(F.hex("blob_id")).alias("blob_id"),
            coalesce("findings", array().cast(_FINDINGS_SCHEMA)).alias("findings"),
        )

    def _unseen(self, locations: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob that still needs scanning, its pending `rule_versions` and one `place` to read it from."""
        scanned = self.entries().groupBy("blob_id")
        scanned = scanned.agg(flatten(collect_list("rule_versions")).alias("seen"))
        required_versions = lit([rule.version for rule in rules])
        missing_versions = coalesce(
            array_except(required_versions, "seen"), required_versions
        )
        return (
            locations.groupBy("blob_id")
            .agg(F.min("place").alias("place"))
            .join(scanned, "blob_id", "left")
            .select("blob_id", "place", missing_versions.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the recorded findings per blob for these rule versions, omitting blobs with none."""
        rule_no = array_position(
            lit([rule.version for rule in rules]), col("rule_version")
        )
        kinds = lit([rule.kind for rule in rules])
        sorted_hits = sort_array(collect_set(struct("start", "rule_no", "end")))
        findings = transform(
            sorted_hits,
            lambda hit: struct(hit["start"], hit["end"], kinds[hit["rule_no"] - 1]),
        )
        return (
            self.entries()
            .select("blob_id", inline("found"))
            .withColumn("rule_no", rule_no)
            .filter(col("rule_no") > 0)
            .groupBy("blob_id")
            .agg(findings.cast(_FINDINGS_SCHEMA).alias("findings"))
        )


def redact(text: Column, findings: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each merged span of `findings` with `marker`. Null or empty findings leave `text` unchanged."""

    def replace_spans(blocks: Column, spans: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text)))
        return concat_ws(
            marker,
            zip_with(
                starts, ends, lambda start, end: _slice_blocks(blocks, start, end)
            ),
        )

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    redacted = let(
        text_blocks,
        lambda blocks: let(
            merge_spans(findings), lambda spans: replace_spans(blocks, spans)
        ),
    )
    return when(size(findings) > 0, redacted).otherwise(text)


def _slice_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points from `start` to `end`. A plain substring would scan from the beginning of the text."""
    start_block = floor(start / _BLOCK_CHARS).cast("int")
    end_block = ceil(end / _BLOCK_CHARS).cast("int")
    block_text = concat_ws(
        "", F.slice(blocks, start_block + 1, end_block - start_block)
    )
    return substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with the rules listed in its `rule_versions` and return ledger rows."""
    matches_by_rule = [
        when(
            array_contains("rule_versions", rule.version),
            _find_matches(col("text"), rule),
        )
        for rule in dict.fromkeys(rules)
    ]
    matches = blobs.select(
        "blob_id",
        "rule_versions",
        inline_outer(flatten(array_compact(array(*matches_by_rule)))),
    ).repartition("blob_id")
    end = F.sum("advance").over(
        Window.partitionBy("blob_id", "rule_version").orderBy("match_no")
    )
    hit = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        matches.withColumn("end", end.cast("int"))
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("long_enough"), hit)).alias("found"))
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return each match with its end offset relative to the previous match's end, or null if there are none.

    Spark does not report match positions, so they are derived from the lengths of the matches and the gaps.
    """
    pattern = lit(rule.pattern)

    def build_match_structs(parts: Column) -> Column:
        return transform(
            parts["secrets"],
            lambda secret, i: struct(
                lit(rule.version).alias("rule_version"),
                i.alias("match_no"),
                (length(parts["gaps"][i]) + length(parts["matches"][i])).alias(
                    "advance"
                ),
                length(secret).alias("length"),
                (length(secret) >= rule.min_length).alias("long_enough"),
            ),
        )

    parts = struct(
        split(text, rule.pattern).alias("gaps"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )
    return when(text.rlike(rule.pattern), let(parts, build_match_structs))
