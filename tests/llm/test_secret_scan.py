"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql.functions import col

from sensorloom.llm import queries
from sensorloom.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    SecretLedger,
    SecretRule,
    redact,
)
from tests.compare import get_test_data_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, table

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "TEST" * 4
HISTORY_SCHEMA = "file string, revision int, text string"

GENERIC_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force_secret_scan(text):
    hits = [
        (match.start(group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            GENERIC_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(hits)]


def test_generic_rules_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f600é PassWord = '{HEX}' and {HEX[1:]} {HEX}",
        f"{HEX} token=secret = abcdefghijklmnop",
        f'"api_key":"{ACCESS}"{ACCESS[:17]} {ACCESS[:18]}',
        "passwd=elevenchars passwd=twelve_chars toKen=abcdefghijklmnop",
        f"{HEX} é " * 30_000,
    ]
    actual = collect_by_id(
        SecretLedger(spark, str(tmp_path)).scan(documents(spark, enumerate(texts)))
    )
    assert [actual[n].findings for n in range(len(texts))] == [
        brute_force_secret_scan(text) for text in texts
    ]


def test_sample_corpus_findings_match_brute_force(spark):
    data_dir = get_test_data_dir("sf0.01")
    actual = collect_by_id(queries.secret_findings(spark, data_dir))
    assert any(row.n_assign for row in actual.values())
    for document in queries.read_corpus_table(spark, data_dir).collect():
        row, hits = actual[document.doc_id], brute_force_secret_scan(document.text)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in hits)
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(hits)


def test_redacts_known_formats_and_merges_overlapping_spans(spark, tmp_path):
    cases = {
        f"é token={HEX}x {HEX}": "é token=# #",
        "see postgres://me:made-up@db/x, http://host:80/a@b": "see postgres://me:#@db/x, http://host:80/a@b",
        f"ghp_{'T' * 36} eyJ{'T' * 9}.eyJ{'T' * 9}.{'T' * 9} end": "# # end",
        "-----BEGIN TEST PRIVATE KEY-----\nTEST\n-----END TEST PRIVATE KEY-----\n": "#\n",
        r'{"key": "-----BEGIN PRIVATE KEY-----\nTE\/ST\n-----END PRIVATE KEY-----\n"}': r'{"key": "#\n"}',
        "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
        + "TEST-\n" * 20_000
        + "-----END RSA PRIVATE KEY----- end": "# end",
        "-----BEGIN PRIVATE KEY----- only": "-----BEGIN PRIVATE KEY----- only",
        "nothing here": "nothing here",
        None: None,
    }
    findings_df = SecretLedger(spark, str(tmp_path)).scan(
        documents(spark, enumerate(cases)), ["text"]
    )
    assert (
        dict(
            findings_df.select(
                "text", redact(col("text"), col("findings"), "#")
            ).collect()
        )
        == cases
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    keys = ["file", "revision"]

    def scan(rows, rules):
        def count_scanned_pairs():
            return sum(len(entry.rule_versions) for entry in ledger.entries().collect())

        count_before = count_scanned_pairs()
        results = ledger.scan(table(spark, rows, HISTORY_SCHEMA), keys, rules).collect()
        assert len(results) == len(rows)
        return count_scanned_pairs() - count_before, {
            row[:2]: [hit.kind for hit in row.findings] for row in results
        }

    history = [
        ("a", 1, HEX),
        ("a", 2, "gone"),
        ("b", 1, HEX),
        ("b", 1, HEX),
        (None, None, HEX),
    ]
    expected = {
        ("a", 1): ["hex"],
        ("a", 2): [],
        ("b", 1): ["hex"],
        (None, None): ["hex"],
    }
    assert scan(history, GENERIC_RULES) == (2 * 3, expected)
    assert scan(history, GENERIC_RULES) == (0, expected)

    history += [("c", 1, HEX), ("c", 2, ACCESS)]
    expected |= {("c", 1): ["hex"], ("c", 2): ["access"]}
    assert scan(history, GENERIC_RULES) == (1 * 3, expected)

    updated_rules = [
        *GENERIC_RULES[:2],
        replace(GENERIC_RULES[2], min_length=17),
        SecretRule("word", "gone"),
    ]
    expected = dict.fromkeys(expected, []) | {("a", 2): ["word"], ("c", 2): ["access"]}
    assert scan(history, updated_rules) == (3 * 2, expected)
    assert scan([], DEFAULT_RULES) == (0, {})


def test_span_redaction_matches_per_character_masking(spark):
    rng = random.Random(7)
    rows = []
    for length in (1, 255, 256, 257, 512, 3000, 400_000):
        text = "".join(rng.choices("ab é\n\r\u2028\U0001f600", k=length))
        random_spans = [
            (pos, pos + rng.randint(1, 300))
            for pos in rng.choices(range(length), k=length // 400)
        ]
        boundary_spans = [(pos, pos + 256) for pos in range(0, length, 512)]
        for spans in (
            random_spans,
            boundary_spans,
            [(0, length)],
            [(length - 1, length)],
        ):
            rows.append(
                (len(rows), text, [(start, min(end, length)) for start, end in spans])
            )
    df = spark.createDataFrame(
        rows, "doc_id long, text string, spans array<struct<start: int, end: int>>"
    )
    actual = dict(df.select("doc_id", redact(df.text, df.spans, "#")).collect())
    for doc_id, text, spans in rows:
        masked_chars = list(text)
        for start, end in spans:
            masked_chars[start:end] = "#" * (end - start)
        assert actual[doc_id] == re.sub("#+", "#", "".join(masked_chars))
