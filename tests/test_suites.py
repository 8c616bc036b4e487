"""Tests for data quality suite files and the column catalog generated from them."""

from __future__ import annotations

import pytest
from sensorloom.sources.suites import read_suite
from tests.builders import values

SUITE_YAML_HEADER = "version: 2\nmodels:\n- name: things\n  columns:\n  - name: code\n"


@pytest.fixture
def run(spark, tmp_path):
    rows = [
        ("404", 1),
        ("0404", 2),
        ("on", 3),
        ("true", 3),
        ("1.10", 3),
        ("x", 3),
        (None, 3),
    ]
    df = spark.createDataFrame(rows, "code string, size int")

    def run_suite(yaml_text):
        (tmp_path / "suite.yml").write_text(SUITE_YAML_HEADER + yaml_text)
        report = read_suite(spark, str(tmp_path / "suite.yml")).run({"things": df})
        return values(report, "column_name", "test_name", "failures", "failing_rows")

    return run_suite


def test_accepted_values_are_compared_without_yaml_type_coercion(run):
    results = run("    tests: [accepted_values: {values: [404, on, off, 1.10, x]}]")
    assert results == [("code", "accepted_values", 2, 2)]


def test_resolves_yaml_aliases_and_casts_values_for_numeric_columns(run):
    yaml_text = "    tests: &x [not_null, accepted_values: {values: [1, 02, 404]}]\n  - {name: size, tests: *x}"
    assert run(yaml_text) == [
        ("code", "accepted_values", 5, 5),
        ("code", "not_null", 1, 1),
        ("size", "accepted_values", 1, 5),
        ("size", "not_null", 0, 0),
    ]


def test_column_tests_are_optional(run):
    assert run("    description: What it is\n  - {name: size, tests: [unique]}") == [
        ("size", "unique", 1, 5)
    ]


# These suite files are intentionally invalid.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            f"    tests: [unique]\n---\n{SUITE_YAML_HEADER}    tests: [not_null]",
            "single document",
        ),
        ("    tests: [unique]\n    tests: [not_null]", "key is given twice"),
        ("    tests: [unique, unique]", "check is given twice"),
        ("    tests: [unique]\n  - name: code", "column of things is given twice"),
        ("    test: [unique]", "unknown keys"),
        ("    tests: unique", "Expected a list"),
        (
            "    tests: [{accepted_values: {values: [x]}, pretty: {}}]",
            "Not a known test",
        ),
        ("    tests: [accepted_values: {values: [x], unless: y}]", "Not a known test"),
        ("    tests: [accepted_values: {values: [x, ~]}]", "not null"),
        ("    tests: [accepted_values: {values: [*x]}]", "undefined alias"),
        ("    tests: &x [*x]", "too deeply"),
        ("  - {name: size, tests: [accepted_values: {values: [large]}]}", "no int"),
        (
            "    tests: [unique]\n  - {name: colour, description: Its hue}",
            "has no column",
        ),
        ("    tests: [unique]\n- name: others", "No such models"),
        ("    description: Nothing to check", "no check"),
    ],
)
def test_invalid_suite_raises_value_error(run, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        run(text)
