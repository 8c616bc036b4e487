"""Parse data quality checks and column descriptions from a YAML suite file:

    models:
      - name: stg_telemetry
        columns:
          - name: temperature_c
            description: Degrees Celsius
          - name: status
            tests:
              - not_null
              - accepted_values: {values: [running, idle]}

Parsing is strict because a silently skipped check would let bad data pass. Unknown keys, duplicate keys
and multi-document files are rejected. Non-null scalars are not coerced, so `404` and `on` stay strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from sensorloom.operators.quality import AcceptedValues, Check, NotNull, Suite, Unique
from sensorloom.sources import files

# Guards against recursive YAML aliases. No valid suite is nested this deeply.
_MAX_DEPTH = 12


def read_suite(spark: SparkSession, path: str) -> Suite:
    """Read and validate a suite file. Raises `ValueError` if the suite is invalid."""
    document = _require_mapping(
        _parse_yaml(spark, files.read_text(spark, path)),
        "The suite",
        "models",
        "version",
    )
    checks, descriptions = [], {}
    for model, entry in _index_by_name(
        document.get("models"), "model", "description", "columns"
    ).items():
        columns = _index_by_name(
            entry.get("columns"), f"column of {model}", "description", "tests"
        )
        descriptions[model] = {
            name: _require_string(column.get("description"))
            for name, column in columns.items()
        }
        for name, column in columns.items():
            checks += [
                _parse_check(model, name, test)
                for test in _require_list(column.get("tests"))
            ]
    if not descriptions:
        raise ValueError("The suite lists no model")
    _require_distinct((check.name for check in checks), "check")
    return Suite(checks, descriptions)


def _parse_check(model: str, column: str, test: object) -> Check:
    match test:
        case "not_null":
            return NotNull(f"{model}.{column}.not_null", model, column)
        case "unique":
            return Unique(f"{model}.{column}.unique", model, column)
        case {"accepted_values": {"values": list(values), **options}, **others} if (
            not options | others
        ):
            if not all(isinstance(value, str) for value in values):
                raise ValueError(
                    f"The accepted values of {model}.{column} must be plain and not null"
                )
            return AcceptedValues(
                f"{model}.{column}.accepted_values", model, column, values
            )
    raise ValueError(f"Not a known test of {model}.{column}: {test!r}")


def _index_by_name(entries: object, label: str, *allowed_keys: str) -> dict[str, dict]:
    mappings = [
        _require_mapping(entry, f"A {label}", "name", *allowed_keys)
        for entry in _require_list(entries)
    ]
    if not all(names := [_require_string(entry.get("name")) for entry in mappings]):
        raise ValueError(f"A {label} has no name")
    _require_distinct(names, label)
    return dict(zip(names, mappings))


def _require_mapping(value: object, label: str, *allowed_keys: str) -> dict:
    if not isinstance(value, dict):
        raise ValueError(f"{label} must be a mapping of {', '.join(allowed_keys)}")
    if unknown_keys := sorted(value.keys() - allowed_keys, key=str):
        raise ValueError(f"{label} has unknown keys: {unknown_keys}")
    return value


def _require_list(value: object) -> list:
    if not isinstance(value, list | None):
        raise ValueError(f"Expected a list, not {value!r}")
    return value or []


def _require_string(value: object) -> str | None:
    if not isinstance(value, str | None):
        raise ValueError(f"Expected text, not {value!r}")
    return value


def _require_distinct(names: Iterable[str | None], label: str) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"A {label} is given twice: {duplicates}")


def _parse_yaml(spark: SparkSession, text: str) -> object:
    """Parse a single YAML document, using Spark's bundled SnakeYAML to avoid an extra dependency."""
    try:
        root = spark._jvm.org.yaml.snakeyaml.Yaml().compose(
            spark._jvm.java.io.StringReader(text)
        )
    except Py4JJavaError as error:
        raise ValueError(
            f"Not valid YAML: {error.java_exception.getMessage()}"
        ) from None
    return None if root is None else _convert_yaml_node(root, 0)


def _convert_yaml_node(node: JavaObject, depth: int) -> object:
    if depth > _MAX_DEPTH:
        raise ValueError("The suite is nested too deeply")
    match node.getNodeId().toString():
        case "scalar":
            return (
                None if node.getTag().getValue().endswith(":null") else node.getValue()
            )
        case "sequence":
            return [_convert_yaml_node(item, depth + 1) for item in node.getValue()]
    keys = [
        _require_string(_convert_yaml_node(pair.getKeyNode(), depth + 1))
        for pair in node.getValue()
    ]
    _require_distinct(keys, "key")
    return {
        key: _convert_yaml_node(pair.getValueNode(), depth + 1)
        for key, pair in zip(keys, node.getValue())
    }
