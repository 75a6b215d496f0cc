"""Strict JSON parsing and canonical serialization for cases that Spark's parser cannot handle."""

import json
from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr


class JsonNumber(str):
    """A JSON number that preserves its original formatting."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_strict_json(
    text: str, object_pairs_hook: Callable[[list], dict] | None = None
) -> Any:
    """Parse exactly one JSON value, or raise ``ValueError``. Numbers may have any length."""
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
            object_pairs_hook=object_pairs_hook,
        )
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error


def _format_json(value: Any, indent: str) -> str:
    child_indent = indent + "  "
    if isinstance(value, Mapping) and value:
        lines = [
            f"{child_indent}{_format_json(key, child_indent)}: {_format_json(value[key], child_indent)}"
            for key in sorted(value)
        ]
        return "{\n" + ",\n".join(lines) + f"\n{indent}}}"
    if isinstance(value, list | tuple) and value:
        return (
            "[\n"
            + ",\n".join(
                child_indent + _format_json(item, child_indent) for item in value
            )
            + f"\n{indent}]"
        )
    if isinstance(value, JsonNumber):
        return value
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def to_canonical_json(value: Any) -> str:
    """Serialize a value for hashing, with sorted keys, two-space indents and a trailing newline."""
    return _format_json(value, "") + "\n"


def _extract_path(document: Any, path: str | Mapping[str, str]) -> Any:
    if isinstance(path, Mapping):
        return {
            key: _extract_path(document, member_path)
            for key, member_path in path.items()
        }
    for key in filter(None, path.split(".")):
        document = document[key]
    return document


def extract_canonical_json(text: str, *paths: str | Mapping[str, str]) -> Column:
    """Extract the canonical JSON at each path. Missing paths and invalid JSON yield null.

    Each path is either a dotted string or a mapping from output keys to dotted strings. This uses a
    Python UDF because Spark's parser discards number formatting, which affects the hash.
    """

    def serialize_path(document: Any, path: str | Mapping[str, str]) -> bytes | None:
        try:
            return to_canonical_json(_extract_path(document, path)).encode()
        except (ValueError, LookupError, TypeError, RecursionError):
            return None

    def canonicalize(raw_json: str) -> list[bytes | None] | None:
        try:
            document = parse_strict_json(raw_json)
        except ValueError:
            return None
        return [serialize_path(document, path) for path in paths]

    @arrow_udf("array<string>")
    def canonicalize_udf(texts: pa.Array) -> pa.Array:
        results = [
            canonicalize(raw_json) if raw_json else None
            for raw_json in texts.to_pylist()
        ]
        return pa.array(results, pa.list_(pa.string()))

    return canonicalize_udf(expr(text))
