"""Parsing of request bodies into per-field JSON literals.

Request validation is stricter than Spark's JSON parsers: duplicate keys and trailing content are
distinct errors, 1500.0 is not an integer, and integers may have any length. Nearly all bodies are
flat objects with the expected keys and take a regex fast path in the JVM. The rest fall back to
Python's parser. Both paths produce the same literals, so they share one set of validation rules.
"""

import json
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wearwise.functions.json_text import JsonNumber, parse_strict_json
from wearwise.functions.sql import all_of, with_pushdown_barrier

_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf'{_NUMBER}|"\w*+"|true|false|null'

_SPLIT_DDL = "struct<fault: string, literals: array<string>, extra_keys: array<string>>"
_SPLIT_TYPE = pa.struct(
    {
        "fault": pa.string(),
        "literals": pa.list_(pa.string()),
        "extra_keys": pa.list_(pa.string()),
    }
)


def _as_literal(value: Any) -> str:
    if isinstance(value, dict | list):
        return "{}"
    return value if isinstance(value, JsonNumber) else json.dumps(value)


def _split(body: str, keys: Sequence[str]) -> dict[str, Any]:
    duplicate_flags = []

    def build_object(pairs: list) -> dict:
        members = dict(pairs)
        duplicate_flags.append(len(members) < len(pairs))
        return members

    try:
        value = parse_strict_json(body, build_object)
    except ValueError:
        return {"fault": "malformed"}
    if any(duplicate_flags):
        return {"fault": "duplicate_key"}
    if not isinstance(value, dict):
        return {"fault": "invalid"}
    return {
        "literals": [_as_literal(value[key]) if key in value else None for key in keys],
        # An escaped key may contain an unpaired surrogate, which UTF-8 cannot encode.
        "extra_keys": [
            key.encode(errors="replace") for key in value if key not in keys
        ],
    }


def _extract_flat_literals(body: str, keys: Sequence[str]) -> str:
    """Extract each key's literal from a flat object of ``len(keys)`` members; '' if unmatched."""
    member = "|".join(f'{key}"{_SPACE}:{_SPACE}({_SCALAR})' for key in keys)
    members = (
        rf'(?:(?:\A{_SPACE}\{{|(?!\A),){_SPACE}"(?:{member}){_SPACE}){{{len(keys)}}}'
    )
    pattern = rf"\A(?:{members}\}}{_SPACE}\z|(?s:.*+))"
    replacement = ",".join(f"${group}" for group in range(1, len(keys) + 1))
    return f"split(regexp_replace({body}, r'{pattern}', '{replacement}'), ',')"


def with_json_literals(
    df: DataFrame, body: str, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Parse the JSON column ``body`` and add ``fault``, ``literals`` and ``extra_keys`` columns.

    ``fault`` is 'too_large', 'malformed', 'duplicate_key' or 'invalid' (not a JSON object). When it
    is null, ``literals`` holds the JSON text for each of ``keys`` (null for missing keys) and
    ``extra_keys`` lists any unexpected keys.
    """

    @arrow_udf(_SPLIT_DDL)
    def parse_fallback_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_split(b, keys) if b else None for b in bodies.to_pylist()], _SPLIT_TYPE
        )

    too_large = f"octet_length({body}) > {max_bytes}"
    # If the member count matches and every key is present, there are no duplicate or extra keys.
    is_fast_path = all_of("NOT array_contains(_literals, '')")
    return (
        with_pushdown_barrier(
            df, _literals=f"if({too_large}, NULL, {_extract_flat_literals(body, keys)})"
        )
        .selectExpr("*", f"{is_fast_path} AS _usual")
        .withColumn(
            "_split",
            parse_fallback_udf(expr(f"if(_usual OR {too_large}, NULL, {body})")),
        )
        .selectExpr(
            *df.columns,
            f"""CASE WHEN _usual THEN NULL WHEN {too_large} THEN 'too_large'
                WHEN _split IS NULL THEN 'malformed' ELSE _split.fault END AS fault""",
            "if(_usual, _literals, _split.literals) AS literals",
            "if(_usual, array(), _split.extra_keys) AS extra_keys",
        )
    )
