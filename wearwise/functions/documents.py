"""Typed access to stored JSON documents, built on Spark's VARIANT type.

Accessors return null if a member is missing or has a different JSON type. Values are never coerced:
a quoted number is treated as a string.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearwise.functions.json_text import extract_canonical_json
from wearwise.functions.sql import with_pushdown_barrier

_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-+.0-9E]++|[a-z]++|.'
_STRING_OR_LONG_INTEGER = (
    r'("(?:[^"\\]++|\\.)*+")|(?<![-+.0-9eE])(-?+[0-9])[0-9]{18,}+(?![.eE])'
)


def shortened_column_name(variant_col: str) -> str:
    """Return the name of the helper column that distinguishes huge integers from other numbers."""
    return f"{variant_col}_shortened"


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into a VARIANT column, null unless the input is exactly one JSON object.

    Spark's parser stops after the first value, so the text is wrapped in an array with its own hash
    as a sentinel to detect trailing content. The parser also rejects duplicate keys, where the last
    value should take precedence, so the few rejected inputs are normalized in Python and reparsed.

    Integers wider than 64 bits parse as decimals or doubles, just like fractional numbers. To
    distinguish them, the few affected documents get a copy in ``<output_col>_shortened`` with those
    integers truncated to their first digit.
    """
    wrapped_df = with_pushdown_barrier(
        df,
        _sealed=f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))",
    )
    rejected_json = f"if(_sealed IS NULL, {json_col}, NULL)"
    retried_df = wrapped_df.withColumn(
        "_retry", extract_canonical_json(rejected_json, "")[0]
    )
    document = f"""CASE
        WHEN NOT {json_col} RLIKE r'\\A[ \\t\\r\\n]*+\\{{' THEN NULL
        WHEN _sealed IS NULL THEN try_parse_json(_retry)
        WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col})
            THEN variant_get(_sealed, '$[0]') END"""
    shortened_json = f"regexp_replace(coalesce(_retry, {json_col}), r'{_STRING_OR_LONG_INTEGER}', '$1$2')"
    shortened_doc = f"if({json_col} RLIKE '[-:\\\\s][0-9]{{19}}', try_parse_json({shortened_json}), NULL)"
    parsed_df = with_pushdown_barrier(retried_df, **{output_col: document})
    return parsed_df.selectExpr(
        "*", f"{shortened_doc} AS {shortened_column_name(output_col)}"
    ).drop("_sealed", "_retry")


def json_equals(left: str, right: str) -> str:
    """Compare two ``Member.json`` strings by value. The result is null if either is missing.

    Equal values can differ only in number formatting (100 or 100.0 for 1e2), so strings that are
    not identical are compared token by token.
    """
    tokens = [f"regexp_extract_all({text}, r'{_TOKEN}', 0)" for text in (left, right)]
    same_number = (
        "contains(a || b, '.') AND try_cast(a AS double) = try_cast(b AS double)"
    )
    matches = f"zip_with({tokens[0]}, {tokens[1]}, (a, b) -> coalesce(a = b OR {same_number}, false))"
    return f"({left} = {right} OR NOT array_contains({matches}, false))"


@dataclass(frozen=True)
class Member:
    """A JSON path in a VARIANT column, e.g. ``Member("manifest")["training"]["rows"].integer``."""

    column: str
    path: str = "$"

    def __getitem__(self, key: str) -> "Member":
        return Member(self.column, f"{self.path}.{key}")

    def _as(self, sql_type: str) -> str:
        return f"try_variant_get({self.column}, '{self.path}', '{sql_type}')"

    def _only(self, type_pattern: str, sql_type: str) -> str:
        variant_type = f"schema_of_variant({self._as('variant')})"
        return f"if({variant_type} RLIKE '^(?:{type_pattern})', {self._as(sql_type)}, NULL)"

    @property
    def json(self) -> str:
        """The value as a compact JSON string with sorted keys and normalized escapes."""
        return f"to_json({self._as('variant')})"

    @property
    def string(self) -> str:
        return self._only("STRING", "string")

    @property
    def boolean(self) -> str:
        return self._only("BOOLEAN", "boolean")

    @property
    def integer(self) -> str:
        """An integer literal of any length (no fraction or exponent), cast to double."""
        shortened = Member(
            f"coalesce({shortened_column_name(self.column)}, {self.column})", self.path
        )
        return f"if({shortened._only('BIGINT', 'bigint')} IS NULL, NULL, {self._as('double')})"

    @property
    def number(self) -> str:
        return self._only("BIGINT|DECIMAL|DOUBLE", "double")

    @property
    def numbers(self) -> str:
        """The value as an array of doubles, with null for non-numeric elements."""
        return (
            f"transform({self._as('array<variant>')}, item -> {Member('item').number})"
        )

    @property
    def strings(self) -> str:
        """The value as an array of strings, with null for non-string elements."""
        return (
            f"transform({self._as('array<variant>')}, item -> {Member('item').string})"
        )

    @property
    def members(self) -> str:
        """The JSON object as a map from key to VARIANT."""
        return self._as("map<string, variant>")

    def same_as(self, other: "Member") -> str:
        return json_equals(self.json, other.json)
