"""Helpers for building Spark SQL expressions from lists of columns and rules."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: Any) -> str:
    """Format a Python scalar or sequence as SQL. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, aliased by keyword."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def is_in(value: str, members: Iterable[Any]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``members`` is empty."""
    in_list = ", ".join(map(literal, members))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches_fully(text: str, pattern: str) -> str:
    """Match all of ``text`` against ``pattern``. Unlike ``$``, do not ignore a trailing newline."""
    return f"({text} RLIKE r'\\A(?:{pattern})\\z')"


def all_of(*conditions: str) -> str:
    """Combine conditions with ``AND``, treating null as false."""
    return f"coalesce({' AND '.join(f'({c})' for c in conditions) or 'true'}, false)"


def any_of(*conditions: str) -> str:
    """Combine conditions with ``OR``, treating null as false."""
    return f"coalesce({' OR '.join(f'({c})' for c in conditions) or 'false'}, false)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true."""
    return f"({' + '.join(f'if({c}, 1, 0)' for c in conditions) or '0'})"


def total(value: str) -> str:
    """Build a ``sum`` aggregate that returns 0 instead of null for empty input."""
    return f"coalesce(sum({value}), 0)"


def first_matching_label(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {sql} THEN {literal(label)}" for label, sql in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matching_labels(cases: Mapping[str, str]) -> str:
    """Build an array of the labels of all true conditions, preserving their order."""
    labels = ", ".join(
        f"if({sql}, {literal(label)}, '')" for label, sql in cases.items()
    )
    return f"array_remove(array({labels}), '')"


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    struct_args = ", ".join(f"{literal(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({struct_args})"


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return expr(f"inline(array({', '.join(structs)}))")


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown.

    When Spark pushes a filter below a projection, it inlines the column's expression at every
    reference. Generator output is not inlined, so work such as parsing runs only once per row.
    """
    return rows.select("*", explode_structs([named_struct(**expressions)]))
