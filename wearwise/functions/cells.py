"""Cell-level SQL predicates. A check that does not apply to the column's type returns ``false``."""

from wearwise.functions.sql import matches_fully
from wearwise.readings import Field, Range


def is_nan(column: Field) -> str:
    return f"isnan({column.name})" if column.sql_type == "double" else "false"


def is_missing(column: Field) -> str:
    """Check whether the value is null or NaN."""
    return f"({column.name} IS NULL OR {is_nan(column)})"


def is_infinite(column: Field) -> str:
    return (
        f"(abs({column.name}) = double('inf'))"
        if column.sql_type == "double"
        else "false"
    )


def is_blank_text(text: str) -> str:
    """Check whether the text is empty or all Unicode whitespace (``trim`` only handles spaces)."""
    return matches_fully(text, r"\p{IsWhite_Space}*+")


def is_blank(column: Field) -> str:
    return is_blank_text(column.name) if column.sql_type == "string" else "false"


def is_out_of_range(column: Field, bounds: Range) -> str:
    """Check for out-of-bounds values, including infinities. NaN counts as missing instead."""
    return f"(NOT {bounds.holds(column.name)} AND NOT {is_nan(column)})"
