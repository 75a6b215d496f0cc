"""SQL expressions for parsing CSV from a column that holds one whole file per row.

Spark's CSV source infers one schema for all files, renames duplicate headers and repairs malformed
quoting. Ingestion must validate each file independently and exactly as written, so it parses with
native regular expressions instead. A quote is special only at the start of a cell. All quantifiers
are possessive, which keeps matching linear and avoids JVM stack overflows.
"""

from wearwise.functions.sql import matches_fully
from wearwise.readings import Field

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPTIONAL_QUOTES = rf'(?:"{_QUOTED_TEXT}"?+)?+'
_CELL = rf"{_OPTIONAL_QUOTES}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'

_INTEGER = r"[+-]?+[0-9]++"
_FLOAT = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?+inf"

# Ordered from narrowest to widest. A column's inferred type is the widest type among its cells.
CELL_KINDS = ("empty", "integer", "float", "string")
SQL_TYPE_TO_KIND = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "string": "string",
}


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, stripping the BOM and replacing invalid bytes with U+FFFD."""
    without_bom = f"if(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"
    return f"make_valid_utf8(string({without_bom}))"


def first_line(text: str) -> str:
    """Return the first non-empty line, or an empty string if there is none."""
    return rf"regexp_extract({text}, r'\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)', 1)"


def split_records(text: str) -> str:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def has_closed_quotes(record: str) -> str:
    return matches_fully(record, f"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+")


def cells(record: str) -> str:
    """Split a record into unquoted cells without trimming whitespace."""
    raw_cells = (
        f"regexp_extract_all(',' || {record}, r',({_OPTIONAL_QUOTES}[^,]*+)', 1)"
    )
    quoted, suffix = (
        f"""regexp_extract(cell, r'(?s)"({_QUOTED_TEXT})"?+(.*+)', {group})"""
        for group in (1, 2)
    )
    unquoted = (
        f"""if(startswith(cell, '"'), replace({quoted}, '""', '"') || {suffix}, cell)"""
    )
    has_quotes = f"""contains({record}, '"')"""
    return f"if({has_quotes}, transform({raw_cells}, cell -> {unquoted}), split({record}, ','))"


def null_if_missing(cell: str) -> str:
    """Replace an empty or 'NaN' cell with null."""
    return f"if({cell} IN ('', 'NaN'), NULL, {cell})"


def get_cell_or_null(row_cells: str, index: int | str) -> str:
    """Return the cell at ``index``, or null if it is empty, 'NaN' or past the end of the record."""
    return null_if_missing(f"get({row_cells}, {index})")


def infer_cell_kind(cell: str) -> str:
    """Return the ``CELL_KINDS`` index of the narrowest type that fits the cell (0 for null)."""
    return (
        f"CASE WHEN {cell} IS NULL THEN 0 WHEN {matches_fully(cell, _INTEGER)} THEN 1 "
        f"WHEN {matches_fully(cell, _FLOAT)} THEN 2 ELSE 3 END"
    )


def infer_column_kind(values: str, widest_kind: str) -> str:
    """Return the name of the narrowest type that fits an array of non-missing cells.

    All cells must already fit ``widest_kind``. Each check for a narrower type short-circuits on
    the first mismatch, so a valid column usually needs only about one cell checked.
    """
    has_non_float, has_non_integer = (
        f"exists({values}, cell -> NOT {matches_fully('cell', pattern)})"
        for pattern in (_FLOAT, _INTEGER)
    )
    return f"""CASE WHEN size({values}) = 0 THEN 'empty'
        WHEN {widest_kind} = 'string' AND {has_non_float} THEN 'string'
        WHEN {widest_kind} != 'integer' AND {has_non_integer} THEN 'float' ELSE 'integer' END"""


def cast_cell(cell: str, column: Field) -> str:
    """Cast a cell to its column's type, or null. A plain cast would accept padding and suffixes."""
    if column.sql_type == "string":
        return cell
    pattern = _FLOAT if column.sql_type == "double" else _INTEGER
    return f"if({matches_fully(cell, pattern)}, try_cast({cell} AS {column.sql_type}), NULL)"
