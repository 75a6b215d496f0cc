"""Header validation, type inference and parsing for CSV files in the ``file_bytes`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearwise.functions import csv_text
from wearwise.functions.sql import (
    all_of,
    with_pushdown_barrier,
    explode_structs,
    first_matching_label,
    count_true,
    literal,
    to_named_columns,
    named_struct,
)
from wearwise.readings import TableContract


def _expected_headers_sql(contract: TableContract) -> str:
    return literal([column.header for column in contract.fields])


def check_headers(files_df: DataFrame, contract: TableContract) -> DataFrame:
    """Report how each file's first line differs from the header defined by the contract."""
    expected = _expected_headers_sql(contract)
    header_line = csv_text.first_line(csv_text.decode_utf8("file_bytes"))
    missing = f"array_except({expected}, names)"
    unexpected = f"array_except(names, {expected})"
    check_cols = to_named_columns(
        column_count="size(names)",
        missing_columns=f"sort_array({missing})",
        unexpected_columns=f"sort_array({unexpected})",
        has_repeats="size(array_distinct(names)) < size(names)",
        wrong_order=f"size({missing}) + size({unexpected}) = 0 AND names != {expected}",
        header_ok=f"names = {expected}",
    )
    return (
        files_df.select("file_path", *to_named_columns(line=header_line))
        .select(
            "file_path",
            *to_named_columns(
                names=f"if(line = '', array(), {csv_text.cells('line')})"
            ),
        )
        .select("file_path", *check_cols)
    )


def read_files(
    files_df: DataFrame, contract: TableContract, trusted: str = "true"
) -> DataFrame:
    """Replace ``file_bytes`` with ``csv_fault`` and ``records``, each data record's parsed cells.

    ``csv_fault`` is 'unreadable', 'columns' or null, and ``records`` is null whenever it is set.
    Files for which the ``trusted`` predicate is not true are marked unreadable without parsing.
    """
    passthrough_cols = [column for column in files_df.columns if column != "file_bytes"]
    text_expr = (
        f"if(({trusted}) AND is_valid_utf8(string(file_bytes)), "
        f"{csv_text.decode_utf8('file_bytes')}, NULL)"
    )
    lines_df = with_pushdown_barrier(files_df, lines=csv_text.split_records(text_expr))
    cells_df = with_pushdown_barrier(
        lines_df, grid=f"transform(lines, line -> {csv_text.cells('line')})"
    )
    is_readable = all_of(
        csv_text.has_closed_quotes("try_element_at(lines, -1)"),
        "forall(grid, cells -> size(cells) <= size(get(grid, 0)))",
    )
    error_expr = first_matching_label(
        {
            "unreadable": f"NOT {is_readable}",
            "columns": f"get(grid, 0) != {_expected_headers_sql(contract)}",
        }
    )
    return with_pushdown_barrier(cells_df, csv_fault=error_expr).selectExpr(
        *passthrough_cols,
        "csv_fault",
        "if(csv_fault IS NULL, slice(grid, 2, size(grid)), NULL) AS records",
    )


def explode_text_records(
    parsed_df: DataFrame,
    key_cols: Sequence[str],
    contract: TableContract,
    outer: bool = False,
) -> DataFrame:
    """Explode valid files into one row per data record, with a string column per field.

    Missing cells are null. With ``outer``, a file without records gets one row whose
    ``record_number`` is null.
    """
    cell_exprs = {
        c.name: csv_text.get_cell_or_null("cells", index)
        for index, c in enumerate(contract.fields)
    }
    explode_fn = "posexplode_outer" if outer else "posexplode"
    exploded_df = parsed_df.selectExpr(
        *key_cols, f"{explode_fn}(records) AS (place, cells)"
    )
    return exploded_df.select(
        *key_cols, *to_named_columns(record_number="place + 1L", **cell_exprs)
    )


def build_cast_expressions(contract: TableContract) -> dict[str, str]:
    """Build SQL that casts each field from ``explode_text_records`` to its declared type."""
    return {
        column.name: csv_text.cast_cell(column.name, column)
        for column in contract.fields
    }


def explode_typed_records(
    parsed_df: DataFrame, key_cols: Sequence[str], contract: TableContract
) -> DataFrame:
    """Cast ``explode_text_records`` to declared types. Failed casts become null and are counted."""
    non_null_count = count_true(f"{name} IS NOT NULL" for name in contract.columns)
    return (
        explode_text_records(parsed_df, key_cols, contract)
        .select(
            *key_cols,
            "record_number",
            *to_named_columns(
                **build_cast_expressions(contract), filled_as_text=non_null_count
            ),
        )
        .selectExpr(
            *key_cols,
            "record_number",
            *contract.columns,
            f"filled_as_text - {non_null_count} AS unparsed_cells",
        )
    )


def infer_types(files_df: DataFrame, contract: TableContract) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each valid file."""

    def build_profile_expr(index: int) -> str:
        column = contract.fields[index]
        cell = csv_text.get_cell_or_null("cells", index)
        return named_struct(
            column_name=literal(column.name),
            missing_cells=f"count(cells) - count({cell})",
            inferred_type=f"{literal(csv_text.CELL_KINDS)}[max({csv_text.infer_cell_kind(cell)})]",
            expected_type=literal(csv_text.SQL_TYPE_TO_KIND[column.sql_type]),
        )

    profile_exprs = {
        name: build_profile_expr(index) for index, name in enumerate(contract.columns)
    }
    return (
        read_files(files_df, contract)
        .filter("csv_fault IS NULL")
        .selectExpr("file_path", "explode_outer(records) AS cells")
        .groupBy("file_path")
        .agg(*to_named_columns(**profile_exprs))
        .select("file_path", explode_structs(profile_exprs))
        .selectExpr("*", "inferred_type = expected_type AS type_ok")
    )
