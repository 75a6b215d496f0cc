"""Column-level validation of CSV records against the value rules of the source contract.

Each file is already a single row, so validation needs no shuffle. The rules are defined once and
applied over an array of column specs, which keeps the query plan small. Typed values are stored as
canonical strings, so equal values have equal string representations.
"""

from pyspark.sql import DataFrame

from wearwise.functions import cells, csv_text
from wearwise.functions.sql import with_pushdown_barrier, is_in, literal, named_struct
from wearwise.readings import PRODUCT_ID_PATTERN, SOURCE_CONTRACT, Field

WHOLE_FILE = "*"

_CONTRACT = SOURCE_CONTRACT


def violation_sql(
    rule: str, count: str = "1", column: str = literal(WHOLE_FILE), **observed: str
) -> str:
    """Build SQL for a struct with a rule's violation count and observed values for one column."""
    observed_defaults = {
        "observed_min": "double(NULL)",
        "observed_max": "double(NULL)",
        "observed_values": "CAST(array() AS array<string>)",
    }
    base_fields = {
        "rule_name": rule,
        "column_name": column,
        "violations": f"bigint({count})",
    }
    return named_struct(**base_fields, **observed_defaults | observed)


def _column_spec_sql(index: int, column: Field) -> str:
    low, high = _CONTRACT.ranges.get(column.name, (None, None))
    return named_struct(
        place=str(index),
        name=literal(column.name),
        sql_type=literal(column.sql_type),
        kind=literal(csv_text.SQL_TYPE_TO_KIND[column.sql_type]),
        low=f"double({literal(low)})",
        high=f"double({literal(high)})",
    )


_COLUMN_SPECS = f"array({', '.join(_column_spec_sql(*indexed_field) for indexed_field in enumerate(_CONTRACT.fields))})"


def _count(items: str, condition: str) -> str:
    return f"size(filter({items}, item -> {condition}))"


def _field_value_sql(name: str) -> str:
    return f"item[{_CONTRACT.columns.index(name)}]"


def _canonical_cell_sql() -> str:
    numeric_fields = {
        column.sql_type: column
        for column in _CONTRACT.fields
        if column.sql_type != "string"
    }
    # Adding zero normalizes -0.0 to 0.0.
    branches = " ".join(
        f"WHEN {literal(sql_type)} THEN string({csv_text.cast_cell('cell', column)} + 0)"
        for sql_type, column in numeric_fields.items()
    )
    parsed = (
        f"CASE spec.sql_type {branches} ELSE {csv_text.null_if_missing('cell')} END"
    )
    # Fast path: nearly half of all cells are 0/1 flags, which are already canonical.
    return f"if(cell IN ('0', '1') AND spec.kind != 'float', cell, {parsed})"


def _column_violations_sql() -> list[str]:
    """Build the SQL checks for a ``field`` struct (spec, non-missing cells, non-null values)."""
    name, values = "field.spec.name", "field.values"
    numeric_values = f"CAST({values} AS array<double>)"
    distinct_values = f"array_distinct({values})"
    unparsed_count = f"size(field.present) - size({values})"
    observed_values = f"sort_array({distinct_values})"
    compatible_kind = f"if({unparsed_count} = 0, field.spec.kind, 'string')"
    inferred_kind = csv_text.infer_column_kind("field.present", compatible_kind)
    types = literal(_CONTRACT.categories)
    classes = literal(["0", "1"])

    def build_check(
        rule_name: str, count: str, condition: str = "true", **observed: str
    ) -> str:
        violation = violation_sql(rule_name, count, name, **observed)
        return f"if({condition} AND {count} > 0, {violation}, NULL)"

    return [
        build_check("'missing_cells'", "size(typed) - size(field.present)"),
        build_check("'unparsed_cells'", unparsed_count),
        build_check(
            "'column_type'",
            f"int({inferred_kind} != field.spec.kind)",
            observed_values=f"array({inferred_kind})",
        ),
        build_check(
            "'blank_strings'",
            _count(values, cells.is_blank_text("item")),
            "field.spec.kind = 'string'",
        ),
        build_check(
            "'infinite_values'",
            _count(values, "endswith(item, 'Infinity')"),
            "field.spec.kind = 'float'",
        ),
        build_check(
            "'out_of_range'",
            _count(numeric_values, "item < field.spec.low OR item > field.spec.high"),
            "field.spec.low IS NOT NULL",
            observed_min=f"array_min({numeric_values})",
            observed_max=f"array_max({numeric_values})",
        ),
        build_check(
            "'type_set'",
            f"size(array_except({values}, {types})) + size(array_except({types}, {values}))",
            is_in(name, [_CONTRACT.category]),
            observed_values=observed_values,
        ),
        build_check(
            "'non_binary'",
            _count(values, f"NOT array_contains({classes}, item)"),
            is_in(name, _CONTRACT.binary_columns),
            observed_values=observed_values,
        ),
        build_check(
            "'both_classes'",
            f"size(array_except({classes}, {values}))",
            is_in(name, [_CONTRACT.label]),
            observed_values=observed_values,
        ),
        build_check(
            f"{name} || '_repeats'",
            f"size({values}) - size({distinct_values})",
            is_in(name, _CONTRACT.identifiers),
        ),
        build_check(
            "'udi_not_positive'", _count(numeric_values, "item <= 0"), f"{name} = 'udi'"
        ),
        build_check(
            "'product_id_format'",
            "size(typed) - " + _count(values, f"item RLIKE r'{PRODUCT_ID_PATTERN}'"),
            f"{name} = 'product_id'",
        ),
    ]


def _repeats(key: str) -> str:
    return f"size(typed) - size(array_distinct(transform(typed, item -> {key})))"


def _duplicate_rows_sql() -> str:
    """Build SQL that counts duplicates, comparing full rows only if the first identifier repeats."""
    row_json = f"to_json(array({', '.join(map(_field_value_sql, _CONTRACT.columns))}))"
    return f"if({_repeats(_field_value_sql(_CONTRACT.identifiers[0]))} = 0, 0, {_repeats(row_json)})"


def validate_values(parsed_df: DataFrame) -> DataFrame:
    """Replace each file's ``records`` with ``value_violations`` and ``summary`` columns.

    Both are null for an unreadable file. The summary is only meaningful for a file without
    violations. The input must have an ``expected_rows`` column.
    """
    typed_line = (
        f"zip_with({_COLUMN_SPECS}, line, (spec, cell) -> {_canonical_cell_sql()})"
    )
    raw_cells = "transform(records, line -> get(line, spec.place))"
    field = named_struct(
        spec="spec",
        present=f"filter({raw_cells}, cell -> {csv_text.null_if_missing('cell')} IS NOT NULL)",
        values="array_compact(transform(typed, line -> line[spec.place]))",
    )
    column_checks = (
        f"transform(fields, field -> array({', '.join(_column_violations_sql())}))"
    )
    has_wrong_prefix = f"{_field_value_sql(_CONTRACT.category)} != left({_field_value_sql('product_id')}, 1)"
    row_checks = [
        violation_sql("'row_count'", "abs(size(typed) - expected_rows)"),
        violation_sql("'duplicate_rows'", _duplicate_rows_sql()),
        violation_sql(
            "'type_prefix'",
            _count("typed", has_wrong_prefix),
            literal(_CONTRACT.category),
        ),
    ]
    all_checks = f"array({', '.join(row_checks)}) || flatten({column_checks})"
    label = _field_value_sql(_CONTRACT.label)
    failure_modes = ", ".join(map(_field_value_sql, _CONTRACT.flags))
    features = ", ".join(map(_field_value_sql, _CONTRACT.features))
    summary = {
        "row_count": "size(typed)",
        "failures": _count("typed", f"{label} = '1'"),
        "duplicate_feature_rows": _repeats(f"concat_ws(',', {features})"),
        "mode_disagreements": _count("typed", f"{label} != greatest({failure_modes})"),
    }
    output_exprs = {
        "value_violations": f"filter({all_checks}, one -> one.violations > 0)",
        "summary": named_struct(
            **{name: f"bigint({sql})" for name, sql in summary.items()}
        ),
    }
    df = with_pushdown_barrier(
        parsed_df, typed=f"transform(records, line -> {typed_line})"
    )
    df = with_pushdown_barrier(
        df, fields=f"transform({_COLUMN_SPECS}, spec -> {field})"
    )
    df = with_pushdown_barrier(
        df, **{k: f"if(typed IS NULL, NULL, {sql})" for k, sql in output_exprs.items()}
    )
    return df.drop("records", "typed", "fields")
