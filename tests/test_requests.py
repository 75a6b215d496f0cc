import json
from pathlib import Path

from tests.plain.requests import ENVELOPE, validate_requests
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    select_columns,
    read_parquet_rows,
    read_usable_rows,
)
from wearwise.plans.serving import queries


def load_validated_requests(tables):
    return validate_requests(read_input_rows(tables, "predict_requests"))


def test_parse_requests_splits_accepted_and_rejected(spark, tables, out):
    expected = [
        {
            "request_id": request_id,
            "outcome": request.outcome,
            "product_type": request.value("type"),
        }
        | {name: request.value(name) for name in ENVELOPE}
        for request_id, request in load_validated_requests(tables).items()
    ]
    assert_rows_equal(queries.parse_requests(spark, tables, out), expected)

    accepted = [row for row in expected if row["outcome"] == "accepted"]
    columns = ("request_id", "product_type", *ENVELOPE)
    assert_rows_equal(
        select_columns(read_parquet_rows(out, "observations"), *columns),
        select_columns(accepted, *columns),
    )
    rejected = [
        {"request_id": row["request_id"], "reason": row["outcome"]}
        for row in expected
        if row["outcome"] != "accepted"
    ]
    assert_rows_equal(
        select_columns(read_parquet_rows(out, "rejected"), "request_id", "reason"),
        rejected,
    )


def test_field_errors(spark, tables):
    expected = [
        {"request_id": request_id, "field_name": name, "error_kind": kind}
        for request_id, request in load_validated_requests(tables).items()
        for name, kind in request.errors.items()
    ]
    assert_rows_equal(queries.request_field_errors(spark, tables), expected)


def test_envelope_warnings(spark, tables):
    expected = [
        {
            "request_id": request_id,
            "field_name": name,
            "side": side,
            "envelope_min": float(low),
            "envelope_max": float(high),
            "unit": unit,
        }
        for request_id, request in load_validated_requests(tables).items()
        for name, side in request.outside.items()
        for low, high, unit in [ENVELOPE[name]]
    ]
    actual = queries.envelope_abstention(spark, tables).toArrow()
    assert_rows_equal(actual.drop_columns("warning").to_pylist(), expected)
    for row in actual.to_pylist():
        assert all(
            str(part) in row["warning"]
            for part in (row["field_name"], *ENVELOPE[row["field_name"]])
        )


def test_derived_envelope_is_published_as_training_only(spark, small_tables, out):
    queries.envelope_provenance(spark, small_tables, out)
    rows = read_usable_rows(small_tables)
    bounds = {
        name: [agg(row[name] for row in rows) for agg in (min, max)]
        for name in ENVELOPE
    }
    published = json.loads(Path(out, "envelope.json").read_text())
    assert published == {
        "scope": "training_only",
        "rows": len(rows),
        "envelope": bounds,
    }
