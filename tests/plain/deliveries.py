import csv
import io
import math
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime

from tests.plain.documents import load_object, same, sha256
from tests.support import MEASUREMENT_LIMITS, read_input_rows, is_usable
from wearwise.readings import FEATURES, FAILURE_MODES, SOURCE_FIELDS

HEADER = [field.header for field in SOURCE_FIELDS]
INTEGER = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf")
PRODUCT_ID = re.compile(r"[LMH][0-9]{5}")
SQL_TYPE_TO_KIND = {
    "int": "integer",
    "bigint": "integer",
    "double": "float",
    "string": "string",
}


def _split(text: str) -> list[list[str]]:
    """Parse CSV text into rows without treating a lone carriage return as a line ending."""
    masked = re.sub(r"\r(?!\n)", "\ue000", text)
    return [
        [cell.replace("\ue000", "\r") for cell in row]
        for row in csv.reader(io.StringIO(masked, newline=""))
        if row
    ]


def parse_header(content: bytes) -> list[str]:
    lines = [
        line
        for line in re.split(r"\r?\n", content.decode("utf-8-sig", "replace"))
        if line
    ]
    return _split(lines[0])[0] if lines else []


def read_csv(content: bytes) -> str | list[list[str | None]]:
    """Return the records with None for missing cells, or an error code if the file is invalid."""
    try:
        *rows, sentinel_row = _split(content.decode("utf-8-sig") + "\r\nend")
    except UnicodeDecodeError:
        return "unreadable"
    if sentinel_row != ["end"] or not rows or max(map(len, rows)) > len(rows[0]):
        return "unreadable"
    if rows[0] != HEADER:
        return "columns"
    return [
        [None if cell in ("", "NaN") else cell for cell in row + [""] * (14 - len(row))]
        for row in rows[1:]
    ]


def infer_column_kind(rows: list[list], column_index: int) -> str:
    cells = [row[column_index] for row in rows if row[column_index] is not None]
    for kind, pattern in (("integer", INTEGER), ("float", FLOAT)):
        if cells and all(map(pattern.fullmatch, cells)):
            return kind
    return "string" if cells else "empty"


def _cast_cell(cell: str | None, sql_type: str):
    if cell is None or sql_type == "string":
        return cell
    if sql_type == "double":
        return float(cell) if FLOAT.fullmatch(cell) else None
    limit = 2**31 if sql_type == "int" else 2**63
    return (
        int(cell) if INTEGER.fullmatch(cell) and -limit <= int(cell) < limit else None
    )


class Delivery:
    """A snapshot's catalog entry and the files in its folder."""

    def __init__(self, entry: dict, files: dict[str, bytes]) -> None:
        self.entry = entry
        self.files = files
        self.id = entry["snapshot_id"]
        self.archive, self.csv = (
            files.get(entry[f"{kind}_filename"]) for kind in ("archive", "csv")
        )

    def fits(self, kind: str, content: bytes | None) -> bool:
        expected = (self.entry[f"{kind}_size_bytes"], self.entry[f"{kind}_sha256"])
        return content is not None and (len(content), sha256(content)) == expected

    def due_provenance(self, retrieved_at: str) -> dict:
        entry = self.entry
        dataset = {
            "name": entry["dataset_name"],
            "license": {"name": entry["license_name"]},
        }
        return {
            "schema_version": 1,
            "retrieved_at_utc": retrieved_at,
            "dataset": dataset | {key: entry[key] for key in ("source_url", "doi")},
            **{
                kind: {
                    key: entry[f"{kind}_{key}"]
                    for key in ("filename", "size_bytes", "sha256")
                }
                for kind in ("archive", "csv")
            },
        }

    def provenance(self) -> str:
        if "download_metadata.json" not in self.files:
            return "missing"
        try:
            metadata = load_object(self.files["download_metadata.json"].decode())
        except UnicodeDecodeError:
            metadata = None
        if metadata is None:
            return "malformed"
        timestamp = metadata.get("retrieved_at_utc")
        try:
            datetime.fromisoformat(
                re.fullmatch(
                    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?Z", timestamp, re.ASCII
                )[1]
            )
        except (TypeError, ValueError):
            return "timestamp"
        return "ok" if same(metadata, self.due_provenance(timestamp)) else "mismatch"

    def intake(self) -> str:
        if not self.fits("archive", self.archive):
            return "archive_missing" if self.archive is None else "archive_mismatch"
        try:
            with zipfile.ZipFile(io.BytesIO(self.archive)) as archive:
                members = [
                    (m.filename, m.external_attr >> 28 == 0o12)
                    for m in archive.infolist()
                ]
                if members != [(self.entry["csv_filename"], False)]:
                    return "wrong_members"
                return (
                    "extracted"
                    if self.fits("csv", archive.read(members[0][0]))
                    else "csv_mismatch"
                )
        except zipfile.BadZipFile:
            return "not_zip"

    def load_outcome(self) -> str:
        result = read_csv(self.csv) if self.fits("csv", self.csv) else "mismatch"
        return result if isinstance(result, str) else "loaded"

    def typed_rows(self) -> list[dict]:
        rows = []
        for record_number, cells in enumerate(
            read_csv(self.csv) if self.load_outcome() == "loaded" else [], start=1
        ):
            values = {
                field.name: _cast_cell(cell, field.sql_type)
                for field, cell in zip(SOURCE_FIELDS, cells)
            }
            unparsed_count = list(values.values()).count(None) - cells.count(None)
            rows.append(
                {
                    "snapshot_id": self.id,
                    "record_number": record_number,
                    **values,
                    "unparsed_cells": unparsed_count,
                }
            )
        return rows

    def _has_valid_values(self, rows: list[dict]) -> bool:
        raw_rows = read_csv(self.csv)
        return (
            self.entry["expected_rows"] in (None, len(rows))
            and all(None not in row.values() and is_usable(row) for row in rows)
            and all(
                infer_column_kind(raw_rows, i) == SQL_TYPE_TO_KIND[field.sql_type]
                for i, field in enumerate(SOURCE_FIELDS)
            )
            and all(row[mode] in (0, 1) for row in rows for mode in FAILURE_MODES)
            and all(
                row["udi"] > 0
                and re.fullmatch(row["product_type"] + "[0-9]{5}", row["product_id"])
                for row in rows
            )
            and [
                len({row[name] for row in rows})
                for name in ("machine_failure", "product_type", "udi", "product_id")
            ]
            == [2, 3, len(rows), len(rows)]
        )

    def validation(self) -> dict:
        rows, outcome = self.typed_rows(), self.load_outcome()
        if (
            outcome == "mismatch"
            or not self.fits("archive", self.archive)
            or self.provenance() != "ok"
        ):
            outcome = "integrity"
        elif outcome == "loaded":
            outcome = "valid" if self._has_valid_values(rows) else "values"
        rows = rows if outcome == "valid" else []
        summary = {
            "row_count": len(rows),
            "failures": sum(row["machine_failure"] for row in rows),
            "duplicate_feature_rows": len(rows)
            - len({tuple(row[name] for name in FEATURES) for row in rows}),
            "mode_disagreements": sum(
                row["machine_failure"] != max(row[mode] for mode in FAILURE_MODES)
                for row in rows
            ),
        }
        return {
            "snapshot_id": self.id,
            "outcome": outcome,
            **(summary if rows else dict.fromkeys(summary)),
        }

    def _broken_rules(self) -> Iterator[tuple]:
        rows = self.typed_rows()
        raw_rows = read_csv(self.csv)
        if self.entry["expected_rows"] is not None:
            yield "row_count", "*", abs(len(rows) - self.entry["expected_rows"])
        distinct_rows = {
            tuple(row[field.name] for field in SOURCE_FIELDS) for row in rows
        }
        yield "duplicate_rows", "*", len(rows) - len(distinct_rows)
        products = [(row["product_type"], row["product_id"] or "") for row in rows]
        yield "type_prefix", "product_type", sum(
            t != pid[0] for t, pid in products if t and pid
        )
        yield "product_id_format", "product_id", sum(
            not PRODUCT_ID.fullmatch(pid) for _, pid in products
        )
        for i, (name, sql_type, _) in enumerate(SOURCE_FIELDS):
            values = [row[name] for row in rows if row[name] is not None]
            missing = [row[i] for row in raw_rows].count(None)
            kind = infer_column_kind(raw_rows, i)
            distinct_values = sorted(set(map(str, values)))
            yield "missing_cells", name, missing
            yield "unparsed_cells", name, len(rows) - missing - len(values)
            yield "column_type", name, int(kind != SQL_TYPE_TO_KIND[sql_type]), [kind]
            yield "blank_strings", name, sum(str(value).isspace() for value in values)
            yield "infinite_values", name, sum(
                value in (math.inf, -math.inf) for value in values
            )
            if name in MEASUREMENT_LIMITS and values:
                low, high = MEASUREMENT_LIMITS[name]
                out_of_range = sum(not low <= value <= high for value in values)
                yield "out_of_range", name, out_of_range, [], float(min(values)), float(
                    max(values)
                )
            if name == "product_type":
                yield "type_set", name, len(set(values) ^ set("LMH")), distinct_values
            if name in ("machine_failure", *FAILURE_MODES):
                yield "non_binary", name, sum(
                    value not in (0, 1) for value in values
                ), distinct_values
            if name == "machine_failure":
                yield "both_classes", name, len({0, 1} - set(values)), distinct_values
            if name in ("udi", "product_id"):
                yield f"{name}_repeats", name, len(values) - len(set(values))
            if name == "udi":
                yield "udi_not_positive", name, sum(value <= 0 for value in values)

    def explanation(self) -> list[dict]:
        defaults = {"observed_values": [], "observed_min": None, "observed_max": None}
        columns = ("rule_name", "column_name", "violations", *defaults)
        outcome = self.validation()["outcome"]
        outcome_checks = [(outcome, "*", int(outcome != "valid"))]
        checks = self._broken_rules() if outcome == "values" else outcome_checks
        return [
            {"snapshot_id": self.id} | defaults | dict(zip(columns, check))
            for check in checks
            if check[2]
        ]


def read_all(tables_dir: str, delivered_only: bool = True) -> list[Delivery]:
    files_by_snapshot = {}
    for file in read_input_rows(tables_dir, "snapshot_files"):
        files_by_snapshot.setdefault(file["snapshot_id"], {})[file["file_name"]] = file[
            "file_bytes"
        ]
    entries = [
        entry
        for entry in read_input_rows(tables_dir, "snapshots")
        if entry["load_stage"] == "delivered" or not delivered_only
    ]
    return [
        Delivery(entry, files_by_snapshot.get(entry["snapshot_id"], {}))
        for entry in entries
    ]
