"""Synthetic delivery folders, most with a single deliberate defect."""

import io
import random
import zipfile

from tests.awkward.edits import corrupt_document
from tests.awkward.readings import make_reading
from tests.plain.deliveries import HEADER, Delivery
from tests.plain.documents import to_pretty_json, sha256
from wearwise.readings import SOURCE_COLUMNS

_EDGE_CASE_CELLS = (
    *(
        "",
        "NaN",
        '""',
        '"NaN"',
        "nan",
        " 1",
        "1 ",
        "+1",
        "-0",
        "1.",
        ".5",
        "1e2",
        "1e999",
        "1d",
        "0x1",
        "1_0",
        "١",
    ),
    *(
        "inf",
        "-inf",
        "+inf",
        "Infinity",
        "2147483648",
        "9223372036854775808",
        "2",
        "X",
        "L00001",
    ),
    *(
        '"1"',
        '"a,b"',
        '"a\nb"',
        '"a\r\n\r\nb"',
        '"a""b"',
        '5" pipe',
        '"a"b',
        "a\rb",
        '"open',
        "1,2",
    ),
)
_EDGE_CASE_TIMESTAMPS = (
    *(
        "2025-02-30T00:00:00Z",
        "2024-02-29T23:59:59.123456789Z",
        "2025-01-01T25:00:00Z",
        "0000-01-01T00:00:00Z",
    ),
    *(
        "2025-01-01T00:00:00+00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:60Z",
    ),
)


def archive_of(members: dict[str | zipfile.ZipInfo, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(
                zipfile.ZipInfo(name) if isinstance(name, str) else name, content
            )
    return buffer.getvalue()


def make_valid_csv_rows(rng: random.Random) -> list[list[str]]:
    rows = [
        make_reading(
            n,
            0,
            rng,
            product_type=product_type,
            product_id=f"{product_type}0000{n}",
            machine_failure=n % 2,
        )
        for n, product_type in enumerate("LMHLM")
    ]
    return [
        list(HEADER),
        *([str(row[column]) for column in SOURCE_COLUMNS] for row in rows),
    ]


def to_csv_bytes(grid: list[list[str]], line_ending: str = "\n") -> bytes:
    return "".join(",".join(row) + line_ending for row in grid).encode()


def make_delivery(
    snapshot_id: int, csv: bytes, archive: bytes | None = None, **overrides
) -> Delivery:
    """Build a delivery whose pinned sizes, checksums and provenance match its files."""
    files = {
        "r.zip": archive_of({"r.csv": csv}) if archive is None else archive,
        "r.csv": csv,
    }
    entry = {
        "snapshot_id": snapshot_id,
        "load_stage": "delivered",
        "expected_rows": 5,
        "doi": None,
    }
    entry |= {
        "dataset_name": 'Fräse "Süd" \\ 1',
        "source_url": "https://mill.example/r.zip",
        "license_name": "Open",
    }
    for file_type, name in (("archive", "r.zip"), ("csv", "r.csv")):
        entry |= {
            f"{file_type}_filename": name,
            f"{file_type}_size_bytes": len(files[name]),
            f"{file_type}_sha256": sha256(files[name]),
        }
    delivery = Delivery(entry | overrides, files)
    files["download_metadata.json"] = to_pretty_json(
        delivery.due_provenance("2025-01-31T08:15:00Z")
    ).encode()
    return delivery


def deliveries_to_tables(deliveries: list[Delivery]) -> dict[str, list[dict]]:
    files = [
        {
            "file_path": f"raw/{delivery.id}/{name}",
            "snapshot_id": delivery.id,
            "file_name": name,
            "file_bytes": content,
        }
        for delivery in deliveries
        for name, content in delivery.files.items()
    ]
    return {
        "snapshots": [delivery.entry for delivery in deliveries],
        "snapshot_files": files,
    }


def _make_edge_case_csvs(rng: random.Random) -> list[bytes]:
    csv_rows = make_valid_csv_rows(rng)
    valid_csv, (header, *rows) = to_csv_bytes(csv_rows), csv_rows
    csv_files = [
        *(
            valid_csv,
            valid_csv[:-1],
            valid_csv[:-1] + b"\r",
            valid_csv + b"\xff",
            b"\xe2\x82" + valid_csv,
            valid_csv + b" \n",
            valid_csv + b'""',
        ),
        *(
            b"\xef\xbb\xbf\r\n" + to_csv_bytes(csv_rows, "\r\n\r\n"),
            b"",
            b"\n\r\n",
            b"\xef\xbb\xbf",
            to_csv_bytes([header]),
        ),
        to_csv_bytes([[f'"{cell}"' for cell in row] for row in csv_rows]),
        to_csv_bytes([header, *([cell.split(".")[0] for cell in row] for row in rows)]),
        *(
            to_csv_bytes([header, *body])
            for body in (rows[:4] + rows[:1], rows[:4] + [rows[4][:9]], rows[:2])
        ),
        *(
            to_csv_bytes([invalid_header, *rows])
            for invalid_header in (
                header[::-1],
                header[1:],
                header + ["UDI"],
                header + ['"é,z"', "", "😀", "～"],
            )
        ),
    ]
    for cell in _EDGE_CASE_CELLS:
        for column in (0, 1, 6, 8, 13):
            csv_rows = make_valid_csv_rows(rng)
            csv_rows[rng.randint(1, 5)][column] = cell
            csv_files.append(to_csv_bytes(csv_rows, rng.choice(["\n", "\r\n"])))
    return csv_files


def tables(rng: random.Random) -> dict[str, list[dict]]:
    ids = iter(range(1000, 9000))
    valid_csv = to_csv_bytes(make_valid_csv_rows(rng))
    deliveries = [
        make_delivery(next(ids), csv, expected_rows=rng.choice([5, None]))
        for csv in _make_edge_case_csvs(rng)
    ]
    symlink = zipfile.ZipInfo("r.csv")
    symlink.external_attr = 0o120777 << 16
    valid_zip = archive_of({"r.csv": valid_csv})
    archive_contents = [
        {},
        {"R.csv": valid_csv},
        {"r.csv": valid_csv, "x": b""},
        {"d/r.csv": valid_csv},
        {symlink: valid_csv},
        {"r.csv": valid_csv * 9},
    ]
    archives = [
        b"",
        b"PK",
        valid_zip[:-9],
        valid_zip.replace(b"UDI", b"IDU"),
        *map(archive_of, archive_contents),
    ]
    deliveries += [make_delivery(next(ids), valid_csv, archive) for archive in archives]
    catalog_overrides = [
        {"expected_rows": 6},
        {"load_stage": "loaded"},
        {"csv_size_bytes": -5},
        {"csv_sha256": sha256(valid_csv).upper()},
    ]
    deliveries += [
        make_delivery(next(ids), valid_csv, **overrides)
        for overrides in catalog_overrides
    ]

    def add_delivery_with_file(name: str, make_content) -> None:
        delivery = make_delivery(next(ids), valid_csv)
        delivery.files[name] = make_content(delivery)
        delivery.files = {
            key: content
            for key, content in delivery.files.items()
            if content is not None
        }
        deliveries.append(delivery)

    for name in ("r.zip", "r.csv", "download_metadata.json", "stray.csv"):
        for content in (None, b"", b"\xff{}", valid_csv.swapcase()):
            add_delivery_with_file(name, lambda _: content)
    for timestamp in _EDGE_CASE_TIMESTAMPS:
        add_delivery_with_file(
            "download_metadata.json",
            lambda delivery: to_pretty_json(
                delivery.due_provenance(timestamp)
            ).encode(),
        )
    for _ in range(120):
        add_delivery_with_file(
            "download_metadata.json",
            lambda delivery: corrupt_document(
                delivery.due_provenance("2025-01-31T08:15:00Z"), rng
            ).encode(),
        )
    return deliveries_to_tables(deliveries)
