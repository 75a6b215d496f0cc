import random
from pathlib import Path

import pytest

from tests.awkward import deliveries as made_up
from tests.awkward.readings import make_reading
from tests.support import assert_rows_equal, get_file_states, select_columns
from wearwise.errors import AlreadyPublishedError, ContractError, IntegrityError
from wearwise.operators import deliveries
from wearwise.readings import SOURCE_COLUMNS, SOURCE_CONTRACT
from wearwise.sources import folders
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location, output_location
from wearwise.sources.tables import SCHEMAS, create_local_df


def make_key_value_df(spark, **values):
    return create_local_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        "key string, value int",
    )


def test_publish_texts_is_idempotent_and_rejects_overwrites(spark, out):
    location = Location(spark, out)
    location.publish_texts({"a.txt": "größe", "b.txt": "2"})
    before = get_file_states(out)
    location.publish_texts({"a.txt": "größe", "b.txt": "2"})
    with pytest.raises(IntegrityError, match="another b.txt"):
        location.publish_texts({"a.txt": "größe", "b.txt": "3"})
    with pytest.raises(IntegrityError, match="other content"):
        (location / "a.txt").publish_text("")
    assert get_file_states(out) == before


def test_publish_tables_is_idempotent_and_rejects_overwrites(spark, out):
    Location(spark, out).publish_tables(rows=make_key_value_df(spark, a=1, b=None))
    before = get_file_states(out)
    Location(spark, out).publish_tables(rows=make_key_value_df(spark, b=None, a=1))
    with pytest.raises(IntegrityError, match="other rows"):
        Location(spark, out).publish_tables(rows=make_key_value_df(spark, a=1, b=0))
    assert get_file_states(out) == before


def test_upsert_appends_only_changed_rows(spark, out):
    journal = Journal(Location(spark, out), make_key_value_df(spark).schema)
    assert journal.read().isEmpty()
    journal.upsert(make_key_value_df(spark, a=1, b=None), ["key"])
    journal.upsert(make_key_value_df(spark, a=2, b=None), ["key"])
    journal.insert_absent(make_key_value_df(spark, a=3, c=3), ["key"])
    assert dict(journal.latest(["key"]).collect()) == {"a": 2, "b": None, "c": 3}
    assert dict(journal.latest(["key"], before=1).collect()) == {"a": 1, "b": None}
    assert journal.read().count() == 4


def test_conflicting_concurrent_append_is_rejected(spark, out):
    journal = Journal(Location(spark, out), make_key_value_df(spark).schema)
    sequence_number = journal.next_number()
    journal.append(make_key_value_df(spark, first=1), sequence_number)
    before = get_file_states(out)
    with pytest.raises(AlreadyPublishedError):
        journal.append(make_key_value_df(spark, second=2), sequence_number)
    assert get_file_states(out) == before


def test_output_location_defaults_to_unique_path_under_checkpoint_dir(spark):
    first, second = (output_location(spark, None, "trial").path for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_snapshot_folder_audit_reports_unpinned_files(spark, tmp_path):
    delivery = made_up.make_delivery(
        12, made_up.to_csv_bytes(made_up.make_valid_csv_rows(random.Random(0)))
    )
    (tmp_path / "12").mkdir()
    for name, content in (delivery.files | {"a note.txt": b"stray"}).items():
        (tmp_path / "12" / name).write_bytes(content)
    catalog_df = create_local_df(spark, [delivery.entry], SCHEMAS["snapshots"])
    errors_df = deliveries.find_integrity_errors(
        catalog_df, folders.read_snapshot_folders(spark, str(tmp_path))
    )
    assert [
        (error.snapshot_id, error.file_name, error.problem)
        for error in errors_df.collect()
    ] == [(12, "a note.txt", "unpinned")]


def test_csv_round_trip(spark, out):
    rng = random.Random(0)
    rows = [make_reading(i, 1, rng) for i in range(50)]
    rows[3] |= {"product_id": ' L,"1" ', "torque_nm": None, "air_temperature_k": 1e-7}
    folders.write_csv(
        create_local_df(spark, rows, SCHEMAS["source_rows"]),
        Location(spark, out),
        SOURCE_CONTRACT,
    )
    assert_rows_equal(
        folders.read_csv(spark, out), select_columns(rows, *SOURCE_COLUMNS)
    )


def test_read_csv_rejects_missing_file_empty_file_and_invalid_header(spark, tmp_path):
    header, *rows = made_up.make_valid_csv_rows(random.Random(0))
    Path(tmp_path, "empty.csv").touch()
    Path(tmp_path, "reversed.csv").write_bytes(
        made_up.to_csv_bytes([header[::-1], *rows])
    )
    for name in ("absent.csv", "empty.csv"):
        with pytest.raises(ContractError):
            folders.read_csv(spark, str(tmp_path / name))
    with pytest.raises(Exception, match="header does not conform"):
        folders.read_csv(spark, str(tmp_path / "reversed.csv")).collect()
