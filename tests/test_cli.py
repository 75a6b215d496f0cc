import json
import random

import pytest

from tests.awkward import deliveries as made_up
from tests.support import read_parquet_rows, write_table
from wearwise import cli
from wearwise.catalog import JOBS


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_describe_prints_job_output_path(capsys):
    assert cli.main(["describe", "materialize_split"]) == 0
    assert "<out>/split" in capsys.readouterr().out


def test_run_prints_or_saves_report(spark, small_tables, out, capsys):
    command = ["run", "failure_rate_by_type", "--tables", small_tables]
    assert cli.main(command) == cli.main([*command, "--save", out]) == 0
    assert [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ] == read_parquet_rows(out)


@pytest.mark.parametrize(
    ("expected_rows", "outcome", "status"), [(5, "valid", 0), (6, "values", 1)]
)
def test_validate_exit_status_reflects_outcome(
    spark, tmp_path, out, capsys, expected_rows, outcome, status
):
    delivery = made_up.make_delivery(
        1,
        made_up.to_csv_bytes(made_up.make_valid_csv_rows(random.Random(0))),
        expected_rows=expected_rows,
    )
    for name, rows in made_up.deliveries_to_tables([delivery]).items():
        write_table(tmp_path, name, rows)
    assert cli.main(["validate", "--tables", str(tmp_path), "--out", out]) == status
    assert json.loads(capsys.readouterr().out) == {outcome: 1}
