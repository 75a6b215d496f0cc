"""Command-line interface. See ``python -m wearwise --help`` for usage.

Results are written to stdout as JSON lines. The exit code is 0 on success, and 1 if a job aborts
or a snapshot is invalid.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wearwise.catalog import JOBS
from wearwise.errors import WearwiseError
from wearwise.plans.intake.queries import validate_snapshots
from wearwise.plans.workflow import STAGES, Workflow
from wearwise.plans.workspace import Workspace
from wearwise.session import build_session
from wearwise.sources.storage import Location
from wearwise.streaming.runner import TriggerConfig


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str), flush=True)


def _validate_command(spark: SparkSession, options: argparse.Namespace) -> int:
    validation_df = validate_snapshots(spark, options.tables, options.out)
    outcome_counts = dict(validation_df.groupBy("outcome").count().collect())
    _print_json(outcome_counts)
    return 0 if outcome_counts.keys() <= {"valid"} else 1


def _workflow_command(spark: SparkSession, options: argparse.Namespace) -> int:
    workflow = Workflow(
        options.tables, Workspace(Location(spark, options.out)), options.spend_holdout
    )
    for stage, metrics in workflow.run([options.stage] if options.stage else STAGES):
        _print_json({"stage": stage, **metrics})
    return 0


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.name]
    available_kwargs = {
        "out": options.out,
        "confirmed": options.spend_holdout,
        "use_active_run": options.active_run,
        "pace": TriggerConfig(interval=options.every),
    }
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        options.tables,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in job_params
        },
    )
    if options.save:
        with Location(spark, options.save).publishing() as staging:
            result_df.write.parquet(staging.path)
    else:
        for row in result_df.take(options.show):
            _print_json(row.asDict(recursive=True))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearwise", description=sys.modules["wearwise"].__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and report")
    describe = subparsers.add_parser(
        "describe", help="say what one job or report returns and writes"
    )
    describe.add_argument("name", choices=JOBS, metavar="NAME")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=name != "run", help="folder to publish in and resume from"
        )
        if name != "validate":
            subparser.add_argument(
                "--spend-holdout",
                action="store_true",
                help="allow the one final evaluation",
            )
        return subparser

    add_command(
        "validate",
        _validate_command,
        "check the delivered snapshots; fail if any is invalid",
    )
    workflow = add_command(
        "workflow", _workflow_command, "go from source rows to decisions"
    )
    workflow.add_argument("--stage", choices=STAGES, help="run only this stage")
    run = add_command("run", _run_command, "run one job or report")
    run.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the command 'list'"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the whole result here as Parquet"
    )
    run.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to print without --save"
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, e.g. '1 minute'",
    )
    run.add_argument(
        "--active-run",
        action="store_true",
        help="score with the evaluated active run in --out",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    if options.command == "describe":
        print(inspect.getdoc(JOBS[options.name]))
        return 0
    try:
        return options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (WearwiseError, PySparkException) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
