"""Pivot training run files into one row per run and build the run registry from them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearwise.functions.documents import Member, shortened_column_name, with_parsed_json
from wearwise.functions.json_text import extract_canonical_json
from wearwise.functions.sql import first_matching_label, is_in, to_named_columns


class RunFile(NamedTuple):
    """A file a run directory may contain, and the columns ``pivot_run_files`` derives from it."""

    name: str

    @property
    def stem(self) -> str:
        return self.name.split(".")[0]

    @property
    def sha256(self) -> str:
        """Name of the file's hash column. Receipts record the hash under the same name."""
        return f"{self.stem}_sha256"

    @property
    def document(self) -> Member:
        return Member(self.stem)


RUN_MANIFEST = RunFile("run_manifest.json")
CV_RESULTS = RunFile("cv_results.json")
THRESHOLD_SELECTION = RunFile("threshold_selection.json")
SELECTION_REPORT = RunFile("selection_report.md")
ARTIFACT_MANIFEST = RunFile("artifact_manifest.json")
MODEL = RunFile("model.txt")
FINAL_EVALUATION = RunFile("final_evaluation.json")
FINAL_REPORT = RunFile("final_report.md")

SELECTION_FILES = (CV_RESULTS, THRESHOLD_SELECTION, SELECTION_REPORT)
# Files pinned by an evaluation and its ledger entry, so the selection cannot change afterwards.
FROZEN_FILES = (RUN_MANIFEST, *SELECTION_FILES)

# Version keys for a serving runtime: its interpreter and two libraries.
INTERPRETER = "runtime"
SOFTWARE = (INTERPRETER, "frames", "learner")

RUN_ID_LENGTH = 16
# Fields of the JSON object hashed to produce the run ID, mapped to their paths in the manifest.
RUN_IDENTITY = {
    "configuration_sha256": "configuration_sha256",
    "fold_plan_sha256": "fold_plan_sha256",
    "schema_version": "schema_version",
    "training_sha256": "training.sha256",
    "versions": "versions",
}


def _matches_files_sql(*files: RunFile) -> str:
    return is_in("file_name", [file.name for file in files])


def parse_run_documents(run_files: DataFrame, file: RunFile) -> DataFrame:
    """Parse the given file of each run into ``document``, which is null if not a JSON object."""
    return with_parsed_json(
        run_files.filter(_matches_files_sql(file)), "file_text", "document"
    ).drop("file_text")


def pivot_run_files(
    run_files: DataFrame,
    files_to_parse: Sequence[RunFile],
    files_to_hash: Sequence[RunFile] = (),
) -> DataFrame:
    """Pivot run files into one row per run, using one scan and one shuffle.

    Each row has a hash for every requested file (null if the file is missing) and a document for
    every parsed file. Only a fixed number of hashes and documents is shuffled per run.
    """
    hashed_df = run_files.select(
        "run_id",
        "snapshot_id",
        "file_name",
        *to_named_columns(
            text=f"if({_matches_files_sql(*files_to_parse)}, file_text, NULL)",
            sha256=f"if({_matches_files_sql(*files_to_parse, *files_to_hash)}, sha2(file_text, 256), NULL)",
        ),
    )
    document_aggs = {
        name: f"any_value(if({_matches_files_sql(file)}, {source}, NULL), true)"
        for file in files_to_parse
        for name, source in [
            (file.stem, "document"),
            (shortened_column_name(file.stem), shortened_column_name("document")),
        ]
    }
    hash_aggs = {
        file.sha256: f"max(if({_matches_files_sql(file)}, sha256, NULL))"
        for file in (*files_to_parse, *files_to_hash)
    }
    manifest_text = f"max(if({_matches_files_sql(RUN_MANIFEST)}, text, NULL))"
    return (
        with_parsed_json(hashed_df, "text", "document")
        .groupBy("run_id")
        .agg(
            *to_named_columns(
                snapshot_id="min(snapshot_id)",
                **document_aggs,
                **hash_aggs,
                manifest_text=manifest_text,
            )
        )
    )


def with_recomputed_identity(runs: DataFrame) -> DataFrame:
    """Add the expected configuration hash and run ID to the output of ``pivot_run_files``."""
    canonical_df = runs.withColumn(
        "parts", extract_canonical_json("manifest_text", "configuration", RUN_IDENTITY)
    )
    expected_cols = to_named_columns(
        due_configuration_sha256="sha2(parts[0], 256)",
        due_run_id=f"left(sha2(parts[1], 256), {RUN_ID_LENGTH})",
    )
    return canonical_df.select("*", *expected_cols).drop("parts")


def build_registrations(run_files: DataFrame) -> DataFrame:
    """Return one row per run manifest. ``refusal`` is why it cannot be registered, or null."""
    manifest = Member("document")
    gate_passed = manifest["baseline_gate_passed"].boolean
    refusal_reason = first_matching_label(
        {
            "not_a_json_object": "document IS NULL",
            "other_run_id": f"NOT {manifest['run_id'].string} <=> run_id",
            "no_gate_result": f"{gate_passed} IS NULL",
        }
    )
    return parse_run_documents(run_files, RUN_MANIFEST).select(
        "run_id",
        "snapshot_id",
        "modified_at",
        *to_named_columns(gate_passed=gate_passed, refusal=refusal_reason),
    )


def get_active_runs(registered_runs: DataFrame) -> DataFrame:
    """Return the latest run for each snapshot. A newer run becomes active even if it failed the
    baseline gate, so a stale model is never served as if it were current."""
    agg_cols = to_named_columns(
        run_count="count(*)",
        passed_runs="count_if(gate_passed)",
        latest="max(struct(modified_at, run_id, gate_passed))",
    )
    return (
        registered_runs.groupBy("snapshot_id")
        .agg(*agg_cols)
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.run_id AS active_run_id",
            "latest.modified_at AS activated_at",
            "latest.gate_passed",
        )
    )
