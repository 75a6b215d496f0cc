"""The shared directory where workflow stages store and exchange their outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwise.errors import IntegrityError
from wearwise.operators.runs import RUN_MANIFEST
from wearwise.sources.folders import read_run_folders
from wearwise.sources.journal import Journal
from wearwise.sources.storage import Location
from wearwise.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Workspace:
    root: Location

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def split(self) -> Location:
        return self.root / "split"

    @property
    def ledger(self) -> Journal:
        return Journal(
            self.root / "ledger", StructType.fromDDL(SCHEMAS["holdout_ledger"])
        )

    def ledger_entries(self, before: int | None = None) -> DataFrame:
        """Return the latest ledger entry for each holdout."""
        return self.ledger.latest(["holdout_sha256"], before)

    def run_folder(self, run_id: str) -> Location:
        return self.root / "runs" / run_id

    def run_files(self, run_id: str) -> DataFrame:
        return read_run_folders(self.spark, (self.root / "runs").path, run_id)

    def active_run_id(self) -> str | None:
        pointer_dir = self.root / "active_run"
        file_names = pointer_dir.names()
        return (
            (pointer_dir / file_names[-1]).read_json()["run_id"] if file_names else None
        )

    def activate(self, run_id: str) -> None:
        """Set the active run by adding a numbered pointer file, so none is ever overwritten."""
        pointer_dir = self.root / "active_run"
        if self.active_run_id() != run_id:
            (pointer_dir / f"{len(pointer_dir.names()):09d}.json").publish_json(
                {"run_id": run_id}
            )

    def active_manifest(self) -> dict:
        """Return the active run's manifest. The run may have failed its baseline gate."""
        run_id = self.active_run_id()
        if run_id is None:
            raise IntegrityError(f"No run has been trained in {self.root.path}.")
        manifest = (self.run_folder(run_id) / RUN_MANIFEST.name).read_json()
        if not isinstance(manifest, dict) or manifest.get("run_id") != run_id:
            raise IntegrityError(
                f"The manifest in the folder of run {run_id} is not that run's."
            )
        return manifest
