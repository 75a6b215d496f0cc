"""Write-once output on any file system accessible to Spark.

Output is written to a hidden staging path and then renamed, so readers never see partial writes.
This requires a file system with atomic renames, such as HDFS or a hierarchical namespace store.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwise.errors import AlreadyPublishedError, IntegrityError
from wearwise.functions.digests import fingerprint
from wearwise.functions.json_text import to_canonical_json
from wearwise.session import run_concurrently, get_checkpoint_dir


@dataclass(frozen=True)
class Location:
    """A file or directory on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._handle)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, excluding hidden and staging paths."""
        statuses = self._files.listStatus(self._handle) if self.exists() else []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def read_text(self) -> str:
        """Read a small text file, such as a manifest."""
        if not self.exists():
            raise IntegrityError(f"{self.path} is missing.")
        stream = self._files.open(self._handle)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def read_json(self) -> Any:
        try:
            return json.loads(self.read_text())
        except ValueError as error:
            raise IntegrityError(f"{self.path} is not JSON.") from error

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a hidden staging location and rename it to this path if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging = (
            Location(self.spark, self._handle.getParent().toString()) / staging_name
        )
        # If another writer publishes the target directory first, the rename nests ours inside it.
        nested_staging = self / staging_name
        try:
            yield staging
            renamed = not self.exists() and self._files.rename(
                staging._handle, self._handle
            )
            if not renamed or nested_staging.exists():
                raise AlreadyPublishedError(
                    f"{self.path} has been written by another job."
                )
        except BaseException:
            for location in (staging, nested_staging):
                if location.exists():
                    self._files.delete(location._handle, True)
            raise

    def write_text(self, text: str) -> None:
        """Write a small text file to a staging location."""
        stream = self._files.create(self._handle, False)
        try:
            self._java("org.apache.commons.io.IOUtils").write(text, stream, "UTF-8")
        finally:
            stream.close()

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each named DataFrame as a Parquet table under a staging location."""
        writes = (
            partial(df.write.parquet, (self / name).path) for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def publish_text(self, text: str) -> None:
        """Write a file idempotently, raising an error if it exists with different content."""
        if not self.exists():
            with self.publishing() as staging:
                staging.write_text(text)
        elif self.read_text() != text:
            raise IntegrityError(
                f"{self.path} exists with other content and is not replaced."
            )

    def publish_json(self, value: Any) -> None:
        self.publish_text(to_canonical_json(value))

    def publish_texts(self, texts: Mapping[str, str], **tables: DataFrame) -> None:
        """Atomically publish a directory of small files. Idempotent, like ``publish_text``.

        ``tables`` are committed with them but not compared on a rerun, so the text files must
        describe the tables' expected contents.
        """
        if not self.exists():
            with self.publishing() as staging:
                staging.write_tables(tables)
                for name, text in texts.items():
                    (staging / name).write_text(text)
        elif changed := [
            name for name, text in texts.items() if (self / name).read_text() != text
        ]:
            raise IntegrityError(
                f"{self.path} holds another {', '.join(changed)} and is not replaced."
            )

    def publish_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Atomically publish tables and read them back. Idempotent, like ``publish_text``."""
        is_rerun = self.exists()
        if not is_rerun:
            with self.publishing() as staging:
                staging.write_tables(tables)
        stored_dfs = {
            name: (self / name).read_table(df.schema) for name, df in tables.items()
        }
        for name, df in tables.items() if is_rerun else ():
            digest_expr = fingerprint(df.columns)
            if (
                df.selectExpr(digest_expr).first()
                != stored_dfs[name].selectExpr(digest_expr).first()
            ):
                raise IntegrityError(
                    f"{(self / name).path} holds other rows and is not replaced."
                )
        return stored_dfs


def output_location(spark: SparkSession, out: str | None, prefix: str) -> Location:
    """Return a job's output location: ``out``, or a unique path in the checkpoint directory."""
    if out is not None:
        return Location(spark, str(out))
    return Location(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary location in the checkpoint directory and delete it on exit."""
    temp_dir = output_location(spark, None, "scratch")
    try:
        yield temp_dir
    finally:
        temp_dir._files.delete(temp_dir._handle, True)
