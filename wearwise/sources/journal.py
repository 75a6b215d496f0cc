"""An append-only Parquet table made of numbered, immutable segments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from wearwise.functions.digests import fingerprint
from wearwise.session import materialize
from wearwise.sources.storage import Location
from wearwise.sources.tables import create_local_df

SEGMENT_COLUMN = "instalment"


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by segment, with each segment committed atomically.

    An upsert appends the changed rows; use ``latest`` to read the current state. Concurrent
    writers that start from the same state pick the same segment number, so one of them fails
    instead of writing duplicates.
    """

    location: Location
    schema: StructType

    def _numbers(self) -> list[int]:
        return [
            int(name.removeprefix(f"{SEGMENT_COLUMN}="))
            for name in self.location.names()
        ]

    def instalment(self, segment_id: int) -> Location:
        return self.location / f"{SEGMENT_COLUMN}={segment_id}"

    def next_number(self) -> int:
        return max(self._numbers(), default=-1) + 1

    def _numbered(self, before: int | None) -> DataFrame:
        schema = StructType([*self.schema, StructField(SEGMENT_COLUMN, LongType())])
        end = self.next_number() if before is None else min(before, self.next_number())
        if end == 0:
            return create_local_df(self.location.spark, [], schema)
        return self.location.read_table(schema).filter(f"{SEGMENT_COLUMN} < {end}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those in segments numbered below ``before``."""
        return self._numbered(before).drop(SEGMENT_COLUMN)

    def latest(self, keys: Sequence[str], before: int | None = None) -> DataFrame:
        """Return the most recently written row for each key."""
        if len(self._numbers()) <= 1:
            return self.read(before)
        latest_row = max_by(struct(*self.schema.names), SEGMENT_COLUMN).alias("newest")
        return self._numbered(before).groupBy(*keys).agg(latest_row).select("newest.*")

    def append(self, df: DataFrame, segment_id: int) -> None:
        with self.instalment(segment_id).publishing() as staging:
            df.select(*self.schema.names).write.parquet(staging.path)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if its segment already exists."""
        if not self.instalment(batch_id).exists():
            self.append(df, batch_id)

    def insert_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table."""
        segment_id = self.next_number()
        self._append_unmatched(df, self.read(segment_id), keys, segment_id)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows that differ from the latest row for their key. Expects one row per key."""
        segment_id = self.next_number()
        self._append_unmatched(
            df, self.latest(keys, segment_id), self.schema.names, segment_id
        )

    def edition(self) -> DataFrame:
        """Read the last segment of a table that ``reissue`` writes as full snapshots."""
        return self.instalment(self.next_number() - 1).read_table(self.schema)

    def reissue(self, df: DataFrame) -> None:
        """Append ``df`` as a full snapshot, unless it matches the current one."""
        segment_id = self.next_number()
        digest_expr = fingerprint(self.schema.names)
        current_digest = (
            self.edition().selectExpr(digest_expr).first() if segment_id else None
        )
        if (
            current_digest is None
            or current_digest != df.selectExpr(digest_expr).first()
        ):
            self.append(df, segment_id)

    def _append_unmatched(
        self,
        df: DataFrame,
        stored_df: DataFrame,
        join_keys: Sequence[str],
        segment_id: int,
    ) -> None:
        if segment_id > 0:
            condition = " AND ".join(
                f"fresh.{column} <=> stored.{column}" for column in join_keys
            )
            stored_keys_df = stored_df.select(*join_keys).distinct().alias("stored")
            df = materialize(
                df.alias("fresh").join(stored_keys_df, expr(condition), "left_anti")
            )
            if df.isEmpty():
                return
        self.append(df, segment_id)
