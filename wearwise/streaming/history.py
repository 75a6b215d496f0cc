"""Compact the output of previous micro-batches so it can be read from a few directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from wearwise.operators.skew import broadcast_if_small
from wearwise.sources.journal import Journal
from wearwise.sources.tables import create_local_df

FAN_IN = 8


@dataclass(frozen=True)
class CompactedHistory:
    """A compacted projection of a journal that has one segment per micro-batch.

    Compaction is tiered: every eight segments are merged into a copy, as are every eight of those.
    A month of one-minute batches is then read from at most 35 directories. Their paths are derived
    from the batch ID, so the journal is never listed. Compacted rows are sorted by the first column
    to enable Parquet data skipping.
    """

    journal: Journal
    columns: Sequence[str]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.journal.location.spark
        schema = StructType([self.journal.schema[name] for name in self.columns])
        if not paths:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _folder(self, first_id: int, num_batches: int) -> str:
        if num_batches == 1:
            return self.journal.instalment(first_id).path
        compacted_dir = self.journal.location / "_merged" / f"{first_id}+{num_batches}"
        step = num_batches // FAN_IN
        if not compacted_dir.exists():
            paths = [
                self._folder(start, step)
                for start in range(first_id, first_id + num_batches, step)
            ]
            with compacted_dir.publishing() as staging:
                self._read(paths).orderBy(self.columns[0]).write.parquet(staging.path)
        return compacted_dir.path

    def before(self, batch_id: int) -> DataFrame:
        paths, num_batches = [], 1
        while batch_id:
            if batch_id % (num_batches * FAN_IN):
                batch_id -= num_batches
                paths.append(self._folder(batch_id, num_batches))
            else:
                num_batches *= FAN_IN
        return self._read(paths)

    def matching(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from previous batches whose key (the first column) appears in ``df``."""
        key = self.columns[0]
        history_df = self.before(batch_id)
        if batch_id == 0:
            return history_df
        return history_df.join(
            broadcast_if_small(df.select(key).distinct()), key, "left_semi"
        )


def compute_updated_totals(
    batch_totals_df: DataFrame, totals: Journal, batch_id: int
) -> DataFrame:
    """Return updated running totals for the keys in a batch.

    The first column is the key. The second is a row count, so its maximum identifies the latest
    totals for each key.
    """
    if batch_id == 0:
        return batch_totals_df
    key, *counters = batch_totals_df.columns
    history_df = CompactedHistory(totals, batch_totals_df.columns).matching(
        batch_totals_df, batch_id
    )
    latest_df = history_df.groupBy(key).agg(F.max(struct(*counters)).alias("latest"))
    combined_df = batch_totals_df.union(latest_df.select(key, "latest.*"))
    return combined_df.groupBy(key).agg(*(F.sum(name).alias(name) for name in counters))
