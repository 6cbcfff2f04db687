"""Idempotent Parquet sinks for micro-batches.

Each batch writes to its own directory, named by batch ID, so a replay overwrites the previous
attempt instead of creating duplicates. A batch that reads stored rows passes its own ID as
`before`, so it sees the same rows on every attempt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from viewledger.functions.ordering import highest_first
from viewledger.operators.selection import first_row_per_group, union_all
from viewledger.sources.folders import Folder

_BATCH_PARTITION_PREFIX = "batch="


class BatchPartitionedTable:
    """An append-only Parquet table with one `batch=<id>` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema_ddl)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition, overwriting any previous attempt."""
        df.to(self.schema).write.parquet(self.folder(batch_id).path, mode="overwrite")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs, oldest first. Only the latest batch can be uncommitted."""
        names = Folder(self.spark, self.path).names()
        all_ids = sorted(
            int(name[len(_BATCH_PARTITION_PREFIX) :])
            for name in names
            if name.startswith(_BATCH_PARTITION_PREFIX)
        )
        ids = [batch_id for batch_id in all_ids if before is None or batch_id < before]
        while ids and not self.folder(ids[-1]).is_committed():
            ids.pop()
        return ids

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        return self.read_batches(self.batch_ids(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the batches with the given IDs."""
        paths = [
            f"{self.path}/{_BATCH_PARTITION_PREFIX}{batch_id}" for batch_id in batch_ids
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can prune it and dependent joins.
        return df if paths else df.limit(0)

    def folder(self, batch_id: int) -> Folder:
        """Return the partition directory for a batch."""
        return Folder(self.spark, f"{self.path}/{_BATCH_PARTITION_PREFIX}{batch_id}")


class TimePartitionedLog:
    """An append-only log that uses tiered compaction to keep reads to a few files as it grows.

    Rows are partitioned by `period`, a number that increases with time, so filtering on that column
    prunes partitions. Every `fan_in` batches are also compacted into one segment, every `fan_in`
    such segments into a larger one, and so on. Segment paths are derived from the batch ID without
    listing directories, so every batch must call `append`, even if it is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        period: Column,
        fan_in: int = 4,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema_ddl}, period bigint")
        self.period = period
        self.fan_in = fan_in

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return its rows as stored."""
        end_id, num_batches = batch_id + 1, 1
        self._write(df.withColumn("period", self.period), batch_id, num_batches)
        while end_id % (num_merged := num_batches * self.fan_in) == 0:
            segments = [
                self._run(start_id, num_batches)
                for start_id in range(end_id - num_merged, end_id, num_batches)
            ]
            self._write(union_all(segments), end_id - num_merged, num_merged)
            num_batches = num_merged
        return self._run(batch_id, 1)

    def read(self, before: int) -> DataFrame:
        """Read all batches with an ID less than `before`, including the `period` column."""
        segments = [self.spark.read.schema(self.schema).parquet().limit(0)]
        end_id = before
        num_batches = 1
        while end_id:
            if end_id % (num_batches * self.fan_in):
                end_id -= num_batches
                segments.append(self._run(end_id, num_batches))
            else:
                num_batches *= self.fan_in
        return union_all(segments)

    def _write(self, df: DataFrame, start_id: int, num_batches: int) -> None:
        rebalanced_df = df.to(self.schema).hint("rebalance", "period")
        rebalanced_df.write.parquet(
            self._folder(start_id, num_batches), "overwrite", "period"
        )

    def _run(self, start_id: int, num_batches: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._folder(start_id, num_batches)
        )

    def _folder(self, start_id: int, num_batches: int) -> str:
        return f"{self.path}/batches-{start_id}-{start_id + num_batches - 1}"


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts and deletes by key.

    A batch writes only changed rows, so its cost does not grow with the table; reads select the
    latest row per key. If `version` is given, the row with the highest value in that column is
    selected, regardless of arrival order. Once at least `min_batches` change batches accumulate and
    total at least half the size of the latest snapshot, they are compacted into a new snapshot.
    Later batches no longer read the superseded files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        version: str = "_batch",
        min_batches: int = 16,
    ) -> None:
        storage_ddl = f"{schema_ddl}, deleted boolean, _batch bigint"
        self.changes = BatchPartitionedTable(spark, f"{path}/changes", storage_ddl)
        self.snapshots = BatchPartitionedTable(spark, f"{path}/snapshots", storage_ddl)
        self.keys = keys
        self.version = version
        self.min_batches = min_batches

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows, deleting keys whose optional `deleted` column is true."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", lit(False))
        self.changes.write(changes_df.withColumn("_batch", lit(batch_id)), batch_id)

        snapshot_ids = self.snapshots.batch_ids(before=batch_id)[-1:]
        change_ids = self._batches_after(snapshot_ids, before=batch_id + 1)
        if len(change_ids) >= self.min_batches:
            snapshot_bytes = sum(
                self.snapshots.folder(snapshot_id).size()
                for snapshot_id in snapshot_ids
            )
            if (
                2
                * sum(self.changes.folder(change_id).size() for change_id in change_ids)
                >= snapshot_bytes
            ):
                self.snapshots.write(self._fold(snapshot_ids, change_ids), batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state before a batch; `matching` filters it by key."""
        snapshot_ids = self.snapshots.batch_ids(before)[-1:]
        df = self._fold(
            snapshot_ids, self._batches_after(snapshot_ids, before), matching
        )
        return df.drop("deleted", "_batch")

    def _batches_after(self, snapshot_ids: list[int], before: int | None) -> list[int]:
        return [
            change_id
            for change_id in self.changes.batch_ids(before)
            if not snapshot_ids or change_id > snapshot_ids[0]
        ]

    def _fold(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = self.snapshots.read_batches(snapshot_ids).unionByName(
            self.changes.read_batches(change_ids)
        )
        if matching is not None:
            df = df.join(matching, list(self.keys), "left_semi")
        return first_row_per_group(df, self.keys, [highest_first(self.version)]).filter(
            ~col("deleted")
        )
