"""Shared checkpoint, trigger and state store handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from viewledger.session import default_settings, is_local
from viewledger.sources.landing import Landing

# Any row may still be updated, so state never expires and must be stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for landing zone streaming jobs, with checkpoint and outputs under `root`."""

    source_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream. Aggregations emit only the groups updated in each batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from `transform`. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result. Safe to call from any application while the job runs."""

    def run(self, source: Landing, every: str | None = None) -> DataFrame:
        """Process the files that arrived since the last run and return the result.

        If `every` is set to a trigger interval such as `"1 minute"`, run until the query is stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(source.stream(self.spark, self.source_schema))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _get_state_store_config(self.spark)):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with that batch's aggregates.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. A key is new if all its rows have the same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *aggregates
        )
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for this session.

    Each shuffle partition has its own state store, so local mode uses one per core instead of 200.
    """
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_DEFAULTS | local_config if is_local(spark) else _STATE_DEFAULTS
