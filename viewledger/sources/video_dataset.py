"""The Parquet video dataset, partitioned by publish date as `Year=yyyy/Month=MM/Day=dd`."""

import secrets
from datetime import date
from typing import BinaryIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, dayofmonth, lpad, year
from pyspark.sql.types import StringType, StructField, StructType

from viewledger.functions.times import months_spanned, within_days
from viewledger.operators.mapping import apply_mapping, find_column
from viewledger.operators.selection import union_all
from viewledger.schemas import VIDEOS
from viewledger.session import default_settings
from viewledger.sources.folders import Folder, UnfinishedOutputError
from viewledger.sources.layouts import group_by_layout

DAY_PARTITION_COLUMNS = ("Year", "Month", "Day")
STORED_SCHEMA = StructType(
    [
        *VIDEOS.schema,
        *(StructField(name, StringType()) for name in DAY_PARTITION_COLUMNS),
    ]
)
# Per-file overhead dominates for small day partitions, so AQE must not coalesce them into one task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class CompactionJournal:
    """A hidden dataset directory that stages rows while their day partitions are rewritten."""

    def __init__(self, spark: SparkSession, dataset: str) -> None:
        self._folder = Folder(spark, f"{dataset}/_compaction")
        self.rows = f"{self._folder.path}/rows"

    def begin(self) -> None:
        """Mark the compaction as started. Until it ends, only the journal is guaranteed complete."""
        self._folder.mark(f"begun-{self._ended()}")

    def end(self) -> None:
        """Mark the compaction as finished, with all its partitions fully rewritten."""
        self._folder.mark(f"ended-{self._ended()}")

    def is_pending(self) -> bool:
        """Return whether a compaction has started but not finished."""
        return self._folder.has(f"begun-{self._ended()}")

    def _ended(self) -> int:
        return sum(name.startswith("ended-") for name in self._folder.names())


def write_videos(videos: DataFrame, path: str) -> None:
    """Overwrite the whole dataset. Rows without a date go to Spark's default partition."""
    _write_by_day(videos, path, "overwrite", partitionOverwriteMode="static")


def append_videos(videos: DataFrame, path: str) -> None:
    """Append videos to the dataset without modifying existing files."""
    # Appends share a staging directory by default. A unique attempt ID avoids committing output
    # left there by the completed tasks of a killed append.
    staging_options = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
    }
    _write_by_day(videos, path, "append", **staging_options)


def replace_days(videos: DataFrame, path: str, start: date, end: date) -> None:
    """Overwrite the day partitions from `start` through `end` with the matching `videos`.

    Existing partitions in the range with no matching videos are emptied. Partitions outside the
    range are not read or written.
    """
    spark = videos.sparkSession
    videos = videos.filter(within_days("publishdate", start, end))
    _write_by_day(videos, path, "overwrite", partitionOverwriteMode="dynamic")

    days_df = videos.select(col("publishdate").cast("date")).distinct()
    overwritten_days = {day for (day,) in days_df.collect()}
    empty_df = videos.select(*VIDEOS.columns).limit(0)
    for day, partition_path in _list_day_partitions(spark, path, start, end).items():
        if day not in overwritten_days:
            empty_df.write.parquet(partition_path, mode="overwrite")


def read_videos(spark: SparkSession, path: str) -> DataFrame:
    """Read the five video columns by name from all Parquet files at or under `path`."""
    return spark.read.schema(VIDEOS.schema).parquet(path, recursiveFileLookup=True)


def read_mapped_videos(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files from any writer, mapping each file's schema to the five video columns.

    Column matching ignores case, spaces and underscores. Counts and timestamps stored as strings
    are converted. A missing or ambiguous column in any file raises `ColumnMatchError` immediately,
    whereas a plain Spark read would return nulls.
    """
    layouts = group_by_layout(spark, path, _read_footer_columns)
    if not layouts:
        return spark.createDataFrame([], VIDEOS.schema)
    return union_all(_read_layout(spark, paths, columns) for columns, paths in layouts)


def read_days(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read videos published from `start` through `end`, with zero-padded `year`, `month` and `day`.

    Partition pruning ensures that files outside the range are never opened.
    """
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    in_range = concat_ws("-", *DAY_PARTITION_COLUMNS).between(
        start.isoformat(), end.isoformat()
    )
    partition_columns = [
        col(name).alias(name.lower()) for name in DAY_PARTITION_COLUMNS
    ]
    return df.filter(in_range).select(*VIDEOS.columns, *partition_columns)


def _read_footer_columns(_name: str, file: BinaryIO) -> list[tuple[str, bool]]:
    """Return `(name, is_string)` for each column in the Parquet footer."""
    schema = pq.read_metadata(file).schema
    return [(column.path, column.physical_type == "BYTE_ARRAY") for column in schema]


def _read_layout(
    spark: SparkSession, paths: list[str], columns: list[list]
) -> DataFrame:
    fields = []
    for target in VIDEOS.schema:
        name, is_string = columns[
            find_column([name for name, _ in columns], target.name)
        ]
        fields.append(StructField(name, StringType() if is_string else target.dataType))
    source_df = spark.read.schema(StructType(fields)).parquet(
        *paths, recursiveFileLookup=True
    )
    return apply_mapping(source_df, VIDEOS.schema)


def _write_by_day(videos: DataFrame, path: str, mode: str, **options: str) -> None:
    """Write day partitions, rebalanced so small ones get one file and large ones split by size."""
    if CompactionJournal(videos.sparkSession, path).is_pending():
        raise UnfinishedOutputError(
            f"a compaction of {path} has stopped; run it again first"
        )
    partition_columns = [
        lpad(date_part("publishdate").cast("string"), width, "0").alias(name)
        for name, date_part, width in zip(
            DAY_PARTITION_COLUMNS, (year, F.month, dayofmonth), (4, 2, 2)
        )
    ]
    rebalanced_df = videos.select(*VIDEOS.columns, *partition_columns).hint(
        "rebalance", *DAY_PARTITION_COLUMNS
    )
    with default_settings(videos.sparkSession, _SMALL_PARTITION_SETTINGS):
        rebalanced_df.write.save(
            path, "parquet", mode, list(DAY_PARTITION_COLUMNS), **options
        )


def _list_day_partitions(
    spark: SparkSession, path: str, start: date, end: date
) -> dict[date, str]:
    """Return the existing partition paths from `start` through `end`, keyed by date."""
    partitions = {}
    for month in months_spanned(start, end):
        month_folder = Folder(
            spark, f"{path}/Year={month.year:04d}/Month={month.month:02d}"
        )
        for name in month_folder.names():
            if name.startswith("Day="):
                partitions[month.replace(day=int(name.removeprefix("Day=")))] = (
                    f"{month_folder.path}/{name}"
                )
    return {
        day: partition_path
        for day, partition_path in partitions.items()
        if start <= day <= end
    }
