"""The staging area, written by the extraction jobs and read by the load jobs."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from viewledger.operators.mapping import apply_mapping
from viewledger.schemas import CHANNELS, POPULAR_VIDEOS, VIDEOS, Table
from viewledger.sources.csv_files import read_csv
from viewledger.sources.folders import Folder
from viewledger.sources.video_dataset import read_mapped_videos


@dataclass(frozen=True)
class Staging:
    """Paths of the four staged outputs under one root, shared by writers and readers."""

    root: str

    def source_of(self, table_spec: Table) -> str:
        """Return the staging path that a warehouse table is loaded from."""
        return posixpath.join(self.root, table_spec.name)

    @property
    def channel_ids(self) -> str:
        return posixpath.join(self.root, "channel_ids")

    @property
    def channels(self) -> str:
        return self.source_of(CHANNELS)

    @property
    def videos(self) -> str:
        return self.source_of(VIDEOS)

    @property
    def popular(self) -> str:
        return self.source_of(POPULAR_VIDEOS)


def read_staged(spark: SparkSession, table_spec: Table, path: str) -> DataFrame:
    """Read all staged rows for a table and map them to its schema.

    Videos are staged as Parquet, the other two tables as CSV. Partial output from an interrupted
    extraction raises `UnfinishedOutputError`, so that loading it cannot empty a table.
    """
    if table_spec is VIDEOS:
        Folder(spark, path).require_finished()
        return read_mapped_videos(spark, path)
    return apply_mapping(
        _check_unterminated_quotes(read_csv(spark, path, table_spec.columns)),
        table_spec.schema,
    )


def _check_unterminated_quotes(raw_df: DataFrame) -> DataFrame:
    """Fail on an unterminated quote in the last field, the only error the CSV parser misses.

    That field is a count or a timestamp, so it is malformed if it contains an entire later record.
    """
    last_column = raw_df.columns[-1]
    has_embedded_record = col(last_column).rlike(
        rf"\n(?:[^,\n]*,){{{len(raw_df.columns) - 1}}}"
    )
    error = raise_error(
        f"an unclosed quote in {last_column} runs over the following records"
    )
    return raw_df.withColumn(
        last_column, when(has_embedded_record, error).otherwise(col(last_column))
    )
