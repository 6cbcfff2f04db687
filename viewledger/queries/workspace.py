"""Default settings for the built-in queries, and an isolated workspace for their output."""

import uuid
from datetime import date

from pyspark.sql import SparkSession

from viewledger.operators.mapping import find_column
from viewledger.plans.staging import Staging
from viewledger.schemas import (
    CHANNEL_HEADER,
    CHANNEL_ID_HEADER,
    POPULAR_HEADER,
    STAGED_CHANNELS,
    Table,
)
from viewledger.session import is_local, create_scratch_folder
from viewledger.sources.csv_files import write_csv
from viewledger.sources.exports import Export
from viewledger.sources.folders import Folder
from viewledger.sources.warehouse import create_database, create_table

YEAR_START = date(2023, 8, 11)
YEAR_END = date(2024, 8, 10)
AS_OF = YEAR_END
# Per-channel limit for the default extraction, which takes the year's most recent videos.
MAX_VIDEOS = 5000

_SOURCE_COLUMN_NAMES = {
    "staged_videos": ("ChannelID", "PublishDate", "Title", "VideoID", "ViewCount"),
    "video_details": ("ChannelID", "VideoID", "Title", "Publish_Date", "View_Count"),
    "staged_popular_videos": (
        "channelid",
        "videoid",
        "title",
        "viewcount",
        "publishdate",
    ),
}


class Workspace:
    """A scratch folder in shared storage for staging exported datasets as job inputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.export = Export(spark, data_dir)
        self.root = create_scratch_folder(spark)
        self.staging = Staging(self.path("staging"))

    def path(self, name: str) -> str:
        """Return the path of `name` inside the workspace."""
        return f"{self.root}/{name}"

    def channel_id_csv(self) -> str:
        """Stage the exported channel IDs as CSV and return the path."""
        return self._as_csv(
            "staged_channel_ids", self.staging.channel_ids, CHANNEL_ID_HEADER
        )

    def channel_csv(self) -> str:
        """Stage the exported channels as CSV and return the path."""
        return self._as_csv("staged_channels", self.staging.channels, CHANNEL_HEADER)

    def popular_csv(self) -> str:
        """Stage the exported popular videos as CSV and return the path."""
        return self._as_csv(
            "staged_popular_videos", self.staging.popular, POPULAR_HEADER
        )

    def numbered_channel_csv(self) -> str:
        """Write the channels as CSV with line numbers and schema column names; return the path."""
        header = {name: name for name in STAGED_CHANNELS.fieldNames()}
        return self._as_csv("staged_channels", self.path("numbered_channels"), header)

    def mixed_video_files(self) -> str:
        """Stage all three video datasets in one folder, each with its source's column names."""
        for dataset, column_names in _SOURCE_COLUMN_NAMES.items():
            df = self.export.read(dataset)
            aliased_cols = [
                df[find_column(df.columns, name)].alias(name) for name in column_names
            ]
            df.select(aliased_cols).write.parquet(self.staging.videos, mode="append")
        return self.staging.videos

    def full_staging(self) -> str:
        """Stage the inputs for all three loads and return the staging root."""
        self.channel_csv()
        self.export.read("staged_videos").write.parquet(self.staging.videos)
        self.popular_csv()
        return self.staging.root

    def database(self, *tables: Table) -> str:
        """Create a database with `tables` seeded from the export, and return its name.

        Its files are deleted on application exit; a persistent catalog keeps the empty entry.
        """
        database = f"viewledger_{uuid.uuid4().hex}"
        create_database(self.spark, database, self.path(database))
        for table in tables:
            name = f"{database}.{table.name}"
            export_path = self.export.path(table.name)
            create_table(
                self.spark, name, table.schema, table.widths, starting_rows=export_path
            )
        return database

    def trial_jdbc_url(self) -> str | None:
        """Return an embedded Derby URL in the workspace, or None if tasks cannot share it."""
        derby_path = Folder(self.spark, self.path("derby")).absolute()
        if is_local(self.spark) and derby_path.startswith("file:"):
            return f"jdbc:derby:{derby_path.removeprefix('file:')};create=true"
        return None

    def _as_csv(self, dataset: str, path: str, header: dict[str, str]) -> str:
        write_csv(self.export.read(dataset), path, header)
        return path
