"""Read export folders, which store each dataset as a Parquet table named `<dataset>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.sources.landing import Landing
from viewledger.sources.warehouse import Warehouse

DATASETS = {
    "channel_handles": schemas.HANDLES,
    "api_responses": schemas.RESPONSES,
    "staged_channel_ids": schemas.STAGED_CHANNEL_IDS,
    "staged_channels": schemas.STAGED_CHANNELS,
    "staged_videos": schemas.VIDEOS.schema,
    "staged_popular_videos": schemas.STAGED_POPULAR_VIDEOS,
    **{table.name: table.schema for table in schemas.WAREHOUSE_TABLES},
}


class Export:
    """Read-only access to the datasets of an export, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, dataset: str) -> str:
        """Return the path to a dataset's Parquet file or folder."""
        return f"{self.folder}/{dataset}.parquet"

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset with its declared schema."""
        return self.spark.read.schema(DATASETS[dataset]).parquet(self.path(dataset))

    def landing(self, dataset: str) -> Landing:
        """Return a dataset as a landing zone. Uses a glob, as streams reject single-file paths."""
        return Landing(f"{self.folder}/{{{dataset}.parquet}}")

    def warehouse(self) -> Warehouse:
        """Read the three warehouse tables."""
        return Warehouse(*[self.read(table.name) for table in schemas.WAREHOUSE_TABLES])
