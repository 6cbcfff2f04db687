"""Batch and streaming reads of files that an external system writes to a landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, try_element_at
from pyspark.sql.types import StructType

from viewledger.sources.csv_files import READ_OPTIONS

_OPTIONS = {"parquet": {}, "json": {}, "csv": {**READ_OPTIONS, "enforceSchema": False}}
FORMATS = tuple(_OPTIONS)


@dataclass(frozen=True)
class Landing:
    """A directory or glob of Parquet, JSON Lines or CSV files.

    Subdirectories such as `kind=video_search` are treated as partitions, so batch jobs can prune
    the response kinds they do not need. A malformed JSON line is read as a row of nulls instead of
    failing the job; the daily refresh reports their count. Each micro-batch reads at most
    `files_per_batch` files, which limits the reprocessing needed after a failure.

    Unlike staged CSV, landing zone CSV cannot be inspected before reading. The header must list the
    declared columns in order, and each file must use consistent line endings. In CRLF files, a
    quoted CRLF is read as LF.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {self.format!r}"
            )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all files currently in the landing zone."""
        return spark.read.load(self.path, self.format, schema, **_OPTIONS[self.format])

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream incoming files, oldest first, including those with old modification times.

        Spark determines a stream's partition columns at startup, when the directory may be empty.
        Partition discovery is therefore disabled, and a null `kind` is filled from the file path.
        """
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        df = reader.load(self.path, self.format, schema, **_OPTIONS[self.format])
        if "kind" not in df.columns:
            return df
        path_kinds = regexp_extract_all(
            "_metadata.file_path", lit("/kind=([^/]+)(?=/)")
        )
        return df.withColumn(
            "kind", coalesce("kind", try_element_at(path_kinds, lit(-1)))
        )
