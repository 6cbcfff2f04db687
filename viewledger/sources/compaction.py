"""Compact the small files that appends create in the daily partitions of a video dataset."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    length,
    regexp_replace,
)

from viewledger.functions.measures import total
from viewledger.schemas import VIDEOS
from viewledger.session import materialize
from viewledger.sources.video_dataset import (
    DAY_PARTITION_COLUMNS,
    STORED_SCHEMA,
    CompactionJournal,
)

ROWS_PER_FILE = 1_000_000


def compact_videos(
    spark: SparkSession, dataset: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each daily partition into the fewest files of at most `rows_per_file` rows.

    Row data is unchanged, and already compacted partitions are skipped. Rows to rewrite are first
    copied to a journal so a restart can finish an interrupted run; until then, other writes are
    rejected. Returns per-day file counts, row counts and control totals, read after compaction.
    """
    journal = CompactionJournal(spark, dataset)
    if journal.is_pending():
        _rewrite_days(spark, dataset, journal)
    _plan_compaction(spark, dataset, rows_per_file).write.parquet(
        journal.rows, mode="overwrite"
    )
    journal.begin()
    _rewrite_days(spark, dataset, journal)

    day = col("publishdate").cast("date").alias("day")
    return (
        _read_stored_rows(spark, dataset)
        .groupBy(day)
        .agg(
            count_distinct("file").alias("files"),
            count("*").alias("row_count"),
            count_distinct("videoid").alias("videos"),
            total("viewcount").alias("views"),
            total(length("title")).alias("title_length"),
        )
    )


def _read_stored_rows(spark: SparkSession, dataset: str) -> DataFrame:
    df = spark.read.schema(STORED_SCHEMA).parquet(dataset)
    return df.select("*", _file_path_column(), "_metadata.row_index")


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _plan_compaction(
    spark: SparkSession, dataset: str, rows_per_file: int
) -> DataFrame:
    """Return the rows of partitions that need compaction, each with its target file number.

    A row's position in its partition is its file's offset plus its row index, which avoids a sort.
    """
    df = _read_stored_rows(spark, dataset)
    # List files separately to include those with no rows.
    listing_df = spark.read.load(
        dataset, "binaryFile", recursiveFileLookup=True
    ).select(_file_path_column())
    row_counts_df = listing_df.join(df.groupBy("file").count(), "file", "left").fillna(
        {"count": 0}
    )

    window = Window.partitionBy(regexp_replace("file", "[^/]*$", ""))
    too_many_files = count("*").over(window) > ceil(
        F.sum("count").over(window) / rows_per_file
    )
    offsets_df = row_counts_df.select(
        "file",
        (F.sum("count").over(window.orderBy("file")) - col("count")).alias("offset"),
        (too_many_files | (F.max("count").over(window) > rows_per_file)).alias(
            "untidy"
        ),
    )
    return df.join(materialize(offsets_df.filter("untidy")), "file").select(
        *STORED_SCHEMA.fieldNames(),
        floor((col("offset") + col("row_index")) / rows_per_file).alias("file_no"),
    )


def _rewrite_days(
    spark: SparkSession, dataset: str, journal: CompactionJournal
) -> None:
    df = spark.read.schema(f"{STORED_SCHEMA.toDDL()}, file_no bigint").parquet(
        journal.rows
    )
    (max_rows,) = (
        df.groupBy(*DAY_PARTITION_COLUMNS, "file_no")
        .count()
        .agg(F.max("count"))
        .first()
    )
    if max_rows:
        output_df = df.repartition(*DAY_PARTITION_COLUMNS, "file_no").select(
            *VIDEOS.columns, *DAY_PARTITION_COLUMNS
        )
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows
        )
        writer.parquet(dataset, "overwrite", list(DAY_PARTITION_COLUMNS))
    journal.end()
    spark.range(0).write.parquet(journal.rows, mode="overwrite")
