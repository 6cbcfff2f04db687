"""Publish the eight reports as Parquet files."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from viewledger.analytics import reports
from viewledger.operators.selection import union_all
from viewledger.sources.warehouse import Warehouse, read_consistent_warehouse


def build_reports(
    warehouse: Warehouse, start: date, end: date, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build the eight report DataFrames, keyed by report name."""
    channels, videos, popular = warehouse
    return {
        "report_subscriber_counts": reports.subscriber_counts(channels),
        "report_videos_published": reports.videos_published(channels),
        "report_top_videos": reports.top_videos(popular, channels),
        "report_average_views": reports.average_views(videos, channels),
        "report_monthly_dashboard": reports.monthly_dashboard(
            videos, channels, start, end
        ),
        "report_monthly_change": reports.monthly_change(videos, channels),
        "report_consistent_channels": reports.consistent_channels(
            videos, channels, as_of
        ),
        "report_outlier_videos": reports.outlier_videos(videos, channels),
    }


def publish_reports(
    spark: SparkSession,
    database: str,
    output: str,
    start: date,
    end: date,
    as_of: date | None = None,
) -> DataFrame:
    """Write each report to its own Parquet folder from a consistent snapshot of the database.

    Returns one row per report, with counts computed from the written files. Reading part files in
    name order preserves the report's sort order. Raises `MixedLoadError` without writing anything
    if the tables come from different loads.
    """
    return write_reports(
        build_reports(read_consistent_warehouse(spark, database), start, end, as_of),
        output,
    )


def write_reports(report_dfs: dict[str, DataFrame], output: str) -> DataFrame:
    """Overwrite `<output>/<name>` for each report concurrently, so small jobs use idle cores."""
    with ThreadPoolExecutor(len(report_dfs)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(_write), name, df, output
            )
            for name, df in report_dfs.items()
        ]
    return union_all(future.result() for future in futures)


def _write(name: str, rows: DataFrame, output: str) -> DataFrame:
    rows.write.parquet(f"{output}/{name}", mode="overwrite")
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")
    return written_df.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        count_distinct("channelname").alias("channel_names"),
    )
