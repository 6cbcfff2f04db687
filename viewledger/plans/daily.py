"""Daily pipelines: extract responses to staging, load staging into tables, or run both.

Steps run sequentially, and a failure stops the remaining steps. Every step fully overwrites its
output, so each pipeline is idempotent and can be rerun after a failure at any point.
"""

import logging
import uuid
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from viewledger.crawl.health import crawl_problems
from viewledger.functions.measures import total
from viewledger.operators.selection import union_all
from viewledger.plans import extract, load
from viewledger.plans.intake import split_by_kind
from viewledger.plans.staging import Staging, read_staged
from viewledger.schemas import RESPONSES, WAREHOUSE_TABLES
from viewledger.sources.csv_files import read_csv
from viewledger.sources.folders import Folder
from viewledger.sources.landing import Landing
from viewledger.sources.video_dataset import read_videos
from viewledger.sources.warehouse import Warehouse, create_tables, read_warehouse

log = logging.getLogger(__name__)


class UnfitCrawlError(RuntimeError):
    """The crawl is too incomplete to refresh the warehouse; `problems` lists the reasons."""

    def __init__(self, problems: list[str]) -> None:
        super().__init__("the crawl is unfit: " + "; ".join(problems))
        self.problems = problems


def run_extractions(
    spark: SparkSession,
    handles: DataFrame,
    responses: Landing,
    staging_root: str,
    start: date,
    end: date,
    max_videos: int | None = None,
    run_id: str | None = None,
) -> None:
    """Stage channel ids, channels, videos and popular videos in dependency order.

    A restart with the same `run_id` resumes at that run's first incomplete step.
    Without a `run_id`, every step runs.
    """
    staging = Staging(staging_root)
    stage_videos = partial(
        extract.stage_videos, start=start, end=end, max_videos=max_videos
    )
    steps = [
        (extract.stage_channel_ids, handles, staging.channel_ids),
        (extract.stage_channels, staging.channel_ids, staging.channels),
        (stage_videos, staging.channels, staging.videos),
        (extract.stage_popular_videos, staging.channels, staging.popular),
    ]
    # The completion marker is stored in the output folder, so overwriting the data also clears it.
    marker = run_id and f"_RUN_{quote(run_id, safe='')}"
    resuming = bool(marker)
    for job, source, output in steps:
        folder = Folder(spark, output)
        resuming = resuming and folder.has(marker)
        if resuming:
            log.info("run %s has already staged %s", run_id, output)
            continue
        job(spark, source, responses, output)
        if marker:
            folder.mark(marker)
        log.info("staged %s", output)


def summarize_staging(spark: SparkSession, staging_root: str) -> DataFrame:
    """Summarize the four staged outputs for each resolved channel."""
    staging = Staging(staging_root)
    outputs = {
        "ids": read_csv(spark, staging.channel_ids, ["channelid"]),
        "channels": read_csv(spark, staging.channels, ["channelid", "channelname"]),
        "videos": read_videos(spark, staging.videos).select("channelid", "viewcount"),
        "popular": read_csv(spark, staging.popular, ["channelid"]),
    }
    tagged_dfs = [df.withColumn("output", lit(name)) for name, df in outputs.items()]
    row_counts = {name: count_if(col("output") == name) for name in outputs}
    summary_df = (
        union_all(tagged_dfs, allow_missing_columns=True)
        .groupBy("channelid")
        .agg(
            row_counts["ids"].alias("handles"),
            (row_counts["channels"] > 0).alias("has_details"),
            F.max("channelname").alias("channelname"),
            row_counts["videos"].alias("videos"),
            row_counts["popular"].alias("popular_rows"),
            total("viewcount").alias("views"),
        )
    )
    return summary_df.filter(col("channelid").isNotNull() & (col("handles") > 0))


def run_loads(spark: SparkSession, staging_root: str, database: str) -> DataFrame:
    """Load channels, videos and popular videos, and reconcile the staged row counts per table."""
    staged_dfs = _load_in_order(spark, Staging(staging_root), database)
    return union_all(
        load.account_for_load(df, table_spec, f"{database}.{table_spec.name}")
        for df, table_spec in zip(staged_dfs, WAREHOUSE_TABLES)
    )


def _load_in_order(
    spark: SparkSession, staging: Staging, database: str
) -> list[DataFrame]:
    """Load the three tables with a shared load id and return the staged DataFrame for each."""
    create_tables(spark, database)
    staged_dfs, load_id = [], uuid.uuid4().hex
    for table_spec in WAREHOUSE_TABLES:
        staged_dfs.append(read_staged(spark, table_spec, staging.source_of(table_spec)))
        load.load_rows(
            staged_dfs[-1], table_spec, f"{database}.{table_spec.name}", load_id
        )
        log.info("loaded %s.%s", database, table_spec.name)
    return staged_dfs


def refresh_warehouse(
    spark: SparkSession,
    handles: DataFrame,
    responses: Landing,
    staging_root: str,
    database: str,
    start: date,
    end: date,
    max_videos: int | None = None,
    run_id: str | None = None,
) -> Warehouse:
    """Validate the crawl, stage all four outputs, and only then overwrite the three tables.

    Responses are partitioned by kind in one scan, so later steps read only the kinds they need.
    An incomplete crawl raises `UnfitCrawlError` before any staged file or table is written.
    """
    with split_by_kind(spark, responses) as partitioned:
        if problems := crawl_problems(partitioned.read(spark, RESPONSES)):
            raise UnfitCrawlError(problems)
        run_extractions(
            spark, handles, partitioned, staging_root, start, end, max_videos, run_id
        )
    _load_in_order(spark, Staging(staging_root), database)
    return read_warehouse(spark, database)
