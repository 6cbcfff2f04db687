"""Incremental jobs that update stored data without a full refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.analytics.snapshots import update_channel_history, merge_videos
from viewledger.crawl.videos import extract_videos, video_ids
from viewledger.operators.mapping import split_invalid_rows
from viewledger.plans.load import set_aside
from viewledger.plans.staging import read_staged
from viewledger.schemas import CHANNEL_HISTORY, RESPONSES, VIDEOS
from viewledger.session import materialize
from viewledger.sources.csv_files import read_csv
from viewledger.sources.folders import Folder
from viewledger.sources.landing import Landing
from viewledger.sources.video_dataset import append_videos, read_videos, replace_days
from viewledger.sources.warehouse import create_table, replace_rows


def upsert_videos(spark: SparkSession, staged: str, table: str) -> DataFrame:
    """Upsert staged videos into a table by video id and return its rows with their `action`.

    The table is replaced atomically, so an interrupted run loses no data, and the merge is
    idempotent. Rows with a missing id or a value exceeding its column width are quarantined.
    """
    valid_df, rejected_df = split_invalid_rows(
        read_staged(spark, VIDEOS, staged), VIDEOS.widths, ["videoid"]
    )
    create_table(spark, table, VIDEOS.schema, VIDEOS.widths)
    set_aside(rejected_df, table)
    merged_df = materialize(merge_videos(spark.table(table), valid_df))
    replace_rows(merged_df, table)
    return merged_df


def backfill_days(
    spark: SparkSession, staged: str, dataset: str, start: date, end: date
) -> DataFrame:
    """Overwrite a range of daily video partitions with the deduplicated staged rows for those days.

    Returns the full dataset read back from storage. The backfill is idempotent.
    """
    replace_days(read_staged(spark, VIDEOS, staged).distinct(), dataset, start, end)
    return read_videos(spark, dataset)


def append_new_videos(
    spark: SparkSession,
    channel_list: str,
    responses: Landing,
    dataset: str,
    run_folder: str,
    start: date,
    end: date,
    max_videos: int | None = None,
) -> DataFrame:
    """Extract, append and return the videos that are not yet in a dataset.

    The run first checkpoints its videos in `run_folder`. A restart with the same folder appends
    only the checkpointed videos that are still missing, so it neither creates duplicates nor resets
    the `max_videos` limit. Use a new folder for each new run.
    """
    existing_df = (
        None if Folder(spark, dataset).is_empty() else read_videos(spark, dataset)
    )
    checkpoint_path = f"{run_folder}/new_videos"
    is_restart = Folder(spark, checkpoint_path).is_committed()
    if not is_restart:
        channel_ids_df = read_csv(spark, channel_list, ["channelid"])
        responses_df = responses.read(spark, RESPONSES)
        extracted_df = extract_videos(
            channel_ids_df, responses_df, start, end, max_videos, existing_df
        )
        extracted_df.write.parquet(checkpoint_path, mode="overwrite")

    new_df = pending_df = read_videos(spark, checkpoint_path)
    if is_restart and existing_df is not None:
        pending_df = new_df.join(video_ids(existing_df), "videoid", "left_anti")
    append_videos(pending_df, dataset)
    return new_df


def record_channel_snapshot(
    spark: SparkSession, channels: DataFrame, table: str, snapshot: int
) -> DataFrame:
    """Merge a numbered channel snapshot into a history table and return the updated table.

    Snapshots must be applied in order. The latest can be reapplied; older ones raise `ValueError`.
    """
    create_table(spark, table, CHANNEL_HISTORY)
    history_df = spark.table(table)
    latest_snapshot = history_df.agg(F.max("last_snapshot")).first()[0]
    if latest_snapshot is not None and snapshot < latest_snapshot:
        raise ValueError(
            f"{table} already holds snapshot {latest_snapshot}, which is after {snapshot}"
        )
    return replace_rows(update_channel_history(history_df, channels, snapshot), table)
