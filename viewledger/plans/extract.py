"""The four extraction jobs. Each reads landed responses and overwrites one staged output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.crawl.channels import extract_channels, resolve_handles
from viewledger.crawl.popular import extract_popular
from viewledger.crawl.videos import extract_videos
from viewledger.schemas import (
    CHANNEL_HEADER,
    CHANNEL_ID_HEADER,
    POPULAR_HEADER,
    RESPONSES,
)
from viewledger.sources.csv_files import read_csv, write_csv
from viewledger.sources.landing import Landing
from viewledger.sources.video_dataset import write_videos


def stage_channel_ids(
    spark: SparkSession, handles: DataFrame, responses: Landing, output: str
) -> None:
    """Resolve the handles and overwrite the channel id CSV."""
    write_csv(
        resolve_handles(handles, responses.read(spark, RESPONSES)),
        output,
        CHANNEL_ID_HEADER,
    )


def stage_channels(
    spark: SparkSession, channel_list: str, responses: Landing, output: str
) -> None:
    """Overwrite the channel CSV with the name and statistics of each channel in the id CSV."""
    channel_ids_df = read_csv(spark, channel_list, ["channelid"])
    write_csv(
        extract_channels(channel_ids_df, responses.read(spark, RESPONSES)),
        output,
        CHANNEL_HEADER,
    )


def stage_videos(
    spark: SparkSession,
    channel_list: str,
    responses: Landing,
    output: str,
    start: date,
    end: date,
    max_videos: int | None = None,
) -> None:
    """Overwrite the video dataset with the listed channels' uploads from `start` through `end`."""
    channel_ids_df = read_csv(spark, channel_list, ["channelid"])
    videos_df = extract_videos(
        channel_ids_df, responses.read(spark, RESPONSES), start, end, max_videos
    )
    write_videos(videos_df, output)


def stage_popular_videos(
    spark: SparkSession,
    channel_list: str,
    responses: Landing,
    output: str,
    decode_titles: bool = False,
) -> None:
    """Overwrite the popular video CSV with the listed channels' all-time top videos."""
    channel_ids_df = read_csv(spark, channel_list, ["channelid"])
    popular_df = extract_popular(
        channel_ids_df, responses.read(spark, RESPONSES), decode_titles
    )
    write_csv(popular_df, output, POPULAR_HEADER)
