"""The four extraction jobs and their daily pipeline. Each reads its result back from staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewledger.functions.parsing import to_bigint
from viewledger.plans import daily, extract
from viewledger.plans.staging import read_staged
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import MAX_VIDEOS, YEAR_END, YEAR_START, Workspace
from viewledger.schemas import CHANNEL_ID_HEADER, CHANNELS, POPULAR_HEADER
from viewledger.sources.csv_files import read_csv
from viewledger.sources.video_dataset import read_days


def extract_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tracked handle to its channel id.

    Everything downstream is keyed by id. Unresolved handles are kept with a null id,
    so stale entries in the list stay visible.
    """
    workspace = Workspace(spark, data_dir)
    handles = workspace.export.read("channel_handles")
    responses = workspace.export.landing("api_responses")
    extract.stage_channel_ids(spark, handles, responses, workspace.staging.channel_ids)
    return read_csv(spark, workspace.staging.channel_ids, list(CHANNEL_ID_HEADER))


EXTRACT_CHANNEL_IDS_SQL = (
    f"WITH {sql.RESPONSES}, {sql.RESOLVED_HANDLES} FROM resolved_handles"
)


def extract_channel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the current name and statistics of each tracked channel.

    Uses the latest successful API response. Hidden counts default to 0, and closed channels
    are omitted.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.export.landing("api_responses")
    extract.stage_channels(
        spark, workspace.channel_id_csv(), responses, workspace.staging.channels
    )
    return read_staged(spark, CHANNELS, workspace.staging.channels)


EXTRACT_CHANNEL_DETAILS_SQL = f"""
WITH {sql.RESPONSES}, {sql.CRAWLED_CHANNELS}, {sql.extracted_channels_cte("staged_channel_ids")}
FROM extracted_channels
"""


def extract_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the tracked channels' uploads for the reporting year, deduplicated by video id.

    Titles and dates come from search pages, and view counts from separate lookups. Each channel is
    limited to its 5,000 latest videos; `video_hit_outcomes` gives the reason for each exclusion.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.export.landing("api_responses")
    output = workspace.staging.videos
    channel_list = workspace.channel_csv()
    extract.stage_videos(
        spark, channel_list, responses, output, YEAR_START, YEAR_END, MAX_VIDEOS
    )
    return read_days(spark, output, YEAR_START, YEAR_END)


EXTRACT_VIDEO_DETAILS_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}, {sql.extracted_videos_cte("staged_channels")}
SELECT *, strftime(publishdate, '%Y') AS year, strftime(publishdate, '%m') AS month,
    strftime(publishdate, '%d') AS day
FROM extracted_videos
"""


def extract_popular_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the all-time top videos of each tracked channel.

    Staging does not cast or deduplicate: dates stay strings, and a list fetched twice appears twice.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.export.landing("api_responses")
    extract.stage_popular_videos(
        spark, workspace.channel_csv(), responses, workspace.staging.popular
    )
    staged_df = read_csv(spark, workspace.staging.popular, list(POPULAR_HEADER))
    return staged_df.withColumn("viewcount", to_bigint(col("viewcount")))


EXTRACT_POPULAR_VIDEOS_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}, {sql.extracted_popular_cte("staged_channels")}
FROM extracted_popular
"""


def daily_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four extractions, starting from the handle list, to populate the staging area.

    Returns one row per resolved channel summarizing each output, read back from the staged files.
    """
    workspace = Workspace(spark, data_dir)
    handles = workspace.export.read("channel_handles")
    responses = workspace.export.landing("api_responses")
    staging_root = workspace.staging.root
    daily.run_extractions(
        spark, handles, responses, staging_root, YEAR_START, YEAR_END, MAX_VIDEOS
    )
    return daily.summarize_staging(spark, staging_root)


EXTRACTION_CHAIN = f"""
{sql.RESPONSES}, {sql.HITS}, {sql.RESOLVED_HANDLES}, {sql.CRAWLED_CHANNELS},
{sql.extracted_channels_cte("resolved_handles")},
{sql.extracted_videos_cte("extracted_channels")},
{sql.extracted_popular_cte("extracted_channels")}
"""

DAILY_EXTRACTION_RUN_SQL = f"""
WITH {EXTRACTION_CHAIN}
SELECT id AS channelid, handles,
    EXISTS (FROM extracted_channels c WHERE c.channelid = id) AS has_details,
    (SELECT channelname FROM extracted_channels c WHERE c.channelid = id) AS channelname,
    (SELECT count(*) FROM extracted_videos v WHERE v.channelid = id) AS videos,
    (SELECT count(*) FROM extracted_popular p WHERE p.channelid = id) AS popular_rows,
    (SELECT coalesce(sum(viewcount), 0)::BIGINT FROM extracted_videos v WHERE v.channelid = id)
        AS views
FROM (SELECT channelid AS id, count(*) AS handles FROM resolved_handles GROUP BY id)
WHERE id IS NOT NULL
"""
