"""Incremental updates of stored videos and channels, and snapshot comparisons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import snapshots
from viewledger.crawl.channels import existing_channels
from viewledger.plans import upkeep
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import MAX_VIDEOS, YEAR_END, YEAR_START, Workspace
from viewledger.schemas import VIDEOS
from viewledger.sources.exports import Export
from viewledger.sources.video_dataset import read_days, write_videos


def read_video_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read videos published from 2023-12-15 to 2024-02-29 from a day-partitioned dataset.

    The staged videos are first written partitioned by day, so the read can prune partitions.
    """
    workspace = Workspace(spark, data_dir)
    write_videos(workspace.export.read("staged_videos"), workspace.path("videos"))
    return read_days(
        spark, workspace.path("videos"), date(2023, 12, 15), date(2024, 2, 29)
    )


READ_VIDEO_DATE_RANGE_SQL = f"""
SELECT {sql.VIDEO_COLUMNS}, strftime(publishdate, '%Y') AS year,
    strftime(publishdate, '%m') AS month, strftime(publishdate, '%d') AS day
FROM staged_videos WHERE publishdate::DATE BETWEEN '2023-12-15' AND '2024-02-29'
"""


def append_video_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the warehouse, staged and popular videos.

    Column order differs, so columns are matched by name. `source` identifies each row's dataset.
    """
    export = Export(spark, data_dir)
    dataset_names = ("video_details", "staged_videos", "popular_video_details")
    return snapshots.union_batches({name: export.read(name) for name in dataset_names})


APPEND_VIDEO_BATCHES_SQL = """
SELECT 'video_details' AS source, * FROM video_details
UNION ALL BY NAME SELECT 'staged_videos' AS source, * FROM staged_videos
UNION ALL BY NAME SELECT 'popular_video_details' AS source, * FROM popular_video_details
"""


def upsert_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged videos into the video table, for loads that cover only part of it.

    Videos absent from the staged files are retained. `action` records the outcome for each row.
    """
    workspace = Workspace(spark, data_dir)
    table_name = f"{workspace.database(VIDEOS)}.{VIDEOS.name}"
    return upkeep.upsert_videos(
        spark, workspace.export.path("staged_videos"), table_name
    )


UPSERT_VIDEO_DETAILS_SQL = f"""
WITH accepted AS (FROM staged_videos WHERE {sql.VIDEO_WITHIN_WIDTHS}),
incoming AS {sql.deduplicate_videos_sql("accepted")}
SELECT {sql.VIDEO_COLUMNS}, 'kept' AS action FROM video_details ANTI JOIN incoming USING (videoid)
UNION ALL
SELECT {sql.VIDEO_COLUMNS},
    CASE WHEN videoid IN (SELECT videoid FROM video_details) THEN 'updated' ELSE 'inserted' END
FROM incoming
"""


def backfill_video_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored dataset from the staged files for 2024-07-01 to 2024-08-10.

    Only partitions in that range are overwritten. Returns the full dataset after the backfill.
    """
    workspace = Workspace(spark, data_dir)
    staged_path = workspace.export.path("staged_videos")
    video_path = workspace.path("videos")
    write_videos(workspace.export.read("video_details"), video_path)
    return upkeep.backfill_days(
        spark, staged_path, video_path, date(2024, 7, 1), date(2024, 8, 10)
    )


_IN_BACKFILL = (
    "coalesce(publishdate::DATE BETWEEN '2024-07-01' AND '2024-08-10', false)"
)

BACKFILL_VIDEO_DAYS_SQL = f"""
SELECT {sql.VIDEO_COLUMNS} FROM video_details WHERE NOT {_IN_BACKFILL}
UNION ALL
SELECT DISTINCT {sql.VIDEO_COLUMNS} FROM staged_videos WHERE {_IN_BACKFILL}
"""


def resume_video_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append crawled videos that are not yet in the stored dataset.

    Existing videos keep their stored counts. Returns the appended rows.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.export.landing("api_responses")
    video_path = workspace.path("videos")
    write_videos(workspace.export.read("video_details"), video_path)
    channel_path = workspace.channel_csv()
    run_folder = workspace.path("run")
    return upkeep.append_new_videos(
        spark,
        channel_path,
        responses,
        video_path,
        run_folder,
        YEAR_START,
        YEAR_END,
        MAX_VIDEOS,
    )


_NOT_COLLECTED = (
    "videoid NOT IN (SELECT videoid FROM video_details WHERE videoid IS NOT NULL)"
)

RESUME_VIDEO_EXTRACTION_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}, {sql.extracted_videos_cte("staged_channels", _NOT_COLLECTED)}
FROM extracted_videos
"""


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of channel names and counts, which a full refresh overwrites.

    The warehouse, the staged file and the crawl are merged as snapshots 1, 2 and 3. Each row spans
    the consecutive snapshots in which a channel was unchanged.
    """
    workspace = Workspace(spark, data_dir)
    table_name = f"{workspace.database()}.channel_history"
    ordered_snapshots = [
        workspace.export.read("channel_details"),
        snapshots.latest_staged_channels(workspace.export.read("staged_channels")),
        existing_channels(workspace.export.read("api_responses")),
    ]
    for snapshot_number, channels_df in enumerate(ordered_snapshots, start=1):
        upkeep.record_channel_snapshot(spark, channels_df, table_name, snapshot_number)
    return spark.table(table_name)


CHANNEL_HISTORY_SQL = f"""
WITH {sql.RESPONSES}, {sql.CRAWLED_CHANNELS},
states AS (
    SELECT 1 AS snapshot, * FROM channel_details
    QUALIFY row_number() OVER (
        PARTITION BY channelid ORDER BY subscribercount DESC, videocount DESC, channelname) = 1
    UNION ALL
    SELECT 2, channelid, channelname, {sql.parse_integer_sql("subscribercount")}, {sql.parse_integer_sql("videocount")}
    FROM staged_channels
    QUALIFY row_number() OVER (PARTITION BY channelid ORDER BY line_no DESC) = 1
    UNION ALL
    SELECT 3, * EXCLUDE (last_seq) FROM crawled_channels
),
runs AS (
    SELECT *, snapshot - row_number() OVER (
        PARTITION BY channelid, channelname, subscribercount, videocount ORDER BY snapshot) AS run
    FROM states WHERE channelid IS NOT NULL
)
SELECT channelid, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
    channelname, subscribercount, videocount, max(snapshot) = 3 AS is_current
FROM runs GROUP BY channelid, channelname, subscribercount, videocount, run
"""


def consolidate_popular_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the popular video table by video ID.

    Each API key fetches the lists at a slightly different time. The row with the highest view count
    is kept, and `count_spread` is the difference between the highest and lowest counts.
    """
    return snapshots.deduplicate_popular_videos(
        Export(spark, data_dir).read("popular_video_details")
    )


CONSOLIDATE_POPULAR_VIDEOS_SQL = f"""
SELECT videoid, channelid, title, viewcount, publishdate, count(*) OVER video AS copies,
    max(viewcount) OVER video - min(viewcount) OVER video AS count_spread
FROM popular_video_details WHERE videoid IS NOT NULL
WINDOW video AS (PARTITION BY videoid)
QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY {sql.FRESHEST_FIRST}) = 1
"""


def video_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by comparing the staged videos with the warehouse table.

    Unchanged videos are excluded. Changed videos list the columns that differ.
    """
    export = Export(spark, data_dir)
    return snapshots.snapshot_diff(
        export.read("video_details"), export.read("staged_videos")
    )


VIDEO_SNAPSHOT_DIFF_SQL = f"""
SELECT videoid,
    CASE WHEN o.videoid IS NULL THEN 'added' WHEN n.videoid IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        CASE WHEN o.channelid IS DISTINCT FROM n.channelid THEN 'channelid' END,
        CASE WHEN o.publishdate IS DISTINCT FROM n.publishdate THEN 'publishdate' END,
        CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
        CASE WHEN o.viewcount IS DISTINCT FROM n.viewcount THEN 'viewcount' END)
    END AS changed_columns,
    o.viewcount AS old_viewcount, n.viewcount AS new_viewcount
FROM {sql.deduplicate_videos_sql("video_details")} o
FULL JOIN {sql.deduplicate_videos_sql("staged_videos")} n USING (videoid)
WHERE changed_columns IS DISTINCT FROM ''
"""


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 videos by views gained since the last warehouse load.

    The gain is the staged count minus the stored count, so new videos are excluded.
    """
    export = Export(spark, data_dir)
    return snapshots.trending_videos(
        export.read("video_details"), export.read("staged_videos")
    )


TRENDING_VIDEOS_SQL = f"""
SELECT row_number() OVER (ORDER BY viewcount - old_viewcount DESC, videoid)::INT AS position,
    videoid, channelid, title, old_viewcount, viewcount AS new_viewcount,
    viewcount - old_viewcount AS gain, gain * 100 / nullif(old_viewcount, 0) AS percent_gain
FROM {sql.deduplicate_videos_sql("staged_videos")}
JOIN (SELECT videoid, max(viewcount) AS old_viewcount FROM video_details GROUP BY ALL)
USING (videoid)
WHERE viewcount > old_viewcount
QUALIFY position <= 100
"""


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video in either video table, decoding HTML entities in popular titles.

    `in_details` and `in_popular` indicate which tables contain the video.
    """
    export = Export(spark, data_dir)
    videos_df = export.read("video_details")
    popular_df = export.read("popular_video_details")
    return snapshots.video_catalog(videos_df, popular_df)


VIDEO_CATALOG_SQL = f"""
SELECT videoid, coalesce(d.channelid, p.channelid) AS channelid,
    coalesce(d.title, {sql.decode_entities_sql("p.title")}) AS title,
    coalesce(d.publishdate, p.publishdate) AS publishdate,
    greatest(d.viewcount, p.viewcount) AS viewcount,
    d.videoid IS NOT NULL AS in_details, p.videoid IS NOT NULL AS in_popular
FROM {sql.deduplicate_videos_sql("video_details")} d
FULL JOIN {sql.deduplicate_videos_sql("popular_video_details")} p USING (videoid)
"""
