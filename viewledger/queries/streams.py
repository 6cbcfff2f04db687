"""Streaming jobs. Each reads a dataset as a file stream and returns the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.queries import sql_terms as sql
from viewledger.queries.loading import LOAD_VIDEO_DETAILS_SQL
from viewledger.queries.workspace import Workspace
from viewledger.streaming.extraction import ChannelStream, FirstSeenStream, VideoStream
from viewledger.streaming.loading import (
    MonthlyUploadStream,
    TopVideoStream,
    VideoLoadStream,
)
from viewledger.streaming.monitors import (
    QuotaOutageStream,
    ResponseHealthStream,
    UnrecoveredFailureStream,
)


def stream_channel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert channel names and statistics as responses arrive, instead of in a daily batch.

    Channels that the API no longer returns are deleted.
    """
    workspace = Workspace(spark, data_dir)
    return ChannelStream(spark, workspace.root).run(
        workspace.export.landing("api_responses")
    )


STREAM_CHANNEL_DETAILS_SQL = (
    f"WITH {sql.RESPONSES}, {sql.CRAWLED_CHANNELS} FROM crawled_channels"
)


def stream_extract_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video table incrementally, keeping each video's latest view count.

    A statistics response that arrives before its search page is buffered until the page arrives.
    """
    workspace = Workspace(spark, data_dir)
    return VideoStream(spark, workspace.root).run(
        workspace.export.landing("api_responses")
    )


STREAM_EXTRACT_VIDEOS_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS},
first_hits AS (
    SELECT * EXCLUDE (kind, position) FROM hits WHERE kind = 'video_search'
    QUALIFY row_number() OVER (PARTITION BY page_seq, videoid ORDER BY position) = 1
)
SELECT channelid, videoid, {sql.decode_entities_sql("title")} AS title, publishdate,
    {sql.counter("item ->> '$.statistics.viewCount'")} AS viewcount, seq AS stats_seq
FROM items JOIN first_hits ON parent_seq = page_seq AND request_key = videoid
WHERE kind = 'video_stats' AND position = 0 AND publishdate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY seq DESC) = 1
"""


def stream_first_seen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each newly discovered video exactly once.

    Each row references the video's earliest search page in the first micro-batch containing it.
    """
    workspace = Workspace(spark, data_dir)
    job = FirstSeenStream(spark, workspace.root, workspace.export.warehouse)
    return job.run(workspace.export.landing("api_responses"))


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl responses and failures by request kind in ten-minute tumbling windows."""
    workspace = Workspace(spark, data_dir)
    return ResponseHealthStream(spark, workspace.root).run(
        workspace.export.landing("api_responses")
    )


STREAM_RESPONSE_HEALTH_SQL = f"""
WITH {sql.RESPONSES}
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, kind, count(*) AS responses,
    count(*) FILTER (label = 'quota_exceeded') AS quota_errors,
    count(*) FILTER (label = 'api_error') AS api_errors,
    count(*) FILTER (label = 'http_error') AS http_errors,
    count(*) FILTER (label = 'malformed') AS malformed,
    count(*) FILTER (label = 'ok') AS ok,
    count(*) FILTER (label <> 'ok') / count(*) AS failure_rate
FROM responses GROUP BY ALL
"""


def stream_quota_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track quota outages per API key, with the number of affected channels.

    Quota errors at most five minutes apart are sessionized into one outage.
    """
    workspace = Workspace(spark, data_dir)
    return QuotaOutageStream(spark, workspace.root).run(
        workspace.export.landing("api_responses")
    )


STREAM_QUOTA_OUTAGES_SQL = f"""
WITH {sql.RESPONSES},
quota_errors AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY key_slot ORDER BY fetched_at) AS pause
    FROM responses WHERE reason = 'quotaExceeded'
)
SELECT key_slot, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS errors,
    count(DISTINCT crawl_channel) AS channels
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
          OVER (PARTITION BY key_slot ORDER BY fetched_at) AS outage
      FROM quota_errors)
GROUP BY key_slot, outage
"""


def stream_unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for failed requests with no successful retry within ten minutes.

    An alert is retracted if late-arriving data shows a successful retry within that window.
    """
    workspace = Workspace(spark, data_dir)
    return UnrecoveredFailureStream(spark, workspace.root).run(
        workspace.export.landing("api_responses")
    )


STREAM_UNRECOVERED_FAILURES_SQL = f"""
WITH {sql.RESPONSES}
SELECT seq, kind, request_key, page_token, fetched_at FROM responses f
WHERE NOT ok AND NOT EXISTS (
    FROM responses s
    WHERE s.ok AND s.kind = f.kind AND s.request_key = f.request_key
        AND s.page_token IS NOT DISTINCT FROM f.page_token
        AND s.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 10 MINUTE
)
"""


def stream_load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged video files incrementally, producing the same rows as the daily batch load.

    Duplicates are detected regardless of how far apart they arrive.
    """
    workspace = Workspace(spark, data_dir)
    return VideoLoadStream(spark, workspace.root).run(
        workspace.export.landing("staged_videos")
    )


STREAM_LOAD_VIDEOS_SQL = LOAD_VIDEO_DETAILS_SQL


def stream_monthly_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of uploads and views per channel and publish month.

    A duplicate video is not counted as a new upload, and adds views only if its count increased.
    """
    workspace = Workspace(spark, data_dir)
    return MonthlyUploadStream(spark, workspace.root).run(
        workspace.export.landing("staged_videos")
    )


STREAM_MONTHLY_UPLOADS_SQL = f"""
SELECT channelid, month, count(*) AS uploads, coalesce(sum(viewcount), 0)::BIGINT AS views
FROM (SELECT channelid, {sql.PUBLISH_MONTH} AS month, videoid, max(viewcount) AS viewcount
      FROM staged_videos
      WHERE channelid IS NOT NULL AND videoid IS NOT NULL AND publishdate IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
"""


def stream_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten popular videos, ranked by their highest view count so far.

    Videos whose channel is not in the warehouse are ignored.
    """
    workspace = Workspace(spark, data_dir)
    job = TopVideoStream(spark, workspace.root, workspace.export.warehouse)
    return job.run(workspace.export.landing("staged_popular_videos"))


STREAM_TOP_VIDEOS_SQL = f"""
WITH typed AS (
    SELECT videoid, channelid, channelname, nullif(title, '') AS title,
        {sql.parse_integer_sql("viewcount")} AS viewcount
    FROM staged_popular_videos JOIN channel_details USING (channelid) WHERE videoid <> ''
)
SELECT row_number() OVER (ORDER BY viewcount DESC, videoid)::INT AS position,
    videoid, channelname, title, viewcount
FROM (FROM typed WHERE viewcount IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY videoid ORDER BY viewcount DESC, channelid, title, channelname) = 1)
QUALIFY position <= 10
"""
