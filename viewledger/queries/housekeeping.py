"""Maintenance jobs: compact files, enforce keys, purge removed content and plan refreshes."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.plans import cleanup, requests
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import Workspace
from viewledger.schemas import WAREHOUSE_TABLES
from viewledger.sources.compaction import compact_videos
from viewledger.sources.video_dataset import append_videos, write_videos

_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table.name}' AS table_name, * FROM {table.name}"
    for table in WAREHOUSE_TABLES
)


def compact_video_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the video dataset, append the staged videos and compact its files.

    Returns file counts and control totals per day after compaction. Rows are unchanged.
    """
    workspace = Workspace(spark, data_dir)
    write_videos(workspace.export.read("video_details"), workspace.path("videos"))
    append_videos(workspace.export.read("staged_videos"), workspace.path("videos"))
    return compact_videos(spark, workspace.path("videos"))


COMPACT_VIDEO_DATASET_SQL = """
SELECT publishdate::DATE AS day, ceil(count(*) / 1000000)::BIGINT AS files, count(*) AS row_count,
    count(DISTINCT videoid) AS videos, coalesce(sum(viewcount), 0)::BIGINT AS views,
    coalesce(sum(length(title)), 0)::BIGINT AS title_length
FROM (FROM video_details UNION ALL BY NAME FROM staged_videos) GROUP BY day
"""


def enforce_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse, enforcing primary key uniqueness and referential integrity.

    Returns every row with its outcome: `kept`, or the reason it was quarantined.
    """
    workspace = Workspace(spark, data_dir)
    source = workspace.database(*WAREHOUSE_TABLES)
    target = workspace.database()
    return cleanup.enforce_keys(spark, source, target, workspace.path("quarantine"))


ENFORCE_WAREHOUSE_KEYS_SQL = f"""
SELECT * EXCLUDE (id, known, content),
    CASE WHEN id IS NULL THEN 'null_key' WHEN NOT known THEN 'unknown_channel'
         WHEN row_number() OVER rivals = 1 THEN 'kept'
         WHEN content IS NOT DISTINCT FROM first(content) OVER rivals THEN 'repeat'
         ELSE 'conflict' END AS outcome
FROM (SELECT *, entry AS content, if(table_name = 'channel_details', channelid, videoid) AS id,
          coalesce(channelid IN (SELECT channelid FROM channel_details), false) AS known
      FROM ({_ALL_ROWS}) entry)
WINDOW rivals AS (PARTITION BY table_name, id, known
                  ORDER BY subscribercount DESC, videocount DESC, channelname, {sql.FRESHEST_FIRST})
"""


def purge_removed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the channels and videos that the API no longer returns.

    Returns deleted row counts by reason and the remaining totals, per table and channel.
    """
    workspace = Workspace(spark, data_dir)
    responses = workspace.export.landing("api_responses")
    return cleanup.purge_removed(
        spark, responses, workspace.database(*WAREHOUSE_TABLES)
    )


PURGE_REMOVED_CONTENT_SQL = f"""
WITH {sql.RESPONSES},
gone AS (
    FROM responses WHERE ok
    QUALIFY row_number() OVER (PARTITION BY kind, request_key ORDER BY seq DESC) = 1
        AND len(items) = 0 AND (kind = 'channel_stats' OR (doc ->> '$.items') IS NOT NULL)
)
SELECT table_name, channelid, count(*) FILTER (fate = 'channel') AS channel_gone,
    count(*) FILTER (fate = 'video') AS video_gone, count(*) FILTER (fate IS NULL) AS rows_left,
    coalesce(sum(coalesce(subscribercount, viewcount)) FILTER (fate IS NULL), 0)::BIGINT
        AS counter_left
FROM (SELECT *, CASE
          WHEN channelid IN (SELECT request_key FROM gone WHERE kind = 'channel_stats')
          THEN 'channel'
          WHEN videoid IN (SELECT request_key FROM gone WHERE kind = 'video_stats') THEN 'video'
          END AS fate
      FROM ({_ALL_ROWS}))
GROUP BY ALL
"""


def plan_statistics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule requests to refresh all view counts across the API keys used by the crawl."""
    workspace = Workspace(spark, data_dir)
    key_slots = [
        slot
        for (slot,) in workspace.export.read("api_responses")
        .select("key_slot")
        .distinct()
        .collect()
    ]
    return requests.plan_refresh(
        spark, workspace.database(*WAREHOUSE_TABLES), key_slots, workspace.path("plan")
    )


PLAN_STATISTICS_REFRESH_SQL = """
WITH queue AS (
    SELECT videoid, row_number() OVER (ORDER BY max(publishdate) DESC, videoid) - 1 AS place
    FROM (FROM video_details UNION ALL BY NAME FROM popular_video_details)
    WHERE videoid <> '' GROUP BY videoid
)
SELECT place // 50 + 1 AS request_no, place // 5000 // len(slots) + 1 AS day_no,
    slots[place // 5000 % len(slots) + 1] AS key_slot,
    string_agg(videoid, ',' ORDER BY place) AS video_ids, count(*)::INT AS id_count
FROM queue, (SELECT list(DISTINCT key_slot ORDER BY key_slot) AS slots FROM api_responses)
GROUP BY ALL
"""
