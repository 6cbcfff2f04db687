"""Data quality checks and cleaning for staged text, warehouse keys and channel identities."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import identity, quality, titles
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import YEAR_END, YEAR_START
from viewledger.schemas import POPULAR_VIDEOS, VIDEOS, WAREHOUSE_TABLES
from viewledger.sources.exports import DATASETS, Export

_CSV_DATASETS = ("staged_channel_ids", "staged_channels", "staged_popular_videos")


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities such as `&amp;` in popular video titles.

    Returns both the original and decoded titles. No other normalization is applied.
    """
    popular_videos = Export(spark, data_dir).read("popular_video_details")
    return titles.clean_titles(popular_videos.select("videoid", "title"))


CLEAN_TITLES_SQL = f"""
SELECT videoid, title, {sql.decode_entities_sql("title")} AS clean_title,
    title IS DISTINCT FROM clean_title AS changed
FROM popular_video_details
"""


def popular_videos_with_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged popular videos with parsed counts and dates alongside the raw strings.

    `failed` flags rows where a non-null value cannot be cast and would load as null.
    """
    return quality.cast_with_raw_values(
        Export(spark, data_dir).read("staged_popular_videos")
    )


POPULAR_VIDEOS_WITH_RAW_TEXT_SQL = f"""
SELECT *, (viewcount IS NULL AND viewcount_string IS NOT NULL)
    OR (publishdate IS NULL AND publishdate_string IS NOT NULL) AS failed
FROM (SELECT channelid, videoid, title, {sql.parse_integer_sql("s.viewcount")} AS viewcount,
          {sql.parse_utc_timestamp_sql("s.publishdate")} AS publishdate,
          s.viewcount AS viewcount_string, s.publishdate AS publishdate_string
      FROM staged_popular_videos s)
"""


def infer_staged_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer staged CSV column types from counts of blank, integer, timestamp and other values.

    One nonconforming value makes a column fall back to string; the counts show how many parsed.
    """
    export = Export(spark, data_dir)
    return quality.profile_text_columns(
        {name: export.read(name) for name in _CSV_DATASETS}
    )


INFER_STAGED_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    CASE WHEN integers > 0 AND timestamps + others = 0 THEN 'bigint'
         WHEN timestamps > 0 AND integers + others = 0 THEN 'timestamp'
         ELSE 'string' END AS inferred_type, *
FROM (SELECT count(*) FILTER (coalesce({column}, '') = '') AS blanks,
          count({sql.parse_integer_sql(column)}) AS integers, count({sql.parse_utc_timestamp_sql(column)}) AS timestamps,
          count(*) - blanks - integers - timestamps AS others,
          coalesce(max(length({column})), 0)::INT AS max_length
      FROM {table})"""
    for table in _CSV_DATASETS
    for column in DATASETS[table].fieldNames()
    if column != "line_no"
)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and orphaned keys in the three warehouse tables.

    These rows load without error, but cause fan-out or get dropped in the report joins.
    """
    return quality.audit_integrity(Export(spark, data_dir).warehouse())


_KEY_PROBLEMS = [
    f"""
SELECT '{table.name}' AS table_name,
    CASE WHEN {table.key} IS NULL THEN 'null_key' WHEN count(DISTINCT t) = 1 THEN 'repeated_row'
         ELSE 'conflicting_key' END AS problem,
    {table.key} AS key_value, count(*) AS row_count
FROM {table.name} t GROUP BY {table.key} HAVING {table.key} IS NULL OR count(*) > 1"""
    for table in WAREHOUSE_TABLES
]
_UNKNOWN_CHANNELS = [
    f"""
SELECT '{table.name}', 'unknown_channel', channelid, count(*)
FROM {table.name} ANTI JOIN channel_details USING (channelid) GROUP BY channelid"""
    for table in (VIDEOS, POPULAR_VIDEOS)
]

WAREHOUSE_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(_KEY_PROBLEMS + _UNKNOWN_CHANNELS)


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each channel's lifetime uploads stored in the warehouse.

    More stored videos than the API reports suggests a stale video count or an incorrect id.
    """
    return quality.channel_coverage(Export(spark, data_dir).warehouse())


CHANNEL_COVERAGE_SQL = """
SELECT channelid, max(videocount) AS declared, count(DISTINCT videoid) AS held,
    CASE WHEN declared > 0 THEN held / declared END AS coverage,
    CASE WHEN count(known) = 0 THEN 'unknown_channel' WHEN declared IS NULL THEN 'no_counter'
         WHEN held = declared THEN 'complete' WHEN held < declared THEN 'partial'
         ELSE 'excess' END AS status
FROM (SELECT *, true AS known FROM channel_details
      UNION ALL BY NAME FROM video_details UNION ALL BY NAME FROM popular_video_details)
WHERE channelid IS NOT NULL GROUP BY channelid
"""


def popular_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two video tables and report videos missing from either.

    Popular videos from the reporting year should appear in `video_details`, and videos with enough
    views should appear on their channel's popular list.
    """
    export = Export(spark, data_dir)
    videos = export.read("video_details")
    popular_videos = export.read("popular_video_details")
    return quality.reconcile_popular_lists(videos, popular_videos, YEAR_START, YEAR_END)


_PAIRS_OF = """
SELECT channelid, videoid, max(viewcount) AS viewcount, max(publishdate) AS publishdate
FROM {} WHERE channelid IS NOT NULL AND videoid IS NOT NULL GROUP BY ALL
"""

POPULAR_LIST_RECONCILIATION_SQL = f"""
WITH details AS ({_PAIRS_OF.format("video_details")}),
popular AS ({_PAIRS_OF.format("popular_video_details")}),
lists AS (SELECT channelid, count(*) AS size, min(viewcount) AS lowest FROM popular GROUP BY ALL)
SELECT channelid, videoid, 'missing_from_details' AS problem, viewcount, publishdate
FROM popular ANTI JOIN details USING (channelid, videoid) WHERE {sql.IN_YEAR}
UNION ALL
SELECT channelid, videoid, 'missing_from_popular', viewcount, publishdate
FROM details JOIN lists USING (channelid) ANTI JOIN popular USING (channelid, videoid)
WHERE size < 50 OR viewcount > lowest
"""


def last_channel_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged channels by name, keeping the last line for each name.

    `hidden_channels` counts the channels that would be lost by keying on name instead of id.
    """
    return identity.last_channel_per_name(
        Export(spark, data_dir).read("staged_channels")
    )


LAST_CHANNEL_PER_NAME_SQL = """
SELECT channelname, chosen AS channelid, max(line_no) AS line_no,
    count(DISTINCT channelid) FILTER (channelid IS DISTINCT FROM chosen) AS hidden_channels
FROM (SELECT *,
          first_value(channelid) OVER (PARTITION BY channelname ORDER BY line_no DESC) AS chosen
      FROM staged_channels)
GROUP BY channelname, chosen
"""


def confusable_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into connected components linked by a shared handle or name.

    Links are transitive, so two channels in a group may have no handle or name in common.
    """
    export = Export(spark, data_dir)
    staged_ids = export.read("staged_channel_ids")
    responses = export.read("api_responses")
    return identity.group_linked_channels(
        staged_ids, responses, export.read("channel_details")
    )


CONFUSABLE_CHANNEL_GROUPS_SQL = f"""
WITH RECURSIVE {sql.RESPONSES},
pointers AS MATERIALIZED (
    FROM (SELECT 'handle' AS sort, handle AS label, channelid FROM staged_channel_ids
          UNION SELECT 'handle', request_key, (item ->> '$.id.channelId')
                FROM items WHERE kind = 'channel_search' AND position = 0
          UNION SELECT 'name', channelname, channelid FROM channel_details)
    WHERE channelid <> ''
),
smallest_reached (channelid, group_id) USING KEY (channelid) AS (
    SELECT DISTINCT channelid, channelid FROM pointers
    UNION ALL
    SELECT p.channelid, min(offer)
    FROM (SELECT sort, label, min(group_id) AS offer
          FROM smallest_reached JOIN pointers USING (channelid) WHERE label <> '' GROUP BY ALL)
    JOIN pointers p USING (sort, label)
    JOIN recurring.smallest_reached r ON r.channelid = p.channelid AND offer < r.group_id
    GROUP BY p.channelid
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest_reached
"""
