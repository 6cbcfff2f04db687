"""Upload activity over time."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import activity, rankings
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import AS_OF
from viewledger.sources.exports import Export

_DATED = "video_details WHERE channelid IS NOT NULL AND publishdate IS NOT NULL"
_MONTHLY = f"""
monthly AS (
    SELECT channelid, {sql.PUBLISH_MONTH} AS month, count(*) AS uploads FROM {_DATED} GROUP BY ALL
)"""


def latest_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 50 latest videos, to refresh first as their counts still change."""
    return rankings.newest_per_channel(Export(spark, data_dir).read("video_details"))


LATEST_VIDEOS_PER_CHANNEL_SQL = f"""
SELECT channelid,
    row_number() OVER (PARTITION BY channelid ORDER BY publishdate DESC, videoid)::INT AS position,
    videoid, title, viewcount, publishdate
FROM (FROM video_details WHERE channelid IS NOT NULL AND videoid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channelid, videoid ORDER BY {sql.FRESHEST_FIRST}) = 1)
QUALIFY position <= 50
"""


def calendar_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's uploads and month-over-month change for twelve complete months.

    Months with no uploads are included.
    """
    export = Export(spark, data_dir)
    videos = export.read("video_details")
    channels = export.read("channel_details")
    return activity.calendar_month_change(videos, channels, AS_OF)


CALENDAR_MONTH_CHANGE_SQL = f"""
WITH {_MONTHLY},
grid AS (
    SELECT DISTINCT channelid,
        unnest(range(DATE '2023-08-01', DATE '2024-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM channel_details WHERE channelid IS NOT NULL
)
SELECT g.channelid, g.month, coalesce(m.uploads, 0) AS uploads,
    coalesce(p.uploads, 0) AS previous_uploads,
    (coalesce(m.uploads, 0) - p.uploads) * 100 / p.uploads AS percentchange
FROM grid g
LEFT JOIN monthly m ON m.channelid = g.channelid AND m.month = g.month
LEFT JOIN monthly p ON p.channelid = g.channelid AND p.month = g.month - INTERVAL 1 MONTH
"""


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between each channel's consecutive uploads, in seconds.

    Returns the mean, the exact median, and the longest gap with its start time.
    """
    return activity.upload_cadence(Export(spark, data_dir).read("video_details"))


UPLOAD_CADENCE_SQL = f"""
WITH gaps AS (
    SELECT channelid, publishdate,
        (lead(epoch_us(publishdate)) OVER (PARTITION BY channelid ORDER BY publishdate)
            - epoch_us(publishdate)) / 1e6 AS gap
    FROM (SELECT DISTINCT channelid, videoid, publishdate FROM {_DATED} AND videoid IS NOT NULL)
)
SELECT channelid, count(*) AS uploads, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap) AS longest_gap, first(publishdate ORDER BY gap DESC, publishdate) AS silence_start
FROM gaps GROUP BY channelid HAVING count(*) >= 2
"""


def upload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's streaks of consecutive months with uploads.

    Each channel's longest streak is flagged, with ties broken in favor of the most recent.
    """
    return activity.upload_streaks(Export(spark, data_dir).read("video_details"))


UPLOAD_STREAKS_SQL = f"""
WITH {_MONTHLY},
starts AS (
    FROM monthly m ANTI JOIN monthly p
    ON p.channelid = m.channelid AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT m.channelid, s.month AS first_month, max(m.month) AS last_month, count(*)::INT AS months,
    sum(m.uploads)::BIGINT AS uploads,
    row_number() OVER (PARTITION BY m.channelid ORDER BY count(*) DESC, s.month DESC) = 1
        AS is_longest
FROM monthly m ASOF JOIN starts s ON m.channelid = s.channelid AND m.month >= s.month
GROUP BY m.channelid, s.month
"""


def rolling_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's rolling 28-day uploads and views for every day it published.

    Views are attributed to the video's publish date, since that is the only date available.
    """
    return activity.rolling_activity(Export(spark, data_dir).read("video_details"))


ROLLING_CHANNEL_ACTIVITY_SQL = f"""
WITH daily AS (
    SELECT channelid, publishdate::DATE AS day, count(*) AS uploads,
        coalesce(sum(viewcount), 0) AS views
    FROM {_DATED} GROUP BY ALL
)
SELECT d.channelid, d.day, d.uploads,
    (sum(e.uploads) FILTER (d.day - e.day < 28))::BIGINT AS uploads_28d,
    (sum(e.views) FILTER (d.day - e.day < 28))::BIGINT AS views_28d,
    sum(e.views)::BIGINT AS views_to_date
FROM daily d JOIN daily e ON e.channelid = d.channelid AND e.day <= d.day
GROUP BY ALL
"""


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of channels uploading each month, grouped by first-upload month cohort."""
    return activity.cohort_retention(Export(spark, data_dir).read("video_details"))


CHANNEL_COHORT_RETENTION_SQL = f"""
WITH {_MONTHLY},
ages AS (
    SELECT channelid, cohort_month, unnest(generate_series(
        0, datediff('month', cohort_month, (SELECT max(month) FROM monthly))))::INT AS months_since
    FROM (SELECT channelid, min(month) AS cohort_month FROM monthly GROUP BY channelid)
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(month) AS active_channels,
    count(month) / count(*) AS retention
FROM ages LEFT JOIN monthly
ON monthly.channelid = ages.channelid AND month = cohort_month + to_months(months_since)
GROUP BY ALL
"""
