"""View count rankings and performance metrics."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import outliers, performance, rankings, titles
from viewledger.functions.times import within_trailing_months
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import AS_OF, YEAR_END, YEAR_START
from viewledger.sources.exports import Export


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each channel's top 50 from stored videos without using API quota.

    Videos are deduplicated before ranking, keeping the highest view count.
    """
    return rankings.most_viewed_per_channel(
        Export(spark, data_dir).read("video_details")
    )


TOP_VIDEOS_PER_CHANNEL_SQL = f"""
SELECT channelid,
    row_number() OVER (PARTITION BY channelid ORDER BY viewcount DESC, videoid)::INT AS position,
    videoid, title, viewcount, publishdate
FROM (FROM video_details WHERE channelid IS NOT NULL AND videoid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channelid, videoid ORDER BY {sql.FRESHEST_FIRST}) = 1)
QUALIFY position <= 50
"""


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each channel.

    Videos are deduplicated. Median views are included because one outlier can dominate the total.
    """
    export = Export(spark, data_dir)
    channels = export.read("channel_details")
    videos = export.read("video_details")
    return performance.channel_scorecard(channels, videos, AS_OF)


CHANNEL_SCORECARD_SQL = f"""
WITH channels AS (
    FROM channel_details WHERE channelid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channelid ORDER BY subscribercount DESC, channelname) = 1
),
once AS (
    SELECT channelid, videoid, max(viewcount) AS viewcount, max(publishdate) AS publishdate
    FROM video_details WHERE videoid IS NOT NULL GROUP BY ALL
)
SELECT channelid, channelname, subscribercount, count(videoid) AS videos,
    coalesce(sum(viewcount), 0)::BIGINT AS total_views, median(viewcount) AS median_views,
    first(videoid ORDER BY viewcount DESC, videoid) FILTER (viewcount IS NOT NULL) AS top_videoid,
    max(publishdate) AS last_upload,
    (count(DISTINCT {sql.PUBLISH_MONTH}) FILTER ({sql.IN_COMPLETE_MONTHS}))::INT AS active_months,
    CASE WHEN subscribercount > 0 THEN total_views / subscribercount END AS views_per_subscriber
FROM channels LEFT JOIN once USING (channelid)
GROUP BY channelid, channelname, subscribercount
"""


def monthly_views_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reporting year's views by channel and month, with subtotals and shares.

    `level` is the aggregation level: `channel_month`, `channel`, `month` or `total`.
    """
    export = Export(spark, data_dir)
    videos = export.read("video_details")
    channels = export.read("channel_details")
    return performance.monthly_views(videos, channels, YEAR_START, YEAR_END)


MONTHLY_VIEWS_DASHBOARD_SQL = f"""
WITH used AS (
    SELECT channelid, {sql.PUBLISH_MONTH} AS month, viewcount
    FROM video_details SEMI JOIN channel_details USING (channelid) WHERE {sql.IN_YEAR}
)
SELECT CASE WHEN channelid IS NULL THEN if(month IS NULL, 'total', 'month')
            ELSE if(month IS NULL, 'channel', 'channel_month') END AS level,
    channelid, month, count(*) AS videos, coalesce(sum(viewcount), 0)::BIGINT AS views,
    views / (SELECT nullif(sum(viewcount), 0) FROM used) AS view_share
FROM used GROUP BY CUBE (channelid, month) HAVING count(*) > 0
"""


def monthly_channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 channels by views, with their rank in the previous month."""
    return rankings.monthly_leaderboard(Export(spark, data_dir).read("video_details"))


MONTHLY_CHANNEL_LEADERBOARD_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY views DESC, channelid) AS position,
        views / nullif(sum(views) OVER (PARTITION BY month), 0) AS view_share
    FROM (SELECT {sql.PUBLISH_MONTH} AS month, channelid, sum(viewcount)::BIGINT AS views
          FROM video_details
          WHERE channelid IS NOT NULL AND publishdate IS NOT NULL AND viewcount IS NOT NULL
          GROUP BY ALL)
)
SELECT r.month, r.position::INT AS position, r.channelid, r.views,
    p.position AS previous_position, r.view_share
FROM ranked r
LEFT JOIN ranked p ON p.channelid = r.channelid AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.position <= 20
"""


def video_view_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos by view count, overall and within each channel.

    Ties share a rank.
    """
    return rankings.view_ranks(Export(spark, data_dir).read("video_details"))


VIDEO_VIEW_RANKS_SQL = """
SELECT videoid, channelid, viewcount, rank() OVER (ORDER BY viewcount DESC) AS overall_rank,
    CASE WHEN channelid IS NOT NULL
         THEN rank() OVER (PARTITION BY channelid ORDER BY viewcount DESC) END AS channel_rank,
    100 * cume_dist() OVER (ORDER BY viewcount) AS percentile
FROM (FROM video_details WHERE videoid IS NOT NULL AND viewcount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY viewcount DESC, channelid) = 1)
"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos.

    Returns the top video's share, the number of videos covering 80% of views, and the Gini index.
    """
    return performance.view_concentration(Export(spark, data_dir).read("video_details"))


VIEW_CONCENTRATION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER downward AS place, sum(views) OVER downward AS reached,
        count(*) OVER channel AS n, sum(views) OVER channel AS total
    FROM (SELECT channelid, videoid, max(viewcount) AS views FROM video_details
          WHERE channelid IS NOT NULL AND videoid IS NOT NULL AND viewcount >= 0 GROUP BY ALL)
    WINDOW channel AS (PARTITION BY channelid),
        downward AS (PARTITION BY channelid ORDER BY views DESC, videoid)
)
SELECT channelid, n AS videos, total::BIGINT AS total_views, max(views) / total AS top_share,
    min(place) FILTER (5 * reached >= 4 * total) AS videos_for_80_percent,
    sum(views::HUGEINT * (n + 1 - 2 * place)) / (n * total) AS gini
FROM ranked WHERE total > 0 GROUP BY channelid, n, total
"""


def publish_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median relative views by publish weekday and hour (UTC).

    Views are normalized by the channel median so that large channels do not dominate the result.
    """
    return performance.publish_time_performance(
        Export(spark, data_dir).read("video_details")
    )


PUBLISH_TIME_PERFORMANCE_SQL = """
SELECT isodow(publishdate)::INT AS weekday, hour(publishdate)::INT AS hour, count(*) AS videos,
    count(DISTINCT channelid) AS channels, median(viewcount / norm) AS median_relative_views
FROM (SELECT *, median(viewcount) OVER (PARTITION BY channelid) AS norm FROM video_details
      WHERE channelid IS NOT NULL AND publishdate IS NOT NULL AND viewcount >= 0)
WHERE norm > 0 GROUP BY ALL
"""


def title_word_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in views associated with each title word.

    A `lift` of 1.2 means 20% more views than the channel baseline. Words in fewer than ten
    videos are excluded because the sample is too small.
    """
    return titles.word_performance(Export(spark, data_dir).read("video_details"))


TITLE_WORD_PERFORMANCE_SQL = f"""
WITH used AS (
    SELECT *, ln(1 + viewcount) - avg(ln(1 + viewcount)) OVER (PARTITION BY channelid) AS residual
    FROM video_details WHERE channelid IS NOT NULL AND viewcount >= 0
)
SELECT word, count(*) AS videos, count(DISTINCT channelid) AS channels,
    avg(viewcount) AS avg_views, exp(avg(residual)) AS lift
FROM (SELECT *, unnest(list_distinct({sql.TITLE_WORDS})) AS word FROM used)
GROUP BY word HAVING count(*) >= 10
"""


def channel_outlier_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's view count outliers over the last 12 complete months.

    The threshold is the channel mean plus two standard deviations, so small channels can qualify.
    """
    videos = Export(spark, data_dir).read("video_details")
    return outliers.channel_outliers(
        videos.filter(within_trailing_months("publishdate", AS_OF, 12))
    )


CHANNEL_OUTLIER_VIDEOS_SQL = f"""
SELECT DISTINCT channelid, videoid, viewcount, mean + 2 * deviation AS threshold,
    (viewcount - mean) / deviation AS z_score
FROM video_details JOIN (
    SELECT channelid, avg(viewcount) AS mean, stddev_samp(viewcount) AS deviation
    FROM video_details WHERE {sql.IN_COMPLETE_MONTHS} GROUP BY channelid
) USING (channelid)
WHERE {sql.IN_COMPLETE_MONTHS} AND viewcount > threshold
"""


def clipped_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust outlier threshold by iterative upper sigma clipping of log views.

    Returns one row per iteration. The last row holds the converged threshold.
    """
    return outliers.sigma_clipped_threshold(
        Export(spark, data_dir).read("video_details")
    )


CLIPPED_OUTLIER_THRESHOLD_SQL = """
WITH RECURSIVE logs AS MATERIALIZED (
    SELECT ln(1 + viewcount) AS x FROM video_details WHERE viewcount >= 0
),
passes AS (
    SELECT 1 AS round_no, count(*) AS videos, avg(x) + 2 * stddev_samp(x) AS cut, max(x) AS top
    FROM logs HAVING count(*) >= 2
    UNION ALL
    SELECT round_no + 1, count(*), avg(x) + 2 * stddev_samp(x), max(x)
    FROM passes JOIN logs ON x <= cut WHERE top > cut GROUP BY round_no
)
SELECT round_no, videos, exp(cut) - 1 AS threshold_views,
    videos - lead(videos, 1, videos) OVER (ORDER BY round_no) AS removed
FROM passes
"""
