"""The eight standard reports and the job that publishes them."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.analytics import reports
from viewledger.functions.times import months_spanned
from viewledger.plans import publish
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import AS_OF, YEAR_END, YEAR_START, Workspace
from viewledger.schemas import WAREHOUSE_TABLES
from viewledger.sources.exports import Export


def report_subscriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count for each channel.

    Channels that share a name are not aggregated.
    """
    return reports.subscriber_counts(Export(spark, data_dir).read("channel_details"))


REPORT_SUBSCRIBER_COUNTS_SQL = (
    "SELECT channelname, subscribercount FROM channel_details"
)


def report_videos_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime video count for each channel.

    The count comes from the API and includes videos published before the reporting year.
    """
    return reports.videos_published(Export(spark, data_dir).read("channel_details"))


REPORT_VIDEOS_PUBLISHED_SQL = "SELECT channelname, videocount FROM channel_details"


def report_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos across all channels' popular lists.

    Rows are deduplicated by channel name, title, view count and publish time, not by video id.
    """
    export = Export(spark, data_dir)
    return reports.top_videos(
        export.read("popular_video_details"), export.read("channel_details")
    )


REPORT_TOP_VIDEOS_SQL = """
SELECT DISTINCT channelname, title, viewcount, publishdate
FROM popular_video_details JOIN channel_details USING (channelid)
ORDER BY viewcount DESC, channelname, title, publishdate
LIMIT 10
"""


def report_average_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average views per video for each channel name, in descending order.

    Null view counts are ignored, and channels that share a name are averaged together.
    """
    export = Export(spark, data_dir)
    return reports.average_views(
        export.read("video_details"), export.read("channel_details")
    )


REPORT_AVERAGE_VIEWS_SQL = """
SELECT channelname, avg(viewcount) AS avg_views_per_video
FROM video_details JOIN channel_details USING (channelid)
GROUP BY ALL
"""


def report_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the reporting year's upload counts to one row per channel name and a column per month.

    Months are ordered newest first. The date range ends at 00:00 on the year's last day.
    """
    export = Export(spark, data_dir)
    videos = export.read("video_details")
    channels = export.read("channel_details")
    return reports.monthly_dashboard(videos, channels, YEAR_START, YEAR_END)


_MONTH_COUNTS = ", ".join(
    f"count(videoid) FILTER ({sql.PUBLISH_MONTH} = '{month}') AS {reports.month_column_name(month)}"
    for month in reversed(months_spanned(YEAR_START, YEAR_END))
)

REPORT_MONTHLY_DASHBOARD_SQL = f"""
SELECT channelname, {_MONTH_COUNTS}
FROM video_details JOIN channel_details USING (channelid)
WHERE publishdate BETWEEN '{YEAR_START}' AND '{YEAR_END}'
GROUP BY channelname
"""


def report_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's percentage change in uploads between consecutive active months.

    Months without uploads are skipped; `calendar_month_change` counts them as zero.
    """
    export = Export(spark, data_dir)
    return reports.monthly_change(
        export.read("video_details"), export.read("channel_details")
    )


REPORT_MONTHLY_CHANGE_SQL = """
SELECT channelname, month, uploads AS videocount,
    (uploads - previous) * 100 / previous AS percentchange
FROM (
    SELECT channelid, month, count(*) AS uploads,
        lag(count(*)) OVER (PARTITION BY channelid ORDER BY month) AS previous
    FROM (SELECT channelid, date_trunc('month', publishdate)::TIMESTAMP AS month FROM video_details)
    GROUP BY channelid, month
) JOIN channel_details USING (channelid)
"""


def report_consistent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that uploaded in each of the last 12 complete months.

    The current month is excluded because a channel may still upload before it ends.
    """
    export = Export(spark, data_dir)
    videos = export.read("video_details")
    channels = export.read("channel_details")
    return reports.consistent_channels(videos, channels, AS_OF)


REPORT_CONSISTENT_CHANNELS_SQL = f"""
SELECT channelname FROM channel_details
WHERE channelid IN (
    SELECT channelid FROM video_details WHERE {sql.IN_COMPLETE_MONTHS}
    GROUP BY channelid HAVING count(DISTINCT {sql.PUBLISH_MONTH}) = 12
)
"""


def report_outlier_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view count outliers across all channels, most viewed first.

    The threshold is the mean of all view counts plus two sample standard deviations.
    """
    export = Export(spark, data_dir)
    return reports.outlier_videos(
        export.read("video_details"), export.read("channel_details")
    )


REPORT_OUTLIER_VIDEOS_SQL = """
SELECT DISTINCT channelname, title, viewcount
FROM (FROM video_details
      QUALIFY viewcount > avg(viewcount) OVER () + 2 * stddev_samp(viewcount) OVER ())
JOIN channel_details USING (channelid)
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each of the eight reports to a Parquet directory.

    All reports use the same snapshot. Returns row and distinct channel name counts per report.
    """
    workspace = Workspace(spark, data_dir)
    database = workspace.database(*WAREHOUSE_TABLES)
    output_dir = workspace.path("reports")
    return publish.publish_reports(
        spark, database, output_dir, YEAR_START, YEAR_END, AS_OF
    )


PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count,
        count(DISTINCT channelname) AS channel_names FROM ({statement})"""
    for name, statement in {
        "report_subscriber_counts": REPORT_SUBSCRIBER_COUNTS_SQL,
        "report_videos_published": REPORT_VIDEOS_PUBLISHED_SQL,
        "report_top_videos": REPORT_TOP_VIDEOS_SQL,
        "report_average_views": REPORT_AVERAGE_VIEWS_SQL,
        "report_monthly_dashboard": REPORT_MONTHLY_DASHBOARD_SQL,
        "report_monthly_change": REPORT_MONTHLY_CHANGE_SQL,
        "report_consistent_channels": REPORT_CONSISTENT_CHANNELS_SQL,
        "report_outlier_videos": REPORT_OUTLIER_VIDEOS_SQL,
    }.items()
)
