"""The eight standard reports.

Reports are defined on the join of videos to channels, where a duplicated channel counts twice.
The full join is never computed: videos are pre-aggregated per channel, and duplicate channel rows
collapse into one weighted row, so neither skewed nor duplicated channels cause join fan-out.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    greatest,
    lag,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from viewledger.crawl.channels import channel_ids
from viewledger.functions.measures import percent_change, integer_divide, to_decimal
from viewledger.functions.times import (
    start_of_day,
    start_of_month,
    months_spanned,
    within_days,
    within_trailing_months,
)
from viewledger.operators.joins import lookup_join

# Hardcoded so that dashboard column names do not depend on the system locale.
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_MIN_BIGINT = -(2**63)


def subscriber_counts(channels: DataFrame) -> DataFrame:
    """Return the name and subscriber count of every channel row."""
    return channels.select("channelname", "subscribercount")


def videos_published(channels: DataFrame) -> DataFrame:
    """Return the name and API-reported all-time video count of every channel row."""
    return channels.select("channelname", "videocount")


def top_videos(popular: DataFrame, channels: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most viewed distinct (channel name, title, views, publish time) rows."""
    # A video gets one row per channel name, in name order, so only the first `k` names can rank.
    name_window = Window.partitionBy("channelid").orderBy(asc_nulls_last("channelname"))
    names = _channel_names(channels).withColumn("place", row_number().over(name_window))
    candidates = _filter_top_k_candidates(popular, channels, k).select(
        "channelid", "title", "viewcount", "publishdate"
    )
    with_names = candidates.distinct().join(
        names.filter(col("place") <= k), "channelid"
    )
    entries = with_names.select(
        "channelname", "title", "viewcount", "publishdate"
    ).distinct()
    tiebreakers = [
        asc_nulls_last(name) for name in ("channelname", "title", "publishdate")
    ]
    return entries.orderBy(desc_nulls_last("viewcount"), *tiebreakers).limit(k)


def _filter_top_k_candidates(
    popular: DataFrame, channels: DataFrame, k: int
) -> DataFrame:
    """Prune rows whose view count is too low for the top `k`.

    If `k` known channels have distinct maximum view counts, the smallest is a lower bound for the
    top `k`. The bound needs only two narrow columns and keeps nearly all titles out of the shuffle.
    """
    max_views = popular.groupBy("channelid").agg(F.max("viewcount").alias("best"))
    known_max_views = (
        max_views.join(channel_ids(channels), "channelid").select("best").distinct()
    )
    top_max_views = known_max_views.orderBy(desc("best")).limit(k)
    lower_bound = when(F.count("best") == k, F.min("best")).otherwise(_MIN_BIGINT)
    views = col("viewcount")
    return popular.filter(
        views.isNull() | (views >= top_max_views.agg(lower_bound).scalar())
    )


def average_views(
    videos: DataFrame, channels: DataFrame, integer_mean: bool = False
) -> DataFrame:
    """Return mean views per channel name, highest first; channels sharing a name are combined.

    `integer_mean` truncates the mean, matching warehouses whose `AVG` of integers is an integer.
    """
    per_channel = videos.groupBy("channelid").agg(
        F.sum(to_decimal("viewcount")).alias("views"),
        F.count("viewcount").alias("videos"),
    )
    views, count = (F.sum(col(name) * col("copies")) for name in ("views", "videos"))
    mean = (
        integer_divide(views, count) if integer_mean else try_divide(views, count * 1.0)
    )
    return (
        _join_channel_names(per_channel, channels)
        .groupBy("channelname")
        .agg(mean.alias("avg_views_per_video"))
        .orderBy(desc_nulls_last("avg_views_per_video"), asc_nulls_last("channelname"))
    )


def monthly_dashboard(
    videos: DataFrame,
    channels: DataFrame,
    start: date,
    end: date,
    whole_end_day: bool = False,
) -> DataFrame:
    """Pivot upload counts per channel name into one column per month, from `end` back to `start`.

    The range ends at 00:00 on `end`, matching SQL's `BETWEEN` with a date-only bound;
    `whole_end_day` includes the rest of that day.
    """
    in_range = within_days("publishdate", start, end)
    if not whole_end_day:
        in_range &= col("publishdate") <= start_of_day(end)
    monthly = (
        videos.filter(in_range)
        .groupBy("channelid", start_of_month("publishdate").alias("month"))
        .agg(F.count("videoid").alias("uploads"))
    )
    uploads = col("uploads") * col("copies")
    month_columns = [
        F.sum(when(col("month") == month, uploads).otherwise(0)).alias(
            month_column_name(month)
        )
        for month in reversed(months_spanned(start, end))
    ]
    with_names = _join_channel_names(monthly, channels)
    return (
        with_names.groupBy("channelname")
        .agg(*month_columns)
        .orderBy(asc_nulls_last("channelname"))
    )


def month_column_name(month: date) -> str:
    """Return the dashboard column name for a month, such as `august_2024`."""
    return f"{_MONTH_NAMES[month.month - 1]}_{month.year}"


def monthly_change(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's monthly uploads and percent change from its previous *active* month.

    Undated videos fall in a null month, sorted last. The window runs over months, not videos.
    """
    month = start_of_month("publishdate").cast("timestamp_ntz").alias("month")
    monthly = videos.groupBy("channelid", month).agg(F.count("*").alias("videocount"))
    month_window = Window.partitionBy("channelid").orderBy(asc_nulls_last("month"))
    change = percent_change(col("videocount"), lag("videocount").over(month_window))
    with_names = lookup_join(
        channels.select("channelid", "channelname"),
        monthly.withColumn("percentchange", change),
        ["channelid"],
    )
    order = [asc_nulls_last("channelname"), asc_nulls_last("month"), "channelid"]
    return with_names.orderBy(*order).drop("channelid")


def consistent_channels(
    videos: DataFrame, channels: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Return channels with uploads in all `months` full months before `as_of` (default: UTC today)."""
    as_of = as_of or datetime.now(timezone.utc).date()
    always_active = (
        videos.filter(within_trailing_months("publishdate", as_of, months))
        .groupBy("channelid")
        .agg(count_distinct(start_of_month("publishdate")).alias("active_months"))
        .filter(col("active_months") == months)
    )
    names = channels.select("channelid", "channelname")
    qualified = lookup_join(names, always_active, ["channelid"], "left_semi")
    return qualified.orderBy(asc_nulls_last("channelname"), "channelid").select(
        "channelname"
    )


def outlier_threshold(sigmas: float = 2.0, integer_mean: bool = False) -> Column:
    """Build an aggregate expression: mean `viewcount` plus `sigmas` sample standard deviations."""
    if integer_mean:
        mean = integer_divide(F.sum(to_decimal("viewcount")), F.count("viewcount"))
    else:
        # Floating-point rounding can put the mean of very large, equal counts below their minimum.
        mean = greatest(avg("viewcount"), F.min("viewcount"))
    return mean + sigmas * stddev_samp("viewcount")


def outlier_videos(
    videos: DataFrame,
    channels: DataFrame,
    sigmas: float = 2.0,
    integer_mean: bool = False,
) -> DataFrame:
    """Return the distinct videos above the global outlier threshold, most viewed first."""
    threshold = videos.agg(outlier_threshold(sigmas, integer_mean)).scalar()
    outliers = videos.filter(col("viewcount") > threshold)
    columns = ["channelname", "title", "viewcount"]
    tiebreakers = [asc_nulls_last("channelname"), asc_nulls_last("title")]
    entries = _distinct_with_names(outliers, _channel_names(channels), columns)
    return entries.orderBy(desc("viewcount"), *tiebreakers)


def _channel_names(channels: DataFrame) -> DataFrame:
    """Return the distinct (channel id, name) pairs, with their row counts in `copies`."""
    return channels.groupBy("channelid", "channelname").agg(
        F.count("*").alias("copies")
    )


def _join_channel_names(per_channel: DataFrame, channels: DataFrame) -> DataFrame:
    """Join channel names and their `copies` counts to the per-channel aggregates."""
    return lookup_join(
        _channel_names(channels), per_channel, ["channelid"], sized_by=channels
    )


def _distinct_with_names(
    videos: DataFrame, names: DataFrame, columns: list[str]
) -> DataFrame:
    """Join videos to channel names and select `columns`, deduplicating before and after."""
    video_columns = [name for name in columns if name in videos.columns]
    deduped = videos.select("channelid", *video_columns).distinct()
    return (
        lookup_join(deduped, names, ["channelid"], sized_by=videos)
        .select(*columns)
        .distinct()
    )
