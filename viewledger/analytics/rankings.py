"""Exact rankings of videos and channels by views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
)

from viewledger.functions.nulls import all_not_null
from viewledger.functions.ordering import highest_first, latest_first, smallest_first
from viewledger.functions.times import start_of_month
from viewledger.operators.joins import lookup_join
from viewledger.operators.ordered import with_running_totals
from viewledger.operators.selection import first_row_per_group, top_per_group
from viewledger.session import materialize


def most_viewed_per_channel(videos: DataFrame, k: int = 50) -> DataFrame:
    """Return each channel's `k` most viewed videos, ranked from 1; ties go to the smaller id."""
    return _top_videos_per_channel(videos, "viewcount", k)


def newest_per_channel(videos: DataFrame, k: int = 50) -> DataFrame:
    """Return each channel's `k` newest videos, ranked from 1; ties go to the smaller id."""
    return _top_videos_per_channel(videos, "publishdate", k)


def _top_videos_per_channel(videos: DataFrame, measure: str, k: int) -> DataFrame:
    keys = ["channelid", "videoid"]
    dedup_order = [
        highest_first("viewcount"),
        latest_first("publishdate"),
        smallest_first("title"),
    ]
    deduped = first_row_per_group(videos.filter(all_not_null(*keys)), keys, dedup_order)
    top_videos = top_per_group(
        deduped, ["channelid"], [desc_nulls_last(measure)], "videoid", k
    )
    return top_videos.select(
        "channelid", "position", "videoid", "title", "viewcount", "publishdate"
    )


def monthly_leaderboard(videos: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` channels by views per publish month, with their previous month's rank.

    All channels are ranked because a top channel may have been outside the previous top `k`.
    """
    monthly = (
        videos.filter(all_not_null("channelid", "publishdate", "viewcount"))
        .groupBy(start_of_month("publishdate").alias("month"), "channelid")
        .agg(F.sum("viewcount").alias("views"), lit(1).alias("channels"))
    )
    order = [desc("views"), "channelid"]
    ranked = with_running_totals(monthly, ["month"], order, ["channels", "views"])
    position = col("channels_before") + 1
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "channelid",
        position.alias("previous_position"),
    )
    top_channels = ranked.filter(position <= k).join(
        previous_ranks, ["month", "channelid"], "left"
    )
    return top_channels.select(
        "month",
        position.cast("int").alias("position"),
        "channelid",
        "views",
        "previous_position",
        try_divide("views", "views_total").alias("view_share"),
    )


def view_ranks(videos: DataFrame) -> DataFrame:
    """Compute each video's exact rank by views, overall and per channel, and its percentile.

    Ties share a rank, so ranks are computed on a histogram of view counts and joined back.
    """
    view_counts = videos.select("videoid", "channelid", "viewcount")
    dedup_order = [highest_first("viewcount"), smallest_first("channelid")]
    valid_counts = view_counts.filter(all_not_null("videoid", "viewcount"))
    deduped = materialize(first_row_per_group(valid_counts, ["videoid"], dedup_order))

    videos_before = col("videos_before")
    videos_total = col("videos_total")
    overall_ranks = _cumulative_view_histogram(deduped, []).select(
        "viewcount",
        (videos_before + 1).alias("overall_rank"),
        ((videos_total - videos_before) * 100.0 / videos_total).alias("percentile"),
    )
    channel_ranks = _cumulative_view_histogram(
        deduped.filter(all_not_null("channelid")), ["channelid"]
    ).select("channelid", "viewcount", (videos_before + 1).alias("channel_rank"))
    ranked = lookup_join(deduped, overall_ranks, ["viewcount"])
    ranked = lookup_join(
        ranked, channel_ranks, ["channelid", "viewcount"], "left", sized_by=deduped
    )
    return ranked.select(
        *view_counts.columns, "overall_rank", "channel_rank", "percentile"
    )


def _cumulative_view_histogram(videos: DataFrame, keys: list[str]) -> DataFrame:
    histogram = videos.groupBy(*keys, "viewcount").agg(count("*").alias("videos"))
    return with_running_totals(histogram, keys, [desc("viewcount")], ["videos"])
