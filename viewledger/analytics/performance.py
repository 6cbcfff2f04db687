"""View performance metrics by channel, month and publish time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    get,
    grouping_id,
    hour,
    least,
    lit,
    max_by,
    month,
    try_divide,
    weekday,
    when,
)

from viewledger.crawl.channels import channel_ids
from viewledger.functions.measures import (
    divide_if_positive,
    total,
    integer_divide,
    to_decimal,
)
from viewledger.functions.nulls import all_not_null
from viewledger.functions.ordering import highest_first, smallest_first
from viewledger.functions.times import (
    start_of_month,
    within_days,
    within_trailing_months,
)
from viewledger.operators.joins import lookup_join, split_hot_keys
from viewledger.operators.ordered import (
    exact_medians,
    median_of,
    with_middle_flag,
    with_running_totals,
)
from viewledger.operators.selection import first_row_per_group
from viewledger.session import materialize


def channel_scorecard(channels: DataFrame, videos: DataFrame, as_of: date) -> DataFrame:
    """Compute summary metrics for each known channel from its deduplicated videos.

    `active_months` is how many of the twelve complete months before `as_of` had an upload.

    A non-skewed channel's rows are shuffled once, to the task that computes all its metrics. Only
    hot channels incur the extra shuffles needed to spread their rows across tasks.
    """
    projected = videos.select("channelid", "videoid", "viewcount", "publishdate")
    regular_videos, hot_videos = split_hot_keys(
        projected.filter(all_not_null("channelid", "videoid")), ["channelid"]
    )
    # Materialize one row per channel so that no task holds the sorted videos during the join.
    regular_metrics = materialize(
        _aggregate_video_metrics(
            regular_videos.repartition("channelid"), as_of, sliced=False
        )
    )
    video_metrics = regular_metrics.unionByName(
        _aggregate_video_metrics(hot_videos, as_of, sliced=True)
    )
    deduped_channels = first_row_per_group(
        channels.select("channelid", "channelname", "subscribercount").filter(
            all_not_null("channelid")
        ),
        ["channelid"],
        [highest_first("subscribercount"), smallest_first("channelname")],
    )
    views_per_subscriber = divide_if_positive(
        col("total_views"), col("subscribercount")
    )
    return (
        deduped_channels.join(video_metrics, "channelid", "left")
        .fillna(0, ["videos", "total_views", "active_months"])
        .withColumn("views_per_subscriber", views_per_subscriber)
    )


def _aggregate_video_metrics(
    videos: DataFrame, as_of: date, *, sliced: bool
) -> DataFrame:
    """Aggregate the scorecard's video metrics per channel."""
    deduped_videos = first_row_per_group(
        videos,
        ["channelid", "videoid"],
        [highest_first("viewcount")],
        published=F.max("publishdate"),
    )
    # Month numbers are unique across twelve consecutive months, so each maps to one bit of a mask.
    month_bit = call_function("shiftleft", lit(1), month("published"))
    is_recent = within_trailing_months("published", as_of, 12)
    histogram = deduped_videos.groupBy("channelid", "viewcount").agg(
        count("*").alias("videos"),
        count("viewcount").alias("counted"),
        F.min("videoid").alias("videoid"),
        F.max("published").alias("last_upload"),
        bit_or(when(is_recent, month_bit)).alias("month_bits"),
    )
    return (
        with_middle_flag(
            histogram, ["channelid"], "viewcount", "counted", sliced=sliced
        )
        .groupBy("channelid")
        .agg(
            F.sum("videos").alias("videos"),
            F.sum(col("viewcount") * col("videos")).alias("total_views"),
            median_of("viewcount").alias("median_views"),
            max_by("videoid", "viewcount").alias("top_videoid"),
            F.max("last_upload").alias("last_upload"),
            bit_count(bit_or("month_bits")).alias("active_months"),
        )
    )


def monthly_views(
    videos: DataFrame, channels: DataFrame, start: date, end: date
) -> DataFrame:
    """Sum views by known channel and publish month, with subtotals for each and a grand total."""
    monthly_totals = materialize(
        videos.filter(within_days("publishdate", start, end))
        .groupBy("channelid", start_of_month("publishdate").alias("month"))
        .agg(count("*").alias("videos"), total("viewcount").alias("views"))
        .join(channel_ids(channels), "channelid", "left_semi")
    )
    levels = lit(["channel_month", "channel", "month", "total"])
    totals = monthly_totals.cube("channelid", "month").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("videos").alias("videos"),
        F.sum("views").alias("views"),
    )
    share = try_divide("views", monthly_totals.agg(F.sum("views")).scalar()).alias(
        "view_share"
    )
    return totals.select("level", "channelid", "month", "videos", "views", share)


def publish_time_performance(videos: DataFrame) -> DataFrame:
    """Compute the median ratio of views to the channel median by weekday (1 is Monday) and hour."""
    valid_videos = videos.filter(all_not_null("channelid", "publishdate")).filter(
        col("viewcount") >= 0
    )
    with_slots = valid_videos.select(
        "channelid",
        (weekday("publishdate") + 1).alias("weekday"),
        hour("publishdate").alias("hour"),
        "viewcount",
    )
    channel_medians = exact_medians(
        with_slots, ["channelid"], "viewcount", "norm"
    ).filter(col("norm") > 0)
    channel_medians = materialize(channel_medians)

    slot_keys = ["weekday", "hour"]
    relative_views = lookup_join(with_slots, channel_medians, ["channelid"]).select(
        *slot_keys, (col("viewcount") / col("norm")).alias("relative")
    )
    slot_counts = (
        with_slots.groupBy("channelid", *slot_keys)
        .agg(count("*").alias("videos"))
        .join(channel_medians, "channelid", "left_semi")
        .groupBy(*slot_keys)
        .agg(F.sum("videos").alias("videos"), count("*").alias("channels"))
    )
    return slot_counts.join(
        exact_medians(relative_views, slot_keys, "relative", "median_relative_views"),
        slot_keys,
    )


def view_concentration(videos: DataFrame) -> DataFrame:
    """Compute each channel's top video share, video count to reach 80% of views, and Gini index.

    With videos sorted by views, the sum of pairwise differences is the sum of each view count times
    (videos below it - videos above it), which avoids a self-join. All sums are exact decimals.
    """
    keys = ["channelid", "videoid"]
    histogram = (
        videos.filter(all_not_null(*keys))
        .filter(col("viewcount") >= 0)
        .groupBy(*keys)
        .agg(F.max("viewcount").alias("viewcount"))
        .groupBy("channelid", "viewcount")
        .agg(count("*").alias("videos"), F.sum("viewcount").alias("views"))
    )
    running_totals = with_running_totals(
        histogram, ["channelid"], [desc("viewcount")], ["videos", "views"]
    )
    videos_above = col("videos_before")
    videos_below = col("videos_total") - videos_above - col("videos")
    pairwise_diff_sum = F.sum(to_decimal("views") * (videos_below - videos_above)).cast(
        "double"
    )
    return (
        running_totals.filter(col("views_total") > 0)
        .groupBy("channelid")
        .agg(
            F.sum("videos").alias("videos"),
            F.sum("views").alias("total_views"),
            (F.max("viewcount") / F.sum("views")).alias("top_share"),
            F.sum(_videos_to_reach_80_percent()).alias("videos_for_80_percent"),
            (pairwise_diff_sum / F.sum("videos") / F.sum("views")).alias("gini"),
        )
    )


def _videos_to_reach_80_percent() -> Column:
    """Count a histogram row's videos needed to reach 80% of views, after all higher-ranked rows."""
    shortfall = 4 * to_decimal("views_total") - 5 * to_decimal("views_before")
    per_video = 5 * to_decimal("viewcount")
    videos_needed = integer_divide(shortfall + per_video - 1, per_video)
    return when(shortfall > 0, least("videos", videos_needed)).otherwise(0)
