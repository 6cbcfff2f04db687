"""Channel upload timing and frequency metrics.

Window functions here run over one row per channel and day or month, so partition size is bounded
by the date range, not the video count. Cadence needs every upload in order and uses sliced windows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    max_by,
    row_number,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from viewledger.crawl.channels import channel_ids
from viewledger.functions.measures import percent_change, total
from viewledger.functions.nulls import all_not_null
from viewledger.functions.times import (
    month_index,
    start_of_month,
    interval_seconds,
    shift_month,
    within_trailing_months,
)
from viewledger.operators.ordered import median_of, with_middle_flag, with_running_max
from viewledger.session import materialize


def monthly_uploads(videos: DataFrame) -> DataFrame:
    """Count `uploads` per `channelid` and calendar `month`, skipping null channels and dates."""
    return (
        videos.filter(all_not_null("channelid", "publishdate"))
        .groupBy("channelid", start_of_month("publishdate").alias("month"))
        .agg(count("*").alias("uploads"))
    )


def upload_series(videos: DataFrame, as_of: date, months: int) -> DataFrame:
    """Build each channel's `series` array of upload counts for the complete months before `as_of`.

    Months are ordered oldest first, with 0 for inactive months. Fully inactive channels are omitted.
    """
    recent_videos = videos.filter(within_trailing_months("publishdate", as_of, months))
    monthly_counts = [
        total(when(col("month") == shift_month(as_of, offset), col("uploads")))
        for offset in range(-months, 0)
    ]
    return (
        monthly_uploads(recent_videos)
        .groupBy("channelid")
        .agg(array(*monthly_counts).alias("series"))
    )


def calendar_month_change(
    videos: DataFrame, channels: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute uploads and month-over-month change per channel for each recent complete month.

    Months with no uploads are included.
    """
    active_series = upload_series(videos, as_of, months + 1)
    series = channel_ids(channels).join(active_series, "channelid", "left")
    step = col("step")
    uploads, previous_uploads = (
        zeroifnull(get("series", index)) for index in (step, step - 1)
    )
    return series.withColumn("step", explode(sequence(lit(1), lit(months)))).select(
        "channelid",
        add_months(lit(shift_month(as_of, -months - 1)), step).alias("month"),
        uploads.alias("uploads"),
        previous_uploads.alias("previous_uploads"),
        percent_change(uploads, previous_uploads).alias("percentchange"),
    )


def upload_cadence(videos: DataFrame) -> DataFrame:
    """Compute each channel's mean, median and longest gap between uploads, in seconds."""
    upload_cols = ["channelid", "videoid", "publishdate"]
    uploads = videos.select(*upload_cols).filter(all_not_null(*upload_cols)).distinct()
    with_previous = with_running_max(
        uploads, ["channelid"], ["publishdate", "videoid"], "publishdate"
    )
    previous_date = col("publishdate_before")
    gap = interval_seconds(col("publishdate") - previous_date).cast("double")
    gap_counts = (
        with_previous.filter(previous_date.isNotNull())
        .groupBy("channelid", gap.alias("gap"))
        .agg(count("*").alias("times"), F.min(previous_date).alias("first_start"))
    )
    return (
        with_middle_flag(gap_counts, ["channelid"], "gap", "times")
        .groupBy("channelid")
        .agg(
            (F.sum("times") + 1).alias("uploads"),
            (F.sum(col("gap") * col("times")) / F.sum("times")).alias("mean_gap"),
            median_of("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            max_by("first_start", "gap").alias("silence_start"),
        )
    )


def upload_streaks(videos: DataFrame) -> DataFrame:
    """Find each channel's streaks of active months and flag the longest (the latest, if tied)."""
    channel_window = Window.partitionBy("channelid")
    # Gaps and islands: month index minus row number is constant within a streak, so identifies it.
    streak_id = month_index("month") - row_number().over(
        channel_window.orderBy("month")
    )
    streaks = (
        monthly_uploads(videos)
        .withColumn("run", streak_id)
        .groupBy("channelid", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("uploads").alias("uploads"),
        )
    )
    length_window = channel_window.orderBy(desc("months"), desc("first_month"))
    return streaks.withColumn("is_longest", row_number().over(length_window) == 1).drop(
        "run"
    )


def rolling_activity(videos: DataFrame, days: int = 28) -> DataFrame:
    """Compute trailing-`days` uploads and views, plus cumulative views, per channel upload day."""
    daily_totals = (
        videos.filter(all_not_null("channelid", "publishdate"))
        .groupBy("channelid", col("publishdate").cast("date").alias("day"))
        .agg(count("*").alias("uploads"), total("viewcount").alias("views"))
    )
    cumulative_window = Window.partitionBy("channelid").orderBy("day_number")
    trailing_window = cumulative_window.rangeBetween(1 - days, Window.currentRow)
    return daily_totals.withColumn("day_number", unix_date("day")).select(
        "channelid",
        "day",
        "uploads",
        F.sum("uploads").over(trailing_window).alias(f"uploads_{days}d"),
        F.sum("views").over(trailing_window).alias(f"views_{days}d"),
        F.sum("views").over(cumulative_window).alias("views_to_date"),
    )


def cohort_retention(videos: DataFrame) -> DataFrame:
    """Compute the share of each first-upload cohort active per month, filling gaps with zero."""
    first_month = F.min("month").over(Window.partitionBy("channelid"))
    active_counts = materialize(
        monthly_uploads(videos)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active"))
    )
    last_month = active_counts.agg(F.max("month")).scalar()
    cohorts = active_counts.filter(col("month") == col("cohort_month")).select(
        "cohort_month",
        col("active").alias("cohort_size"),
        last_month.alias("last_month"),
    )
    cohort_age = month_index("last_month") - month_index("cohort_month")
    month_spine = cohorts.withColumn(
        "months_since", explode(sequence(lit(0), cohort_age))
    ).withColumn("month", add_months("cohort_month", "months_since"))
    active_channels = zeroifnull("active")
    return month_spine.join(active_counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_channels.alias("active_channels"),
        (active_channels / col("cohort_size")).alias("retention"),
    )
