"""Decompose video views into channel and month fixed effects."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    inline,
    lit,
    log1p,
    map_from_arrays,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from viewledger.functions.nulls import all_not_null
from viewledger.functions.times import start_of_month
from viewledger.session import materialize

# Eigenvalues of the scaled system lie between 0 and 1; anything below this is rounding error.
_RANK_TOLERANCE = 1e-12


def channel_month_effects(videos: DataFrame) -> DataFrame:
    """Fit ln(1 + views) as a channel effect plus a month effect by least squares.

    Returns one row per channel and active month; month effects average 0 over the videos. Given
    the month effects, a channel's effect is its mean residual. Substituting that leaves one
    equation per month, which Spark aggregates in one pass, so the fit is exact without iterating.
    """
    channel_months = materialize(
        videos.filter(all_not_null("channelid", "publishdate"))
        .filter(col("viewcount") >= 0)
        .groupBy("channelid", start_of_month("publishdate").alias("month"))
        .agg(count("*").alias("videos"), avg(log1p("viewcount")).alias("level"))
    )
    months = sorted(
        month for (month,) in channel_months.select("month").distinct().collect()
    )
    month_index = array_position(lit(months).cast("array<date>"), col("month")) - 1
    channel_months = channel_months.withColumn("index", month_index.cast("int"))

    effects = _solve_month_effects(channel_months, len(months)) if months else []
    month_effect = get(lit(effects).cast("array<double>"), "index")
    channel_window = Window.partitionBy("channelid")
    residual_sum = F.sum(col("videos") * (col("level") - month_effect)).over(
        channel_window
    )
    fitted = channel_months.select(
        "channelid",
        "month",
        "videos",
        (residual_sum / F.sum("videos").over(channel_window)).alias("channel_effect"),
        month_effect.alias("month_effect"),
    )
    typical_views = exp(col("channel_effect") + col("month_effect"))
    return fitted.withColumn("typical_views", typical_views)


def _solve_month_effects(channel_months: DataFrame, n_months: int) -> list[float]:
    """Build and solve the normal equations for the month effects, one equation per month."""
    video_count = col("videos")
    channels = channel_months.groupBy("channelid").agg(
        collect_list(struct("index", "videos", "level")).alias("cells"),
        F.sum(video_count).alias("channel_videos"),
        (F.sum(video_count * col("level")) / F.sum(video_count)).alias("channel_level"),
    )
    videos_by_month = map_from_arrays("cells.index", "cells.videos")
    month_shares = transform(
        sequence(lit(0), lit(n_months - 1)),
        lambda month: zeroifnull(try_element_at(videos_by_month, month))
        / col("channel_videos"),
    )
    equations = sorted(
        channels.withColumn("shares", array_to_vector(month_shares))
        .select("shares", "channel_level", inline("cells"))
        .groupBy("index")
        .agg(
            F.sum(video_count).alias("size"),
            F.sum(video_count * (col("level") - col("channel_level"))).alias("excess"),
            Summarizer.sum(col("shares"), video_count).alias("overlap"),
        )
        .collect()
    )
    month_weights = np.array([row.size for row in equations], dtype=float)
    overlap = np.array([row.overlap.toArray() for row in equations])
    rhs = np.array([row.excess for row in equations])

    # The system is singular: channel and month effects are at best identified up to a constant.
    scale = np.sqrt(month_weights)
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(n_months) - overlap / np.outer(scale, scale)
    )
    nonzero = eigvals > _RANK_TOLERANCE
    effects = (
        eigvecs[:, nonzero]
        @ (eigvecs[:, nonzero].T @ (rhs / scale) / eigvals[nonzero])
        / scale
    )
    return (effects - np.average(effects, weights=month_weights)).tolist()
