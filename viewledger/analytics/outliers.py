"""Per-channel outlier detection and a global threshold that is robust to viral videos."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log1p, stddev_samp

from viewledger.analytics.reports import outlier_threshold
from viewledger.operators.joins import lookup_join
from viewledger.session import materialize

_CLIPPING_PASS_SCHEMA = pa.schema(
    {
        "round_no": "int32",
        "videos": "int64",
        "threshold_views": "double",
        "removed": "int64",
    }
)


def channel_outliers(videos: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Return videos over `sigmas` standard deviations above their channel's mean, with z-scores."""
    view_counts = videos.select("channelid", "videoid", "viewcount")
    channel_stats = view_counts.groupBy("channelid").agg(
        avg("viewcount").alias("mean"),
        stddev_samp("viewcount").alias("deviation"),
        outlier_threshold(sigmas).alias("threshold"),
    )
    z_score = (col("viewcount") - col("mean")) / col("deviation")
    return (
        lookup_join(
            view_counts, channel_stats.filter(col("deviation") > 0), ["channelid"]
        )
        .filter(col("viewcount") > col("threshold"))
        .groupBy(*view_counts.columns)
        .agg(F.max("threshold").alias("threshold"), F.max(z_score).alias("z_score"))
    )


def sigma_clipped_threshold(videos: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Iteratively sigma-clip high outliers of ln(1 + views) until a pass removes none.

    Returns one row per pass. The videos are scanned once to build a histogram of distinct view
    counts, and each pass is a single aggregation over that much smaller table.
    """
    histogram = materialize(
        videos.filter(col("viewcount") >= 0)
        .groupBy(log1p("viewcount").alias("x"))
        .agg(F.count("*").alias("videos"))
    )
    passes = []
    count, mean, stddev = _compute_clipped_stats(histogram, math.inf, 0.0)
    while count >= 2:
        threshold = mean + sigmas * stddev
        retained_count, mean, stddev = _compute_clipped_stats(
            histogram, threshold, mean
        )
        passes.append(
            (len(passes) + 1, count, math.expm1(threshold), count - retained_count)
        )
        if retained_count == count:
            break
        count = retained_count
    table = pa.Table.from_pylist(
        [dict(zip(_CLIPPING_PASS_SCHEMA.names, row)) for row in passes],
        _CLIPPING_PASS_SCHEMA,
    )
    return videos.sparkSession.createDataFrame(table)


def _compute_clipped_stats(
    histogram: DataFrame, threshold: float, approx_mean: float
) -> tuple[int, float, float]:
    """Return the count, mean and sample standard deviation of values at or below `threshold`.

    Values are centered on `approx_mean` before summing to keep the variance numerically stable.
    """
    offset = col("x") - approx_mean
    weight = col("videos")
    count, offset_sum, offset_sq_sum, min_value, max_value = (
        histogram.filter(col("x") <= threshold)
        .agg(
            F.sum(weight),
            F.sum(weight * offset),
            F.sum(weight * offset * offset),
            F.min("x"),
            F.max("x"),
        )
        .first()
    )
    if min_value == max_value:
        return count or 0, min_value, 0.0
    variance = max(offset_sq_sum - offset_sum * offset_sum / count, 0.0) / (count - 1)
    return count, approx_mean + offset_sum / count, math.sqrt(variance)
