"""Cluster similar channels into segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from viewledger.functions.nulls import all_not_null
from viewledger.functions.times import start_of_month
from viewledger.session import materialize

FEATURES = ("log_uploads", "mean_log_views", "active_months")
# A standard deviation this small is rounding error in an otherwise constant feature.
_MIN_STDDEV = 1e-9


def channel_features(videos: DataFrame) -> DataFrame:
    """Compute ln(1 + uploads), mean ln(1 + views) and the number of active months per channel."""
    return (
        videos.filter(all_not_null("channelid", "publishdate"))
        .filter(col("viewcount") >= 0)
        .groupBy("channelid")
        .agg(
            log1p(count("*")).alias("log_uploads"),
            avg(log1p("viewcount")).alias("mean_log_views"),
            count_distinct(start_of_month("publishdate"))
            .cast("int")
            .alias("active_months"),
        )
    )


def segment_channels(
    videos: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each channel's features and `segment`, using k-means on the standardized features."""
    channels = materialize(channel_features(videos))
    if channels.isEmpty():
        return channels.withColumn("segment", lit(0))
    stats = channels.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_columns = {
        f"scaled_{name}": (
            (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats)
    }
    assembler = VectorAssembler(inputCols=list(scaled_columns), outputCol="features")
    vectors = assembler.transform(channels.withColumns(scaled_columns))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.03, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).select(*channels.columns, "segment")
