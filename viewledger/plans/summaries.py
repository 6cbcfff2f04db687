"""Store compact sketches of the video data and run approximate queries on the sketches alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewledger.analytics.sketches import distinct_by_period, monthly_summaries
from viewledger.functions.nulls import all_not_null
from viewledger.operators.membership import build_bloom_filter, filter_definitely_absent


def store_monthly_summaries(videos_df: DataFrame, path: str) -> None:
    """Overwrite `path` with one bounded-size summary per publish month."""
    monthly_summaries(videos_df).write.parquet(path, mode="overwrite")


def estimate_distinct(spark: SparkSession, *paths: str) -> DataFrame:
    """Estimate distinct videos and channels by month, by year and overall from stored summaries."""
    return distinct_by_period(spark.read.parquet(*paths))


def store_collected_ids(videos_df: DataFrame, path: str) -> None:
    """Overwrite `path` with a Bloom filter of the video ids, at about two bytes per id."""
    build_bloom_filter(videos_df, "videoid").write.parquet(path, mode="overwrite")


def screen_for_new_videos(batch_df: DataFrame, path: str) -> DataFrame:
    """Return the batch's video ids that are absent from the stored Bloom filter, with row counts.

    An already collected video is never returned. About one new video in a thousand is missed
    because of a false positive.
    """
    id_counts_df = (
        batch_df.filter(all_not_null("videoid"))
        .groupBy("videoid")
        .agg(count("*").alias("staged_rows"))
    )
    return filter_definitely_absent(
        id_counts_df, "videoid", batch_df.sparkSession.read.parquet(path)
    )
