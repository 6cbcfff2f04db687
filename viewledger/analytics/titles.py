"""Clean video titles and measure view performance by title word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, explode, log1p

from viewledger.functions.nulls import all_not_null
from viewledger.functions.text import decode_entities, distinct_words
from viewledger.operators.joins import lookup_join
from viewledger.session import repartition_if_small


def clean_titles(videos: DataFrame, column: str = "title") -> DataFrame:
    """Add `clean_<column>`, the text with its HTML entities decoded once, and a `changed` flag."""
    cleaned = videos.withColumn(f"clean_{column}", decode_entities(col(column)))
    return cleaned.withColumn(
        "changed", ~col(column).eqNullSafe(col(f"clean_{column}"))
    )


def word_performance(videos: DataFrame, min_videos: int = 10) -> DataFrame:
    """Compute each title word's `lift`: its videos' views relative to their channel's baseline.

    The baseline is the channel's mean of ln(1 + views). Rows are pre-aggregated by word and channel
    before joining the baselines, so only aggregates are shuffled, not individual occurrences.
    """
    valid_videos = videos.filter(all_not_null("channelid")).filter(
        col("viewcount") >= 0
    )
    with_log_views = valid_videos.withColumn("log_views", log1p("viewcount"))
    baselines = with_log_views.groupBy("channelid").agg(avg("log_views").alias("norm"))
    word_stats = (
        repartition_if_small(with_log_views)
        .withColumn("word", explode(distinct_words("title")))
        .groupBy("word", "channelid")
        .agg(
            count("*").alias("uses"),
            F.sum(col("viewcount").cast("double")).alias("views"),
            F.sum("log_views").alias("log_views"),
        )
    )
    residuals = col("log_views") - col("uses") * col("norm")
    return (
        lookup_join(word_stats, baselines, ["channelid"], sized_by=valid_videos)
        .groupBy("word")
        .agg(
            F.sum("uses").alias("videos"),
            count("*").alias("channels"),
            (F.sum("views") / F.sum("uses")).alias("avg_views"),
            exp(F.sum(residuals) / F.sum("uses")).alias("lift"),
        )
        .filter(col("videos") >= min_videos)
    )
