"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark.

Merging has two stages: scan task sketches are merged into `MERGE_BUCKETS` partial sketches per
group, then into one. This bounds the final merge regardless of the number of scan tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    spark_partition_id,
    when,
    xxhash64,
)

from viewledger.functions.nulls import all_not_null
from viewledger.functions.text import words
from viewledger.functions.times import start_of_month

MERGE_BUCKETS = 1024

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# HyperLogLog with 2^14 registers: 16 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks m items is off by at most 3.5 / m of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5
# A KLL sketch of size k is within about 3 / k of the true rank with 99% confidence.
_RANK_ERROR = 3.0


def view_quantiles(videos: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 views per channel and overall (the row with a null `channelid`).

    Each estimate is an actual, unrounded view count. With high probability its rank is off by at
    most `rank_error` times the group size, and it is exact for up to 3 / `rank_error` videos.
    """
    sketch_size = min(round(_RANK_ERROR / rank_error), 65_535)
    partial_sketches = (
        videos.filter(all_not_null("channelid", "viewcount"))
        .select(explode(array("channelid", lit(None))).alias("channelid"), "viewcount")
        .groupBy("channelid", _merge_bucket())
        .agg(kll_sketch_agg_bigint("viewcount", sketch_size).alias("sketch"))
    )
    merged = partial_sketches.groupBy("channelid").agg(
        kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    )
    return merged.select(
        "channelid",
        kll_sketch_get_n_bigint("sketch").alias("videos"),
        *[
            kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
            for name, quantile in _QUANTILES.items()
        ],
    )


def monthly_summaries(videos: DataFrame) -> DataFrame:
    """Summarize each publish month as a row count and bounded-size HLL sketches of its ids."""
    return (
        videos.filter(all_not_null("publishdate"))
        .groupBy(start_of_month("publishdate").alias("month"), _merge_bucket())
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("videoid").alias("video_sketch"),
            _distinct_sketch("channelid").alias("channel_sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_union_agg(name).alias(name)
                for name in ("video_sketch", "channel_sketch")
            ],
        )
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing first because it would skip empty strings, which are valid ids."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per month, per year and overall (`all`) from summaries.

    Multiple summaries of the same month, such as those from successive batches, are also merged.
    """
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("video_sketch")).alias("videos"),
            hll_sketch_estimate(hll_union_agg("channel_sketch")).alias("channels"),
        )
    )


def frequent_words(
    videos: DataFrame, min_support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find words that make up at least `min_support` of each month's title words, in one pass.

    Frequencies are accurate to within `error`, and no word below `min_support - error` is reported.
    Both are guaranteed by sizing the sketch for half that error and thresholding at the midpoint.
    """
    max_items_tracked = lit(round(_FREQUENT_ITEMS_ERROR / (error / 2)))
    max_results = lit(int(1 / (min_support - error)) + 1)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("word"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_results)
    top_words = (
        videos.filter(all_not_null("publishdate"))
        .select(
            start_of_month("publishdate").alias("month"),
            explode(words("title")).alias("word"),
        )
        .groupBy("month", _merge_bucket())
        .agg(partial_sketch.alias("sketch"), count("*").alias("words"))
        .groupBy("month")
        .agg(merged_sketch.alias("sketch"), F.sum("words").alias("month_words"))
        .select("month", inline(estimates).alias("word", "occurrences"), "month_words")
    )
    return top_words.filter(
        col("occurrences") >= (min_support - error / 2) * col("month_words")
    )


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_BUCKETS).alias("merger")
