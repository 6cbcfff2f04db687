"""Plan the API requests that refresh the view count of every known video."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc_nulls_last,
    floor,
    get,
    lit,
    nullif,
    size,
    sort_array,
    struct,
)

from viewledger.operators.ordered import with_row_numbers
from viewledger.sources.warehouse import read_warehouse


def plan_refresh(
    spark: SparkSession,
    database: str,
    key_slots: Sequence[int],
    output: str,
    request_size: int = 50,
    daily_requests: int = 100,
) -> DataFrame:
    """Overwrite a Parquet folder with batched statistics requests, newest videos first.

    Every video in the two video tables appears in exactly one request of up to `request_size` ids.
    Each day, every API key in ascending order is assigned the next `daily_requests` requests;
    without keys, `day_no` and `key_slot` are null. Returns the plan read back from `output`.
    """
    _, videos, popular = read_warehouse(spark, database)
    all_videos_df = videos.unionByName(popular).filter(col("videoid") != "")
    publish_dates_df = all_videos_df.groupBy("videoid").agg(
        F.max("publishdate").alias("published")
    )
    ranked_df = with_row_numbers(
        publish_dates_df, [], [desc_nulls_last("published"), "videoid"], "place"
    )
    request_index = floor((col("place") - 1) / request_size).alias("earlier")
    ordered_ids = sort_array(collect_list(struct("place", "videoid")))["videoid"]

    slots = lit(sorted(set(key_slots))).cast("array<int>")
    quota_bucket = floor(col("earlier") / daily_requests)
    num_keys = nullif(size(slots), lit(0))
    plan_df = (
        ranked_df.groupBy(request_index)
        .agg(ordered_ids.alias("ids"))
        .select(
            (col("earlier") + 1).alias("request_no"),
            (floor(quota_bucket / num_keys) + 1).alias("day_no"),
            get(slots, (quota_bucket % num_keys).cast("int")).alias("key_slot"),
            array_join("ids", ",").alias("video_ids"),
            size("ids").alias("id_count"),
        )
    )
    plan_df.write.parquet(output, mode="overwrite")
    return spark.read.schema(plan_df.schema).parquet(output)
