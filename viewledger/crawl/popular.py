"""Extract popular videos from each channel's most-viewed search page and its statistics request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    size,
)

from viewledger.crawl.channels import search_pages
from viewledger.crawl.responses import ok_responses
from viewledger.functions.nulls import empty_to_null
from viewledger.functions.parsing import parse_counter
from viewledger.functions.text import decode_entities
from viewledger.operators.joins import lookup_join


def extract_popular(
    channels: DataFrame, responses: DataFrame, decode_titles: bool = False
) -> DataFrame:
    """Return one row per statistics item that matches a hit on a listed channel's search page.

    The title comes from the video's first hit on the page. The view count and publish time (left
    as a string) come from the statistics. A channel that was fetched twice yields duplicate rows.
    """
    pages = search_pages(channels, responses, "popular_search").filter("listed")
    hits = pages.select(
        col("page_seq").alias("parent_seq"),
        "channelid",
        col("items.id.videoId").alias("hit_ids"),
        col("items.snippet.title").alias("hit_titles"),
    )
    statistics = ok_responses(responses, "popular_stats").select("parent_seq", "items")
    requests = responses.filter(col("kind") == "popular_stats")
    joined = lookup_join(statistics, hits, ["parent_seq"], sized_by=requests)

    hit_position = array_position("hit_ids", col("item.id")).cast("int")
    title = empty_to_null(get("hit_titles", hit_position - 1))
    matched = joined.withColumn("item", explode("items")).filter(hit_position > 0)
    return matched.select(
        empty_to_null(col("channelid")).alias("channelid"),
        empty_to_null(col("item.id")).alias("videoid"),
        (decode_entities(title) if decode_titles else title).alias("title"),
        parse_counter(col("item.statistics.viewCount")).alias("viewcount"),
        empty_to_null(col("item.snippet.publishedAt")).alias("publishdate"),
    )


def statistics_requests(responses: DataFrame) -> DataFrame:
    """Return the video ids to look up for each successful most-viewed page.

    The ids are comma-separated, in the order they appear on the page.
    """
    raw_ids = coalesce("items.id.videoId", array().cast("array<string>"))
    ids = array_remove(array_compact(raw_ids), "")
    return ok_responses(responses, "popular_search").select(
        "seq",
        col("request_key").alias("channelid"),
        array_join(ids, ",").alias("video_ids"),
        size(ids).alias("id_count"),
    )
