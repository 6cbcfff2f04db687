"""Extract videos from paginated video searches and their statistics lookups.

A *hit* is one item on a search page. The crawler follows each hit with a view count *lookup*,
which references the page in `parent_seq` and the video in `request_key`.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from viewledger.crawl.channels import search_pages
from viewledger.crawl.responses import (
    first_item,
    item_count,
    ok_responses,
    parse_responses,
)
from viewledger.functions.nulls import all_not_null
from viewledger.functions.ordering import highest_first
from viewledger.functions.parsing import parse_counter, to_utc
from viewledger.functions.text import decode_entities
from viewledger.functions.times import within_days
from viewledger.operators.joins import lookup_join
from viewledger.operators.ordered import with_row_numbers
from viewledger.operators.selection import first_row_per_group, union_all
from viewledger.schemas import VIDEOS
from viewledger.session import materialize, release

log = logging.getLogger(__name__)


def video_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `videoid` across one or more tables."""
    ids = union_all(table.select("videoid") for table in tables)
    return ids.filter(all_not_null("videoid")).distinct()


def extract_videos(
    channels: DataFrame,
    responses: DataFrame,
    start: date,
    end: date,
    max_videos: int | None = None,
    collected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per video published by the given channels from `start` through `end`.

    Each video's values come from its first hit with a usable lookup, so a failed lookup drops
    only that hit. Each channel is limited to its `max_videos` newest videos (no limit if None),
    and a warning reports how many were dropped. Videos in `collected` are skipped and do not
    count toward the limit.
    """
    videos = _first_usable_hits(_join_hits_to_lookups(channels, responses))
    if collected is not None:
        videos = videos.join(video_ids(collected), "videoid", "left_anti")
    selected_videos = _newest_in_window(videos, start, end, max_videos).select(
        *VIDEOS.columns
    )
    return selected_videos.withColumn("title", decode_entities(col("title")))


def classify_hits(
    channels: DataFrame,
    responses: DataFrame,
    start: date,
    end: date,
    max_videos: int | None = None,
) -> DataFrame:
    """Label each hit with its outcome in `extract_videos`: kept, or the reason it is dropped."""
    hits = materialize(
        _join_hits_to_lookups(channels, responses).drop("title", "viewcount")
    )
    first_hits = _first_usable_hits(hits)
    selected_ids = _newest_in_window(first_hits, start, end, max_videos).select(
        "videoid"
    )
    video_status = first_hits.select("videoid", col("place").alias("first_place")).join(
        selected_ids.withColumn("kept", lit(True)), "videoid", "left"
    )
    outcome = (
        when(col("listed").isNull(), "unlisted_channel")
        .when(col("videoid").isNull(), "no_id")
        .when(col("place") > col("first_place"), "repeat")
        .when(col("gone").isNull(), "no_lookup")
        .when(col("gone"), "gone")
        .when(col("publishdate").isNull(), "bad_date")
        .when(~within_days("publishdate", start, end), "outside_window")
        .when(col("kept").isNull(), "over_limit")
        .otherwise("kept")
    )
    joined = lookup_join(hits, video_status, ["videoid"], "left")
    return joined.select("place.*", "channelid", "videoid", outcome.alias("outcome"))


def extract_video_hits(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per hit with a video id on successful pages of the given kinds.

    The columns are `videoid`, `channelid` and `page_seq`.
    """
    searches = responses.filter(col("kind").isin(*kinds))
    pages = parse_responses(searches, "id struct<videoId string>").filter("ok")
    hits = pages.select(
        explode("items.id.videoId").alias("videoid"),
        col("request_key").alias("channelid"),
        col("seq").alias("page_seq"),
    )
    return hits.filter(col("videoid") != "")


def unseen_videos(responses: DataFrame, collected: DataFrame) -> DataFrame:
    """Return videos found in searches but missing from `collected`, with their first occurrence."""
    discovered_videos = (
        extract_video_hits(responses, "video_search")
        .groupBy("videoid")
        .agg(
            min_by("channelid", "page_seq").alias("channelid"),
            F.min("page_seq").alias("first_seq"),
            count("*").alias("hits"),
        )
    )
    return discovered_videos.join(video_ids(collected), "videoid", "left_anti")


def _join_hits_to_lookups(channels: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each hit to its latest successful lookup; `place` gives the hit's fetch order.

    `gone` is true if the lookup returned an empty item list, and null if no lookup succeeded.
    Hits per join key are bounded by the page size and lookups are deduplicated by key, so the
    join is not skewed.
    """
    pages = search_pages(channels, responses, "video_search")
    hits = pages.select("*", posexplode("items").alias("position", "hit")).select(
        "page_seq",
        struct("page_seq", "position").alias("place"),
        "channelid",
        "listed",
        col("hit.id.videoId").alias("videoid"),
        col("hit.snippet.title").alias("title"),
        to_utc(col("hit.snippet.publishedAt")).alias("publishdate"),
    )
    lookups = ok_responses(responses, "video_stats").select(
        col("parent_seq").alias("page_seq"),
        col("request_key").alias("videoid"),
        "seq",
        (col("items").isNotNull() & (item_count() == 0)).alias("gone"),
        parse_counter(first_item().statistics.viewCount).alias("viewcount"),
    )
    join_keys = ["page_seq", "videoid"]
    latest_lookups = first_row_per_group(lookups, join_keys, [highest_first("seq")])
    return hits.join(latest_lookups, join_keys, "left").drop("page_seq", "seq")


def _first_usable_hits(hits: DataFrame) -> DataFrame:
    usable_hits = hits.filter(col("listed") & ~col("gone")).drop("listed", "gone")
    return first_row_per_group(usable_hits, ["videoid"], ["place"])


def _newest_in_window(
    videos: DataFrame, start: date, end: date, max_videos: int | None
) -> DataFrame:
    videos_in_range = videos.filter(within_days("publishdate", start, end))
    return (
        videos_in_range
        if max_videos is None
        else newest_videos(videos_in_range, max_videos)
    )


def newest_videos(videos: DataFrame, limit: int) -> DataFrame:
    """Return each channel's `limit` newest videos, breaking ties by the smaller id.

    Input videos must be unique and have a publish date. Channels within the limit skip ranking.
    The rest are ranked in range partitions, using three narrow columns, to find each channel's
    first excluded video. This avoids sorting a whole channel in a single task.
    """
    videos = materialize(videos)
    excess_counts = videos.groupBy("channelid").agg(
        (count("*") - limit).alias("excess")
    )
    over_limit = materialize(excess_counts.filter("excess > 0"))
    num_channels, num_dropped = over_limit.agg(count("*"), F.sum("excess")).first()
    if not num_channels:
        return videos
    log.warning(
        "the limit of %d leaves out %d video(s) of %d channel(s)",
        limit,
        num_dropped,
        num_channels,
    )

    keys = videos.select("channelid", "publishdate", "videoid").join(
        over_limit, "channelid", "semi"
    )
    # Ranking reads its input twice, first to compute the range boundaries, so materialize it to
    # avoid repeating the scan and join.
    keys = materialize(keys)
    ranked = with_row_numbers(
        keys, ["channelid"], [desc("publishdate"), "videoid"], "rank"
    )
    release(keys)
    cutoffs = ranked.filter(col("rank") == limit + 1).select(
        "channelid",
        col("publishdate").alias("lost_date"),
        col("videoid").alias("lost_id"),
    )
    publish_date = col("publishdate")
    cutoff_date = col("lost_date")
    wins_tiebreak = (publish_date == cutoff_date) & (col("videoid") < col("lost_id"))
    joined = videos.join(materialize(cutoffs), "channelid", "left")
    return joined.filter(
        cutoff_date.isNull() | (publish_date > cutoff_date) | wins_tiebreak
    ).select(videos.columns)
