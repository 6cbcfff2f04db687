"""Diff, union and merge video and channel snapshots, which may contain duplicate ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from viewledger.functions.measures import percent_change
from viewledger.functions.nulls import all_not_null
from viewledger.functions.ordering import highest_first, latest_first, smallest_first
from viewledger.functions.text import decode_entities
from viewledger.operators.joins import lookup_join
from viewledger.operators.mapping import apply_mapping
from viewledger.operators.selection import first_row_per_group, top_overall, union_all
from viewledger.schemas import CHANNEL_HISTORY, CHANNELS, VIDEOS

_COMPARED_COLUMNS = ("channelid", "publishdate", "title", "viewcount")
_CHANNEL_STATE_COLUMNS = ("channelname", "subscribercount", "videocount")


def deduplicate_videos(videos: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the row with the most views (the most recent observation) per non-null video id.

    Ties go to the latest publish time, then the smallest title and channel id.
    """
    order = [
        highest_first("viewcount"),
        latest_first("publishdate"),
        smallest_first("title"),
        smallest_first("channelid"),
    ]
    return first_row_per_group(
        videos.filter(all_not_null("videoid")), ["videoid"], order, **aggregates
    )


def deduplicate_channels(channels: DataFrame) -> DataFrame:
    """Keep the row with the most subscribers, then the most videos, per non-null channel id."""
    order = [
        highest_first("subscribercount"),
        highest_first("videocount"),
        smallest_first("channelname"),
    ]
    return first_row_per_group(
        channels.filter(all_not_null("channelid")), ["channelid"], order
    )


def latest_staged_channels(staged: DataFrame) -> DataFrame:
    """Return each channel's last record in the staged file, cast to the channel schema."""
    return apply_mapping(
        first_row_per_group(staged, ["channelid"], [highest_first("line_no")]),
        CHANNELS.schema,
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union video batches by column name, keeping duplicates; `source` holds the batch name."""
    return union_all(
        df.select(lit(name).alias("source"), *VIDEOS.columns)
        for name, df in batches.items()
    )


def deduplicate_popular_videos(popular: DataFrame) -> DataFrame:
    """Deduplicate popular videos, adding each video's row count and view count range."""
    return deduplicate_videos(
        popular.select("videoid", "channelid", "title", "viewcount", "publishdate"),
        copies=count("*"),
        count_spread=F.max("viewcount") - F.min("viewcount"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return videos added, removed or changed between two snapshots, with the changed columns."""
    before, after = col("old"), col("new")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in _COMPARED_COLUMNS
    ]
    joined = _pack_video_values(old, "old").join(
        _pack_video_values(new, "new"), "videoid", "full"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "videoid",
        change.alias("change"),
        when(change == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before.viewcount.alias("old_viewcount"),
        after.viewcount.alias("new_viewcount"),
    )


def trending_videos(old: DataFrame, new: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` videos that gained the most views between two snapshots."""
    old_views = col("old_viewcount")
    new_views = col("viewcount")
    old_counts = old.groupBy("videoid").agg(F.max("viewcount").alias("old_viewcount"))
    increased = (
        deduplicate_videos(new)
        .join(old_counts, "videoid")
        .filter(new_views > old_views)
    )
    gains = increased.select(
        "videoid",
        "channelid",
        "title",
        old_views,
        new_views.alias("new_viewcount"),
        (new_views - old_views).alias("gain"),
        percent_change(new_views, old_views).alias("percent_gain"),
    )
    return top_overall(gains, [highest_first("gain"), "videoid"], k)


def video_catalog(videos: DataFrame, popular: DataFrame) -> DataFrame:
    """Return one row per video in either table, with the higher of the two view counts.

    Other columns come from `videos`, falling back to `popular` when null. Titles in `popular`
    still contain HTML entities and are decoded only when used as the fallback.
    """
    video_row = col("recent")
    popular_row = col("listed")
    fallback_title = decode_entities(when(video_row.title.isNull(), popular_row.title))
    joined = _pack_video_values(videos, "recent").join(
        _pack_video_values(popular, "listed"), "videoid", "full"
    )
    return joined.select(
        "videoid",
        coalesce(video_row.channelid, popular_row.channelid).alias("channelid"),
        coalesce(video_row.title, fallback_title).alias("title"),
        coalesce(video_row.publishdate, popular_row.publishdate).alias("publishdate"),
        greatest(video_row.viewcount, popular_row.viewcount).alias("viewcount"),
        video_row.isNotNull().alias("in_details"),
        popular_row.isNotNull().alias("in_popular"),
    )


def merge_videos(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The stored rows after an upsert by video id; `action` is `updated`, `inserted` or `kept`.

    An incoming video replaces all stored rows of its id with one row, in every column.
    """
    stored = stored.select(*VIDEOS.columns)
    incoming = incoming.select(*VIDEOS.columns)
    existing_ids = (
        stored.select("videoid").distinct().withColumn("action", lit("updated"))
    )
    upserts = deduplicate_videos(incoming).join(existing_ids, "videoid", "left")
    unchanged = lookup_join(
        stored, incoming.select("videoid").distinct(), ["videoid"], "left_anti"
    )
    return union_all(
        [
            unchanged.withColumn("action", lit("kept")),
            upserts.fillna({"action": "inserted"}),
        ]
    )


def update_channel_history(
    history: DataFrame, channels: DataFrame, snapshot: int
) -> DataFrame:
    """Apply snapshot number `snapshot` to the SCD Type 2 channel history.

    Each row covers consecutive snapshots with the same name and counts, and is closed when the
    channel changes or is absent. Existing history from this snapshot onward is rolled back first,
    so reapplying the latest snapshot is idempotent.
    """
    previous_snapshot = snapshot - 1
    state = struct(*_CHANNEL_STATE_COLUMNS).alias("state")
    prior_versions = history.filter(col("first_snapshot") <= previous_snapshot).select(
        "channelid",
        state,
        "first_snapshot",
        least("last_snapshot", lit(previous_snapshot)).alias("last_snapshot"),
    )
    current = deduplicate_channels(channels).select(
        "channelid",
        state,
        lit(snapshot).alias("first_snapshot"),
        lit(snapshot).alias("last_snapshot"),
    )
    is_open = col("last_snapshot") == previous_snapshot
    updated_versions = (
        union_all([prior_versions.filter(is_open), current])
        .groupBy("channelid", "state")
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
        )
    )
    merged = union_all([prior_versions.filter(~is_open), updated_versions])
    is_current = (col("last_snapshot") == snapshot).alias("is_current")
    return merged.select("*", "state.*", is_current).select(
        *CHANNEL_HISTORY.fieldNames()
    )


def _pack_video_values(videos: DataFrame, name: str) -> DataFrame:
    """Deduplicate videos and pack their values into a struct, null if unmatched in an outer join."""
    return deduplicate_videos(videos).select(
        "videoid", struct(*_COMPARED_COLUMNS).alias(name)
    )
