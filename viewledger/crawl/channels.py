"""Resolve handles to channel ids, and extract channel names and statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewledger.crawl.responses import first_item, item_count, ok_responses
from viewledger.functions.nulls import empty_to_null, all_not_null
from viewledger.functions.ordering import highest_first
from viewledger.functions.parsing import parse_counter
from viewledger.operators.joins import lookup_join
from viewledger.operators.selection import first_row_per_group
from viewledger.schemas import CHANNELS


def channel_ids(channels: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `channelid`."""
    return channels.select("channelid").filter(all_not_null("channelid")).distinct()


def handle_searches(responses: DataFrame) -> DataFrame:
    """Return `handle`, the first hit's `channelid` and `seq` for each successful handle search."""
    return ok_responses(responses, "channel_search").select(
        col("request_key").alias("handle"),
        first_item().id.channelId.alias("channelid"),
        "seq",
    )


def resolve_handles(handles: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each handle to the channel id from its latest successful search.

    Handles are matched exactly. All input rows are preserved; unresolved handles get a null id.
    """
    latest = first_row_per_group(
        handle_searches(responses), ["handle"], [highest_first("seq")]
    ).drop("seq")
    resolved = lookup_join(handles.select("handle"), latest, ["handle"], "left")
    return resolved.select(
        *[empty_to_null(col(name)).alias(name) for name in resolved.columns]
    )


def latest_channel_states(responses: DataFrame) -> DataFrame:
    """Return the latest state of each channel from batch or streaming responses.

    The result has the channel columns plus `last_seq` and `deleted`. `deleted` is true if the
    latest successful response had no items, which happens once a channel is closed.
    """
    item = first_item()
    channel_states = ok_responses(responses, "channel_stats").select(
        col("request_key").alias("channelid"),
        item.snippet.title.alias("channelname"),
        parse_counter(item.statistics.subscriberCount).alias("subscribercount"),
        parse_counter(item.statistics.videoCount).alias("videocount"),
        col("seq").alias("last_seq"),
        (item_count() == 0).alias("deleted"),
    )
    return first_row_per_group(
        channel_states, ["channelid"], [highest_first("last_seq")]
    )


def existing_channels(responses: DataFrame) -> DataFrame:
    """Return the name and statistics of each channel whose latest state is not deleted."""
    return (
        latest_channel_states(responses)
        .filter(~col("deleted"))
        .select(*CHANNELS.columns)
    )


def extract_channels(channel_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row with name and statistics for each existing channel in `channel_list`."""
    channels = existing_channels(responses).join(
        channel_ids(channel_list), "channelid", "left_semi"
    )
    return channels.withColumn("channelname", empty_to_null(col("channelname")))


def search_pages(channels: DataFrame, responses: DataFrame, kind: str) -> DataFrame:
    """Return the successful pages of a per-channel search.

    The columns are `page_seq`, `channelid`, `items` and `listed`. `listed` is true if the channel
    is in `channels`, and null otherwise.
    """
    channel_id = col("request_key").alias("channelid")
    pages = ok_responses(responses, kind).select(
        col("seq").alias("page_seq"), channel_id, "items"
    )
    listed_channels = channel_ids(channels).withColumn("listed", lit(True))
    requests = responses.filter(col("kind") == kind).select(channel_id)
    return lookup_join(pages, listed_channels, ["channelid"], "left", sized_by=requests)
