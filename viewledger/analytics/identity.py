"""Identify channels that can be mistaken for one another because they share a name or handle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewledger.crawl.channels import handle_searches
from viewledger.functions.ordering import highest_first
from viewledger.operators.graphs import connected_components
from viewledger.operators.joins import lookup_join
from viewledger.operators.selection import first_row_per_group, union_all
from viewledger.session import materialize


def last_channel_per_name(staged_channels: DataFrame) -> DataFrame:
    """Return the last staged row per channel name and the number of other ids with that name."""
    last_lines = staged_channels.groupBy("channelname", "channelid").agg(
        F.max("line_no").alias("line_no")
    )
    latest = first_row_per_group(
        last_lines, ["channelname"], [highest_first("line_no")], ids=count("channelid")
    )
    hidden_count = col("ids") - col("channelid").isNotNull().cast("bigint")
    return latest.withColumn("hidden_channels", hidden_count).drop("ids")


def group_linked_channels(
    staged_ids: DataFrame, responses: DataFrame, channels: DataFrame
) -> DataFrame:
    """Group channel ids into connected components linked by shared handles or shared names.

    Each group is identified by its smallest id. Ids that share a label are linked only to the
    smallest of them, which requires one edge per id instead of one per pair.
    """
    sources = [
        _label_edges(staged_ids, "handle"),
        _label_edges(handle_searches(responses), "handle"),
        _label_edges(channels, "channelname"),
    ]
    channel_labels = materialize(
        union_all(sources).filter(col("channelid") != "").distinct()
    )

    label_keys = ["label_kind", "label"]
    labelled = channel_labels.filter(col("label") != "")
    min_ids = labelled.groupBy(*label_keys).agg(F.min("channelid").alias("other"))
    edges = lookup_join(labelled, min_ids, label_keys).withColumnRenamed(
        "channelid", "node"
    )
    components = connected_components(edges).withColumnRenamed("node", "channelid")

    members = (
        channel_labels.select("channelid")
        .distinct()
        .join(components, "channelid", "left")
        .select("channelid", coalesce("component", "channelid").alias("group_id"))
    )
    non_root_members = components.select(col("component").alias("group_id"))
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    with_sizes = lookup_join(
        members, group_sizes, ["group_id"], "left", sized_by=non_root_members
    )
    return with_sizes.fillna({"group_size": 1})


def _label_edges(df: DataFrame, label_col: str) -> DataFrame:
    return df.select(
        lit(label_col).alias("label_kind"), col(label_col).alias("label"), "channelid"
    )
