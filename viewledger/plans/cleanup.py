"""Quarantine key violations and purge removed content from the warehouse, with an audit trail."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from viewledger.crawl.channels import channel_ids, latest_channel_states
from viewledger.crawl.responses import item_count, ok_responses
from viewledger.functions.measures import total
from viewledger.functions.ordering import highest_first, latest_first, smallest_first
from viewledger.operators.joins import lookup_join
from viewledger.operators.selection import first_row_per_group, union_all
from viewledger.schemas import CHANNELS, RESPONSES, WAREHOUSE_TABLES, Table
from viewledger.session import materialize, materialized
from viewledger.sources.landing import Landing
from viewledger.sources.warehouse import (
    create_table,
    create_tables,
    read_consistent_warehouse,
    read_warehouse,
    replace_rows,
)

REMOVALS_TABLE = "removed_content"


def enforce_keys(
    spark: SparkSession, database: str, target_database: str, quarantine: str
) -> DataFrame:
    """Rebuild the three tables in `target_database`, enforcing their documented key constraints.

    Deduplicates by key, keeping the row with the highest counter. The Parquet directory
    `quarantine` is overwritten with all other rows, tagged with `table_name` and `outcome`:
    `null_key`, `unknown_channel`, `repeat` (exact duplicate of the kept row) or `conflict` (same
    key, different values). Returns the kept and quarantined rows as stored. The source is never
    modified, so reruns are idempotent.
    """
    if database.lower() == target_database.lower():
        raise ValueError("the target database must differ from the source")
    source = read_consistent_warehouse(spark, database)
    known = channel_ids(source.channels)
    tagged_dfs = [
        _with_outcomes(rows, layout, known)
        for rows, layout in zip(source, WAREHOUSE_TABLES)
    ]
    is_kept = col("outcome") == "kept"
    rejected_df = union_all(tagged_dfs, allow_missing_columns=True).filter(~is_kept)
    rejected_df.write.parquet(quarantine, mode="overwrite")

    create_tables(spark, target_database)
    load_id = uuid.uuid4().hex
    stored_dfs = [spark.read.schema(rejected_df.schema).parquet(quarantine)]
    for rows, layout in zip(tagged_dfs, WAREHOUSE_TABLES):
        valid_df = replace_rows(
            rows.filter(is_kept), f"{target_database}.{layout.name}", load_id
        )
        stored_dfs.append(
            valid_df.withColumns(
                {"table_name": lit(layout.name), "outcome": lit("kept")}
            )
        )
    result_df = union_all(stored_dfs, allow_missing_columns=True)
    return result_df.select(*result_df.drop("outcome").columns, "outcome")


@materialized
def _with_outcomes(rows: DataFrame, layout: Table, known: DataFrame) -> DataFrame:
    if layout is CHANNELS:
        order = [
            highest_first("subscribercount"),
            highest_first("videocount"),
            smallest_first("channelname"),
        ]
    else:
        order = [
            highest_first("viewcount"),
            latest_first("publishdate"),
            smallest_first("title"),
            "channelid",
        ]
    keys = [layout.key]
    values = struct(*layout.columns)
    flagged_df = lookup_join(
        rows, known.withColumn("known", lit(True)), ["channelid"], "left"
    )
    numbered_df = materialize(
        flagged_df.withColumn("row_no", monotonically_increasing_id())
    )
    deduped_df = first_row_per_group(
        numbered_df.filter("known"), keys, [*order, "row_no"]
    ).select(*keys, values.alias("kept_values"), col("row_no").alias("kept_row_no"))
    outcome = (
        when(isnull(layout.key), "null_key")
        .when(isnull("known"), "unknown_channel")
        .when(col("row_no") == col("kept_row_no"), "kept")
        .when(values == col("kept_values"), "repeat")
        .otherwise("conflict")
    )
    return lookup_join(numbered_df, deduped_df, keys, "left").select(
        lit(layout.name).alias("table_name"), *layout.columns, outcome.alias("outcome")
    )


def purge_removed(spark: SparkSession, responses: Landing, database: str) -> DataFrame:
    """Delete channels and videos that the API last reported as removed from all three tables.

    Failed or missing responses never trigger a delete. Before any rows are deleted, their ids are
    recorded in the `removed_content` audit table with the reason and the triggering response. Each
    table is updated atomically, so a restart produces the same tables. Returns, per table and
    channel, the number of rows this run deleted for each reason, and the remaining row count and
    counter total.
    """
    removals_df = materialize(_find_removals(responses.read(spark, RESPONSES)))
    tables = list(zip(WAREHOUSE_TABLES, read_warehouse(spark, database)))
    tagged_dfs = [
        materialize(_with_removal_reasons(rows, removals_df)) for _, rows in tables
    ]

    deleted_ids_df = union_all(
        rows.select("reason", "id") for rows in tagged_dfs
    ).distinct()
    audit_table = f"{database}.{REMOVALS_TABLE}"
    create_table(spark, audit_table, removals_df.schema)
    new_removals_df = removals_df.join(deleted_ids_df, ["reason", "id"], "left_semi")
    replace_rows(
        spark.table(audit_table).unionByName(new_removals_df).distinct(), audit_table
    )

    report_dfs = []
    for (layout, _), rows in zip(tables, tagged_dfs):
        remaining_df = replace_rows(
            rows.filter(isnull("reason")), f"{database}.{layout.name}"
        )
        group_cols = [lit(layout.name).alias("table_name"), "channelid"]
        report_dfs.append(
            rows.filter(isnotnull("reason")).select(*group_cols, "reason")
        )
        report_dfs.append(
            remaining_df.select(*group_cols, col(layout.counter).alias("counter"))
        )
    return (
        union_all(report_dfs, allow_missing_columns=True)
        .groupBy("table_name", "channelid")
        .agg(
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in ("channel_gone", "video_gone")
            ],
            count_if(isnull("reason")).alias("rows_left"),
            total("counter").alias("counter_left"),
        )
    )


def _find_removals(responses: DataFrame) -> DataFrame:
    """Return `reason`, `id` and `seq` for each removed channel and video.

    A missing item list marks a channel as deleted, but only marks a video as hidden.
    """
    channels = latest_channel_states(responses).filter("deleted")
    is_empty = (col("items").isNotNull() & (item_count() == 0)).alias("emptied")
    stats_df = ok_responses(responses, "video_stats").select(
        "request_key", "seq", is_empty
    )
    videos = first_row_per_group(
        stats_df, ["request_key"], [highest_first("seq")]
    ).filter("emptied")
    return (
        channels.select(lit("channel_gone"), "channelid", "last_seq")
        .union(videos.select(lit("video_gone"), "request_key", "seq"))
        .toDF("reason", "id", "seq")
    )


def _with_removal_reasons(rows: DataFrame, removals_df: DataFrame) -> DataFrame:
    """Add the `reason` and `id` of any matching removal. Channels take precedence over videos."""
    joined_df, reason_cols = rows, []
    for key, reason in (("channelid", "channel_gone"), ("videoid", "video_gone")):
        if key in rows.columns:
            removed_df = removals_df.filter(col("reason") == reason)
            lookup_df = removed_df.select(
                col("id").alias(key), struct("reason", "id").alias(reason)
            )
            joined_df = lookup_join(joined_df, lookup_df, [key], "left", sized_by=rows)
            reason_cols.append(reason)
    return joined_df.withColumn("cause", coalesce(*reason_cols)).select(
        *rows.columns, "cause.*"
    )
