"""Data quality checks: cast failures, type profiling, key integrity and table reconciliation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from viewledger.crawl.channels import channel_ids
from viewledger.functions.measures import divide_if_positive
from viewledger.functions.nulls import all_not_null
from viewledger.functions.times import within_days
from viewledger.operators.inference import profile_columns
from viewledger.operators.joins import lookup_join
from viewledger.operators.mapping import apply_mapping
from viewledger.operators.selection import union_all
from viewledger.schemas import POPULAR_VIDEOS, VIDEOS, WAREHOUSE_TABLES, Table
from viewledger.sources.warehouse import Warehouse

POPULAR_LIST_LENGTH = 50


def cast_with_raw_values(staged_popular: DataFrame) -> DataFrame:
    """Cast staged popular videos, keeping the raw count and date; `failed` flags cast failures."""
    cast_columns = ("viewcount", "publishdate")
    count_cast_failed, date_cast_failed = (
        col(name).isNull() & col(f"{name}_string").isNotNull() for name in cast_columns
    )
    typed = apply_mapping(staged_popular, POPULAR_VIDEOS.schema, keep_raw=cast_columns)
    return typed.withColumn("failed", count_cast_failed | date_cast_failed)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each text column's type from all its values, in one scan per table.

    A column is `bigint` or `timestamp` only if every non-blank value can be cast; the counts show
    how many values prevent a narrower type.
    """
    return union_all(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def audit_integrity(warehouse: Warehouse) -> DataFrame:
    """Return all violations of the documented primary and foreign keys, with affected row counts.

    Violation types are `null_key`, `repeated_row` (exact duplicates), `conflicting_key` (same key,
    different values) and `unknown_channel`. The result is empty if all tables are valid.
    """
    known_channels = channel_ids(warehouse.channels)
    return union_all(
        [
            *[
                _find_primary_key_violations(df, table)
                for df, table in zip(warehouse, WAREHOUSE_TABLES)
            ],
            _find_foreign_key_violations(warehouse.videos, VIDEOS, known_channels),
            _find_foreign_key_violations(
                warehouse.popular, POPULAR_VIDEOS, known_channels
            ),
        ]
    )


def _find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    distinct_rows = df.groupBy(*table.columns).agg(count("*").alias("copies"))
    key_counts = distinct_rows.groupBy(table.key).agg(
        count("*").alias("variants"), F.sum("copies").alias("row_count")
    )
    violation = (
        when(col(table.key).isNull(), "null_key")
        .when(col("variants") > 1, "conflicting_key")
        .when(col("row_count") > 1, "repeated_row")
    )
    return _format_violations(
        key_counts.filter(violation.isNotNull()), table, violation, table.key
    )


def _find_foreign_key_violations(
    df: DataFrame, table: Table, known_channels: DataFrame
) -> DataFrame:
    per_channel = df.groupBy("channelid").agg(count("*").alias("row_count"))
    orphans = per_channel.join(known_channels, "channelid", "left_anti")
    return _format_violations(orphans, table, lit("unknown_channel"), "channelid")


def _format_violations(
    df: DataFrame, table: Table, violation: Column, key: str
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        violation.alias("problem"),
        col(key).alias("key_value"),
        "row_count",
    )


def channel_coverage(warehouse: Warehouse) -> DataFrame:
    """Compare each channel's declared video count with the number of distinct videos stored."""
    video_keys = [
        df.select("channelid", "videoid")
        for df in (warehouse.videos, warehouse.popular)
    ]
    stored_counts = (
        union_all(video_keys)
        .groupBy("channelid")
        .agg(count_distinct("videoid").alias("held"))
    )
    declared_counts = warehouse.channels.groupBy("channelid").agg(
        F.max("videocount").alias("declared"), lit(True).alias("known")
    )
    stored = zeroifnull("held")
    declared = col("declared")
    status = (
        when(col("known").isNull(), "unknown_channel")
        .when(declared.isNull(), "no_counter")
        .when(stored == declared, "complete")
        .when(stored < declared, "partial")
        .otherwise("excess")
    )
    joined = declared_counts.join(stored_counts, "channelid", "full").filter(
        all_not_null("channelid")
    )
    return joined.select(
        "channelid",
        declared,
        stored.alias("held"),
        divide_if_positive(stored, declared).alias("coverage"),
        status.alias("status"),
    )


def reconcile_popular_lists(
    videos: DataFrame,
    popular: DataFrame,
    start: date,
    end: date,
    list_length: int = POPULAR_LIST_LENGTH,
) -> DataFrame:
    """Find videos that appear in only one of `videos` and `popular` but should be in both.

    A popular video belongs in `videos` if it was published `start` through `end`. A video belongs
    on its channel's popular list if that list is not full or contains a video with fewer views.
    """
    keys = ["channelid", "videoid"]
    listed = popular.withColumn("listed", lit(True))
    per_video = _aggregate_observations(
        union_all([listed, videos.withColumn("listed", lit(False))]), keys
    )
    list_stats = (
        _aggregate_observations(listed, keys)
        .groupBy("channelid")
        .agg(count("*").alias("list_size"), F.min("viewcount").alias("list_floor"))
    )
    unmatched = lookup_join(
        per_video.filter("in_one_table"),
        list_stats,
        ["channelid"],
        "left",
        sized_by=videos,
    )

    is_listed = col("listed")
    qualifies_for_list = (col("list_size") < list_length) | (
        col("viewcount") > col("list_floor")
    )
    discrepancy = when(
        is_listed & within_days("publishdate", start, end), "missing_from_details"
    ).when(~is_listed & qualifies_for_list, "missing_from_popular")
    classified = unmatched.select(
        *keys, discrepancy.alias("problem"), "viewcount", "publishdate"
    )
    return classified.filter(all_not_null("problem"))


def _aggregate_observations(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.max("viewcount").alias("viewcount"),
            F.max("publishdate").alias("publishdate"),
            bool_or("listed").alias("listed"),
            (bool_or("listed") == bool_and("listed")).alias("in_one_table"),
        )
    )
