"""Incrementally update the video table, monthly totals and top-k ranking from staged files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, zeroifnull

from viewledger.functions.nulls import empty_to_null, all_not_null
from viewledger.functions.ordering import highest_first, smallest_first
from viewledger.functions.parsing import to_bigint
from viewledger.functions.times import month_index, start_of_month
from viewledger.operators.joins import lookup_join
from viewledger.operators.mapping import split_invalid_rows
from viewledger.operators.selection import first_row_per_group, top_overall
from viewledger.schemas import STAGED_POPULAR_VIDEOS, VIDEOS
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.job import StreamJob, cached, deduplicate_stream
from viewledger.streaming.sinks import (
    BatchPartitionedTable,
    KeyedTable,
    TimePartitionedLog,
)


class VideoLoadStream(StreamJob):
    """Append each distinct staged video row once, regardless of how late its duplicates arrive.

    Rows that exceed a column width limit are written to `rejected`, also deduplicated.
    """

    source_schema = VIDEOS.schema

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = VIDEOS.schema.toDDL()
        self.videos = BatchPartitionedTable(spark, f"{root}/videos", schema)
        self.rejected = BatchPartitionedTable(
            spark, f"{root}/rejected", f"{schema}, reason string"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(source_df, VIDEOS.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            valid_df, rejected_df = split_invalid_rows(cached_df, VIDEOS.widths)
            self.rejected.write(rejected_df, batch_id)
            self.videos.write(valid_df, batch_id)

    def result(self) -> DataFrame:
        return self.videos.read()


class MonthlyUploadStream(StreamJob):
    """Count distinct videos and sum their maximum view counts per channel and publish month.

    Spark cannot chain two aggregations in update mode. Instead, each batch's per-video counts are
    logged, and the totals are incremented by the delta from those videos' previously logged counts.
    """

    source_schema = VIDEOS.schema
    _MONTH = ["channelid", "month"]
    _VIDEO = ["channelid", "month", "videoid"]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        view_counts_schema = (
            "channelid string, month date, videoid string, viewcount bigint"
        )
        self.readings = TimePartitionedLog(
            spark, f"{root}/readings", view_counts_schema, month_index("month")
        )
        totals_schema = "channelid string, month date, uploads bigint, views bigint"
        self.totals = KeyedTable(spark, f"{root}/totals", totals_schema, self._MONTH)

    def transform(self, source_df: DataFrame) -> DataFrame:
        monthly_df = source_df.withColumn("month", start_of_month("publishdate"))
        return monthly_df.select(*self._VIDEO, "viewcount").filter(
            all_not_null(*self._VIDEO)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        max_counts_df = batch_df.groupBy(*self._VIDEO).agg(
            F.max("viewcount").alias("viewcount")
        )
        incoming_df = self.readings.append(max_counts_df, batch_id)
        totals_df = (
            self.totals.read(
                before=batch_id, matching=incoming_df.select(*self._MONTH).distinct()
            )
            .unionByName(
                self._increments(incoming_df, self.readings.read(before=batch_id))
            )
            .groupBy(*self._MONTH)
            .agg(F.sum("uploads").alias("uploads"), F.sum("views").alias("views"))
        )
        self.totals.write(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _increments(self, incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return per-video deltas: one upload if new, and any views above the previous maximum."""
        months = [
            month for (month,) in incoming_df.select("period").distinct().collect()
        ]
        previous_counts_df = (
            history_df.filter(col("period").isin(months))
            .join(incoming_df, self._VIDEO, "left_semi")
            .groupBy(*self._VIDEO)
            .agg(F.max("viewcount").alias("counted"), lit(True).alias("known"))
        )
        views_delta = zeroifnull(greatest("viewcount", "counted")) - zeroifnull(
            "counted"
        )
        return incoming_df.join(previous_counts_df, self._VIDEO, "left").select(
            *self._MONTH,
            isnull("known").cast("bigint").alias("uploads"),
            views_delta.alias("views"),
        )


class TopVideoStream(StreamJob):
    """Maintain a ranking of the `k` most viewed popular videos from known channels.

    A video's best row can only be replaced by a higher-ranked one, so a video that leaves the top
    `k` can re-enter only through a new row. The previous ranking is therefore the only state needed.
    `warehouse_reader` is called for every micro-batch to join new rows to the latest channel table.
    """

    source_schema = STAGED_POPULAR_VIDEOS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        warehouse_reader: Callable[[], Warehouse],
        k: int = 10,
    ) -> None:
        super().__init__(spark, root)
        self.k = k
        self.warehouse = warehouse_reader
        schema = (
            "position int, videoid string, channelid string, channelname string,"
            " title string, viewcount bigint"
        )
        self.lists = BatchPartitionedTable(spark, f"{root}/lists", schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        typed_df = source_df.select(
            "videoid",
            "channelid",
            empty_to_null(col("title")).alias("title"),
            to_bigint(col("viewcount")).alias("viewcount"),
        )
        return typed_df.filter((col("videoid") != "") & col("viewcount").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_channel_name = F.min("channelname").alias("channelname")
        channel_names_df = (
            self.warehouse().channels.groupBy("channelid").agg(min_channel_name)
        )
        with cached(batch_df) as cached_df:
            enriched_df = lookup_join(cached_df, channel_names_df, ["channelid"])
            candidates_df = enriched_df.unionByName(
                self._last_list(before=batch_id).drop("position")
            )
            dedup_order = [
                highest_first("viewcount"),
                "channelid",
                smallest_first("title"),
            ]
            deduplicated_df = first_row_per_group(
                candidates_df, ["videoid"], dedup_order
            )
            self.lists.write(
                top_overall(
                    deduplicated_df, [highest_first("viewcount"), "videoid"], self.k
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._last_list().drop("channelid")

    def _last_list(self, before: int | None = None) -> DataFrame:
        return self.lists.read_batches(self.lists.batch_ids(before)[-1:])
