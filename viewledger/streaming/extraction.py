"""Incrementally update channels and videos from incoming API responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, posexplode, struct

from viewledger.crawl.channels import latest_channel_states
from viewledger.crawl.responses import first_item, item_count, ok_responses
from viewledger.crawl.videos import extract_video_hits, video_ids
from viewledger.functions.nulls import all_not_null
from viewledger.functions.parsing import parse_counter, to_utc
from viewledger.functions.text import decode_entities
from viewledger.operators.selection import union_all
from viewledger.schemas import CHANNELS, RESPONSES, VIDEOS
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.job import StreamJob, deduplicate_stream
from viewledger.streaming.sinks import BatchPartitionedTable, KeyedTable


class ChannelStream(StreamJob):
    """Upsert each channel from its latest successful statistics response, by fetch order.

    A closed channel is deleted from the table but retained in the state store, so an older,
    late-arriving response cannot reinsert it.
    """

    source_schema = RESPONSES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{CHANNELS.schema.toDDL()}, last_seq bigint"
        self.channels = KeyedTable(spark, f"{root}/channels", schema, ["channelid"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return latest_channel_states(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.channels.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.channels.read()


class VideoStream(StreamJob):
    """Upsert each video from its latest lookup that matches a search hit with a publish date.

    A hit and its lookups are aggregated into one state row per page and video, in any arrival order.
    Unlike a stream-stream join, this retains only one lookup per hit, regardless of retries.
    """

    source_schema = RESPONSES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{VIDEOS.schema.toDDL()}, stats_seq bigint"
        self.videos = KeyedTable(
            spark, f"{root}/videos", schema, ["videoid"], "stats_seq"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        pages_df = ok_responses(source_df, "video_search")
        hits_df = pages_df.select(
            "*", posexplode("items").alias("position", "item")
        ).select(
            col("seq").alias("page_seq"),
            col("item.id.videoId").alias("videoid"),
            struct(
                "position",
                col("request_key").alias("channelid"),
                "item.snippet.title",
                to_utc(col("item.snippet.publishedAt")).alias("publishdate"),
            ).alias("hit"),
        )
        view_count = parse_counter(first_item().statistics.viewCount)
        lookups_df = (
            ok_responses(source_df, "video_stats")
            .filter(item_count() > 0)
            .select(
                col("parent_seq").alias("page_seq"),
                col("request_key").alias("videoid"),
                struct(
                    col("seq").alias("stats_seq"), view_count.alias("viewcount")
                ).alias("lookup"),
            )
        )
        return (
            union_all([hits_df, lookups_df], allow_missing_columns=True)
            .groupBy("page_seq", "videoid")
            .agg(F.min("hit").alias("hit"), F.max("lookup").alias("lookup"))
            .select("videoid", "hit.*", "lookup.*")
            .filter(all_not_null("publishdate", "stats_seq"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.videos.write(
            batch_df.withColumn("title", decode_entities(col("title"))), batch_id
        )

    def result(self) -> DataFrame:
        return self.videos.read()


class FirstSeenStream(StreamJob):
    """Emit one announcement per video that appears in search results but in neither video table.

    `warehouse_reader` is called for every micro-batch to pick up concurrent warehouse loads.
    """

    source_schema = RESPONSES

    def __init__(
        self, spark: SparkSession, root: str, warehouse_reader: Callable[[], Warehouse]
    ) -> None:
        super().__init__(spark, root)
        self.warehouse = warehouse_reader
        schema = "videoid string, channelid string, page_seq bigint"
        self.first_sightings = BatchPartitionedTable(
            spark, f"{root}/first_sightings", schema
        )
        self.announcements = BatchPartitionedTable(
            spark, f"{root}/announcements", schema
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            extract_video_hits(source_df, "video_search", "popular_search"),
            ["videoid"],
            min_by("channelid", "page_seq").alias("channelid"),
            F.min("page_seq").alias("page_seq"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that Spark knows its size. If it is small enough to broadcast,
        # the warehouse IDs are filtered during the scan instead of being shuffled.
        self.first_sightings.write(batch_df, batch_id)
        first_seen_df = self.first_sightings.read_batches([batch_id])
        _, videos_df, popular_df = self.warehouse()
        existing_ids_df = video_ids(videos_df, popular_df).join(
            first_seen_df, "videoid", "left_semi"
        )
        self.announcements.write(
            first_seen_df.join(existing_ids_df, "videoid", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.announcements.read()
