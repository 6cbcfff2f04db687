"""Monitor a running crawl for failure rates, quota outages and unrecovered request failures."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    when,
    window,
    xxhash64,
)

from viewledger.crawl.responses import (
    REQUEST_KEY_COLUMNS,
    parse_responses,
    with_quota_flag,
)
from viewledger.functions.times import timestamp_ntz_literal, time_bucket_index
from viewledger.operators.joins import lookup_join
from viewledger.schemas import RESPONSES
from viewledger.streaming.job import StreamJob, cached
from viewledger.streaming.sinks import KeyedTable, TimePartitionedLog

_COUNTED_LABELS = {
    "quota_errors": "quota_exceeded",
    "api_errors": "api_error",
    "http_errors": "http_error",
    "malformed": "malformed",
    "ok": "ok",
}
_REQUEST_COLUMNS = "kind string, request_key string, page_token string"
_SPAN_COLUMNS = "interval bigint, earliest timestamp_ntz, latest timestamp_ntz"
# Span logs are partitioned by the hour of each span's `latest` timestamp.
_LOG_PARTITION_INTERVAL = timedelta(hours=1)


class ResponseHealthStream(StreamJob):
    """Count responses by outcome for each request kind and tumbling window of fetch time."""

    source_schema = RESPONSES

    def __init__(
        self, spark: SparkSession, root: str, interval: str = "10 minutes"
    ) -> None:
        super().__init__(spark, root)
        self.interval = interval
        counts_schema = ", ".join(
            f"{name} bigint" for name in ["responses", *_COUNTED_LABELS]
        )
        schema = f"window_start timestamp_ntz, kind string, {counts_schema}, failure_rate double"
        self.counts = KeyedTable(
            spark, f"{root}/counts", schema, ["window_start", "kind"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        label = col("label")
        return (
            parse_responses(source_df)
            .groupBy(
                window("fetched_at", self.interval).start.alias("window_start"), "kind"
            )
            .agg(
                count("*").alias("responses"),
                *[
                    count_if(label == value).alias(name)
                    for name, value in _COUNTED_LABELS.items()
                ],
            )
            .withColumn(
                "failure_rate", (col("responses") - col("ok")) / col("responses")
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class QuotaOutageStream(StreamJob):
    """Sessionize each API key's quota errors into outages, with at most `gap` between errors.

    Errors are aggregated into spans per key, channel and time bucket of length `gap`, so a bucket
    never contains two outages. Each batch recomputes only the outages its errors could affect. A
    late error can still merge two outages, which a session window cannot do past its watermark.
    """

    source_schema = RESPONSES

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, root)
        self.gap = gap
        spans_schema = (
            f"key_slot int, crawl_channel string, {_SPAN_COLUMNS}, errors bigint"
        )
        self.spans = _create_span_log(spark, f"{root}/error_spans", spans_schema)
        outages_schema = (
            "key_slot int, started_at timestamp_ntz, ended_at timestamp_ntz,"
            " errors bigint, channels bigint"
        )
        self.outages = KeyedTable(
            spark, f"{root}/outages", outages_schema, ["key_slot", "started_at"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        errors_df = with_quota_flag(source_df).filter("out_of_quota")
        return errors_df.select("key_slot", "crawl_channel", "fetched_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = _aggregate_time_spans(
            batch_df,
            ["key_slot", "crawl_channel"],
            self.gap,
            count("*").alias("errors"),
        )
        first_error_at = (
            self.spans.append(spans_df, batch_id).agg(F.min("earliest")).first()[0]
        )
        if first_error_at is None:
            return

        is_affected = (
            col("ended_at") >= timestamp_ntz_literal(first_error_at) - self.gap
        )
        affected_df = self.outages.read(before=batch_id).filter(is_affected)
        since = affected_df.agg(
            least(F.min("started_at"), timestamp_ntz_literal(first_error_at))
        ).first()[0]
        recent_spans_df = self.spans.read(before=batch_id + 1).filter(
            _build_span_end_filter(since, datetime.max)
        )
        recomputed_df = self._join_spans(recent_spans_df).filter(is_affected)

        keys = list(self.outages.keys)
        changes_df = recomputed_df.join(affected_df.select(*keys), keys, "full")
        self.outages.write(
            changes_df.withColumn("deleted", col("errors").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.outages.read()

    def _join_spans(self, spans_df: DataFrame) -> DataFrame:
        """Merge spans into outages. The window processes one row per time bucket, not per error."""
        bucket_keys = ["key_slot", "interval"]
        buckets_df = spans_df.groupBy(*bucket_keys).agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
        )
        window_spec = Window.partitionBy("key_slot").orderBy("interval")
        exceeds_gap = col("earliest") > lag("latest").over(window_spec) + self.gap
        outage_ids_df = buckets_df.withColumn("after_pause", exceeds_gap).select(
            *bucket_keys, count_if("after_pause").over(window_spec).alias("outage")
        )
        return (
            lookup_join(spans_df, outage_ids_df, bucket_keys)
            .groupBy("key_slot", "outage")
            .agg(
                F.min("earliest").alias("started_at"),
                F.max("latest").alias("ended_at"),
                F.sum("errors").alias("errors"),
                count_distinct("crawl_channel").alias("channels"),
            )
        )


class UnrecoveredFailureStream(StreamJob):
    """Alert on each failed request that has no successful retry within `recovery_timeout`.

    An alert is raised as soon as the failure arrives and retracted once a success within the
    timeout is received.
    """

    source_schema = RESPONSES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recovery_timeout: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, root)
        self.patience = recovery_timeout
        spans_schema = f"{_REQUEST_COLUMNS}, {_SPAN_COLUMNS}"
        self.successes = _create_span_log(spark, f"{root}/success_spans", spans_schema)
        alerts_schema = f"seq bigint, {_REQUEST_COLUMNS}, fetched_at timestamp_ntz"
        # Including `fetched_at` in the key lets filters on it be pushed down to the alerts scan.
        self.alerts = KeyedTable(
            spark, f"{root}/alerts", alerts_schema, ["seq", "fetched_at"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return parse_responses(source_df).select(
            "seq", *REQUEST_KEY_COLUMNS, "fetched_at", "ok"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as attempts_df:
            self.successes.append(
                _aggregate_time_spans(
                    attempts_df.filter("ok"), REQUEST_KEY_COLUMNS, self.patience
                ),
                batch_id,
            )
            min_fetched_at, max_fetched_at = attempts_df.agg(
                F.min("fetched_at"), F.max("fetched_at")
            ).first()
            if min_fetched_at is None:
                return
            since = min_fetched_at - self.patience
            until = max_fetched_at + self.patience
            active_alerts_df = self.alerts.read(before=batch_id).filter(
                col("fetched_at").between(
                    timestamp_ntz_literal(since), timestamp_ntz_literal(until)
                )
            )
            failures_df = (
                attempts_df.filter(~col("ok"))
                .drop("ok")
                .withColumn("standing", lit(False))
            )
            successes_df = self.successes.read(before=batch_id + 1).filter(
                _build_span_end_filter(since, until + self.patience)
            )
            recovery_status_df = self._with_recovery(
                failures_df.unionByName(
                    active_alerts_df.withColumn("standing", lit(True))
                ),
                successes_df,
            )
            # Insert alerts for new unrecovered failures and delete active alerts that have recovered.
            changes_df = recovery_status_df.filter(col("standing") == col("recovered"))
            self.alerts.write(
                changes_df.withColumnRenamed("recovered", "deleted"), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _with_recovery(
        self, failures_df: DataFrame, successes_df: DataFrame
    ) -> DataFrame:
        """Add a `recovered` flag without a many-to-many join between failures and successes.

        The bucket size equals the recovery timeout, so each failure needs only two successes
        checked: the last in its own bucket and the first in the next.
        """
        bucket = col("interval")
        failed_at = col("fetched_at")
        join_keys = [*REQUEST_KEY_COLUMNS, "failure_interval"]
        is_same_bucket = col("failure_interval") == bucket
        # Most requests never fail, so prefilter by key hash. The final join discards hash collisions.
        failed_hashes_df = failures_df.select(
            xxhash64(*REQUEST_KEY_COLUMNS).alias("failing")
        ).distinct()
        success_bounds_df = (
            successes_df.join(
                failed_hashes_df,
                xxhash64(*REQUEST_KEY_COLUMNS) == col("failing"),
                "left_semi",
            )
            .withColumn("failure_interval", explode(array(bucket, bucket - 1)))
            .groupBy(*join_keys)
            .agg(
                F.max(when(is_same_bucket, col("latest"))).alias("last_in_own"),
                F.min(when(~is_same_bucket, col("earliest"))).alias("first_in_next"),
            )
        )
        failure_bucket = time_bucket_index("fetched_at", self.patience)
        bucketed_failures_df = failures_df.withColumn(
            "failure_interval", failure_bucket
        )
        is_recovered = (col("last_in_own") >= failed_at) | (
            col("first_in_next") <= failed_at + self.patience
        )
        return lookup_join(
            bucketed_failures_df, success_bounds_df, join_keys, "left", nulls_match=True
        ).select(*failures_df.columns, is_recovered.eqNullSafe(True).alias("recovered"))


def _create_span_log(spark: SparkSession, path: str, schema: str) -> TimePartitionedLog:
    return TimePartitionedLog(
        spark, path, schema, time_bucket_index("latest", _LOG_PARTITION_INTERVAL)
    )


def _build_span_end_filter(since: datetime, until: datetime) -> Column:
    """Build a filter on span end time, with a `period` predicate for partition pruning."""
    period_bounds = [
        (timestamp - datetime(1970, 1, 1)) // _LOG_PARTITION_INTERVAL
        for timestamp in (since, until)
    ]
    return col("period").between(*period_bounds) & col("latest").between(
        timestamp_ntz_literal(since), timestamp_ntz_literal(until)
    )


def _aggregate_time_spans(
    responses_df: DataFrame,
    keys: Sequence[str],
    bucket_size: timedelta,
    *extra_aggregates: Column,
) -> DataFrame:
    """Return the earliest and latest fetch time for each group and time bucket."""
    return responses_df.groupBy(
        *keys, time_bucket_index("fetched_at", bucket_size).alias("interval")
    ).agg(
        F.min("fetched_at").alias("earliest"),
        F.max("fetched_at").alias("latest"),
        *extra_aggregates,
    )
