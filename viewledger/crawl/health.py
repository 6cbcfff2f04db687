"""Crawl diagnostics: pre-load health checks, requests to retry, quota usage and cost."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    octet_length,
    when,
)

from viewledger.crawl.responses import (
    KINDS,
    REQUEST_KEY_COLUMNS,
    SEARCH_KINDS,
    parse_responses,
    with_quota_flag,
)
from viewledger.functions.measures import total
from viewledger.operators.joins import lookup_join

log = logging.getLogger(__name__)

# For these kinds, a single failed response drops a channel's entire list of popular videos.
_MUST_END_OK = ("popular_search", "popular_stats")
_PROBE_ONE_IN = 16
# Partition column used when responses are stored partitioned by `is_in_probe_sample`.
PROBED = "probed"


def crawl_fitness(responses: DataFrame) -> DataFrame:
    """Return total and successful response counts and a `fit` flag for all six request kinds.

    A kind needs at least one successful response to pass, so a missing kind has zero counts and
    fails. The popular kinds also require every channel's latest response to be successful;
    `lost_lists` counts the channels where it is not.
    """
    kinds = responses.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(KINDS))).alias("kind")
    )
    outcomes = _outcomes(responses.filter(col("kind").isin(*KINDS)))
    per_kind = _aggregate_by_kind(
        outcomes.unionByName(kinds, allowMissingColumns=True)
    ).drop("unreadable")
    return per_kind.withColumn(
        "fit", (col("ok_responses") > 0) & (col("lost_lists") == 0)
    )


def is_in_probe_sample() -> Column:
    """Return whether a response is in the sample that `crawl_problems` parses first."""
    kind, seq = col("kind"), col("seq")
    return kind.isin(*_MUST_END_OK) | seq.isNull() | (F.hash(seq) % _PROBE_ONE_IN == 0)


def crawl_problems(responses: DataFrame) -> list[str]:
    """Return the validation errors that block a warehouse refresh; empty if all six kinds pass.

    This check runs before every refresh. Most kinds need just one successful response, so the
    first scan parses only a sample of them. Kinds with no success in the sample are then parsed
    in full, in a single pass. Logs a warning with the number of unreadable input lines, if any.
    """
    kind = col("kind")
    in_sample = (
        col(PROBED).cast("boolean")
        if PROBED in responses.columns
        else is_in_probe_sample()
    )
    counts = _aggregate_by_kind(_outcomes(responses.filter(in_sample))).collect()
    if unreadable_count := sum(row.unreadable for row in counts):
        log.warning(
            "%d landed line(s) could not be read as responses", unreadable_count
        )
    failure_counts = sorted(
        (row.kind, row.lost_lists) for row in counts if row.lost_lists
    )

    missing_kinds = set(KINDS) - {row.kind for row in counts if row.ok_responses}
    if missing_kinds:
        ok_kinds = (
            parse_responses(responses.filter(kind.isin(missing_kinds)))
            .filter("ok")
            .select("kind")
        )
        missing_kinds -= {row.kind for row in ok_kinds.distinct().collect()}
    return [f"{name} has no ok response" for name in KINDS if name in missing_kinds] + [
        f"{name} ended in a failure for {count} channel(s)"
        for name, count in failure_counts
    ]


def _outcomes(responses: DataFrame) -> DataFrame:
    monitored_key = when(col("kind").isin(*_MUST_END_OK), col("request_key"))
    return (
        parse_responses(responses)
        .groupBy("kind", monitored_key.alias("watched_key"))
        .agg(
            F.count("*").alias("responses"),
            count_if("ok").alias("ok_responses"),
            count_if(isnull("seq")).alias("unreadable"),
            max_by("ok", "seq").alias("ended_ok"),
        )
    )


def _aggregate_by_kind(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("kind").agg(
        *[
            total(name).alias(name)
            for name in ("responses", "ok_responses", "unreadable")
        ],
        F.count(when(~col("ended_ok"), col("watched_key"))).alias("lost_lists"),
    )


def retry_worklist(responses: DataFrame) -> DataFrame:
    """Return requests whose latest attempt failed, with attempt and consecutive failure counts."""
    requests = (
        parse_responses(responses)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.max("seq").alias("last_seq"),
            max_by("http_status", "seq").alias("last_status"),
            F.count("*").alias("attempts"),
            F.max(when(col("ok"), col("seq"))).alias("last_ok_seq"),
        )
    )
    last_ok_seq = col("last_ok_seq")
    failed_requests = requests.filter(~last_ok_seq.eqNullSafe(col("last_seq")))
    # Every attempt after the last success is a failure, so count them without parsing the bodies.
    attempts = lookup_join(
        responses.select(*REQUEST_KEY_COLUMNS, "seq"),
        failed_requests,
        REQUEST_KEY_COLUMNS,
        nulls_match=True,
    )
    return (
        attempts.filter(last_ok_seq.isNull() | (col("seq") > last_ok_seq))
        .groupBy(*REQUEST_KEY_COLUMNS, "last_seq", "last_status", "attempts")
        .agg(F.count("*").alias("failures_in_a_row"))
    )


def quota_usage(responses: DataFrame) -> DataFrame:
    """Count requests and quota errors per API key and hour, with a daily running request total."""
    day = col("fetched_at").cast("date")
    hour = day.cast("timestamp_ntz") + make_dt_interval(hours=F.hour("fetched_at"))
    out_of_quota = col("out_of_quota")
    hourly = (
        with_quota_flag(responses)
        .groupBy("key_slot", hour.alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            count_if(col("kind").isin(*SEARCH_KINDS)).alias("searches"),
            count_if(out_of_quota).alias("quota_errors"),
            F.min(when(out_of_quota, col("fetched_at"))).alias("first_quota_at"),
        )
    )
    daily_window = Window.partitionBy("key_slot", col("hour").cast("date")).orderBy(
        "hour"
    )
    return hourly.withColumn("requests_today", F.sum("requests").over(daily_window))


def crawl_cost(responses: DataFrame) -> DataFrame:
    """Return request and byte totals per channel, with the share of failed or repeat requests."""
    channel_responses = responses.filter(col("crawl_channel").isNotNull())
    per_request = (
        parse_responses(channel_responses)
        .groupBy(col("crawl_channel").alias("channelid"), *REQUEST_KEY_COLUMNS)
        .agg(
            F.count("*").alias("attempts"),
            count_if("ok").alias("successes"),
            F.sum(octet_length("body")).alias("bytes"),
        )
    )
    costs = per_request.groupBy("channelid").agg(
        F.sum("attempts").alias("requests"),
        F.sum(col("attempts") - col("successes")).alias("failed"),
        F.sum(greatest(col("successes") - 1, lit(0))).alias("repeated"),
        total("bytes").alias("body_bytes"),
    )
    total_requests = channel_responses.agg(F.count("*")).scalar()
    return costs.withColumns(
        {
            "wasted_share": (col("failed") + col("repeated")) / col("requests"),
            "crawl_share": col("requests") / total_requests,
        }
    )
