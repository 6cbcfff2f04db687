"""Crawl diagnostics and worklists for the next crawl."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.crawl import health, paging, popular, responses, videos
from viewledger.queries import sql_terms as sql
from viewledger.queries.workspace import MAX_VIDEOS, YEAR_END, YEAR_START, Workspace
from viewledger.schemas import RESPONSES
from viewledger.sources.exports import Export
from viewledger.sources.landing import Landing


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success or one of four failure types.

    Responses are read as JSON Lines, the format the crawler writes to the landing zone.
    """
    workspace = Workspace(spark, data_dir)
    landing_zone = Landing(workspace.path("responses"), "json")
    writer = workspace.export.read("api_responses").write
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        landing_zone.path
    )
    return responses.classify_responses(landing_zone.read(spark, RESPONSES))


CLASSIFY_RESPONSES_SQL = f"""
WITH {sql.RESPONSES}
SELECT seq, kind, label, reason, (doc ->> '$.error.message') AS message,
    CASE WHEN ok THEN len(items)::INT END AS item_count
FROM responses
"""


def crawl_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per request kind, whether the crawl is complete enough for the daily refresh."""
    return health.crawl_fitness(Export(spark, data_dir).read("api_responses"))


CRAWL_FITNESS_SQL = f"""
WITH {sql.RESPONSES}
SELECT kind, count(seq) AS responses, count(*) FILTER (ok) AS ok_responses,
    count(*) FILTER (kind LIKE 'popular%' AND is_last AND NOT ok) AS lost_lists,
    ok_responses > 0 AND lost_lists = 0 AS fit
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY kind, request_key) AS is_last FROM responses)
RIGHT JOIN unnest(['channel_search', 'channel_stats', 'video_search', 'video_stats',
                   'popular_search', 'popular_stats']) kinds(kind) USING (kind)
GROUP BY kind
"""


def paging_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's pagination status, so an interrupted crawl can resume.

    A null `resume_token` on an unfinished channel means that its first page failed.
    """
    return paging.paging_status(Export(spark, data_dir).read("api_responses"))


PAGING_STATUS_SQL = f"""
WITH {sql.RESPONSES}
SELECT request_key AS channelid, seq AS last_seq, ok AND next_token IS NULL AS finished,
    CASE WHEN ok THEN next_token ELSE page_token END AS resume_token,
    count(*) FILTER (ok) OVER channel AS ok_pages,
    count(*) FILTER (NOT ok) OVER channel AS failed_pages
FROM responses WHERE kind = 'video_search'
WINDOW channel AS (PARTITION BY request_key)
QUALIFY seq = max(seq) OVER channel
"""


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the order of search pages from their pagination tokens.

    A chain with `from_start` set to false indicates a missing page.
    """
    return paging.page_chains(Export(spark, data_dir).read("api_responses"))


PAGE_CHAIN_WALK_SQL = f"""
WITH RECURSIVE {sql.RESPONSES},
pages AS (
    SELECT seq, request_key, page_token, next_token FROM responses
    WHERE ok AND kind = 'video_search'
),
linked AS MATERIALIZED (
    SELECT *, (SELECT max(e.seq) FROM pages e WHERE e.request_key = p.request_key
               AND e.next_token = p.page_token AND e.seq < p.seq) AS predecessor
    FROM pages p
),
walk AS (
    SELECT seq, request_key AS channelid, seq AS first_seq, 1::BIGINT AS page_no,
        coalesce(page_token, '') = '' AS from_start
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.seq, channelid, first_seq, page_no + 1, from_start
    FROM linked JOIN walk ON predecessor = walk.seq
)
FROM walk
"""


def unseen_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos in the search results that are not yet in the warehouse.

    Looking up only these saves one request for every video already stored.
    """
    export = Export(spark, data_dir)
    return videos.unseen_videos(
        export.read("api_responses"), export.read("video_details")
    )


UNSEEN_VIDEOS_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}
SELECT videoid, arg_min(channelid, page_seq) AS channelid, min(page_seq) AS first_seq,
    count(*) AS hits
FROM hits ANTI JOIN video_details USING (videoid)
WHERE kind = 'video_search' AND videoid <> ''
GROUP BY videoid
"""


def video_hit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why a search result did or did not become a staged video.

    Each hit is labeled with the first exclusion reason that applies, or `kept`.
    """
    export = Export(spark, data_dir)
    channels_df = export.read("staged_channels")
    responses_df = export.read("api_responses")
    return videos.classify_hits(
        channels_df, responses_df, YEAR_START, YEAR_END, MAX_VIDEOS
    )


VIDEO_HIT_OUTCOMES_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}, {sql.extracted_videos_cte("staged_channels")}
SELECT page_seq, position, channelid, videoid,
    CASE WHEN NOT listed THEN 'unlisted_channel'
         WHEN videoid IS NULL THEN 'no_id'
         WHEN bool_or(listed AND NOT gone) OVER earlier THEN 'repeat'
         WHEN gone IS NULL THEN 'no_lookup'
         WHEN gone THEN 'gone'
         WHEN publishdate IS NULL THEN 'bad_date'
         WHEN NOT ({sql.IN_YEAR}) THEN 'outside_window'
         WHEN videoid NOT IN (SELECT videoid FROM extracted_videos) THEN 'over_limit'
         ELSE 'kept' END AS outcome
FROM looked_up
WINDOW earlier AS (PARTITION BY videoid ORDER BY page_seq, position
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def statistics_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the video ids from each popular search into a statistics request.

    A single request then covers a whole page of results.
    """
    return popular.statistics_requests(Export(spark, data_dir).read("api_responses"))


STATISTICS_REQUEST_BATCHES_SQL = f"""
WITH {sql.RESPONSES}, {sql.HITS}
SELECT seq, request_key AS channelid,
    coalesce(string_agg(videoid, ',' ORDER BY position), '') AS video_ids,
    count(videoid)::INT AS id_count
FROM responses LEFT JOIN hits ON seq = page_seq AND videoid <> ''
WHERE ok AND responses.kind = 'popular_search'
GROUP BY seq, request_key
"""


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that need a retry because their latest attempt failed.

    A high `failures_in_a_row` indicates a persistent failure that retrying will not fix.
    """
    return health.retry_worklist(Export(spark, data_dir).read("api_responses"))


RETRY_WORKLIST_SQL = f"""
WITH {sql.RESPONSES}
SELECT kind, request_key, page_token, max(seq) AS last_seq,
    arg_max_null(http_status, seq) AS last_status, count(*) AS attempts,
    count(*) FILTER (NOT ok_from_here) AS failures_in_a_row
FROM (SELECT *, bool_or(ok) OVER (
          PARTITION BY kind, request_key, page_token ORDER BY seq DESC) AS ok_from_here
      FROM responses)
GROUP BY ALL
HAVING NOT arg_max(ok, seq)
"""


def quota_usage_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly usage per API key, for load balancing across keys.

    `requests_today` at the first quota error approximates the key's daily request limit.
    """
    return health.quota_usage(Export(spark, data_dir).read("api_responses"))


QUOTA_USAGE_BY_KEY_SQL = f"""
WITH {sql.RESPONSES},
hourly AS (
    SELECT key_slot, date_trunc('hour', fetched_at) AS hour, count(*) AS requests,
        count(*) FILTER (kind IN ('channel_search', 'video_search', 'popular_search')) AS searches,
        count(*) FILTER (reason = 'quotaExceeded') AS quota_errors,
        min(fetched_at) FILTER (reason = 'quotaExceeded') AS first_quota_at
    FROM responses GROUP BY ALL
)
SELECT *,
    (sum(requests) OVER (PARTITION BY key_slot, hour::DATE ORDER BY hour))::BIGINT AS requests_today
FROM hourly
"""


def crawl_cost_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's quota usage and its share of wasted requests.

    A request is wasted if it failed or duplicated an earlier successful request.
    """
    return health.crawl_cost(Export(spark, data_dir).read("api_responses"))


CRAWL_COST_PER_CHANNEL_SQL = f"""
WITH {sql.RESPONSES}
SELECT crawl_channel AS channelid, count(*) AS requests, count(*) FILTER (NOT ok) AS failed,
    count(*) FILTER (ok) - count(DISTINCT (kind, request_key, page_token)) FILTER (ok) AS repeated,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    (failed + repeated) / requests AS wasted_share,
    requests / sum(count(*)) OVER () AS crawl_share
FROM responses WHERE crawl_channel IS NOT NULL GROUP BY crawl_channel
"""
