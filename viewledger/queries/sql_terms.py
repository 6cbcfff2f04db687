"""DuckDB SQL fragments shared across queries."""

from html.entities import name2codepoint

IN_YEAR = "publishdate >= '2023-08-11' AND publishdate < '2024-08-11'"
IN_COMPLETE_MONTHS = "publishdate >= '2023-08-01' AND publishdate < '2024-08-01'"
PUBLISH_MONTH = "CAST(date_trunc('month', publishdate) AS DATE)"
VIDEO_COLUMNS = "channelid, videoid, title, publishdate, viewcount"
FRESHEST_FIRST = "viewcount DESC, publishdate DESC, title, channelid"
TITLE_WORDS = (
    r"[lower(run) FOR run IN regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+')]"
)
CHANNEL_WITHIN_WIDTHS = (
    "coalesce(length(channelid), 0) <= 50 AND coalesce(length(channelname), 0) <= 255"
)
VIDEO_WITHIN_WIDTHS = (
    "coalesce(length(channelid), 0) <= 50 AND coalesce(length(videoid), 0) <= 50"
    " AND coalesce(length(title), 0) <= 1000"
)

# Two CTEs: all responses with a status label, and the unnested items of successful responses.
RESPONSES = """
responses AS (
    SELECT *,
        coalesce(http_status, 0) = 200 AND doc IS NOT NULL AND (doc ->> '$.error') IS NULL AS ok,
        (doc ->> '$.error.errors[0].reason') AS reason,
        CASE WHEN reason = 'quotaExceeded' THEN 'quota_exceeded'
             WHEN (doc ->> '$.error') IS NOT NULL THEN 'api_error'
             WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN doc IS NULL THEN 'malformed'
             ELSE 'ok' END AS label,
        json_extract(doc, '$.items[*]') AS items,
        nullif(doc ->> '$.nextPageToken', '') AS next_token
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                         THEN TRY_CAST(body AS JSON) END AS doc
          FROM api_responses)
),
items AS (
    SELECT seq, kind, request_key, parent_seq,
        unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INT) AS position
    FROM responses WHERE ok
)"""

# Latin-1 and XML named entities, the subset used in search result titles.
_ENTITIES = {name: code for name, code in name2codepoint.items() if code < 256} | {
    "apos": 39
}


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({expr} AS BIGINT) END"


def counter(expr: str) -> str:
    """Return SQL that parses an API count as an integer, defaulting to 0 when missing."""
    return parse_integer_sql(f"coalesce({expr}, '0')")


def parse_utc_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with an offset to UTC, or null if invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ))) END"""


def decode_entities_sql(expr: str) -> str:
    """Return SQL that decodes numeric and Latin-1 HTML entities in a single pass."""
    entity_pattern = "'^(#[0-9]+|#x[0-9a-fA-F]+|[A-Za-z0-9]+);?'"
    entity_name = f"regexp_extract(part, {entity_pattern}, 1)"
    numeric_code = f"TRY_CAST(replace(substr({entity_name}, 2), 'x', '0x') AS INT)"
    codepoint = f"CASE WHEN part LIKE '#%' THEN {numeric_code} ELSE (MAP {_ENTITIES})[{entity_name}] END"
    suffix = f"regexp_replace(part, {entity_pattern}, '')"
    return f"""array_to_string(list_transform(string_split({expr}, '&'), lambda part, i:
        CASE WHEN i = 1 THEN part ELSE coalesce(chr({codepoint}) || {suffix}, '&' || part) END), '')"""


def deduplicate_videos_sql(table: str) -> str:
    """Return a subquery that keeps the row with the highest view count per non-null video id."""
    return f"""(SELECT * FROM {table} WHERE videoid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY {FRESHEST_FIRST}) = 1)"""


# CTE of channels whose latest successful statistics response is non-empty. Requires RESPONSES.
CRAWLED_CHANNELS = f"""
crawled_channels AS (
    SELECT request_key AS channelid, (items[1] ->> '$.snippet.title') AS channelname,
        {counter("items[1] ->> '$.statistics.subscriberCount'")} AS subscribercount,
        {counter("items[1] ->> '$.statistics.videoCount'")} AS videocount, seq AS last_seq
    FROM responses WHERE ok AND kind = 'channel_stats'
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY seq DESC) = 1 AND len(items) > 0
)"""

# CTE of all video search and popular search results. Requires RESPONSES.
HITS = f"""
hits AS (
    SELECT kind, seq AS page_seq, position, request_key AS channelid,
        (item ->> '$.id.videoId') AS videoid, (item ->> '$.snippet.title') AS title,
        {parse_utc_timestamp_sql("(item ->> '$.snippet.publishedAt')")} AS publishdate
    FROM items WHERE kind IN ('video_search', 'popular_search')
)"""

# CTE mapping each input handle to its resolved channel id. Requires RESPONSES.
RESOLVED_HANDLES = """
resolved_handles AS (
    SELECT nullif(handle, '') AS handle, nullif(items[1] ->> '$.id.channelId', '') AS channelid
    FROM channel_handles LEFT JOIN (
        SELECT * FROM responses WHERE ok AND kind = 'channel_search'
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY seq DESC) = 1
    ) ON handle = request_key
)"""


def extracted_channels_cte(channel_table: str) -> str:
    """Return the `extracted_channels` CTE for ids in `channel_table`. Requires CRAWLED_CHANNELS."""
    return f"""
extracted_channels AS (
    SELECT channelid, nullif(channelname, '') AS channelname, subscribercount, videocount
    FROM crawled_channels WHERE channelid IN (SELECT channelid FROM {channel_table})
)"""


def extracted_videos_cte(channel_table: str, predicate: str = "true") -> str:
    """Return the `looked_up` and `extracted_videos` CTEs. Requires HITS.

    `looked_up` joins search results to their statistics. `extracted_videos` selects from the rows
    that match `predicate` and belong to a channel in `channel_table`.
    """
    return f"""
looked_up AS (
    SELECT hits.*, gone, viewcount,
        coalesce(channelid IN (SELECT channelid FROM {channel_table}), false) AS listed
    FROM hits LEFT JOIN (
        SELECT parent_seq, request_key, (doc ->> '$.items') IS NOT NULL AND len(items) = 0 AS gone,
            {counter("items[1] ->> '$.statistics.viewCount'")} AS viewcount
        FROM responses WHERE ok AND kind = 'video_stats'
        QUALIFY row_number() OVER (PARTITION BY parent_seq, request_key ORDER BY seq DESC) = 1
    ) ON parent_seq = page_seq AND request_key = videoid
    WHERE kind = 'video_search'
),
extracted_videos AS (
    SELECT channelid, videoid, {decode_entities_sql("title")} AS title, publishdate, viewcount
    FROM (SELECT * FROM looked_up WHERE listed AND NOT gone AND {predicate}
          QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY page_seq, position) = 1)
    WHERE {IN_YEAR}
    QUALIFY row_number() OVER (PARTITION BY channelid ORDER BY publishdate DESC, videoid) <= 5000
)"""


def extracted_popular_cte(channel_table: str) -> str:
    """Return the `extracted_popular` CTE for the channels in `channel_table`. Requires HITS."""
    return f"""
extracted_popular AS (
    SELECT channelid, nullif(videoid, '') AS videoid, nullif(title, '') AS title,
        {counter("item ->> '$.statistics.viewCount'")} AS viewcount,
        nullif(item ->> '$.snippet.publishedAt', '') AS publishdate
    FROM items JOIN (
        SELECT * EXCLUDE (kind) FROM hits WHERE kind = 'popular_search'
        QUALIFY row_number() OVER (PARTITION BY page_seq, videoid ORDER BY position) = 1
    ) ON parent_seq = page_seq AND (item ->> '$.id') = videoid
    WHERE kind = 'popular_stats' AND channelid IN (SELECT channelid FROM {channel_table})
)"""
