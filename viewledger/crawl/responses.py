"""Parse response bodies with explicit schemas, and classify responses as successful or failed.

A response is successful (`ok`) if its status is 200 and its body is a well-formed JSON object
without `error`. Malformed bodies never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, when

from viewledger.session import repartition_if_small

# Columns that identify a request across retries.
REQUEST_KEY_COLUMNS = ("kind", "request_key", "page_token")

# The fields to read from `items[]`, by request kind. Counters are declared as strings
# because the API sends them both quoted and unquoted.
VIDEO_HIT_SCHEMA = (
    "id struct<videoId string>, snippet struct<title string, publishedAt string>"
)
VIEW_COUNT_SCHEMA = "statistics struct<viewCount string>"
ITEM_SCHEMAS = {
    "channel_search": "id struct<channelId string>",
    "channel_stats": (
        "snippet struct<title string>, statistics struct<subscriberCount string, videoCount string>"
    ),
    "video_search": VIDEO_HIT_SCHEMA,
    "video_stats": VIEW_COUNT_SCHEMA,
    "popular_search": VIDEO_HIT_SCHEMA,
    "popular_stats": f"id string, snippet struct<publishedAt string>, {VIEW_COUNT_SCHEMA}",
}
KINDS = tuple(ITEM_SCHEMAS)
SEARCH_KINDS = ("channel_search", "video_search", "popular_search")

_QUOTA_REASON = "quotaExceeded"
_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'unparsed',"
    " 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Spark stops parsing after the first JSON value, so wrap the body in an array to make trailing
# garbage a parse error. Sentinels holding the body's hash on both sides verify that the body
# did not close the array early.
_SENTINEL_SQL = """concat('{"seal":', seal, '}')"""
_WRAPPED_BODY_SQL = f"""concat('{{"bodies":[', {_SENTINEL_SQL}, ',', body, ',', {_SENTINEL_SQL}, ']}}')"""
_VALIDATED_BODY_SQL = """
    CASE WHEN frame.unparsed IS NULL AND size(frame.bodies) = 3
          AND get(frame.bodies, 0).seal = seal AND get(frame.bodies, 2).seal = seal
         THEN get(frame.bodies, 1) END
"""
_ERROR_SQL = (
    "from_json(parsed.error, 'message string, errors array<struct<reason string>>')"
)
_REASON_SQL = f"get({_ERROR_SQL}.errors, 0).reason"
_LABEL_SQL = f"""
    CASE WHEN {_REASON_SQL} = '{_QUOTA_REASON}' THEN 'quota_exceeded'
         WHEN parsed.error IS NOT NULL THEN 'api_error'
         WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
         WHEN parsed IS NULL THEN 'malformed'
         ELSE 'ok' END
"""


def parse_responses(
    responses: DataFrame, item_schema: str = "kind string"
) -> DataFrame:
    """Add `ok`, `label`, `reason`, `message`, `items` and `next_token` to every response.

    `item_schema` declares the fields to read from each item. The label is the first match among
    `quota_exceeded`, `api_error`, `http_error`, `malformed` and `ok`. An error body takes
    precedence over the HTTP status, since the API sends some errors with status 200.
    """
    body_schema = f"items array<struct<{item_schema}>>, nextPageToken string, error string, seal string"
    wrapper_schema = f"bodies array<struct<{body_schema}>>, unparsed string"
    # Filters are not pushed through a generator, so each body is parsed once, not once per use.
    parse_sql = f"explode(array(from_json({_WRAPPED_BODY_SQL}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})))"
    return (
        repartition_if_small(responses)
        .selectExpr("*", "string(xxhash64(body)) AS seal")
        .selectExpr("*", f"{parse_sql} AS frame")
        .selectExpr("*", f"{_VALIDATED_BODY_SQL} AS parsed")
        .selectExpr(
            "* EXCEPT (seal, frame, parsed)",
            "http_status <=> 200 AND parsed IS NOT NULL AND parsed.error IS NULL AS ok",
            f"{_LABEL_SQL} AS label",
            f"{_REASON_SQL} AS reason",
            f"{_ERROR_SQL}.message AS message",
            "parsed.items AS items",
            "parsed.nextPageToken AS next_token",
        )
    )


def parse_responses_of_kind(responses: DataFrame, kind: str) -> DataFrame:
    """Parse all responses of the given kind, including failed ones."""
    return parse_responses(responses.filter(col("kind") == kind), ITEM_SCHEMAS[kind])


def ok_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Parse responses of the given kind and return the successful ones."""
    return parse_responses_of_kind(responses, kind).filter("ok")


def first_item() -> Column:
    """Return the first item of a parsed response, or null if it has none."""
    return get("items", 0)


def item_count() -> Column:
    """Return the number of items in a parsed response, or 0 if `items` is null."""
    return coalesce(array_size("items"), lit(0))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each response, with the API's error reason and message or, on success, item count."""
    count = when(col("ok"), item_count()).alias("item_count")
    return parse_responses(responses).select(
        "seq", "kind", "label", "reason", "message", count
    )


def with_quota_flag(responses: DataFrame) -> DataFrame:
    """Replace `body` with an `out_of_quota` flag.

    Only bodies that could contain the quota error reason, literally or JSON-escaped, are parsed.
    """
    body = col("body")
    candidate_body = when(body.contains(_QUOTA_REASON) | body.contains("\\u00"), body)
    parsed = parse_responses(responses.withColumn("body", candidate_body))
    flag = (col("label") == "quota_exceeded").alias("out_of_quota")
    return parsed.select(*responses.drop("body").columns, flag)
