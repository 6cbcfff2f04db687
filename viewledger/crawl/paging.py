"""Video search pagination: track crawl progress and reconstruct page chains from page tokens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from viewledger.crawl.responses import ok_responses, parse_responses_of_kind
from viewledger.functions.nulls import empty_to_null
from viewledger.functions.ordering import highest_first
from viewledger.operators.graphs import chain_roots
from viewledger.operators.joins import lookup_join
from viewledger.operators.ordered import with_running_max
from viewledger.operators.selection import first_row_per_group, union_all
from viewledger.session import materialize


def paging_status(responses: DataFrame) -> DataFrame:
    """Return each channel's crawl completion status and resume token, based on its latest search.

    After a successful page, the crawl resumes from that page's next token. After a failure, it
    resumes from the failed request's token, where null means restarting from the first page.
    """
    ok = col("ok")
    next_token = empty_to_null(col("next_token"))
    searches = parse_responses_of_kind(responses, "video_search").select(
        col("request_key").alias("channelid"),
        col("seq").alias("last_seq"),
        (ok & next_token.isNull()).alias("finished"),
        when(ok, next_token).otherwise(col("page_token")).alias("resume_token"),
        "ok",
    )
    counts = {"ok_pages": count_if(ok), "failed_pages": count_if(~ok)}
    return first_row_per_group(
        searches, ["channelid"], [highest_first("last_seq")], **counts
    ).drop("ok")


def page_chains(responses: DataFrame) -> DataFrame:
    """Number each successful page within its token chain, for chains of any length.

    `first_seq` identifies the chain's first page. `from_start` is false if that page was itself
    requested with a token, which means the preceding page is missing.
    """
    pages = materialize(
        ok_responses(responses, "video_search").select(
            "seq",
            col("request_key").alias("channelid"),
            empty_to_null(col("page_token")).alias("token"),
            empty_to_null(col("next_token")).alias("next_token"),
        )
    )
    numbered_pages = chain_roots(_link_previous_pages(pages)).select(
        col("node").alias("seq"),
        col("root").alias("first_seq"),
        (col("steps") + 1).alias("page_no"),
    )
    first_pages = pages.select(
        col("seq").alias("first_seq"),
        "channelid",
        col("token").isNull().alias("from_start"),
    )
    joined = lookup_join(numbered_pages, first_pages, ["first_seq"])
    return joined.select("seq", "channelid", "first_seq", "page_no", "from_start")


def _link_previous_pages(pages: DataFrame) -> DataFrame:
    """Link each page (`node`) to the channel's latest prior page that issued its token (`parent`).

    Token issue and use events are unioned into one ordered sequence, which avoids a self-join.
    """
    token, issuer = col("token"), col("issuer")
    use_events = pages.select("seq", "channelid", "token")
    issue_events = pages.select(
        "seq", "channelid", col("next_token").alias("token"), col("seq").alias("issuer")
    )
    events = union_all(
        [use_events, issue_events.filter(token.isNotNull())], allow_missing_columns=True
    )
    # Sort a page's use event before its issue event, so no page becomes its own predecessor.
    order_by = ["seq", issuer.asc_nulls_first()]
    linked = with_running_max(events, ["channelid", "token"], order_by, "issuer")
    return linked.filter(issuer.isNull()).select(
        col("seq").alias("node"), col("issuer_before").alias("parent")
    )
