"""Detect credentials in text, including parts that are only recognizable from context.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported anywhere. Weak patterns, such as a username, a short password or a
URL, are reported only when a complementary part occurs in the same scope. Implemented entirely with
Spark expressions; only positions are shuffled, never texts or secrets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from viewledger.llm.identity import DOCUMENT_KEY_COLUMN, document_key

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part, using leftmost, non-overlapping matches.

    `pattern` must never match the empty string. A match that does not contain the `confirm` pattern
    is dropped, but still consumes its text. `needs` is a prefilter: a text that contains none of
    its substrings cannot match and is skipped.
    """

    kind: str
    role: str | None
    pattern: str
    confirm: str | None = None
    weak: bool = False
    needs: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_LONG_VALUE_PATTERN = r"[^:=]*[:=][^A-Za-z0-9+/_.=-]*[A-Za-z0-9+/_.=-]{6}"
_VALUE_PATTERN = r"""[^\s"',;&]+"""
_WORD_START_PATTERN = r"(?<![A-Za-z0-9])"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        confirm=f"^{_LONG_VALUE_PATTERN}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        rf"{_WORD_START_PATTERN}(?:(?i:user(?:_?name|[_ ]?id)?|uid|login|(?:client|app|account|key)_?id)"
        rf"{_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN}|ASIA[A-Z0-9]{{16}})",
        weak=True,
        needs=(*_ASSIGNMENT_OPERATORS, "ASIA"),
    ),
    Detector(
        "short_assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        f"^(?!{_LONG_VALUE_PATTERN})",
        weak=True,
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"{_WORD_START_PATTERN}(?i:pwd?|pass(?:phrase|code)?|pin|key|auth){_ASSIGNMENT_OPERATOR_PATTERN}{_VALUE_PATTERN}",
        weak=True,
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+(?![A-Za-z0-9+/])={0,2}",
        confirm=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    Detector(
        "url_login",
        SECRET,
        r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)",
        weak=True,
        needs=("://",),
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"{_WORD_START_PATTERN}(?i:[a-z][a-z0-9+]{{1,15}}+://"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}){_VALUE_PATTERN}",
        weak=True,
        needs=_ASSIGNMENT_OPERATORS,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line or at a section header such as "[section]".
_SCOPE_END = Detector("scope_end", None, r"\n[ \t\r]*+(?=\n|\[[^\]\n]++\][ \t\r]*+\n)")


def scan_credentials(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Scan the full text of each row for credential parts and return `doc_id` and `spans`.

    Each span has `kind`, `start` and `end` (zero-based, end-exclusive code point offsets), and
    `linked`: whether a complementary part occurs in the same scope, at any distance.
    A secret complements an identifier or an endpoint, and vice versa. Weak parts are reported only
    if linked. Spans are sorted by start, then by detector order; different kinds may overlap.

    Null or empty text yields no spans. Each row gets the spans of its own text, even if ids are
    null or duplicated. Other columns are ignored. Cost is linear in text length and match count.
    """
    parts = _link_parts_in_scope(_extract_credential_parts(documents, detectors))
    reported = parts.filter(
        col("linked") | ~_detector_attribute(detectors, "weak", col("detector"))
    )
    sorted_parts = sort_array(
        collect_list(struct("start", "detector", "end", "linked"))
    )
    spans = transform(
        sorted_parts,
        lambda part: struct(
            _detector_attribute(detectors, "kind", part["detector"]).alias("kind"),
            *[part[name].alias(name) for name in ("start", "end", "linked")],
        ),
    )
    spans_by_document = reported.groupBy(DOCUMENT_KEY_COLUMN).agg(spans.alias("spans"))
    joined = documents.select(document_key(), "doc_id").join(
        spans_by_document, DOCUMENT_KEY_COLUMN, "left"
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def _detector_attribute(
    detectors: Sequence[Detector], name: str, index: Column
) -> Column:
    return get(lit([getattr(detector, name) for detector in detectors]), index)


def _extract_credential_parts(
    documents: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return every confirmed match with its `detector`, `role`, `scope`, `start` and `end`.

    Spark's regex extraction returns no offsets, so each end offset is computed as the running total
    of the match lengths and the gaps that precede them.
    """
    all_detectors = [*detectors, _SCOPE_END]
    detector_matches = array(*[_find_matches(detector) for detector in detectors])
    scanned = documents.select(document_key(), "text", detector_matches.alias("found"))
    matches = [
        *(col("found")[index] for index in range(len(detectors))),
        _find_matches(_SCOPE_END),
    ]
    segments = concat(
        *map(_match_segments, range(len(all_detectors)), all_detectors, matches)
    )
    exploded = scanned.select(
        DOCUMENT_KEY_COLUMN, inline(when(size(flatten("found")) > 0, segments))
    )

    document_window = Window.partitionBy(DOCUMENT_KEY_COLUMN)
    detector_window = Window.partitionBy(DOCUMENT_KEY_COLUMN, "detector")
    return (
        exploded.distinct()
        .repartition(DOCUMENT_KEY_COLUMN)
        .withColumn(
            "end",
            F.sum(col("gap") + col("length")).over(detector_window.orderBy("number")),
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn("role", _detector_attribute(detectors, "role", col("detector")))
        .withColumn(
            "scope", count_if(isnull("role")).over(document_window.orderBy("start"))
        )
        .filter(col("confirmed") & col("role").isNotNull())
        .select(DOCUMENT_KEY_COLUMN, "detector", "role", "scope", "start", "end")
    )


def _find_matches(detector: Detector) -> Column:
    may_match = reduce(
        or_, [col("text").contains(substring) for substring in detector.needs]
    )
    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    return when(may_match, matches).otherwise(array())


def _match_segments(
    detector_number: int, detector: Detector, matches: Column
) -> Column:
    def make_segment(pair: Column, match_index: Column) -> Column:
        confirmed = (
            pair["match"].rlike(detector.confirm) if detector.confirm else lit(True)
        )
        return struct(
            lit(detector_number).alias("detector"),
            match_index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            confirmed.alias("confirmed"),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    pairs = arrays_zip(gaps.alias("gap"), matches.alias("match"))
    return when(size(matches) > 0, transform(pairs, make_segment)).otherwise(array())


def _link_parts_in_scope(parts: DataFrame) -> DataFrame:
    """Add `linked`, which is true for all parts in a scope with both a secret and another role."""
    scope_window = Window.partitionBy(DOCUMENT_KEY_COLUMN, "scope")
    is_secret = col("role") == SECRET
    has_secret = bool_or(is_secret).over(scope_window)
    has_other = bool_or(~is_secret).over(scope_window)
    return parts.withColumn("linked", has_secret & has_other)
