"""HTML entity decoding and word tokenization for titles."""

import json
from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    format_string,
    from_json,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

# Everything but Unicode letters, marks and decimal digits.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{Nd}]+"

# Spark map lookups are linear scans, so sort by code point to put the common entities first.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
# Legacy names that HTML5 accepts without a semicolon. None is a prefix of another.
_LEGACY_ENTITIES = {
    name: text for name, text in _NAMED_ENTITIES.items() if not name.endswith(";")
}
# HTML5 decodes numeric entities 128 to 159 as Windows-1252, where that encoding defines them.
_WINDOWS_1252 = {
    str(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}
_REPLACEMENT_CHARACTER = "\ufffd"


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities exactly once, following HTML5 text rules.

    For example, `&amp;amp;` becomes `&amp;`. Unknown names are left unchanged. Uses only native
    Spark expressions to avoid Python UDF overhead in the largest jobs.
    """
    pieces = transform(split(text, "(?=&)"), _decode_leading_entity)
    return when(text.contains("&"), array_join(pieces, "")).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    named = regexp_substr(piece, lit("^&[A-Za-z0-9]+;"))
    numeric = regexp_substr(piece, lit("^&#([0-9]+|[xX][0-9a-fA-F]+);?"))
    legacy = regexp_substr(piece, lit(f"^({'|'.join(_LEGACY_ENTITIES)})"))
    candidates = [
        (named, _map_lookup(_NAMED_ENTITIES, named)),
        (numeric, when(numeric.isNotNull(), _decode_numeric_entity(piece))),
        (legacy, _map_lookup(_LEGACY_ENTITIES, legacy)),
    ]
    decoded = [
        concat(text, substr(piece, length(entity) + 1)) for entity, text in candidates
    ]
    return coalesce(*decoded, piece)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a decimal or hexadecimal entity.

    Reads at most eight significant digits, which already exceeds the Unicode range in either base.
    """
    decimal = regexp_extract(entity, "^&#0*([0-9]{1,8})", 1)
    hexadecimal = regexp_extract(entity, "^&#[xX]0*([0-9a-fA-F]{1,8})", 1)
    digits = coalesce(conv(decimal, 10, 10), conv(hexadecimal, 16, 10))
    code_point = digits.cast("bigint")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = when(is_valid, format_string("%c", code_point.cast("int")))
    return coalesce(
        _map_lookup(_WINDOWS_1252, digits), character, lit(_REPLACEMENT_CHARACTER)
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), key
    )


def words(column: str) -> Column:
    """Tokenize text into lowercase runs of letters, marks and digits, preserving order.

    Returns an empty array for null input.
    """
    normalized = regexp_replace(coalesce(column, lit("")), _WORD_SEPARATOR_PATTERN, " ")
    return array_remove(split(lower(normalized), " "), "")


def distinct_words(column: str) -> Column:
    """Tokenize text and remove duplicate words."""
    return array_distinct(words(column))
