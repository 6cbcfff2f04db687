"""Strict string parsers that return null for invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, right, when

# ASCII digits with an optional sign and surrounding spaces.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# An ISO 8601 timestamp with up to six fractional digits, followed by Z or an offset.
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def to_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, returning null on overflow or input like `12.5`, `12,345`, `1.2M`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_counter(text: Column) -> Column:
    """Parse an API counter, returning 0 if the API omits it and null if it is invalid."""
    return when(text.isNull(), lit(0)).otherwise(to_bigint(text))


def to_utc(text: Column) -> Column:
    """Convert an ISO timestamp ending in `Z` or an offset to UTC; other input becomes null."""
    length = F.length(text)
    utc_time = left(text, length - 1).try_cast("timestamp_ntz")
    local_time = left(text, length - 6).try_cast("timestamp_ntz")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    converted = when(text.endswith("Z"), utc_time).otherwise(local_time - offset)
    return when(text.rlike(_ZONED_TIMESTAMP_PATTERN), converted)
