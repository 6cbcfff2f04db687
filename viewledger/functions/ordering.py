"""Sort keys expressed as plain values, so that aggregates such as `min_by` can order by them.

The preferred row always has the smallest key, and nulls always sort last.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, struct

from viewledger.functions.times import since_epoch


def smallest_first(column: str) -> Column:
    """Return an ascending sort key. Strings compare by code point."""
    return _nulls_last(col(column))


def highest_first(column: str) -> Column:
    """Return a descending sort key for an integer column."""
    return _nulls_last(bitwise_not(column))


def latest_first(column: str) -> Column:
    """Return a descending sort key for a timestamp column."""
    return _nulls_last(-since_epoch(column))


def _nulls_last(value: Column) -> Column:
    return struct(value.isNull().alias("missing"), value.alias("value"))
