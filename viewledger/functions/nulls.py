"""Column expressions for null handling."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null.

    Unlike `dropna`, this predicate is pushed down to Parquet scans.
    """
    return reduce(operator.and_, [col(name).isNotNull() for name in columns])


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))
