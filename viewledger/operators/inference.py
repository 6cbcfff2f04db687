"""Infer the types of string columns from a full scan, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from viewledger.functions.nulls import empty_to_null
from viewledger.functions.parsing import to_bigint, to_utc


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Convert each string column to its inferred type. Only empty strings can become null."""
    converters = {"bigint": to_bigint, "timestamp": to_utc}
    typed_cols = {
        profile.column_name: converters[profile.inferred_type](
            _quoted_column(profile.column_name)
        )
        for profile in profile_columns(df).collect()
        if profile.inferred_type in converters
    }
    return df.withColumns(typed_cols)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its inferred type and value counts by type."""
    profiles = [_profile_column(name) for name, dtype in df.dtypes if dtype == "string"]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _profile_column(name: str) -> Column:
    column = _quoted_column(name)
    non_empty_count = count(empty_to_null(column))
    integer_count = count(to_bigint(column))
    timestamp_count = count(to_utc(column))
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(integer_count == non_empty_count, "bigint")
        .when(timestamp_count == non_empty_count, "timestamp")
        .otherwise("string")
    )
    return struct(
        lit(name).alias("column_name"),
        inferred_type.alias("inferred_type"),
        (count("*") - non_empty_count).alias("blanks"),
        integer_count.alias("integers"),
        timestamp_count.alias("timestamps"),
        (non_empty_count - integer_count - timestamp_count).alias("others"),
        zeroifnull(F.max(length(column))).alias("max_length"),
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its escaped name, since CSV headers may contain dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")
