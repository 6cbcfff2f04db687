"""Map inconsistently named string columns to a target schema and separate out invalid rows."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from viewledger.functions.parsing import to_bigint, to_utc


class ColumnMatchError(ValueError):
    """Raised when a required column is missing from the input or has multiple matches."""


def find_column(names: Sequence[str], target: str) -> int:
    """Return the index of the unique match for `target`, ignoring case, spaces and underscores."""
    matches = [
        index
        for index, name in enumerate(names)
        if _normalize_name(name) == _normalize_name(target)
    ]
    if len(matches) != 1:
        problem = "ambiguous" if matches else "missing"
        raise ColumnMatchError(f"column {target!r} is {problem} in {list(names)}")
    return matches[0]


def apply_mapping(
    rows: DataFrame, schema: StructType, keep_raw: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast columns to match `schema`. Unparseable strings become null.

    The original value of each column in `keep_raw` is also preserved as `<column>_string`.
    """
    typed_cols, raw_cols = [], []
    for field in schema:
        index = find_column(rows.columns, field.name)
        converted = _convert(rows[index], rows.schema[index].dataType, field.dataType)
        typed_cols.append(converted.alias(field.name))
        if field.name in keep_raw:
            raw_cols.append(rows[index].alias(f"{field.name}_string"))
    return rows.select(*typed_cols, *raw_cols)


def split_invalid_rows(
    rows: DataFrame, max_lengths: Mapping[str, int], required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames, adding a `reason` to the rejected rows.

    A row is rejected if a string exceeds its maximum length or a required value is null. Values
    are never truncated.
    """
    null_checks = [when(col(name).isNull(), f"{name} is missing") for name in required]
    length_checks = [
        when(
            length(name) > max_length, f"{name} is longer than {max_length} characters"
        )
        for name, max_length in max_lengths.items()
    ]
    reason = coalesce(*null_checks, *length_checks)
    return rows.filter(reason.isNull()), rows.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )


def _normalize_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == StringType() and target_type == LongType():
        return to_bigint(value)
    if source_type == StringType() and target_type == TimestampNTZType():
        return to_utc(value)
    return value.try_cast(target_type)
