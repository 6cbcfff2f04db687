"""Read and write staged CSV files.

Commas, quotes, backslashes, line breaks and leading or trailing spaces are preserved.
CSV cannot distinguish empty strings from nulls, so both are read back as null.
"""

import csv
import io
import posixpath
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from viewledger.functions.nulls import empty_to_null
from viewledger.operators.inference import with_inferred_types
from viewledger.operators.mapping import find_column
from viewledger.operators.selection import union_all
from viewledger.sources.folders import Folder
from viewledger.sources.layouts import group_by_layout

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # If unset, this defaults to NUL, and the parser would drop NUL characters from values.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
# An explicit `lineSep` preserves quoted line breaks. With CRLF it leaves a carriage return in an
# unquoted last field, which `_strip_carriage_returns` removes, and at the start of blank lines.
_ANY_ENDING = {**READ_OPTIONS, "lineSep": "\n", "comment": "\r"}
# Multiline CSV files cannot be split across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000

_COMPRESSIONS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}


def write_csv(df: DataFrame, path: str, header: Mapping[str, str]) -> None:
    """Overwrite `path` with CSV files, selecting and renaming columns according to `header`."""
    renamed_df = df.select(
        *[col(name).alias(csv_name) for name, csv_name in header.items()]
    )
    writer = renamed_df.write.mode("overwrite").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.csv(path, **_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read `columns` (default: the first file's) from a CSV file or recursively from a folder.

    Columns are matched against each file's header, ignoring case, spaces and underscores, so column
    naming and order may vary between files. A missing or ambiguous column raises `ColumnMatchError`
    immediately. LF and CRLF line endings are supported, even mixed within a file. A record with an
    unescaped quote or the wrong number of fields fails the job that reads it.

    Values are strings unless `infer_types` casts each column to a type that fits all its values.
    """
    Folder(spark, path).require_finished()
    layouts = group_by_layout(spark, path, _detect_layout)
    if not layouts:
        return spark.createDataFrame([], _text_schema(columns or []))
    target_columns = columns or layouts[0][0][0]
    df = union_all(
        _read_layout(spark, files, *layout, target_columns) for layout, files in layouts
    )
    return with_inferred_types(df) if infer_types else df


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR left by a CRLF ending from the last column, unless the value requires quoting.

    The parser does not report which fields were quoted, so a last field that was quoted only
    because of a trailing carriage return also loses it.
    """
    last_column = df.columns[-1]
    stripped_value = regexp_replace(last_column, r'\A([^,"\r\n]*)\r\z', "$1")
    return df.withColumn(last_column, empty_to_null(stripped_value))


def _detect_layout(name: str, file: BinaryIO) -> list:
    """Return the header names and whether the file is a Spark part file with LF line endings."""
    stream = pa.input_stream(file, _COMPRESSIONS.get(posixpath.splitext(name)[1]))
    lines = io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")
    header = next((line for line in lines if line.strip()), "")
    lf_only = posixpath.basename(name).startswith("part-") and not header.endswith(
        "\r\n"
    )
    return [next(csv.reader([header])), lf_only] if header else []


def _read_layout(
    spark: SparkSession,
    files: list[str],
    headers: list[str],
    lf_only: bool,
    columns: Sequence[str],
) -> DataFrame:
    indices = [find_column(headers, name) for name in columns]
    name_counts = Counter(name.lower() for name in headers)
    fields = [
        name if name_counts[name.lower()] == 1 else f"_c{i}"
        for i, name in enumerate(headers)
    ]
    raw_df = spark.read.csv(
        files, _text_schema(fields), recursiveFileLookup=True, **_ANY_ENDING
    )
    positional_df = raw_df.toDF(*[f"_c{i}" for i in range(len(fields))])
    cleaned_df = positional_df if lf_only else _strip_carriage_returns(positional_df)
    return cleaned_df.select(
        *[col(f"_c{i}").alias(name) for i, name in zip(indices, columns)]
    )


def _text_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])
