"""Test helpers for building small tables and comparing results."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.sources.exports import DATASETS

CRAWL_START = datetime(2024, 8, 26)


def make_arrow_table(rows, schema):
    column_names = schema.fieldNames()
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. `schema` is a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_export(folder, **tables):
    """Write the given tables as a Parquet export. Omitted datasets are written as empty tables."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(export_dir, query):
    """Run a DuckDB query against an export and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def collect_tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples, preserving order."""
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [
        tuple(row) for row in (result if isinstance(result, list) else result.collect())
    ]


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(df, export_dir, query):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(export_dir, query)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder):
    """Return the relative paths of all data files under `folder`."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def make_response(
    seq, kind, key, body, *, parent=None, token=None, status=200, at=CRAWL_START
):
    """Build an `api_responses` row, serializing a dict body as JSON."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return (seq, kind, key, parent, token, status, text, at, 0, None)


def make_search_hit(video_id, title="title", published="2024-01-01T00:00:00Z"):
    return {
        "id": {"videoId": video_id},
        "snippet": {"title": title, "publishedAt": published},
    }


def views(count):
    return {"items": [{"statistics": {"viewCount": count}}]}


def api_error(reason):
    return {"error": {"message": "it failed", "errors": [{"reason": reason}]}}


def make_small_crawl():
    """Build a healthy synthetic crawl: one channel, three recent videos and one popular video."""
    channel = {
        "snippet": {"title": "One"},
        "statistics": {"subscriberCount": "5", "videoCount": 3},
    }
    hits = [
        make_search_hit(f"v{day}", "A &amp; B", f"2024-01-0{day}T00:00:00Z")
        for day in (1, 2, 3)
    ]
    popular_video = {
        "id": "v1",
        "snippet": {"publishedAt": "2020-01-01T00:00:00Z"},
        **views("9")["items"][0],
    }
    return [
        make_response(
            1, "channel_search", "one", {"items": [{"id": {"channelId": "c1"}}]}
        ),
        make_response(2, "channel_stats", "c1", {"items": [channel]}),
        make_response(3, "video_search", "c1", {"items": hits}),
        *[
            make_response(3 + day, "video_stats", f"v{day}", views(day), parent=3)
            for day in (1, 2, 3)
        ],
        make_response(7, "popular_search", "c1", {"items": hits}),
        make_response(8, "popular_stats", "c1", {"items": [popular_video]}, parent=7),
    ]


def _sort_key(row):
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def get_broadcast_columns(df):
    """Return the names of all columns broadcast in the physical plan of `df`."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    column_names = set()
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "BroadcastExchange":
            column_names.update(node.schema().fieldNames())
    return column_names
