"""Tests for pruned top-k inner product search against a brute-force reference."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import write_corpus_export, with_conflicting_columns
from tests.support import assert_same_rows, get_broadcast_columns, make_df
from viewledger.llm import queries
from viewledger.llm.inner_product import TilingConfig, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
SMALL_TILES = TilingConfig(block_rows=30, shard_rows=150, bucket_rows=16)


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def duckdb_top_k(path):
    with duckdb.connect() as connection:
        connection.read_parquet(path).create_view("embeddings")
        return connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()


def of_all_lengths(chance):
    scale = chance.lognormvariate(2, 1.5)
    return [round(chance.gauss(0, scale)) for _ in range(6)]


def in_tight_clusters(chance):
    axis = chance.randrange(8)
    return [1000 * (dim == axis) + chance.randint(-9, 9) for dim in range(8)]


def mostly_tied(chance):
    return chance.choices((-1, 0, 1), k=chance.randint(0, 3))


def beyond_double_precision(chance):
    return [2**30 + chance.randint(0, 3) for _ in range(4)]


@pytest.mark.parametrize(
    "draw", [of_all_lengths, in_tight_clusters, mostly_tied, beyond_double_precision]
)
def test_pruned_search_matches_brute_force(spark, draw):
    rng = random.Random(1)
    rows = [(vec_id, draw(rng)) for vec_id in range(-200, 200)]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    result = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 4, SMALL_TILES
    )
    assert_same_rows(result, list(brute_force_top_k(rows[::5], rows, 4)))


def test_broadcasts_only_shard_and_block_summaries(spark):
    rng = random.Random(1)
    vectors_df = make_df(
        spark,
        [(vec_id, in_tight_clusters(rng)) for vec_id in range(2000)],
        VECTOR_SCHEMA,
    )
    result = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 4, SMALL_TILES
    )
    assert get_broadcast_columns(result) == {"shard", "longest", "block", "last"}


def test_export_search_matches_reference_sql(spark, large_export):
    result = queries.nearest_embeddings(spark, large_export)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result, duckdb_top_k(f"{large_export}/embeddings.parquet"))


def test_excludes_null_and_non_finite_embeddings(spark, tmp_path):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [-0.5, 0.5]),
        (2, [0.0, 0.0]),
        *zip(range(20, 200, 20), invalid_embeddings),
    ]
    export_dir = write_corpus_export(
        tmp_path,
        embeddings=make_df(spark, rows, "vec_id bigint, embedding array<float>"),
    )
    expected = [(0, 1, 2, 0), (0, 2, 1, -64 * 32 - 32)]
    assert_same_rows(queries.nearest_embeddings(spark, export_dir), expected)
    assert_same_rows(
        duckdb_top_k(f"{export_dir}/embeddings.parquet/*.parquet"), expected
    )


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    valid_rows = [(1, [2, 1]), (2, [1, 1]), (3, [-4])]
    edge_case_rows = [
        (1, [2, 1]),
        (2, [9, 9]),
        (None, [9, 9]),
        (4, None),
        (5, [9, None]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, valid_rows + edge_case_rows, VECTOR_SCHEMA)
    )
    result = top_inner_products(vectors_df, vectors_df, 20, TilingConfig(1, 1, 1))
    assert_same_rows(result, list(brute_force_top_k(valid_rows, valid_rows, 20)))


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_inner_products(vectors_df.filter(lit(False)), vectors_df, 3).collect() == []
    )
    assert (
        top_inner_products(vectors_df, vectors_df.filter(lit(False)), 3).collect() == []
    )
