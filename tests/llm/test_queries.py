"""Test that every corpus query can be materialized, even with empty input tables."""

import inspect

import pytest

from tests.llm.support import make_documents, write_corpus_export
from tests.support import make_df
from viewledger.llm import queries
from viewledger.session import materialize

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus_export(
        tmp_path_factory.mktemp("empty_corpus"),
        documents=make_documents(spark, []),
        embeddings=make_df(spark, [], "vec_id bigint, embedding array<float>"),
        conversations=make_df(
            spark, [], "conv_id bigint, turn bigint, role string, text string"
        ),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_on_empty_tables_can_be_materialized(spark, empty_corpus, query):
    assert materialize(query(spark, empty_corpus)).collect() == []
