"""Test the corpus pipeline with documents designed to exercise each stage."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    write_corpus_export,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from viewledger.session import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    clean_texts = {
        doc_id: f"{generate_text(40, doc_id)}\n{generate_text(40, 100 + doc_id)}"
        for doc_id in range(1, 21)
    }
    clean_texts[None] = generate_text(50, 77)
    clean_texts[21] = " ".join([generate_text(100, 78)] * 1500)
    dirty_texts = {
        30: None,
        31: "",
        32: "12345",
        33: "漢字" * 40,
        34: clean_texts[1],
        35: f"{generate_text(40, 2)}\n{generate_text(40, 35)}",
        36: clean_texts[3].replace("\n", " "),
    }
    rows = [
        (doc_id, text, "aa", "web" if doc_id == 21 else None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[4],
        *((doc_id, text, None, None) for doc_id, text in dirty_texts.items()),
    ]
    input_df = make_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df = with_conflicting_columns(input_df)
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }
    expected_texts = clean_texts | {35: generate_text(40, 35)}
    assert id_counts["language_id"] == Counter([*clean_texts, 5, 34, 35, 36])
    assert id_counts["line_dedup"] == Counter([*clean_texts, 5, 35, 36])
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["near_dedup"] == Counter(list(expected_texts))
    assert (
        id_counts["source_mix"]
        == id_counts["byte_bpe"]
        == {doc_id: 1 if doc_id == 21 else 2 for doc_id in expected_texts}
    )
    for row in stage_outputs["byte_bpe"]:
        assert (
            row.decoded_sha256
            == hashlib.sha256(expected_texts[row.doc_id].encode()).hexdigest()
        )


@pytest.mark.parametrize("texts", [[], [generate_text(30, 1), generate_text(30, 2)]])
def test_handles_empty_or_already_clean_export(spark, tmp_path, texts):
    result = corpus_pipeline.run(
        spark, write_corpus_export(tmp_path, documents=make_documents(spark, texts))
    )
    assert result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    assert {row.doc_id for row in result.collect()} == set(range(len(texts)))
