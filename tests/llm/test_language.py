"""Tests for language ID: cross-parsing against naive substring search, and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    write_corpus_export,
    read_exported_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df
from viewledger.llm import arrays, language, queries
from viewledger.llm.corpus import is_held_out, read_table

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "zhu wex bry oft qua",
    "cc": "да ни ко лю ще",
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (n, generate_text(50, n, syllables), lang, None)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    invalid_rows = [
        (None, None, "dd", None),
        (1, "123", "ee", None),
        (2, "unlabelled", None, None),
    ]
    return language.build_language_samples(
        with_conflicting_columns(
            make_df(spark, rows * 2 + invalid_rows, DOCUMENT_SCHEMA)
        )
    )


def brute_force_phrase_count(text, sample):
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        limit = min(len(text), start - start % 256 + 256)
        while end < limit and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_automata_find_longest_matches():
    rng = random.Random(1)
    samples = (
        b"",
        b"a" * 600,
        *(bytes(rng.choices(b"abc", k=size)) for size in (5, 80, 3000)),
    )
    texts = [
        b"a" * 700,
        *(bytes(rng.choices(b"aaabbcd", k=size)) for size in (0, 1, 256, 257, 900)),
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = language.count_phrases(
        data, arrays.lengths_to_offsets(np.array(list(map(len, texts)))), samples
    )
    assert counts.tolist() == [
        [brute_force_phrase_count(text, sample) for text in texts] for sample in samples
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_export, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_exported_table(medium_export)
    }
    predictions = queries.language_id(spark, medium_export).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

    corrupted_label = when(is_held_out(), "xx").otherwise(col("lang"))
    mislabelled_df = read_table(spark, medium_export, "documents").withColumn(
        "lang", corrupted_label
    )
    assert_same_rows(
        queries.language_id(
            spark,
            write_corpus_export(tmp_path, documents=mislabelled_df.repartition(3)),
        ),
        predictions,
    )


def test_sample_size_is_bounded(spark):
    docs = make_documents(spark, [generate_text(100, seed) for seed in range(300)])
    assert (
        50
        < len(language.build_language_samples(docs, passages=4, passage_chars=20)["en"])
        <= 4 * 21
    )


def test_handles_edge_cases_and_long_texts(spark, samples):
    assert sorted(samples) == ["aa", "bb", "cc"]
    mostly_bb = f"{generate_text(20_000, 50, SYLLABLES['aa'])} {generate_text(120_000, 51, SYLLABLES['bb'])}"
    uppercase_cc = generate_text(9, 52, SYLLABLES["cc"]).upper()
    texts = [
        None,
        "",
        " 12 ?! 😀 \x00",
        mostly_bb,
        uppercase_cc,
        uppercase_cc,
        uppercase_cc,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[0, 1, 2, 3, 4, 4, None])
    )
    result = language.identify_languages(docs, samples).select(
        "doc_id", "lang_pred", col("score") > 0
    )
    undetermined = [(doc_id, "und", False) for doc_id in range(3)]
    assert_same_rows(
        result,
        [
            *undetermined,
            (3, "bb", True),
            *[(doc_id, "cc", True) for doc_id in (4, 4, None)],
        ],
    )


def test_filter_drops_unknown_languages_and_preserves_schema(spark, samples):
    docs = with_conflicting_columns(
        make_documents(
            spark, [generate_text(30, 60, SYLLABLES["aa"]), "漢字" * 50, None]
        )
    )
    filtered_df = language.filter_by_language_score(docs, samples)
    assert (filtered_df.dtypes, [row.doc_id for row in filtered_df.collect()]) == (
        docs.dtypes,
        [0],
    )


def test_breaks_ties_alphabetically_and_supports_single_language(spark, samples):
    docs = make_documents(spark, [generate_text(30, 60, SYLLABLES["aa"])])
    (tied,) = language.identify_languages(
        docs, {"y": samples["aa"], "x": samples["aa"]}
    ).collect()
    (single_lang,) = language.identify_languages(docs, {"aa": samples["aa"]}).collect()
    assert (
        tied.lang_pred,
        tied.score,
        single_lang.lang_pred,
        single_lang.score > 0.5,
    ) == ("x", 0, "aa", True)


def test_handles_empty_input_and_empty_samples(spark, samples):
    assert language.build_language_samples(make_documents(spark, [])) == {}
    assert_same_rows(
        language.identify_languages(make_documents(spark, ["text"]), {}),
        [(0, "und", 0.0, None)],
    )
    assert (
        language.identify_languages(make_documents(spark, []), samples).collect() == []
    )
