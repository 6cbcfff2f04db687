"""Test the repetition rules against a pure-Python reference implementation."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    read_exported_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan
from viewledger.llm import queries
from viewledger.llm.repetition import NGRAM_LIMITS, RepetitionRules, evaluate_repetition


def covered_words(words, size):
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return [
        words[i] for i in {start + offset for start in starts for offset in range(size)}
    ]


def reference_repetition_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    duplicate_lines = list((line_counts - Counter(set(line_counts))).elements())
    ngram_coverage = {
        f"dup_{size}gram_coverage": sum(map(len, covered_words(words, size)))
        / max(word_chars, 1)
        for size in NGRAM_LIMITS
    }
    line_coverage = sum(
        map(len, WORD_PATTERN.findall(" ".join(duplicate_lines)))
    ) / max(word_chars, 1)
    base_failed = len(words) < 10 or 100 * len(covered_words(words, 5)) > 20 * len(
        words
    )
    passes_ngram_rules = all(
        coverage <= limit
        for coverage, limit in zip(ngram_coverage.values(), NGRAM_LIMITS.values())
    )
    passes_line_rules = (
        line_coverage <= 0.2
        and len(duplicate_lines) / max(line_counts.total(), 1) <= 0.3
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(text.count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(covered_words(words, 5)),
        "base_failed": base_failed,
        "kept": not base_failed and passes_ngram_rules and passes_line_rules,
        "dup_line_coverage": line_coverage,
        **ngram_coverage,
    }


def assert_matches_reference(result, texts):
    rows = sorted(result.collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_export_metrics_match_reference_without_shuffle(spark, small_export):
    result = queries.repetition_rules(spark, small_export)
    assert "Exchange" not in physical_plan(result)
    assert_matches_reference(
        result, [row["text"] for row in read_exported_table(small_export)]
    )


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    long_text = (
        f"{generate_text(40, 1)}\n{generate_text(160_000, 2)}\n{generate_text(40, 1)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c",
        "d e a b c d e",
        long_text,
        "é" * 700_000,
    ]
    assert_matches_reference(
        evaluate_repetition(with_conflicting_columns(make_documents(spark, texts))),
        texts,
    )


def test_long_repeated_words_fail_coverage_rule_but_pass_base_rule(spark):
    phrase = " ".join(letter * 30 for letter in "abcde")
    (row,) = evaluate_repetition(
        make_documents(spark, [f"{phrase} {generate_text(40, 1)} {phrase}"])
    ).collect()
    assert (row.n_repeat_words, row.n_words, row.base_failed) == (10, 50, False)
    assert (row.kept, row.failed_rules) == (False, "dup_5gram_coverage")


def test_ngram_sizes_and_thresholds_are_configurable(spark):
    rules = RepetitionRules(min_words=2, max_ngram_coverage={2: 0.5})
    result = evaluate_repetition(
        make_documents(spark, ["a b c d a b e f", "a b a b c"]), rules
    )
    assert [(row.dup_2gram_coverage, row.kept) for row in sorted(result.collect())] == [
        (0.5, True),
        (0.8, False),
    ]


def test_duplicate_rows_and_null_ids_are_evaluated_independently(spark):
    result = evaluate_repetition(
        make_documents(spark, [generate_text(20, 1)] * 3, ids=[7, 7, None])
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in result) == {
        (7, True): 2,
        (None, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents(spark, [])).collect() == []
