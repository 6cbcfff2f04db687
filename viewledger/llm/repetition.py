"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, when

from viewledger.llm import arrays

BASE_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al., "Scaling
# Language Models" (2021), table A1. The two duplicate-line thresholds come from the same table.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. A text exactly at a threshold passes."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_dup_line_share: float = 0.30
    max_dup_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each document's full text and flag whether to keep it.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted only if they
    contain a word. Returns one row per input row, with `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: lines equal to an earlier line;
    - `n_repeat_words`: words in duplicate 5-grams, including the first occurrence;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: no rule failed, and `failed_rules`: comma-separated names of the rules that failed;
    - `dup_line_coverage` and `dup_<n>gram_coverage`: the fraction of `word_chars` in duplicate
      lines and in n-grams that occur at least twice. Overlapping n-grams count a character once.

    A null, empty or blank text has all-zero metrics and is not kept. Rows are evaluated
    independently without a shuffle, so null ids and duplicate rows pass through. Other columns are
    ignored. Comparisons use 64-bit hashes, and time and memory are roughly linear in text length.
    """
    sizes = sorted(rules.max_ngram_coverage)
    fields = [
        *_BASE_COUNTS,
        "n_lines",
        "line_chars",
        *(f"chars_{size}" for size in sizes),
    ]
    repetition_udf = arrays.make_text_udf(
        documents.sparkSession,
        partial(_measure_repetition, sizes=sizes),
        ", ".join(f"{name} bigint" for name in fields),
    )
    counts = documents.select("doc_id", repetition_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )

    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    coverage = {
        "dup_line_coverage": (_safe_ratio("line_chars"), rules.max_dup_line_coverage)
    }
    for size, limit in sorted(rules.max_ngram_coverage.items()):
        coverage[f"dup_{size}gram_coverage"] = (_safe_ratio(f"chars_{size}"), limit)
    failures = {
        "base": base_failed,
        "dup_line_share": _safe_ratio("n_dup_lines", "n_lines")
        > rules.max_dup_line_share,
        **{name: ratio > limit for name, (ratio, limit) in coverage.items()},
    }
    failed_rules = concat_ws(
        ",", *[when(failed, name) for name, failed in failures.items()]
    )
    return counts.select(
        "doc_id",
        *_BASE_COUNTS,
        base_failed.alias("base_failed"),
        (failed_rules == "").alias("kept"),
        failed_rules.alias("failed_rules"),
        *[ratio.alias(name) for name, (ratio, _) in coverage.items()],
    )


def _safe_ratio(numerator: str, denominator: str = "word_chars") -> Column:
    return col(numerator) / greatest(denominator, lit(1))


def _measure_repetition(texts: pa.Array, sizes: Collection[int]) -> pa.StructArray:
    data, byte_offsets = arrays.utf8_bytes(texts)
    word_spans = arrays.word_spans(data)
    word_offsets = np.searchsorted(word_spans.starts, byte_offsets)
    char_offsets = arrays.lengths_to_offsets(_count_code_points(data, word_spans))

    def sum_per_text(values: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(
            values.astype(np.int64), np.searchsorted(word_indices, word_offsets)
        )

    covered_words, covered_chars = {}, {}
    word_hashes = arrays.hash_spans(data, word_spans)
    for size, starts in _find_duplicate_ngrams(
        word_hashes, word_offsets, {BASE_WINDOW, *sizes}
    ):
        ends = np.minimum(starts + size, np.append(starts[1:], len(word_hashes)))
        covered_words[size] = sum_per_text(ends - starts, starts)
        covered_chars[size] = sum_per_text(
            char_offsets[ends] - char_offsets[starts], starts
        )

    line_spans = arrays.line_spans(data)
    start_word, end_word = (
        np.searchsorted(word_spans.starts, boundary) for boundary in line_spans
    )
    has_words = end_word > start_word
    line_spans = arrays.Spans(line_spans.starts[has_words], line_spans.ends[has_words])
    start_word = start_word[has_words]
    end_word = end_word[has_words]
    text_seeds = arrays.mix_hash64(
        np.searchsorted(byte_offsets, line_spans.starts, "right").astype(np.uint64)
    )
    is_duplicate = np.ones(len(start_word), bool)
    is_duplicate[
        np.unique(arrays.hash_spans(data, line_spans) + text_seeds, return_index=True)[
            1
        ]
    ] = False

    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return arrays.make_struct_array(
        n_words=np.diff(word_offsets),
        word_chars=np.diff(char_offsets[word_offsets]),
        n_symbols=np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        n_dup_lines=sum_per_text(is_duplicate, start_word),
        n_repeat_words=covered_words[BASE_WINDOW],
        n_lines=sum_per_text(np.ones_like(start_word), start_word),
        line_chars=sum_per_text(
            is_duplicate * (char_offsets[end_word] - char_offsets[start_word]),
            start_word,
        ),
        **{f"chars_{size}": covered_chars[size] for size in sizes},
    )


def _count_code_points(data: np.ndarray, word_spans: arrays.Spans) -> np.ndarray:
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    word_indices = (
        np.searchsorted(word_spans.starts, continuation_positions, "right") - 1
    )
    return (
        word_spans.ends
        - word_spans.starts
        - np.bincount(word_indices, minlength=len(word_spans.starts))
    )


def _find_duplicate_ngrams(
    word_hashes: np.ndarray, word_offsets: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the sorted start indices of n-grams that repeat within their text.

    Each n-gram's rolling hash extends that of its (n-1)-gram prefix, starting from a per-text seed.
    A duplicate n-gram must have a duplicate prefix, so larger sizes add very little cost.
    """
    text_indices = arrays.owners(word_offsets)
    starts = np.arange(len(word_hashes))
    remaining_words = word_offsets[text_indices + 1] - starts
    rolling_hashes = arrays.mix_hash64(text_indices.astype(np.uint64))
    for size in range(1, max(sizes) + 1):
        rolling_hashes = rolling_hashes * arrays.GOLDEN + word_hashes.take(
            starts + (size - 1), mode="clip"
        )
        if size in sizes:
            in_bounds = remaining_words[starts] >= size
            starts = starts[in_bounds]
            rolling_hashes = rolling_hashes[in_bounds]
            is_duplicate = _duplicate_mask(rolling_hashes)
            starts = starts[is_duplicate]
            rolling_hashes = rolling_hashes[is_duplicate]
            yield size, starts


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    adjacent_matches = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return is_duplicate
