"""Tests for fuzzy line deduplication against naive reference implementations of each step."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    read_exported_table,
    letters,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import assert_same_rows
from viewledger.llm import arrays, edit_search, linking, queries
from viewledger.llm.lines import (
    LineSimilarity,
    dedup_lines,
    drop_duplicate_lines,
    edit_distance,
    sign_lines,
    simhash,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_blocking_keys(lines):
    signatures = sign_lines(
        pa.array(lines, pa.string()), LineSimilarity(exhaustive=False)
    ).to_pylist()
    return [set(enumerate(signature["keys"])) for (signature,) in signatures]


def brute_force_line_dedup(texts, similarity=LineSimilarity()):
    first_occurrence, occurrences = {}, []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            words = tuple(
                regex.findall(r"[\p{L}\p{M}\p{N}]+", re.sub("[0-9]", "0", line.lower()))
            )
            if "".join(words).strip("0"):
                first_occurrence.setdefault(words, (doc_id, line_no, line))
                occurrences.append((doc_id, line_no))
    distinct_lines = list(first_occurrence)
    blocking_keys = get_blocking_keys([line for *_, line in first_occurrence.values()])
    word_sets = [set(words) for words in distinct_lines]
    max_edit_ratio = 1 - similarity.threshold

    def is_near_duplicate(a, b):
        max_length = max(len(distinct_lines[a]), len(distinct_lines[b]))
        max_edits = max_length * max_edit_ratio.numerator // max_edit_ratio.denominator
        return (
            (similarity.exhaustive or blocking_keys[a] & blocking_keys[b])
            and abs(len(distinct_lines[a]) - len(distinct_lines[b])) <= max_edits
            and len(word_sets[a] - word_sets[b]) <= max_edits
            and levenshtein(distinct_lines[a], distinct_lines[b]) <= max_edits
        )

    roots = set(
        brute_force_components(
            list(range(len(distinct_lines))), is_near_duplicate
        ).values()
    )
    duplicates = set(occurrences) - {
        first_occurrence[distinct_lines[root]][:2] for root in roots
    }
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else list(enumerate(text.split("\n")))
        deduped_text = "\n".join(
            line for line_no, line in lines if (doc_id, line_no) not in duplicates
        )
        removed_lines = [
            line_no for line_no, _ in lines if (doc_id, line_no) in duplicates
        ]
        yield doc_id, None if text is None else deduped_text, len(lines), removed_lines


def test_edit_distance_matches_reference_levenshtein():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (
            rng.choices("abc", k=rng.choice([0, 1, 3, 9, 70])) for _ in range(2)
        )
        assert edit_distance(left, right) == levenshtein(left, right)


@pytest.mark.parametrize("turnout", [1.0, 0.7])
def test_simhash_bits_match_majority_vote(turnout):
    sizes = np.array([1, 2, 7, 255, 256, 1000])
    features = np.arange(sizes.sum(), dtype=np.uint64)
    feature_mask = np.random.default_rng(1).random((2, len(features))) < turnout
    bits = np.unpackbits(
        arrays.mix_hash64(features + arrays.GOLDEN).view(np.uint8)
    ).reshape(-1, 64)
    signs = np.where(bits, 1, -1) * np.repeat(feature_mask.T, 32, axis=1)
    majority_bits = [
        segment.sum(axis=0) > 0 for segment in np.split(signs, np.cumsum(sizes)[:-1])
    ]
    fingerprints = simhash(features, arrays.lengths_to_offsets(sizes), feature_mask)
    assert fingerprints.tobytes() == np.packbits(majority_bits).tobytes()


@pytest.mark.parametrize("words", [5, 10, 30, 60, 200])
def test_blocking_matches_single_word_edits_but_not_unrelated_lines(words):
    lines = [generate_text(words, seed) for seed in range(300)]
    original_keys = get_blocking_keys(lines)
    edited_keys = get_blocking_keys([replace_words(line, [3]) for line in lines])
    assert all(a & b for a, b in zip(original_keys, edited_keys))
    assert not any(a & b for a, b in zip(original_keys, edited_keys[1:]))


@pytest.mark.parametrize("vocabulary", [6, 10_000])
def test_any_single_word_substitution_or_deletion_preserves_a_blocking_key(vocabulary):
    rng = random.Random(1)
    for length in range(5, 50):
        words = [f"w{letters(rng.randrange(vocabulary))}" for _ in range(length)]
        variants = [
            words[:i] + replacement + words[i + 1 :]
            for i in range(length)
            for replacement in ([], ["other"])
        ]
        original_keys, *edited_keys = get_blocking_keys(
            [" ".join(line) for line in [words, *variants]]
        )
        assert all(original_keys & keys for keys in edited_keys)


@pytest.mark.parametrize("words, least_share", [(30, 0.2), (60, 0.4), (200, 0.85)])
def test_blocking_meets_minimum_recall_for_two_distant_edits(words, least_share):
    lines = [generate_text(words, seed) for seed in range(300)]
    edited_lines = [replace_words(line, [3, words - 3]) for line in lines]
    has_shared_key = [
        bool(a & b)
        for a, b in zip(get_blocking_keys(lines), get_blocking_keys(edited_lines))
    ]
    assert np.mean(has_shared_key) >= least_share


@pytest.mark.parametrize("blocks", [2, 7])
def test_rejects_too_small_or_odd_block_count(blocks):
    with pytest.raises(ValueError, match="blocks"):
        LineSimilarity(blocks=blocks)


def test_export_dedup_matches_brute_force(spark, small_export):
    expected = brute_force_line_dedup(
        [row["text"] for row in read_exported_table(small_export)]
    )
    assert_same_rows(queries.fuzzy_line_dedup(spark, small_export), list(expected))


def test_scattered_edits_match_only_within_threshold(spark):
    texts, expected = [], []
    for size in (5, 10, 15, 30, 60, 200):
        substitution_line, deletion_line, over_limit_line = (
            generate_text(size, 10 * size + seed) for seed in range(3)
        )
        edit_positions = range(2, size, 5)
        remaining_words = [
            word
            for i, word in enumerate(deletion_line.split())
            if i not in edit_positions
        ]
        texts += [
            f"{substitution_line}\n{replace_words(substitution_line, edit_positions)}",
            f"{deletion_line}\n{' '.join(remaining_words)}",
            f"{over_limit_line}\n{replace_words(over_limit_line, [0, *edit_positions])}",
        ]
        expected += [[1], [1], []]
    result = dedup_lines(make_documents(spark, texts)).select("doc_id", "removed_lines")
    assert_same_rows(result, list(enumerate(expected)))


@pytest.mark.parametrize(
    "similarity",
    [*map(LineSimilarity, (0.4, 0.6, 0.8)), LineSimilarity(exhaustive=False)],
)
def test_dedup_of_randomly_edited_lines_matches_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(edit_search, "GRAMS_PER_PART", 500)
    rng, texts = random.Random(1), []
    for _ in range(150):
        words = [f"w{letters(n)}" for n in rng.sample(range(3000), rng.choice([3, 50]))]
        line = rng.choices(words, k=rng.randint(1, 30))
        edited_line = list(line)
        for _ in range(int(len(line) * (1 - similarity.threshold)) + rng.randint(0, 2)):
            pos = rng.randint(0, len(edited_line))
            edited_line[pos : pos + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        texts += [" ".join(line), " ".join(edited_line)]
    result = dedup_lines(make_documents(spark, texts), similarity)
    assert_same_rows(result, list(brute_force_line_dedup(texts, similarity)))


def test_passage_shared_by_two_lines_uses_single_bucket(spark, monkeypatch):
    entry_counts = []
    original_link_buckets = linking.link_buckets

    def link_buckets_spy(entries, *args):
        entry_counts.append(entries.count())
        return original_link_buckets(entries, *args)

    monkeypatch.setattr(linking, "link_buckets", link_buckets_spy)
    texts = [generate_text(300, 1), replace_words(generate_text(300, 1), [9, 200])]
    assert_same_rows(
        dedup_lines(make_documents(spark, texts)), list(brute_force_line_dedup(texts))
    )
    assert entry_counts == [2]


def test_frequent_ngram_keeps_same_rank_across_streamed_batches(monkeypatch):
    monkeypatch.setattr(edit_search, "GRAMS_PER_PART", 4)
    batches = [
        (np.uint32([7, 100 + line_id // 2, 200 + line_id]), np.full(3, line_id))
        for line_id in range(20)
    ]
    ranked_batches = list(edit_search._rank_ngrams(iter(batches), most_uses=5))
    ranks, ids = map(np.concatenate, zip(*ranked_batches))
    singleton_ranks, pair_ranks, frequent_ranks = np.array(
        [np.sort(ranks[ids == line_id]) for line_id in range(20)]
    ).T
    assert not singleton_ranks.any()
    assert (
        list(pair_ranks[::2]) == list(pair_ranks[1::2]) and len(set(pair_ranks)) == 10
    )
    assert (
        len(set(frequent_ranks)) == 1 and frequent_ranks[0] not in ranked_batches[-1][0]
    )


@pytest.mark.parametrize("bitmaps", [0, 100])
def test_filters_by_ids_with_and_without_bitmaps(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(linking, "BROADCAST_BITMAPS", bitmaps)
    df = spark.range(3000).union(spark.range(2**33, 2**33 + 100))
    selected_df = df.filter("id % 7 = 0 AND id NOT BETWEEN 1000 AND 2100")
    assert_same_rows(
        linking.filter_by_ids(df, selected_df.union(selected_df)),
        list(map(tuple, selected_df.collect())),
    )


def test_handles_duplicate_edited_and_reordered_lines_and_long_texts(spark):
    line = generate_text(300, 1)
    long_line = generate_text(150_000, 2)
    reordered_line = " ".join(reversed(line.split()))
    short_lines = [f"line {letters(n)}" for n in range(20_000)]
    texts = [
        f"Posted 2023-01-05, “Café”\n\n---\n{line}\n42\n{long_line}",
        f"POSTED 2024/11/30 café!\n\n---\n{replace_words(line, [9])}\n42\n{reordered_line}",
        replace_words(long_line, [149_999]),
        "\n".join(short_lines * 2),
        "Sign up for our newsletter\nSign up for the newsletter\nSign up for newsletter",
        "Sign up for more offers",
    ]
    expected = [
        (0, texts[0], 6, []),
        (1, f"\n---\n42\n{reordered_line}", 6, [0, 3]),
        (2, "", 1, [0]),
        (3, "\n".join(short_lines), 40_000, list(range(20_000, 40_000))),
        (4, "Sign up for our newsletter", 3, [1, 2]),
        (5, texts[5], 1, []),
    ]
    assert_same_rows(dedup_lines(make_documents(spark, texts)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_large_duplicate_cluster_and_conflicting_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_TOKENS", 400)
    near_duplicates = [
        replace_words(generate_text(60, 1), [n % 60], letters(n)) for n in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *[f"{line}\nfooter" for line in near_duplicates]]
    result = dedup_lines(with_conflicting_columns(make_documents(spark, texts)))
    assert_same_rows(result, list(brute_force_line_dedup(texts)))


def test_duplicate_rows_get_same_result_and_emptied_rows_are_dropped(spark):
    texts = ["one\nnew", "one\ntwo", "one\ntwo", "two\n \none", "", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[None, 1, 1, 2, 3, 4])
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(None, "new"), (1, "one\ntwo"), (1, "one\ntwo"), (3, ""), (4, None)]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_passes_through(spark, texts):
    assert_same_rows(
        dedup_lines(make_documents(spark, texts)), [(0, None, 0, [])] * len(texts)
    )
