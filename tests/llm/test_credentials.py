"""Tests for credential scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_corpus_export,
    read_exported_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from viewledger.llm import queries
from viewledger.llm.credentials import DETECTORS, SECRET, scan_credentials

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "Made/Up0" * 5
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "API_KEY",
        "ſecret",
        ":",
        " = ",
        '"',
        "'",
        "abc",
        "abcdef",
        " ",
        " ",
        "\n",
    ),
    *(
        "\n\n",
        "\n[db]\n",
        "😀",
        "é",
        FAKE_ACCESS_KEY_ID,
        "AKIA",
        "0123456789ab",
        FAKE_SECRET,
        " user=ann ",
        "." * 90,
    ),
    *(" pwd=x ", " host: db.invalid ", " https://ann:pw@db.invalid/x "),
]


def generate_random_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(count)]


def reference_strong_summary(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            STRONG_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind, *_ in STRONG_PATTERNS]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def brute_force_spans(text):
    scope_ends = [
        match.start() for match in re.finditer(r"\n *(?=\n|\[\w+\] *\n)", text)
    ]
    candidates = sorted(
        (
            match.start(),
            detector_index,
            match.end(),
            sum(end < match.start() for end in scope_ends),
            detector,
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.confirm or "", match[0])
    )
    for start, _, end, scope, span_detector in candidates:
        is_linked = any(
            scope == other_scope
            and (span_detector.role == SECRET) != (other_detector.role == SECRET)
            for *_, other_scope, other_detector in candidates
        )
        if is_linked or not span_detector.weak:
            yield span_detector.kind, start, end, is_linked


def collect_spans(result):
    return [[tuple(span) for span in row.spans] for row in sorted(result.collect())]


def test_strong_spans_match_reference_without_python_worker(
    spark, medium_export, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "token: token: abcdefg", *generate_random_texts(300)]
    texts += [row["text"] for row in read_exported_table(medium_export)]
    result = queries.credential_scan(
        spark, write_corpus_export(tmp_path, documents=make_documents(spark, texts))
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))
    summaries = result.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert_same_rows(
        summaries,
        [
            (doc_id, *reference_strong_summary(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        f"😀 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET}": [
            ("access", 2, 22, True),
            ("opaque", 23, 63, True),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET}": [("access", 0, 20, False)],
        "user=ann host=db.invalid": [],
        "pwd=x pin=1": [],
        "user=ann\n[other]\npwd=x": [],
        f"user=ann{' ' * 200}pwd=x": [
            ("account", 0, 8, True),
            ("passphrase", 208, 213, True),
        ],
        f"user=ann{' ' * 201}pwd=x": [
            ("account", 0, 8, True),
            ("passphrase", 209, 214, True),
        ],
        "see https://db.invalid/docs": [],
        "db://ann:pw@db.invalid": [
            ("endpoint", 0, 22, True),
            ("url_login", 5, 11, True),
        ],
    }
    assert collect_spans(scan_credentials(make_documents(spark, list(cases)))) == list(
        cases.values()
    )


def test_detects_matches_regardless_of_distance_or_length(spark):
    # The config lines and secrets are fake test data.
    config_lines = "retries=3\n" * 1000
    cases = {
        f"user=bob\n{config_lines}pwd=x1": [
            ("account", 0, 8, True),
            ("passphrase", 10_009, 10_015, True),
        ],
        f"user=bob\n{config_lines}\npwd=x1": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET * 3}": [
            ("access", 0, 20, True),
            ("opaque", 21, 141, True),
        ],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET * 5000}": [
            ("access", 0, 20, True),
            ("opaque", 21, 200_021, True),
        ],
    }
    assert collect_spans(scan_credentials(make_documents(spark, list(cases)))) == list(
        cases.values()
    )


def test_linking_by_scope_matches_brute_force(spark):
    texts = generate_random_texts(200)
    result = scan_credentials(with_conflicting_columns(make_documents(spark, texts)))
    assert collect_spans(result) == [list(brute_force_spans(text)) for text in texts]


def test_handles_long_text_with_many_matches(spark):
    (spans,) = collect_spans(
        scan_credentials(
            make_documents(spark, ["f" * 300_000 + " user=ann pwd=x" * 10_000])
        )
    )
    assert (len(spans), spans[0]) == (20_001, ("hex", 0, 300_000, True))
    assert spans[-1] == ("passphrase", 449_995, 450_000, True)


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    docs = make_documents(
        spark,
        [
            FAKE_ACCESS_KEY_ID,
            FAKE_ACCESS_KEY_ID,
            f" {FAKE_ACCESS_KEY_ID}",
            FAKE_ACCESS_KEY_ID,
        ],
        ids=[1, 1, 1, None],
    )
    span_starts = scan_credentials(docs).select("doc_id", "spans.start")
    assert_same_rows(span_starts, [(1, [0]), (1, [0]), (1, [1]), (None, [0])])


def test_empty_input_returns_no_rows(spark):
    assert scan_credentials(make_documents(spark, [])).collect() == []
