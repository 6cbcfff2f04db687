"""Test source targets, flow routing and sampling against known results and brute-force search."""

import itertools
import random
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
from tests.support import assert_same_rows, make_df
from viewledger.llm import mixing, queries
from viewledger.llm.mixing import (
    MixConfig,
    mix_sources,
    resample_documents,
    route_words,
    compute_source_targets,
)


def reference_budget_allocation(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if per_weight * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: per_weight * weights[name] for name in uncapped}
        capped |= newly_capped


def test_assigns_weights_in_code_point_order_and_redistributes_excess():
    sizes = {None: 100, "a": 1000, "Z": 10, "é": 490}
    targets = compute_source_targets(sizes, 1600, MixConfig((3, 1, 2), budget=1.5))
    assert targets == {"Z": 20, "a": 1200, "é": 980, None: 200}


def test_route_words_finds_min_cost_max_flow():
    rng = random.Random(1)
    sizes = {("a", "b"): 16, ("b", "c"): 16, ("a",): 16, ("c",): 16}

    def cost(used):
        return -sum(used), sum(amount**2 for amount in used)

    for _ in range(10):
        a, b, c = (rng.randint(0, 22) for _ in range(3))
        flow = route_words(sizes, {"a": a, "b": b, "c": c}, max_epochs=1)
        assert all(
            sum(flow[name].values()) <= target for name, target in zip("abc", (a, b, c))
        )
        splits = itertools.product(range(a + 1), range(b + 1), range(c + 1))
        candidates = (
            [min(16, amount) for amount in (x + y, b - y + z, a - x, c - z)]
            for x, y, z in splits
        )
        used = [
            sum(flow[name].get(pattern, 0) for name in pattern) for pattern in sizes
        ]
        assert cost(used) == min(map(cost, candidates))


def test_each_source_is_within_half_a_document_of_target(spark, medium_export):
    input_docs = {
        row["doc_id"]: (row["source"], len(WORD_PATTERN.findall(row["text"])))
        for row in read_exported_table(medium_export)
    }
    sizes = Counter()
    for source, size in input_docs.values():
        sizes[source] += size
    weights = dict(zip(sorted(sizes), itertools.cycle((3, 1, 2))))
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total())

    rows = queries.source_mix(spark, medium_export).collect()
    assert_same_rows(
        [(row.doc_id, (row.source, row.size)) for row in rows], list(input_docs.items())
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert {row.copies for row in source_rows} in ({0, 1}, {1}, {1, 2}, {2})


@pytest.mark.usefixtures("as_if_large")
def test_shared_document_allocation_minimizes_repeats_and_is_deterministic(spark):
    patterns = (
        [["code"]] * 10 + [["web", "code", "web"]] * 20 + [["web"]] * 30 + [[], None]
    )
    rows = [
        (doc_id, generate_text(10 * bool(tags), doc_id), tags)
        for doc_id, tags in enumerate(patterns)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, tags array<string>")
    config = MixConfig({"code": 3, "web": 1})

    mixed_rows = sorted(mix_sources(docs_df, config, "tags").collect())
    copy_counts = Counter()
    for row in mixed_rows:
        copy_counts.update(
            {(len(row.shares), share.source): share.copies for share in row.shares}
        )
    assert +copy_counts == {(1, "code"): 15, (2, "code"): 30, (1, "web"): 15}
    assert [row.copies for row in mixed_rows[-2:]] == [0, 0]
    assert (
        sorted(mix_sources(docs_df.repartition(7), config, "tags").collect())
        == mixed_rows
    )
    assert (
        sorted(
            mix_sources(docs_df, MixConfig(config.weights, seed=1), "tags").collect()
        )
        != mixed_rows
    )


def test_sizes_and_resamples_edge_case_rows_preserving_schema(spark):
    texts = [*EDGE_CASE_TEXTS, "twin text", "twin text", "no id"]
    edge_case_df = make_documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None], source=None
    )
    docs_df = with_conflicting_columns(
        edge_case_df.union(make_documents(spark, [generate_text(150_000, 1)], [99]))
    )
    config = MixConfig((1,), budget=1.0)

    mixed_rows = (
        mix_sources(docs_df, config).select("doc_id", "size", "copies").collect()
    )
    expected = [
        (row.doc_id, len(WORD_PATTERN.findall(row.text or "")), 2)
        for row in edge_case_df.collect()
    ]
    assert_same_rows(mixed_rows, [*expected, (99, 150_000, 1)])
    resampled_df = resample_documents(docs_df, config)
    assert resampled_df.dtypes == docs_df.dtypes
    assert_same_rows(
        resampled_df.select("doc_id"),
        [row[:1] for row in mixed_rows for _ in range(row.copies)],
    )


def test_mixes_high_cardinality_sources_without_routing_or_broadcast(
    spark, monkeypatch
):
    def stub_route_words(sizes, *args):
        assert not sizes
        return {}

    monkeypatch.setattr(mixing, "route_words", stub_route_words)
    monkeypatch.setattr(mixing, "BROADCAST_PATTERNS", 1)
    sizes = {f"site{n}": 1 + n % 7 for n in range(21_000)} | {
        None: 9,
        "é": 9,
        "😀": 9,
        "ｚ": 9,
    }
    rows = [
        (doc_id, "word " * size, name)
        for doc_id, (name, size) in enumerate(sizes.items())
    ]
    config = MixConfig((3, 1, 2), budget=1.5)
    targets = compute_source_targets(sizes, sum(sizes.values()), config)

    mixed_df = mix_sources(
        make_df(spark, rows, "doc_id bigint, text string, source string"), config
    )
    rows_by_source = {row.shares[0].source: row for row in mixed_df.collect()}
    assert rows_by_source.keys() == sizes.keys()
    for name, row in rows_by_source.items():
        assert row.shares[0].target == float(targets[name])
        assert abs(row.taken - targets[name]) <= row.size / 2 + 1


def test_handles_many_source_overlap_patterns(spark):
    pairs = itertools.combinations([f"tag{n}" for n in range(202)], 2)
    rows = [(doc_id, "two words", list(pair)) for doc_id, pair in enumerate(pairs)]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, tags array<string>")
    mixed_df = mix_sources(docs_df, MixConfig({"tag0": 1}), "tags")
    expected = [(doc_id, 2 * ("tag0" in tags)) for doc_id, _, tags in rows]
    assert_same_rows(mixed_df.select("doc_id", "copies"), expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_input_without_words_samples_no_documents(spark, texts):
    mixed_df = mix_sources(make_documents(spark, texts), MixConfig((1,)))
    assert_same_rows(
        mixed_df.select("size", "copies", "taken"), [(0, 0, 0)] * len(texts)
    )
