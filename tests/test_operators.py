"""Test the skew-safe operators against brute-force results and check partition balance."""

import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples
from viewledger.functions.ordering import highest_first, smallest_first
from viewledger.operators.graphs import chain_roots, connected_components
from viewledger.operators.inference import with_inferred_types
from viewledger.operators.joins import lookup_join
from viewledger.operators.mapping import (
    ColumnMatchError,
    apply_mapping,
    split_invalid_rows,
)
from viewledger.operators.membership import build_bloom_filter, filter_definitely_absent
from viewledger.operators.ordered import (
    exact_medians,
    with_running_max,
    with_running_totals,
)
from viewledger.operators.selection import (
    first_row_per_group,
    top_overall,
    top_per_group,
)
from viewledger.schemas import CHANNELS
from viewledger.session import default_settings

SKEWED_SCHEMA = "key string, id bigint, value bigint"


def make_skewed_rows(count=400):
    """Generate rows with unique ascending ids, many tied values and about half on one hot key."""
    rng = random.Random(count)
    keys = ["hot"] * 6 + ["a", "b", "c", "d", "e", None]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-5, 30)])) for n in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_first_row_per_group_sorts_nulls_last_and_text_by_code_point(spark):
    rows = [
        ("a", None, "first"),
        ("a", -(2**63), None),
        ("a", -(2**63), "\U0001f3ac"),
        ("a", -(2**63), "Ａ"),
        (None, None, None),
    ]
    df = make_df(spark, rows, "key string, count bigint, text string")
    result = first_row_per_group(
        df,
        ["key"],
        [highest_first("count"), smallest_first("text")],
        copies=F.count("*"),
    )
    assert_same_rows(result, [("a", -(2**63), "Ａ", 4), (None, None, None, 1)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("k", [3, 2000])
def test_top_per_group_matches_full_sort(spark, k):
    rows = [row for row in make_skewed_rows() if row[2] is not None]
    expected = [
        (*row, rank)
        for group in group_by_key(rows).values()
        for rank, row in enumerate(sorted(group, key=lambda row: -row[2])[:k], start=1)
    ]
    top = top_per_group(
        make_df(spark, rows, SKEWED_SCHEMA), ["key"], [desc("value")], "id", k
    )
    assert_same_rows(top, expected)


def test_top_overall_returns_ranked_rows(spark):
    df = make_df(
        spark, [("a", 1, 5), ("b", 2, None), ("c", 3, 9), ("d", 4, 5)], SKEWED_SCHEMA
    )
    top = top_overall(df, [highest_first("value"), "id"], 3)
    assert collect_tuples(top) == [(1, "c", 3, 9), (2, "a", 1, 5), (3, "d", 4, 5)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_nested_loop_join(spark, how, nulls_match):
    rows = make_skewed_rows() * 2
    lookup = [("hot", "x"), ("hot", "y"), ("a", "z"), (None, "n"), ("q", "q")]
    expected = []
    for row in rows:
        labels = [
            label for key, label in lookup if key == row[0] and (nulls_match or key)
        ]
        expected += {
            "inner": [(*row, label) for label in labels],
            "left": [(*row, label) for label in labels or [None]],
            "left_semi": [row] if labels else [],
            "left_anti": [] if labels else [row],
        }[how]
    inputs = make_df(spark, rows, SKEWED_SCHEMA), make_df(
        spark, lookup, "key string, label string"
    )
    assert_same_rows(
        lookup_join(*inputs, ["key"], how, nulls_match=nulls_match), expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 64])
def test_salted_join_distributes_exact_duplicates_across_partitions(spark, partitions):
    duplicates_df = spark.range(0, 6400, 1, partitions).select(
        (col("id") < 0).alias("key")
    )
    joined = lookup_join(duplicates_df, duplicates_df.groupBy("key").count(), ["key"])
    assert largest_task_share(joined) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_recovers_from_shuffle_file_loss(spark):
    def randomize_order(partition):
        return sorted(partition, key=lambda _: random.SystemRandom().random())

    sc = spark.sparkContext
    rows = make_skewed_rows() * 3
    unordered_rdd = sc.parallelize(rows, 2).mapPartitions(randomize_order)
    # Avoid `RDD.toDF`: it uses the latest session, a clone with different config after streaming.
    unordered_df = spark.createDataFrame(unordered_rdd, SKEWED_SCHEMA)
    keys = make_df(spark, rows, SKEWED_SCHEMA).select("key").distinct()
    joined = lookup_join(unordered_df, keys, ["key"], nulls_match=True).rdd

    first_half = sc.runJob(joined, list, [0, 1])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(first_half + sc.runJob(joined, list, [2, 3]), rows)


def test_lookup_join_broadcasts_only_small_tables_and_salts_only_hot_keys(spark):
    uniform = spark.range(100)
    skewed = spark.range(50_000).select((col("id") % 2).alias("id"))
    small = spark.range(100)
    large = spark.range(10**10).withColumn("value", col("id"))
    assert "_salt" not in physical_plan(lookup_join(skewed, small, ["id"]))
    assert "_salt" in physical_plan(lookup_join(skewed, large, ["id"]))
    uniform_plan = physical_plan(lookup_join(uniform, large, ["id"], "left"))
    assert "_salt" not in uniform_plan and "Broadcast" not in uniform_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_carry_across_range_partitions(spark, keys):
    rows = make_skewed_rows()
    expected = [
        (*row, sum(r[2] or 0 for r in group[:index]), sum(r[2] or 0 for r in group))
        for group in (group_by_key(rows).values() if keys else [rows])
        for index, row in enumerate(group)
    ]
    totals = with_running_totals(
        make_df(spark, rows, SKEWED_SCHEMA), keys, ["id"], ["value"]
    )
    assert_same_rows(totals, expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_max_carries_across_range_partitions(spark):
    rows = make_skewed_rows()
    expected = [
        (*row, max((r[2] for r in group[:index] if r[2] is not None), default=None))
        for group in group_by_key(rows).values()
        for index, row in enumerate(group)
    ]
    maxima = with_running_max(
        make_df(spark, rows, SKEWED_SCHEMA), ["key"], ["id"], "value"
    )
    assert_same_rows(maxima, expected)


@pytest.mark.usefixtures("as_if_large")
def test_single_group_window_is_distributed_across_tasks(spark):
    single_group_df = spark.range(20_000).withColumn("key", lit("hot"))
    sampling_conf = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "999"}
    with default_settings(spark, sampling_conf):
        totals = with_running_totals(single_group_df, ["key"], ["id"], ["id"])
    assert largest_task_share(totals) < 0.8


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [7, 400, 401])
def test_medians_are_exact(spark, count):
    rows = make_skewed_rows(count)
    groups = group_by_key(row for row in rows if row[2] is not None)
    expected = [
        (key, float(statistics.median(r[2] for r in groups[key]))) for key in groups
    ]
    medians = exact_medians(
        make_df(spark, rows, SKEWED_SCHEMA), ["key"], "value", "median"
    )
    assert_same_rows(medians, expected)


@pytest.mark.usefixtures("as_if_large")
def test_chain_roots_returns_root_and_depth_per_node(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 900)
    long_chain = {node: parent for parent, node in zip(nodes[:299], nodes[1:300])}
    star = dict.fromkeys(nodes[300:600], nodes[150])
    trees = {nodes[i]: rng.choice([None, *nodes[600:i][-3:]]) for i in range(600, 900)}
    parents = {nodes[0]: None, **long_chain, **star, **trees}

    def find_root(node, depth=0):
        return (
            (node, depth)
            if parents[node] is None
            else find_root(parents[node], depth + 1)
        )

    edges_df = make_df(spark, parents.items(), "node bigint, parent bigint")
    assert_same_rows(
        chain_roots(edges_df), [(node, *find_root(node)) for node in parents]
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(0)
    nodes = [f"n{number:03d}" for number in rng.sample(range(1000), 300)]
    path_edges = list(zip(nodes[:99], nodes[1:100]))
    star_edges = [(max(nodes[100:200]), node) for node in nodes[100:200]]
    random_edges = [tuple(rng.choices(nodes[200:], k=2)) for _ in range(60)]
    edges = path_edges + star_edges + random_edges * 2

    component = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component[left] | component[right]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    result = connected_components(make_df(spark, edges, "node string, other string"))
    assert_same_rows(result, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    bloom = build_bloom_filter(ids.filter("id < 50000"), "key")
    min_id, count = (
        filter_definitely_absent(ids, "key", bloom)
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert min_id >= 50_000
    assert count >= 0.997 * 50_000
    assert bloom.count() * 64 <= 2.2 * 50_000


def test_mapping_ignores_case_spaces_and_underscores(spark):
    schema = "`Video Count` string, channel_name string, SUBSCRIBERCOUNT int, `Channel ID` string"
    staged = make_df(spark, [("x", "A", 7, "c")], schema)
    mapped = apply_mapping(staged, CHANNELS.schema, keep_raw=["videocount"])
    assert mapped.columns == [*CHANNELS.columns, "videocount_string"]
    assert collect_tuples(mapped) == [("c", "A", 7, None, "x")]
    with pytest.raises(ColumnMatchError, match="'channelname' is missing"):
        apply_mapping(mapped.drop("channelname"), CHANNELS.schema)


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "1", "2024-01-01T00:00:00Z"), (" 2 ", "n/a", "")]
    typed = with_inferred_types(
        make_df(spark, rows, "clean string, dirty string, time string")
    )
    assert collect_tuples(typed) == [(1, "1", datetime(2024, 1, 1)), (2, "n/a", None)]


def test_length_limits_count_code_points(spark):
    df = make_df(spark, [("🔥🔥",), ("abc",), (None,)], "text string")
    valid_df, rejected_df = split_invalid_rows(df, {"text": 2}, required=["text"])
    assert collect_tuples(valid_df) == [("🔥🔥",)]
    expected_rejected = [
        ("abc", "text is longer than 2 characters"),
        (None, "text is missing"),
    ]
    assert_same_rows(rejected_df, expected_rejected)
