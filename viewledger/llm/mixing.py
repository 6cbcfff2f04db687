"""Mix sources to target weights, where a document may belong to multiple sources.

Documents are aggregated by pattern: the set of sources they belong to. A min-cost flow allocates
each pattern's words to the source quotas, at a cost that increases with each repetition. Documents
are then sampled from each pattern in a seeded order. Non-overlapping sources need no routing and
are planned in Spark. Only the patterns of overlapping sources and the source counts by weight and
size are collected to the driver. No text is shuffled as long as the plan is broadcast.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.operators.ordered import with_row_numbers, with_running_totals
from viewledger.session import materialize

Source = str | None
SourcePattern = tuple[Source, ...]
# (weight, size). Sources with the same weight and size have the same target.
SourceKind = tuple[float, int]

# Plans with more patterns than this are joined without a broadcast hint.
BROADCAST_PATTERNS = 100_000
STEPS_PER_EPOCH = 16


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    `weights` maps sources to weights, defaulting to 0. A sequence is assigned to the sources in
    code point order, nulls last, and cycled as needed. The word budget is `budget` times the corpus
    word count, split among the sources by weight. Each target is capped at `max_epochs` times the
    source's word count, and the excess is redistributed among the other sources. No document is
    sampled more than `max_epochs` times.
    """

    weights: Mapping[Source, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def mix_sources(
    documents: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Compute how many times to sample each row. `source_col` holds a name or an array of names.

    Returns one row per input row: `doc_id`, `size` (word count, split on ASCII whitespace),
    `copies`, `taken` (`size` * `copies`) and `shares`. For each of the row's sources, `shares`
    lists the `source`, `source_size`, `target` and the `copies` attributed to it.

    Documents are never split, so a pattern can miss its word allocation by up to half a document.
    If overlapping sources cannot all meet their targets, as many words as possible are allocated.
    Results are deterministic.

    Null text has size 0. A null name is treated as a regular source, but a row with a null or empty
    source array is never sampled. Duplicate rows are all counted and sampled equally often. Null
    ids pass through, and other columns are ignored. There is no limit on the number of sources.
    """
    doc_sizes = _measure_documents(documents, config, source_col)
    docs_with_plan = doc_sizes.join(_build_mix_plan(doc_sizes, config), "pattern")

    def summarize_share(share: Column, index: Column) -> Column:
        copies = _cumulative_copies(share) - _cumulative_copies(
            get("shares", index - 1)
        )
        fields = [
            share[name].alias(name) for name in ("source", "source_size", "target")
        ]
        return struct(*fields, copies.alias("copies"))

    return docs_with_plan.select(
        "doc_id",
        "size",
        _total_copies().alias("copies"),
        (_total_copies() * col("size")).alias("taken"),
        transform("shares", summarize_share).alias("shares"),
    )


def resample_documents(
    documents: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Emit each row, with all its columns, once per copy assigned by `mix_sources`."""
    plan = _build_mix_plan(_measure_documents(documents, config, source_col), config)
    rows = documents.select(
        struct("*").alias("row"),
        *_pattern_and_order_columns(documents, config, source_col),
    )
    repeats = explode(array_repeat(lit(0), _total_copies().cast("int")))
    return rows.join(plan, "pattern").select("row", repeats).select("row.*")


def compute_source_targets(
    sizes: Mapping[Source, int], total_words: int, config: MixConfig
) -> dict[Source, Fraction]:
    """Return the target word count of each source for a corpus of `total_words` words."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = config.weights
    weight_by_name = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    kinds = {name: (weight_by_name.get(name, 0), sizes[name]) for name in names}
    targets = _compute_kind_targets(Counter(kinds.values()), total_words, config)
    return {name: targets[kind] for name, kind in kinds.items()}


def _compute_kind_targets(
    counts: Mapping[SourceKind, int], total_words: int, config: MixConfig
) -> dict[SourceKind, Fraction]:
    """Return the per-source target for each kind, given the number of sources of each kind."""
    weights = {kind: Fraction(kind[0]) for kind in counts if kind[0] > 0}
    targets = dict.fromkeys(counts, Fraction(0))
    budget_left = Fraction(config.budget) * total_words
    weight_left = sum(weight * counts[kind] for kind, weight in weights.items())
    for kind in sorted(weights, key=lambda kind: kind[1] / weights[kind]):
        targets[kind] = min(
            budget_left * weights[kind] / weight_left, config.max_epochs * kind[1]
        )
        budget_left -= targets[kind] * counts[kind]
        weight_left -= weights[kind] * counts[kind]
    return targets


def route_words(
    sizes: Mapping[SourcePattern, int],
    targets: Mapping[Source, Fraction],
    max_epochs: int,
) -> dict[Source, dict[SourcePattern, Fraction]]:
    """Compute the min-cost maximum flow of words from patterns to sources.

    Each pattern supplies its words in equal steps of increasing cost, and edges to sources have
    zero cost. Successive shortest paths therefore reduces to adding one step of supply to every
    pattern at a time, then augmenting until no path remains. Amounts are tracked as integers, in
    units of 1 / `STEPS_PER_EPOCH` of a word.
    """
    demand = {
        source: round(target * STEPS_PER_EPOCH) for source, target in targets.items()
    }
    flow: dict[Source, Counter] = {source: Counter() for source in targets}
    saturated: set[Source] = set()
    for _ in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, supply in sizes.items():
            while supply and (
                path := _find_augmenting_path(pattern, demand, flow, saturated)
            ):
                reverse_edges = [
                    (curr[0], prev[1]) for prev, curr in zip(path, path[1:])
                ]
                amount = min(
                    supply, demand[path[-1][1]], *(flow[v][u] for u, v in reverse_edges)
                )
                for supplier, source in path:
                    flow[source][supplier] += amount
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= amount
                supply -= amount
                demand[path[-1][1]] -= amount
    return {
        source: {
            pattern: Fraction(amount, STEPS_PER_EPOCH)
            for pattern, amount in amounts.items()
        }
        for source, amounts in flow.items()
    }


def _find_augmenting_path(
    start: SourcePattern,
    demand: Mapping[Source, int],
    flow: Mapping[Source, Counter],
    saturated: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Search breadth-first for a path of (pattern, source) edges to a source with unmet demand.

    At each fully served source on the path, one pattern's flow replaces that of the next pattern.
    """
    paths = {source: [(start, source)] for source in start if source not in saturated}
    queue = list(paths)
    for source in queue:
        if demand[source]:
            return paths[source]
        for supplier, amount in flow[source].items():
            for neighbor in supplier if amount else ():
                if neighbor not in paths and neighbor not in saturated:
                    paths[neighbor] = [*paths[source], (supplier, neighbor)]
                    queue.append(neighbor)
    saturated.update(queue)
    return []


def _pattern_and_order_columns(
    documents: DataFrame, config: MixConfig, source_col: str
) -> list[Column]:
    """Return columns for a row's pattern and its seeded sort key within that pattern."""
    is_array = documents.select(source_col).dtypes[0][1].startswith("array")
    names = (coalesce(source_col, array()) if is_array else array(source_col)).cast(
        "array<string>"
    )
    return [
        array_sort(array_distinct(names)).alias("pattern"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
    ]


def _measure_documents(
    documents: DataFrame, config: MixConfig, source_col: str
) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")
    sampling_cols = _pattern_and_order_columns(documents, config, source_col)
    return materialize(documents.select("doc_id", size.alias("size"), *sampling_cols))


def _build_mix_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan: one row per pattern, with a share for each of its sources.

    A pattern's documents, in seeded order, form a repeating sequence (identified by `tape`) from
    which its sources take consecutive ranges. A share ends after `epochs` full passes plus the
    documents up to and including `last_draw`.
    """
    totals = doc_sizes.groupBy("pattern").agg(F.sum("size").alias("size"))
    patterns = materialize(totals.withColumn("tape", monotonically_increasing_id()))
    num_patterns, total_words = patterns.agg(
        F.count("*"), zeroifnull(F.sum("size"))
    ).first()
    plan = patterns.join(
        _allocate_shares(patterns, total_words, config), "tape", "left"
    ).select("tape", "pattern", coalesce("shares", array()).alias("shares"))

    def maybe_broadcast(rows: DataFrame) -> DataFrame:
        return broadcast(rows) if num_patterns <= BROADCAST_PATTERNS else rows

    return maybe_broadcast(
        _with_share_cutoffs(materialize(plan), doc_sizes, maybe_broadcast)
    )


def _allocate_shares(
    patterns: DataFrame, total_words: int, config: MixConfig
) -> DataFrame:
    """Return `tape` (the pattern id) and `shares` for every pattern with at least one source."""
    spark = patterns.sparkSession
    members = patterns.select("*", posexplode("pattern").alias("place", "source"))
    by_source = members.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        bool_or(F.size("pattern") > 1).alias("overlaps"),
    )
    sources = materialize(_with_weights(by_source, config))
    members = _join_by_source(members, sources)

    kind_counts = sources.groupBy("weight", "source_size").count().collect()
    targets = _compute_kind_targets(
        {(weight, size): count for weight, size, count in kind_counts},
        total_words,
        config,
    )
    # A non-overlapping source's flow equals its target, rounded to the precision of `route_words`.
    quotas = [
        (
            *kind,
            float(target),
            round(Fraction(round(target * STEPS_PER_EPOCH), STEPS_PER_EPOCH)),
        )
        for kind, target in targets.items()
    ]
    kind_quotas = _create_arrow_dataframe(
        spark, quotas, "weight double, source_size bigint, target double, quota bigint"
    )
    overlapping_shares = _allocate_overlapping_shares(
        members.where(col("overlaps")), targets, config
    )

    epochs = expr("words div length").alias("epochs")
    remainder = col("words") % col("length")
    share = struct("source", "source_size", "target", epochs, remainder.alias("rest"))
    sorted_shares = sort_array(collect_list(struct("place", share.alias("share"))))
    return (
        members.join(kind_quotas, ["weight", "source_size"])
        .join(overlapping_shares, ["tape", "place"], "left")
        .withColumns(
            {"words": coalesce("end", "quota"), "length": greatest("size", lit(1))}
        )
        .groupBy("tape")
        .agg(sorted_shares["share"].alias("shares"))
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    raw_weights = config.weights
    if isinstance(raw_weights, Mapping):
        rows = [
            (name, float(weight)) for name, weight in raw_weights.items() if weight > 0
        ]
        weights = _create_arrow_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
        return _join_by_source(sources, weights).fillna({"weight": 0.0})
    weight_cycle = [float(weight) if weight > 0 else 0.0 for weight in raw_weights] or [
        0.0
    ]
    numbered = with_row_numbers(sources, [], [asc_nulls_last("source")], "number")
    weight = get(
        lit(weight_cycle), ((col("number") - 1) % len(weight_cycle)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _join_by_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    condition = col("source").eqNullSafe(col("name"))
    return rows.join(
        lookup.withColumnRenamed("source", "name"), condition, "left"
    ).drop("name")


def _allocate_overlapping_shares(
    members: DataFrame, targets: Mapping[SourceKind, Fraction], config: MixConfig
) -> DataFrame:
    """Return `tape`, `place` and the `end` word offset for each share of an overlapping source."""
    pattern_ids, sizes, source_targets = {}, {}, {}
    for row in members.orderBy("pattern").toLocalIterator():
        pattern = tuple(row.pattern)
        pattern_ids[pattern], sizes[pattern] = row.tape, row.size
        source_targets[row.source] = targets[row.weight, row.source_size]
    flow = route_words(sizes, source_targets, config.max_epochs)
    end_offsets = [
        (pattern_id, index, round(end))
        for pattern, pattern_id in pattern_ids.items()
        for index, end in enumerate(
            accumulate(flow[name].get(pattern, 0) for name in pattern)
        )
    ]
    return _create_arrow_dataframe(
        members.sparkSession, end_offsets, "tape bigint, place int, end bigint"
    )


def _create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, which avoids starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    values = [[row[i] for row in rows] for i in range(len(schema))]
    return spark.createDataFrame(pa.table(values, schema=schema))


def _with_share_cutoffs(
    plan: DataFrame,
    doc_sizes: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Set each share's `last_draw` cutoff to the last document whose midpoint is within `rest`."""
    keyed_docs = doc_sizes.join(
        maybe_broadcast(plan.select("pattern", "tape")), "pattern"
    )
    draw_sizes = keyed_docs.groupBy("tape", "draw").agg(F.sum("size").alias("size"))
    remainders = plan.select(
        "tape", explode(array_distinct("shares.rest")).alias("rest")
    )
    cutoffs = (
        with_running_totals(draw_sizes, ["tape"], ["draw"], ["size"])
        .join(maybe_broadcast(remainders), "tape")
        .where(2 * col("size_before") + col("size") < 2 * col("rest"))
        .groupBy("tape", "rest")
        .agg(F.max("draw").alias("draw"))
        .groupBy("tape")
        .agg(map_from_entries(collect_list(struct("rest", "draw"))).alias("draws"))
    )
    shares = transform(
        "shares",
        lambda share: share.withField("last_draw", col("draws")[share["rest"]]),
    )
    plan_with_cutoffs = plan.join(maybe_broadcast(cutoffs), "tape", "left")
    return plan_with_cutoffs.select("pattern", shares.alias("shares"))


def _cumulative_copies(share: Column) -> Column:
    """Return a row's cumulative number of copies through the end of `share`."""
    extra_copy = zeroifnull((col("draw") <= share["last_draw"]).cast("bigint"))
    return zeroifnull(share["epochs"]) + extra_copy


def _total_copies() -> Column:
    return _cumulative_copies(try_element_at("shares", lit(-1)))
