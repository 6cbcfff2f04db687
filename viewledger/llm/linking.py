"""Build verified clusters from LSH keys without materializing each bucket's candidate pairs.

Two contents are linked if they share a key and a `SimilarityMeasure` accepts their tokens. Groups
are the connected components of these links, regardless of how the work is partitioned:

1. Buckets with the same smallest member form one *canopy*. Every candidate pair falls within a
   canopy, and each content is shuffled once per canopy instead of once per key.
2. A single task verifies a whole canopy and emits only a spanning forest of its links.
3. An oversized canopy is verified in blocks, which is enough to connect a true near-duplicate
   cluster. Members that remain outside its largest group and share enough tokens to possibly match
   are then compared with all other blocks. No link is lost, and no task exceeds two blocks.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewledger.llm import arrays
from viewledger.operators.graphs import connected_components
from viewledger.session import materialize, release

BLOCK_TOKENS = 1 << 17
LINKS_PER_TASK = 1_000_000
# A bitmap covers 1,024 consecutive ids and takes about 200 bytes.
BROADCAST_BITMAPS = 250_000

# Fixed per-member overhead, in tokens. This also caps the number of members per block.
_SEAT_TOKENS = 64
# Up to this tile size (members * tokens), direct counting is faster than building an index.
_SMALL_TILE = 2000
_LINK = "node bigint, other bigint"


class SimilarityMeasure(Protocol):
    """A measure that requires both sides to share at least a `threshold` fraction of tokens."""

    threshold: Fraction

    def may_match(
        self, overlaps: np.ndarray, size: int, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of possible matches, based on token counts and multiset overlaps."""

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether a candidate pair that passed `may_match` is a true match."""


def deduplicate_contents(occurrences: DataFrame) -> DataFrame:
    """Deduplicate rows of `place`, `high`, `low`, `size` and `keys` by digest (`high`, `low`).

    Keeps the earliest `place` per digest and assigns an `id` that increases with it. The result is
    materialized as a scratch table.
    """
    first = F.min(struct("place", "size", "keys")).alias("first")
    contents = (
        occurrences.groupBy("high", "low").agg(first).select("high", "low", "first.*")
    )
    return materialize(
        contents.orderBy("place").withColumn("id", monotonically_increasing_id())
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `id` appears in `ids`.

    Content ids come in long consecutive runs, so their bitmaps are usually small enough to
    broadcast, which avoids shuffling `df`. Otherwise, this falls back to a shuffle join.
    """
    page = shiftright("id", 10)
    word = shiftright("id", 6).bitwiseAND(15)
    bit = expr("shiftleft(1L, int(id & 63))")
    bits = array(*[bit_or(when(word == i, bit).otherwise(0)) for i in range(16)])
    bitmaps = materialize(ids.groupBy(page.alias("page")).agg(bits.alias("bits")))
    if bitmaps.count() > BROADCAST_BITMAPS:
        release(bitmaps)
        return df.join(ids, "id", "left_semi")
    is_selected = col("bits")[word.cast("int")].bitwiseAND(bit) != 0
    return df.join(broadcast(bitmaps), (page == col("page")) & is_selected, "left_semi")


def link_contents(
    contents: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    measure: SimilarityMeasure,
) -> DataFrame:
    """Map each near-duplicate's `id` to `keeper`, the smallest id in its group.

    Canonical contents, whose id is the `keeper`, are omitted. `with_tokens` adds the `tokens` array
    column to the rows of `contents` that have a candidate match.
    """
    keys = contents.select("id", "size", posexplode("keys").alias("table", "key"))
    bucket = shiftleft(col("table").cast("bigint"), 32).bitwiseXOR(col("key"))
    assignments = _assign_canopies(keys.withColumn("bucket", bucket))
    candidates = contents.join(assignments, "id", "left_semi")
    members = materialize(with_tokens(candidates).select("id", "keys", "tokens"))
    return _link_canopy_members(assignments, members, measure)


def link_buckets(
    entries: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Link contents like `link_contents`, when every similar pair is known to share a bucket.

    `entries` has `id`, `size` and `bucket`, and `contents` has `id` and `tokens`. Any two members
    of a canopy may be compared in this case, so all members get the same constant key.
    """
    assignments = _assign_canopies(entries)
    candidates = filter_by_ids(contents, assignments)
    members = materialize(
        candidates.select("id", array(lit(0)).alias("keys"), "tokens")
    )
    return _link_canopy_members(assignments, members, measure)


def _link_canopy_members(
    assignments: DataFrame, members: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    oversized = materialize(
        assignments.groupBy("canopy").agg(_block_count("weight")).filter("blocks > 1")
    )

    # Replicate each canopy's smallest member to all of its blocks so they can connect through it.
    tiles = when(col("id") == col("canopy"), F.sequence(lit(0), col("blocks") - 1))
    intra_block = (
        assignments.join(oversized, "canopy", "left")
        .fillna({"blocks": 1})
        .withColumn("tile", explode(tiles.otherwise(array(_assign_block("blocks")))))
        .withColumn("group", col("id"))
    )
    groups = _find_components(_verify_candidates(intra_block, members, measure))
    if not oversized.isEmpty():
        oversized_assignments = assignments.join(oversized, "canopy", "left_semi")
        pruned_assignments = _prune_canopy_members(
            oversized_assignments, groups, members, measure
        )
        cross_block = materialize(_build_comparison_tiles(pruned_assignments))
        if not cross_block.isEmpty():
            groups = _find_components(
                _verify_candidates(cross_block, members, measure).union(groups)
            )
        release(pruned_assignments, cross_block)
    release(assignments, members, oversized)
    return groups


def _assign_canopies(entries: DataFrame) -> DataFrame:
    """Return `canopy`, `id` and `weight` for every content that shares a bucket with another."""
    entries = entries.select(
        "id", (col("size") + _SEAT_TOKENS).alias("weight"), "bucket"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("id").alias("canopy"), count("*").alias("members")
    )
    shared_buckets = materialize(
        bucket_stats.filter("members > 1").select("bucket", "canopy")
    )
    assignments = materialize(
        entries.join(shared_buckets, "bucket")
        .select("canopy", "id", "weight")
        .distinct()
    )
    release(shared_buckets)
    return assignments


def _block_count(weight: Column | str) -> Column:
    return ceil(F.sum(weight) / BLOCK_TOKENS).alias("blocks")


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("canopy", "id"), col(blocks))


def _prune_canopy_members(
    assignments: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Drop members with too many unshared tokens to match, and add the current `group` to the rest.

    This resolves, in linear time, oversized canopies whose members only share a common passage.
    """
    tokens = members.join(assignments, "id", "left_semi").select(
        "id", explode("tokens").alias("token")
    )
    unshared_counts = (
        tokens.groupBy("token")
        .agg(
            F.min("id").alias("id"), F.max("id").alias("last"), count("*").alias("uses")
        )
        .filter("id = last")
        .groupBy("id")
        .agg(F.sum("uses").alias("private"))
    )
    size = col("weight") - _SEAT_TOKENS
    tolerance = 1 - measure.threshold
    return materialize(
        assignments.join(unshared_counts, "id", "left")
        .filter(
            zeroifnull("private") * tolerance.denominator <= size * tolerance.numerator
        )
        .join(groups, "id", "left")
        .select("canopy", "id", "weight", coalesce("keeper", "id").alias("group"))
    )


def _build_comparison_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside a canopy's heaviest group with every other block."""
    by_group = assignments.groupBy("canopy", "group").agg(
        F.sum("weight").alias("weight")
    )
    num_outside = ceil((F.sum("weight") - F.max("weight")) / BLOCK_TOKENS).alias(
        "outside"
    )
    num_inside = ceil(F.max("weight") / BLOCK_TOKENS).alias("inside")
    main_group = F.max(struct("weight", "group"))["group"].alias("main")
    layouts = materialize(
        by_group.groupBy("canopy")
        .agg(main_group, num_outside, num_inside)
        .filter("outside > 0")
    )

    in_main = col("group") == col("main")
    block = col("block")
    num_outside = col("outside")
    num_blocks = num_outside + col("inside")
    assigned_block = when(in_main, num_outside + _assign_block("inside")).otherwise(
        _assign_block("outside")
    )
    partner_blocks = F.sequence(
        lit(0), when(in_main, num_outside).otherwise(num_blocks) - 1
    )
    return (
        assignments.join(layouts, "canopy")
        .withColumn("block", assigned_block)
        .withColumn("partner", explode(array_remove(partner_blocks, block)))
        .withColumn(
            "tile", least(block, "partner") * num_blocks + greatest(block, "partner")
        )
        .select("canopy", "tile", "id", "group")
    )


def _verify_candidates(
    tiles: DataFrame, members: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    return (
        tiles.join(members, "id")
        .select("canopy", "tile", "group", "keys", "tokens")
        .repartition("canopy", "tile")
        .sortWithinPartitions("canopy", "tile", "group")
        .mapInArrow(partial(_verify_tiles, measure=measure), _LINK)
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the link graph.

    Each task first contracts its local links into star graphs, so few global passes are needed.
    """
    edges = materialize(links)
    num_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    components = connected_components(
        edges.coalesce(num_tasks).mapInArrow(_contract_local_components, _LINK)
    )
    release(edges)
    return components.toDF("id", "keeper")


@arrays.frees_memory
def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    links = (link for batch in batches for link in zip(*batch.to_pydict().values()))
    while chunk := list(islice(links, LINKS_PER_TASK)):
        parents = {node: node for link in chunk for node in link}
        for link in chunk:
            min_root, max_root = sorted(_find_root(parents, node) for node in link)
            parents[max_root] = min_root
        yield _links_to_batch([(node, _find_root(parents, node)) for node in parents])


def _find_root(parents: dict[int, int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _links_to_batch(links: Sequence[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(list(np.array(links, np.int64).T.copy()), ["node", "other"])


@arrays.frees_memory
def _verify_tiles(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            canopies, tiles, groups = (
                batch.select(["canopy", "tile", "group"]).to_pydict().values()
            )
            keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)
            offsets = arrays.lengths_to_offsets(
                batch["tokens"].value_lengths().to_numpy()
            ).tolist()
            tokens = batch["tokens"].flatten().to_numpy()
            sequences = (tokens[start:end] for start, end in pairwise(offsets))
            yield from zip(canopies, tiles, groups, keys, sequences)

    links = (
        link
        for _, tile in groupby(iter_members(), itemgetter(0, 1))
        for link in _find_spanning_links(*list(zip(*tile))[2:], measure)
    )
    while chunk := list(islice(links, arrays.SLICE_ROWS)):
        yield _links_to_batch(chunk)


def _find_spanning_links(
    groups: Sequence[int],
    keys: Sequence[np.ndarray],
    sequences: Sequence[np.ndarray],
    measure: SimilarityMeasure,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile's graph, comparing each member only with unvisited ones."""
    is_small = len(sequences) * sum(map(len, sequences)) <= _SMALL_TILE
    bags = (DenseBagOverlaps if is_small else IndexedBagOverlaps)(sequences)
    labels = np.array(groups)
    unvisited = np.ones(len(groups), bool)

    def visit_group(member: int) -> list[int]:
        group_members = np.flatnonzero(labels == groups[member])
        unvisited[group_members] = False
        return group_members.tolist()

    for root in range(len(groups)):
        frontier = visit_group(root) if unvisited[root] else []
        while frontier and unvisited.any():
            current = frontier.pop()
            passes_filter = measure.may_match(
                bags.overlaps(current), bags.sizes[current], bags.sizes
            )
            for other in np.flatnonzero(unvisited & passes_filter):
                is_candidate = unvisited[other] and (keys[current] == keys[other]).any()
                if is_candidate and measure.confirm(
                    sequences[current], sequences[other]
                ):
                    yield groups[other], groups[root]
                    frontier += visit_group(other)


class DenseBagOverlaps:
    """Compute exact multiset overlaps among a few short sequences by counting their tokens."""

    def __init__(self, sequences: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(sequence) for sequence in sequences])
        self._counts = [Counter(sequence.tolist()) for sequence in sequences]

    def overlaps(self, index: int) -> np.ndarray:
        """Return the number of tokens the sequence at `index` shares with each sequence."""
        counts = self._counts[index]
        intersections = [
            counts if other is counts else counts & other for other in self._counts
        ]
        return np.array([intersection.total() for intersection in intersections])


class IndexedBagOverlaps:
    """Compute exact multiset overlaps among sequences of 64-bit tokens using an inverted index.

    Each repeat of a token in a sequence is treated as a distinct element, which converts multisets
    to sets. Elements present in most sequences are indexed by the sequences that lack them, which
    keeps posting lists short for near-duplicates.
    """

    def __init__(self, sequences: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(sequence) for sequence in sequences])
        seq_ids = arrays.owners(arrays.lengths_to_offsets(self.sizes))
        tokens = np.concatenate([np.sort(sequence) for sequence in sequences]).view(
            np.uint64
        )
        counts = np.diff(
            arrays.run_bounds(arrays.mix_hash64(tokens) + seq_ids.astype(np.uint64))
        )
        occurrence_idx = arrays.concat_ranges(np.zeros_like(counts), counts).astype(
            np.uint64
        )
        element_ids = np.unique(
            tokens + occurrence_idx * arrays.GOLDEN, return_inverse=True
        )[1]

        is_common = 2 * np.bincount(element_ids) > len(sequences)
        common_ids = np.flatnonzero(is_common)
        in_common = is_common[element_ids]
        is_missing = np.ones((len(sequences), len(common_ids)), bool)
        is_missing[
            seq_ids[in_common], np.searchsorted(common_ids, element_ids[in_common])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        self._common = len(common_ids)
        self._lacking = is_missing.sum(axis=1)

        seq_ids = np.append(seq_ids[~in_common], missing_rows)
        element_ids = np.append(element_ids[~in_common], common_ids[missing_cols])
        self._elements = element_ids[np.argsort(seq_ids, kind="stable")]
        self._owner_bounds = arrays.lengths_to_offsets(
            np.bincount(seq_ids, minlength=len(sequences))
        )
        self._owners = seq_ids[np.argsort(element_ids)]
        self._element_bounds = arrays.lengths_to_offsets(np.bincount(element_ids))

    def overlaps(self, index: int) -> np.ndarray:
        """Return the number of tokens the sequence at `index` shares with each sequence."""
        element_ids = self._elements[
            self._owner_bounds[index] : self._owner_bounds[index + 1]
        ]
        starts = self._element_bounds[element_ids]
        postings = self._owners[
            arrays.concat_ranges(starts, self._element_bounds[element_ids + 1] - starts)
        ]
        posting_counts = np.bincount(postings, minlength=len(self.sizes))
        return posting_counts + self._common - self._lacking[index] - self._lacking
