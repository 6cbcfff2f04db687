"""Exact top-k inner product search over buckets of vectors with similar norms.

This follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). Vectors are searched by descending norm. A query's score threshold (its k-th best
score so far), divided by its norm and a bucket's maximum norm, is the minimum cosine similarity
required in that bucket. Above 1, the bucket is skipped. Near 1, few directions qualify, so
coordinate-based pruning is used. Otherwise, only norm-based pruning applies. Inner products are
computed exactly for all remaining candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from viewledger.operators.ordered import with_row_numbers
from viewledger.session import materialize, ship_library

COORDINATE_PRUNING_FROM = 0.97
FOCUS_COORDINATES = 4

_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 128
_PRUNING_TOLERANCE = 1e-6

Products = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes for partitioning the search. They never affect the results.

    Each task processes one block of queries and one shard of candidates, which it splits into buckets.
    """

    block_rows: int = 2048
    shard_rows: int = 8192
    bucket_rows: int = 512


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top `k` candidates, excluding itself: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `vector`, an integer array whose inner products fit in 64 bits.
    Ranks start at 1 and ties go to the smaller id. If there are fewer than `k` candidates, all are
    returned.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    ship_library(queries.sparkSession)
    query_df = materialize(_clean_vectors(queries))
    num_blocks = max(1, math.ceil(query_df.count() / tiling.block_rows))
    query_df = query_df.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))

    ranked_df = with_row_numbers(
        _clean_vectors(candidates), [], [desc("length"), "vec_id"], "place"
    )
    candidate_df = materialize(
        ranked_df.withColumn("shard", floor((col("place") - 1) / tiling.shard_rows))
    )
    last_shard = math.ceil(candidate_df.count() / tiling.shard_rows) - 1

    def search(tiled_queries: DataFrame, tiled_candidates: DataFrame) -> DataFrame:
        def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, k, tiling.bucket_rows)

        return (
            tiled_queries.groupBy("block", "shard")
            .cogroup(
                tiled_candidates.toDF(*tiled_candidates.columns).groupBy(
                    "block", "shard"
                )
            )
            .applyInArrow(
                search_cogroup, "query_id bigint, vec_id bigint, score bigint"
            )
        )

    initial_columns = {
        "shard": lit(0).cast("bigint"),
        "floor": lit(None).cast("bigint"),
    }
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))
    first_shard_df = candidate_df.filter(col("shard") == 0).withColumn(
        "block", block_ids
    )
    matches = materialize(search(query_df.withColumns(initial_columns), first_shard_df))
    if last_shard > 0:
        threshold = when(count("*") == k, F.min("score")).alias("floor")
        thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(threshold)
        queries_with_thresholds = materialize(
            query_df.join(thresholds.hint("merge"), "vec_id", "left")
        )
        matches = matches.unionByName(
            search(
                *_prune_tiles(queries_with_thresholds, candidate_df.filter("shard > 0"))
            )
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prune_tiles(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries per `shard` that may meet their threshold, and candidates per matching `block`.

    Only one row per shard and one row per block are broadcast. Without the hints, Spark would
    broadcast the vectors instead, because its size estimates miss the join fan-out. Shards are
    ordered by descending norm, so a block needs every shard up to its last qualifying one.
    """
    max_norms = materialize(
        candidates.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    upper_bound = col("length") * col("longest") * (1 + _PRUNING_TOLERANCE)
    tiled_queries = queries.join(
        broadcast(max_norms), isnull("floor") | (col("floor") <= upper_bound)
    )
    last_shards = materialize(
        tiled_queries.groupBy("block").agg(F.max("shard").alias("last"))
    )
    return tiled_queries, candidates.join(
        broadcast(last_shards), col("shard") <= col("last")
    ).drop("last")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        .filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, bucket_rows: int
) -> pa.Table:
    """Return a shard's top `k` for each query in a block, excluding scores below its threshold."""
    shard = shard.sort_by("place")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    candidate_norms = shard["length"].to_numpy()
    exact_as_float = query_norms.max(initial=0) * candidate_norms.max(initial=0) < 2**52
    queries, candidates = _to_padded_matrices(
        block, shard, np.float64 if exact_as_float else np.int64
    )

    thresholds = block["floor"].fill_null(_NO_SCORE_THRESHOLD).to_numpy().copy()
    kth_ids = np.full(len(thresholds), np.iinfo(np.int64).max)
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(candidate_ids), bucket_rows):
        rows = slice(start, start + bucket_rows)
        entries = [top_k]
        bucket = _Bucket(candidates[rows], candidate_norms[rows])
        for query_idx, candidate_idx, scores in bucket.products(
            queries, query_norms, thresholds, k + 1
        ):
            match_ids = candidate_ids[rows][candidate_idx]
            wins_tie = (scores == thresholds[query_idx]) & (
                match_ids <= kth_ids[query_idx]
            )
            keep_mask = ((scores > thresholds[query_idx]) | wins_tie) & (
                match_ids != query_ids[query_idx]
            )
            entries.append(np.stack([query_idx, match_ids, scores])[:, keep_mask])
        top_k = np.hstack(entries)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        query_idx, kth_id, kth_score = top_k[:, rank == k]
        top_k, kth_ids[query_idx], thresholds[query_idx] = (
            top_k[:, rank <= k],
            kth_id,
            kth_score,
        )
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _to_padded_matrices(
    block: pa.Table, shard: pa.Table, dtype: type
) -> Iterator[np.ndarray]:
    columns = [table["vector"].combine_chunks() for table in (block, shard)]
    sizes = [column.value_lengths().to_numpy() for column in columns]
    width = max(size.max(initial=1) for size in sizes)
    for column, size in zip(columns, sizes):
        matrix = np.zeros((len(size), width), dtype)
        matrix[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
        yield matrix


@dataclass
class _Bucket:
    """Candidate vectors sorted by descending norm (`lengths`)."""

    vectors: np.ndarray
    lengths: np.ndarray

    def products(
        self,
        queries: np.ndarray,
        query_norms: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> Iterator[Products]:
        """Yield query indices, candidate indices and scores.

        The results include at least each query's top `k` candidates that meet its threshold.
        """
        upper_bounds = query_norms * self.lengths[0]
        active_idx = np.flatnonzero(
            thresholds <= upper_bounds * (1 + _PRUNING_TOLERANCE)
        )
        min_cosines = thresholds / np.maximum(upper_bounds, 1) - _PRUNING_TOLERANCE
        active_idx = active_idx[np.argsort(min_cosines[active_idx])]
        norm_pruning_idx, coord_pruning_idx = np.split(
            active_idx,
            [np.searchsorted(min_cosines[active_idx], COORDINATE_PRUNING_FROM)],
        )
        for start in range(0, len(norm_pruning_idx), _QUERY_BATCH_SIZE):
            batch_idx = norm_pruning_idx[start : start + _QUERY_BATCH_SIZE]
            query_idx, candidate_idx, scores = self._by_length(
                queries[batch_idx], min_cosines[batch_idx[0]], thresholds[batch_idx], k
            )
            yield batch_idx[query_idx], candidate_idx, scores
        for start in range(0, len(coord_pruning_idx), _QUERY_BATCH_SIZE):
            batch_idx = coord_pruning_idx[start : start + _QUERY_BATCH_SIZE]
            query_idx, candidate_idx, scores = self._by_coordinates(
                queries[batch_idx], query_norms[batch_idx], min_cosines[batch_idx]
            )
            yield batch_idx[query_idx], candidate_idx, scores

    def _by_length(
        self, queries: np.ndarray, min_cosine: float, thresholds: np.ndarray, k: int
    ) -> Products:
        """Score the candidates that pass norm-based pruning.

        Even a candidate parallel to the query needs `min_cosine` times the bucket's maximum norm.
        """
        num_eligible = np.count_nonzero(self.lengths >= min_cosine * self.lengths[0])
        scores = (queries @ self.vectors[:num_eligible].T).astype(np.int64)
        if num_eligible > k and thresholds.min() == _NO_SCORE_THRESHOLD:
            thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
        query_idx, candidate_idx = np.nonzero(scores >= thresholds[:, None])
        return query_idx, candidate_idx, scores[query_idx, candidate_idx]

    def _by_coordinates(
        self, queries: np.ndarray, query_norms: np.ndarray, min_cosines: np.ndarray
    ) -> Products:
        """Score the candidates that pass coordinate-based pruning.

        The angles that two vectors make with any axis differ by at most the angle between them.
        """
        feasible = np.ones((len(queries), len(self.vectors)), bool)
        for axes in np.argsort(-np.abs(queries))[:, :FOCUS_COORDINATES].T:
            query_angles = _compute_angles(
                queries[np.arange(len(queries)), axes], query_norms
            )
            candidate_angles = _compute_angles(self.vectors[:, axes].T, self.lengths)
            feasible &= (
                np.abs(candidate_angles - query_angles[:, None])
                <= np.arccos(min_cosines.clip(max=1))[:, None]
            )
        query_idx, candidate_idx = np.nonzero(feasible)
        scores = [self.vectors[mask] @ query for mask, query in zip(feasible, queries)]
        return query_idx, candidate_idx, np.concatenate(scores).astype(np.int64)


def _compute_angles(components: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos((components / np.maximum(norms, 1)).clip(-1, 1))
