"""Find tree roots and connected components in a logarithmic number of passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from viewledger.operators.joins import lookup_join
from viewledger.operators.selection import union_all
from viewledger.session import default_settings, materialize, release

# A batch of one million pointer rows takes 25 MB.
_LARGE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000000"}


def chain_roots(edges: DataFrame) -> DataFrame:
    """Find the root and depth of each node in a forest, as columns `node`, `root` and `steps`.

    Each `node` must be a unique 64-bit integer, and its `parent` must be another node, or null for
    a root. Uses pointer jumping: each pass replaces a node's ancestor with that ancestor's
    ancestor, halving the remaining path length. Only unresolved nodes are joined.
    """
    is_root = col("parent").isNull()
    pointers_df = edges.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("arrived"),
    )
    with default_settings(edges.sparkSession, _LARGE_BATCHES):
        current_df = materialize(_compress_paths_within_batches(pointers_df))
    resolved_dfs = [current_df.filter("arrived")]
    while not (unresolved_df := current_df.filter(~col("arrived"))).isEmpty():
        ancestors_df = union_all([unresolved_df, *resolved_dfs]).select(
            col("node").alias("ancestor"),
            struct("ancestor", "steps", "arrived").alias("next"),
        )
        updated_df = lookup_join(unresolved_df, ancestors_df, ["ancestor"]).select(
            "node",
            "next.ancestor",
            (col("steps") + col("next.steps")).alias("steps"),
            "next.arrived",
        )
        current_df = materialize(updated_df)
        resolved_dfs.append(current_df.filter("arrived"))
    return union_all(resolved_dfs).select(
        "node", col("ancestor").alias("root"), "steps"
    )


def _compress_paths_within_batches(pointers_df: DataFrame) -> DataFrame:
    """Apply path compression within each Arrow batch of sorted nodes.

    Parent and child ids are usually close together, so this avoids most shuffle passes.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, ancestor, steps, resolved = (
                np.array(column) for column in batch.columns
            )
            while True:
                ancestor_idx = np.searchsorted(node, ancestor).clip(max=len(node) - 1)
                can_jump = ~resolved & (node[ancestor_idx] == ancestor)
                if not can_jump.any():
                    break
                target_idx = ancestor_idx[can_jump]
                steps[can_jump] += steps[target_idx]
                ancestor[can_jump], resolved[can_jump] = (
                    ancestor[target_idx],
                    resolved[target_idx],
                )
            yield pa.record_batch(
                [node, ancestor, steps, resolved], schema=batch.schema
            )

    sorted_df = pointers_df.repartitionByRange("node").sortWithinPartitions("node")
    return sorted_df.mapInArrow(compress_paths, pointers_df.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (`node`, `other`) with their component's smallest node.

    Returns `node` and `component` for every node except each component's smallest. Implements the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which rewires each component into a star without increasing the
    edge count. Each node's minimum neighbour is aggregated and joined back, so the neighbours of a
    high-degree node are never collected in one task.
    """
    directed_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        large_star_edges = materialize(_large_star(directed_edges))
        release(directed_edges)
        directed_edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)
    return directed_edges.withColumnRenamed("other", "component")


def _lowest_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours_df = _lowest_neighbours(directed_edges).withColumnRenamed(
        "node", "other"
    )
    joined_df = lookup_join(directed_edges, min_neighbours_df, ["other"], "left")
    return joined_df.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    joined_df = lookup_join(
        directed_edges, _lowest_neighbours(directed_edges), ["node"]
    )
    return joined_df.select(
        source.alias("node"), col("lowest").alias("other")
    ).distinct()


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = directed_edges.select(
        posexplode(array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
