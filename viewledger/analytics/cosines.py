"""Exact cosine similarity between sparse unit vectors, computed in tiles of bounded size.

Each vector is shuffled once to each of its tiles, and only its top matches are returned. Shuffle
size therefore scales with the number of vectors rather than the number of pairs compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.session import ship_library, get_shuffle_partitions

_QUERY_BATCH_SIZE = 64
# A word used by more than 1 in N candidates is cheaper as a matrix column than as a posting list.
_DENSE_WORD_DIVISOR = 24


def top_k_per_tile(assignments: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find the `k` most similar candidates for each query vector in each tile.

    `assignments` has `tile`, `channel` and the flags `asks` (query) and `hosts` (candidate), and
    may contain duplicates. `vectors` has one row per `channel`, with `words` and their `weights`.
    Returns one row per (`channel`, `other`) pair, keeping only positive `similarity` values.
    """
    ship_library(assignments.sparkSession)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    return (
        assignments.repartition("channel")
        .groupBy("channel", "tile")
        .agg(F.max("asks").alias("asks"), F.max("hosts").alias("hosts"))
        .hint("shuffle_hash")
        .join(vectors.select("channel", "words", "weights"), "channel")
        .repartition(get_shuffle_partitions(assignments.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(search, "channel bigint, other bigint, similarity double")
        .repartition("channel")
        .groupBy("channel", "other")
        .agg(F.max("similarity").alias("similarity"))
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("channel")
    channels, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("channel", "asks", "hosts")
    )
    word_lists = tile["words"].combine_chunks()
    parent_idx = word_lists.value_parent_indices().to_numpy()
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()

    def get_coo_entries(
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entry_mask = row_mask[parent_idx]
        return (
            (np.cumsum(row_mask) - 1)[parent_idx[entry_mask]],
            word_ids[entry_mask],
            weights[entry_mask],
        )

    queries = channels[is_query]
    candidates = channels[is_candidate]
    top_k_idx = np.zeros((len(queries), k), np.int64)
    similarity = np.zeros(top_k_idx.shape)
    index = _CandidateIndex(
        *get_coo_entries(is_candidate), len(candidates), word_ids.max() + 1
    )
    query_idx, query_words, query_weights = get_coo_entries(is_query)
    for start in range(0, len(queries) if len(candidates) else 0, _QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        batch = slice(*np.searchsorted(query_idx, [start, start + len(rows)]))
        cosines = index.cosines(
            query_idx[batch] - start,
            query_words[batch],
            query_weights[batch],
            len(rows),
        )
        self_match_rows = rows[is_candidate[is_query][rows]]
        cosines[
            self_match_rows - start,
            np.searchsorted(candidates, queries[self_match_rows]),
        ] = 0
        for rank in range(k):
            top_k_idx[rows, rank] = best_idx = cosines.argmax(axis=1)
            similarity[rows, rank] = cosines[rows - start, best_idx]
            cosines[rows - start, best_idx] = 0
    matches = np.nonzero(similarity)
    return pa.table(
        {
            "channel": queries[matches[0]],
            "other": candidates[top_k_idx[matches]],
            "similarity": similarity[matches],
        }
    )


class _CandidateIndex:
    """A tile's candidate weights: a dense matrix for frequent words, posting lists for the rest."""

    def __init__(
        self,
        candidate_idx: np.ndarray,
        word: np.ndarray,
        weight: np.ndarray,
        hosts: int,
        words: int,
    ) -> None:
        doc_freq = np.bincount(word, minlength=words)
        self.is_dense = doc_freq * _DENSE_WORD_DIVISOR > max(hosts, _QUERY_BATCH_SIZE)
        self.column = np.cumsum(self.is_dense) - 1
        dense_mask = self.is_dense[word]
        self.matrix = np.zeros((self.is_dense.sum(), hosts))
        self.matrix[self.column[word[dense_mask]], candidate_idx[dense_mask]] = weight[
            dense_mask
        ]

        posting_idx = np.flatnonzero(~dense_mask)[
            np.argsort(word[~dense_mask], kind="stable")
        ]
        self.host = candidate_idx[posting_idx]
        self.weight = weight[posting_idx]
        self.users = np.where(self.is_dense, 0, doc_freq)
        self.ends = np.cumsum(self.users)

    def cosines(
        self,
        query_idx: np.ndarray,
        word: np.ndarray,
        weight: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        """Return a matrix of dot products with one row per query and one column per candidate."""
        dense_mask = self.is_dense[word]
        query_matrix = np.zeros((num_queries, len(self.matrix)))
        query_matrix[query_idx[dense_mask], self.column[word[dense_mask]]] = weight[
            dense_mask
        ]
        products = query_matrix @ self.matrix

        posting_counts = self.users[word]
        posting_idx = np.arange(posting_counts.sum()) + np.repeat(
            self.ends[word] - np.cumsum(posting_counts), posting_counts
        )
        flat_idx = (
            np.repeat(query_idx * products.shape[1], posting_counts)
            + self.host[posting_idx]
        )
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.repeat(weight, posting_counts) * self.weight[posting_idx],
        )
        return products
