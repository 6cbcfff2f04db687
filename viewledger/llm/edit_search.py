"""Edit-similarity self-join on token sequences, without an all-pairs comparison.

An n-gram is `width` consecutive tokens of a sequence padded at both ends. A substitution or deletion
affects at most `width` n-grams, and an insertion one fewer. A sequence of `size` tokens therefore has
at most `width * (1 - threshold) * size` n-grams that are missing from a similar sequence. This bound
gives two filters, neither of which produces false negatives:

1. Count filter: a sequence with more exclusive n-grams (found in no other sequence) than the bound
   has no match. This eliminates most sequences.
2. Prefix filter: with n-grams ranked rarest first, the number that precede the first one shared by
   two similar sequences is within the bound in both. Only this prefix needs to be bucketed
   (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning",
   2006). N-grams with the same owners (the sequences containing them) rank together and share a
   bucket, so a common passage needs only one.

N-grams with colliding hashes are treated as equal, which can only add candidates.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from viewledger.llm import arrays, linking
from viewledger.session import materialize, release

GRAMS_PER_PART = 1 << 20

_WIDEST = 3
_HALF = np.uint64(32)
_SHARED = -1
_RANGE_BITS = 16
# An n-gram's rank is its occurrence count, followed by this many bits of a hash of its owner ids.
_OWNER_BITS = np.uint64(48)
# N-grams that reach this count are ranked by their own hash, so they need no further buffering.
_MOST_USES = (1 << 16) - 1
_PACK = "part bigint, grams binary, steps binary"

Tokenizer = Callable[[pa.Array], pa.ListArray]


def allows_an_edit(threshold: Fraction) -> Column:
    """Check if `size` tokens stay similar after an insertion. Shorter sequences only match exactly."""
    return (
        col("size") * threshold.denominator >= (col("size") + 1) * threshold.numerator
    )


def cluster_similar(
    contents: DataFrame,
    texts: DataFrame,
    tokenize: Tokenizer,
    measure: linking.SimilarityMeasure,
) -> DataFrame:
    """Return `id` and `keeper` (the smallest id in its cluster) for each non-keeper sequence.

    `contents` has `id` and `size`. `texts` has the matching `id` and `text`, possibly duplicated.
    """
    tokens = arrays.make_text_udf(contents.sparkSession, tokenize, "array<bigint>")(
        "text"
    )
    cached_texts = materialize(texts.select("id", "text"))
    exclusive_counts = _count_exclusive_ngrams(
        cached_texts,
        tokenize,
        _ngram_width(measure.threshold),
        _count_partitions(contents),
    )
    candidate_sizes = materialize(
        contents.join(exclusive_counts, "id", "left")
        .filter(zeroifnull("private") <= _max_affected_ngrams(measure.threshold))
        .select("id", "size")
    )
    candidates = materialize(
        linking.filter_by_ids(cached_texts, candidate_sizes).distinct()
    )
    parts = _count_partitions(candidate_sizes)
    release(cached_texts, candidate_sizes)
    bucket_entries = materialize(
        _prefix_filter_ngrams(candidates, tokenize, measure.threshold, parts)
    )
    clusters = linking.link_buckets(
        bucket_entries, candidates.select("id", tokens.alias("tokens")), measure
    )
    release(candidates, bucket_entries)
    return clusters


def _count_partitions(contents: DataFrame) -> int:
    return (contents.agg(F.sum("size")).first()[0] or 0) // GRAMS_PER_PART + 1


def _partition_ngrams(
    texts: DataFrame, tokenize: Tokenizer, width: int, parts: int
) -> DataFrame:
    pack_fn = partial(_pack_ngrams, tokenize=tokenize, width=width, parts=parts)
    return (
        texts.mapInArrow(pack_fn, _PACK)
        .repartition("part")
        .sortWithinPartitions("part")
    )


def _count_exclusive_ngrams(
    texts: DataFrame, tokenize: Tokenizer, width: int, parts: int
) -> DataFrame:
    """Return `id` and `private`, the number of distinct n-grams found only in that sequence.

    N-grams are packed into binary rows, which is far cheaper than one row per n-gram, and
    hash-partitioned into `parts`. Owners of exclusive n-grams are also packed, grouped by id range.
    """
    return (
        _partition_ngrams(texts, tokenize, width, parts)
        .mapInArrow(_pack_owners, "range bigint, owners binary")
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(_count_owners, "id bigint, private bigint")
    )


def _ngram_width(threshold: Fraction) -> int:
    """Return the largest width at which similar sequences are guaranteed to share an n-gram."""
    return max(width for width in range(1, _WIDEST + 1) if width * (1 - threshold) <= 1)


def _max_affected_ngrams(threshold: Fraction) -> Column:
    ratio = _ngram_width(threshold) * (1 - threshold)
    return expr(f"size * {ratio.numerator}L div {ratio.denominator}")


def _prefix_filter_ngrams(
    texts: DataFrame, tokenize: Tokenizer, threshold: Fraction, parts: int
) -> DataFrame:
    """Return `id`, `size` and `bucket` for the shared n-grams in each sequence's rarest-first prefix.

    Packed n-grams are partitioned by hash for ranking, then the ranks by owner id for sorting.
    """
    return (
        _partition_ngrams(texts, tokenize, _ngram_width(threshold), parts)
        .mapInArrow(partial(_pack_ranks, parts=parts, most_uses=_MOST_USES), _PACK)
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_select_prefix_ranks, threshold=threshold),
            "id bigint, size bigint, bucket bigint",
        )
    )


def _hash_ngrams(sequences: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and the index of its sequence."""
    sizes = sequences.value_lengths().to_numpy()
    bounds = arrays.lengths_to_offsets(sizes + width - 1)
    padded = np.zeros(bounds[-1] + width - 1, np.int64)
    padded[arrays.concat_ranges(bounds[:-1] + width - 1, sizes)] = (
        sequences.flatten().to_numpy()
    )
    hashes = np.zeros(bounds[-1], np.uint64)
    for offset in range(width):
        hashes = (
            hashes * arrays.GOLDEN
            + padded.view(np.uint64)[offset : offset + len(hashes)]
        )
    return arrays.mix_hash64(hashes), arrays.owners(bounds)


@arrays.frees_memory
def _pack_ngrams(
    batches: Iterator[pa.RecordBatch], tokenize: Tokenizer, width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield 32-bit n-gram hashes and delta-encoded owner ids for each slice and partition."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.iter_slices(batch["text"])
    ):
        hashes, owner_idx = _hash_ngrams(tokenize(rows["text"]), width)
        yield _pack_by_partition(
            hashes, parts, hashes.astype(np.uint32), rows["id"].to_numpy()[owner_idx]
        )


def _pack_by_partition(
    hashes: np.ndarray, parts: int, ngrams: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Partition n-grams and their owner ids by `hashes`, packing each partition into one row."""
    codec, packed_rows = pa.Codec("zstd"), []
    partition_ids = ((hashes >> _HALF) * np.uint64(parts) >> _HALF).astype(
        np.min_scalar_type(parts)
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    ngrams = ngrams[order]
    ids = ids[order]
    bounds = arrays.run_bounds(partition_ids)
    deltas = np.diff(ids, prepend=0)
    deltas[bounds[:-1]] = ids[bounds[:-1]]
    for start, end in pairwise(bounds.tolist()):
        encoded_ids = codec.compress(deltas[start:end], asbytes=True)
        packed_rows.append(
            (int(partition_ids[start]), ngrams[start:end].tobytes(), encoded_ids)
        )
    return pa.record_batch(
        list(map(list, zip(*packed_rows))), ["part", "grams", "steps"]
    )


def _unpack_ngrams(
    packed_rows: Iterator[tuple], dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codec = pa.Codec("zstd")
    for _, ngram_bytes, encoded_ids in packed_rows:
        ngrams = np.frombuffer(ngram_bytes, dtype)
        yield ngrams, np.frombuffer(
            codec.decompress(encoded_ids, 8 * len(ngrams)), np.int64
        ).cumsum()


@arrays.frees_memory
def _pack_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the owner ids of exclusive n-grams, packed by id range.

    Input is aggregated incrementally, so a frequent n-gram uses no more memory than any other.
    """
    for _, packed_rows in _group_by_first_column(batches):
        buffer, pending_count = [], 0
        for ngrams, ids in _unpack_ngrams(packed_rows, np.uint32):
            buffer.append((ngrams, ids))
            pending_count += len(ngrams)
            if pending_count > 1.5 * GRAMS_PER_PART:
                buffer = [_find_exclusive_owners(buffer)]
                pending_count = 0
        _, owner_ids = _find_exclusive_owners(buffer)
        owner_ids = np.sort(owner_ids[owner_ids != _SHARED])
        if len(owner_ids):
            range_ids, local_ids = owner_ids >> _RANGE_BITS, owner_ids.astype(np.uint16)
            bounds = arrays.run_bounds(range_ids)
            ids_by_range = [
                local_ids[start:end].tobytes() for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                [range_ids[bounds[:-1]], ids_by_range], ["range", "owners"]
            )


@arrays.frees_memory
def _count_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for range_id, packed_rows in _group_by_first_column(batches):
        counts = np.zeros(1 << _RANGE_BITS, np.int64)
        for _, packed_ids in packed_rows:
            np.add.at(counts, np.frombuffer(packed_ids, np.uint16), 1)
        local_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [range_id << _RANGE_BITS | local_ids, counts[local_ids]], ["id", "private"]
        )


@arrays.frees_memory
def _pack_ranks(
    batches: Iterator[pa.RecordBatch], parts: int, most_uses: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rank of each n-gram occurrence, in packed rows partitioned by owner id."""
    for _, packed_rows in _group_by_first_column(batches):
        for ranks, ids in _rank_ngrams(
            _unpack_ngrams(packed_rows, np.uint32), most_uses
        ):
            if len(ids):
                yield _pack_by_partition(
                    arrays.mix_hash64(ids.view(np.uint64)), parts, ranks, ids
                )


def _rank_ngrams(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], most_uses: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ranks and owner ids for all n-grams in a partition. Exclusive n-grams have rank 0.

    N-grams that reach `most_uses` occurrences are streamed out immediately to bound memory use.
    """
    ngrams = np.zeros(0, np.uint32)
    ids = np.zeros(0, np.int64)
    frequent = np.zeros(0, np.uint32)
    while buffer := _read_next_partition(chunks):
        ngrams, ids = _concat_and_sort_by_key([(ngrams, ids), *buffer])
        buffer.clear()
        bounds = arrays.run_bounds(ngrams)
        frequent = np.union1d(
            frequent, ngrams[bounds[:-1][np.diff(bounds) >= most_uses]]
        )
        if (is_frequent := np.isin(ngrams, frequent)).any():
            yield np.uint64(most_uses) << _OWNER_BITS | ngrams[is_frequent], ids[
                is_frequent
            ]
            ngrams = ngrams[~is_frequent]
            ids = ids[~is_frequent]
    yield _rank_by_owners(arrays.run_bounds(ngrams), ids), ids


def _read_next_partition(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> list[tuple]:
    buffer, remaining = [], 1.5 * GRAMS_PER_PART
    while remaining > 0 and (chunk := next(chunks, None)):
        buffer.append(chunk)
        remaining -= len(chunk[0])
    return buffer


def _rank_by_owners(bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
    starts, counts = bounds[:-1], np.diff(bounds)
    ranks = np.add.reduceat(
        arrays.mix_hash64(ids.view(np.uint64) + arrays.GOLDEN), starts
    )
    ranks >>= np.uint64(64) - _OWNER_BITS
    ranks |= counts.astype(np.uint64) << _OWNER_BITS
    ranks[np.minimum.reduceat(ids, starts) == np.maximum.reduceat(ids, starts)] = 0
    return np.repeat(ranks, counts)


@arrays.frees_memory
def _select_prefix_ranks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Sort each sequence's ranks and keep the distinct, nonzero ones within its prefix."""
    width = _ngram_width(threshold)
    ratio = width * (1 - threshold)
    for _, packed_rows in _group_by_first_column(batches):
        ranks, ids = map(np.concatenate, zip(*_unpack_ngrams(packed_rows, np.uint64)))
        encoded_ids = pa.array(ids).dictionary_encode()
        ids = encoded_ids.dictionary.to_numpy()
        order = np.argsort(ranks)
        owner_idx, ranks = _concat_and_sort_by_key(
            [(encoded_ids.indices.to_numpy()[order], ranks[order])]
        )
        bounds = arrays.run_bounds(owner_idx)
        sizes = np.diff(bounds) - (width - 1)
        prefix_idx = arrays.concat_ranges(
            bounds[:-1], sizes * ratio.numerator // ratio.denominator + 1
        )
        owner_idx = owner_idx[prefix_idx]
        ranks = ranks[prefix_idx]
        is_first = np.append(
            True, (owner_idx[1:] != owner_idx[:-1]) | (ranks[1:] != ranks[:-1])
        )
        keep_mask = is_first & (ranks != 0)
        columns = [
            ids[owner_idx[keep_mask]],
            sizes[owner_idx[keep_mask]],
            ranks[keep_mask].view(np.int64),
        ]
        yield pa.record_batch(columns, ["id", "size", "bucket"])


def _group_by_first_column(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return groupby(rows, itemgetter(0))


def _find_exclusive_owners(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram with its sole owner id, or `_SHARED` if it has several owners."""
    ngrams, owner_ids = _concat_and_sort_by_key(chunks)
    starts = arrays.run_bounds(ngrams)[:-1]
    min_ids = np.minimum.reduceat(owner_ids, starts)
    max_ids = np.maximum.reduceat(owner_ids, starts)
    return ngrams[starts], np.where(min_ids == max_ids, min_ids, _SHARED)


def _concat_and_sort_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate arrays of 32-bit keys and their values, then stable-sort them by key."""
    sort_keys = np.concatenate([keys for keys, _ in chunks]).astype(np.uint64)
    sort_keys <<= _HALF
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint32)
    sort_keys.sort()
    values = np.concatenate([values for _, values in chunks])[
        sort_keys.astype(np.uint32)
    ]
    sort_keys >>= _HALF
    return sort_keys.astype(np.uint32), values
