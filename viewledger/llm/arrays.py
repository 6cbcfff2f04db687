"""Vectorized array helpers for processing thousands of texts at once, without per-word loops."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from viewledger.session import ship_library

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUE_BITS = 42
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Half-open ranges `[start, end)` in ascending order."""

    starts: np.ndarray
    ends: np.ndarray


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size if no limit is set.

    A worker retains the memory of its largest batch, and Spark's 64 MB default has no benefit when
    batches are processed in slices. Plans are evaluated lazily, so the limit stays on the session.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, 4 * SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task's generator to release memory once exhausted, since workers are reused."""

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that runs `kernel`, which returns one value per text, on each slice."""
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _apply_in_slices(kernel, batches)

    return arrow_udf(apply, result_type)


@frees_memory
def _apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
        )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts to keep working memory independent of batch size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(byte_offsets, byte_offsets[start] + SLICE_BYTES)
        )
        stop = min(byte_limit_stop, start + SLICE_ROWS, len(texts))
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of all texts, each with a newline appended. Nulls are empty."""
    empty, newline = pa.array(["", "\n"], pa.large_string())
    filled = texts.cast(pa.large_string()).fill_null("")
    terminated = pc.binary_join_element_wise(filled, empty, newline)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def runs(mask: np.ndarray) -> Spans:
    """Return the span of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return Spans(edges[0::2].copy(), edges[1::2].copy())


def word_spans(data: np.ndarray) -> Spans:
    """Return the byte spans of words delimited by ASCII whitespace."""
    return runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def line_spans(data: np.ndarray) -> Spans:
    """Return the span of each line in a `utf8_bytes` buffer, excluding the newline."""
    ends = np.flatnonzero(data == 0x0A)
    return Spans(np.append(0, ends[:-1] + 1), ends)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, deterministic across tasks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = spans.ends - spans.starts
    first_chunks = uint64_view[spans.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix_hash64(first_chunks + lengths.astype(np.uint64) * GOLDEN)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
    pos = np.repeat(spans.starts[long_spans], tail_counts) + 8 * chunk_idx
    chunks = (
        uint64_view[pos]
        & _LOW_BYTES[
            np.minimum(np.repeat(spans.ends[long_spans], tail_counts) - pos, 8)
        ]
    )
    hashes[long_spans] += segment_sums(
        mix_hash64(chunks + mix_hash64(chunk_idx.astype(np.uint64))),
        lengths_to_offsets(tail_counts),
    )
    return hashes


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the 64-bit integers in each contiguous segment. An empty segment sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal adjacent values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def count_hashes_per_group(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, value and count of the distinct hashes in each contiguous group.

    Values are the top 42 bits of each hash, which leaves room for the group in the same sort key.
    """
    nonempty_groups = np.flatnonzero(np.diff(bounds))
    group_ids = np.repeat(
        np.arange(len(nonempty_groups), dtype=np.uint64),
        np.diff(bounds)[nonempty_groups],
    )
    packed = group_ids << np.uint64(_VALUE_BITS) | hashes >> np.uint64(64 - _VALUE_BITS)
    for chunk in np.split(packed, bounds[nonempty_groups[:: 1 << 64 - _VALUE_BITS]]):
        chunk.sort()
    starts = run_bounds(packed)
    values = packed[starts[:-1]] & np.uint64((1 << _VALUE_BITS) - 1)
    return (
        nonempty_groups[group_ids[starts[:-1]].view(np.int64)],
        values,
        np.diff(starts),
    )


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
