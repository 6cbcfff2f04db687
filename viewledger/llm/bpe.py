"""Byte-level BPE as Spark expressions: encode by applying ranked merges, decode by concatenation.

While merging, a word is represented with one character per token, so Spark's built-in `replace`
can apply a merge to every occurrence, left to right. For a BPE-trained vocabulary, the resulting
token ids match tiktoken's.
"""

import base64
import json
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, count
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from viewledger.llm import arrays
from viewledger.session import coalesce_small_partitions

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REMEMBERED_WORDS = 500_000

_FIRST_SYMBOL = 0x10000
_RULES_PER_MAP = 4
_ID_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(ranks, pattern)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each row and return `doc_id` and `ids`, without special tokens.

    No shuffle is needed. Each task dictionary-encodes its words, Spark tokenizes each new word once
    with `merge_bytes`, and the task then assembles the token ids per document. The cost of a word
    is its length times the number of distinct merges applied to it.

    Null or empty text yields no tokens. Null document ids and duplicate rows pass through, other
    columns are ignored, and empty input returns no rows.
    """
    arrays.prepare_workers(documents.sparkSession)
    texts = coalesce_small_partitions(documents).select("doc_id", "text")
    id_type = texts.dtypes[0][1]
    indexed = texts.mapInArrow(
        partial(_index_words, pattern=vocabulary.pattern, most_words=REMEMBERED_WORDS),
        f"doc_ids array<{id_type}>, bounds binary, numbers binary, known int, words array<binary>",
    )
    word_token_ids = transform("words", lambda word: merge_bytes(word, vocabulary))
    tokenized = indexed.withColumn("words", word_token_ids)
    return tokenized.mapInArrow(_resolve_token_ids, f"doc_id {id_type}, ids array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Unknown or null ids become U+FFFD; a null array stays null."""
    base64_tokens: list[str | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    # Spark concatenates strings bytewise, so a token need not be valid UTF-8 on its own.
    token_lookup = _literal(base64_tokens, "array<binary>").cast("array<string>")
    tokens = transform(ids, lambda rank: get(token_lookup, rank))
    return array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def merge_bytes(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty binary word as ids, applying the lowest-rank merge until none remains."""
    rule_maps = _build_merge_rule_maps(vocabulary.ranks)
    rules = _literal(rule_maps, "array<map<string, string>>")

    def lookup_rule(pair: Column) -> Column:
        return rules[F.crc32(pair).bitwiseAND(len(rule_maps) - 1).cast("int")][pair]

    def make_state(symbols: Column, rule: Column) -> Column:
        return struct(symbols.alias("symbols"), rule.alias("rule"))

    def merge_once(state: Column, _: Column) -> Column:
        rule = state["rule"]
        symbols = replace(
            state["symbols"], substring(rule, 2, 2), substring(rule, 1, 1)
        )
        pairs = regexp_extract_all(symbols, lit("(?=(..))."))
        next_state = make_state(symbols, array_min(transform(pairs, lookup_rule)))
        return when(rule.isNull(), state).otherwise(next_state)

    def to_token_ids(state: Column) -> Column:
        symbols = split(state["symbols"], "")
        return transform(symbols, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL)

    all_bytes = bytes(range(256))
    byte_symbols = "".join(
        _rank_to_symbol(vocabulary.ranks[bytes([byte])]) for byte in all_bytes
    )
    unmerged = translate(
        F.decode(word, "ISO-8859-1"), all_bytes.decode("latin-1"), byte_symbols
    )
    steps = array_repeat(lit(True), length(word))
    return aggregate(steps, make_state(unmerged, lit("")), merge_once, to_token_ids)


def _rank_to_symbol(rank: int) -> str:
    return chr(_FIRST_SYMBOL + rank)


def _build_merge_rule_maps(ranks: dict[bytes, int]) -> list[dict[str, str]]:
    """Bucket the merge rules by hash into small maps, since a Spark map lookup is a linear scan.

    Each symbol pair maps to its rule: the merged symbol, then the pair, so rules sort by rank.
    """
    rules = {}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            parts = token[:split_at], token[split_at:]
            if all(len(part) == 1 or ranks.get(part, rank) < rank for part in parts):
                pair = _rank_to_symbol(ranks[parts[0]]) + _rank_to_symbol(
                    ranks[parts[1]]
                )
                rules[pair] = _rank_to_symbol(rank) + pair
    buckets: list[dict[str, str]] = [
        {} for _ in range(1 << (len(rules) // _RULES_PER_MAP).bit_length())
    ]
    for pair, rule in rules.items():
        buckets[crc32(pair.encode()) % len(buckets)][pair] = rule
    return buckets


def _literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string that Spark parses once, at planning time."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


class _ByteStringBuffer:
    """An append-only, contiguous buffer of byte strings, addressed by index."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, data: bytes, lengths: np.ndarray) -> None:
        self._bounds.frombytes(
            (len(self._data) + arrays.lengths_to_offsets(lengths)[1:]).tobytes()
        )
        self._data += data

    def take(self, numbers: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        strings = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        # Arrow's default memory pool would retain several times the size of the result.
        return pc.take(strings, numbers, memory_pool=pa.system_memory_pool())


class _WordIndex:
    """Assigns sequential word ids using flat arrays, since a dict takes over 100 bytes per word.

    Words are looked up by hash and then compared, so a collision only gives a word an extra id.
    """

    def __init__(self) -> None:
        self.words = _ByteStringBuffer()
        self._hashes = np.zeros(0, np.uint32)
        self._numbers = np.zeros(0, np.int32)

    def add(self, distinct_words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Index the words and return their ids, along with the newly added words in id order."""
        lengths = np.fromiter(map(len, distinct_words), np.int64, len(distinct_words))
        offsets = arrays.lengths_to_offsets(lengths)
        data = np.frombuffer(b"".join(distinct_words), np.uint8)
        hashes = arrays.hash_spans(
            data, arrays.Spans(offsets[:-1], offsets[1:])
        ).astype(np.uint32)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])

        word_ids = np.zeros(len(distinct_words), np.int32)
        is_new = np.ones(len(distinct_words), bool)
        if num_known := len(self.words):
            word_ids[order] = self._numbers.take(positions, mode="clip")
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                pa.large_binary(), len(distinct_words), buffers
            )
            is_new = np.asarray(pc.not_equal(self.words.take(word_ids), words))
        new_words = list(compress(distinct_words, is_new.tolist()))
        word_ids[is_new] = num_known + np.arange(len(new_words))

        self.words.extend(b"".join(new_words), lengths[is_new])
        positions = positions[is_new[order]]
        order = order[is_new[order]]
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._numbers = np.insert(self._numbers, positions, word_ids[order])
        return word_ids, new_words


@arrays.frees_memory
def _index_words(
    batches: Iterator[pa.RecordBatch], pattern: str, most_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice of texts: its word ids, and new words whose ids start at `known`."""
    pretokenize = partial(regex.compile(pattern).findall, concurrent=False)
    word_index = _WordIndex()
    for batch in batches:
        for row_slice in arrays.iter_slices(batch["text"]):
            if len(word_index.words) > most_words:
                word_index = _WordIndex()
            indexed = _index_slice(batch[row_slice], pretokenize, word_index)
            arrays.release_memory()
            yield indexed


def _index_slice(
    batch: pa.RecordBatch, pretokenize: Callable[[str], list[str]], table: _WordIndex
) -> pa.RecordBatch:
    local_index = defaultdict(count().__next__)
    local_ids = array("i")
    offsets = array("q", [0])
    for text in batch["text"]:
        local_ids.fromlist(
            list(map(local_index.__getitem__, pretokenize(text.as_py() or "")))
        )
        offsets.append(len(local_ids))
    num_known = len(table.words)
    distinct_words = list(map(str.encode, local_index))
    local_index.clear()
    word_ids, new_words = table.add(distinct_words)
    return pa.record_batch(
        {
            "doc_ids": arrays.lists(batch["doc_id"], np.array([0, len(batch)])),
            "bounds": [offsets.tobytes()],
            "numbers": [word_ids[np.frombuffer(local_ids, np.int32)].tobytes()],
            "known": pa.array([num_known], pa.int32()),
            "words": pa.array([new_words], pa.list_(pa.binary())),
        }
    )


@arrays.frees_memory
def _resolve_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace word ids with token ids. Rows must arrive in the order this task indexed them."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if not row["known"].as_py():
            token_cache = _ByteStringBuffer()
        new_word_tokens = row["words"].values
        lengths = new_word_tokens.value_lengths().to_numpy().astype(np.int64)
        token_cache.extend(
            new_word_tokens.flatten().to_numpy().tobytes(), lengths * _ID_BYTES
        )
        arrays.release_memory()

        _, byte_offsets, ids = token_cache.take(
            np.frombuffer(row["numbers"].as_buffer(), np.int32)
        ).buffers()
        word_offsets = np.frombuffer(row["bounds"].as_buffer(), np.int64)
        token_offsets = np.frombuffer(byte_offsets, np.int64)[word_offsets] // _ID_BYTES
        doc_token_ids = arrays.lists(
            np.frombuffer(ids, np.int32, token_offsets[-1]), token_offsets
        )
        yield pa.record_batch({"doc_id": row["doc_ids"].values, "ids": doc_token_ids})
