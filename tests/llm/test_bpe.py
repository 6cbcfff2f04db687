"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_exported_table,
    letters,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan
from viewledger.llm import arrays, bpe, queries
from viewledger.llm.corpus import BYTE_VOCABULARY, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(get_tokenizer_path(BYTE_VOCABULARY))


def encode_with_tiktoken(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_round_trip(docs, vocabulary):
    result = bpe.encode(docs, vocabulary).withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    )
    doc_ids, texts = zip(*docs.select("doc_id", "text").collect())
    expected_bytes = [(text or "").encode() for text in texts]
    assert_same_rows(
        result.toArrow(),
        list(zip(doc_ids, encode_with_tiktoken(vocabulary, texts), expected_bytes)),
    )


def make_tiny_vocabulary():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"ab",
        b"aaaa",
        b"aab",
        b" a",
    ]
    return bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})


def test_export_encoding_matches_tiktoken_without_shuffle(
    spark, small_export, vocabulary
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [row["text"] for row in read_exported_table(small_export)]
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, token_ids in enumerate(encode_with_tiktoken(vocabulary, texts))
    ]
    result = queries.bpe_round_trip(spark, small_export)
    assert "Exchange hashpartitioning" not in physical_plan(result)
    assert_same_rows(result, expected)


def test_round_trips_all_tokens_edge_cases_and_long_texts(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 1000)
    rng = random.Random(1)
    all_tokens_text = "\n".join(
        token.decode(errors="ignore") for token in vocabulary.ranks
    )
    random_texts = [
        "".join(map(chr, rng.choices(range(limit), k=3000)))
        for limit in (128, 0x800, 0xD000)
    ]
    long_texts = [generate_text(200, seed) * 800 for seed in (1, 2)]
    texts = [
        *long_texts,
        *EDGE_CASE_TEXTS,
        all_tokens_text,
        *random_texts,
        "a" * 100_001,
        " " * 999,
        *long_texts,
        "twin",
        "twin",
    ]
    docs = make_documents(spark, texts, ids=[None, *range(len(texts) - 3), 99, 99])
    assert_round_trip(with_conflicting_columns(docs).coalesce(1), vocabulary)


def test_overlapping_pairs_merge_left_to_right(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaab ", k=40)) for _ in range(100)]
    assert_round_trip(make_documents(spark, texts), make_tiny_vocabulary())


def test_word_cache_memory_per_entry_is_bounded():
    texts = [
        " ".join(map(letters, range(start, start + 5000)))
        for start in range(0, 200_000, 5000)
    ]
    batches = [
        pa.record_batch({"doc_id": [0], "text": [text]}) for text in [*texts, texts[0]]
    ]
    tracemalloc.start()
    try:
        for batch in bpe._index_words(
            iter(batches), bpe.SPLIT_PATTERN, bpe.REMEMBERED_WORDS
        ):
            allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batch["known"][0].as_py() == 200_000
    assert allocated_bytes < 40 * 200_000


def test_word_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_spans", lambda _, spans: np.zeros_like(spans.starts)
    )
    word_index, indexed_words = bpe._WordIndex(), []
    for words in ([], [b"a", b"b"], [], [b"b", b"ab", b"a"]):
        word_ids, new_words = word_index.add(words)
        indexed_words += new_words
        assert [indexed_words[word_id] for word_id in word_ids] == words


def test_unknown_ids_decode_to_replacement_character(spark):
    df = make_df(
        spark, [([256, -1, None, 999, 255],), ([],), (None,)], "ids array<int>"
    )
    expected = [(b"aa" + "�".encode() * 3 + b"\xff",), (b"",), (None,)]
    assert_same_rows(df.select(bpe.decode("ids", make_tiny_vocabulary())), expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_produces_no_token_ids(spark, texts):
    assert_same_rows(
        bpe.encode(make_documents(spark, texts), make_tiny_vocabulary()),
        [(0, [])] * len(texts),
    )
