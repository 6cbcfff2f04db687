"""Test token records against the tokenizers library and a bitwise CRC32C implementation."""

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_exported_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from viewledger.llm import framing, queries
from viewledger.llm.corpus import WORD_TOKENIZER, get_tokenizer_path
from viewledger.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from viewledger.sources.folders import UnfinishedOutputError


def crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc32c(message):
    crc = crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def reference_token_records(doc_ids, texts, tokenizer_name=WORD_TOKENIZER, eos_id=2):
    """Yield the document ID, start offset, token count and packed token IDs for each text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in zip(doc_ids, texts):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


def write(df, folder, **options):
    write_token_records(
        df, str(folder), get_tokenizer_path(WORD_TOKENIZER), 2, True, **options
    )


def read(spark, folder):
    return read_token_records(spark, str(folder)).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def test_frames_contain_length_payload_and_masked_checksums():
    assert framing.crc32c([b"123456789"]).tolist() == [0xE3069283]
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 63, 64, 65, 1000, 70_000)
    ]
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    frames = [
        length + masked_crc32c(length) + payload + masked_crc32c(payload)
        for length, payload in zip(lengths, payloads)
    ]
    assert framing.encode_frames(payloads) == frames
    assert framing.decode_frames(frames) == payloads


def test_detects_corruption_and_truncation_at_every_offset():
    (frame,) = framing.encode_frames([b"payload"])
    for offset in range(len(frame)):
        # Deliberately corrupt the frame in two ways: truncation and a bit flip.
        for corrupt_frame in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecordError):
                framing.decode_frames([corrupt_frame])


def test_export_round_trip_matches_reference_tokenizer(spark, small_export):
    rows = read_exported_table(small_export)
    records = reference_token_records(
        [row["doc_id"] for row in rows], [row["text"] for row in rows]
    )
    expected = [(*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in records]
    assert_same_rows(queries.token_record_round_trip(spark, small_export), expected)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_preserve_order_across_shards_and_support_shuffled_reads(
    spark, tmp_path
):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_text(140_000, 1),
        *[generate_text(9, n) for n in range(30)],
        "twin",
        "twin",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**40, 2**40]
    folder = tmp_path / "with space"
    write(
        with_conflicting_columns(make_documents(spark, texts[::-1], doc_ids[::-1])),
        folder,
        shard_bytes=300,
    )
    expected = list(reference_token_records(doc_ids, texts))
    assert len(list(folder.glob("*.records"))) > 8
    assert_same_rows(read(spark, folder), expected)

    shuffled_rows, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert_same_rows(
        shuffled_rows,
        [(doc_id, n_tokens, token_ids) for doc_id, _, n_tokens, token_ids in expected],
    )


def test_round_trips_full_texts_and_large_token_ids_with_byte_bpe(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    write_token_records(
        make_documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        get_tokenizer_path(tokenizer_name),
        70_000,
    )
    assert_same_rows(
        read(spark, tmp_path),
        list(
            reference_token_records(range(99), EDGE_CASE_TEXTS, tokenizer_name, 70_000)
        ),
    )


def test_rejects_existing_incomplete_and_corrupt_output(spark, tmp_path):
    with pytest.raises(UnfinishedOutputError):
        read(spark, tmp_path)
    write(make_documents(spark, ["some text"]), tmp_path)
    with pytest.raises(FileExistsError):
        write(make_documents(spark, ["other text"]), tmp_path)
    (shard,) = Path(tmp_path).glob("*.records")
    # Deliberately truncate the shard to remove its only record.
    shard.write_bytes(b"")
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read(spark, tmp_path).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write(make_documents(spark, []), tmp_path)
    assert read(spark, tmp_path).collect() == []
