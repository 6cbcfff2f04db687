"""Store token ids as shards of length-delimited records, with an offset index for shuffled reads.

A dataset is a directory of `*.records` shards, whose names sort in document order, and the
Parquet table `index`: `doc_id`, `shard`, `offset`, `length` (of the frame) and `n_tokens`.
See `framing` for the frame format. A payload contains the token id width (1 byte), a flag for
a non-null document id (1 byte), the document id (8 bytes) and the token ids, all little-endian.

Tasks access shards through pyarrow, so the directory must be on a shared mount, HDFS, S3 or GCS.
"""

import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from viewledger.llm import arrays, framing
from viewledger.operators.ordered import with_running_totals
from viewledger.session import get_shuffle_partitions
from viewledger.sources.folders import Folder, arrow_file_system, literal_path

WORD_CACHE_BYTES = 192 << 20

_PAYLOAD_HEADER = struct.Struct("<B?q")
_INDEX_SCHEMA = (
    "doc_id bigint, shard string, offset bigint, length bigint, n_tokens bigint"
)
_RECORD_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
_BYTES_PER_ENTRY = 150


def write_token_records(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each full text, append `end_id`, and write one record per row in `doc_id` order.

    `tokenizer_path` is a `tokenizers` JSON file; no special tokens are added. Set `word_by_word`
    for a tokenizer that drops whitespace and splits letters from punctuation. This produces the
    same ids several times faster by caching the encoding of each word.

    A null or empty text produces only the end id. Null ids sort first, rows sharing an id have a
    deterministic order, and duplicate rows are all written. Other columns are ignored, and empty
    input produces an empty dataset. `path` must be new or empty.

    Shards are renamed into place only when complete, task retries are idempotent, and the index is
    committed last. Executor loss thus does not affect the result, and readers reject partial output.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if not folder.is_empty():
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    arrays.prepare_workers(spark)
    location = folder.absolute()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(
        _Encoder(tokenizer_json, end_id, word_by_word)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(encoder.value.records(batches), location, shard_bytes)

    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    # The text hash spreads a skewed id across partitions, in an order independent of range sampling.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder.path}/index"
    )
    encoder.unpersist()


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard sequentially, verifying every checksum.

    Returns `doc_id`, `n_tokens`, `ids` as little-endian unsigned 32-bit integers, and `start`, the
    token count of all preceding records. Corruption raises `framing.CorruptRecordError` in the task.
    """
    shard_totals = (
        _read_index(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    )
    shards = with_running_totals(shard_totals, [], ["shard"], ["tokens"])
    read_partition = partial(_read_shards, location=Folder(spark, path).absolute())
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, f"{_RECORD_SCHEMA}, start bigint"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read `doc_id`, `n_tokens` and `ids` for all records, in an order determined by `seed`.

    Only the index is shuffled. Each record is then fetched by its offset and verified.
    """
    sort_keys = [xxhash64("doc_id", "n_tokens", lit(seed)), "shard", "offset"]
    fetch_partition = partial(_fetch_records, location=Folder(spark, path).absolute())
    return (
        _read_index(spark, path)
        .orderBy(*sort_keys)
        .mapInArrow(fetch_partition, _RECORD_SCHEMA)
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    arrays.prepare_workers(spark)
    index_folder = Folder(spark, f"{path.rstrip('/')}/index")
    index_folder.require_finished()
    return spark.read.schema(_INDEX_SCHEMA).parquet(literal_path(index_folder.path))


class _Encoder:
    """Encodes texts as frames. It is broadcast, so its word cache is reused across tasks."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        self.definition = tokenizer_json
        self.end_id = end_id
        self.word_by_word = word_by_word

    @cached_property
    def words(self) -> "_Words":
        return _Words(Tokenizer.from_str(self.definition), self.end_id)

    def records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, int, bytes]]:
        """Yield `(doc_id, n_tokens, frame)` for each document."""
        width = self.words.width
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                sequences = [
                    self._encode(text) for text in batch["text"][row_slice].to_pylist()
                ]
                headers = [
                    _PAYLOAD_HEADER.pack(width, doc_id is not None, doc_id or 0)
                    for doc_id in doc_ids
                ]
                frames = framing.encode_frames(
                    [header + ids for header, ids in zip(headers, sequences)]
                )
                yield from zip(
                    doc_ids, [len(ids) // width for ids in sequences], frames
                )

    def _encode(self, text: bytes) -> bytes:
        cache = self.words
        chunks = (
            map(cache.__getitem__, text.split())
            if self.word_by_word
            else [cache.encode(text)]
        )
        return b"".join(chunks) + self.end_id.to_bytes(cache.width, "little")


class _Words(dict):
    """Cache of packed token ids keyed by word, cleared when it exceeds `WORD_CACHE_BYTES`."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        self.used = 0
        # Normalization and pre-tokenization dominate the tokenizer's run time. If their only effect
        # on ASCII letters is lowercasing, pass alphabetic ASCII words directly to the model.
        letters = string.ascii_letters.encode()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        only_lowercases = self.encode(letters) == self._by_model(letters.lower())
        self.skips_to_model = only_lowercases and not any(
            token.content.isalpha() for token in added_tokens
        )

    def encode(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._pack(encoding.ids)

    def _by_model(self, word: bytes) -> bytes:
        return self._pack([token.id for token in self.model.tokenize(word.decode())])

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if self.skips_to_model and word.isalpha():
            ids = self._by_model(word) if word.islower() else self[word.lower()]
        elif word[-1] in b".,;:!?" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(word)
        if self.used > WORD_CACHE_BYTES:
            self.clear()
            self.used = 0
        self.used += _BYTES_PER_ENTRY + len(word) + len(ids)
        self[word] = ids
        return ids


def _write_shards(
    records: Iterator[tuple[int | None, int, bytes]], location: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(location)
    shard_number, record = 0, next(records, None)
    while record:
        shard_name = (
            f"part-{TaskContext.get().partitionId():08d}-{shard_number:06d}.records"
        )
        temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
        entries, offset = [], 0
        with fs.open_output_stream(temp_path, buffer_size=arrays.SLICE_BYTES) as stream:
            while record and offset < shard_bytes:
                doc_id, n_tokens, frame = record
                entries.append((doc_id, offset, len(frame), n_tokens))
                offset += stream.write(frame)
                record = next(records, None)
        fs.move(temp_path, f"{root}/{shard_name}")
        doc_ids, *frame_columns = (
            pa.array(column, pa.int64()) for column in zip(*entries)
        )
        column_names = ["doc_id", "shard", "offset", "length", "n_tokens"]
        yield pa.record_batch(
            [doc_ids, pa.repeat(shard_name, len(entries)), *frame_columns], column_names
        )
        shard_number += 1


def _read_shards(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(location)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        token_offset = shard["tokens_before"]
        shard_path = f"{root}/{shard['shard']}"
        with fs.open_input_stream(shard_path, buffer_size=arrays.SLICE_BYTES) as stream:
            for records in _parse_frames(framing.read_frames(stream)):
                starts = token_offset + arrays.lengths_to_offsets(
                    records["n_tokens"].to_numpy()
                )
                token_offset = starts[-1]
                yield records.append_column("start", pa.array(starts[:-1]))
        if token_offset != shard["tokens_before"] + shard["tokens"]:
            raise framing.CorruptRecordError(
                f"{shard_path} does not hold what the index lists"
            )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(location)

    def fetch_frame(entry: dict) -> bytes:
        with fs.open_input_file(f"{root}/{entry['shard']}") as shard:
            return shard.read_at(entry["length"], entry["offset"])

    return _parse_frames(
        fetch_frame(entry) for batch in batches for entry in batch.to_pylist()
    )


def _parse_frames(frames: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    def assign_slice_ids() -> Iterator[tuple[int, bytes]]:
        byte_offset = 0
        for frame in frames:
            yield byte_offset // arrays.SLICE_BYTES, frame
            byte_offset += len(frame)

    for _, group in groupby(assign_slice_ids(), itemgetter(0)):
        doc_ids, sequences = [], []
        for payload in framing.decode_frames([frame for _, frame in group]):
            width, has_id, doc_id = _PAYLOAD_HEADER.unpack_from(payload)
            doc_ids.append(doc_id if has_id else None)
            sequences.append(
                np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": [len(ids) for ids in sequences],
                "ids": [ids.astype("<u4").tobytes() for ids in sequences],
            }
        )
