"""TFRecord-compatible framing for length-delimited records with masked checksums.

A frame consists of the payload length (8 bytes), the length checksum (4 bytes), the payload, and the
payload checksum (4 bytes), all little-endian. Masking keeps a CRC effective on data that contains
embedded CRCs.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import cache
from typing import BinaryIO

import numpy as np

from viewledger.llm import arrays

# The reflected Castagnoli polynomial, and the constant that the format adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")
_CHUNK_BYTES = 64


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or does not match its checksum or index."""


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    return [
        _pack_header(len(payload)) + payload + _FOOTER.pack(checksum)
        for payload, checksum in zip(payloads, masked_checksums(payloads))
    ]


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Return the payload of each frame after validating its length and both checksums."""
    payloads = [frame[_HEADER.size : -_FOOTER.size] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return payloads


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """Yield frames from a stream, verifying each length checksum before reading the payload."""
    while header := stream.read(_HEADER.size):
        length = int.from_bytes(header[:8], "little")
        if header != _pack_header(length):
            raise CorruptRecordError("a record's length does not match its checksum")
        yield header + stream.read(length + _FOOTER.size)


def masked_checksums(messages: Sequence[bytes]) -> list[int]:
    """Return each message's CRC-32C, masked by rotating right 15 bits and adding a constant."""
    crcs = crc32c(messages)
    return ((crcs >> 15 | crcs << 17) + _MASK_DELTA).tolist()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    CRCs are linear, so all chunks of all messages are processed in one vectorized pass. Each chunk's
    CRC is then advanced past the bytes that follow it, and the results are XORed per message.
    """
    lengths = np.array([len(message) for message in messages], np.int64)
    chunk_counts = lengths // _CHUNK_BYTES + 1
    bounds = arrays.lengths_to_offsets(chunk_counts)
    padded = b"".join(
        message.rjust(size, b"\0")
        for message, size in zip(messages, chunk_counts * _CHUNK_BYTES)
    )
    registers = np.zeros(bounds[-1], np.uint32)
    for table, column in zip(
        _chunk_tables(), np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_BYTES).T
    ):
        registers ^= table.take(column)
    chunks_after = np.repeat(bounds[1:], chunk_counts) - np.arange(1, bounds[-1] + 1)
    raw_crcs = np.bitwise_xor.reduceat(
        _advance_crc(registers, chunks_after * _CHUNK_BYTES), bounds[:-1]
    )
    return ~(
        raw_crcs ^ _advance_crc(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _pack_header(length: int) -> bytes:
    page, offset = divmod(length, 256)
    return _HEADER.pack(length, _length_checksums(page)[offset])


@cache
def _length_checksums(page: int) -> list[int]:
    return masked_checksums(
        [(256 * page + offset).to_bytes(8, "little") for offset in range(256)]
    )


@cache
def _chunk_tables() -> list[np.ndarray]:
    byte_values = np.arange(256, dtype=np.uint32)
    return [
        _advance_crc(byte_values, np.full(256, _CHUNK_BYTES - offset))
        for offset in range(_CHUNK_BYTES)
    ]


def _advance_crc(registers: np.ndarray, zero_bytes: np.ndarray) -> np.ndarray:
    advanced = registers.copy()
    for power in range(int(zero_bytes.max(initial=0)).bit_length()):
        active_idx = np.flatnonzero(zero_bytes >> power & 1)
        advanced[active_idx] = _skip_zero_bytes(advanced[active_idx], power)
    return advanced


def _skip_zero_bytes(registers: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC registers advanced by 2 ** power zero bytes."""
    partial_crcs = [
        table[registers >> 8 * byte_idx & 0xFF]
        for byte_idx, table in enumerate(_skip_tables(power))
    ]
    return np.bitwise_xor.reduce(partial_crcs)


@cache
def _skip_tables(power: int) -> np.ndarray:
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    if power:
        return _skip_zero_bytes(_skip_zero_bytes(registers, power - 1), power - 1)
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    return registers
