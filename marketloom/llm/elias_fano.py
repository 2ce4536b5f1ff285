"""Elias-Fano encoding of non-decreasing integers, with a select directory (Vigna, 2013)."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SELECT_STRIDE = 256

_HEADER_FORMAT = "<IBI"
_POSITION_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``n`` values up to ``u``, stored in just over ``2 + log2(u / n)`` bits each.

    ``low`` packs the lowest ``low_bits`` bits of each value. For value ``i``, ``high`` has a set
    bit at ``i`` plus the value's upper bits. ``directory`` stores the position of every 256th set
    bit, so any other can be found with a short scan.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode up to 2**30 unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        bit_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            count
        )
        high = np.zeros((max_value >> low_bits) + count, np.uint8)
        high[bit_positions] = 1
        directory = bit_positions[::SELECT_STRIDE].astype(_POSITION_DTYPE)
        return cls(
            count, low_bits, _pack_bits(low.ravel()), _pack_bits(high), directory
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence in the format produced by :meth:`to_bytes`."""
        count, low_bits, high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        directory = stream.read(-(-count // SELECT_STRIDE) * _POSITION_DTYPE.itemsize)
        return cls(
            count, low_bits, low, high, np.frombuffer(directory, _POSITION_DTYPE)
        )

    def to_bytes(self) -> bytes:
        """Serialize as a 9-byte header followed by the low bits, high bits and directory."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.high))
        return b"".join((header, self.low, self.high, self.directory))

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, skipping earlier blocks."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        start_block, block_offset = divmod(start, SELECT_STRIDE)
        stop_block = -(-stop // SELECT_STRIDE)
        start_bit = int(self.directory[start_block])
        stop_bit = (
            self.directory[stop_block]
            if stop_block < len(self.directory)
            else 8 * len(self.high)
        )
        bit_positions = np.flatnonzero(
            _unpack_bits(self.high, start_bit, int(stop_bit))
        )[block_offset:][: stop - start]
        high = (bit_positions + start_bit - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self.low, start * self.low_bits, stop * self.low_bits)
        bit_weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (
            high << np.uint64(self.low_bits) | low.reshape(len(high), -1) @ bit_weights
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]
