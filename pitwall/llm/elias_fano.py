"""Elias-Fano coding: a non-decreasing sequence in near-minimal space, with access to any element."""

from __future__ import annotations

import struct

import numpy as np

#: Every so many elements, the place of their bit is kept, so that select reads a short stretch only.
SAMPLE = 256
HEAD = struct.Struct("<qqqB")


def pack(values: np.ndarray) -> bytes:
    """Code a non-decreasing sequence of 64-bit integers; may be empty."""
    n = len(values)
    least = int(values[0]) if n else 0
    rest = (np.asarray(values, np.int64) - least).astype(np.uint64)
    universe = int(rest[-1]) + 1 if n else 0
    width = max(0, (universe // n).bit_length() - 1) if n else 0
    low = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return b"".join((
        HEAD.pack(n, least, len(high), width),
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        ones[::SAMPLE].astype("<i8").tobytes(),
        np.packbits(high, bitorder="little").tobytes(),
    ))


class EliasFano:
    """Reads a coded sequence without unpacking it; size is the number of bytes it takes."""

    def __init__(self, data: bytes):
        self.n, self.least, bits, self.width = HEAD.unpack_from(data)
        low_bytes, samples, high_bytes = -(-self.n * self.width // 8), -(-self.n // SAMPLE), -(-bits // 8)
        at = HEAD.size
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.samples = np.frombuffer(data, "<i8", samples, at + low_bytes)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes + 8 * samples)
        self.size = at + low_bytes + 8 * samples + high_bytes

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, k: int) -> int:
        """The k-th element: the place of the k-th set bit gives its high part."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        place = int(self.samples[k // SAMPLE])
        left, byte = k % SAMPLE, place // 8
        if left:
            left += int(self.high[byte] & ((1 << place % 8) - 1)).bit_count()
            while (ones := int(self.high[byte]).bit_count()) <= left:
                left, byte = left - ones, byte + 1
            place = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left])
        bits = range(k * self.width, (k + 1) * self.width)
        low = sum((int(self.low[b // 8]) >> b % 8 & 1) << j for j, b in enumerate(bits))
        return self.least + ((place - k) << self.width | low)

    def values(self) -> np.ndarray:
        """All elements at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        low = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1) if self.width else 0
        return self.least + (high.astype(np.int64) << self.width) + low
