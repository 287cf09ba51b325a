"""Elias-Fano coding of rising numbers, such as the ends of documents in a token file."""

from __future__ import annotations

import numpy as np

#: A sample of the select structure is kept for each so many numbers.
SAMPLED = 256


class EliasFano:
    """``n`` rising numbers below ``bound`` in about ``2 + log2(bound / n)`` bits each.

    The low bits of each number lie packed side by side.  The high bits form a
    bit vector with a one at ``high + i`` for the i-th number; ``samples`` has
    the place of every 256th one, so ``select`` reads a short stretch only.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray | None = None):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = self._ones(self.high)[::SAMPLED].astype(np.uint32) if samples is None else samples

    @classmethod
    def of(cls, numbers, bound: int) -> EliasFano:
        values = np.asarray(numbers, np.int64)
        n = len(values)
        low_bits = max(0, int(bound // max(n, 1)).bit_length() - 1)
        places = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(bits, bitorder="little").tobytes())

    @staticmethod
    def _ones(packed: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(packed, bitorder="little"))

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLED])
        rest, byte = i % SAMPLED, start // 8
        rest += int(np.bitwise_count(self.high[byte] & ((1 << start % 8) - 1)))
        while (ones := int(np.bitwise_count(self.high[byte]))) <= rest:
            rest, byte = rest - ones, byte + 1
        place = byte * 8 + int(self._ones(self.high[byte:byte + 1])[rest])
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i) << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        high = self._ones(self.high)[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return high << self.low_bits | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
