"""Sorted integers in Elias-Fano form, searched for many values at once.

The low bits of each value lie in a plain array. The high bits are counts
written in unary: a one for every value, a zero to step to the next high part.
A directory of zeros finds where a high part begins, and a binary search over
the low bits of the few values there finds the successor of a value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parlor.llm.files import mapped_array, save_array

U = np.uint64
LOW_BITS = {1: 8, 2: 16, 4: 32, 8: 56}  # by the bytes that hold them


def _low(offsets: np.ndarray, width: int) -> np.ndarray:
    return (offsets & U((1 << LOW_BITS[width]) - 1)).astype(f"u{width}")


def lower_bound(held: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position of the first member of `held` not below each value, between its `start` and `end`."""
    start, end = start.copy(), end.copy()
    open_ = np.flatnonzero(start < end)
    while len(open_):
        low, high = start[open_], end[open_]
        middle = (low + high) // 2
        less = held[middle] < values[open_]
        start[open_], end[open_] = np.where(less, middle + 1, low), np.where(less, high, middle)
        open_ = open_[start[open_] < end[open_]]
    return start


@dataclass(frozen=True)
class Unary:
    """Sorted small numbers: a one for every member, a zero to step to the next number."""

    size: int
    bits: np.ndarray
    zeros: np.ndarray  # zeros before each 64-bit word of `bits`

    @classmethod
    def of(cls, numbers: np.ndarray) -> Unary:
        ones = np.zeros((int(numbers[-1]) + len(numbers)) // 64 * 64 + 64, np.uint8)
        ones[numbers + np.arange(len(numbers))] = 1
        bits = np.packbits(ones, bitorder="little").view(U)
        zeros = np.cumsum(64 - np.bitwise_count(bits), dtype=np.int64)
        return cls(len(numbers), bits, np.r_[0, zeros[:-1]].astype(np.uint32))

    def save(self, folder: str) -> list[str]:
        return [save_array(folder, part) for part in (self.bits, self.zeros)]

    @classmethod
    def mapped(cls, size: int, files: list[str]) -> Unary:
        return cls(size, *map(mapped_array, files))

    def numbers(self) -> np.ndarray:
        """All members in order."""
        return np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little")) - np.arange(self.size)

    def begin(self, numbers: np.ndarray) -> np.ndarray:
        """How many members are smaller than each number."""
        numbers = np.minimum(numbers, 64 * len(self.bits) - self.size)
        word = np.searchsorted(self.zeros, numbers.astype(np.uint32), "left") - 1
        word = np.maximum(word, 0)
        left = numbers - self.zeros[word].astype(np.int64)  # zeros to pass within the word
        bits = ~self.bits[word]
        at = np.zeros(len(numbers), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits >> at.astype(U) & U((1 << step) - 1)).astype(np.int64)
            skip = low < left
            at += np.where(skip, step, 0)
            left -= np.where(skip, low, 0)
        return np.where(numbers > 0, word * 64 + at + 1 - numbers, 0)


@dataclass(frozen=True)
class EliasFano:
    first: int
    size: int
    low: np.ndarray
    high: Unary

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """From sorted, distinct int64 values, at least one."""
        offsets = values.view(U) - U(values[0:1].view(U)[0])
        reach = int(offsets[-1])
        size = {width: 8 * width * len(values) + 1.5 * (len(values) + (reach >> bits)) for width, bits in LOW_BITS.items()}
        width = min(size, key=size.get)
        high = (offsets >> U(LOW_BITS[width])).astype(np.int64)
        return cls(int(values[0]), len(values), _low(offsets, width), Unary.of(high))

    def save(self, folder: str) -> list[str]:
        return [save_array(folder, self.low), *self.high.save(folder)]

    @classmethod
    def mapped(cls, first: int, size: int, files: list[str]) -> EliasFano:
        return cls(first, size, mapped_array(files[0]), Unary.mapped(size, files[1:]))

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first member not below each value, and whether it is the value itself."""
        below = values < self.first
        offsets = np.where(below, 0, values).view(U) - np.where(below, 0, self.first).astype(np.int64).view(U)
        bits = LOW_BITS[self.low.itemsize]
        high = np.minimum(offsets >> U(bits), U(2**62)).astype(np.int64)
        low = _low(offsets, self.low.itemsize)
        last = self.high.begin(high + 1)
        start = lower_bound(self.low, low, self.high.begin(high), last)
        found = (start < last) & (self.low[np.minimum(start, self.size - 1)] == low)
        return start, found & ~below
