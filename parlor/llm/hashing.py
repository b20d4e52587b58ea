"""64-bit hashes of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
WORDS_AT_ONCE = 1 << 17
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64."""
    if len(_powers.get(base, ())) < size:
        factors = np.full(max(size, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def run_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from `starts` to `ends`, equal for equal bytes wherever they lie."""
    if not len(starts):
        return np.empty(0, np.int64)
    codes = BYTE_CODES[np.frombuffer(text, np.uint8)]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(BASE, len(codes))[:len(codes)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power_table(pow(BASE, -1, 2**64), len(codes))[starts]
    return (found ^ found >> np.uint64(32)).view(np.int64)


class Words:
    """The words of a text, joined by single spaces, with the hashes of runs of words."""

    def __init__(self, text: bytes | None):
        self.text = b" ".join((text or b"").split())
        gaps = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32)
        self.starts = np.r_[0, gaps + 1] if self.text else np.empty(0, np.int64)
        self.ends = np.r_[gaps, len(self.text)] if self.text else self.starts

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of `length` words that begin at the sorted word numbers `at`."""
        found = []
        for low in range(0, len(self), WORDS_AT_ONCE):  # bounds the memory that a very long text takes
            part = at[np.searchsorted(at, low):np.searchsorted(at, low + WORDS_AT_ONCE)]
            if len(part):
                first, last = self.starts[part[0]], self.ends[part[-1] + length - 1]
                found.append(run_hashes(self.text[first:last], self.starts[part] - first,
                                        self.ends[part + length - 1] - first))
        return np.concatenate(found) if found else np.empty(0, np.int64)
