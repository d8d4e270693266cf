"""Hashes of all runs of consecutive words of a text, and minimum hashes over them."""

from __future__ import annotations

import numpy as np

from pitwall.llm.decontaminate import FOLD

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2^64, kept for later texts."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def folded(text: str | None) -> bytes:
    """The text's words in lower case, a space between; runs of letters, digits and non-ASCII characters."""
    return b" ".join(text.encode().translate(FOLD).split()) if text else b""


def shingles(words: bytes, n: int) -> np.ndarray:
    """Distinct hashes of all runs of n words of a folded text, sorted; of all words if there are fewer."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)))))
    spaces = np.flatnonzero(data == 32)
    begins, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)]))
    begins, ends = begins[: max(1, len(begins) - n + 1)], ends[min(n, len(ends)) - 1 :]
    return np.unique(mix((sums[ends] - sums[begins]) * powers(INVERSE, len(data))[begins]))


def minima(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each odd factor, the least of all hashes when multiplied by it and mixed; hashes may not be empty."""
    out = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k : k + 4096, None] * factors
        out = np.minimum(out, (part ^ (part >> np.uint64(32))).min(axis=0))
    return out
