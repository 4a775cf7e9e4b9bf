"""64-bit codes of words and of runs of words, computed with whole-array steps.

A word is a run of bytes other than ASCII white space.  Its code depends on
its bytes alone, so equal words have equal codes in every task and text.
"""

from __future__ import annotations

import numpy as np

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 16)
        _powers = np.full(size, _BASE, dtype=np.uint64)
        _inverse_powers = np.full(size, _INVERSE, dtype=np.uint64)
        _powers[0] = _inverse_powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverse_powers, out=_inverse_powers)
    return _powers[:n], _inverse_powers[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the differences between codes over all of their bits."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _block_codes(block: bytes) -> np.ndarray:
    data = np.frombuffer(block, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_codes(text: bytes) -> np.ndarray:
    """The code of each word of ``text``, in order, as unsigned 64-bit numbers."""
    if len(text) <= _BLOCK:
        return _block_codes(text)
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + _BLOCK)
        while end < len(text) and not _WHITE[text[end]]:
            end += 1
        parts.append(_block_codes(text[at:end]))
        at = end
    return np.concatenate(parts)


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of each run of ``length`` consecutive words; none if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    runs = codes[:n].copy()
    for i in range(1, length):
        runs *= np.uint64(_BASE)
        runs += codes[i : i + n]
    return mix(runs)


def signed(codes: np.ndarray) -> np.ndarray:
    """The same 64 bits as a column of Spark's bigint."""
    return codes.view(np.int64)
