"""Words and word windows of UTF-8 texts as numpy arrays.

Texts are handled as bytes: every separator is an ASCII byte, so splitting bytes equals splitting code points. Words and
windows are identified by 64-bit hashes of their whole content; a second seed
gives an independent hash of the same window.
"""

from __future__ import annotations

import numpy as np

#: Bytes that belong to words separated by white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words of lower-case letters, digits and non-ASCII characters.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps each byte to itself and A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def to_bytes(text: bytes | None) -> np.ndarray:
    """The bytes of a text that Spark has cast to binary; of null, none."""
    return np.frombuffer(text or b"", dtype=np.uint8)


def spans(data: np.ndarray, of_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of the words, in order."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = of_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


_GOLDEN = 0x9E3779B97F4A7C15
_STEPS = ((np.uint64(30), np.uint64(0xBF58476D1CE4E5B9)), (np.uint64(27), np.uint64(0x94D049BB133111EB)))
_LAST = np.uint64(31)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on every other."""
    z = values + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    for shift, factor in _STEPS:
        z ^= z >> shift
        z *= factor
    z ^= z >> _LAST
    return z


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys, sorted."""
    keys = np.sort(keys)
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return keys[new]


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """The powers of `base` modulo 2**64; the table grows with the longest text seen."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of byte codes, weighted by position, from which any substring's hash follows."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=out[1:])
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sums = prefix_sums(data)
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive bytes; none if there are fewer bytes."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(data)
    return mixed((sums[size:] - sums[:count]) * _power_table(_INVERSE, count))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive words; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    codes = mixed(hashes, seed) if seed else hashes
    total = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        total = total * _BASE + codes[j : j + count]
    return mixed(total, seed)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """A mask over `total` places of those inside a run of `size` that begins at one of `starts`."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, total), -1)
    return np.cumsum(steps[:-1]) > 0
