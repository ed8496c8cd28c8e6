"""Word and shingle hashes of many texts at once, as flat numpy arrays.

A word is a run of letters, digits or non-ASCII characters. Texts are hashed byte by
byte in blocks of bounded size, so one very long text needs no more memory than its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTES[~_IS_WORD] = 0
#: Bytes between words where only white space separates them.
_NOT_SPACE = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 (mod 2 ** 64)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null ``texts`` and the offsets at which each begins, and the end."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, by_space: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each begins and ends (bytes), and the index of each text's first word.

    ``by_space`` takes runs without white space as words.
    """
    data, offsets = buffers(texts)
    of_word, scramble = (_NOT_SPACE, _BYTES_ALL) if by_space else (_IS_WORD, _BYTES)
    inverse = pow(_BASE, -1, 1 << 64)
    hashes, begins, ends = [], [], []
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data) and of_word[data[end - 1]] and not cuts[end]:
            gap = np.flatnonzero(~of_word[data[end:end + BLOCK]] | cuts[end:end + len(data[end:end + BLOCK])])
            end = end + int(gap[0]) if len(gap) else min(len(data), end + BLOCK)
            if len(gap):
                break
        block = data[at:end]
        inside = of_word[block]
        before = np.concatenate(([False], inside[:-1])) & ~cuts[at:end]
        after = np.concatenate((inside[1:], [False])) & ~cuts[at + 1:end + 1]
        b, e = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(scramble[block] * _power(_BASE, len(block)), out=total[1:])
        hashes.append(mix((total[e] - total[b]) * _power(inverse, len(block) + 1)[b]))
        begins.append(b + at)
        ends.append(e + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin = join(begins, np.int64)
    return join(hashes, np.uint64), begin, join(ends, np.int64), np.searchsorted(begin, offsets)


_BYTES_ALL = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words of each text, and the index of each text's first shingle.

    A text with fewer words has one shingle of them all; a text without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    starts = np.concatenate(([0], np.cumsum(counts)))
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + padded[k:k + len(hashes)]
    where = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    out = mix(rolled[where])
    for i in np.flatnonzero((n > 0) & (n < size)):
        value = np.uint64(n[i])
        for h in hashes[first[i]:first[i + 1]]:
            value = np.uint64((int(value) * _BASE + int(h)) % (1 << 64))
        out[starts[i]] = value
    return out, starts


def label_occurrences(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Make repeated values of one text distinct: the k-th occurrence gets a hash of value and k."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = values ^ mix(text + np.uint64(1))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return values
    near = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    at = np.flatnonzero(repeated[near] == keys)
    at = at[np.argsort(keys[at], kind="stable")]
    new = np.concatenate(([True], keys[at][1:] != keys[at][:-1]))
    run = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    out = values.copy()
    later = run > 0
    out[at[later]] = mix(values[at[later]] + run[later].astype(np.uint64) * np.uint64(_BASE))
    return out


def blocks(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``most`` bytes together, one text at least."""
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most)) - 1)
        yield batch.slice(at, end - at)
        at = end
