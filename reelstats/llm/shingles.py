"""Sets of hashed word shingles, computed for many texts at a time.

Words are the runs of characters other than ASCII white space, with A-Z
lower-cased.  A text's set holds its distinct runs of ``size`` words, or its
whole word sequence if it is shorter; a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np

_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_CHUNK = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[list(_SPACES)] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(_SPACES)] = True
_BASE = 0x9E3779B97F4A7C17
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _CHUNK)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 2**64), _CHUNK)


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of each word of one chunk of bytes."""
    space = _IS_SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    if len(codes) <= _CHUNK:
        powers, inverse = _POWERS[: len(codes)], _INVERSE_POWERS
    else:  # a single word longer than a chunk
        powers, inverse = _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 2**64), len(codes))
    sums = np.add.reduceat(_BYTE_CODES[codes] * powers, starts)
    return mix(sums * inverse[starts]), starts


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and byte offset of every word of UTF-8 ``data``."""
    codes = np.frombuffer(data.lower(), np.uint8)
    hashes, offsets, at = [], [], 0
    while at < len(codes):
        end = min(len(codes), at + _CHUNK)
        if end < len(codes):  # cut at white space, so that no word is split
            gaps = np.flatnonzero(_IS_SPACE[codes[at:end]])
            while not len(gaps) and end < len(codes):
                more = min(len(codes), end + _CHUNK)
                gaps = np.flatnonzero(_IS_SPACE[codes[end:more]]) + (end - at)
                end = more
            if len(gaps) and end < len(codes):
                end = at + int(gaps[-1]) + 1
        found, starts = _hash_words(codes[at:end])
        hashes.append(found)
        offsets.append(starts + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def _combine(words: np.ndarray, size: int) -> np.ndarray:
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _WORD_FACTOR + words[k : k + n]
    return mix(total + np.uint64(size))


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: empty)."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words, offsets = word_hashes(b" ".join(encoded))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    cuts = np.concatenate(([0], np.searchsorted(offsets, ends))).tolist()
    runs = _combine(words, size) if len(words) >= size else words
    sets = []
    for start, end in zip(cuts, cuts[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            sets.append(_combine(words[start:end], end - start))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
