"""Vectorised 64-bit hashes of words, word windows and byte ranges.

All sums wrap modulo 2**64, so a hash depends on nothing but its bytes and is
the same on every machine.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
# 0: white space, 1: punctuation, 2: letters, digits and all that is not ASCII.
_KIND = np.array([0 if b in WHITE_SPACE else 2 if b > 127 or chr(b).isalnum() else 1 for b in range(256)], np.int8)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, length: int) -> np.ndarray:
    """``base ** 0 .. base ** (length - 1)``; up to one chunk is kept."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        have = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if length <= CHUNK_BYTES + 1:
            _powers[base] = have
    return have[:length]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over each beginning of ``data``, for ``hashes_between``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of each byte range from a start to its end, wherever it stands."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hashes_between(running_sums(data), starts, ends)


def _chunks(text: bytes):
    """Cut long texts between words, so working memory stays bounded."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        end = start + CHUNK_BYTES
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word, in order; words are divided by ASCII white space."""
    found = []
    for chunk in _chunks(text):
        data = np.frombuffer(chunk, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[data]
        edges = np.diff(inside)
        found.append(range_hashes(data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def token_hashes(text: bytes) -> np.ndarray:
    """Like ``word_hashes``, but runs of punctuation are tokens of their own."""
    found = []
    for chunk in _chunks(text):
        data = np.frombuffer(chunk, np.uint8)
        kinds = _KIND[data]
        edges = np.flatnonzero(np.diff(kinds, prepend=-1, append=-1))
        inside = kinds[edges[:-1]] > 0
        found.append(range_hashes(data, edges[:-1][inside], edges[1:][inside]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring items."""
    count = len(items) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    if count > 0:
        for k in range(width):
            total = total * np.uint64(_MULTIPLIER) + items[k : k + count]
    return mix(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, ASCII case folded.

    A text with fewer words than ``width`` has one shingle of all its words; a
    text without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    if 0 < len(words) < width:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, width))
