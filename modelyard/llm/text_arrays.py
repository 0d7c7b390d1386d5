"""NumPy views of one UTF-8 text: word hashes, word n-grams and hashed byte n-grams.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Equal words get equal 64-bit hashes wherever they stand, so counting
equal hashes counts equal words.
"""

from __future__ import annotations

import re

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_WINDOW = 1 << 18
_SPACE_RUN = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITESPACE, np.uint8))
_random = np.random.default_rng(7)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_GRAM_CODES = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for ``n`` positions."""
    if len(_tables[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(max(n, _WINDOW), base, np.uint64)
            factors[0] = 1
            _tables[i] = np.cumprod(factors, dtype=np.uint64)
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _window_words(window: np.ndarray) -> np.ndarray:
    spaces = np.concatenate(([True], _IS_SPACE[window], [True]))
    edges = np.flatnonzero(spaces[1:] != spaces[:-1])
    starts, ends = edges[0::2], edges[1::2]
    powers, inverse = _powers(len(window))
    sums = np.concatenate((
        np.zeros(1, np.uint64),
        np.cumsum(_BYTE_CODES[window] * powers[: len(window)], dtype=np.uint64),
    ))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``data``, in order.

    The text is read in windows that end at white space, so memory follows the number of
    words and not eight numbers per byte.
    """
    found, start = [], 0
    while start < len(data):
        cut = _SPACE_RUN.search(data, start + _WINDOW) if len(data) - start > _WINDOW else None
        end = cut.start() if cut else len(data)
        found.append(_window_words(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` consecutive words; none if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count] * _GRAM_CODES[0]
    for i in range(1, n):
        total += words[i : i + count] * _GRAM_CODES[i]
    return mix(total)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles; a shorter text is one shingle by itself."""
    if 0 < len(words) < n:
        return word_ngrams(words, len(words)) ^ np.uint64(len(words))
    return np.unique(word_ngrams(words, n))


def byte_ngram_counts(data: bytes, n: int, buckets: int) -> np.ndarray:
    """How often each of ``buckets`` (a power of two) hashed byte ``n``-grams occurs.

    The text is counted in windows, so memory doesn't follow its length.
    """
    counts = np.zeros(buckets, np.int64)
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for start in range(0, max(len(data) - n + 1, 0), _WINDOW):
        part = np.frombuffer(data, np.uint8, min(len(data) - start, _WINDOW + n - 1), start)
        m = len(part) - n + 1
        code = part[:m].astype(np.uint32)
        for i in range(1, n):
            code = (code << np.uint32(8)) | part[i : i + m]
        counts += np.bincount((code * np.uint32(2654435769)) >> shift, minlength=buckets)
    return counts
