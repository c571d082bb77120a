"""Hashed word shingles of whole texts.

Words are runs of characters other than the space and the ASCII controls from tab to carriage
return, with A-Z in lower case. A text is the set of its shingles of ``size`` words; a text with
fewer words has one shingle of all of them, and one without words has none.
"""

from __future__ import annotations

import functools
import re

import numpy as np

from regimelens.llm.encoding import slices

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
# The last character of a word. Other white space than this is part of words, so texts aren't cut there.
_WORD_END = re.compile(r"[^\t-\r ](?=[\t-\r ])")
_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@functools.cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, from running sums over the text."""
    found = []
    for part in slices(text, cut=_WORD_END):
        codes = np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8)
        edges = np.flatnonzero(np.diff(_WORD[codes], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        size = 1 << max(len(codes), 1).bit_length()
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[codes] * _powers(_BASE, size)[:len(codes)])))
        found.append(_mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts]))
    return np.concatenate(found)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The hashes of the text's distinct shingles in ascending order."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    count = max(len(words) - size + 1, 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        total = _mixed(total * _MIX + words[k:k + count])
    total.sort()
    return total[np.flatnonzero(np.diff(total, prepend=total[:1] + np.uint64(1)))]
