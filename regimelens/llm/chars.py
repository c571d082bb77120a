"""Texts as arrays of code points, the input of the character models.

Texts are lower-cased and joined into blocks of bounded size, so that one numpy call covers
many short texts and a very long text is worked through piece by piece.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

PIECE_CHARS = 1_000_000
# Working on a block takes many times its size in memory. Longer pieces are blocks of their own.
BLOCK_CHARS = 250_000
_CODE_POINTS = 0x110000
# Thai and Lao, Burmese, Khmer, kana and ideographs, and the rare ideographs.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(_CODE_POINTS)), bool, _CODE_POINTS)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of at most ``size`` characters, cut after a space where there is one."""
    at = 0
    while len(text) - at > size:
        cut = text.rfind(" ", at, at + size) + 1 or at + size
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


def blocks(texts: Sequence[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (code points, row of each piece, start of each piece); non-letters are 0.

    Every piece ends with a 0, so no word reaches into the next text. Null counts as empty.
    """
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for piece in pieces(text or ""):
            if held and held + len(piece) > size:
                yield _block(rows, parts)
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(piece)
            held += len(piece) + 1
    if rows:
        yield _block(rows, parts)


def _block(rows: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = [p.lower() for p in parts]
    codes = np.frombuffer(("\0".join(low) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, low), np.int64, len(low)) + 1
    return np.where(_letters()[codes], codes, 0), np.array(rows), np.cumsum(lengths) - lengths


def ngram_hashes(codes: np.ndarray, longest: int) -> np.ndarray:
    """Hashes of the n-grams of 1 to ``longest`` characters that end at each letter, one row per length.

    Characters before the start of the word count as its start mark, so no n-gram holds letters
    of two words.
    """
    letters = np.flatnonzero(codes)
    inside = np.ones(len(letters), bool)
    total = np.zeros(len(letters), np.uint64)
    out = np.empty((longest, len(letters)), np.uint64)
    for back in range(longest):
        # Position -1 wraps to the last code, which is always the 0 that ends the block.
        char = codes[np.maximum(letters - back, -1)]
        inside &= char != 0
        total = mixed(total, np.where(inside, char, 0))
        out[back] = total
    return out


def word_pieces(codes: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of a word starts, and a hash of its letters.

    Words are cut into pieces of ``letters`` letters from their start, the last one may be shorter. In
    scripts that write no spaces each letter is a piece.
    """
    at = np.flatnonzero(codes)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    letter = codes[at]
    first = np.diff(at, prepend=-2) != 1
    place = at - at[first][np.cumsum(first) - 1]
    alone = np.zeros(len(at), bool)
    for low, high in _UNSPACED:
        alone |= (letter >= low) & (letter <= high)
    starts = np.flatnonzero((place % letters == 0) | alone | np.concatenate((np.zeros(1, bool), alone[:-1])))
    inside = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    hashes = mixed(mixed(inside.astype(np.uint64) << np.uint64(32), letter), np.zeros(1, np.uint64))
    return at[starts], np.add.reduceat(hashes, starts)


def mixed(total: np.ndarray, char: np.ndarray) -> np.ndarray:
    """Hashes so far, carried on with one more value each."""
    total = (total ^ (char.astype(np.uint64) + np.uint64(1))) * _MIX
    return total ^ (total >> np.uint64(29))
