"""Fast encoding with the vocabulary of a byte-level BPE tokenizer file.

The file is one of the tokenizers library. Its merges are in order of their ids, so tiktoken
gives the same ids from the same vocabulary, at several times the speed.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Unicode's white space, as the split pattern of these tokenizers sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(rf"[^{SPACE}](?=[{SPACE}])")
SLICE_CHARS = 1_000_000
# How byte-level tokenizers split a text into words before they merge.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else the next one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printed else chr(next(others)) for b in range(256)]


def slices(text: str, size: int = SLICE_CHARS, cut: re.Pattern = _CUT) -> Iterator[str]:
    """The text in slices of about ``size`` characters, cut only after a match of ``cut``.

    By default that is between a character and white space.
    """
    at = 0
    while len(text) - at > size and (found := cut.search(text, at + size)):
        yield text[at:found.end()]
        at = found.end()
    yield text[at:] if at else text


class Recent:
    """Values by text, computed once while they are in use; at most about twice ``size`` are held."""

    def __init__(self, compute: Callable[[list[str]], Iterable], size: int):
        self._compute, self._size = compute, size
        self._new: dict[str, object] = {}
        self._old: dict[str, object] = {}

    def __call__(self, keys: list[str]) -> list:
        missing = set(keys).difference(self._new)
        if missing:
            if len(self._new) + len(missing) > self._size:
                self._old, self._new = self._new, {}
                missing = set(keys)
            # Unlike a difference, an intersection with a dict would walk through the whole dict.
            fresh = missing.difference(self._old)
            self._new.update((k, self._old[k]) for k in missing - fresh)
            fresh = list(fresh)
            self._new.update(zip(fresh, self._compute(fresh)))
        return list(map(self._new.__getitem__, keys))


class TokenEncoder:
    """Encodes texts whole; no special tokens are added, but those that a text spells out count as such."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in config["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._library = functools.cache(lambda: Tokenizer.from_file(path))
        self.size = self._encoding.n_vocab
        self._lengths = np.zeros(self.size, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._lengths[i] = len(token)

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; null counts as empty."""
        return np.concatenate([self._ids(part) for part in slices(text or "")])

    def _ids(self, part: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False)
        except ValueError:
            # tiktoken can't split very long runs of white space; the tokenizers library can.
            tokenizer = self._library()
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(tokenizer.encode(part, add_special_tokens=False).ids, "<u4")

    def last_characters(self, text: str) -> Iterator[np.ndarray]:
        """The position of the last character that each token has a byte of, slice by slice."""
        base = 0
        for part in slices(text):
            codes = np.frombuffer(part.encode("utf-8"), np.uint8)
            # Every byte but those that continue a character starts one.
            character = np.cumsum((codes & 0xC0) != 0x80) - 1
            yield base + character[np.cumsum(self._lengths[self._ids(part)]) - 1]
            base += len(part)


@functools.cache
def token_encoder(path: str) -> TokenEncoder:
    """One encoder per process, so that tasks that follow one another load the file once."""
    return TokenEncoder(path)
