"""Byte-pair encoding and decoding with the vocabulary of a word-based tokenizer file.

Each distinct word is merged once. A segment tree over the ranks of its adjacent pairs has the
leftmost pair of the lowest rank at its root, and a merge changes three leaves, so even a word
of many thousand characters takes time in proportion to its length and the logarithm of it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.encoding import Recent, byte_characters, slices

MAX_WORDS = 400_000
_NO_PAIR = 1 << 62


class WordPieces:
    """Encoder and decoder for a tokenizer file with word ends, a split pattern and lower-cased text.

    Which characters are letters is up to the regex library's version of Unicode, so a character
    assigned only recently can be split otherwise than by a library of another version.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        model = config["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self._special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._tokens = {i: t for t, i in [*vocabulary.items(), *self._special.items()]}
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        self._merges = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)}
        characters = byte_characters()
        self._inner = [vocabulary[c] for c in characters]
        self._last = [vocabulary[c + model["end_of_word_suffix"]] for c in characters]
        self._split = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words = Recent(lambda words: (array("I", self.merge(w)).tobytes() for w in words), MAX_WORDS)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null counts as empty."""
        out = []
        for part in self._cut.split(text or ""):
            if part in self._special:
                out.append(array("I", [self._special[part]]).tobytes())
                continue
            for piece in slices(part):
                # A capital sigma becomes the ordinary small one, at the end of a word too.
                words = self._split.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
                out.append(b"".join(self._words(words)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a space between them, special tokens included."""
        return " ".join(map(self._tokens.__getitem__, array("I", ids)))

    def merge(self, word: str) -> list[int]:
        """The ids of one word, from merging its lowest-ranked pairs."""
        data = word.encode("utf-8", "surrogatepass")
        ids = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        n = len(ids)
        if n == 1:
            return ids
        merges = self._merges
        leaves = 1 << (n - 2).bit_length()
        # A leaf holds rank and position of the pair that starts there, so the smallest is the leftmost of its rank.
        tree = [_NO_PAIR] * (2 * leaves)
        for i in range(n - 1):
            pair = merges.get((ids[i], ids[i + 1]))
            if pair:
                tree[leaves + i] = (pair[0] << 32) + i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def update(i: int) -> None:
            """Puts the pair that starts at symbol i, if there is one, into its leaf and the nodes above."""
            j = after[i]
            pair = merges.get((ids[i], ids[j])) if j < n and ids[i] >= 0 else None
            set_leaf(i, (pair[0] << 32) + i if pair else _NO_PAIR)

        def set_leaf(i: int, value: int) -> None:
            node = leaves + i
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = value if value < other else other
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < _NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            j = after[i]
            ids[i] = merges[ids[i], ids[j]][1]
            ids[j] = -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for start in (j, i, before[i]):
                if 0 <= start < n - 1:
                    update(start)
        return [x for x in ids if x >= 0]


@functools.cache
def word_pieces(path: str) -> WordPieces:
    """One encoder per process, so that tasks that follow one another share the words it has merged."""
    return WordPieces(path)


def encode_and_decode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, ids_sha256 and decoded_sha256, digests of its ids and of the text they decode to."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = word_pieces(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = pieces.encode(text)
                decoded = pieces.decode(ids).encode("utf-8", "surrogatepass")
                rows.append((doc, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
