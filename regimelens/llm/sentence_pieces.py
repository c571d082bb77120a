"""Encoding and decoding with a SentencePiece model, each distinct word segmented once.

The model marks white space with a character of its own, and no piece goes on into the next
mark. So a text falls into marked words that are segmented independently of one another. A
task keeps a table of the marked words it has met, segments only new ones with the library, and
puts the ids of a text together by looking up its words in order.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from regimelens.llm.encoding import Recent

MARK = "▁"
MAX_WORDS = 150_000
# So many texts are held in encoded form at once.
SLICE_ROWS = 500
# Longer words are rare, so they are segmented each time instead of filling the table.
MAX_WORD_CHARS = 64


class PieceTable:
    """Encoder and decoder for a model that marks words at their start and leaves texts as they are.

    Raises ValueError for a model with a piece that spans a mark inside it, since its words can't
    be segmented apart.
    """

    def __init__(self, path: str):
        self._library = SentencePieceProcessor(model_file=path)
        pieces = [self._library.id_to_piece(i) for i in range(self._library.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError(f"{path} has pieces that reach over white space")
        self._mark = [self._library.piece_to_id(MARK)]
        self._bytes = [self._surface(i, p) for i, p in enumerate(pieces)]
        self._special = np.array([b is None for b in self._bytes])
        self._end = np.array([self._library.eos_id()], np.int32)
        # A word is a run of marks with what follows it; a space in the text is a mark, too.
        self._words = re.compile(f"[ {MARK}]+[^ {MARK}]*")
        self._table = Recent(self._segment, MAX_WORDS)

    def _surface(self, i: int, piece: str) -> bytes | None:
        """What a piece decodes to, or None if that depends on its place."""
        if self._library.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self._library.is_control(i) or self._library.is_unknown(i):
            return None
        return piece.replace(MARK, " ").encode()

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        # The library puts a mark of its own before each text, so the word's first one is left out.
        for word, ids in zip(words, self._library.encode([w[1:] for w in words], num_threads=1)):
            yield np.array(ids if len(word) > 1 else self._mark, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, then the end id; null counts as empty."""
        if not text:
            return self._end
        words = self._words.findall(MARK + text)
        long = {i: w for i, w in enumerate(words) if len(w) > MAX_WORD_CHARS}
        for i in long:
            words[i] = MARK
        ids = self._table(words)
        for i, found in zip(long, self._segment(list(long.values()))):
            ids[i] = found
        return np.concatenate((np.frombuffer(b"".join(ids), np.int32), self._end))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the mark that the encoder puts first and the end id leave no trace."""
        ids = np.asarray(ids, np.int64)
        inner = ids[:-1] if len(ids) and ids[-1] == self._end[0] else ids
        if not self._special[inner].any():
            try:
                text = b"".join(map(self._bytes.__getitem__, inner.tolist())).decode()
                return text[1:] if len(inner) and self._library.id_to_piece(int(inner[0])).startswith(MARK) else text
            except UnicodeDecodeError:  # byte pieces that don't make up whole characters
                pass
        return self._library.decode(ids.tolist())


@functools.cache
def piece_table(path: str) -> PieceTable:
    """One table per process, so that tasks that follow one another share the words it holds."""
    return PieceTable(path)


def encode_pieces(documents: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                  decoded: bool = False) -> DataFrame:
    """Per document: its id and ``ids``, those of its whole text and the end id.

    With ``decoded``, a column of that name has the text that the ids decode to, from the same pass.
    A null or empty text has the end id alone. Rows that repeat an id are encoded each; other
    columns are left out.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = piece_table(model)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[at:at + SLICE_ROWS]
                out = pd.DataFrame({"id": part["id"], "ids": [table.encode(t) for t in part["text"]]}, part.index)
                yield out.assign(decoded=[table.decode(ids) for ids in out["ids"]]) if decoded else out

    kind = f"id {documents.schema[id_col].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        encode, kind).withColumnRenamed("id", id_col)


def piece_decoder(model: str) -> Callable[[Column | str], Column]:
    """A column function that turns arrays of ids back into text; null and empty arrays give an empty text."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(model)
        for batch in batches:
            yield pd.Series(["" if ids is None else table.decode(ids) for ids in batch], dtype=object)

    return decode
