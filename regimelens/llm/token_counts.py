"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would give other tokens at their edges. Here each document is
encoded once, and every token goes to the section that holds its last character. That rule also
settles tokens that cross a boundary, so the counts of a document add up to its length in tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.encoding import token_encoder


def line_starts(text: str) -> np.ndarray:
    """The start of each line; a line holds its line break."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 10) + 1
    return np.concatenate((np.zeros(1, np.int64), breaks[breaks < len(text)]))


def section_token_counts(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                         sections: Callable[[str], np.ndarray] = line_starts) -> DataFrame:
    """One row per document and section: id, section (from 0), start and n_chars in characters, n_tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``sections`` gives the ascending
    starts of a text's sections, the first one 0. Null and empty texts have one section without
    tokens. Rows that repeat an id are counted each for itself.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(tokenizer)
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["id"], batch["text"]):
                text = text or ""
                starts = sections(text)
                lengths = np.diff(starts, append=len(text))
                counts = np.zeros(len(starts), np.int64)
                for last in encoder.last_characters(text):
                    counts += np.bincount(np.searchsorted(starts, last, "right") - 1, minlength=len(starts))
                ids += [doc] * len(starts)
                found.append(np.stack((np.arange(len(starts)), starts, lengths, counts), axis=1))
            if found:
                table = pd.DataFrame(np.concatenate(found), columns=["section", "start", "n_chars", "n_tokens"])
                table.insert(0, "id", pd.Series(ids, dtype=batch["id"].dtype))
                yield table

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        count, f"id {kind}, section long, start long, n_chars long, n_tokens long").withColumnRenamed("id", id_col)
