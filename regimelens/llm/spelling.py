"""Groups spelling variants: words one letter apart, the rare ones under the common one.

For each word of the vocabulary its edits are generated as hashes and looked up in Bloom filters, one for
each word length, which are broadcast. Only edits that a filter holds are shuffled, to be joined
with the vocabulary; that join and an exact comparison remove what the filters let through by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.session import run_folder

# The filters take 24 bits a word, up to 16 MB in all; beyond that more edits pass, with the same results.
BITS_PER_WORD = 24
MAX_BLOCKS = 1 << 21
_BITS_SET = 5
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = (bytes(range(first, first + 26)).decode() for first in b"Aa")


def letter_runs(documents: DataFrame, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each run of at least ``least`` Latin letters in each whole text, as (id, word), with A-Z in lower case.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF. Null texts have no runs.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return documents.select(F.col(id_col), F.explode(runs).alias("word")).withColumn(
        "word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word")))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has a row for each occurrence, in the column ``word``; nulls and other columns are ignored. Words
    with fewer than ``least_letters`` characters or ``least_count`` occurrences (n) are left out. Two
    words are near if one inserted, deleted or replaced character tells them apart. A word's form is its most
    frequent near word (of equally frequent ones the first in code-point order) if that is at least
    ``ratio`` (2 or more) times as frequent, else null; its root is where following the forms ends.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = keep(counted.filter(F.col("n") >= least_count).mapInPandas(
        _with_keys, "word string, n long, letters int, key long"), "vocabulary")

    sizes = vocabulary.groupBy("letters").agg(F.count("*").alias("n")).toPandas()
    filters = _filters(vocabulary, dict(zip(sizes["letters"].tolist(), sizes["n"].tolist())))
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(
        F.explode(F.split("word", "")).alias("letter")).filter("letter != ''").distinct().collect()), np.uint64)
    shared = spark.sparkContext.broadcast((filters, alphabet))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters, alphabet = shared.value
        for batch in batches:
            for own, codes in _by_length(batch["word"]):
                keys = batch["key"].to_numpy()[own]
                for row, hashes in _smaller_edits(codes, alphabet, filters):
                    yield pd.DataFrame({"key": keys[row], "near": hashes.view(np.int64)})

    passed = vocabulary.mapInPandas(probe, "key long, near long").distinct()
    found = passed.join(vocabulary.select(F.col("key").alias("near")), "near", "left_semi")
    sides = [vocabulary.select(F.col("key").alias(key), F.col("word").alias(word), F.col("n").alias(f"{word}_n"))
             for key, word in (("key", "a"), ("near", "b"))]
    near = keep(found.join(sides[0], "key").join(sides[1], "near").filter(F.levenshtein("a", "b", 1) == 1).select(
        "a", "a_n", "b", "b_n").distinct(), "near")

    both = near.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).union(
        near.select("b", "a", "a_n"))
    grouped = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    enough = -F.col("best.less") >= F.col("n") * ratio
    formed = keep(vocabulary.join(grouped, "word", "left").select(
        "word", F.when(enough, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "forms")

    # Each pass doubles how far a word looks ahead. Forms are ever more frequent, so chains are short.
    roots, step = formed.filter("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots_{step}")
        step += 1
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points (words by letters) of the words of each length."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        text = "".join(words.iloc[own]).encode("utf-32-le", "surrogatepass")
        yield own, np.frombuffer(text, np.uint32).reshape(len(own), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each word's length and its key, a hash from the sum of its code points times powers of a base."""
    for batch in batches:
        for own, codes in _by_length(batch["word"]):
            keys = _mixed((codes * _powers(codes.shape[1])).sum(axis=1))
            yield batch.iloc[own].assign(letters=np.int32(codes.shape[1]), key=keys.view(np.int64))


class _Filter:
    """A Bloom filter whose words set all their bits within one block of 64."""

    def __init__(self, blocks: int):
        self.blocks = np.zeros(blocks, np.uint64)

    def place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key and the bits that it sets there."""
        bits = np.zeros(len(keys), np.uint64)
        for k in range(_BITS_SET):
            bits |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
        return ((keys >> np.uint64(32)) * np.uint64(len(self.blocks))) >> np.uint64(32), bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        block, bits = self.place(keys)
        return self.blocks[block] & bits == bits


def _filters(vocabulary: DataFrame, sizes: dict[int, int]) -> dict[int, _Filter]:
    """A filter of the words of each length; their blocks are put together in Spark."""
    wanted = {length: n * BITS_PER_WORD // 64 + 1 for length, n in sizes.items()}
    share = min(1.0, MAX_BLOCKS / max(sum(wanted.values()), 1))
    filters = {length: _Filter(max(1, int(n * share))) for length, n in wanted.items()}
    counts = {length: len(f.blocks) for length, f in filters.items()}

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, keys in batch.groupby("letters")["key"]:
                block, bits = _Filter(counts[length]).place(keys.to_numpy().view(np.uint64))
                yield pd.DataFrame({"letters": np.int32(length), "block": block.view(np.int64), "bits": bits.view(np.int64)})

    blocks = vocabulary.select("letters", "key").mapInPandas(bits, "letters int, block long, bits long").groupBy(
        "letters", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    for length, part in blocks.groupby("letters"):
        filters[length].blocks[part["block"]] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _smaller_edits(codes: np.ndarray, alphabet: np.ndarray, filters: dict[int, _Filter]
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of the edits that the filters hold: a letter left out, or replaced by a later one.

    That finds every pair of near words from one of its two sides.
    """
    length = codes.shape[1]
    powers = _powers(length)
    terms = codes * powers
    whole = terms.sum(axis=1)
    before = np.zeros(len(codes), np.uint64)
    same, shorter = filters[length], filters.get(length - 1)
    for i in range(length):
        later = alphabet[None, :] > codes[:, i, None]
        row, letter = np.nonzero(later)
        keys = _mixed(whole[row] + (alphabet[letter] - codes[row, i]) * powers[i])
        held = same.holds(keys)
        yield row[held], keys[held]
        if shorter is not None:
            # The letters after the one left out move one place forward.
            keys = _mixed(before + (whole - before - terms[:, i]) * _BASE_INVERSE)
            held = shorter.holds(keys)
            yield np.flatnonzero(held), keys[held]
        before = before + terms[:, i]
