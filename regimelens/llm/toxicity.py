"""Toxicity scores from two class-conditional Kneser-Ney models of word pieces.

Texts are read as pieces of up to six letters, so that inflected forms share their counts, each piece
given the one before it. Each class has an interpolated Kneser-Ney model: a pair of pieces counts
the different pieces it follows and a single piece the different pieces before it, which copied texts don't
raise. What the discounts free goes from pairs to single pieces, and from those to a distribution
that both classes share, the share of all documents that hold each piece. So a rare expression is
about as likely under either model.

Most of a toxic text is ordinary. Its model therefore draws a small share of its pieces from the toxic class and
the others from the ordinary one, and a text's evidence is the difference of its two log-likelihoods per piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm import chars
from regimelens.llm.samples import bounded_sample
from regimelens.session import bound_text_batches

PIECE_LETTERS = 6
DISCOUNT = 2.0
# How many more pairs each piece is taken to have been followed by, spread as single pieces are.
PRIOR_PAIRS = 1000.0
# Share of a toxic text's pieces that come from the toxic model.
TOXIC_SHARE = 0.003
# Evidence per piece (in nats) from which a text is called toxic, and how fast the score rises there.
THRESHOLD = 0.0013
STEEPNESS = 2000.0
CUTOFF = 0.7
ROWS_PER_CLASS = 10_000
_START, _NONE = 0, -1


def toxicity_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> pd.DataFrame:
    """How many times likelier expressions are in toxic texts, as (previous, piece, ratio).

    Where ``previous`` is -1 the ratio is that of the piece after any other one, where ``piece`` is -1 it is
    a factor for whatever else follows the previous one, and where both are it is that of all pieces without
    a row, which only the shared distribution knows.

    ``labels`` holds the rows to learn from; null labels are ignored. At most about ``rows_per_class``
    rows of each class are read, which bounds the result; the shared distribution covers all
    documents. Without rows of both classes the model is empty.
    """
    bound_text_batches(documents.sparkSession)
    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    known = bounded_sample(known, "_label", "_id", rows_per_class)
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The sample is bounded, so its ids go to the documents and no text is shuffled. One
    # shuffle by pair serves both steps of counting.
    pairs = (
        texts.join(F.broadcast(known), "_id").select("text", "_label")
        .mapInPandas(_followed_pairs, "previous long, piece long, before int, label int")
        .repartition("previous", "piece").distinct()
        .groupBy("previous", "piece").agg(*[F.sum((F.col("label") == c).cast("double")).alias(f"n{c}") for c in (0, 1)])
        .persist()
    )
    shared = texts.select("text").mapInPandas(_document_counts, "piece long, n long").groupBy("piece").agg(
        F.sum("n").alias("n")).persist()
    try:
        pieces = pairs.groupBy("piece").agg(
            *[F.sum((F.col(f"n{c}") > 0).cast("double")).alias(f"n{c}") for c in (0, 1)])
        total = pieces.agg(*_totals()).first()
        if not total["all0"] or not total["all1"]:
            return pd.DataFrame({"previous": [], "piece": [], "ratio": []}, dtype="float64")
        free = [total[f"free{c}"] / total[f"all{c}"] for c in (0, 1)]
        share = F.col("n") / shared.agg(F.sum("n")).first()[0]
        pieces = pieces.join(shared, "piece").select(
            "piece", F.greatest("n0", "n1").alias("most"),
            *[(_kept(f"n{c}") / total[f"all{c}"] + free[c] * share).alias(f"p{c}") for c in (0, 1)])
        contexts = pairs.groupBy("previous").agg(*_totals()).select(
            "previous", *[(F.col(f"all{c}") + PRIOR_PAIRS).alias(f"all{c}") for c in (0, 1)],
            *[((F.col(f"free{c}") + PRIOR_PAIRS) / (F.col(f"all{c}") + PRIOR_PAIRS)).alias(f"rest{c}") for c in (0, 1)])
        frequent = pairs.filter(F.greatest("n0", "n1") > DISCOUNT).join(pieces, "piece").join(contexts, "previous")
        likelihood = [_kept(f"n{c}") / F.col(f"all{c}") + F.col(f"rest{c}") * F.col(f"p{c}") for c in (0, 1)]
        none = F.lit(None).cast("long")
        rows = (
            frequent.select("previous", "piece", (likelihood[1] / likelihood[0]).alias("ratio"))
            .union(pieces.filter(F.col("most") > DISCOUNT).select(none, "piece", F.col("p1") / F.col("p0")))
            .union(contexts.filter("rest0 < 1 or rest1 < 1").select("previous", none, F.col("rest1") / F.col("rest0")))
        )
        # With nulls, pandas would turn the hashes into floats, which can't hold them.
        # Unlike toPandas, this makes no row objects under any session setting; they would take several times the memory.
        found = rows.select(F.coalesce("previous", F.lit(_NONE)).alias("previous"),
                            F.coalesce("piece", F.lit(_NONE)).alias("piece"), "ratio").toArrow().to_pandas()
        others = pd.DataFrame({"previous": [_NONE], "piece": [_NONE], "ratio": [free[1] / free[0]]})
        return pd.concat([found, others], ignore_index=True)
    finally:
        pairs.unpersist()
        shared.unpersist()


def toxicity_scorer(spark: SparkSession, model: pd.DataFrame, threshold: float = THRESHOLD
                    ) -> Callable[[Column | str], Column]:
    """A column function that gives each text its toxicity from 0 to 1; from ``CUTOFF`` on it is toxic.

    Null, empty and wordless texts carry no evidence and get the score of a neutral text, and so
    does every text under an empty model.
    """
    bound_text_batches(spark)
    previous, piece = (model[c].to_numpy(np.int64) for c in ("previous", "piece"))
    keys = _pair_keys(previous, piece)
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast((keys[order], model["ratio"].to_numpy(np.float64)[order]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        none = np.full(1, _NONE)
        for texts in batches:
            evidence, count = np.zeros(len(texts)), np.zeros(len(texts))
            rest = _found(table.value, _pair_keys(none, none), 1.0)
            for row, piece, previous, _ in _pieces(texts):
                apart = _found(table.value, _pair_keys(previous, none), 1.0) * _found(
                    table.value, _pair_keys(none, piece), rest)
                ratio = _found(table.value, _pair_keys(previous, piece), apart)
                evidence += np.bincount(row, np.log1p(TOXIC_SHARE * (ratio - 1)), len(texts))
                count += np.bincount(row, minlength=len(texts))
            x = STEEPNESS * (evidence / np.maximum(count, 1) - threshold)
            # At the threshold the score is exactly the cutoff.
            yield pd.Series(CUTOFF / (CUTOFF + (1 - CUTOFF) * np.exp(-np.clip(x, -50, 50))))

    return score


def _totals() -> list[Column]:
    """Per class, all counts and the part of them that the discount frees."""
    return [f(F.col(f"n{c}")).alias(f"{name}{c}") for c in (0, 1)
            for name, f in (("all", F.sum), ("free", lambda n: F.sum(F.least(n, F.lit(DISCOUNT)))))]


def _kept(count: str) -> Column:
    return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))


def _pair_keys(previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
    return chars.mixed(chars.mixed(np.zeros(1, np.uint64), previous.view(np.uint64)), piece.view(np.uint64))


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    """The value of each key, or its default."""
    known, values = table
    if not len(known):
        return np.broadcast_to(default, len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], default)


def _pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (row, piece, the piece before it, the one before that); where there is none it is ``_START``."""
    for codes, rows, starts in chars.blocks(texts.tolist()):
        at, piece = chars.word_pieces(codes, PIECE_LETTERS)
        if len(at):
            part = np.searchsorted(starts, at, "right") - 1
            first = np.diff(part, prepend=-1) != 0
            piece = piece.view(np.int64)
            previous = np.where(first, _START, np.roll(piece, 1))
            yield rows[part], piece, previous, np.where(first, _START, np.roll(previous, 1))


def _followed_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        labels = batch["_label"].to_numpy()
        for row, piece, previous, before in _pieces(batch["text"]):
            # Half of a hash is enough to tell apart what stands before a pair.
            yield pd.DataFrame({"previous": previous, "piece": piece, "before": before.astype(np.int32),
                                "label": labels[row].astype(np.int32)}).drop_duplicates()


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each piece; a text of several blocks counts once per block."""
    for batch in batches:
        for row, piece, _, _ in _pieces(batch["text"]):
            found, at = np.unique(piece, return_inverse=True)
            once = np.unique(row * len(found) + at) % len(found)
            yield pd.DataFrame({"piece": found, "n": np.bincount(once, minlength=len(found))})
