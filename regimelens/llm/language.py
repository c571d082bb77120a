"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, n-gram buckets by languages. It is broadcast, and
each batch of texts is scored in numpy by adding up the rows of the n-grams that it holds. The
posterior only compares the known languages with one another, so a text in another language can have
a high one; how well a text fits its best language tells the two apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm import chars
from regimelens.llm.samples import bounded_sample

LONGEST = 3
BUCKETS = 1 << 16
SMOOTHING = 0.5
ROWS_PER_LANGUAGE = 2_000
# The score is the posterior that a text of this many n-grams would have, so long texts stay comparable.
SCORED_NGRAMS = 60
# Short texts may stray this many standard errors further from what is usual in their language.
ERRORS_ALLOWED = 2.0
UNKNOWN = "und"


def language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages found, their log-probabilities (buckets by languages), and what is usual in each.

    The last has two rows: mean and deviation of the log-probability of the n-grams learned from.

    Rows without text or language teach nothing. About ``rows_per_language`` rows of each
    language are read whole, all of them where there are fewer.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = (
        bounded_sample(known, "lang", "_id", rows_per_language)
        .select("lang", "text").mapInPandas(_ngram_counts, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    found = np.zeros((BUCKETS, len(languages)))
    found[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    share = found / found.sum(axis=0)
    found += SMOOTHING
    weights = np.log(found / found.sum(axis=0))
    mean = (share * weights).sum(axis=0)
    usual = np.stack((mean, np.sqrt((share * (weights - mean) ** 2).sum(axis=0))))
    return languages, weights.astype(np.float32), usual


def language_identifier(spark: SparkSession, model: tuple[list[str], np.ndarray, np.ndarray]
                        ) -> Callable[[Column | str], Column]:
    """A column function that gives each text a struct of ``lang``, ``score`` (0 to 1) and ``fit``.

    ``fit`` is how much likelier the text's n-grams are on average (in nats) than those that its
    language was learned from, with an allowance for short texts; text in a language that the model
    doesn't know is far below 0. A text that is null or has no letter is ``und`` with score 0 and
    the fit of minus infinity, as is every text when the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights, (mean, deviation) = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for texts in batches:
            total, found = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
            for row, first, buckets in _ngrams(texts.tolist()):
                for order in buckets:
                    np.add.at(total, row, np.add.reduceat(weights[order], first, axis=0))
                np.add.at(found, row, len(buckets) * np.diff(first, append=buckets.shape[1]))
            known = (found > 0) & bool(languages)
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            fit = np.full(len(texts), -np.inf)
            if known.any():
                scaled = total[known] * (np.minimum(found[known], SCORED_NGRAMS) / found[known])[:, None]
                best[known] = scaled.argmax(axis=1)
                score[known] = 1 / np.exp(scaled - scaled.max(axis=1, keepdims=True)).sum(axis=1)
                own, ngrams = best[known], found[known]
                # The n-grams that end at one letter are not independent, so letters are counted.
                allowed = ERRORS_ALLOWED * deviation[own] / np.sqrt(ngrams / LONGEST)
                fit[known] = total[known, own] / ngrams - mean[own] + allowed
            yield pd.DataFrame({"lang": names[best], "score": score, "fit": fit})

    return identify


def _ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (row, first letter of each row's piece, buckets by length and letter)."""
    for codes, rows, starts in chars.blocks(texts):
        buckets = (chars.ngram_hashes(codes, LONGEST) % np.uint64(BUCKETS)).astype(np.int64)
        first = np.searchsorted(np.flatnonzero(codes), starts)
        filled = np.flatnonzero(np.diff(first, append=buckets.shape[1]))
        if len(filled):
            yield rows[filled], first[filled], buckets


def _ngram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, _, buckets in _ngrams(texts.tolist()):
                counts += np.bincount(buckets.ravel(), minlength=BUCKETS)
    for lang, counts in total.items():
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": found, "n": counts[found]})
