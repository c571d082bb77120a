"""Bounded samples of labelled rows, and the fold that training never sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def held_out(id_col: str, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row is in the fold kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, class_col: str, id_col: str, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` rows of each class, all rows of a smaller class.

    Which rows are taken depends on their ids alone, so a repeated run takes the same ones.
    """
    counts = rows.groupBy(F.col(class_col).alias("_class")).agg(F.count("*").alias("_n"))
    share = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(_STEPS)) * F.col("_n")
    return (
        rows.join(F.broadcast(counts), F.col(class_col) == F.col("_class"))
        .filter(share < F.lit(float(rows_per_class * _STEPS)))
        .drop("_class", "_n")
    )
