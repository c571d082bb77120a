"""The universe dimension and joins against small dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens import config
from regimelens.functions.labels import bucket_of_class


def bounded_broadcast(dim: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger dimension is
    joined with a shuffle instead, which Spark sizes and, with adaptive
    execution, may still turn into a broadcast at run time.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _reject_reason(df: DataFrame) -> Column:
    good_orientation = F.coalesce(F.col("orientation").isin(1, -1), F.lit(False))
    return (
        F.when(F.col("_name_rows") > 1, F.lit("duplicate_name"))
        .when(~good_orientation, F.lit("bad_orientation"))
        .when(~_finite(F.col("weight")), F.lit("bad_weight"))
    )


def _with_reason(assets: DataFrame) -> DataFrame:
    per_name = Window.partitionBy("name")
    return (
        assets.withColumn("_name_rows", F.count(F.lit(1)).over(per_name))
        .withColumn("reason", _reject_reason(assets))
        .drop("_name_rows")
    )


def universe_dim(assets: DataFrame) -> DataFrame:
    """Valid universe entries, one per name, with their report bucket.

    A name listed more than once is dropped entirely; an entry needs an
    orientation of 1 or -1 and a finite weight. Names compare exactly.
    """
    return (
        _with_reason(assets)
        .filter(F.col("reason").isNull())
        .select("name", "provider_symbol", "orientation", "weight", "class",
                bucket_of_class(F.col("class")).alias("bucket"))
    )


def asset_rejects(assets: DataFrame) -> DataFrame:
    """Entries left out of the universe, each with the first reason that applies."""
    return (
        _with_reason(assets)
        .filter(F.col("reason").isNotNull())
        .select("name", "provider_symbol", "orientation", "weight", "class", "reason")
    )


def symbol_buckets(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Every non-null symbol ever quoted with its report bucket (fx when unknown)."""
    symbols = quotes.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
    dim = bounded_broadcast(universe.select(F.col("name").alias("symbol"), "bucket"))
    return symbols.join(dim, "symbol", "left").select(
        "symbol", F.coalesce(F.col("bucket"), F.lit(config.BUCKET_FX)).alias("bucket")
    )
