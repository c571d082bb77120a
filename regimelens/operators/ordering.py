"""Order-dependent steps over a whole table, computed in parallel.

A window without a partition would move every row into one task. These
helpers cut the order into day blocks (or range partitions) so that each task
holds one block, and link the blocks through a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.session import run_folder

BLOCK_UNIT = "day"


def next_distinct(times: DataFrame, col: str, next_col: str) -> DataFrame:
    """For each distinct value of timestamp ``col``, the least greater value (NULL for the last)."""
    d = times.select(col).filter(F.col(col).isNotNull()).distinct().withColumn(
        "_blk", F.date_trunc(BLOCK_UNIT, F.col(col))
    )
    within = d.withColumn("_next_in", F.lead(col).over(Window.partitionBy("_blk").orderBy(col)))
    # One row per non-empty block: its first value, and the first value of the next block. The
    # summary is taken from the windowed rows so that the input is computed once.
    firsts = within.groupBy("_blk").agg(F.min(col).alias("_first"))
    links = firsts.select("_blk", F.lead("_first").over(Window.orderBy("_blk")).alias("_next_blk"))
    return within.join(F.broadcast(links), "_blk", "left").select(
        col, F.coalesce(F.col("_next_in"), F.col("_next_blk")).alias(next_col)
    )


def running_product(df: DataFrame, time_col: str, factors: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Running product of each factor in ``time_col`` order, one row per input row.

    ``df`` must hold one row per ``time_col`` value. Each output column is the
    product of its factor over all rows up to and including the current one.
    Columns named in ``keep`` stay.
    """
    keep = keep or []
    blk = F.date_trunc(BLOCK_UNIT, F.col(time_col))
    x = df.select(time_col, *keep, *[f.alias(f"_f_{name}") for name, f in factors.items()]).withColumn("_blk", blk)
    upto = Window.partitionBy("_blk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    within = x.select(time_col, "_blk", *keep, *[F.product(f"_f_{n}").over(upto).alias(f"_in_{n}") for n in factors])
    # A block's product is its last running value; taking it from the windowed rows computes the input once.
    per_block = within.groupBy("_blk").agg(
        *[F.max_by(F.col(f"_in_{n}"), F.col(time_col)).alias(f"_b_{n}") for n in factors]
    )
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        "_blk", *[F.coalesce(F.product(f"_b_{n}").over(before), F.lit(1.0)).alias(f"_c_{n}") for n in factors]
    )
    return within.join(F.broadcast(carried), "_blk", "inner").select(
        time_col, *keep, *[(F.col(f"_c_{n}") * F.col(f"_in_{n}")).alias(n) for n in factors]
    )


def ordered_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without a single-task window.

    Rows are range-partitioned on the order, numbered within each range, and
    shifted by the row count of the ranges before it. The ranges are written
    once: a second run would sample other boundaries, and its counts would not
    fit the rows of the first.
    """
    spark = df.sparkSession
    table = f"{run_folder(spark, 'ordered_positions')}/ranges"
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(table)
    ranged = spark.read.parquet(table)
    numbered = ranged.withColumn(
        "_in_range", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_range", "inner").select(
        *df.columns, (F.col("_offset") + F.col("_in_range")).cast("int").alias(position_col)
    )


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows of ``df`` in ranges of ``order``, numbered in ``_range``.

    The result must be persisted or written before it is used more than once: a second run would
    sample other boundaries.
    """
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())


def greatest_before(ranged: DataFrame, earlier: DataFrame, key: str, order: list[str], value: str,
                    out_col: str) -> DataFrame:
    """For each row, the greatest ``value`` among the rows of its ``key`` before it in ``order`` (NULL without any).

    ``ranged`` comes from ``in_ranges`` over the key and the order, so a frequent key is spread
    over ranges. All rows of ``earlier`` come before it.
    """
    before = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_in", F.max(value).over(before))
    # One row per key and range; earlier rows count as a range before the first one.
    per_range = (
        ranged.select(key, "_range", value).unionByName(earlier.select(key, F.lit(-1).alias("_range"), value))
        .groupBy(key, "_range").agg(F.max(value).alias("_greatest"))
    )
    ranges_before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(key, "_range", F.max("_greatest").over(ranges_before).alias("_carried"))
    return (
        within.join(carried, [key, "_range"], "left")
        .withColumn(out_col, F.greatest("_in", "_carried"))
        .drop("_range", "_in", "_carried")
    )


def latest_before(df: DataFrame, time_col: str, flag: Column, out_col: str) -> DataFrame:
    """For each row (one per ``time_col`` value), the greatest earlier ``time_col`` whose row has ``flag``."""
    x = df.select(time_col, F.when(flag, F.col(time_col)).alias("_hit")).withColumn(
        "_blk", F.date_trunc(BLOCK_UNIT, F.col(time_col))
    )
    before = Window.partitionBy("_blk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    within = x.withColumn("_in", F.max("_hit").over(before))
    per_block = within.groupBy("_blk").agg(F.max("_hit").alias("_b"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_blk", F.max("_b").over(earlier).alias("_c"))
    return within.join(F.broadcast(carried), "_blk", "inner").select(
        time_col, F.greatest(F.col("_in"), F.col("_c")).alias(out_col)
    )


def running_count(df: DataFrame, time_col: str, flag: Column, out_col: str) -> DataFrame:
    """For each row (one per ``time_col`` value), how many rows up to and including it have ``flag``."""
    x = df.withColumn("_hit", F.when(flag, F.lit(1)).otherwise(F.lit(0))).withColumn(
        "_blk", F.date_trunc(BLOCK_UNIT, F.col(time_col))
    )
    upto = Window.partitionBy("_blk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    within = x.withColumn("_in", F.sum("_hit").over(upto))
    per_block = within.groupBy("_blk").agg(F.sum("_hit").alias("_b"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_blk", F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("_c"))
    return within.join(F.broadcast(carried), "_blk", "inner").withColumn(
        out_col, F.col("_c") + F.col("_in")
    ).drop("_hit", "_in", "_c", "_blk")


def previous_value(df: DataFrame, time_col: str, value_col: str, out_col: str) -> DataFrame:
    """For each row (one per ``time_col`` value), ``value_col`` of the row just before it in time order."""
    x = df.withColumn("_blk", F.date_trunc(BLOCK_UNIT, F.col(time_col)))
    within = x.withColumn("_prev_in", F.lag(value_col).over(Window.partitionBy("_blk").orderBy(time_col)))
    lasts = within.groupBy("_blk").agg(F.max_by(F.col(value_col), F.col(time_col)).alias("_last"))
    links = lasts.select("_blk", F.lag("_last").over(Window.orderBy("_blk")).alias("_prev_blk"))
    first_in_block = F.row_number().over(Window.partitionBy("_blk").orderBy(time_col)) == 1
    return (
        within.join(F.broadcast(links), "_blk", "inner")
        .withColumn(out_col, F.when(first_in_block, F.col("_prev_blk")).otherwise(F.col("_prev_in")))
        .drop("_blk", "_prev_in", "_prev_blk")
    )


def value_before(df: DataFrame, series: DataFrame, time_col: str, value_col: str, out_col: str) -> DataFrame:
    """For each row of ``df``, ``value_col`` at the greatest time of ``series`` strictly before it (NULL without any).

    Both hold one row per ``time_col`` value, and the values of ``series`` aren't null. The two are merged day
    by day; each day takes over the last value of the days before it.
    """
    own = df.withColumn("_own", F.lit(True))
    merged = own.join(series.select(time_col, F.col(value_col).alias("_value")), time_col, "full").withColumn(
        "_blk", F.date_trunc(BLOCK_UNIT, F.col(time_col)))
    before = Window.partitionBy("_blk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    within = merged.withColumn("_in", F.last("_value", ignorenulls=True).over(before))
    lasts = merged.filter(F.col("_value").isNotNull()).groupBy("_blk").agg(
        F.max_by("_value", F.col(time_col)).alias("_last"))
    days = merged.select("_blk").distinct().join(lasts, "_blk", "left")
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return within.filter("_own").join(F.broadcast(carried), "_blk").select(
        *df.columns, F.coalesce("_in", "_carried").alias(out_col))
