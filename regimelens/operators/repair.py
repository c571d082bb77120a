"""Finds what earlier runs left wrong or missing in the stored scores and quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = "kept"
RESCORED = "rescored"
ADDED = "added"
CONFLICT = "conflict"
REVISED = "revised"
ORPHANED = "orphaned"

# Recomputed values may differ from stored ones by this much.
TOLERANCE = 1e-9


def stored_scores(regime: DataFrame) -> DataFrame:
    """Per stored minute a score and its label, and whether all rows of the minute agree on them.

    Two missing scores (NaN) agree.
    """
    row = F.struct("score", "label")
    per_minute = regime.groupBy("minute_ts").agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    return per_minute.select("minute_ts", "_least.score", "_least.label", F.col("_least").eqNullSafe(F.col("_greatest")).alias("agree"))


def repaired_scores(stored: DataFrame, rescored: DataFrame) -> DataFrame:
    """One row per minute with its score, label and the action that led to them.

    ``stored`` comes from ``stored_scores``; ``rescored`` has the scores of minutes that don't agree or were
    never stored, as far as there are features to score them from.
    """
    new = rescored.select("minute_ts", F.col("score").alias("_score"), F.col("label").alias("_label"))
    action = (
        F.when(F.col("agree"), F.lit(KEPT))
        .when(F.col("_label").isNull(), F.lit(CONFLICT))
        .when(F.col("agree").isNull(), F.lit(ADDED))
        .otherwise(F.lit(RESCORED))
    )
    return stored.join(new, "minute_ts", "full").select(
        "minute_ts",
        F.when(F.col("agree"), F.col("score")).otherwise(F.col("_score")).alias("score"),
        F.when(F.col("agree"), F.col("label")).otherwise(F.col("_label")).alias("label"),
        action.alias("action"),
    )


def missing_quotes(accepted: DataFrame, quotes: DataFrame) -> DataFrame:
    """Accepted records whose symbol and minute have no row in the quotes table."""
    return accepted.join(quotes.select("symbol", "minute_ts"), ["symbol", "minute_ts"], "left_anti").select(*accepted.columns)


def compared_features(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """For each symbol and minute of either table, whether its stored feature rows are still right.

    The action is kept when both tables hold equal rows equally often, revised when they differ, added when
    only ``recomputed`` has rows and orphaned when only ``stored`` has. Null symbols are one symbol.
    """
    values = ("ret_1m", "vol_15m", "zret_60m")
    key = ["minute_ts", "symbol"]
    rows = stored.select(*key, "ts", *values, F.lit(False).alias("_new")).unionByName(
        recomputed.select(*key, "ts", *values, F.lit(True).alias("_new")))
    # Rows of a pair are matched by their order; rounding keeps tiny differences from changing it. All steps
    # group by the pair, so they share one shuffle.
    order = Window.partitionBy(*key, "_new").orderBy("ts", *[F.round(v, 6) for v in values], *values)
    row = F.struct("ts", *values)
    matched = (
        rows.repartition(*key).withColumn("_place", F.row_number().over(order))
        .groupBy(*key, "_place")
        .agg(F.any_value(F.when(F.col("_new"), row), True).alias("new"), F.any_value(F.when(~F.col("_new"), row), True).alias("old"))
    )

    def close(name: str) -> Column:
        a, b = F.col(f"new.{name}"), F.col(f"old.{name}")
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False))

    same = F.col("new").isNotNull() & F.col("old").isNotNull() & F.col("new.ts").eqNullSafe(F.col("old.ts"))
    for name in values:
        same &= close(name)
    pairs = matched.groupBy(*key).agg(
        F.bool_and(same).alias("same"), F.bool_or(F.col("new").isNotNull()).alias("new"),
        F.bool_or(F.col("old").isNotNull()).alias("old"))
    action = (F.when(F.col("same"), KEPT).when(F.col("new") & F.col("old"), REVISED)
              .when(F.col("new"), ADDED).otherwise(ORPHANED))
    return pairs.select(*key, action.alias("action"))


def with_action(features: DataFrame, actions: DataFrame, *wanted: str) -> DataFrame:
    """The feature rows whose symbol and minute got one of the ``wanted`` actions."""
    a = actions.filter(F.col("action").isin(*wanted)).select(F.col("minute_ts").alias("_minute"), F.col("symbol").alias("_symbol"))
    return features.join(a, (F.col("minute_ts") == F.col("_minute")) & F.col("symbol").eqNullSafe(F.col("_symbol")), "left_semi")
