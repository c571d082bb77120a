"""Explains results from the tables behind them: where quotes got lost, and what made the regime change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.operators.ordering import previous_value


def quote_losses(stages: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per symbol and date, the minutes that reached each stage and those that didn't reach the next one.

    ``stages`` holds the rows of each stage in order, under its name and with the name of the loss before
    it (the first one's is unused). Repeated rows count once; rows without a symbol or minute are left out.
    """
    names = list(stages)
    rows = reduce(DataFrame.unionByName, [
        df.select("symbol", "minute_ts", *[F.lit(name == n).alias(n) for n in names]) for name, (_, df) in stages.items()])
    # Grouping by minute first splits a busy symbol, and no two stages need a join.
    minutes = rows.filter("symbol IS NOT NULL AND minute_ts IS NOT NULL").groupBy("symbol", "minute_ts").agg(
        *[F.bool_or(n).alias(n) for n in names])
    lost = [F.count_if(F.col(a) & ~F.col(b)).alias(stages[b][0]) for a, b in zip(names, names[1:])]
    return minutes.groupBy("symbol", F.to_date("minute_ts").alias("date")).agg(
        *[F.count_if(n).alias(n) for n in names], *lost)


def switch_drivers(contribs: DataFrame, scores: DataFrame) -> DataFrame:
    """For each minute whose label differs from the minute before it, every symbol's contribution at both.

    A symbol's contributions at a minute are summed, missing ones count as 0, and null symbols are one group.
    """
    at = scores.select("minute_ts", "label", F.struct("minute_ts", "label").alias("_at"))
    switches = previous_value(at, "minute_ts", "_at", "_before").filter("label != _before.label").select(
        "minute_ts", "label", F.col("_before.minute_ts").alias("previous_minute"),
        F.col("_before.label").alias("previous_label"))
    sides = switches.select("*", F.explode(F.array(
        F.struct(F.col("previous_minute").alias("at"), F.lit(False).alias("after")),
        F.struct(F.col("minute_ts").alias("at"), F.lit(True).alias("after")))).alias("_side"))
    rows = contribs.select(F.col("minute_ts").alias("_minute"), "symbol", F.coalesce("contrib", F.lit(0.0)).alias("_contrib"))

    def total(after: bool):
        return F.sum(F.when(F.col("_side.after") == after, F.col("_contrib")).otherwise(0.0))

    return (
        sides.join(rows, F.col("_side.at") == F.col("_minute"))
        .groupBy("minute_ts", "label", "previous_minute", "previous_label", "symbol")
        .agg(total(False).alias("contrib_before"), total(True).alias("contrib_after"))
        .select("minute_ts", "label", "previous_minute", "previous_label", "symbol", "contrib_before", "contrib_after",
                (F.col("contrib_after") - F.col("contrib_before")).alias("change"))
    )
