"""Contributions, minute scores and regime labels.

A feature row contributes ``zret_60m x orientation x weight``; symbols outside
the universe (and null symbols) have orientation and weight 0. A minute's
score is the sum of its non-null contributions, 0.0 when there are none;
weights are never renormalised and absent symbols are not carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens import config
from regimelens.config import ScoreParams
from regimelens.functions.labels import regime_label
from regimelens.operators.dimension import bounded_broadcast
from regimelens.operators.features import at_minute, newest_minute_micros
from regimelens.operators.ordering import ordered_positions


def contribution_order() -> list[Column]:
    """Ranking order: contribution descending, then symbol, missing values last."""
    return [F.col("contrib").desc_nulls_last(), F.col("symbol").asc_nulls_last()]


def contributions(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Each feature row's weighted contribution, keeping its minute and symbol."""
    dim = bounded_broadcast(
        universe.select(F.col("name").alias("symbol"), F.col("orientation").alias("_o"), F.col("weight").alias("_w"))
    )
    z = F.col("zret_60m")
    contrib = F.when(z.isNull() | F.isnan(z), F.lit(None).cast("double")).otherwise(
        z * F.coalesce(F.col("_o").cast("double"), F.lit(0.0)) * F.coalesce(F.col("_w"), F.lit(0.0)) + F.lit(0.0)
    )
    return features.join(dim, "symbol", "left").select("minute_ts", "symbol", contrib.alias("contrib"))


def score_minutes(contribs: DataFrame, params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """One row per minute: the sum of non-null contributions (0.0 when none) and its label."""
    scored = contribs.groupBy("minute_ts").agg(
        (F.coalesce(F.sum("contrib"), F.lit(0.0)) + F.lit(0.0)).alias("score")
    )
    return scored.select(
        "minute_ts", "score", regime_label(F.col("score"), params.hi_threshold, params.lo_threshold).alias("label")
    )


def regime_history(features: DataFrame, universe: DataFrame, params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Score and label every minute of ``features``."""
    return score_minutes(contributions(features, universe), params)


def newest_minute_rows(features: DataFrame) -> DataFrame:
    """Feature rows at the newest minute (empty when there are none)."""
    return at_minute(features, newest_minute_micros(features))


def regime_latest(features: DataFrame, universe: DataFrame, params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Score of the newest feature minute, from that minute's rows only."""
    return regime_history(newest_minute_rows(features), universe, params)


def rank_contributions(contribs: DataFrame) -> DataFrame:
    """Contributions with their position, most positive first, missing last."""
    return ordered_positions(contribs.select("minute_ts", "symbol", "contrib"), contribution_order())


def regime_latest_contribs(features: DataFrame, universe: DataFrame) -> DataFrame:
    """The newest minute's contributions, ranked."""
    return rank_contributions(contributions(newest_minute_rows(features), universe))


def relabel(regime: DataFrame, hi: float = 0.5, lo: float = -0.5) -> DataFrame:
    """Stored scores with the label they get under thresholds ``hi`` and ``lo``."""
    return regime.select("minute_ts", "score", "label", regime_label(F.col("score"), hi, lo).alias("new_label"))
