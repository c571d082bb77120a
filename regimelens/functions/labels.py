"""Regime labels and report buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimelens import config


def regime_label(score: Column, hi: float = config.DEFAULT_PARAMS.hi_threshold,
                 lo: float = config.DEFAULT_PARAMS.lo_threshold) -> Column:
    """RISK_ON at or above ``hi``, else RISK_OFF at or below ``lo``, else NEUTRAL."""
    return (
        F.when(score >= F.lit(hi), F.lit(config.RISK_ON))
        .when(score <= F.lit(lo), F.lit(config.RISK_OFF))
        .otherwise(F.lit(config.NEUTRAL))
    )


def bucket_of_class(asset_class: Column) -> Column:
    """Report bucket of an asset class; unknown or missing classes are fx."""
    return (
        F.when(asset_class.isin(*config.RISK_ON_CLASSES), F.lit(config.BUCKET_RISK_ON))
        .when(asset_class.isin(*config.RISK_OFF_CLASSES), F.lit(config.BUCKET_RISK_OFF))
        .otherwise(F.lit(config.BUCKET_FX))
    )


def feed_line(minute_ts: Column, score: Column, label: Column) -> Column:
    """``[regime] 2025-03-03 00:02:00 score=-0.652 label=RISK_OFF``."""
    return F.concat(
        F.lit("[regime] "),
        F.date_format(minute_ts, "yyyy-MM-dd HH:mm:ss"),
        F.lit(" score="),
        F.format_string("%.3f", score),
        F.lit(" label="),
        label,
    )
