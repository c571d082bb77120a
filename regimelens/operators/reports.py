"""Report tables: trailing scores, spans, bucket returns, dashboard, feed, marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens import config
from regimelens.functions.labels import feed_line
from regimelens.operators.dimension import bounded_broadcast
from regimelens.operators.features import (
    at_minute,
    at_or_after,
    newest_minute_micros,
    oldest_minute_micros,
    usable_quotes,
)
from regimelens.operators.ordering import next_distinct, previous_value, running_count, running_product
from regimelens.operators.regime import rank_contributions
from regimelens.operators.series import tick_return, with_previous

DEFAULT_RANGE_MINUTES = 6 * 60


def trailing_regime(regime: DataFrame, as_of_micros: int | None = None,
                    range_minutes: int = DEFAULT_RANGE_MINUTES) -> DataFrame:
    """Scores at or after ``as_of - range`` (no upper bound), in minute order.

    ``as_of`` defaults to the newest stored minute.
    """
    as_of = newest_minute_micros(regime) if as_of_micros is None else as_of_micros
    if as_of is None:
        return regime.limit(0)
    return at_or_after(regime, as_of - range_minutes * 60_000_000).orderBy("minute_ts")


def regime_spans(regime: DataFrame) -> DataFrame:
    """One span per distinct (minute, label) of RISK_ON or RISK_OFF rows, to the next scored minute."""
    nxt = next_distinct(regime, "minute_ts", "end_ts")
    flagged = (
        regime.filter(F.col("label").isin(config.RISK_ON, config.RISK_OFF))
        .select(F.col("minute_ts"), "label")
        .distinct()
    )
    return (
        flagged.join(nxt, "minute_ts", "inner")
        .filter(F.col("end_ts").isNotNull())
        .select(F.col("minute_ts").alias("start_ts"), "end_ts", "label")
    )


def latest_contributions(contribs: DataFrame) -> DataFrame:
    """Stored contributions at the newest minute, ranked by contribution."""
    return rank_contributions(at_minute(contribs, newest_minute_micros(contribs)))


def quotes_since(quotes: DataFrame, first_micros: int | None) -> DataFrame:
    if first_micros is None:
        return quotes.limit(0)
    return at_or_after(quotes, first_micros)


def report_returns_from(quotes: DataFrame) -> DataFrame:
    """Per-symbol returns recomputed on ``quotes`` alone (NaN prices ignored)."""
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price")
    return with_previous(q, ["price"]).select(
        "ts", "minute_ts", "symbol", "price", tick_return(F.col("price"), F.col("prev_price")).alias("ret")
    )


def bucket_returns(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Per minute, the plain mean return of each bucket (NULL for an empty bucket)."""
    dim = bounded_broadcast(universe.select(F.col("name").alias("symbol"), "bucket"))
    rows = returns.filter(F.col("symbol").isNotNull()).join(dim, "symbol", "left").withColumn(
        "bucket", F.coalesce(F.col("bucket"), F.lit(config.BUCKET_FX))
    )
    return rows.groupBy("minute_ts").agg(
        *[F.avg(F.when(F.col("bucket") == b, F.col("ret"))).alias(f"ret_{b}") for b in config.BUCKETS]
    )


def cumulative_returns(per_minute: DataFrame) -> DataFrame:
    """Compound per-minute bucket returns in minute order; a missing return counts as 0."""
    factors = {f"cum_{b}": F.lit(1.0) + F.coalesce(F.col(f"ret_{b}"), F.lit(0.0)) for b in config.BUCKETS}
    prod = running_product(per_minute, "minute_ts", factors)
    return prod.select("minute_ts", *[(F.col(f"cum_{b}") - F.lit(1.0)).alias(f"cum_{b}") for b in config.BUCKETS])


def cumulative_since(quotes: DataFrame, universe: DataFrame, first_micros: int | None) -> DataFrame:
    """Cumulative bucket returns compounded from ``first_micros`` onward."""
    since = quotes_since(quotes, first_micros)
    return cumulative_returns(bucket_returns(report_returns_from(since), universe))


def dashboard(scores: DataFrame, cumulative: DataFrame, as_of_micros: int | None,
              range_minutes: int = DEFAULT_RANGE_MINUTES) -> DataFrame:
    """Trailing scores beside the cumulative bucket returns of their minute, in minute order."""
    if as_of_micros is None:
        return scores.limit(0).select(
            "minute_ts", "score", "label", *[F.lit(None).cast("double").alias(f"ret_{b}") for b in config.BUCKETS]
        )
    lower = as_of_micros - range_minutes * 60_000_000
    recent = at_or_after(scores, lower)
    cum = at_or_after(cumulative, lower)
    return (
        recent.join(cum, "minute_ts", "left")
        .select("minute_ts", "score", "label", *[F.col(f"cum_{b}").alias(f"ret_{b}") for b in config.BUCKETS])
        .orderBy("minute_ts")
    )


def feed_lines(regime: DataFrame) -> DataFrame:
    """The console feed line of every score row."""
    return regime.select("minute_ts", feed_line(F.col("minute_ts"), F.col("score"), F.col("label")).alias("line"))


def time_marks(quotes: DataFrame, features: DataFrame, contribs: DataFrame, regime: DataFrame) -> DataFrame:
    """One row with the newest quote, feature, contribution and regime minutes and the earliest regime minute."""
    def marks(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("_t"), "minute_ts")

    stacked = (
        marks(quotes, "q").unionByName(marks(features, "f")).unionByName(marks(contribs, "c"))
        .unionByName(marks(regime, "r"))
    )
    def pick(t: str, agg) -> F.Column:
        return agg(F.when(F.col("_t") == t, F.col("minute_ts")))

    return stacked.agg(
        pick("q", F.max).alias("last_quote_minute"),
        pick("f", F.max).alias("last_feature_minute"),
        pick("c", F.max).alias("last_contrib_minute"),
        pick("r", F.min).alias("first_regime_minute"),
        pick("r", F.max).alias("last_regime_minute"),
    )


def regime_episodes(scores: DataFrame) -> DataFrame:
    """Maximal runs of consecutive scored minutes with the same label.

    ``scores`` holds one row per minute. Each episode gives its label, first
    and last minute, number of scored minutes, mean score and the score of
    largest magnitude (the earlier minute on a tie). Runs are found without a
    single-task window: label changes are counted per day block and carried
    across blocks through a small per-day table.
    """
    prev = previous_value(scores.select("minute_ts", "score", "label"), "minute_ts", "label", "_prev_label")
    changed = F.col("_prev_label").isNull() | (F.col("_prev_label") != F.col("label"))
    numbered = running_count(prev, "minute_ts", changed, "_episode")
    return numbered.groupBy("_episode").agg(
        F.first("label").alias("label"),
        F.min("minute_ts").alias("start_ts"),
        F.max("minute_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("minutes"),
        F.avg("score").alias("mean_score"),
        F.max_by(F.col("score"), F.struct(F.abs("score"), -F.unix_micros("minute_ts"))).alias("peak_score"),
    ).select("label", "start_ts", "end_ts", "minutes", "mean_score", "peak_score")


def quote_gaps(quotes: DataFrame, min_gap_minutes: int = 60) -> DataFrame:
    """Feed outages: per non-null symbol, each pause between consecutive quotes longer than ``min_gap_minutes``.

    Quotes with a NaN price count as quotes for this report; the pause runs
    from the earlier quote's minute to the later one's.
    """
    q = quotes.filter(F.col("symbol").isNotNull()).select("ts", "minute_ts", "symbol", "price")
    s = with_previous(q, ["minute_ts"])
    gap = (F.unix_micros("minute_ts") - F.unix_micros("prev_minute_ts")) / 60_000_000
    return s.filter(gap > min_gap_minutes).select(
        "symbol", F.col("prev_minute_ts").alias("gap_start"), F.col("minute_ts").alias("gap_end"),
        gap.cast("long").alias("gap_minutes"),
    )
