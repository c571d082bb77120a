"""Feature upkeep replayed minute by minute, computed in one pass.

The live loop runs an incremental feature step after every stored minute:
at minute ``t`` it reads the quotes of minutes ``[M - lookback, t]``, where
``M`` is the newest feature minute stored so far, and appends the rows newer
than each symbol's mark. Replaying that step for every minute in order gives
these rows, which are computed here without a loop over minutes:

* each quote gets its row, if any, in the step of its own minute: a quote
  whose return was missing in that step still misses it later, since later
  steps read no earlier quotes;
* a minute is *productive* (stores rows) when one of its quotes has a
  predecessor of the same symbol at or after ``M - lookback``; ``M`` is the
  latest productive minute before it. That recursion is settled on the small
  table of minutes: a minute whose latest predecessor is within the lookback
  of the previous data minute is productive whatever ``M`` is, and the rest
  are decided by a few passes over the minutes;
* a quote whose 61-quote frame reaches back past the lookback start has its
  frame rebuilt from the quotes inside it; every other quote keeps its
  full-history features. The rebuild joins each such quote to the quotes of
  its own and the previous position bucket, so it never pairs more than two
  buckets of quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import config
from regimelens.config import ScoreParams
from regimelens.operators.features import usable_quotes
from regimelens.operators.ordering import latest_before
from regimelens.operators.series import rolling_returns

_KEY = "_series_key"
_POS = "_series_pos"


def _minute_status(spark: SparkSession, minutes: DataFrame, lookback_us: int, scratch: str) -> DataFrame:
    """Productive flag of every minute: ``minute_ts``, ``a`` (latest predecessor minute), ``productive``."""
    gap = F.expr(f"INTERVAL {lookback_us // 60_000_000} MINUTES")
    prev = latest_before(minutes, "minute_ts", F.lit(True), "prev_minute")
    first_a = minutes.filter(F.col("a").isNotNull()).agg(F.min("minute_ts")).first()[0]
    m = minutes.join(prev, "minute_ts", "left")
    status = (
        F.when(F.col("a").isNull(), F.lit("N"))
        .when(F.col("minute_ts") == F.lit(first_a), F.lit("P"))
        .when(F.col("a") >= F.col("prev_minute") - gap, F.lit("P"))
        .otherwise(F.lit("?"))
    )
    state = m.select("minute_ts", "a", status.alias("status"))
    iteration = 0
    while True:
        path = f"{scratch}/minute_status/{iteration}"
        state.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
        if state.filter(F.col("status") == "?").limit(1).count() == 0:
            break
        last_p = latest_before(state, "minute_ts", F.col("status") == "P", "_last_p")
        last_q = latest_before(state, "minute_ts", F.col("status") == "?", "_last_q")
        s = state.join(last_p, "minute_ts").join(last_q, "minute_ts")
        bound = F.col("a") + gap
        resolved = (
            F.when(F.col("status") != "?", F.col("status"))
            .when(F.col("_last_p") > bound, F.lit("N"))
            .when(F.col("_last_q").isNull() | (F.col("_last_q") <= bound), F.lit("P"))
            .otherwise(F.lit("?"))
        )
        state = s.select("minute_ts", "a", resolved.alias("status"))
        iteration += 1
    return state.select("minute_ts", (F.col("status") == "P").alias("productive"))


def features_replay(spark: SparkSession, quotes: DataFrame, scratch: str,
                    params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                    block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows a minute-by-minute replay of incremental feature runs appends, from an empty table."""
    lookback = params.lookback_minutes if lookback_minutes is None else lookback_minutes
    lookback_us = lookback * 60_000_000
    zw, vw = params.z_window, params.vol_window
    reach = max(zw, vw) + 1
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price")
    s = rolling_returns(q, vol_window=vw, z_window=zw, block_rows=block_rows,
                        minute_lags=(1, reach), keep_positions=True)
    path = f"{scratch}/series"
    s.write.mode("overwrite").parquet(path)
    s = spark.read.parquet(path)

    with_ret = s.filter(F.col("ret_1m").isNotNull())
    minutes = quotes.select("minute_ts").distinct().join(
        with_ret.groupBy("minute_ts").agg(F.max("minute_lag_1").alias("a")), "minute_ts", "left")
    status = _minute_status(spark, minutes, lookback_us, scratch)
    marks = latest_before(status, "minute_ts", F.col("productive"), "_mark")
    starts = marks.select(
        "minute_ts", F.timestamp_micros(F.unix_micros("_mark") - F.lit(lookback_us)).alias("_start"))

    rows = with_ret.join(starts, "minute_ts", "left").filter(
        F.col("_start").isNull() | (F.col("minute_lag_1") >= F.col("_start")))
    whole = F.col("_start").isNull() | F.coalesce(F.col(f"minute_lag_{reach}") >= F.col("_start"), F.lit(False))
    kept = rows.filter(whole).select("ts", "minute_ts", "symbol", "ret_1m", F.col("vol").alias("vol_15m"),
                                     F.col("z").alias("zret_60m"))
    cut = rows.filter(~whole)

    width = 1 << max(1, (reach - 1).bit_length())
    own = F.floor((F.col(_POS) - 1) / width)
    targets = cut.select(_KEY, _POS, "_start", "ts", "minute_ts", "symbol", "ret_1m").withColumn(
        "_bucket", F.explode(F.array(own, own - 1)))
    frame_rows = s.select(
        F.col(_KEY), F.col(_POS).alias("_p"), F.col("minute_ts").alias("_pm"),
        F.col("minute_lag_1").alias("_pm1"), F.col("ret_1m").alias("_pr"),
        F.floor((F.col(_POS) - 1) / width).alias("_bucket"))
    pairs = targets.join(frame_rows, [_KEY, "_bucket"], "inner").filter(
        (F.col("_p") <= F.col(_POS)) & (F.col("_p") >= F.col(_POS) - zw) & (F.col("_pm") >= F.col("_start")))
    eff = F.when(F.col("_pm1") >= F.col("_start"), F.col("_pr"))
    in_vol = F.col("_p") >= F.col(_POS) - vw
    rebuilt = pairs.groupBy(_KEY, _POS, "ts", "minute_ts", "symbol", "ret_1m").agg(
        F.stddev_samp(F.when(in_vol, eff)).alias("vol_15m"),
        F.avg(eff).alias("_mean"),
        F.stddev_samp(eff).alias("_dev"),
    ).select("ts", "minute_ts", "symbol", "ret_1m", "vol_15m",
             F.try_divide(F.col("ret_1m") - F.col("_mean"), F.col("_dev")).alias("zret_60m"))
    return kept.unionByName(rebuilt)
