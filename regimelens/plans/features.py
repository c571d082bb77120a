"""Feature jobs: returns, rolling windows, marks and incremental upkeep."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators.replay import features_replay
from regimelens.plans.common import output_folder, prepare
from regimelens.sources import tables
from regimelens.sources.sinks import write_and_reload

# Per-symbol order shared by the reference queries below: minute, fetch time
# (missing first), price.
_ORDER = "minute_ts, ts NULLS FIRST, price"

# Each symbol's quotes numbered once in series order, so that every window
# below sees identical quotes in the same order.
_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_ORDER}) AS rn
FROM stored_quotes WHERE NOT isnan(price) OR price IS NULL
"""


def _returns_sql(numbered: str) -> str:
    return f"""
SELECT ts, minute_ts, symbol, price, rn,
       price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY rn), 0) - 1 AS ret_1m
FROM ({numbered}) n
"""


def _windows_sql(returns: str) -> str:
    return f"""
SELECT ts, minute_ts, symbol, ret_1m,
       stddev_samp(ret_1m) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 15 PRECEDING AND CURRENT ROW)
         AS vol_15m,
       (ret_1m - avg(ret_1m) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 60 PRECEDING AND CURRENT ROW))
       / nullif(stddev_samp(ret_1m) OVER (PARTITION BY symbol ORDER BY rn
                                          ROWS BETWEEN 60 PRECEDING AND CURRENT ROW), 0) AS zret_60m
FROM ({returns}) r
"""


TICK_RETURNS_SQL = f"SELECT ts, minute_ts, symbol, price, ret_1m FROM ({_returns_sql(_NUMBERED_SQL)}) t"

FEATURES_FULL_SQL = f"SELECT * FROM ({_windows_sql(_returns_sql(_NUMBERED_SQL))}) f WHERE ret_1m IS NOT NULL"

ROLLING_VOLATILITY_SQL = f"""
SELECT ts, minute_ts, symbol, ret_1m, vol_15m AS vol
FROM ({_windows_sql(_returns_sql(_NUMBERED_SQL))}) f WHERE ret_1m IS NOT NULL
"""

ROLLING_ZSCORES_SQL = f"""
SELECT ts, minute_ts, symbol, ret_1m, zret_60m AS z
FROM ({_windows_sql(_returns_sql(_NUMBERED_SQL))}) f WHERE ret_1m IS NOT NULL
"""

FEATURE_MARKS_SQL = """
SELECT symbol, max(minute_ts) AS last_minute_ts, count(*) AS feature_rows
FROM stored_features WHERE symbol IS NOT NULL GROUP BY symbol
"""

LATEST_FEATURE_SNAPSHOT_SQL = """
SELECT * FROM stored_features WHERE minute_ts = (SELECT max(minute_ts) FROM stored_features)
"""

LOOKBACK_QUOTES_SQL = """
SELECT * FROM stored_quotes
WHERE (SELECT max(minute_ts) FROM stored_features) IS NULL
   OR minute_ts >= (SELECT max(minute_ts) FROM stored_features) - INTERVAL 65 MINUTE
"""

UNFEATURED_QUOTES_SQL = """
SELECT q.* FROM stored_quotes q
LEFT JOIN (SELECT symbol, max(minute_ts) AS mark FROM stored_features
           WHERE symbol IS NOT NULL GROUP BY symbol) m ON q.symbol = m.symbol
WHERE m.mark IS NULL OR q.minute_ts > m.mark
"""

_CANDIDATES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_ORDER}) AS rn
FROM stored_quotes
WHERE (NOT isnan(price) OR price IS NULL)
  AND ((SELECT max(minute_ts) FROM stored_features) IS NULL
       OR minute_ts >= (SELECT max(minute_ts) FROM stored_features) - INTERVAL 65 MINUTE)
"""

FEATURES_INCREMENTAL_SQL = f"""
WITH f AS ({_windows_sql(_returns_sql(_CANDIDATES_SQL))})
SELECT f.ts, f.minute_ts, f.symbol, f.ret_1m, f.vol_15m, f.zret_60m
FROM f LEFT JOIN (SELECT symbol, max(minute_ts) AS mark FROM stored_features
                  WHERE symbol IS NOT NULL GROUP BY symbol) m ON f.symbol = m.symbol
WHERE f.ret_1m IS NOT NULL AND (m.mark IS NULL OR f.minute_ts > m.mark)
"""


def tick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored quote with its return over the symbol's previous quote."""
    prepare(spark)
    return feat.tick_returns(tables.stored_quotes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 15,
                       block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rolling sample deviation of each symbol's returns over ``n + 1`` quotes."""
    prepare(spark)
    return feat.rolling_volatility(tables.stored_quotes(spark, data_dir), n, block_rows)


def rolling_zscores(spark: SparkSession, data_dir: str, n: int = 60,
                    block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rolling z-score of each return against the ``n + 1`` latest returns."""
    prepare(spark)
    return feat.rolling_zscores(tables.stored_quotes(spark, data_dir), n, block_rows)


def features_full(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  params: ScoreParams = config.DEFAULT_PARAMS,
                  block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Features over the whole quote history, written as the features table."""
    prepare(spark)
    out = output_folder(spark, "features_full", out_dir)
    f = feat.compute_features(tables.stored_quotes(spark, data_dir), params, block_rows)
    return write_and_reload(spark, f, f"{out}/features", schemas.FEATURES, mode="overwrite")


def feature_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest stored feature minute and its number of feature rows."""
    prepare(spark)
    return feat.feature_marks(tables.stored_features(spark, data_dir))


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row at the newest minute."""
    prepare(spark)
    return feat.latest_feature_snapshot(tables.stored_features(spark, data_dir))


def lookback_quotes(spark: SparkSession, data_dir: str, lookback_minutes: int = 65) -> DataFrame:
    """Stored quotes an incremental run reads: within the lookback before the newest feature minute."""
    prepare(spark)
    start = feat.lookback_start(tables.stored_features(spark, data_dir), lookback_minutes)
    return tables.stored_quotes(spark, data_dir, start)


def unfeatured_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quotes newer than their symbol's newest stored feature minute."""
    prepare(spark)
    return feat.unfeatured_quotes(tables.stored_quotes(spark, data_dir), tables.stored_features(spark, data_dir))


def features_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                         block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows for quotes newer than each symbol's stored mark, appended to the features table.

    The features table is the stored features plus every appended batch under
    ``out_dir/features``; a rerun on it adds no rows.
    """
    prepare(spark)
    out = output_folder(spark, "features_incremental", out_dir)
    return append_batch(spark, owed_features(spark, data_dir, out, params, lookback_minutes, block_rows), out)


def owed_features(spark: SparkSession, data_dir: str, out: str, params: ScoreParams, lookback_minutes: int | None,
                  block_rows: int) -> DataFrame:
    """The feature rows that the table under ``out`` still lacks.

    Rows without a symbol have no mark in the stored features; they are owed until an earlier
    run under ``out`` has appended their minute.
    """
    stored = feature_table(spark, data_dir, out)
    start = feat.lookback_start(stored, params.lookback_minutes if lookback_minutes is None else lookback_minutes)
    rows = feat.features_incremental(tables.stored_quotes(spark, data_dir, start), stored, params, block_rows)
    done = feat.newest_minute_micros(appended_features(spark, out).filter(F.col("symbol").isNull()))
    if done is None:
        return rows
    return rows.filter(F.col("symbol").isNotNull() | (F.col("minute_ts") > F.timestamp_micros(F.lit(done))))


def append_batch(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Append ``rows`` to the features table under ``out`` as one new batch folder."""
    return write_and_reload(spark, rows, f"{out}/feature_batches/{uuid.uuid4().hex}", schemas.FEATURES,
                            mode="overwrite")


def feature_table(spark: SparkSession, data_dir: str, out: str, first: int | None = None,
                  last: int | None = None) -> DataFrame:
    """The features table: stored features plus every batch appended under ``out``, or its minutes in a range."""
    return tables.stored_features(spark, data_dir, first, last).unionByName(appended_features(spark, out, first, last))


def appended_features(spark: SparkSession, out: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return tables.read_parquet(spark, f"{out}/feature_batches/*", schemas.FEATURES, first, last)


def features_incremental_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                                block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The features table a minute-by-minute replay of incremental runs grows from empty, written."""
    prepare(spark)
    out = output_folder(spark, "features_incremental_replay", out_dir)
    rows = features_replay(spark, tables.stored_quotes(spark, data_dir), f"{out}/_work", params,
                           lookback_minutes, block_rows)
    return write_and_reload(spark, rows, f"{out}/features", schemas.FEATURES, mode="overwrite")
