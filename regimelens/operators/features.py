"""Per-symbol features: returns, rolling volatility and rolling z-scores.

Frames count quotes, not minutes: with ``vol_window=15`` the volatility of a
quote is taken over it and the 15 quotes of its symbol before it. Symbols
compare exactly; null symbols form one series. Quotes with a NaN price are
ignored; repeated quotes all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens import config
from regimelens.config import ScoreParams
from regimelens.operators.series import quote_order, rolling_returns, tick_return, with_previous

FEATURE_COLUMNS = ["ts", "minute_ts", "symbol", "ret_1m", "vol_15m", "zret_60m"]


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a non-NaN price (a NULL price is kept and yields no return)."""
    return quotes.filter(F.col("price").isNull() | ~F.isnan("price"))


def tick_returns(quotes: DataFrame) -> DataFrame:
    """Every usable quote with its return over the symbol's previous quote."""
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price")
    return with_previous(q, ["price"]).select(
        "ts", "minute_ts", "symbol", "price", tick_return(F.col("price"), F.col("prev_price")).alias("ret_1m")
    )


def rolling_volatility(quotes: DataFrame, n: int = 15, block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sample deviation of returns over each quote and the ``n`` before it."""
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price")
    return (
        rolling_returns(q, vol_window=n, block_rows=block_rows)
        .filter(F.col("ret_1m").isNotNull())
        .select("ts", "minute_ts", "symbol", "ret_1m", "vol")
    )


def rolling_zscores(quotes: DataFrame, n: int = 60, block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Z-score of each return against the current and ``n`` preceding returns."""
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price")
    return (
        rolling_returns(q, z_window=n, block_rows=block_rows)
        .filter(F.col("ret_1m").isNotNull())
        .select("ts", "minute_ts", "symbol", "ret_1m", "z")
    )


def compute_features(quotes: DataFrame, params: ScoreParams = config.DEFAULT_PARAMS,
                     block_rows: int = config.DEFAULT_BLOCK_ROWS, owed: Column | None = None,
                     ties: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows for every quote with a return, computed on ``quotes`` alone.

    With ``owed``, only the quotes for which it is true get a row; the others still enter the windows.
    ``ties`` names the columns that order quotes of equal time and price.
    """
    q = usable_quotes(quotes).select("ts", "minute_ts", "symbol", "price", *ties,
                                     (F.lit(True) if owed is None else owed).alias("_owed"))
    return (
        rolling_returns(q, vol_window=params.vol_window, z_window=params.z_window, block_rows=block_rows,
                        order=[*quote_order(), *map(F.col, ties)])
        .filter(F.col("ret_1m").isNotNull() & F.col("_owed"))
        .select("ts", "minute_ts", "symbol", "ret_1m",
                F.col("vol").alias("vol_15m"), F.col("z").alias("zret_60m"))
    )


def feature_marks(features: DataFrame) -> DataFrame:
    """Per non-null symbol: newest feature minute and number of feature rows."""
    return (
        features.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("minute_ts").alias("last_minute_ts"), F.count(F.lit(1)).alias("feature_rows"))
    )


def newest_minute_micros(df: DataFrame, col: str = "minute_ts") -> int | None:
    """Greatest value of a timestamp column as epoch microseconds; None when empty.

    Only this one scalar is brought to the driver, so that later filters on it
    are literals that prune parquet row groups.
    """
    return df.agg(F.max(F.unix_micros(F.col(col)))).first()[0]


def oldest_minute_micros(df: DataFrame, col: str = "minute_ts") -> int | None:
    return df.agg(F.min(F.unix_micros(F.col(col)))).first()[0]


def at_or_after(df: DataFrame, micros: int | None, col: str = "minute_ts") -> DataFrame:
    """Rows with ``col`` at or after an instant given in epoch microseconds."""
    return df.filter(F.col(col) >= F.timestamp_micros(F.lit(micros)))


def at_minute(df: DataFrame, micros: int | None, col: str = "minute_ts") -> DataFrame:
    if micros is None:
        return df.limit(0)
    return df.filter(F.col(col) == F.timestamp_micros(F.lit(micros)))


def lookback_start(features: DataFrame, lookback_minutes: int) -> int | None:
    """Where an incremental run starts to read quotes: the lookback before the newest feature minute.

    Epoch microseconds; None without features, when all quotes are read.
    """
    mark = newest_minute_micros(features)
    return None if mark is None else mark - lookback_minutes * 60_000_000


def lookback_quotes(quotes: DataFrame, features: DataFrame, lookback_minutes: int) -> DataFrame:
    """Quotes at or after the newest feature minute minus the lookback; all when no features."""
    start = lookback_start(features, lookback_minutes)
    return quotes if start is None else at_or_after(quotes, start)


def unfeatured_quotes(quotes: DataFrame, features: DataFrame) -> DataFrame:
    """Quotes newer than their symbol's newest feature minute; null symbols always kept."""
    return after_symbol_marks(quotes, features)


def after_symbol_marks(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Rows strictly newer than their symbol's newest stored feature minute.

    Symbols without stored features and null symbols keep all their rows.
    """
    # One row per symbol, derived from a large table: adaptive execution sizes it at run time and
    # broadcasts it when small, so no extra pass is spent counting it.
    marks = features.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max("minute_ts").alias("_mark")
    )
    return (
        rows.join(marks, "symbol", "left")
        .filter(F.col("_mark").isNull() | (F.col("minute_ts") > F.col("_mark")))
        .select(*rows.columns)
    )


def features_incremental(candidates: DataFrame, features: DataFrame, params: ScoreParams = config.DEFAULT_PARAMS,
                         block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows an incremental run owes: computed on the quotes of the lookback, newer than each mark."""
    return after_symbol_marks(compute_features(candidates, params, block_rows), features)


def latest_feature_snapshot(features: DataFrame) -> DataFrame:
    """Every feature row at the table's newest minute."""
    return at_minute(features, newest_minute_micros(features))


def minute_bounds_micros(df: DataFrame, col: str = "minute_ts") -> tuple[int | None, int | None]:
    """Least and greatest value of a timestamp column as epoch microseconds."""
    row = df.agg(F.min(F.unix_micros(F.col(col))), F.max(F.unix_micros(F.col(col)))).first()
    return row[0], row[1]
