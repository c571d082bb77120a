"""Per-symbol series windows that stay parallel when one symbol is hot.

Returns, rolling volatility and rolling z-scores are row-based windows over
each symbol's quotes. Partitioning the window by symbol alone would send a
hot symbol's whole history to one task, so the series is cut into blocks of
``block_rows`` quotes and every block also receives the quotes just before it
that its frames reach back to. The result is exact whatever the gaps in time.

Steps:

1. number each quote within its (symbol, hour) slice with a window;
2. count each slice and take, per symbol, the running total of earlier
   slices as the slice's offset (a small table, one row per slice);
3. position = offset + number within slice; block = position div block_rows;
   the last ``reach`` quotes of a block are copied into the next block as
   context rows;
4. run the row windows per (symbol, block) ordered by position and drop the
   context rows.

Null symbols form one series of their own, like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens import config

# Quote order within a symbol: minute, then fetch time with missing times
# first, then price.
def quote_order() -> list[Column]:
    return [F.col("minute_ts").asc(), F.col("ts").asc_nulls_first(), F.col("price").asc()]


# Width of the slices that positions are counted in.
SLICE_UNIT = "hour"

_KEY = "_series_key"
_POS = "_series_pos"
_BLOCK = "_series_block"
_CONTEXT = "_series_context"


def series_key(symbol: Column) -> Column:
    """A non-null key per symbol, with null symbols sharing one key of their own."""
    return F.coalesce(F.concat(F.lit("+"), symbol), F.lit("-"))


def with_positions(df: DataFrame, order: list[Column], key: Column, slice_col: Column) -> DataFrame:
    """Add ``_series_key`` and a 1-based ``_series_pos`` within each key's order."""
    keyed = df.withColumn(_KEY, key).withColumn("_slice", slice_col)
    x = keyed.withColumn("_in_slice", F.row_number().over(Window.partitionBy(_KEY, "_slice").orderBy(*order)))
    # Slice sizes are counted with a map-side partial aggregate: one small row per slice crosses the network.
    sizes = keyed.groupBy(_KEY, "_slice").agg(F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(_KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _KEY, "_slice", F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        x.join(offsets, [_KEY, "_slice"], "inner")
        .withColumn(_POS, F.col("_offset") + F.col("_in_slice"))
        .drop("_slice", "_in_slice", "_offset")
    )


def blocked(df: DataFrame, reach: int, block_rows: int) -> tuple[DataFrame, int]:
    """Assign blocks and copy the last ``reach`` rows of each block into the next one."""
    block_rows = max(int(block_rows), 2 * (reach + 1))
    idx = F.col(_POS) - 1
    own = F.floor(idx / block_rows)
    spill = (idx % block_rows) >= (block_rows - reach)
    copies = F.when(spill & F.lit(reach > 0), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(_BLOCK, own + F.col("_copy"))
        .withColumn(_CONTEXT, F.col("_copy") == 1)
        .drop("_copy")
    )
    return out, block_rows


def series_window(frame_start: int | None = None) -> Window:
    """Window over one block of a series in position order, optionally a row frame."""
    w = Window.partitionBy(_KEY, _BLOCK).orderBy(_POS)
    if frame_start is not None:
        w = w.rowsBetween(-frame_start, Window.currentRow)
    return w


def rolling_returns(
    quotes: DataFrame,
    vol_window: int | None = None,
    z_window: int | None = None,
    block_rows: int = config.DEFAULT_BLOCK_ROWS,
    order: list[Column] | None = None,
    symbol_col: str = "symbol",
    minute_lags: tuple[int, ...] = (),
    keep_positions: bool = False,
    z_windows: tuple[int, ...] = (),
    slice_col: Column | None = None,
) -> DataFrame:
    """Add ``ret_1m`` and, when their windows are given, ``vol`` and ``z``.

    ``ret_1m`` is price over the previous price of the same symbol minus 1,
    NULL for a symbol's first quote and after a price of 0. ``vol`` is the
    sample deviation of the non-null returns among the current and
    ``vol_window`` preceding quotes; ``z`` is the return minus the mean over
    the sample deviation, on the current and ``z_window`` preceding quotes,
    NULL when that deviation is 0 or NULL. Every input row is returned.

    ``minute_lags`` adds ``minute_lag_k``, the minute of the quote ``k``
    places earlier in the series; ``keep_positions`` keeps the series key and
    position columns. ``z_windows`` adds ``z_n`` for each of its windows, all from
    the same positions. An ``order`` that doesn't start with the minute needs a
    non-null ``slice_col`` that ascends with it and cuts a series into small parts.
    """
    order = order or quote_order()
    windows = [w for w in (vol_window, z_window, *z_windows) if w is not None]
    reach = max([(max(windows) + 1) if windows else 1, *minute_lags])
    if slice_col is None:
        slice_col = F.date_trunc(SLICE_UNIT, F.col("minute_ts"))
    x = with_positions(quotes, order, series_key(F.col(symbol_col)), slice_col)
    x, _ = blocked(x, reach, block_rows)
    prev = F.lag("price").over(series_window())
    x = x.withColumn("ret_1m", F.try_divide(F.col("price"), prev) - F.lit(1.0))
    if vol_window is not None:
        x = x.withColumn("vol", F.stddev_samp("ret_1m").over(series_window(vol_window)))
    scored = {"z": z_window} if z_window is not None else {}
    for name, n in (scored | {f"z_{n}": n for n in z_windows}).items():
        zf = series_window(n)
        x = x.withColumn(
            name,
            F.try_divide(F.col("ret_1m") - F.avg("ret_1m").over(zf), F.stddev_samp("ret_1m").over(zf)),
        )
    for k in minute_lags:
        x = x.withColumn(f"minute_lag_{k}", F.lag("minute_ts", k).over(series_window()))
    x = x.filter(~F.col(_CONTEXT)).drop(_BLOCK, _CONTEXT)
    return x if keep_positions else x.drop(_KEY, _POS)


def with_previous(
    df: DataFrame,
    cols: list[str],
    order: list[Column] | None = None,
    symbol_col: str = "symbol",
) -> DataFrame:
    """Add ``prev_<col>``: the value of ``col`` in the previous quote of the same symbol.

    Needs a single shuffle: quotes are ordered within their (symbol, hour)
    slice, and the first quote of a slice takes the last quote of the
    symbol's previous non-empty slice from a table of one row per slice. A
    hot symbol is spread over its slices like any other.
    """
    order = order or quote_order()
    x = df.withColumn(_KEY, series_key(F.col(symbol_col))).withColumn(
        "_slice", F.date_trunc(SLICE_UNIT, F.col("minute_ts"))
    )
    w = Window.partitionBy(_KEY, "_slice").orderBy(*order)
    x = x.withColumn("_in_slice", F.row_number().over(w))
    for c in cols:
        x = x.withColumn(f"_lag_{c}", F.lag(c).over(w))
    lasts = x.groupBy(_KEY, "_slice").agg(F.max_by(F.struct(*cols), F.col("_in_slice")).alias("_last"))
    carry = lasts.select(
        _KEY, "_slice", F.lag("_last").over(Window.partitionBy(_KEY).orderBy("_slice")).alias("_carry")
    )
    x = x.join(carry, [_KEY, "_slice"], "left")
    for c in cols:
        x = x.withColumn(
            f"prev_{c}",
            F.when(F.col("_in_slice") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    return x.drop(_KEY, "_slice", "_in_slice", "_carry", *[f"_lag_{c}" for c in cols])


def tick_return(price: Column, prev_price: Column) -> Column:
    """Price over the previous price minus 1; NULL without a previous price or after a price of 0."""
    return F.try_divide(price, prev_price) - F.lit(1.0)
