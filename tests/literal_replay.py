"""A literal replay of incremental feature runs: one run per stored minute, in order, in plain Python.

Slow by design; it checks the one-pass replay on small tables.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pandas as pd

COLUMNS = ["ts", "minute_ts", "symbol", "ret_1m", "vol_15m", "zret_60m"]


def literal_replay(quotes_path: str, lookback_minutes: int = 65) -> pd.DataFrame:
    quotes = pd.read_parquet(quotes_path)
    by_symbol = defaultdict(list)
    for q in quotes.itertuples():
        if q.price is not None and not math.isnan(q.price):
            ts = None if pd.isna(q.ts) else q.ts
            by_symbol[None if pd.isna(q.symbol) else q.symbol].append((q.minute_ts, ts, q.price))
    for rows in by_symbol.values():
        rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or r[0], r[2]))
    found, newest, marks = [], None, {}
    for now in sorted(quotes["minute_ts"].unique()):
        since = None if newest is None else newest - timedelta(minutes=lookback_minutes)
        fresh = [row for symbol, rows in by_symbol.items() for row in _owed(symbol, rows, since, now, marks.get(symbol))]
        for row in fresh:
            if row[2] is not None:
                marks[row[2]] = max(marks.get(row[2], row[1]), row[1])
            newest = row[1] if newest is None else max(newest, row[1])
        found += fresh
    return pd.DataFrame(found, columns=COLUMNS)


def _owed(symbol, rows, since, now, mark):
    """The feature rows of one symbol that a run at minute ``now`` adds."""
    seen = [r for r in rows if r[0] <= now and (since is None or r[0] >= since)]
    if not seen or (seen[-1][0] != now if symbol is None else mark is not None and seen[-1][0] <= mark):
        return
    yield from feature_rows(symbol, seen, lambda minute: minute == now if symbol is None else mark is None or minute > mark)


def feature_rows(symbol, seen, is_new):
    """The feature rows of a symbol's quotes (minute, ts, price) in order, for the minutes that are new."""
    returns = [None] + [b[2] / a[2] - 1 if a[2] else None for a, b in zip(seen, seen[1:])]
    for i, (minute, ts, _) in enumerate(seen):
        if returns[i] is not None and is_new(minute):
            short = [r for r in returns[max(i - 15, 0):i + 1] if r is not None]
            long = [r for r in returns[max(i - 60, 0):i + 1] if r is not None]
            spread = statistics.stdev(long) if len(long) > 1 else None
            yield (ts, minute, symbol, returns[i], statistics.stdev(short) if len(short) > 1 else None,
                   (returns[i] - statistics.fmean(long)) / spread if spread else None)
