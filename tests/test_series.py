"""The one-shuffle previous-quote lookup against a plain per-symbol sort in Python."""

import random
from datetime import datetime, timedelta

from regimelens.operators.series import tick_return, with_previous


def _sort_key(row):
    # minute_ts, then ts with nulls first, then price: nulls sort first in each.
    _, _, minute_ts, ts, price = row
    return (
        minute_ts is not None, minute_ts or datetime.min,
        ts is not None, ts or datetime.min,
        price is not None, price or 0.0,
    )


def test_with_previous_equals_per_symbol_sort(spark):
    rng = random.Random(11)
    t0 = datetime(2025, 3, 3, 9)
    rows = []
    # Made-up quotes: three symbols and a null symbol over hours with gaps, equal (minute, ts) pairs,
    # exact duplicates, null times and a zero price.
    for i in range(600):
        symbol = rng.choice(["AAA", "AAA", "AAA", "BBB", "CCC", None])
        hour = rng.choice([0, 1, 2, 5, 6, 30])
        minute = t0 + timedelta(hours=hour, minutes=rng.randrange(3))
        ts = None if rng.random() < 0.05 else minute + timedelta(seconds=rng.choice([0, 0, 7, 31]))
        price = 0.0 if rng.random() < 0.01 else round(rng.uniform(90, 110), 2)
        minute_ts = None if rng.random() < 0.02 else minute
        rows.append((i, symbol, minute_ts, ts, price))
    rows += [(600 + k, *rows[k][1:]) for k in range(0, 40, 4)]
    df = spark.createDataFrame(rows, "id long, symbol string, minute_ts timestamp, ts timestamp, price double")

    got = {
        r.id: (r.prev_price, r.prev_ts, r.ret)
        for r in with_previous(df, ["price", "ts"])
        .withColumn("ret", tick_return("price", "prev_price"))
        .collect()
    }

    expected = {}
    for symbol in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == symbol), key=_sort_key)
        prev = None
        for r in ordered:
            prev_price, prev_ts = (prev[4], prev[3]) if prev else (None, None)
            ret = None if prev_price in (None, 0.0) else r[4] / prev_price - 1.0
            expected[r[0]] = (prev_price, prev_ts, ret)
            prev = r
    assert got == expected
