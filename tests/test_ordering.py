"""Day-blocked order helpers against plain Python over the same rows, across several days."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from regimelens.operators import ordering as O


@pytest.fixture(scope="module")
def minutes(spark):
    rng = random.Random(7)
    t0 = datetime(2025, 3, 3)
    # Made-up minutes over six days, two of them empty, with values and flags.
    picked = sorted({t0 + timedelta(days=d, minutes=rng.randrange(1440)) for d in (0, 1, 3, 5) for _ in range(40)})
    rows = [(t, rng.uniform(-0.01, 0.01) if rng.random() > 0.1 else None, rng.random() < 0.3) for t in picked]
    return spark.createDataFrame(rows, "t timestamp, r double, flag boolean"), rows


def test_next_distinct(minutes):
    df, rows = minutes
    got = {r.t: r.nxt for r in O.next_distinct(df, "t", "nxt").collect()}
    times = [r[0] for r in rows]
    assert got == {t: (times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)}


def test_running_product(minutes):
    df, rows = minutes
    got = {r.t: r.p for r in O.running_product(df, "t", {"p": F.lit(1.0) + F.coalesce("r", F.lit(0.0))}).collect()}
    acc = 1.0
    for t, r, _ in rows:
        acc *= 1.0 + (r or 0.0)
        assert math.isclose(got[t], acc, rel_tol=1e-12)


def test_latest_before_and_running_count(minutes):
    df, rows = minutes
    latest = {r.t: r.last for r in O.latest_before(df, "t", F.col("flag"), "last").collect()}
    counts = {r.t: r.n for r in O.running_count(df, "t", F.col("flag"), "n").collect()}
    last, n = None, 0
    for t, _, flag in rows:
        assert latest[t] == last
        n += int(flag)
        assert counts[t] == n
        if flag:
            last = t


def test_previous_value(minutes):
    df, rows = minutes
    got = {r.t: r.prev for r in O.previous_value(df, "t", "flag", "prev").collect()}
    assert got == {t: (rows[i - 1][2] if i else None) for i, (t, _, _) in enumerate(rows)}


def test_ordered_positions(spark):
    rng = random.Random(3)
    # Made-up contributions with ties and missing values.
    rows = [(rng.choice(["A", "B", "C", None]), rng.choice([None, 0.0, 0.5, -0.25, rng.uniform(-1, 1)]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "symbol string, contrib double")
    got = O.ordered_positions(df, [F.col("contrib").desc_nulls_last(), F.col("symbol").asc_nulls_last()]).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    key = lambda r: (r.contrib is None, -(r.contrib or 0.0), r.symbol is None, r.symbol or "")
    by_pos = [key(r) for r in sorted(got, key=lambda r: r.position)]
    assert by_pos == sorted(by_pos)


def test_positions_of_many_rows_over_many_partitions(spark):
    n = 200_000
    df = spark.range(n, numPartitions=16).select(
        F.rand(5).alias("contrib"), F.concat(F.lit("S"), "id").alias("symbol"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = O.ordered_positions(df, [F.col("contrib").desc_nulls_last(), F.col("symbol").asc_nulls_last()]).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = got.sort_values("position")
    assert got["position"].tolist() == list(range(1, n + 1))
    assert got["contrib"].is_monotonic_decreasing
