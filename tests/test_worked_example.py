"""A hand-computed example with small windows, and the laws the scores obey.

Universe SPY (+1, weight 0.6) and TLT (-1, weight 0.4); ZZZ is not in it.
z_window=2, vol_window=1, thresholds 0.5 and -0.5; prices per minute 0..4.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import regime as reg
from regimelens.operators import reports as rep
from regimelens.operators.dimension import universe_dim

T0 = datetime(2024, 1, 1)
PRICES = {
    "SPY": [100, 102, 101, 104, 104],
    "TLT": [50, 49, 49.5, 48, 48.5],
    "ZZZ": [10, 11, 10, 12, 11],
}
PARAMS = ScoreParams(z_window=2, vol_window=1)

EXPECTED_FEATURES = {
    ("SPY", 1): (0.020000, None, None),
    ("SPY", 2): (-0.009804, 0.021075, -0.707107),
    ("SPY", 3): (0.029703, 0.027936, 0.796737),
    ("SPY", 4): (0.000000, 0.021003, -0.322433),
    ("TLT", 1): (-0.020000, None, None),
    ("TLT", 2): (0.010204, 0.021358, 0.707107),
    ("TLT", 3): (-0.030303, 0.028643, -0.804496),
    ("TLT", 4): (0.010417, 0.028793, 0.581877),
    ("ZZZ", 1): (0.100000, None, None),
    ("ZZZ", 2): (-0.090909, 0.134993, -0.707107),
    ("ZZZ", 3): (0.200000, 0.205704, 0.881599),
    ("ZZZ", 4): (-0.083333, 0.200347, -0.554355),
}
EXPECTED_SCORES = {1: (0.0, "NEUTRAL"), 2: (-0.707107, "RISK_OFF"), 3: (0.799841, "RISK_ON"),
                   4: (-0.426211, "NEUTRAL")}
EXPECTED_DASHBOARD = {
    1: (0.0, 0.0, 0.0),
    2: (-0.009804, 0.010204, -0.090909),
    3: (0.019608, -0.020408, 0.090909),
    4: (0.019608, -0.010204, 0.0),
}


def minute(i):
    return T0 + timedelta(minutes=i)


@pytest.fixture(scope="module")
def quotes(spark):
    rows = [(minute(i) + timedelta(seconds=1), minute(i), s, float(p))
            for s, ps in PRICES.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, schemas.QUOTES)


@pytest.fixture(scope="module")
def universe(spark):
    assets = spark.createDataFrame(
        [("SPY", "SPY", 1, 0.6, "equity_us"), ("TLT", "TLT", -1, 0.4, "bonds")], schemas.ASSETS
    )
    return universe_dim(assets)


def _idx(ts):
    return int((ts - T0).total_seconds() // 60)


def _close(a, b, tol=1e-6):
    if b is None:
        return a is None
    return a is not None and abs(a - b) <= tol


@pytest.mark.parametrize("block_rows", [1_000_000, 4])
def test_features(quotes, block_rows):
    got = {(r.symbol, _idx(r.minute_ts)): (r.ret_1m, r.vol_15m, r.zret_60m)
           for r in feat.compute_features(quotes, PARAMS, block_rows).collect()}
    assert set(got) == set(EXPECTED_FEATURES)
    for k, exp in EXPECTED_FEATURES.items():
        assert all(_close(a, b) for a, b in zip(got[k], exp)), (k, got[k], exp)


def test_scores_and_ranking(quotes, universe):
    f = feat.compute_features(quotes, PARAMS)
    got = {_idx(r.minute_ts): (r.score, r.label) for r in reg.regime_history(f, universe, PARAMS).collect()}
    assert set(got) == set(EXPECTED_SCORES)
    for k, (score, label) in EXPECTED_SCORES.items():
        assert _close(got[k][0], score) and got[k][1] == label
    ranked = reg.regime_latest_contribs(f, universe).orderBy("position").collect()
    assert [r.symbol for r in ranked] == ["ZZZ", "SPY", "TLT"]
    assert [r.position for r in ranked] == [1, 2, 3]


def test_dashboard_and_spans(spark, quotes, universe):
    f = feat.compute_features(quotes, PARAMS)
    scores = reg.regime_history(f, universe, PARAMS)
    first, last = feat.minute_bounds_micros(scores)
    cum = rep.cumulative_since(quotes, universe, first)
    board = rep.dashboard(scores, cum, last).collect()
    assert [_idx(r.minute_ts) for r in board] == [1, 2, 3, 4]
    for r in board:
        exp = EXPECTED_DASHBOARD[_idx(r.minute_ts)]
        assert all(_close(a, b) for a, b in zip((r.ret_risk_on, r.ret_risk_off, r.ret_fx), exp)), r
    spans = sorted((_idx(r.start_ts), _idx(r.end_ts), r.label) for r in rep.regime_spans(scores).collect())
    assert spans == [(2, 3, "RISK_OFF"), (3, 4, "RISK_ON")]


def test_laws_on_stored_quotes(spark, data_root):
    from regimelens.sources import tables

    d = f"{data_root}/sf0.01"
    q = tables.stored_quotes(spark, d)
    uni = universe_dim(tables.assets(spark, d))
    base = feat.compute_features(q)
    # Scaling one symbol's prices changes no feature.
    sym = q.filter(F.col("symbol").isNotNull()).select("symbol").first()[0]
    scaled = q.withColumn("price", F.when(F.col("symbol") == sym, F.col("price") * 3.0).otherwise(F.col("price")))
    a = base.filter(F.col("symbol") == sym).orderBy("minute_ts", "ts", "ret_1m").collect()
    b = feat.compute_features(scaled).filter(F.col("symbol") == sym).orderBy("minute_ts", "ts", "ret_1m").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x.ret_1m, y.ret_1m, 1e-9) and _close(x.zret_60m, y.zret_60m, 1e-6)
    # |z| over k values is at most (k-1)/sqrt(k); with 61 values that is below 7.75.
    assert base.filter(F.abs("zret_60m") > 60 / 61 ** 0.5 + 1e-9).count() == 0
    # Negating every orientation negates every score; contributions sum to the score.
    flipped = uni.withColumn("orientation", -F.col("orientation"))
    s1 = {r.minute_ts: r.score for r in reg.regime_history(base, uni).collect()}
    s2 = {r.minute_ts: r.score for r in reg.regime_history(base, flipped).collect()}
    assert s1.keys() == s2.keys() and all(_close(s1[k], -s2[k], 1e-9) for k in s1)
    sums = {r.minute_ts: r.s for r in reg.contributions(base, uni).groupBy("minute_ts").agg(
        F.coalesce(F.sum("contrib"), F.lit(0.0)).alias("s")).collect()}
    assert all(_close(sums[k], s1[k], 1e-9) for k in s1)


@pytest.mark.parametrize("block_rows", [150, 1000])
def test_blocks_equal_whole_series(spark, data_root, block_rows):
    from regimelens.sources import tables

    q = tables.stored_quotes(spark, f"{data_root}/odd")
    whole = feat.compute_features(q).toPandas()
    split = feat.compute_features(q.repartition(7), block_rows=block_rows).toPandas()
    from tests.helpers import assert_same_rows

    assert_same_rows(split, whole)
