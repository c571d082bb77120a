"""Quote records and provider responses against row-at-a-time decoders written from the acceptance rules."""

import json

import duckdb
import pandas as pd
import pytest

from regimelens.functions.times import iso_utc
from regimelens.operators import ingest as ing
from regimelens.operators import provider as prov
from regimelens.plans import ingest as pi
from regimelens.plans.universe import UNIVERSE_DIM_SQL
from tests import rowwise_decoders as R
from tests.helpers import duck


def _records(data_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM '{data_dir}/quote_messages.parquet'"
    ).fetchall()


def _micros(t):
    return pd.Timestamp(t).value // 1000


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quote_ingest_and_rejects_match_rowwise_decoders(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    accepted, rejected = {}, {}
    for topic, part, off, value in _records(data_dir):
        reason, fields = R.decode_quote(value)
        key = (topic, part, off)
        if reason:
            rejected[key] = reason
        else:
            ts, minute_ts, symbol, price = fields
            accepted[key] = (_micros(ts), _micros(minute_ts), symbol, price)
    got = pi.quote_ingest(spark, data_dir).toPandas()
    got_acc = {
        (r.topic, r.partition, r.offset): (_micros(R.utc_naive(r.ts)), _micros(R.utc_naive(r.minute_ts)),
                                           r.symbol, r.price)
        for r in got.itertuples()
    }
    assert len(got) == len(got_acc)
    assert got_acc == accepted
    rej = pi.quote_rejects(spark, data_dir).toPandas()
    assert {(r.topic, r.partition, r.offset): r.reason for r in rej.itertuples()} == rejected
    assert not (set(got_acc) & set(rejected))


def test_each_reject_reason_is_reachable(spark):
    # Made-up records, one per reason, plus one good record.
    values = [
        None,
        b"\xc3\x28",
        b'{"ts": "2025-03-03T00:01:00+00:00", "minute_ts": "2025-03-03T00:01:00+00:00", "symbol": "A"',
        b"[1, 2]",
        b'{"ts": "2025-03-03T00:01:00Z", "minute_ts": "2025-03-03T00:01:00Z", "symbol": "A"}',
        b'{"ts": "2025-03-03T00:01:00Z", "minute_ts": "2025-03-03T00:01:00Z", "symbol": null, "price": 1}',
        b'{"ts": "2025-03-03T00:01:00Z", "minute_ts": "2025-03-03T00:01:00Z", "symbol": 7, "price": 1}',
        b'{"ts": "2025-03-03T00:01:00Z", "minute_ts": "2025-03-03T00:01:00Z", "symbol": "A", "price": "NaN"}',
        b'{"ts": "2025-03-03T00:01:00Z", "minute_ts": "2025-03-03T00:01:00Z", "symbol": "A", "price": true}',
        b'{"ts": "2025-03-03 00:01:00", "minute_ts": "2025-03-03T00:01:00Z", "symbol": "A", "price": 1}',
        b'{"ts": "2025-03-03T00:01:00Z\\n", "minute_ts": "2025-03-03T00:01:00Z", "symbol": "A", "price": 1}',
        b'{"ts": "2025-03-03T02:01:00.5+02:00", "minute_ts": "2025-03-03T02:01:00+02:00", "symbol": "a",'
        b' "price": " 1.5e0 ", "raw": "x"}',
    ]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "key binary, value binary")
    dec = {r.offset: r for r in ing.decode_records(df).collect()}
    reasons = [dec[i].reason for i in range(len(values))]
    assert reasons == ["null_value", "bad_json", "bad_json", "bad_json", "missing_key", "null_field",
                       "bad_symbol", "bad_price", "bad_price", "bad_time", "bad_time", None]
    good = dec[len(values) - 1]
    assert good.symbol == "a" and good.price == 1.5
    assert _micros(good.ts) == _micros("2025-03-03T00:01:00.5") and _micros(good.minute_ts) == _micros(
        "2025-03-03T00:01:00")


def test_publish_then_ingest_round_trips(spark, data_root):
    data_dir = f"{data_root}/odd"
    msgs = pi.quote_publish(spark, data_dir)
    records = msgs.selectExpr("'t' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset",
                              "CAST(NULL AS TIMESTAMP) AS timestamp", "CAST(key AS BINARY) AS key",
                              "CAST(value AS BINARY) AS value")
    back = ing.quote_ingest(records).select("ts", "minute_ts", "symbol", "price").toPandas()
    expected = duck(data_dir, "SELECT ts, minute_ts, symbol, price FROM stored_quotes WHERE symbol IS NOT NULL "
                              "AND ts IS NOT NULL AND isfinite(price)")
    key = lambda d: sorted((_micros(R.utc_naive(a)), _micros(R.utc_naive(b)), c, p)
                           for a, b, c, p in d.itertuples(index=False, name=None))
    assert key(back) == key(expected)
    sample = json.loads(msgs.first().value)
    assert set(sample) == {"ts", "minute_ts", "symbol", "price", "provider"}
    assert sample["ts"].endswith("+00:00") and len(sample["ts"]) == len("2025-03-03T00:01:00.200000+00:00")


def test_iso_rendering_keeps_microseconds(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-03-03 00:01:00.2' AS t")
    assert df.select(iso_utc(df.t)).first()[0] == "2025-03-03T00:01:00.200000+00:00"


def _lookup(data_dir):
    uni = duck(data_dir, UNIVERSE_DIM_SQL)
    counts = uni.groupby("provider_symbol").size()
    return {ps: uni[uni.provider_symbol == ps].name.iloc[0] for ps, n in counts.items() if n == 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_provider_jobs_match_rowwise_decoders(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    landed = con.execute(
        f"SELECT DISTINCT fetched_at, provider_symbol, http_status, body FROM '{data_dir}/provider_responses.parquet'"
    ).fetchall()
    lookup = _lookup(data_dir)
    exp_acc, exp_rej, exp_price, exp_ts = [], [], [], []
    for fetched_at, ps, status, body in landed:
        fa = R.utc_naive(fetched_at)
        doc = R.parse_body(body)
        if doc is not None:
            exp_price.append((_micros(fa), ps, R.body_price(doc)))
            exp_ts.append((_micros(fa), ps, R.body_time(doc, fa)))
        reason, out = R.classify_response(status, body, ps, lookup)
        if reason:
            exp_rej.append((_micros(fa), ps, status, reason))
        else:
            exp_acc.append((_micros(fa), out[0], out[1]))
    got = pi.provider_to_quotes(spark, data_dir).toPandas()
    assert sorted((_micros(R.utc_naive(r.fetched_at)), r.symbol, r.price) for r in got.itertuples()) == sorted(exp_acc)
    for r in got.itertuples():
        v = json.loads(r.value)
        assert set(v) == {"ts", "minute_ts", "symbol", "price", "provider"}
        assert v["symbol"] == r.key == r.symbol and v["price"] == r.price and v["provider"] == "primary"
        assert v["minute_ts"].endswith(":00.000000+00:00")
    rej = pi.provider_rejects(spark, data_dir).toPandas()
    assert sorted((_micros(R.utc_naive(r.fetched_at)), r.provider_symbol, r.http_status, r.reason)
                  for r in rej.itertuples()) == sorted(exp_rej)
    price = pi.provider_price_extract(spark, data_dir).toPandas()
    norm = lambda p: None if p is None or p != p else p
    assert sorted(((_micros(R.utc_naive(r.fetched_at)), r.provider_symbol, norm(r.price)) for r in price.itertuples()),
                  key=repr) == sorted(exp_price, key=repr)
    ts = pi.provider_ts_fallback(spark, data_dir).toPandas()
    assert sorted((_micros(R.utc_naive(r.fetched_at)), r.provider_symbol, r.provider_ts)
                  for r in ts.itertuples()) == sorted(exp_ts)


def test_price_rules_on_edge_bodies(spark):
    bodies = [
        ('{"close": "10", "price": "11"}', 11.0),
        ('{"close": "10", "price": 0}', 10.0),
        ('{"close": "10", "price": ""}', 10.0),
        ('{"close": "10", "price": "n/a"}', 10.0),
        ('{"close": "10", "price": "0"}', 0.0),
        ('{"close": "10"}', 10.0),
        ('{"price": true}', None),
        ('{}', None),
    ]
    df = spark.createDataFrame([(None, "X", 200, b) for b, _ in bodies],
                               "fetched_at timestamp, provider_symbol string, http_status int, body string")
    parsed = prov.with_body(df)
    got = {r.body: r.price for r in parsed.select("body", prov.body_price(parsed["_doc"]).alias("price")).collect()}
    assert [got[b] for b, _ in bodies] == [p for _, p in bodies]
