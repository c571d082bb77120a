"""Streams equal their batch jobs, also with duplicates across batches and a restart."""

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.operators import ingest as ing
from regimelens.operators import provider as prov
from regimelens.operators import regime as reg
from regimelens.operators import reports as rep
from regimelens.operators.dimension import universe_dim
from regimelens.sources import tables
from regimelens.sources.streams import read_landed
from regimelens.streaming.batches import latest_per_minute, read_batches, rows_of
from regimelens.streaming.consumer import STORED_QUOTES, consume_by_arrival, start_consumer
from regimelens.streaming.jobs import stream_late_quotes
from regimelens.streaming.quotes import run_to_end, start_provider_stream, start_quote_store
from regimelens.streaming.scores import start_feed, start_regime_scores
from tests import rowwise_decoders as R
from tests.helpers import assert_same_rows
from tests.literal_replay import COLUMNS, feature_rows

DRAIN = {"availableNow": True}


def _split(table: pa.Table, parts: int, repeat_first: int = 0) -> list[pa.Table]:
    """Cut a table into ``parts`` consecutive slices; the last slice also repeats the first rows."""
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    out = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if repeat_first:
        out[-1] = pa.concat_tables([out[-1], table.slice(0, repeat_first)])
    return out


def _land(folder: str, pieces: list[pa.Table], start: int = 0) -> None:
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _run_in_two_goes(spark, data_dir, name, sort_by, start, parts=4, repeat_first=5):
    table = pq.read_table(tables.table_path(data_dir, name)).sort_by(sort_by)
    pieces = _split(table, parts, repeat_first)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(landing, pieces[:-1])
    stream = lambda: read_landed(spark, landing, schemas.TABLES[name], max_files_per_trigger=1)
    run_to_end(start(stream(), out, f"{out}/_checkpoint"))
    _land(landing, pieces[-1:], start=parts - 1)
    run_to_end(start(stream(), out, f"{out}/_checkpoint"))
    # Running again on the same checkpoint with nothing new changes nothing.
    run_to_end(start(stream(), out, f"{out}/_checkpoint"))
    return out


def test_quote_store_equals_ingest_across_restart(spark, odd):
    out = _run_in_two_goes(spark, odd, "quote_messages", [("timestamp", "ascending")],
                           lambda s, o, c: start_quote_store(s, o, c, DRAIN))
    got = rows_of(read_batches(spark, f"{out}/quotes", STORED_QUOTES), STORED_QUOTES).toPandas()
    expected = ing.quote_ingest(tables.quote_messages(spark, odd)).toPandas()
    assert_same_rows(got, expected)
    rejects = spark.read.parquet(f"{out}/quote_rejects").drop("batch_id").toPandas()
    assert_same_rows(rejects, ing.quote_rejects(tables.quote_messages(spark, odd)).toPandas())
    assert spark.read.parquet(f"{out}/quotes").select("batch_id").distinct().count() >= 4


def test_provider_stream_equals_batch_across_restart(spark, odd):
    uni = universe_dim(tables.assets(spark, odd))
    out = _run_in_two_goes(spark, odd, "provider_responses", [("fetched_at", "ascending")],
                           lambda s, o, c: start_provider_stream(s, uni, o, c, trigger=DRAIN))
    got = spark.read.parquet(f"{out}/messages").drop("batch_id").toPandas()
    expected = prov.provider_to_quotes(tables.provider_responses(spark, odd), uni).toPandas()
    assert_same_rows(got, expected)
    rejects = spark.read.parquet(f"{out}/provider_rejects").drop("batch_id").toPandas()
    assert_same_rows(rejects, prov.provider_rejects(tables.provider_responses(spark, odd), uni).toPandas())


def test_regime_scores_rescore_minutes_that_gain_rows(spark, odd):
    uni = universe_dim(tables.assets(spark, odd))
    out = _run_in_two_goes(spark, odd, "stored_features", [("minute_ts", "ascending")],
                           lambda s, o, c: start_regime_scores(spark, s, uni, o, c, trigger=DRAIN), repeat_first=0)
    regime = read_batches(spark, f"{out}/regime", schemas.REGIME)
    got = latest_per_minute(regime, ["score", "label"]).toPandas()
    expected = reg.regime_history(tables.stored_features(spark, odd), uni).toPandas()
    assert_same_rows(got, expected)


def test_feed_emits_each_line_once(spark, odd):
    out = _run_in_two_goes(spark, odd, "stored_regime", [("minute_ts", "ascending")],
                           lambda s, o, c: start_feed(s, o, c, DRAIN), repeat_first=0)
    got = spark.read.parquet(f"{out}/feed").drop("batch_id").toPandas()
    assert_same_rows(got, rep.feed_lines(tables.stored_regime(spark, odd)).toPandas())
    text = spark.read.text(f"{out}/feed_text").count()
    assert text == len(got)


def test_consumer_is_repeatable_and_consistent(spark, odd):
    uni = universe_dim(tables.assets(spark, odd))
    out = _run_in_two_goes(spark, odd, "quote_messages", [("timestamp", "ascending")],
                           lambda s, o, c: start_consumer(spark, s, uni, o, c, trigger=DRAIN))
    quotes = rows_of(read_batches(spark, f"{out}/quotes", STORED_QUOTES), STORED_QUOTES)
    assert_same_rows(quotes.toPandas(), ing.quote_ingest(tables.quote_messages(spark, odd)).toPandas())
    feats = read_batches(spark, f"{out}/features", schemas.FEATURES)
    # Each quote yields at most one feature row.
    assert feats.groupBy("ts", "minute_ts", "symbol", "ret_1m").count().filter("count > 1").count() <= \
        quotes.groupBy("ts", "minute_ts", "symbol", "price").count().filter("count > 1").count()
    # Readers see one score per minute, equal to the sum of that minute's stored contributions.
    scores = latest_per_minute(read_batches(spark, f"{out}/regime", schemas.REGIME), ["score", "label"])
    assert scores.count() == feats.select("minute_ts").distinct().count()
    sums = spark.read.parquet(f"{out}/regime_contribs").groupBy("minute_ts").agg(
        F.coalesce(F.sum("contrib"), F.lit(0.0)).alias("s"))
    bad = scores.join(sums, "minute_ts").filter(F.abs(F.col("score") - F.col("s")) > 1e-9).count()
    assert bad == 0


@pytest.mark.parametrize("name", ["quote_messages"])
def test_landed_path_reads_a_single_file(spark, odd, name):
    from regimelens.sources.streams import landed_files

    stream = read_landed(spark, landed_files(odd, name), schemas.TABLES[name])
    assert stream.isStreaming


def test_stateful_features_equal_batch_features_on_ordered_input(spark, odd):
    from regimelens.operators.features import compute_features
    from regimelens.streaming.state import start_rolling_features

    # Land the records in minute order, cut at minute boundaries, so no quote arrives after a later one.
    table = pq.read_table(tables.table_path(odd, "quote_messages"))
    keyed = []
    for i, v in enumerate(table.column("value").to_pylist()):
        reason, fields = R.decode_quote(v)
        keyed.append((fields[1] if fields else None, i))
    order = [i for _, i in sorted(keyed, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))]
    ordered = table.take(order).append_column("m", pa.array([keyed[i][0] for i in order], pa.timestamp("us")))
    minutes = sorted({v for v in ordered.column("m").to_pylist() if v is not None})
    cuts = [minutes[len(minutes) // 3], minutes[2 * len(minutes) // 3]]
    m = ordered.column("m").to_pylist()
    idx = [0] + [next(i for i, v in enumerate(m) if v is not None and v >= c) for c in cuts] + [len(m)]
    pieces = [ordered.slice(idx[i], idx[i + 1] - idx[i]).drop(["m"]) for i in range(3)]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(landing, pieces[:2])
    stream = lambda: read_landed(spark, landing, schemas.QUOTE_MESSAGES, max_files_per_trigger=1)
    run_to_end(start_rolling_features(stream(), out, f"{out}/_checkpoint", trigger=DRAIN))
    _land(landing, pieces[2:], start=2)
    run_to_end(start_rolling_features(stream(), out, f"{out}/_checkpoint", trigger=DRAIN))
    got = rows_of(read_batches(spark, f"{out}/features", schemas.FEATURES), schemas.FEATURES).toPandas()
    quotes = ing.quote_ingest(tables.quote_messages(spark, odd)).select("ts", "minute_ts", "symbol", "price")
    assert_same_rows(got, compute_features(quotes).toPandas())


def test_late_quotes_and_features_equal_a_plain_replay_however_the_stream_is_cut(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    uni = universe_dim(tables.assets(spark, odd))
    for _ in range(2):  # the second run adds nothing
        consume_by_arrival(spark, tables.quote_messages(spark, odd), uni, out)
    quotes = read_batches(spark, f"{out}/quotes", STORED_QUOTES).toPandas()
    assert_same_rows(quotes[STORED_QUOTES.names], ing.quote_ingest(tables.quote_messages(spark, odd)).toPandas())
    assert quotes["batch_id"].nunique() == 4

    # Which quotes are late is found record by record, without regard to batches.
    key = ["topic", "partition", "offset"]
    appended = pq.read_table(tables.table_path(odd, "quote_messages")).to_pandas()[[*key, "timestamp"]].drop_duplicates()
    late, newest_minute = {}, {}
    for q in quotes.merge(appended, on=key).sort_values(["timestamp", "offset", "partition", "topic"]).itertuples():
        newest = newest_minute.setdefault(q.symbol, q.minute_ts)
        if q.minute_ts < newest:
            late[q.topic, q.partition, q.offset] = newest
        newest_minute[q.symbol] = max(newest, q.minute_ts)
    assert len(late) > 40
    expected = pd.DataFrame([(*k, m) for k, m in late.items()], columns=[*key, "newest_minute_ts"])
    assert_same_rows(spark.read.parquet(f"{out}/late_quotes").toPandas(), expected)
    assert_same_rows(stream_late_quotes(spark, odd).toPandas(), expected)  # all records in one batch

    features, newest, stored = [], None, defaultdict(list)
    for batch_id, batch in quotes.groupby("batch_id"):
        for q in batch.itertuples():
            stored[q.symbol].append((q.minute_ts, q.ts, q.price, batch_id, q.offset, q.partition, q.topic))
        since = None if newest is None else newest - timedelta(minutes=65)
        for symbol, rows in stored.items():
            seen = []
            for minute, ts, price, arrived, offset, partition, topic in sorted(rows):
                if since is None or minute >= since:
                    is_owed = arrived == batch_id and (topic, partition, offset) not in late
                    seen.append((minute, (ts, is_owed), price))
            features += [(ts, *row) for (ts, is_owed), *row in feature_rows(symbol, seen, lambda _: True) if is_owed]
        newest = max(row[1] for row in features)
    got = rows_of(read_batches(spark, f"{out}/features", schemas.FEATURES), schemas.FEATURES).toPandas()
    assert_same_rows(got, pd.DataFrame(features, columns=COLUMNS))


def test_features_of_one_hot_symbol_are_split_and_carried_over_batches(spark):
    from regimelens.operators.features import compute_features
    from regimelens.streaming.state import DECODED, store_rolling_features

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = datetime(2025, 3, 3)
    rows = [(start, start + timedelta(minutes=i), "HOT", 100.0 + i * i % 17, None) for i in range(700)]
    rows.insert(50, (start, start, "HOT", None, "bad_price"))
    quotes = spark.createDataFrame(rows, DECODED)
    for batch_id, (first, last) in enumerate([(0, 300), (300, 310), (310, 701)]):
        batch = spark.createDataFrame(rows[first:last], DECODED)
        for _ in range(2):  # a repeated batch changes nothing
            store_rolling_features(spark, batch, batch_id, out, block_rows=130)
    got = rows_of(read_batches(spark, f"{out}/features", schemas.FEATURES), schemas.FEATURES).toPandas()
    assert_same_rows(got, compute_features(quotes.filter("reason is null")).toPandas())


def test_a_minute_closes_once_a_later_one_is_seen(spark):
    from regimelens.streaming.state import close_minutes

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    minute = [datetime(2025, 3, 3) + timedelta(minutes=i) for i in range(4)]
    batches = [[(0, 1.0), (0, None), (1, 0.25)], [(1, 0.5), (0, 9.0)], [(3, None)]]
    closed = []
    for batch_id, batch in enumerate(batches):
        contribs = spark.createDataFrame([(minute[m], c) for m, c in batch], "minute_ts timestamp, contrib double")
        close_minutes(spark, contribs, batch_id, out)
        closed.append([(r.minute_ts, r.score, r.feature_rows)
                       for r in spark.read.parquet(f"{out}/closed_minutes/batch_id={batch_id}").collect()])
    assert closed == [[(minute[0], 1.0, 2)], [], [(minute[1], 0.75, 2)]]
