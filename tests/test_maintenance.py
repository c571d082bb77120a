"""Tables by date, repaired scores and recovered quotes: contents, reruns, and how little is read."""

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.plans import features, ingest, maintenance, regime
from regimelens.sources import dated, tables
from tests.helpers import assert_same_rows, duck, normalized_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_listing_of_tables_by_date(spark, data_root, folder):
    actual = maintenance.tables_by_date(spark, f"{data_root}/{folder}").toPandas()
    expected = duck(f"{data_root}/{folder}", maintenance.TABLES_BY_DATE_SQL)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def by_date(spark, odd, tmp_path_factory):
    """The odd tables stored by date, twice into the same folder."""
    out = str(tmp_path_factory.mktemp("by_date"))
    for _ in range(2):
        maintenance.tables_by_date(spark, odd, out, rows_per_file=500)
    tables.assets(spark, odd).write.parquet(tables.table_path(out, "assets"))
    return out


def test_every_row_is_kept_and_reruns_add_none(spark, odd, by_date):
    for name in maintenance.MINUTE_TABLES:
        before, after = (tables.read_table(spark, d, name).toPandas() for d in (odd, by_date))
        assert normalized_rows(after, list(before.columns)) == normalized_rows(before, list(before.columns))


def test_dates_have_few_files_of_bounded_size(spark, by_date):
    rows = spark.read.parquet(tables.table_path(by_date, "stored_quotes")).groupBy("date", F.input_file_name()).count().toPandas()
    assert 500 < rows["count"].max() <= 1000
    for _, files in rows.groupby("date"):
        assert len(files) <= files["count"].sum() / 500 + 1


def test_one_date_is_replaced_and_the_others_stay(spark, odd, tmp_path):
    path = str(tmp_path / "quotes")
    quotes = tables.stored_quotes(spark, odd)
    dated.write_by_date(quotes, path)
    day = quotes.select(F.max(F.to_date("minute_ts"))).first()[0]
    other = len(glob.glob(f"{path}/date=*/*.parquet"))
    dated.write_by_date(quotes.filter(F.to_date("minute_ts") == day).limit(3), path)
    left = tables.read_parquet(spark, path, schemas.QUOTES)
    assert left.filter(F.to_date("minute_ts") == day).count() == 3
    assert left.filter(F.to_date("minute_ts") != day).count() == quotes.filter(F.to_date("minute_ts") != day).count()
    assert len(glob.glob(f"{path}/date=*/*.parquet")) == other


def test_lookbacks_and_reports_read_only_their_days(spark, odd, by_date):
    lookback = features.lookback_quotes(spark, by_date)
    plan = lookback._jdf.queryExecution().executedPlan().toString()
    assert "date#" in plan[plan.index("PartitionFilters"):].split("]")[0]
    assert_same_rows(lookback.toPandas(), features.lookback_quotes(spark, odd).toPandas())
    read = {f.split("date=")[1][:10] for f, in lookback.select(F.input_file_name()).distinct().collect()}
    assert read == {str(d) for d, in lookback.select(F.to_date("minute_ts")).distinct().collect()}


def test_incremental_jobs_give_the_same_on_tables_by_date(spark, odd, by_date):
    assert_same_rows(regime.regime_incremental(spark, by_date).toPandas(), regime.regime_incremental(spark, odd).toPandas())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repaired_scores(spark, data_root, folder):
    actual = maintenance.regime_repair(spark, f"{data_root}/{folder}").toPandas()
    expected = duck(f"{data_root}/{folder}", maintenance.REGIME_REPAIR_SQL)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_repair_of_made_up_minutes(spark, odd, tmp_path):
    """Every action, missing scores that agree, and a second repair that keeps every minute."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    minutes = [f"2025-03-03 00:0{k}:00" for k in range(6)]
    nan = float("nan")

    def write(folder, name, rows, columns):
        df = spark.createDataFrame(rows, columns).withColumn("minute_ts", F.to_timestamp("minute_ts"))
        df.write.parquet(tables.table_path(folder, name))

    write(data, "stored_regime", [
        (minutes[0], 0.7, "RISK_ON"), (minutes[0], 0.7, "RISK_ON"), (minutes[1], 0.1, "NEUTRAL"), (minutes[1], 0.9, "RISK_ON"),
        (minutes[2], 0.1, "NEUTRAL"), (minutes[2], 0.9, "RISK_ON"), (minutes[4], nan, "NEUTRAL"), (minutes[4], nan, "NEUTRAL"),
    ], "minute_ts string, score double, label string")
    write(data, "stored_features", [(m, "AAA", 0.1, 2.0) for m in (minutes[0], minutes[1], minutes[3])],
          "minute_ts string, symbol string, ret_1m double, zret_60m double")
    write(data, "stored_contribs", [(m, "AAA", 0.25) for m in minutes], "minute_ts string, symbol string, contrib double")
    spark.createDataFrame([("AAA", "AAA", 1, 0.5, "equity_us")], schemas.ASSETS).write.parquet(tables.table_path(data, "assets"))
    rows = {str(r.minute_ts)[15:16]: r[1:] for r in maintenance.regime_repair(spark, data, out).collect()}
    assert rows.pop("4")[1:] == ("NEUTRAL", "kept")
    assert rows == {"0": (0.7, "RISK_ON", "kept"), "1": (1.0, "RISK_ON", "rescored"), "2": (None, None, "conflict"),
                    "3": (1.0, "RISK_ON", "added")}
    contribs = Counter(r.contrib for r in tables.stored_contribs(spark, out).collect())
    assert contribs == {0.25: 4, 1.0: 2}
    assert spark.read.parquet(f"{out}/repairs/*/regime_conflicts").count() == 2

    for name in ("stored_features", "assets"):
        tables.read_table(spark, data, name).write.parquet(tables.table_path(out, name))
    again = maintenance.regime_repair(spark, out).collect()
    assert len(again) == 4 and {r.action for r in again} == {"kept"}


def test_recovered_quotes(spark, odd, tmp_path):
    out, partial = str(tmp_path / "out"), str(tmp_path / "partial")
    stored = {(r.symbol, r.minute_ts) for r in tables.stored_quotes(spark, odd).collect() if r.symbol is not None}
    accepted = [tuple(r) for r in ingest.quote_ingest(spark, odd).collect()]
    expected = sorted(r for r in accepted if (r[5], r[4]) not in stored)
    found = maintenance.quote_recovery(spark, odd, out)
    assert found.columns == ["topic", "partition", "offset", "ts", "minute_ts", "symbol", "price"]
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert maintenance.quote_recovery(spark, odd, out).count() == 0
    assert maintenance.quote_table(spark, odd, out).count() == tables.stored_quotes(spark, odd).count() + len(expected)

    # A run after one that recovered only some symbols appends the rest.
    found.filter("symbol < 'M'").write.parquet(f"{partial}/quote_batches/earlier")
    rest = maintenance.quote_recovery(spark, odd, partial)
    assert sorted(map(tuple, rest.collect())) == [r for r in expected if r[5] >= "M"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repaired_history(spark, data_root, folder):
    actual = maintenance.history_repair(spark, f"{data_root}/{folder}").toPandas()
    expected = duck(f"{data_root}/{folder}", maintenance.HISTORY_REPAIR_SQL)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_history_after_late_quotes(spark, odd, tmp_path):
    """A repaired history stays as it is until a late quote arrives, which then changes its own symbol only."""
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    maintenance.history_repair(spark, odd, first)
    assert spark.read.parquet(f"{first}/repairs/*/orphaned_features").count() > 0
    tables.assets(spark, odd).write.parquet(tables.table_path(first, "assets"))
    quotes = tables.stored_quotes(spark, odd)
    late = quotes.filter("symbol IS NOT NULL AND price > 0").orderBy("minute_ts", "symbol", "ts", "price").limit(1)
    quotes.write.parquet(tables.table_path(first, "stored_quotes"))
    again = maintenance.history_repair(spark, first, second)
    assert again.filter("revised + added + orphaned > 0").count() == 0 and again.filter("kept > 0").count() > 0
    for name in ("stored_features", "stored_regime", "stored_contribs"):
        assert_same_rows(tables.read_table(spark, second, name).toPandas(), tables.read_table(spark, first, name).toPandas())

    moved = late.select("ts", (F.col("minute_ts") + F.expr("INTERVAL 90 SECONDS")).alias("minute_ts"), "symbol",
                        (F.col("price") * 2).alias("price"))
    moved.write.mode("append").parquet(tables.table_path(first, "stored_quotes"))
    after = maintenance.history_repair(spark, first)
    changed = after.agg(F.max(F.col("revised") + F.col("added") + F.col("orphaned")), F.sum("added")).first()
    assert tuple(changed) == (1, 1)
