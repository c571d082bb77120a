"""Plan properties that keep the jobs cheap on large tables: pushed filters and pruned columns."""

import re

from regimelens.operators.dimension import bounded_broadcast
from regimelens.operators.features import compute_features
from regimelens.plans import features as pf
from regimelens.plans import reports as pp
from regimelens.sources import tables


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_lookback_start_reaches_the_scan(spark, sf001):
    scans = _scans(pf.lookback_quotes(spark, sf001))
    quotes = [s for s in scans if "stored_quotes.parquet" in s]
    assert quotes
    for scan in quotes:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
        assert "GreaterThanOrEqual(minute_ts," in pushed


def test_time_marks_read_only_the_minute_column(spark, sf001):
    scans = _scans(pp.time_marks(spark, sf001))
    assert len(scans) == 4
    for scan in scans:
        assert "ReadSchema: struct<minute_ts:timestamp>" in scan


def test_feature_shuffles_are_keyed_by_symbol_and_never_single(spark, sf001):
    plan = compute_features(tables.stored_quotes(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert exchanges
    assert not any("SinglePartition" in line for line in exchanges)
    assert all("hashpartitioning(_series_key" in line for line in exchanges)


def test_broadcast_hint_only_within_the_row_bound(spark):
    dim = spark.range(3).withColumnRenamed("id", "k")

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(bounded_broadcast(dim, max_rows=3))
    assert not hinted(bounded_broadcast(dim, max_rows=2))
