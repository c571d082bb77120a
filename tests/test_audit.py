"""Lost quotes against a plain count, drivers of switches against reference SQL, and their laws."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regimelens.plans import audit, ingest, regime
from regimelens.sources import tables
from tests.helpers import assert_same_rows, duck


def test_lost_quotes_equal_a_plain_count(spark, odd):
    stages = [ingest.provider_to_quotes(spark, odd), ingest.quote_ingest(spark, odd), tables.stored_quotes(spark, odd),
              tables.stored_features(spark, odd), tables.stored_contribs(spark, odd)]
    minutes = defaultdict(lambda: [set() for _ in stages])
    for k, df in enumerate(stages):
        for r in df.select("symbol", F.to_date("minute_ts").alias("date"), "minute_ts").collect():
            if r.symbol is not None:
                minutes[r.symbol, r.date][k].add(r.minute_ts)
    expected = {(*key, *map(len, s), *[len(a - b) for a, b in zip(s, s[1:])]) for key, s in minutes.items()}
    found = audit.quote_loss_audit(spark, odd)
    assert found.columns == ["symbol", "date", "provided", "landed", "stored", "featured", "scored",
                             "not_landed", "not_stored", "not_featured", "not_scored"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_drivers_of_switches(spark, data_root, folder):
    found = audit.regime_switch_drivers(spark, f"{data_root}/{folder}")
    actual, expected = found.toPandas(), duck(f"{data_root}/{folder}", audit.REGIME_SWITCH_DRIVERS_SQL)
    assert list(actual.columns) == list(expected.columns) and len(actual)
    assert_same_rows(actual, expected)
    # The changes of a switch add up to the difference of its two scores.
    score = {r.minute_ts: r.score for r in regime.regime_history(spark, f"{data_root}/{folder}").collect()}
    sums = found.groupBy("minute_ts", "previous_minute").agg(F.sum("change").alias("change")).collect()
    assert all(r.change == pytest.approx(score[r.minute_ts] - score[r.previous_minute], abs=1e-9) for r in sums)
