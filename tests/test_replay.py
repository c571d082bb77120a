"""The one-pass replay of incremental feature runs against a literal minute-by-minute replay."""

from regimelens.plans.features import features_incremental_replay
from regimelens.sources import tables
from tests.helpers import assert_same_rows
from tests.literal_replay import literal_replay


def test_replay_equals_literal_replay(spark, odd):
    expected = literal_replay(tables.table_path(odd, "stored_quotes"))
    actual = features_incremental_replay(spark, odd).toPandas()
    assert_same_rows(actual, expected)


def test_replay_with_short_lookback_and_small_blocks(spark, odd):
    expected = literal_replay(tables.table_path(odd, "stored_quotes"), lookback_minutes=3)
    actual = features_incremental_replay(spark, odd, lookback_minutes=3, block_rows=300).toPandas()
    assert_same_rows(actual, expected)
