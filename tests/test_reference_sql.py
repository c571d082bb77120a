"""Each table query against its reference SQL, run by DuckDB over the same parquet files."""

import pytest

from regimelens.plans import features as pf
from regimelens.plans import regime as pr
from regimelens.plans import reports as pp
from regimelens.plans import universe as pu
from tests.helpers import assert_same_rows, duck

CASES = [
    (pu.universe_dim, pu.UNIVERSE_DIM_SQL),
    (pu.asset_rejects, pu.ASSET_REJECTS_SQL),
    (pu.symbol_buckets, pu.SYMBOL_BUCKETS_SQL),
    (pf.tick_returns, pf.TICK_RETURNS_SQL),
    (pf.rolling_volatility, pf.ROLLING_VOLATILITY_SQL),
    (pf.rolling_zscores, pf.ROLLING_ZSCORES_SQL),
    (pf.features_full, pf.FEATURES_FULL_SQL),
    (pf.features_incremental, pf.FEATURES_INCREMENTAL_SQL),
    (pf.lookback_quotes, pf.LOOKBACK_QUOTES_SQL),
    (pf.unfeatured_quotes, pf.UNFEATURED_QUOTES_SQL),
    (pf.feature_marks, pf.FEATURE_MARKS_SQL),
    (pf.latest_feature_snapshot, pf.LATEST_FEATURE_SNAPSHOT_SQL),
    (pr.regime_contributions, pr.REGIME_CONTRIBUTIONS_SQL),
    (pr.regime_history, pr.REGIME_HISTORY_SQL),
    (pr.regime_latest, pr.REGIME_LATEST_SQL),
    (pr.regime_latest_contribs, pr.REGIME_LATEST_CONTRIBS_SQL),
    (pr.regime_relabel, pr.REGIME_RELABEL_SQL),
    (pr.regime_from_quotes, pr.REGIME_FROM_QUOTES_SQL),
    (pr.regime_incremental, pr.REGIME_INCREMENTAL_SQL),
    (pp.report_refresh, pp.REPORT_REFRESH_SQL),
    (pp.regime_episodes, pp.REGIME_EPISODES_SQL),
    (pp.quote_gaps, pp.QUOTE_GAPS_SQL),
    (pp.time_marks, pp.TIME_MARKS_SQL),
    (pp.regime_feed, pp.REGIME_FEED_SQL),
    (pp.regime_spans, pp.REGIME_SPANS_SQL),
    (pp.recent_regime_spans, pp.RECENT_REGIME_SPANS_SQL),
    (pp.latest_contributions, pp.LATEST_CONTRIBUTIONS_SQL),
    (pp.trailing_regime, pp.TRAILING_REGIME_SQL),
    (pp.quotes_since_first_regime, pp.QUOTES_SINCE_FIRST_REGIME_SQL),
    (pp.report_returns, pp.REPORT_RETURNS_SQL),
    (pp.bucket_returns, pp.BUCKET_RETURNS_SQL),
    (pp.cumulative_bucket_returns, pp.CUMULATIVE_BUCKET_RETURNS_SQL),
    (pp.regime_dashboard, pp.REGIME_DASHBOARD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, folder, fn, sql):
    data_dir = f"{data_root}/{folder}"
    actual = fn(spark, data_dir).toPandas()
    expected = duck(data_dir, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
