"""Report jobs: trailing scores, spans, rankings, bucket returns and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens import config
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import regime as reg
from regimelens.operators import reports as rep
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.plans.regime import REGIME_FROM_QUOTES_SQL, REGIME_HISTORY_SQL
from regimelens.plans.universe import UNIVERSE_DIM_SQL
from regimelens.sources import tables
from regimelens.sources.sinks import write_lines

TRAILING_REGIME_SQL = """
SELECT * FROM stored_regime
WHERE minute_ts >= (SELECT max(minute_ts) FROM stored_regime) - INTERVAL 6 HOUR
ORDER BY minute_ts
"""

REGIME_SPANS_SQL = """
WITH d AS (SELECT DISTINCT minute_ts FROM stored_regime),
n AS (SELECT minute_ts, lead(minute_ts) OVER (ORDER BY minute_ts) AS end_ts FROM d)
SELECT DISTINCT r.minute_ts AS start_ts, n.end_ts, r.label
FROM stored_regime r JOIN n USING (minute_ts)
WHERE r.label IN ('RISK_ON', 'RISK_OFF') AND n.end_ts IS NOT NULL
"""

RECENT_REGIME_SPANS_SQL = f"""
WITH t AS ({TRAILING_REGIME_SQL}),
d AS (SELECT DISTINCT minute_ts FROM t),
n AS (SELECT minute_ts, lead(minute_ts) OVER (ORDER BY minute_ts) AS end_ts FROM d)
SELECT DISTINCT t.minute_ts AS start_ts, n.end_ts, t.label
FROM t JOIN n USING (minute_ts)
WHERE t.label IN ('RISK_ON', 'RISK_OFF') AND n.end_ts IS NOT NULL
"""

LATEST_CONTRIBUTIONS_SQL = """
SELECT minute_ts, symbol, contrib,
       CAST(row_number() OVER (ORDER BY contrib DESC NULLS LAST, symbol ASC NULLS LAST) AS INTEGER) AS position
FROM stored_contribs WHERE minute_ts = (SELECT max(minute_ts) FROM stored_contribs)
"""

QUOTES_SINCE_FIRST_REGIME_SQL = """
SELECT * FROM stored_quotes WHERE minute_ts >= (SELECT min(minute_ts) FROM stored_regime)
"""

REPORT_RETURNS_SQL = f"""
SELECT ts, minute_ts, symbol, price,
       price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY minute_ts, ts NULLS FIRST, price), 0) - 1 AS ret
FROM ({QUOTES_SINCE_FIRST_REGIME_SQL}) q
WHERE NOT isnan(price) OR price IS NULL
"""


BUCKET_RETURNS_SQL = f"""
WITH r AS ({REPORT_RETURNS_SQL}), u AS ({UNIVERSE_DIM_SQL}),
j AS (SELECT r.minute_ts, r.ret, coalesce(u.bucket, 'fx') AS bucket
      FROM r LEFT JOIN u ON r.symbol = u.name WHERE r.symbol IS NOT NULL)
SELECT minute_ts,
       avg(CASE WHEN bucket = 'risk_on' THEN ret END) AS ret_risk_on,
       avg(CASE WHEN bucket = 'risk_off' THEN ret END) AS ret_risk_off,
       avg(CASE WHEN bucket = 'fx' THEN ret END) AS ret_fx
FROM j GROUP BY minute_ts
"""

CUMULATIVE_BUCKET_RETURNS_SQL = f"""
WITH b AS ({BUCKET_RETURNS_SQL})
SELECT minute_ts,
       product(1 + coalesce(ret_risk_on, 0)) OVER w - 1 AS cum_risk_on,
       product(1 + coalesce(ret_risk_off, 0)) OVER w - 1 AS cum_risk_off,
       product(1 + coalesce(ret_fx, 0)) OVER w - 1 AS cum_fx
FROM b
WINDOW w AS (ORDER BY minute_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REGIME_DASHBOARD_SQL = f"""
WITH c AS ({CUMULATIVE_BUCKET_RETURNS_SQL}), t AS ({TRAILING_REGIME_SQL})
SELECT t.minute_ts, t.score, t.label, c.cum_risk_on AS ret_risk_on, c.cum_risk_off AS ret_risk_off,
       c.cum_fx AS ret_fx
FROM t LEFT JOIN c USING (minute_ts)
ORDER BY t.minute_ts
"""

REGIME_FEED_SQL = """
SELECT minute_ts,
       '[regime] ' || strftime(minute_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' score=' || printf('%.3f', score)
       || ' label=' || label AS line
FROM stored_regime
"""

TIME_MARKS_SQL = """
SELECT (SELECT max(minute_ts) FROM stored_quotes) AS last_quote_minute,
       (SELECT max(minute_ts) FROM stored_features) AS last_feature_minute,
       (SELECT max(minute_ts) FROM stored_contribs) AS last_contrib_minute,
       (SELECT min(minute_ts) FROM stored_regime) AS first_regime_minute,
       (SELECT max(minute_ts) FROM stored_regime) AS last_regime_minute
"""



def _dashboard_sql(regime_sql: str) -> str:
    """The dashboard query over scores given by ``regime_sql`` instead of the stored regime."""
    return f"""
WITH reg AS ({regime_sql}),
q AS (SELECT * FROM stored_quotes WHERE minute_ts >= (SELECT min(minute_ts) FROM reg)
      AND (NOT isnan(price) OR price IS NULL)),
r AS (SELECT minute_ts, symbol,
             price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY minute_ts, ts NULLS FIRST, price), 0) - 1
             AS ret FROM q),
u AS ({UNIVERSE_DIM_SQL}),
j AS (SELECT r.minute_ts, r.ret, coalesce(u.bucket, 'fx') AS bucket
      FROM r LEFT JOIN u ON r.symbol = u.name WHERE r.symbol IS NOT NULL),
b AS (SELECT minute_ts,
             avg(CASE WHEN bucket = 'risk_on' THEN ret END) AS ret_risk_on,
             avg(CASE WHEN bucket = 'risk_off' THEN ret END) AS ret_risk_off,
             avg(CASE WHEN bucket = 'fx' THEN ret END) AS ret_fx
      FROM j GROUP BY minute_ts),
c AS (SELECT minute_ts,
             product(1 + coalesce(ret_risk_on, 0)) OVER w - 1 AS cum_risk_on,
             product(1 + coalesce(ret_risk_off, 0)) OVER w - 1 AS cum_risk_off,
             product(1 + coalesce(ret_fx, 0)) OVER w - 1 AS cum_fx
      FROM b WINDOW w AS (ORDER BY minute_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT * FROM reg WHERE minute_ts >= (SELECT max(minute_ts) FROM reg) - INTERVAL 6 HOUR)
SELECT t.minute_ts, t.score, t.label, c.cum_risk_on AS ret_risk_on, c.cum_risk_off AS ret_risk_off,
       c.cum_fx AS ret_fx
FROM t LEFT JOIN c USING (minute_ts)
ORDER BY t.minute_ts
"""


REPORT_REFRESH_SQL = _dashboard_sql(REGIME_FROM_QUOTES_SQL)


REGIME_EPISODES_SQL = f"""
WITH s AS ({REGIME_HISTORY_SQL}),
c AS (SELECT *, CASE WHEN lag(label) OVER (ORDER BY minute_ts) IS DISTINCT FROM label THEN 1 ELSE 0 END AS chg
      FROM s),
e AS (SELECT *, sum(chg) OVER (ORDER BY minute_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM c)
SELECT first(label) AS label, min(minute_ts) AS start_ts, max(minute_ts) AS end_ts, count(*) AS minutes,
       avg(score) AS mean_score,
       arg_max(score, [abs(score), -CAST(epoch_us(minute_ts) AS DOUBLE)]) AS peak_score
FROM e GROUP BY ep
"""

QUOTE_GAPS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_ts, ts NULLS FIRST, price) AS rn
           FROM stored_quotes WHERE symbol IS NOT NULL),
l AS (SELECT symbol, minute_ts, lag(minute_ts) OVER (PARTITION BY symbol ORDER BY rn) AS prev FROM n)
SELECT symbol, prev AS gap_start, minute_ts AS gap_end,
       CAST((epoch_us(minute_ts) - epoch_us(prev)) // 60000000 AS BIGINT) AS gap_minutes
FROM l WHERE (epoch_us(minute_ts) - epoch_us(prev)) / 60000000 > 60
"""


def regime_episodes(spark: SparkSession, data_dir: str, params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Runs of consecutive scored minutes with one label, scored from the stored features."""
    prepare(spark)
    scores = reg.regime_history(tables.stored_features(spark, data_dir), universe(spark, data_dir), params)
    return rep.regime_episodes(scores)


def quote_gaps(spark: SparkSession, data_dir: str, min_gap_minutes: int = 60) -> DataFrame:
    """Feed outages per symbol: pauses between consecutive stored quotes longer than ``min_gap_minutes``."""
    prepare(spark)
    return rep.quote_gaps(tables.stored_quotes(spark, data_dir), min_gap_minutes)


def trailing_regime(spark: SparkSession, data_dir: str, as_of_micros: int | None = None,
                    range_minutes: int = rep.DEFAULT_RANGE_MINUTES) -> DataFrame:
    """Stored scores from ``as_of - range`` onward, in minute order."""
    prepare(spark)
    return rep.trailing_regime(tables.stored_regime(spark, data_dir), as_of_micros, range_minutes)


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """RISK_ON and RISK_OFF spans of the stored regime, each to the next scored minute."""
    prepare(spark)
    return rep.regime_spans(tables.stored_regime(spark, data_dir))


def recent_regime_spans(spark: SparkSession, data_dir: str, as_of_micros: int | None = None,
                        range_minutes: int = rep.DEFAULT_RANGE_MINUTES) -> DataFrame:
    """The dashboard's spans: spans among the scores of the trailing window."""
    prepare(spark)
    recent = rep.trailing_regime(tables.stored_regime(spark, data_dir), as_of_micros, range_minutes)
    return rep.regime_spans(recent)


def latest_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contributions of the newest scored minute, ranked."""
    prepare(spark)
    return rep.latest_contributions(tables.stored_contribs(spark, data_dir))


def quotes_since_first_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quotes from the first scored minute onward."""
    prepare(spark)
    first = feat.oldest_minute_micros(tables.stored_regime(spark, data_dir))
    return rep.quotes_since(tables.stored_quotes(spark, data_dir, first), first)


def report_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol returns recomputed on the quotes since the first scored minute."""
    return rep.report_returns_from(quotes_since_first_regime(spark, data_dir))


def bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the mean report return of the risk-on, risk-off and fx buckets."""
    return rep.bucket_returns(report_returns(spark, data_dir), universe(spark, data_dir))


def cumulative_bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket returns compounded from the first scored minute."""
    prepare(spark)
    first = feat.oldest_minute_micros(tables.stored_regime(spark, data_dir))
    return rep.cumulative_since(tables.stored_quotes(spark, data_dir, first), universe(spark, data_dir), first)


def regime_dashboard(spark: SparkSession, data_dir: str, as_of_micros: int | None = None,
                     range_minutes: int = rep.DEFAULT_RANGE_MINUTES) -> DataFrame:
    """Trailing stored scores beside cumulative bucket returns, in minute order."""
    prepare(spark)
    regime = tables.stored_regime(spark, data_dir)
    return _dashboard(spark, data_dir, regime, as_of_micros, range_minutes)


def _dashboard(spark: SparkSession, data_dir: str, scores: DataFrame, as_of_micros: int | None,
               range_minutes: int) -> DataFrame:
    first, last = feat.minute_bounds_micros(scores)
    as_of = last if as_of_micros is None else as_of_micros
    cum = rep.cumulative_since(tables.stored_quotes(spark, data_dir, first), universe(spark, data_dir), first)
    return rep.dashboard(scores, cum, as_of if first is not None else None, range_minutes)


def report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of_micros: int | None = None, range_minutes: int = rep.DEFAULT_RANGE_MINUTES,
                   params: ScoreParams = config.DEFAULT_PARAMS,
                   block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Score every minute from stored quotes, then build the dashboard from those scores."""
    prepare(spark)
    out = output_folder(spark, "report_refresh", out_dir)
    f = feat.compute_features(tables.stored_quotes(spark, data_dir), params, block_rows)
    scores = reg.regime_history(f, universe(spark, data_dir), params)
    scores.write.mode("overwrite").parquet(f"{out}/regime")
    scores = spark.read.parquet(f"{out}/regime")
    return _dashboard(spark, data_dir, scores, as_of_micros, range_minutes)


def regime_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The console feed line of every stored score, also written to a text sink."""
    prepare(spark)
    out = output_folder(spark, "regime_feed", out_dir)
    lines = rep.feed_lines(tables.stored_regime(spark, data_dir))
    write_lines(lines, f"{out}/feed")
    return lines


def time_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest quote, feature, contribution and regime minutes and the earliest regime minute."""
    prepare(spark)
    return rep.time_marks(tables.stored_quotes(spark, data_dir), tables.stored_features(spark, data_dir),
                          tables.stored_contribs(spark, data_dir), tables.stored_regime(spark, data_dir))
