"""Scoring jobs: contributions, per-minute scores and labels."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import regime as reg
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.plans.features import FEATURES_FULL_SQL, FEATURES_INCREMENTAL_SQL, append_batch, feature_table, owed_features
from regimelens.plans.universe import UNIVERSE_DIM_SQL
from regimelens.sources import tables
from regimelens.sources.sinks import write_and_reload

REGIME_CONTRIBUTIONS_SQL = f"""
WITH u AS ({UNIVERSE_DIM_SQL})
SELECT f.minute_ts, f.symbol,
       CASE WHEN f.zret_60m IS NULL OR isnan(f.zret_60m) THEN NULL
            ELSE f.zret_60m * coalesce(u.orientation, 0) * coalesce(u.weight, 0) + 0.0 END AS contrib
FROM stored_features f LEFT JOIN u ON f.symbol = u.name
"""


def _score_sql(contribs_sql: str) -> str:
    return f"""
WITH c AS ({contribs_sql}),
s AS (SELECT minute_ts, coalesce(sum(contrib), 0.0) + 0.0 AS score FROM c GROUP BY minute_ts)
SELECT minute_ts, score,
       CASE WHEN score >= 0.5 THEN 'RISK_ON' WHEN score <= -0.5 THEN 'RISK_OFF' ELSE 'NEUTRAL' END AS label
FROM s
"""


REGIME_HISTORY_SQL = _score_sql(REGIME_CONTRIBUTIONS_SQL)

REGIME_LATEST_SQL = _score_sql(
    REGIME_CONTRIBUTIONS_SQL + " WHERE f.minute_ts = (SELECT max(minute_ts) FROM stored_features)"
)

REGIME_LATEST_CONTRIBS_SQL = f"""
WITH c AS ({REGIME_CONTRIBUTIONS_SQL} WHERE f.minute_ts = (SELECT max(minute_ts) FROM stored_features))
SELECT minute_ts, symbol, contrib,
       CAST(row_number() OVER (ORDER BY contrib DESC NULLS LAST, symbol ASC NULLS LAST) AS INTEGER) AS position
FROM c
"""

REGIME_RELABEL_SQL = """
SELECT minute_ts, score, label,
       CASE WHEN score >= 0.5 THEN 'RISK_ON' WHEN score <= -0.5 THEN 'RISK_OFF' ELSE 'NEUTRAL' END AS new_label
FROM stored_regime
"""

REGIME_FROM_QUOTES_SQL = _score_sql(f"""
WITH u AS ({UNIVERSE_DIM_SQL}), f AS ({FEATURES_FULL_SQL})
SELECT f.minute_ts, f.symbol,
       CASE WHEN f.zret_60m IS NULL OR isnan(f.zret_60m) THEN NULL
            ELSE f.zret_60m * coalesce(u.orientation, 0) * coalesce(u.weight, 0) + 0.0 END AS contrib
FROM f LEFT JOIN u ON f.symbol = u.name
""")


REGIME_INCREMENTAL_SQL = _score_sql(f"""
WITH u AS ({UNIVERSE_DIM_SQL}),
n AS ({FEATURES_INCREMENTAL_SQL}),
f AS (SELECT * FROM stored_features WHERE minute_ts IN (SELECT minute_ts FROM n)
      UNION ALL SELECT * FROM n)
SELECT f.minute_ts, f.symbol,
       CASE WHEN f.zret_60m IS NULL OR isnan(f.zret_60m) THEN NULL
            ELSE f.zret_60m * coalesce(u.orientation, 0) * coalesce(u.weight, 0) + 0.0 END AS contrib
FROM f LEFT JOIN u ON f.symbol = u.name
""")


def write_scores(spark: SparkSession, features: DataFrame, uni: DataFrame, out: str,
                 params: ScoreParams) -> DataFrame:
    """Score ``features``, write the contribution rows then the score rows; return the scores written."""
    # Names in order of time, so that readers can tell the newest batch.
    batch = f"batch={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    contribs = write_and_reload(spark, reg.contributions(features, uni), f"{out}/regime_contribs/{batch}",
                                schemas.CONTRIBS, mode="overwrite")
    scores = reg.score_minutes(contribs, params)
    return write_and_reload(spark, scores, f"{out}/regime/{batch}", schemas.REGIME, mode="overwrite")


def current_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of ``regime`` or ``regime_contribs`` under ``out``, each minute from its newest batch only."""
    rows = spark.read.option("basePath", f"{out}/{table}").parquet(f"{out}/{table}/batch=*")
    newest = rows.groupBy("minute_ts").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["minute_ts", "batch"]).drop("batch")


def regime_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature row's weighted contribution."""
    prepare(spark)
    return reg.contributions(tables.stored_features(spark, data_dir), universe(spark, data_dir))


def regime_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Score and label every minute of the stored features; write scores and contributions."""
    prepare(spark)
    out = output_folder(spark, "regime_history", out_dir)
    return write_scores(spark, tables.stored_features(spark, data_dir), universe(spark, data_dir), out, params)


def regime_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Score the newest stored feature minute from its rows only; append its score and contributions."""
    prepare(spark)
    out = output_folder(spark, "regime_latest", out_dir)
    latest = reg.newest_minute_rows(tables.stored_features(spark, data_dir))
    return write_scores(spark, latest, universe(spark, data_dir), out, params)


def regime_latest_contribs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest minute's contributions, ranked from most positive to most negative."""
    prepare(spark)
    return reg.regime_latest_contribs(tables.stored_features(spark, data_dir), universe(spark, data_dir))


def regime_relabel(spark: SparkSession, data_dir: str, hi: float = 0.5, lo: float = -0.5) -> DataFrame:
    """Stored scores relabelled under thresholds ``hi`` and ``lo``."""
    prepare(spark)
    return reg.relabel(tables.stored_regime(spark, data_dir), hi, lo)


def regime_from_quotes(spark: SparkSession, data_dir: str, params: ScoreParams = config.DEFAULT_PARAMS,
                       block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The regime of every minute straight from stored quotes: features, contributions, score, label."""
    prepare(spark)
    f = feat.compute_features(tables.stored_quotes(spark, data_dir), params, block_rows)
    return reg.regime_history(f, universe(spark, data_dir), params)


def regime_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                       block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Run an incremental feature step, then rescore exactly the minutes that gained rows.

    Each affected minute is scored from all of its feature rows, stored and
    new, so a late row rescores an older minute. The new feature rows are
    appended to the features table and the affected minutes' scores and
    contributions are written as one batch; ``current_rows`` takes each minute
    from its newest batch.
    """
    prepare(spark)
    out = output_folder(spark, "regime_incremental", out_dir)
    added = append_batch(spark, owed_features(spark, data_dir, out, params, lookback_minutes, block_rows), out)
    # The new rows lie close together in time, so few of the stored ones are read.
    rows = feature_table(spark, data_dir, out, *feat.minute_bounds_micros(added)).join(
        added.select("minute_ts").distinct(), "minute_ts", "left_semi")
    return write_scores(spark, rows, universe(spark, data_dir), out, params)


