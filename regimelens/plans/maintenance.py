"""Upkeep of the stored tables: storage by date, repair of scores, recovery of lost quotes.

A job's output folder holds tables under the names of the input tables, so it can be read like a
data folder itself. Without an output folder a run writes to a fresh one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import ingest as ing
from regimelens.operators import regime as reg
from regimelens.operators import repair
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.plans.features import FEATURES_FULL_SQL
from regimelens.plans.ingest import decoded_records
from regimelens.plans.regime import REGIME_FROM_QUOTES_SQL, REGIME_HISTORY_SQL
from regimelens.sources import dated, tables
from regimelens.sources.sinks import write_and_reload

MINUTE_TABLES = ("stored_quotes", "stored_features", "stored_regime", "stored_contribs")

TABLES_BY_DATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(minute_ts AS DATE) AS date, count(*) AS row_count,
       min(minute_ts) AS first_minute, max(minute_ts) AS last_minute
FROM {name} GROUP BY CAST(minute_ts AS DATE)""" for name in MINUTE_TABLES)

REGIME_REPAIR_SQL = f"""
WITH s AS (SELECT minute_ts, any_value(score) AS score, any_value(label) AS label,
                  count(DISTINCT (score, label)) = 1 AS agree FROM stored_regime GROUP BY minute_ts),
h AS ({REGIME_HISTORY_SQL})
SELECT minute_ts, CASE WHEN s.agree THEN s.score ELSE h.score END AS score,
       CASE WHEN s.agree THEN s.label ELSE h.label END AS label,
       CASE WHEN s.agree THEN 'kept' WHEN h.minute_ts IS NULL THEN 'conflict'
            WHEN s.minute_ts IS NULL THEN 'added' ELSE 'rescored' END AS action
FROM s FULL JOIN h USING (minute_ts)
"""

_VALUES = ("ret_1m", "vol_15m", "zret_60m")
_SAME = " AND ".join(f"(n.{v} IS NOT DISTINCT FROM s.{v} OR coalesce(abs(n.{v} - s.{v}) <= 1e-9, false))" for v in _VALUES)


def _placed_sql(table: str) -> str:
    return (f"SELECT *, row_number() OVER (PARTITION BY minute_ts, symbol ORDER BY ts, {', '.join(_VALUES)}) AS place, "
            f"true AS found FROM {table}")


HISTORY_REPAIR_SQL = f"""
WITH full_features AS ({FEATURES_FULL_SQL}),
m AS (SELECT coalesce(n.minute_ts, s.minute_ts) AS minute_ts, coalesce(n.symbol, s.symbol) AS symbol,
             n.found AS new, s.found AS old, n.found AND s.found AND n.ts IS NOT DISTINCT FROM s.ts AND {_SAME} AS same
      FROM ({_placed_sql("full_features")}) n FULL JOIN ({_placed_sql("stored_features")}) s
      ON n.minute_ts = s.minute_ts AND n.symbol IS NOT DISTINCT FROM s.symbol AND n.place = s.place),
p AS (SELECT minute_ts, symbol, bool_and(coalesce(same, false)) AS same, count(new) > 0 AS new, count(old) > 0 AS old
      FROM m GROUP BY minute_ts, symbol),
c AS (SELECT minute_ts, count(*) FILTER (same) AS kept, count(*) FILTER (NOT same AND new AND old) AS revised,
             count(*) FILTER (new AND NOT old) AS added, count(*) FILTER (old AND NOT new) AS orphaned FROM p GROUP BY minute_ts)
SELECT c.*, r.score, r.label FROM c LEFT JOIN ({REGIME_FROM_QUOTES_SQL}) r USING (minute_ts)
"""


def tables_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   rows_per_file: int = dated.ROWS_PER_FILE) -> DataFrame:
    """The stored quotes, features, scores and contributions rewritten by date; lists what was written.

    Jobs that are given the output folder as their data folder read only the days that they
    need. Running again replaces the same dates.
    """
    prepare(spark)
    out = output_folder(spark, "tables_by_date", out_dir)
    written = []
    for name in MINUTE_TABLES:
        path = tables.table_path(out, name)
        dated.write_by_date(tables.read_table(spark, data_dir, name), path, rows_per_file)
        written.append(dated.written_dates(spark, path, schemas.TABLES[name]).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, written)


def regime_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """One score per minute: repeats collapsed, conflicting minutes rescored, missing ones added.

    Writes the repaired scores and contributions by date. Minutes with conflicting scores and no
    features to settle them are left out there and set aside with their stored rows in
    ``regime_conflicts``. The result lists every minute with what was done.
    """
    prepare(spark)
    out = output_folder(spark, "regime_repair", out_dir)
    run = f"{out}/repairs/{uuid.uuid4().hex}"
    regime = tables.stored_regime(spark, data_dir)
    stored = repair.stored_scores(regime)

    # Only minutes without an agreed score are scored, so a repaired history costs one pass over its minutes.
    settled = stored.filter("agree").select("minute_ts")
    owed = tables.stored_features(spark, data_dir).join(settled, "minute_ts", "left_anti")
    contribs = write_and_reload(spark, reg.contributions(owed, universe(spark, data_dir)), f"{run}/contribs", schemas.CONTRIBS)
    repair.repaired_scores(stored, reg.score_minutes(contribs, params)).write.parquet(f"{run}/actions")
    actions = spark.read.parquet(f"{run}/actions")

    conflicts = actions.filter(F.col("action") == repair.CONFLICT)
    regime.join(conflicts, "minute_ts", "left_semi").write.parquet(f"{run}/regime_conflicts")
    replaced = contribs.select("minute_ts").distinct()
    old = tables.stored_contribs(spark, data_dir).join(replaced, "minute_ts", "left_anti")
    dated.write_by_date(old.unionByName(contribs), tables.table_path(out, "stored_contribs"))
    dated.write_by_date(actions.filter(F.col("action") != repair.CONFLICT).drop("action"), tables.table_path(out, "stored_regime"))
    return actions


def history_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   params: ScoreParams = config.DEFAULT_PARAMS, block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Stored features, scores and contributions brought up to date after late or recovered quotes.

    Writes the three tables by date. Wrong feature rows are replaced and missing ones added; rows that no quote
    explains any more are set aside in ``orphaned_features``. Scores and contributions are replaced at minutes
    where any feature changed, the others stay as stored. The result counts, per minute, the symbols
    whose rows were kept, revised, added or orphaned, and gives the minute's score.
    """
    prepare(spark)
    out = output_folder(spark, "history_repair", out_dir)
    run = f"{out}/repairs/{uuid.uuid4().hex}"
    stored, uni = tables.stored_features(spark, data_dir), universe(spark, data_dir)
    new = write_and_reload(spark, feat.compute_features(tables.stored_quotes(spark, data_dir), params, block_rows),
                           f"{run}/recomputed", schemas.FEATURES)
    repair.compared_features(stored, new).write.parquet(f"{run}/actions")
    actions = spark.read.parquet(f"{run}/actions")

    repair.with_action(stored, actions, repair.ORPHANED).write.parquet(f"{run}/orphaned_features")
    dated.write_by_date(
        repair.with_action(stored, actions, repair.KEPT).unionByName(
            repair.with_action(new, actions, repair.REVISED, repair.ADDED)), tables.table_path(out, "stored_features"))

    contribs = write_and_reload(spark, reg.contributions(new, uni), f"{run}/contribs", schemas.CONTRIBS)
    scores = write_and_reload(spark, reg.score_minutes(contribs, params), f"{run}/scores", schemas.REGIME)
    changed = actions.filter(F.col("action") != repair.KEPT).select("minute_ts").distinct()
    for name, old, fresh in (("stored_contribs", tables.stored_contribs(spark, data_dir), contribs),
                             ("stored_regime", tables.stored_regime(spark, data_dir), scores)):
        dated.write_by_date(old.join(changed, "minute_ts", "left_anti").unionByName(
            fresh.join(changed, "minute_ts", "left_semi")), tables.table_path(out, name))

    counts = actions.groupBy("minute_ts").agg(*[
        F.count_if(F.col("action") == a).alias(a) for a in (repair.KEPT, repair.REVISED, repair.ADDED, repair.ORPHANED)])
    return counts.join(scores, "minute_ts", "left")


def quote_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted topic records whose symbol and minute the quotes table lacks, appended to it.

    The quotes table is the stored quotes plus what earlier runs appended under ``out_dir``, so a
    rerun recovers nothing, and one after a crash recovers what the crash left out.
    """
    prepare(spark)
    out = output_folder(spark, "quote_recovery", out_dir)
    accepted = ing.accepted_quotes(decoded_records(spark, tables.quote_messages(spark, data_dir), out))
    quotes = quote_table(spark, data_dir, out, *feat.minute_bounds_micros(accepted))
    batch = f"{out}/quote_batches/{uuid.uuid4().hex}"
    # One write appends the quotes and keeps the record that each came from.
    repair.missing_quotes(accepted, quotes).write.parquet(batch)
    return spark.read.parquet(batch)


def quote_table(spark: SparkSession, data_dir: str, out: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The quotes table: stored quotes plus every batch recovered under ``out``, or its minutes in a range."""
    return tables.stored_quotes(spark, data_dir, first, last).unionByName(
        tables.read_parquet(spark, f"{out}/quote_batches/*", schemas.QUOTES, first, last))
