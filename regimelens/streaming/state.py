"""Rolling features carried from batch to batch, and minutes closed by event time.

``start_rolling_features`` keeps, per symbol, the latest quotes that the windows of
later ones reach back to, so each new quote gets its features without re-reading
history. Quotes are taken in (minute, time, price) order within each micro-batch; a
quote older than the symbol's state is placed after it, so this path equals the batch
features on in-order input. A symbol with very many quotes in a batch is split into
blocks like any other series.

``start_minute_close`` sums contributions per event-time minute with no delay: a minute
is closed, stored and scored once a feature row of a later minute has been seen, and
records that arrive in a later batch for a closed minute are not added to it. Only the
newest minute is open, so its sum is all that is carried on.

Each batch writes its state beside its output, under its own batch id, and starts from
that of the batch before it. A replayed batch so gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.functions.labels import regime_label
from regimelens.operators import ingest as ing
from regimelens.operators import regime as reg
from regimelens.operators.series import SLICE_UNIT, quote_order, rolling_returns, series_key
from regimelens.sources.tables import read_parquet
from regimelens.streaming.batches import batch_path, rows_of, write_batch
from regimelens.streaming.quotes import _start

DECODED = StructType([*schemas.QUOTES.fields, StructField("reason", StringType(), True)])
# The latest quotes of each symbol; ``age`` is 1 for the last one.
RECENT_QUOTES = StructType([*schemas.QUOTES.fields, StructField("age", IntegerType(), True)])
OPEN_MINUTE = StructType([StructField("minute_ts", TimestampType(), True), StructField("s", DoubleType(), True),
                          StructField("feature_rows", LongType(), True)])


def store_rolling_features(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                           params: ScoreParams = config.DEFAULT_PARAMS,
                           block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Write the feature rows of a batch of decoded records into ``out/features``, and return them."""
    # Rejects are left out of the written result only: a filter before it would parse each record several times.
    write_batch(rows_of(batch, DECODED), f"{out}/decoded", batch_id)
    new = rows_of(read_parquet(spark, batch_path(f"{out}/decoded", batch_id), DECODED).filter(F.col("reason").isNull()),
                  schemas.QUOTES)
    recent = read_parquet(spark, batch_path(f"{out}/recent_quotes", batch_id - 1), RECENT_QUOTES)
    quotes = recent.unionByName(new.withColumn("age", F.lit(0)))

    is_new = F.col("age") == 0
    hour = F.unix_micros(F.date_trunc(SLICE_UNIT, F.col("minute_ts")))
    rolled = rolling_returns(
        quotes, params.vol_window, params.z_window, block_rows, order=[F.col("age").desc(), *quote_order()],
        slice_col=F.struct(is_new.alias("is_new"), F.when(is_new, hour).otherwise(0).alias("hour")))
    write_batch(rolled.filter(is_new & F.col("ret_1m").isNotNull()).select(
        "ts", "minute_ts", "symbol", "ret_1m", F.col("vol").alias("vol_15m"), F.col("z").alias("zret_60m")),
        f"{out}/features", batch_id)

    latest = Window.partitionBy(series_key(F.col("symbol"))).orderBy(
        F.col("age"), F.col("minute_ts").desc(), F.col("ts").desc_nulls_last(), F.col("price").desc())
    # A window's oldest return needs the price before it.
    reach = max(params.vol_window, params.z_window) + 1
    write_batch(rows_of(quotes.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") <= reach).withColumn(
        "age", F.col("_rank")), RECENT_QUOTES), f"{out}/recent_quotes", batch_id)
    return read_parquet(spark, batch_path(f"{out}/features", batch_id), schemas.FEATURES)


def start_rolling_features(records: DataFrame, out: str, checkpoint: str,
                           params: ScoreParams = config.DEFAULT_PARAMS, trigger: dict | None = None) -> StreamingQuery:
    """Emit rolling features for each new quote of a record stream into ``out/features``."""
    spark = records.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        store_rolling_features(spark, batch, batch_id, out, params)

    return _start(ing.decoded_distinct(records), store, checkpoint, trigger)


def close_minutes(spark: SparkSession, contribs: DataFrame, batch_id: int, out: str,
                  params: ScoreParams = config.DEFAULT_PARAMS) -> None:
    """Add a batch of contributions to the open minute and later ones; store and score all but the newest."""
    still_open = read_parquet(spark, batch_path(f"{out}/open_minute", batch_id - 1), OPEN_MINUTE)
    sums = contribs.groupBy(F.date_trunc("minute", "minute_ts").alias("minute_ts")).agg(
        F.sum("contrib").alias("s"), F.count(F.lit(1)).alias("feature_rows"))
    if not still_open.isEmpty():
        sums = sums.join(F.broadcast(still_open.select(F.col("minute_ts").alias("_open"))),
                         F.col("minute_ts") >= F.col("_open")).drop("_open")
    write_batch(sums.unionByName(still_open).groupBy("minute_ts").agg(
        F.sum("s").alias("s"), F.sum("feature_rows").alias("feature_rows")), f"{out}/minutes", batch_id)
    minutes = read_parquet(spark, batch_path(f"{out}/minutes", batch_id), OPEN_MINUTE)
    newest = F.broadcast(minutes.agg(F.max("minute_ts").alias("_newest")))
    write_batch(minutes.join(newest, F.col("minute_ts") == F.col("_newest")).drop("_newest"), f"{out}/open_minute", batch_id)
    score = F.coalesce(F.col("s"), F.lit(0.0)) + F.lit(0.0)
    write_batch(minutes.join(newest, F.col("minute_ts") < F.col("_newest")).select(
        "minute_ts", score.alias("score"), regime_label(score, params.hi_threshold, params.lo_threshold).alias("label"),
        "feature_rows"), f"{out}/closed_minutes", batch_id)


def start_minute_close(records: DataFrame, universe: DataFrame, out: str, checkpoint: str,
                       params: ScoreParams = config.DEFAULT_PARAMS, trigger: dict | None = None) -> StreamingQuery:
    """Close, store and score each event-time minute once a later minute's record has arrived."""
    spark = records.sparkSession

    def close(batch: DataFrame, batch_id: int) -> None:
        features = store_rolling_features(spark, batch, batch_id, out, params)
        close_minutes(spark, reg.contributions(features, universe), batch_id, out, params)

    return _start(ing.decoded_distinct(records), close, checkpoint, trigger)
