"""Streams over stored results: per-minute scores from feature rows, and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from regimelens import config
from regimelens.config import ScoreParams
from regimelens.functions.labels import regime_label
from regimelens.operators import regime as reg
from regimelens.operators import reports as rep
from regimelens.streaming.batches import read_batches, write_batch
from regimelens.streaming.quotes import _start

# Per batch and minute: sum and count of the non-null contributions.
MINUTE_SUMS = StructType([
    StructField("minute_ts", TimestampType(), True),
    StructField("s", DoubleType(), True),
    StructField("n", LongType(), True),
])


def rescore(spark: SparkSession, contribs: DataFrame, out: str, batch_id: int,
            params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Write this batch's contributions and the new scores of every minute they touch.

    A touched minute is scored from all of its contributions so far: partial
    sums from earlier batches plus this batch's. Only one small row per batch
    and minute is kept for that, never the contribution rows themselves.
    """
    write_batch(contribs, f"{out}/regime_contribs", batch_id)
    partial = contribs.groupBy("minute_ts").agg(F.sum("contrib").alias("s"), F.count("contrib").alias("n"))
    write_batch(partial, f"{out}/minute_sums", batch_id)
    now = read_batches(spark, f"{out}/minute_sums", MINUTE_SUMS).filter(F.col("batch_id") == batch_id)
    earlier = read_batches(spark, f"{out}/minute_sums", MINUTE_SUMS, before=batch_id)
    touched = now.select("minute_ts").distinct()
    totals = (
        earlier.join(touched, "minute_ts", "left_semi").unionByName(now)
        .groupBy("minute_ts").agg(F.sum("s").alias("s"))
    )
    scores = totals.select(
        "minute_ts", (F.coalesce(F.col("s"), F.lit(0.0)) + F.lit(0.0)).alias("score")
    ).withColumn("label", regime_label(F.col("score"), params.hi_threshold, params.lo_threshold))
    write_batch(scores, f"{out}/regime", batch_id)
    return scores


def start_regime_scores(spark: SparkSession, features: DataFrame, universe: DataFrame, out: str, checkpoint: str,
                        params: ScoreParams = config.DEFAULT_PARAMS, trigger: dict | None = None) -> StreamingQuery:
    """Score minutes continuously from a stream of feature rows.

    Every batch rescores the minutes it adds rows to, so a minute that gains
    rows later is scored again and the newest minute is scored without waiting
    for later data. Readers take each minute from its highest batch.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        contribs = reg.contributions(batch, universe).persist()
        rescore(spark, contribs, out, batch_id, params)
        contribs.unpersist()

    return _start(features, score, checkpoint, trigger)


def start_feed(regime: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Render each score row of a regime stream as its feed line.

    Lines go to a text sink (``out/feed_text``) and, with their minute, to
    ``out/feed``; each batch rewrites only its own folder, so a restart from
    the checkpoint repeats no line.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        lines = rep.feed_lines(batch).persist()
        lines.select("line").write.mode("overwrite").text(f"{out}/feed_text/batch_id={batch_id}")
        write_batch(lines, f"{out}/feed", batch_id)
        lines.unpersist()

    return _start(regime, emit, checkpoint, trigger)
