"""Streaming jobs over a folder of landed tables, run until the landed files are drained.

Each job reads a landed table as a file stream, runs with an ``availableNow``
trigger and a checkpoint under its output folder, and returns the table the
stream wrote. Pointing the same job at a topic or a folder that keeps
receiving files, with a processing-time trigger, runs it continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.sources.streams import landed_files, read_landed
from regimelens.streaming.batches import latest_per_minute, read_batches, rows_of
from regimelens.streaming.consumer import ARRIVED_QUOTES, STORED_QUOTES, start_consumer
from regimelens.streaming.quotes import run_to_end, start_provider_stream, start_quote_store
from regimelens.streaming.scores import start_feed, start_regime_scores
from regimelens.streaming.state import start_minute_close, start_rolling_features

DRAIN = {"availableNow": True}


def _landed(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_landed(spark, landed_files(data_dir, name), schemas.TABLES[name], max_files)


def stream_quote_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the landed quote records as a stream into the quotes table, each record once."""
    prepare(spark)
    out = output_folder(spark, "stream_quote_store", out_dir)
    run_to_end(start_quote_store(_landed(spark, data_dir, "quote_messages"), out, f"{out}/_checkpoint", DRAIN))
    return rows_of(read_batches(spark, f"{out}/quotes", STORED_QUOTES), STORED_QUOTES)


def stream_provider_to_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Turn the landed provider responses, read as a stream, into quote messages and rejects."""
    prepare(spark)
    out = output_folder(spark, "stream_provider_to_quotes", out_dir)
    q = start_provider_stream(_landed(spark, data_dir, "provider_responses"), universe(spark, data_dir), out,
                              f"{out}/_checkpoint", provider, DRAIN)
    run_to_end(q)
    return spark.read.parquet(f"{out}/messages").drop("batch_id")


def stream_regime_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed line of every stored score, read as a stream."""
    prepare(spark)
    out = output_folder(spark, "stream_regime_feed", out_dir)
    run_to_end(start_feed(_landed(spark, data_dir, "stored_regime"), out, f"{out}/_checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/feed").drop("batch_id")


def stream_regime_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Per-minute scores from the stored features read as a stream; one result per minute."""
    prepare(spark)
    out = output_folder(spark, "stream_regime_scores", out_dir)
    q = start_regime_scores(spark, _landed(spark, data_dir, "stored_features"), universe(spark, data_dir), out,
                            f"{out}/_checkpoint", params, DRAIN)
    run_to_end(q)
    return latest_per_minute(read_batches(spark, f"{out}/regime", schemas.REGIME), ["score", "label"])


def quote_stream_consumer(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Run the live consumer over the landed quote records; return its per-minute scores."""
    prepare(spark)
    out = output_folder(spark, "quote_stream_consumer", out_dir)
    q = start_consumer(spark, _landed(spark, data_dir, "quote_messages"), universe(spark, data_dir), out,
                       f"{out}/_checkpoint", params, trigger=DRAIN)
    run_to_end(q)
    return latest_per_minute(read_batches(spark, f"{out}/regime", schemas.REGIME), ["score", "label"])


def stream_late_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Run the live consumer over the landed quote records; return the quotes that came after a later minute of their symbol.

    Late quotes get no feature row of their own but stay in the quotes table, where the windows of
    later quotes take them in.
    """
    prepare(spark)
    out = output_folder(spark, "stream_late_quotes", out_dir)
    q = start_consumer(spark, _landed(spark, data_dir, "quote_messages"), universe(spark, data_dir), out,
                       f"{out}/_checkpoint", params, trigger=DRAIN)
    run_to_end(q)
    return rows_of(read_batches(spark, f"{out}/late_quotes", ARRIVED_QUOTES), ARRIVED_QUOTES)


def stream_rolling_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Rolling features of each new quote from per-symbol streaming state."""
    prepare(spark)
    out = output_folder(spark, "stream_rolling_features", out_dir)
    run_to_end(start_rolling_features(_landed(spark, data_dir, "quote_messages"), out, f"{out}/_checkpoint",
                                      params, DRAIN))
    return rows_of(read_batches(spark, f"{out}/features", schemas.FEATURES), schemas.FEATURES)


def stream_minute_close(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """Scores of event-time minutes as they close behind a watermark with no delay."""
    prepare(spark)
    out = output_folder(spark, "stream_minute_close", out_dir)
    q = start_minute_close(_landed(spark, data_dir, "quote_messages"), universe(spark, data_dir), out,
                           f"{out}/_checkpoint", params, DRAIN)
    run_to_end(q)
    return spark.read.parquet(f"{out}/closed_minutes").drop("batch_id").orderBy(F.col("minute_ts"))
