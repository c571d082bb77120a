"""Ingest jobs: quote records and provider responses to quotes, messages and rejects."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import ingest as ing
from regimelens.operators import provider as prov
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.plans.regime import write_scores
from regimelens.sources import tables
from regimelens.sources.sinks import write_and_reload, write_table

def decoded_records(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Decode each distinct record once and write the decoded rows (without the raw bytes).

    Accepted quotes and rejects are then split from the written table, so the
    JSON is parsed once per record.
    """
    decoded = ing.decoded_distinct(records)
    path = f"{out}/decoded_records/{uuid.uuid4().hex}"
    decoded.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _ingest_to(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write rejects and accepted quotes of ``records``; return the quotes as written."""
    decoded = ing.decoded_distinct(records).persist(StorageLevel.MEMORY_AND_DISK)
    batch = uuid.uuid4().hex
    write_table(ing.rejected_records(decoded), f"{out}/quote_rejects/{batch}", mode="overwrite")
    ing.accepted_quotes(decoded).write.mode("overwrite").parquet(f"{out}/quotes/{batch}")
    decoded.unpersist()
    return spark.read.parquet(f"{out}/quotes/{batch}")


def quote_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed quotes from the landed quote records, each distinct record once; rejects written aside."""
    prepare(spark)
    out = output_folder(spark, "quote_ingest", out_dir)
    return _ingest_to(spark, tables.quote_messages(spark, data_dir), out)


def quote_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed quote records that cannot become quotes, with the first reason."""
    prepare(spark)
    out = output_folder(spark, "quote_rejects", out_dir)
    return ing.rejected_records(decoded_records(spark, tables.quote_messages(spark, data_dir), out))


def quote_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Stored quotes encoded as keyed JSON messages, written to a folder of records."""
    prepare(spark)
    out = output_folder(spark, "quote_publish", out_dir)
    msgs = ing.quote_publish(tables.stored_quotes(spark, data_dir), provider)
    msgs.write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def provider_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable price of each distinct provider body that is a JSON object."""
    prepare(spark)
    return prov.provider_price_extract(tables.provider_responses(spark, data_dir))


def provider_ts_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider time of each distinct provider body that is a JSON object."""
    prepare(spark)
    return prov.provider_ts_fallback(tables.provider_responses(spark, data_dir))


def provider_to_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Accepted provider responses as keyed quote messages; rejects written with their reason."""
    prepare(spark)
    out = output_folder(spark, "provider_to_quotes", out_dir)
    classified = classified_responses(spark, data_dir, out)
    write_table(prov.rejected_responses(classified), f"{out}/provider_rejects", mode="overwrite")
    prov.accepted_messages(classified, provider).write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def provider_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct provider responses that yield no quote, with the first reason."""
    prepare(spark)
    out = output_folder(spark, "provider_rejects", out_dir)
    return prov.rejected_responses(classified_responses(spark, data_dir, out))


def classified_responses(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Classify each distinct response once and write it (without the body); return the written rows."""
    classified = prov.classify_responses(tables.provider_responses(spark, data_dir), universe(spark, data_dir))
    path = f"{out}/classified_responses/{uuid.uuid4().hex}"
    classified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_backfill_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            params: ScoreParams = config.DEFAULT_PARAMS,
                            block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Full-history features straight from the landed quote records; quotes, rejects and features written."""
    prepare(spark)
    out = output_folder(spark, "topic_backfill_features", out_dir)
    quotes = _ingest_to(spark, tables.quote_messages(spark, data_dir), out)
    f = feat.compute_features(quotes, params, block_rows)
    return write_and_reload(spark, f, f"{out}/features", schemas.FEATURES, mode="overwrite")


def topic_backfill_regime(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: ScoreParams = config.DEFAULT_PARAMS,
                          block_rows: int = config.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every minute scored from the landed quote records; regime and contributions written."""
    prepare(spark)
    out = output_folder(spark, "topic_backfill_regime", out_dir)
    f = topic_backfill_features(spark, data_dir, out, params, block_rows)
    return write_scores(spark, f, universe(spark, data_dir), out, params)

