"""Quote records on the topic: decoding, rejects and publishing.

A record is accepted when its value is UTF-8 JSON holding an object with the
keys ts, minute_ts, symbol and price, none of them null; symbol is text,
price a finite JSON number or numeric text, and both times ISO-8601 with an
optional fraction and offset. Everything else is rejected with the first
reason that applies. The record key and any extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens import config
from regimelens.functions import jsonfields as J
from regimelens.functions.times import iso_utc, parse_instant

REQUIRED_KEYS = ("ts", "minute_ts", "symbol", "price")

# Reject reasons for quote records, in the order they are tested.
QUOTE_REJECT_REASONS = ("null_value", "bad_json", "missing_key", "null_field", "bad_symbol", "bad_price", "bad_time")

RECORD_ID = ["topic", "partition", "offset"]


def decoded_distinct(records: DataFrame) -> DataFrame:
    """Keep one record per (topic, partition, offset), then decode it.

    Landed replays are identical copies. Quote values are short JSON texts, so
    shuffling them costs about what shuffling the decoded rows would, and
    deduplicating first decodes each record once and keeps the aggregate
    small.
    """
    return decode_records(records.dropDuplicates(RECORD_ID)).drop("key", "value")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record: the typed quote fields and a ``reason`` (NULL when accepted).

    The value is parsed once; each field is extracted once and classified
    once, in separate projections, so that the generated code stays small.
    """
    text = F.col("value").cast("string")
    parsed = records.withColumn("_doc", J.parse(F.when(F.is_valid_utf8(text), text)))
    fields = parsed.select(
        "*",
        J.is_object(F.col("_doc")).alias("_is_obj"),
        *[J.field(F.col("_doc"), k).alias(f"_v_{k}") for k in REQUIRED_KEYS],
    ).drop("_doc")
    kinds = fields.select("*", *[J.kind(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in REQUIRED_KEYS])
    typed = kinds.select(
        "*",
        J.as_text(F.col("_v_symbol")).alias("symbol"),
        J.number(F.col("_v_price")).alias("price"),
        parse_instant(J.as_text(F.col("_v_ts"))).alias("ts"),
        parse_instant(J.as_text(F.col("_v_minute_ts"))).alias("minute_ts"),
    )
    missing = F.lit(False)
    null_field = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | F.col(f"_k_{k}").isNull()
        null_field = null_field | (F.col(f"_k_{k}") == "null")
    bad_time = (
        (F.col("_k_ts") != "string") | (F.col("_k_minute_ts") != "string")
        | F.col("ts").isNull() | F.col("minute_ts").isNull()
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_is_obj"), F.lit("bad_json"))
        .when(missing, F.lit("missing_key"))
        .when(null_field, F.lit("null_field"))
        .when(F.col("_k_symbol") != "string", F.lit("bad_symbol"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(bad_time, F.lit("bad_time"))
    )
    helpers = ["_is_obj"] + [f"_v_{k}" for k in REQUIRED_KEYS] + [f"_k_{k}" for k in REQUIRED_KEYS]
    return typed.withColumn("reason", reason).drop(*helpers)


def accepted_quotes(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).select(
        *RECORD_ID, "ts", "minute_ts", "symbol", "price"
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*RECORD_ID, "timestamp", "reason")


def quote_ingest(records: DataFrame) -> DataFrame:
    """Typed quotes, one per distinct accepted record."""
    return accepted_quotes(decoded_distinct(records))


def quote_rejects(records: DataFrame) -> DataFrame:
    """One row per distinct rejected record with its reason."""
    return rejected_records(decoded_distinct(records))


def quote_value(ts: Column, minute_ts: Column, symbol: Column, price: Column,
                provider: str = config.DEFAULT_PROVIDER) -> Column:
    """The JSON message of a quote: times as ISO-8601 UTC text, price a JSON number."""
    return F.to_json(
        F.struct(
            iso_utc(ts).alias("ts"),
            iso_utc(minute_ts).alias("minute_ts"),
            symbol.alias("symbol"),
            price.alias("price"),
            F.lit(provider).alias("provider"),
        )
    )


def quote_publish(quotes: DataFrame, provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Keyed messages for every quote with a symbol, a fetch time and a finite price."""
    p = F.col("price")
    ok = (
        F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("minute_ts").isNotNull()
        & p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))
    )
    return quotes.filter(ok).select(
        F.col("symbol").alias("key"),
        quote_value(F.col("ts"), F.col("minute_ts"), F.col("symbol"), p, provider).alias("value"),
    )
