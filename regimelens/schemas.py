"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ASSETS = _schema(
    ("name", StringType()),
    ("provider_symbol", StringType()),
    ("orientation", IntegerType()),
    ("weight", DoubleType()),
    ("class", StringType()),
)

UNIVERSE = _schema(
    ("name", StringType()),
    ("provider_symbol", StringType()),
    ("orientation", IntegerType()),
    ("weight", DoubleType()),
    ("class", StringType()),
    ("bucket", StringType()),
)

QUOTE_MESSAGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

PROVIDER_RESPONSES = _schema(
    ("fetched_at", TimestampType()),
    ("provider_symbol", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

QUOTES = _schema(
    ("ts", TimestampType()),
    ("minute_ts", TimestampType()),
    ("symbol", StringType()),
    ("price", DoubleType()),
)

FEATURES = _schema(
    ("ts", TimestampType()),
    ("minute_ts", TimestampType()),
    ("symbol", StringType()),
    ("ret_1m", DoubleType()),
    ("vol_15m", DoubleType()),
    ("zret_60m", DoubleType()),
)

REGIME = _schema(
    ("minute_ts", TimestampType()),
    ("score", DoubleType()),
    ("label", StringType()),
)

CONTRIBS = _schema(
    ("minute_ts", TimestampType()),
    ("symbol", StringType()),
    ("contrib", DoubleType()),
)

# Landed tables by name, as found in a data folder.
TABLES: dict[str, StructType] = {
    "assets": ASSETS,
    "quote_messages": QUOTE_MESSAGES,
    "provider_responses": PROVIDER_RESPONSES,
    "stored_quotes": QUOTES,
    "stored_features": FEATURES,
    "stored_regime": REGIME,
    "stored_contribs": CONTRIBS,
}
