"""Landed provider responses: price and time extraction, acceptance and rejects.

A response is accepted when its HTTP status is 200 to 399, its body is a JSON
object without a truthy ``code`` field, a usable price can be read from it,
and its provider symbol belongs to exactly one universe asset. Identical
landed rows count once. Accepted responses become keyed quote messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens import config
from regimelens.functions import jsonfields as J
from regimelens.functions.times import iso_utc_plain, minute_floor
from regimelens.operators.dimension import bounded_broadcast
from regimelens.operators.ingest import quote_value

# Reject reasons for provider responses, in the order they are tested.
PROVIDER_REJECT_REASONS = ("http_error", "bad_body", "provider_error", "no_price", "unknown_symbol")

LANDED_COLUMNS = ["fetched_at", "provider_symbol", "http_status", "body"]


def with_body(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_doc", J.parse(F.col("body")))


def one_per_landed_row(derived: DataFrame) -> DataFrame:
    """Keep one row per distinct landed response among rows derived from the responses.

    Identical landed rows derive identical rows, so the deduplication runs
    after the body has been reduced: it shuffles a SHA-256 digest of the body
    instead of the body itself.
    """
    key = ["fetched_at", "provider_symbol", "http_status", "_body_digest"]
    return derived.dropDuplicates(key).drop("_body_digest")


def _digested(responses: DataFrame) -> DataFrame:
    return with_body(responses).withColumn("_body_digest", F.sha2(F.col("body"), 256))


def body_price(doc) -> F.Column:
    """``close``, overridden by ``price``; a field counts when truthy and numeric."""
    def usable(name: str) -> F.Column:
        v = J.field(doc, name)
        return F.when(J.truthy(v), J.number(v))

    return F.coalesce(usable("price"), usable("close"))


def body_time(doc, fetched_at) -> F.Column:
    """``datetime`` if truthy, else ``timestamp`` if truthy, else the fetch time, as text."""
    def given(name: str) -> F.Column:
        v = J.field(doc, name)
        return F.when(J.truthy(v), J.json_text(v))

    return F.coalesce(given("datetime"), given("timestamp"), iso_utc_plain(fetched_at))


def provider_price_extract(responses: DataFrame) -> DataFrame:
    """The usable price of every distinct response whose body is a JSON object."""
    x = _digested(responses)
    rows = x.filter(J.is_object(F.col("_doc"))).select(
        "fetched_at", "provider_symbol", "http_status", "_body_digest", body_price(F.col("_doc")).alias("price")
    )
    return one_per_landed_row(rows).drop("http_status")


def provider_ts_fallback(responses: DataFrame) -> DataFrame:
    """The provider time text of every distinct response whose body is a JSON object."""
    x = _digested(responses)
    rows = x.filter(J.is_object(F.col("_doc"))).select(
        "fetched_at", "provider_symbol", "http_status", "_body_digest",
        body_time(F.col("_doc"), F.col("fetched_at")).alias("provider_ts"),
    )
    return one_per_landed_row(rows).drop("http_status")


def symbol_lookup(universe: DataFrame) -> DataFrame:
    """Provider symbols that belong to exactly one universe asset, with that asset's name."""
    per_symbol = Window.partitionBy("provider_symbol")
    return (
        universe.select("provider_symbol", "name")
        .withColumn("_assets", F.count(F.lit(1)).over(per_symbol))
        .filter(F.col("_assets") == 1)
        .select("provider_symbol", F.col("name").alias("_asset"))
    )


def classify_responses(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Every distinct response with its price, canonical name and ``reason`` (NULL when accepted).

    The body is not kept.
    """
    lookup = bounded_broadcast(symbol_lookup(universe))
    x = _digested(responses).join(lookup, "provider_symbol", "left")
    doc = F.col("_doc")
    price = body_price(doc)
    status = F.col("http_status")
    reason = (
        F.when(status.isNull() | (status < 200) | (status > 399), F.lit("http_error"))
        .when(~J.is_object(doc), F.lit("bad_body"))
        .when(J.truthy(J.field(doc, "code")), F.lit("provider_error"))
        .when(F.col("price").isNull(), F.lit("no_price"))
        .when(F.col("_asset").isNull(), F.lit("unknown_symbol"))
    )
    classified = x.withColumn("price", price).withColumn("reason", reason).drop("body", "_doc")
    return one_per_landed_row(classified)


def accepted_messages(classified: DataFrame, provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Keyed quote messages from classified responses that were accepted."""
    x = classified.filter(F.col("reason").isNull())
    minute = minute_floor(F.col("fetched_at"))
    return x.select(
        "fetched_at",
        F.col("_asset").alias("key"),
        F.col("_asset").alias("symbol"),
        F.col("fetched_at").alias("ts"),
        minute.alias("minute_ts"),
        "price",
        quote_value(F.col("fetched_at"), minute, F.col("_asset"), F.col("price"), provider).alias("value"),
    )


def rejected_responses(classified: DataFrame) -> DataFrame:
    """Classified responses that yield no quote, with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "fetched_at", "provider_symbol", "http_status", "reason"
    )


def provider_to_quotes(responses: DataFrame, universe: DataFrame,
                       provider: str = config.DEFAULT_PROVIDER) -> DataFrame:
    """Keyed quote messages for the accepted responses."""
    return accepted_messages(classify_responses(responses, universe), provider)


def provider_rejects(responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Every distinct response that yields no quote, with the first reason that applies."""
    return rejected_responses(classify_responses(responses, universe))
