"""Streams that land quotes: topic records to the quotes table, provider responses to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regimelens import config
from regimelens.operators import ingest as ing
from regimelens.operators import provider as prov
from regimelens.streaming.batches import write_batch


def start_quote_store(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode a stream of quote records into ``out/quotes``, rejects into ``out/quote_rejects``.

    Each (topic, partition, offset) is stored once, also when a record lands
    twice in different batches: the record ids seen so far are kept in the
    checkpointed state of a streaming deduplication. No watermark is used, so
    late records are stored like any other.
    """
    unique = ing.decoded_distinct(records)

    def store(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist()
        write_batch(ing.accepted_quotes(decoded), f"{out}/quotes", batch_id)
        write_batch(ing.rejected_records(decoded), f"{out}/quote_rejects", batch_id)
        decoded.unpersist()

    return _start(unique, store, checkpoint, trigger)


def start_provider_stream(responses: DataFrame, universe: DataFrame, out: str, checkpoint: str,
                          provider: str = config.DEFAULT_PROVIDER, trigger: dict | None = None) -> StreamingQuery:
    """Turn a stream of landed provider responses into messages (``out/messages``) and rejects.

    Identical landed rows count once across batches: responses are classified
    as they arrive and deduplicated in checkpointed state on the fetch time,
    provider symbol, status and a SHA-256 digest of the body, which keeps the
    state small when bodies are large.
    """
    unique = prov.classify_responses(responses, universe)

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = batch.persist()
        write_batch(prov.accepted_messages(classified, provider), f"{out}/messages", batch_id)
        write_batch(prov.rejected_responses(classified), f"{out}/provider_rejects", batch_id)
        classified.unpersist()

    return _start(unique, publish, checkpoint, trigger)


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


