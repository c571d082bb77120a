"""The live consumer: quote records to quotes, features, scores, contributions and the feed.

Each micro-batch

1. decodes its records (each record id once, across batches) and stores the
   accepted quotes and the rejects;
2. records the late quotes: those older than the newest minute of their
   symbol among the quotes that arrived before them, in this batch or an
   earlier one. They get no feature row but stay in the quotes table and so
   enter the windows of later quotes;
3. computes the features of its other quotes over the stored quotes of the
   lookback, and appends them;
4. rescores every minute that gained feature rows, from all of its rows;
5. renders the feed line of every score it wrote.

All writes go to the batch's own folders, so a replayed batch changes nothing.
Every minute a batch touches is scored in that batch: the newest minute does
not wait for a later one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import features as feat
from regimelens.operators import ingest as ing
from regimelens.operators import regime as reg
from regimelens.operators import reports as rep
from regimelens.operators.ordering import greatest_before, in_ranges
from regimelens.sources.streams import read_landed
from regimelens.streaming.batches import read_batches, rows_of, write_batch
from regimelens.streaming.quotes import _start, run_to_end
from regimelens.streaming.scores import rescore

STORED_QUOTES = StructType(
    [StructField("topic", StringType(), True), StructField("partition", IntegerType(), True),
     StructField("offset", LongType(), True)] + list(schemas.QUOTES.fields)
)
# With the greatest minute of the quote's symbol among the quotes that arrived before it.
ARRIVED_QUOTES = StructType(list(STORED_QUOTES.fields) + [StructField("newest_minute_ts", TimestampType(), True)])
ARRIVAL_ORDER = ["timestamp", "offset", "partition", "topic"]


def consume_batch(spark: SparkSession, batch: DataFrame, batch_id: int, universe: DataFrame, out: str,
                  params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                  block_rows: int = config.DEFAULT_BLOCK_ROWS) -> None:
    """Process one micro-batch of decoded records (one row per record id, with its reject reason)."""
    decoded = batch.persist()
    accepted = decoded.filter(F.col("reason").isNull()).select("timestamp", *STORED_QUOTES.names)
    ranged = in_ranges(accepted, ["symbol", *ARRIVAL_ORDER]).persist()
    earlier = read_batches(spark, f"{out}/quotes", STORED_QUOTES, before=batch_id)
    arrived = greatest_before(ranged, earlier, "symbol", ARRIVAL_ORDER, "minute_ts", "newest_minute_ts")
    write_batch(rows_of(arrived, ARRIVED_QUOTES), f"{out}/quotes", batch_id)
    write_batch(ing.rejected_records(decoded), f"{out}/quote_rejects", batch_id)
    ranged.unpersist()
    decoded.unpersist()

    quotes = read_batches(spark, f"{out}/quotes", ARRIVED_QUOTES, before=batch_id + 1)
    new = F.col("batch_id") == batch_id
    late = F.coalesce(F.col("minute_ts") < F.col("newest_minute_ts"), F.lit(False))
    write_batch(rows_of(quotes.filter(new & late), ARRIVED_QUOTES), f"{out}/late_quotes", batch_id)

    features = read_batches(spark, f"{out}/features", schemas.FEATURES, before=batch_id)
    lookback = params.lookback_minutes if lookback_minutes is None else lookback_minutes
    new_rows = feat.compute_features(feat.lookback_quotes(quotes, features, lookback), params, block_rows,
                                     owed=new & ~late, ties=("batch_id", "offset", "partition", "topic"))
    write_batch(new_rows, f"{out}/features", batch_id)
    added = read_batches(spark, f"{out}/features", schemas.FEATURES).filter(F.col("batch_id") == batch_id)

    contribs = reg.contributions(rows_of(added, schemas.FEATURES), universe)
    scores = rescore(spark, contribs, out, batch_id, params)
    write_batch(rep.feed_lines(scores), f"{out}/feed", batch_id)


def start_consumer(spark: SparkSession, records: DataFrame, universe: DataFrame, out: str, checkpoint: str,
                   params: ScoreParams = config.DEFAULT_PARAMS, lookback_minutes: int | None = None,
                   block_rows: int = config.DEFAULT_BLOCK_ROWS, trigger: dict | None = None) -> StreamingQuery:
    """Start the consumer on a stream of quote records; every table lands under ``out``."""
    unique = ing.decoded_distinct(records)

    def run(batch: DataFrame, batch_id: int) -> None:
        consume_batch(spark, batch, batch_id, universe, out, params, lookback_minutes, block_rows)

    return _start(unique, run, checkpoint, trigger)


def consume_by_arrival(spark: SparkSession, records: DataFrame, universe: DataFrame, out: str,
                       params: ScoreParams = config.DEFAULT_PARAMS, parts: int = 4) -> None:
    """Run the consumer over a landed table as if its records were arriving now.

    The records land again under ``out`` in ``parts`` of about equal size, in order of their append
    time, and each part is consumed as one micro-batch before the next one lands. Which quotes are
    late doesn't depend on the number of parts. Records without an append time come first.
    A second run into the same folder lands all records again and adds none of them.
    """
    arrived = F.col("timestamp")
    shares = [k / parts for k in range(1, parts)]
    cuts = records.agg(F.percentile_approx(F.unix_micros(arrived), shares)).first()[0] or []
    cuts = [F.timestamp_micros(F.lit(c)) for c in sorted(set(cuts))]
    run = uuid.uuid4().hex
    for k, (after, upto) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = records if upto is None else records.filter((arrived <= upto) | arrived.isNull())
        if after is not None:
            part = part.filter(arrived > after)
        part.write.parquet(f"{out}/landed/{run}-{k}")
        stream = read_landed(spark, f"{out}/landed/*", schemas.QUOTE_MESSAGES)
        run_to_end(start_consumer(spark, stream, universe, out, f"{out}/_checkpoint", params,
                                  trigger={"availableNow": True}))
