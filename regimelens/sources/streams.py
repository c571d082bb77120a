"""Streaming sources and sinks: landed files and the Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimelens import schemas


def landed_files(folder: str, name: str) -> str:
    """Path pattern of the files landed for table ``name``: a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def read_landed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over parquet files as they land under ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """The quote topic as a stream of records shaped like ``quote_messages``.

    Needs the Kafka connector on the classpath. A new checkpoint starts at the
    latest offset; afterwards the checkpoint decides where to resume.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schemas.QUOTE_MESSAGES.fields])


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Publish keyed messages (``key``, ``value`` text) to a topic with all-replica acks.

    A batch DataFrame is written once; a streaming one starts a query that
    resumes from ``checkpoint``.
    """
    out = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if messages.isStreaming:
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all").option("topic", topic).save())
    return None
