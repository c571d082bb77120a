"""Repeatable micro-batch writes and readers of the batch-written tables.

Every micro-batch overwrites its own ``batch_id=N`` folder of each table it
writes, so a batch replayed after a failure replaces its earlier output
instead of adding to it. Readers of per-minute tables take each minute from
its highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regimelens.sources.tables import read_parquet


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or rewrite) one micro-batch's rows of ``table``."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows of a batch-written table, optionally only batches before ``before``."""
    with_id = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    df = read_parquet(spark, table, with_id)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def rows_of(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*schema.names)


def latest_per_minute(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each minute's values from its highest batch id."""
    pick = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return df.groupBy("minute_ts").agg(pick).select("minute_ts", *[F.col(f"_v.{c}").alias(c) for c in value_cols])
