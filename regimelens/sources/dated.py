"""Tables partitioned by the UTC date of their minute, so that a time range reads only its days.

A date's rows are written in few files of about equal size, each covering a part of the day in
order of time. Writing dates again replaces those dates and leaves the others as they are, so a
rerun stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimelens.operators.dimension import bounded_broadcast
from regimelens.sources.tables import DATE, read_parquet

ROWS_PER_FILE = 5_000_000
_DAY_SECONDS = 86_400


def minute_date() -> Column:
    """The date that a row is stored under; rows without a minute share a partition of their own."""
    return F.to_date("minute_ts")


def write_by_date(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df``, replacing the dates that it has rows of.

    Every row is kept as it is. A busy day is spread over several tasks and files by time of day.
    """
    dated = df.withColumn(DATE, minute_date())
    files = dated.groupBy(DATE).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    time_of_day = (F.unix_micros("minute_ts") / 1_000_000) % _DAY_SECONDS / _DAY_SECONDS
    (
        dated.join(bounded_broadcast(files), dated[DATE].eqNullSafe(files[DATE])).drop(files[DATE])
        .withColumn("_file", F.coalesce(F.floor(time_of_day * F.col("_files")), F.lit(0)))
        .repartition(DATE, "_file")
        .sortWithinPartitions(DATE, "minute_ts")
        .drop("_files", "_file")
        # A task that got several parts of a day cuts its file, too.
        .write.option("maxRecordsPerFile", 2 * rows_per_file)
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path)
    )


def written_dates(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a table by date holds: per date its rows and its first and last minute."""
    return read_parquet(spark, path, schema).groupBy(minute_date().alias(DATE)).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("minute_ts").alias("first_minute"),
        F.max("minute_ts").alias("last_minute"))
