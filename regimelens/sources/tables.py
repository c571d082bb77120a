"""Reading the landed and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimelens import schemas

# The partition column of tables that are stored by the date of their minute.
DATE = "date"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str | list[str], schema: StructType, first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Read parquet with a declared schema; paths that were never written read as empty.

    ``first`` and ``last`` keep the minutes between two instants in epoch microseconds, both
    included. Of a table stored by date only the days between them are read.
    """
    paths = [path] if isinstance(path, str) else list(path)
    frames = []
    for p in paths:
        try:
            frames.append(_between(spark.read.schema(schema).parquet(p), first, last).select(*schema.names))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _between(df: DataFrame, first: int | None, last: int | None) -> DataFrame:
    for micros, within in ((first, lambda c, bound: c >= bound), (last, lambda c, bound: c <= bound)):
        if micros is not None:
            instant = F.timestamp_micros(F.lit(micros))
            df = df.filter(within(F.col("minute_ts"), instant))
            if DATE in df.columns:
                df = df.filter(within(F.col(DATE), F.to_date(instant)))
    return df


def read_table(spark: SparkSession, folder: str, name: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Read one of the known tables from a data folder, or its minutes from ``first`` to ``last``."""
    return read_parquet(spark, table_path(folder, name), schemas.TABLES[name], first, last)


def assets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assets")


def quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_messages")


def provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_responses")


def stored_quotes(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return read_table(spark, folder, "stored_quotes", first, last)


def stored_features(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return read_table(spark, folder, "stored_features", first, last)


def stored_regime(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return read_table(spark, folder, "stored_regime", first, last)


def stored_contribs(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return read_table(spark, folder, "stored_contribs", first, last)
