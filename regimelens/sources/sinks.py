"""Writers for the result tables and the text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regimelens.sources.tables import read_parquet


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as parquet; appends by default, never deduplicates."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, schema: StructType,
                     mode: str = "append") -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    write_table(df, path, mode)
    return read_parquet(spark, path, schema)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append one text line per row to a text sink folder."""
    lines.select(column).write.mode("append").text(path)
