"""Exact deduplication that splits off the most copied texts.

A frequent-items sketch (the mergeable form of Misra-Gries counters) finds digests that may be
frequent. Their groups are counted exactly and, being at most a fixed number, broadcast: copies
of the most copied texts are resolved where they lie. Only the remaining digests are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.session import run_folder

HEAVY_DIGESTS = 500
TRACKED_DIGESTS = 8_192


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Where every character is one byte, lower() changes A-Z only, and it is much faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id stays. Rows that repeat an id are kept or dropped
    together and each counts in group_size. A null id stays only if no equal text has an id.
    """
    spark = documents.sparkSession
    table = f"{run_folder(spark, 'exact_dedup')}/digests"
    documents.select(F.col(id_col).alias("doc_id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("text_sha256")
                     ).write.parquet(table)
    digests = spark.read.parquet(table).withColumn("_key", F.xxhash64("text_sha256"))
    heavy = (
        digests.agg(F.expr(f"approx_top_k(_key, {HEAVY_DIGESTS}, {TRACKED_DIGESTS})").alias("found"))
        .select(F.explode("found").alias("found")).filter("found.count > 1")
        .select(F.col("found.item").alias("_key"))
    )
    frequent = digests.join(F.broadcast(heavy), "_key", "left_semi")
    rest = digests.join(F.broadcast(heavy), "_key", "left_anti")
    marked = frequent.join(F.broadcast(_winners(frequent)), "text_sha256").unionByName(
        rest.join(_winners(rest), "text_sha256"))
    return marked.select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
