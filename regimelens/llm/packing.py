"""Packs documents into token sequences of a fixed length with little padding.

A document is cut into full sequences and a rest. How the rests share sequences is decided on
the histogram of their lengths alone, which has at most as many entries as a sequence has
tokens: lengths are placed longest first, each into the packs that are shortest so far. The
result is a list of patterns with counts, and documents join it by their rank among equals.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.llm.encoding import token_encoder
from regimelens.session import run_folder

SEQUENCE_TOKENS = 2048


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often each pattern of lengths occurs, so that every length of the histogram is placed once."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        # Packs that gain this length in this turn are not seen again before the next one.
        grown: list[tuple[int, tuple[int, ...], int]] = []
        for size in sorted(packs):
            if not left or size + length > capacity:
                break
            waiting = packs[size]
            while left and waiting:
                pattern, count = waiting.popitem()
                fit = min((capacity - size) // length, left)
                used = min(count, left // fit)
                grown.append((size + fit * length, pattern + (length,) * fit, used))
                left -= fit * used
                if count > used:
                    waiting[pattern] = count - used
            if not waiting:
                del packs[size]
        while left:
            # New packs hold as many pieces of this length as fit.
            fit = min(capacity // length, left)
            grown.append((fit * length, (length,) * fit, left // fit))
            left %= fit
        for size, pattern, count in grown:
            packs[size][pattern] += count
    return [(count, pattern) for size in sorted(packs) for pattern, count in packs[size].items()]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Each document is encoded whole with the byte-level tokenizer file, null as empty, and ends
    with ``end_id``. Pieces of a sequence follow one another without gaps from offset 0. Rows
    that repeat an id are packed each for itself.
    """
    spark = documents.sparkSession

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(tokenizer)
        task, ranks = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.append(encoder.ids(text), np.uint32(end_id))
                total = len(ids)
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    rows.append((doc, start, length, zlib.crc32(ids[start:start + length]), total,
                                 task, ranks[length]))
                    ranks[length] += 1
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank"])

    kind = documents.schema[id_col].dataType.simpleString()
    table = f"{run_folder(spark, 'packing')}/pieces"
    documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task long, rank long"
    ).write.parquet(table)
    pieces = spark.read.parquet(table)

    # Ranks within a task become ranks among all pieces of a length by the counts of earlier tasks.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots = spark.createDataFrame(_slots(packing_patterns(histogram, capacity)),
                                  "length long, first_rank long, last_rank long, first_sequence long, offset long")
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    return ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"])
                       & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        F.col("id").alias(id_col), "start", ranked["length"], "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in a pattern, the ranks of its length that fill it and where they go."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count - 1, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return slots
