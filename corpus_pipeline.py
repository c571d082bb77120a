"""Cleans and packs a corpus of documents in stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regimelens.llm import exact_dedup, jaccard_join, language, packing, toxicity
from regimelens.operators.dimension import bounded_broadcast
from regimelens.session import run_folder

# A text that fits its best language less than this (in nats per n-gram) is no text of any known language.
LEAST_LANGUAGE_FIT = -1.6


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not called toxic by models learned from the folder's labels."""
    model = toxicity.toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_scorer(spark, model)("text") < toxicity.CUTOFF)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus labels."""
    identify = language.language_identifier(spark, language.language_model(docs))
    return docs.filter(identify("text")["fit"] >= LEAST_LANGUAGE_FIT)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts, that with the smallest id."""
    return _without(docs, jaccard_join.similar_documents(docs).filter("doc_id != component_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of equal length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without those dropped; documents without an id stay."""
    return docs.join(bounded_broadcast(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last stage's table."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
