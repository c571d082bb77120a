"""Ready-made runs of the operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language,
    packing,
    sentence_pieces,
    token_counts,
    token_files,
    toxicity,
    vector_dedup,
    warc,
)
from regimelens.llm.samples import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    model = toxicity.toxicity_model(documents, labels)
    score = toxicity.toxicity_scorer(spark, model)
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.CUTOFF).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    model = language.language_model(documents.filter(~held_out("doc_id")))
    found = documents.select("doc_id", language.language_identifier(spark, model)("text").alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in each line of every document."""
    return token_counts.section_token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    return warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back from the binary token files it was written to."""
    return token_files.read_back(token_files.write_token_files(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.93."""
    return vector_dedup.similar_vectors(_table(spark, data_dir, "embeddings"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = sentence_pieces.encode_pieces(
        _table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
