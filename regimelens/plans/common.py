"""Shared plumbing of the jobs: reading a folder and choosing the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens.operators.dimension import universe_dim
from regimelens.session import apply_defaults, run_folder
from regimelens.sources import tables


def prepare(spark: SparkSession) -> None:
    apply_defaults(spark)


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe_dim(tables.assets(spark, data_dir))
