"""Universe jobs: the validated dimension, its quarantine and the symbol buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens.operators import dimension as dim
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.sources import tables
from regimelens.sources.sinks import write_table

UNIVERSE_DIM_SQL = """
WITH a AS (SELECT *, count(*) OVER (PARTITION BY name) AS n FROM assets)
SELECT name, provider_symbol, orientation, weight, class,
       CASE WHEN class IN ('equity_us', 'equity_eu') THEN 'risk_on'
            WHEN class IN ('bonds', 'gold') THEN 'risk_off' ELSE 'fx' END AS bucket
FROM a
WHERE n = 1 AND orientation IN (1, -1) AND weight IS NOT NULL AND isfinite(weight)
"""

ASSET_REJECTS_SQL = """
WITH a AS (SELECT *, count(*) OVER (PARTITION BY name) AS n FROM assets)
SELECT name, provider_symbol, orientation, weight, class,
       CASE WHEN n > 1 THEN 'duplicate_name'
            WHEN orientation IS NULL OR orientation NOT IN (1, -1) THEN 'bad_orientation'
            ELSE 'bad_weight' END AS reason
FROM a
WHERE NOT (n = 1 AND orientation IN (1, -1) AND weight IS NOT NULL AND isfinite(weight))
"""

SYMBOL_BUCKETS_SQL = f"""
WITH u AS ({UNIVERSE_DIM_SQL})
SELECT s.symbol, coalesce(u.bucket, 'fx') AS bucket
FROM (SELECT DISTINCT symbol FROM stored_quotes WHERE symbol IS NOT NULL) s
LEFT JOIN u ON s.symbol = u.name
"""


def universe_dim(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid assets, one per name, with bucket; bad entries are quarantined under ``out_dir``."""
    prepare(spark)
    out = output_folder(spark, "universe_dim", out_dir)
    write_table(dim.asset_rejects(tables.assets(spark, data_dir)), f"{out}/asset_rejects", mode="overwrite")
    return universe(spark, data_dir)


def asset_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset entries left out of the universe, with the first reason that applies."""
    prepare(spark)
    return dim.asset_rejects(tables.assets(spark, data_dir))


def symbol_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol ever quoted with its report bucket."""
    prepare(spark)
    return dim.symbol_buckets(tables.stored_quotes(spark, data_dir), universe(spark, data_dir))
