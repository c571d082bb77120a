"""Session defaults and the shared work folder.

Jobs write their outputs and lineage cuts under the folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so that runs never
overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for minute arithmetic and text
# rendering, adaptive execution for runtime re-planning and skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An object that repeats a key is valid JSON; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (record ids seen) lives in RocksDB on executor disks with
    # incremental changelog checkpoints, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# An executor holds each batch of rows that goes to Python several times over, in the JVM and in the worker.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = "4m"


def build_session(master: str | None = None, app_name: str = "regimelens", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def bound_text_batches(spark: SparkSession) -> None:
    """Let texts go to Python in batches of a few megabytes from now on, unless the session sets its own bound."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, TEXT_BATCH_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: jobs must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/regimelens/{job}/{uuid.uuid4().hex}"
