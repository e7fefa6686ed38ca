"""Session settings and the shared work folder.

Jobs that persist anything (factor tables, models, merged bar tables,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Re-plan joins and partition counts from real sizes at run time: small
    # derived tables (calendars, per-series parameters) become broadcasts
    # only once their measured size is known to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Arrow batches for the few grouped pandas passes.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # GBK text in export files and CSV readers.
    "spark.sql.legacy.javaCharsets": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings the jobs rely on; all can change on a live session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local one only for local sessions without it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="barflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared work folder; ``fresh`` adds a unique run folder."""
    base = os.path.join(checkpoint_root(spark), "barflow", *parts)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base
