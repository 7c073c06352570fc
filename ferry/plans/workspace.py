"""Where jobs keep manifests, staged files and checkpoints.

Everything that must survive the loss of an executor goes under the shared
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def ensure_work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder.  A session that names none (a local run)
    gets a fresh folder of its own, as tests do."""
    if not checkpoint_dir(spark):
        import logging
        import tempfile
        d = tempfile.mkdtemp(prefix="ferry-ckpt-")
        logging.getLogger("ferry").warning("spark.checkpoint.dir is unset; using %s", d)
        spark.sparkContext.setCheckpointDir(d)
    return work_root(spark)


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session names none."""
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job under the shared work root."""
    return f"{ensure_work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
