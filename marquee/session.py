"""Session-level helpers: the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Durable snapshots, session tables and stream progress live below it, so
    they survive the loss of any executor. On a cluster the setting must be
    present (or a checkpoint folder set on the context). Only a local-mode
    session without either gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "snapshots", "x")``."""
    return "/".join([shared_dir(spark), "marquee", *parts])


def job_dir(spark: SparkSession, job: str, key: str, layout: int = 1) -> str:
    """Folder below the shared folder for one job's state on one input.

    ``key`` names the input (for example its path); ``layout`` is bumped when
    the job's saved state changes shape, so older state is never resumed.
    """
    digest = hashlib.sha1(f"{layout}:{key}".encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "jobs", job, digest)
