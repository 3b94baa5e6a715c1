"""Session settings and the shared working folder.

Jobs that write intermediate tables, streaming checkpoints or reports put
them under one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must live on shared
storage (HDFS, S3, ...), so every executor can see it.  Only a local-mode
session without that setting gets a private folder made here.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every timestamp the jobs read or write is UTC wall time without a zone,
    so the session must not shift it by a local offset.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext).  When neither is set and the master is local, a private
    folder is created and registered; on a cluster a missing setting is an
    error, because a machine-local folder would be invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="flowlake-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def resolve_as_of(as_of: datetime | None) -> datetime:
    """The processing time of a job: the given one, else now (UTC, naive)."""
    if as_of is not None:
        return as_of
    return datetime.now(timezone.utc).replace(tzinfo=None)
