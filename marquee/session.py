"""Where jobs keep their working data: the cluster's shared checkpoint folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep stored tables between runs place them
under the folder named by the session setting ``spark.checkpoint.dir``, which on a cluster points
at shared storage. Only a session without executors of its own (master ``local``) that leaves the
setting empty gets a temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; the SparkContext is pointed at it if it is not yet."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and (sc.master == "local" or sc.master.startswith("local[")):
            configured = tempfile.mkdtemp(prefix="marquee-")
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(configured)
    elif not configured:
        configured = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint folder>/marquee`` for a job's stored tables and stream state."""
    return "/".join([checkpoint_root(spark), "marquee", *parts])


def stable_key(*parts: str | None) -> str:
    """A short name derived from its inputs, so a rerun over the same inputs finds its earlier state."""
    import hashlib

    return hashlib.sha1("|".join("" if p is None else p for p in parts).encode()).hexdigest()[:16]


def observation(purpose: str):
    """A named Observation for metrics collected during a write; the name is unique, so jobs
    running at the same time never read each other's metrics."""
    import uuid

    from pyspark.sql import Observation

    return Observation(f"{purpose}-{uuid.uuid4().hex}")
