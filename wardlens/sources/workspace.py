"""Where jobs write their tables, state and checkpoints.

Jobs that write (quarantine folders, upsert tables, streaming state) take
an explicit output folder.  The ``*_job(spark, root)`` entry points that
have none derive a fresh one under the session's ``spark.checkpoint.dir``,
the shared folder the cluster names for durable intermediate data, so the
output survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder, recorded in the session; any other session must
    name a shared folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="wardlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        return base
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder the executors can reach")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark).rstrip('/')}/wardlens/{job}/{uuid.uuid4().hex}"
