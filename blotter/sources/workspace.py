"""The shared folder that jobs write intermediate and output tables into.

On a cluster every executor must see the same storage, so jobs never fall
back to a machine-local temporary folder there: they use the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with
no such setting gets a fresh temporary folder, which the job then also uses
as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder, set up only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="blotter-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, tables: str) -> str:
    """The lasting folder of ``job`` over one folder of tables, the same in every run.

    A later run finds there what an earlier one left, to replace or continue it.
    """
    return f"{shared_root(spark)}/blotter/{job}/{sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root.

    Each run gets its own folder, so a run never replaces another run's
    output and readers of an earlier run are not disturbed.
    """
    return f"{shared_root(spark)}/blotter/{job}/{uuid.uuid4().hex}"
