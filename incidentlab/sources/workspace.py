"""Where jobs put the tables they write.

Outputs and streaming checkpoints go below the shared folder named by the
session's ``spark.checkpoint.dir`` setting, so every executor can read them
back.  When the setting is absent and Spark runs in local mode (tests, a
laptop), one temporary folder per application is used instead; on a cluster
the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Local-mode fallback folders, one per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this session."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors; "
            "jobs write their outputs and checkpoints below it"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="incidentlab-")
    return _LOCAL_ROOTS[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job called ``name``."""
    return f"{checkpoint_root(spark)}/incidentlab/{name}/{uuid.uuid4().hex}"
