"""Where jobs keep their own tables, checkpoints and outputs.

Jobs that need working storage use a folder under the session's
``spark.checkpoint.dir``, which on a cluster names a shared file system that
every executor reaches.  When it is unset and Spark runs in local mode (tests,
a laptop), a fresh local folder is made and set as the checkpoint dir; on a
cluster an unset value is an error rather than a silent machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # a Connect session has no SparkContext
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", None) or (sc.master if sc is not None else "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on a shared file system")
    local = tempfile.mkdtemp(prefix="sitelens-")
    if sc is None:
        return local
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that what
    builds on it neither computes it again nor depends on the executors that
    made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(prefix: str) -> str:
    """A new identifier, for example a database name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
