"""Where jobs keep intermediate and output data.

Jobs that cut lineage or keep state write under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session. Only a local session, whose tasks all run on this machine, gets a new
temporary folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; on a cluster, fails when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.partition("[")[0] == "local":
            root = tempfile.mkdtemp(prefix="run-")
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` once to a new scratch table and read it back.

    Cuts the lineage (later uses read the files instead of recomputing the
    plan) and, unlike an RDD checkpoint, computes the plan exactly once.
    Returns the DataFrame and the scratch path, which the caller may remove
    with :func:`remove_scratch` when done.
    """
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created with :func:`materialize`."""
    root = checkpoint_root(spark).rstrip("/")
    if not path.startswith(root + "/"):
        raise ValueError("only scratch folders under the checkpoint root can be removed")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
