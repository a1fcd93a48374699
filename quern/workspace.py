"""Shared working folders for multi-step jobs.

Jobs that write intermediate stages, save loop state or need to cut a long
lineage put those files under the cluster's shared checkpoint folder (the
``spark.checkpoint.dir`` setting), never on a machine-local disk: an executor
can be lost at any time, and whatever it wrote locally goes with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also registers it for ``checkpoint()``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get(CHECKPOINT_SETTING, None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
                )
            # A single-machine session has no other executors, so a scratch folder is shared.
            configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/quern-runs/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    The returned DataFrame has a short lineage: later actions start from the
    written files instead of recomputing the plan, and a lost executor only
    costs a re-read.
    """
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
