"""Session helpers: shared work folders and sensible defaults.

Jobs that must write (stores, layouts, merges, streams) put their output in a
fresh folder under the cluster's shared ``spark.checkpoint.dir``.  That folder
is read from the session; only a local session without one gets a scratch
folder of its own, so that tests run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` in the shared folder."""
    root = checkpoint_root(spark)
    return make_folder(spark, os.path.join(root, "cabstack", f"{job}-{uuid.uuid4().hex[:12]}"))


def make_folder(spark: SparkSession, path: str) -> str:
    """``path``, made on its file system unless it is there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back.

    For the smaller side of a join that is derived from a large input: it is computed
    once, and Spark plans the join knowing its size in bytes."""
    path = os.path.join(work_dir(df.sparkSession, "side"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` on any file system; none if it is absent."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_count(df: DataFrame) -> int:
    """Count rows as one aggregate (used only on small or already-written data)."""
    return int(df.select(F.count(F.lit(1))).first()[0])
