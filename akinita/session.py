"""Session-level helpers: where jobs keep their state and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, snapshots and stream checkpoints go below it, so they survive
    the loss of an executor. On a local master without the setting a private folder is
    created and recorded in the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="akinita-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the state root for one run of one job."""
    root = state_root(spark)
    return root.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder for tables that nothing reads after the block; it is removed then."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(sf_dir: str, name: str) -> str:
    return sf_dir.rstrip("/") + f"/{name}.parquet"


def materialize(df, path: str):
    """Write an intermediate table into the shared state folder and read it back.

    Cuts the lineage (a lost executor does not re-run earlier stages) and lets several
    consumers of one result share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
