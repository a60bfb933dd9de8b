"""Shared working folders for stored outputs and lineage cuts.

Jobs that store features, models or assignments, and streaming queries that
need a checkpoint, write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only on a local master, where every task runs on this
machine, is a private temporary folder created when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a temporary folder is created once
    per Spark context and registered as its checkpoint folder.  On a cluster the
    setting is required, because a machine-local folder is not visible to the
    executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="playstyle-")
        sc.setCheckpointDir(folder + "/rdd")
        _LOCAL_DIRS[key] = folder
    return _LOCAL_DIRS[key]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that what follows does not compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
