"""Session helpers: the shared work folder and tables stored in it.

Jobs that cut lineage, keep stream checkpoints or write side outputs put
them under the folder the cluster names in ``spark.checkpoint.dir``. A
local session with no such setting gets a fresh private folder; a cluster
session without it is refused, because a machine-local folder would not be
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job side outputs."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="termgrid-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *partition_by: str, dealt_out: bool = False) -> DataFrame:
    """Write ``df`` once under the work folder and read it back.

    Later steps start from the written table, so nothing before it is
    computed again, also when an executor is lost. With ``partition_by`` there
    is a folder for each value of those columns, and rows are first dealt out by
    them unless they are ``dealt_out`` already.
    """
    path = new_path(df.sparkSession, name)
    if not partition_by:
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    rows = df if dealt_out else df.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that are few in bytes but costly to work on out over all shuffle partitions.

    Left to itself, Spark would merge them into a single task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
