"""Session-level helpers: the shared work folder, landing tables and stored results."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staging, checkpoints and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh folder of its own.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        found = tempfile.mkdtemp(prefix="citycast-")
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A path no earlier run used, under the shared folder, for one output of this run."""
    return f"{shared_dir(spark)}/citycast/{kind}/{uuid.uuid4().hex}"


def new_table_name(prefix: str) -> str:
    """A catalog table name no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, kind: str = "staging") -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The files replace the lineage, so later steps and lost executors read them
    instead of computing ``df`` again, and their measured size lets the engine choose
    how to join them.
    """
    path = new_work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Read JSON objects that repeat a key; the last value wins, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
