"""Session-level helpers: where jobs keep their working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state (streaming checkpoints, intermediate
    tables) write under this folder, which a cluster sets to shared storage. A
    session on one machine that names no folder gets a temporary one; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-"))
        current = sc._jsc.sc().getCheckpointDir()
    return current.get().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/salesflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured root if it has no folder yet."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{root}/rdd")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Several later steps can then read it without computing it again, and a lost
    executor loses none of it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
