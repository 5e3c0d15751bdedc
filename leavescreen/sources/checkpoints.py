"""The shared folder for state and for intermediate rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a folder of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="leavescreen-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs keep their state there")
    return root.rstrip("/")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them in the shared folder, for plans that
    read them several times."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return rows.checkpoint()
