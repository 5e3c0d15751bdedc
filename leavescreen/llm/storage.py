"""Reading corpus tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a missing row id while rows are joined and ordered: it sorts
# before every real id and turns back into NULL in results.
NO_ID = -(2**63)


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_id(column: str):
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def restored_id(column: str):
    return F.when(F.col(column) != NO_ID, F.col(column))


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share.

    Only a local session without that setting gets a folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="leavescreen-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that a lost
    executor costs no recomputation of earlier steps."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a Parquet table in the shared folder and read it back."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
