"""Keep intermediate results where every executor can read them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Take the folder that the session names; only a local session gets one of its own."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tradewind-"))


def settled(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once, into the checkpoint folder, and go on from there."""
    use_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """A folder for tables that later steps read, below the checkpoint folder."""
    use_checkpoint_folder(spark)
    return spark.sparkContext.getCheckpointDir()
