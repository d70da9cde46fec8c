"""Cutting lineage at small intermediate tables.

A table reused by several later steps (a per-period series feeding three
models, say) is checkpointed to the session's checkpoint folder, the shared
location a cluster names in ``spark.checkpoint.dir``. Later steps then read
the written files instead of recomputing the input scan, and a lost executor
costs a re-read of those files, not a rescan of the source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the folder set on the Spark context, else ``spark.checkpoint.dir``.
    Without either, steps that reuse a table would silently rescan their
    input, so that is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             "intermediate tables are written there")
        sc.setCheckpointDir(configured)
        folder = sc.getCheckpointDir()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed Parquet table in a new subfolder of the checkpoint folder.

    Unlike a checkpoint, the table has a known size, so later joins broadcast
    it only when it is small enough.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
