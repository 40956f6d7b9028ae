"""The folder that the driver and all executors share, for intermediate tables."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of a repeated step over short rows takes.
ROWS_PER_TASK = 50_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A session that runs in one local process may go without the setting and
    gets a temporary folder.  On a cluster a local folder would not be shared,
    so a missing setting is an error there.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="pointjoin-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for a step over this many short rows: one a core at least, more as the table grows.

    Steps that are repeated many times would otherwise write a few files for
    each of the session's shuffle partitions every time, most of them empty.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run's output under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared folder and read it back.

    Later steps then read one fixed table, however often they are retried, and
    a lost executor costs no more than the step it worked on.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
