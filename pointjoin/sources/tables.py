"""Access to the archive's Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pointjoin.sources.fs import mkdirs

PLANE_POINTS_SCHEMA = (
    "pt_id bigint, layer string, x double, y double, note string, "
    "seen_at timestamp, loaded_at timestamp, batch_id bigint"
)
POINT_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back what a job wrote to `path`, an empty table if it had no rows to write.

    The declared schema keeps the types of folder names such as layer=2026.
    """
    mkdirs(spark, path)
    return spark.read.schema(schema).parquet(path)
