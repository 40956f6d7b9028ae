"""Headerless comma-separated point and pair files.

Doubles are written with Spark's shortest round-trip formatting, so reading
the text back as double gives exactly the values written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTS_CSV_SCHEMA = "x double, y double"
PAIRS_CSV_SCHEMA = "a_x double, a_y double, b_x double, b_y double"


def read_points_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Scan headerless CSV whose first two columns are x and y.

    Pass `schema` for wider files; extra columns are then kept as payload.
    """
    return spark.read.schema(schema or POINTS_CSV_SCHEMA).option("header", "false").csv(path)


def write_points_csv(points: DataFrame, path: str, x: str = "x", y: str = "y", mode: str = "error") -> None:
    """Save x and y as headerless CSV; by default an existing folder is an error."""
    points.select(F.col(x).cast("double"), F.col(y).cast("double")).write.mode(mode).option(
        "header", "false"
    ).csv(path)


def write_pairs_csv(pairs: DataFrame, path: str, mode: str = "error") -> None:
    """Save pairs as headerless a_x,a_y,b_x,b_y lines."""
    pairs.select("a_x", "a_y", "b_x", "b_y").write.mode(mode).option("header", "false").csv(path)
