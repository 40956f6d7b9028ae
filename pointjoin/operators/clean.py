"""Point report hygiene: de-duplication, coordinate checks and load history.

A re-sent report repeats its whole row, so one row per pt_id is the point.
De-duplication groups by (pt_id, layer): since copies are identical this is
the same as grouping by pt_id, and keeping `layer` as a grouping key lets a
later filter on the layer reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointjoin.functions.geometry import is_finite

POINT_COLUMNS = ["pt_id", "layer", "x", "y", "note", "seen_at", "loaded_at", "batch_id"]


def has_clean_coordinates():
    return is_finite("x") & is_finite("y")


def distinct_reports(points: DataFrame) -> DataFrame:
    """One row per pt_id, all columns unchanged."""
    return points.dropDuplicates(["pt_id", "layer"])


def clean_points(points: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Points with finite x and y, one row per pt_id.

    `columns` prunes the output (and so the scan) to what the caller needs.
    """
    cols = columns or [c for c in POINT_COLUMNS if c in points.columns]
    return distinct_reports(points.where(has_clean_coordinates()).select(*cols))


def coordinate_problem():
    """'null', 'nan' or 'infinite' for a bad point, null for a clean one."""
    x, y = F.col("x"), F.col("y")
    return (
        F.when(x.isNull() | y.isNull(), F.lit("null"))
        .when(F.isnan(x) | F.isnan(y), F.lit("nan"))
        .when(~has_clean_coordinates(), F.lit("infinite"))
    )


def quarantined_points(points: DataFrame) -> DataFrame:
    """Reports excluded from joins because a coordinate is null, NaN or infinite."""
    bad = points.where(~F.coalesce(has_clean_coordinates(), F.lit(False)))
    return distinct_reports(bad.select("pt_id", "layer", "x", "y", "batch_id")).withColumn(
        "problem", coordinate_problem()
    )


def layer_profile(points: DataFrame, layers: DataFrame) -> DataFrame:
    """Raw rows, repeats and coordinate classes per catalogued layer.

    Two aggregations, both combined map-side: rows per (layer, pt_id), then
    per layer.  A hot layer only produces more partial sums, never a larger
    group in one task.
    """
    per_point = points.groupBy("layer", "pt_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(coordinate_problem(), ignorenulls=False).alias("problem"),
    )
    per_layer = per_point.groupBy("layer").agg(
        F.sum("n_rows").alias("rows"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("problem") == "null", 1)).alias("null_coord"),
        F.count(F.when(F.col("problem") == "nan", 1)).alias("nan_coord"),
        F.count(F.when(F.col("problem") == "infinite", 1)).alias("inf_coord"),
        F.count(F.when(F.col("problem").isNull(), 1)).alias("clean"),
    )
    out = layers.select("layer").join(per_layer, "layer", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "layer",
        F.coalesce("rows", z).cast("long").alias("rows"),
        F.coalesce("points", z).alias("points"),
        (F.coalesce("rows", z) - F.coalesce("points", z)).cast("long").alias("repeated_rows"),
        F.coalesce("null_coord", z).alias("null_coord"),
        F.coalesce("nan_coord", z).alias("nan_coord"),
        F.coalesce("inf_coord", z).alias("inf_coord"),
        F.coalesce("clean", z).alias("clean"),
    )


def duplicate_reports(points: DataFrame) -> DataFrame:
    """pt_ids delivered more than once, with the number of copies."""
    return (
        points.groupBy("pt_id", "layer")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("pt_id", "layer", "copies")
    )


def late_arrivals(points: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Points loaded more than `max_delay_hours` after they were observed."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("seen_at")).cast("double") / F.lit(3.6e9)
    return (
        distinct_reports(points.select("pt_id", "layer", "seen_at", "loaded_at"))
        .where(F.col("seen_at").isNotNull())
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(max_delay_hours))
    )


def batch_load_summary(points: DataFrame) -> DataFrame:
    """Rows, distinct points, repeats and load time range per load batch."""
    return (
        points.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("pt_id").alias("points"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(
            "batch_id",
            "rows",
            "points",
            (F.col("rows") - F.col("points")).alias("repeated_rows"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def points_as_of(points: DataFrame, as_of) -> DataFrame:
    """The clean point table as it stood at load time `as_of`."""
    cols = ["pt_id", "layer", "x", "y", "seen_at", "loaded_at", "batch_id"]
    return clean_points(points.where(F.col("loaded_at") <= F.lit(as_of)), cols)
