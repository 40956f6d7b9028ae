"""Jobs over the raw point reports: the clean table, its quarantine and load history.

Each job takes the folder holding the archive's tables and returns a
DataFrame.  `clean_points` writes the clean table partitioned by layer, so
that later jobs read only the layers they need, and its quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pointjoin.operators import clean as cleanops
from pointjoin.sources.shared import new_folder
from pointjoin.sources.tables import PLANE_POINTS_SCHEMA, read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.UTC)


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plane_points")


def clean_points(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean point table and its quarantine, and return the clean table.

    One row per pt_id whose x and y are finite, all columns unchanged.  The
    table goes to `points`, partitioned by layer, and the excluded reports to
    `quarantine`, both under `out_dir`; existing ones are an error.
    """
    out = out_dir or new_folder(spark, "clean-points")
    write_clean_points(_points(spark, folder), f"{out}/points", f"{out}/quarantine")
    return spark.read.schema(PLANE_POINTS_SCHEMA).parquet(f"{out}/points").select(*cleanops.POINT_COLUMNS)


def write_clean_points(points: DataFrame, clean_path: str, quarantine_path: str, mode: str = "error") -> None:
    """Write the clean table partitioned by layer and the quarantine beside it."""
    cleanops.clean_points(points).select(*cleanops.POINT_COLUMNS).write.mode(mode).partitionBy("layer").parquet(
        clean_path
    )
    cleanops.quarantined_points(points).write.mode(mode).parquet(quarantine_path)


def points_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reports excluded because a coordinate is null, NaN or infinite."""
    return cleanops.quarantined_points(_points(spark, folder)).select(
        "pt_id", "layer", "x", "y", "batch_id", "problem"
    )


def layer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, repeats, bad coordinates and clean points per catalogued layer."""
    return cleanops.layer_profile(_points(spark, folder), read_table(spark, folder, "layers"))


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """pt_ids delivered more than once and how many copies arrived."""
    return cleanops.duplicate_reports(_points(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Points loaded more than a day after they were observed."""
    return cleanops.late_arrivals(_points(spark, folder)).select(
        "pt_id", "layer", "seen_at", "loaded_at", "delay_hours"
    )


def batch_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct points, repeats and load time range per load batch."""
    return cleanops.batch_load_summary(_points(spark, folder))


def points_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The clean point table as it stood at load time `as_of`; without a time zone it is UTC."""
    return cleanops.points_as_of(_points(spark, folder), as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.UTC))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
CLEAN_POINTS_CTE = """clean AS (
  SELECT DISTINCT pt_id, layer, x, y, note, seen_at, loaded_at, batch_id FROM plane_points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y))"""

CLEAN_POINTS_SQL = f"WITH {CLEAN_POINTS_CTE} SELECT * FROM clean"

POINTS_QUARANTINE_SQL = """
SELECT DISTINCT pt_id, layer, x, y, batch_id,
  CASE WHEN x IS NULL OR y IS NULL THEN 'null' WHEN isnan(x) OR isnan(y) THEN 'nan' ELSE 'infinite' END AS problem
FROM plane_points WHERE NOT (x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y))"""

LAYER_PROFILE_SQL = """
WITH pts AS (SELECT DISTINCT pt_id, layer, x, y FROM plane_points),
raw AS (SELECT layer, count(*) AS n FROM plane_points GROUP BY layer),
cls AS (SELECT layer, count(*) AS points,
  count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_coord,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND (isnan(x) OR isnan(y))) AS nan_coord,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
                   AND (isinf(x) OR isinf(y))) AS inf_coord,
  count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)) AS clean
  FROM pts GROUP BY layer)
SELECT l.layer, coalesce(r.n, 0) AS rows, coalesce(c.points, 0) AS points,
  coalesce(r.n, 0) - coalesce(c.points, 0) AS repeated_rows,
  coalesce(null_coord, 0) AS null_coord, coalesce(nan_coord, 0) AS nan_coord,
  coalesce(inf_coord, 0) AS inf_coord, coalesce(clean, 0) AS clean
FROM layers l LEFT JOIN raw r USING (layer) LEFT JOIN cls c USING (layer)"""

DUPLICATE_REPORTS_SQL = """
SELECT pt_id, any_value(layer) AS layer, count(*) AS copies FROM plane_points GROUP BY pt_id HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT pt_id, layer, seen_at, loaded_at,
  (epoch_us(loaded_at) - epoch_us(seen_at))::DOUBLE / 3.6e9 AS delay_hours
FROM plane_points WHERE seen_at IS NOT NULL AND (epoch_us(loaded_at) - epoch_us(seen_at))::DOUBLE / 3.6e9 > 24"""

BATCH_LOAD_SUMMARY_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT pt_id) AS points, count(*) - count(DISTINCT pt_id) AS repeated_rows,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM plane_points GROUP BY batch_id"""

POINTS_AS_OF_SQL = f"""WITH {CLEAN_POINTS_CTE}
SELECT pt_id, layer, x, y, seen_at, loaded_at, batch_id FROM clean
WHERE loaded_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'"""

INCREMENTAL_POINT_LOAD_SQL = "SELECT DISTINCT * FROM plane_points"

LAYER_HOURLY_COUNTS_SQL = """
SELECT layer, time_bucket(INTERVAL 1 hour, seen_at) AS window_start, count(DISTINCT pt_id) AS points,
  count(DISTINCT pt_id) FILTER (WHERE loaded_at > time_bucket(INTERVAL 1 hour, seen_at) + INTERVAL 2 hour) AS late_points
FROM plane_points WHERE seen_at IS NOT NULL GROUP BY ALL"""
