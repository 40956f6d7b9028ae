"""Loading jobs: raw point files in, clean point tables and CSV exports out.

Outputs go to folders the caller names; when none is given, a fresh folder
under the session's shared work folder (spark.checkpoint.dir) is used.
Every write is either a whole-job overwrite of a folder this job owns or a
mode("error") write, so a rerun after a stop cannot leave duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators import clean as cleanops
from pointjoin.plans.cells import new_output_dir
from pointjoin.sources import lines as lineops
from pointjoin.sources.csv import POINTS_CSV_SCHEMA, write_points_csv
from pointjoin.sources.fs import exists, list_dirs, touch
from pointjoin.sources.tables import PLANE_POINTS_SCHEMA, POINT_LINES_SCHEMA, read_table, read_written

ACCEPTED_COLUMNS = ["file_path", "line_no", "layer", "x", "y"]
ACCEPTED_SCHEMA = "file_path string, line_no bigint, x double, y double, layer string"
REJECT_COLUMNS = ["file_path", "line_no", "line_text", "reason"]


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines of the point files, each classified."""
    lines = spark.read.schema(POINT_LINES_SCHEMA).parquet(f"{folder}/point_lines.parquet")
    return lineops.parse_point_lines(lineops.distinct_lines(lines))


def write_point_files(parsed: DataFrame, points_path: str, rejects_path: str) -> None:
    """Write accepted points partitioned by layer and rejected lines beside them.

    Both folders are overwritten as a whole, so running the job again after a
    stop gives the same tables with no duplicates.
    """
    lineops.accepted_points(parsed).select(*ACCEPTED_COLUMNS).write.mode("overwrite").partitionBy("layer").parquet(
        points_path
    )
    lineops.rejected_lines(parsed).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(rejects_path)


def ingest_point_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw point-file lines into a typed point table, quarantining bad lines.

    Returns the written point table read back.
    """
    out = out_dir or new_output_dir(spark, "point-files")
    write_point_files(parsed_lines(spark, folder), f"{out}/points", f"{out}/rejects")
    return read_written(spark, f"{out}/points", ACCEPTED_SCHEMA).select(*ACCEPTED_COLUMNS)


def point_file_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of the file ingest: lines that fail parsing, with a reason."""
    out = out_dir or new_output_dir(spark, "point-rejects")
    lineops.rejected_lines(parsed_lines(spark, folder)).select(*REJECT_COLUMNS).write.mode("error").parquet(out)
    return spark.read.parquet(out).select(*REJECT_COLUMNS)


def export_layer_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each layer's clean points as headerless x,y CSV, one folder per layer.

    One job writes all layers (layer=<name> folders); an existing target
    fails the write.  Returns the folders read back as doubles.
    """
    out = out_dir or new_output_dir(spark, "layer-csv")
    pts = cleanops.clean_points(read_table(spark, folder, "plane_points"), ["pt_id", "layer", "x", "y"])
    pts.select("layer", "x", "y").write.mode("error").partitionBy("layer").option("header", "false").csv(out)
    back = spark.read.schema(f"{POINTS_CSV_SCHEMA}, layer string").option("header", "false").csv(out)
    return back.select("layer", "x", "y")


# --- incremental load ------------------------------------------------------------------

DEFAULT_ROWS_PER_COMMIT = 5_000_000


def _commit_ranges(batch_rows: list[tuple[int, int]], rows_per_commit: int, batches_per_commit: int | None, held: int | None = None):
    """Group consecutive batch ids into commits under a row or batch budget.

    With `held`, the number of rows that the table has already, a commit may
    also take as many rows as there are before it.  Where each commit reads
    the whole table, a long backlog then costs in proportion to its rows.
    """
    ranges, cur, rows, budget = [], [], 0, max(rows_per_commit, held or 0)
    for b, n in batch_rows:
        full = (batches_per_commit and len(cur) >= batches_per_commit) or (cur and rows + n > budget)
        if full:
            ranges.append((cur[0], cur[-1]))
            if held is not None:
                held += rows
                budget = max(rows_per_commit, held)
            cur, rows = [], 0
        cur.append(b)
        rows += n
    if cur:
        ranges.append((cur[0], cur[-1]))
    return ranges


def incremental_load(
    source: DataFrame,
    target: str,
    rows_per_commit: int = DEFAULT_ROWS_PER_COMMIT,
    batches_per_commit: int | None = None,
    stop_after: int | None = None,
) -> int:
    """Merge `source` into the table at `target` by pt_id, in ascending batch order.

    Consecutive load batches are merged together in one commit, up to a row
    (or batch) budget.  A commit writes the rows whose pt_id the table does
    not hold yet into its own folder (first-last batch), overwriting that
    folder, and then records a marker; a restart skips every recorded commit
    and resumes at the first unrecorded batch.  Rerunning a commit rewrites
    the same rows.  The check against the table reads only pt_id, limited
    to the commit's pt_id range so that Parquet statistics skip most files.
    `stop_after` ends the run after that many commits (to exercise resuming).
    Returns the number of commits made.
    """
    spark = source.sparkSession
    log = f"{target}/_commits"
    done = {name for name in list_dirs(spark, log)}
    last_done = max((int(n.split("-")[1]) for n in done), default=-1)
    batch_rows = [
        (r[0], r[1])
        for r in source.where(F.col("batch_id") > last_done)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)))
        .orderBy("batch_id")
        .collect()
    ]
    made = 0
    for first, last in _commit_ranges(batch_rows, rows_per_commit, batches_per_commit):
        if stop_after is not None and made >= stop_after:
            break
        name = f"{first:012d}-{last:012d}"
        rows = source.where(F.col("batch_id").between(first, last)).dropDuplicates(["pt_id"])
        data = f"{target}/data"
        if exists(spark, data):
            lo, hi = rows.agg(F.min("pt_id"), F.max("pt_id")).first()
            # Rows of an earlier, unfinished try of this same commit do not count as held.
            held = (
                spark.read.parquet(data)
                .where((F.col("commit") != F.lit(name)) & F.col("pt_id").between(lo, hi))
                .select("pt_id")
            )
            rows = rows.join(held, "pt_id", "left_anti")
        rows.select(*cleanops.POINT_COLUMNS).write.mode("overwrite").parquet(f"{data}/commit={name}")
        touch(spark, f"{log}/{name}")
        made += 1
    return made


def incremental_point_load(
    spark: SparkSession, folder: str, out_dir: str | None = None, batches_per_commit: int | None = None
) -> DataFrame:
    """Load plane_points batch by batch into a table keyed by pt_id and return it."""
    out = out_dir or new_output_dir(spark, "point-load")
    incremental_load(read_table(spark, folder, "plane_points"), out, batches_per_commit=batches_per_commit)
    return read_written(spark, f"{out}/data", PLANE_POINTS_SCHEMA).select(*cleanops.POINT_COLUMNS)


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
PARSED_LINES_CTE = r"""lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line_text FROM point_lines),
stripped AS (SELECT *, regexp_replace(line_text, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS s FROM lines),
fields AS (SELECT *, string_split(s, ',') AS f FROM stripped),
parts AS (SELECT *, len(f) AS nf,
    regexp_replace(coalesce(f[1], ''), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS f1,
    regexp_replace(coalesce(f[2], ''), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS f2 FROM fields),
classified AS (SELECT *, TRY_CAST(f1 AS DOUBLE) AS x, TRY_CAST(f2 AS DOUBLE) AS y,
    s <> '' AND nf >= 2
    AND regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f1 AS DOUBLE)) AND isfinite(TRY_CAST(f2 AS DOUBLE)) AS ok FROM parts)"""

INGEST_POINT_FILES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, line_no, split_part(file_path, '/', 1) AS layer, x, y FROM classified WHERE ok"""

EXPORT_LAYER_CSV_SQL = """SELECT layer, x, y FROM (SELECT DISTINCT pt_id, layer, x, y FROM plane_points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y))"""
