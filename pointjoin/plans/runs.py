"""Entry-point jobs: run every valid join request, save its pairs, time the methods."""

from __future__ import annotations

import time
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators.stats import layer_summary
from pointjoin.plans import joins as joinplans
from pointjoin.plans.cells import new_output_dir
from pointjoin.plans.ingest import ACCEPTED_SCHEMA, PARSED_LINES_CTE, parsed_lines, write_point_files
from pointjoin.plans.pairs import PAIR_COLUMNS, requests
from pointjoin.plans.requests import join_spec_validation
from pointjoin.plans.specs import VALID_JOIN_SPECS_CTE, valid_join_specs
from pointjoin.sources.csv import PAIRS_CSV_SCHEMA
from pointjoin.sources.fs import list_dirs, mkdirs, touch
from pointjoin.sources.tables import read_table, read_written


def run_join_specs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid request, write its pairs, and report its pair count.

    All pending requests run as one plan whose output is written in one job,
    a folder per request (runs/<run>/spec_id=<id>).  Only when the job has
    committed is each request marked done (_done/<spec_id>@<run>); a stop
    before that leaves no marker, so the rerun redoes those requests in a new
    run folder and a half-written folder is never read.  A request without
    pairs has an empty folder.  Pair counts are read from the committed
    folders.  Invalid requests are written with the reason to invalid/<run>.
    """
    out = out_dir or new_output_dir(spark, "pairs")
    req = requests(spark, folder)
    done = {}
    for name in list_dirs(spark, f"{out}/_done"):
        spec, run = name.split("@")
        done[int(spec)] = run
    pending = [s for s in req.specs if s["spec_id"] not in done]
    if pending:
        run = uuid.uuid4().hex
        pairs = joinplans.pairs(replace(req, specs=pending)).select(*PAIR_COLUMNS)
        pairs.write.mode("error").partitionBy("spec_id").parquet(f"{out}/runs/{run}")
        join_spec_validation(spark, folder).where("NOT valid").write.parquet(f"{out}/invalid/{run}")
        for s in pending:
            mkdirs(spark, f"{out}/runs/{run}/spec_id={s['spec_id']}")
            touch(spark, f"{out}/_done/{s['spec_id']}@{run}")
            done[s["spec_id"]] = run
    specs = req.spec_table().select("spec_id", F.col("method").alias("method_norm"))
    counts = None
    for run in sorted(set(done.values())):
        ids = [k for k, v in done.items() if v == run]
        part = spark.read.schema("spec_id long").parquet(f"{out}/runs/{run}").where(F.col("spec_id").isin(ids)).groupBy("spec_id").agg(
            F.count(F.lit(1)).alias("pair_count")
        )
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return specs.withColumn("pair_count", F.lit(0).cast("long"))
    return specs.join(counts, "spec_id", "left").select(
        "spec_id", "method_norm", F.coalesce("pair_count", F.lit(0).cast("long")).alias("pair_count")
    )


def export_pairs_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save every valid request's pairs as headerless a_x,a_y,b_x,b_y CSV, one folder per request.

    One job writes all requests (spec_id=<id> folders); an existing target
    fails the write.  Returns the folders read back.
    """
    return save_pairs_csv(requests(spark, folder), out_dir or new_output_dir(spark, "pairs-csv"))


def save_pairs_csv(req: joinplans.JoinRequests, out: str) -> DataFrame:
    """Write the pairs of all requests as CSV under `out` and read them back."""
    spark = req.spark
    joinplans.pairs(req).select("spec_id", "a_x", "a_y", "b_x", "b_y").write.mode("error").partitionBy("spec_id").option(
        "header", "false"
    ).csv(out)
    for s in req.specs:  # requests without pairs get an empty folder
        mkdirs(spark, f"{out}/spec_id={s['spec_id']}")
    back = spark.read.schema(f"{PAIRS_CSV_SCHEMA}, spec_id long").option("header", "false").csv(out)
    return back.select("spec_id", "a_x", "a_y", "b_x", "b_y")


def join_point_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid request straight on the delivered point files.

    The lines are parsed into `points` and `rejects`, each request's pairs are
    saved as headerless a_x,a_y,b_x,b_y CSV under `pairs/spec_id=<id>`, and the
    sizes of both layers and the number of saved pairs are reported.
    """
    out = out_dir or new_output_dir(spark, "joined-files")
    write_point_files(parsed_lines(spark, folder), f"{out}/points", f"{out}/rejects")
    line = F.xxhash64("file_path", "line_no").alias("pt_id")
    points = read_written(spark, f"{out}/points", ACCEPTED_SCHEMA).select(line, "layer", "x", "y")
    specs = valid_join_specs(read_table(spark, folder, "join_specs"), read_table(spark, folder, "layers"))
    req = joinplans.JoinRequests(spark, specs, points, layer_summary(points.select("layer", "x", "y")))
    counts = save_pairs_csv(req, f"{out}/pairs").groupBy("spec_id").agg(F.count(F.lit(1)).alias("pair_count"))
    sizes = [(s["spec_id"], *[int((req.layer_stats(s, side) or {}).get("n") or 0) for side in ("a", "b")]) for s in specs]
    report = spark.createDataFrame(sizes, "spec_id long, a_points long, b_points long").join(counts, "spec_id", "left")
    return report.select("spec_id", "a_points", "b_points", F.coalesce("pair_count", F.lit(0).cast("long")).alias("pair_count"))


def method_timing_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock seconds of both methods on every valid request.

    For each request and method: preparation (statistics of both layers, grid
    or tree fitting), the join with its count on what was prepared, and the
    total.  Timings come from the driver's clock around each action.
    """
    req = requests(spark, folder)
    rows = []
    for s in req.specs:
        own = req.points.where(F.col("layer").isin(s["layer_a"], s["layer_b"]))
        for method in ("grid", "kd"):
            t0 = time.perf_counter()
            one = replace(req, specs=[s], stats=layer_summary(own.select("layer", "x", "y")))
            params = joinplans.param_table(one, method)
            t1 = time.perf_counter()
            n = joinplans.pairs(one, method=method, params=params).count()
            t2 = time.perf_counter()
            rows.append((s["spec_id"], method, n, t1 - t0, t2 - t1, t2 - t0))
    return spark.createDataFrame(
        rows,
        "spec_id long, method string, pair_count long, prepare_sec double, join_sec double, total_sec double",
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
JOIN_POINT_FILES_SQL = f"""WITH {PARSED_LINES_CTE},
{VALID_JOIN_SPECS_CTE},
points AS (SELECT split_part(file_path, '/', 1) AS layer, x, y FROM classified WHERE ok)
SELECT spec_id, (SELECT count(*) FROM points WHERE layer = layer_a) AS a_points,
  (SELECT count(*) FROM points WHERE layer = layer_b) AS b_points,
  (SELECT count(*) FROM points a JOIN points b ON a.layer = layer_a AND b.layer = layer_b
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= eps * eps) AS pair_count
FROM valid"""
