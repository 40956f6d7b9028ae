"""Incremental pair table: keep every request's pairs current as load batches arrive.

Batches are merged in ascending batch_id, a run of consecutive batches per
commit (see `pointjoin.plans.ingest.incremental_load`).  A commit that finds
more batches waiting takes as many rows as the table holds, so that reading
the table again in each commit stays in proportion to the rows merged.  For commit C the
new clean points are joined against the old and new points of the other
side (all A with new B, new A with old B), so every pair is produced in
the one commit where its later point arrives, and is appended to the pair
table in C's own folder.  A marker per commit records progress; a restart
skips recorded commits, and a retried commit overwrites its own folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators import clean as cleanops
from pointjoin.operators.stats import layer_summary
from pointjoin.plans import joins as joinplans
from pointjoin.plans import specs as specops
from pointjoin.plans.ingest import DEFAULT_ROWS_PER_COMMIT, _commit_ranges
from pointjoin.sources.fs import exists, list_dirs, touch
from pointjoin.sources.tables import read_table

PAIR_TABLE_COLUMNS = ["spec_id", "a_pt_id", "b_pt_id", "first_batch"]


def _name(first: int, last: int) -> str:
    return f"{first:012d}-{last:012d}"


def _new_points(source: DataFrame, data: str, name: str, first: int, last: int) -> DataFrame:
    spark = source.sparkSession
    rows = source.where(F.col("batch_id").between(first, last)).dropDuplicates(["pt_id"])
    if exists(spark, data):
        held = spark.read.parquet(data).where(F.col("commit") != F.lit(name)).select("pt_id")
        rows = rows.join(held, "pt_id", "left_anti")
    return rows


def merge_pairs(
    spark: SparkSession,
    folder: str,
    out: str,
    rows_per_commit: int = DEFAULT_ROWS_PER_COMMIT,
    batches_per_commit: int | None = None,
    stop_after: int | None = None,
) -> int:
    """Run the incremental pair merge into `out` (points/, pairs/, _commits/); returns commits made."""
    specs = specops.valid_join_specs(read_table(spark, folder, "join_specs"), read_table(spark, folder, "layers"))
    used = sorted({s["layer_a"] for s in specs} | {s["layer_b"] for s in specs})
    source = (
        read_table(spark, folder, "plane_points")
        .where(F.col("layer").isin(used) & cleanops.has_clean_coordinates())
        .select("pt_id", "layer", "x", "y", "batch_id")
    )
    log, points_data, pairs_data = f"{out}/_commits", f"{out}/points/data", f"{out}/pairs/data"
    last_done = max((int(n.split("-")[1]) for n in list_dirs(spark, log)), default=-1)
    batch_rows = [
        (r[0], r[1])
        for r in source.where(F.col("batch_id") > last_done).groupBy("batch_id").agg(F.count(F.lit(1))).orderBy("batch_id").collect()
    ]
    made = 0
    held = spark.read.parquet(points_data).where(F.col("commit") <= _name(last_done, last_done)).count() if last_done >= 0 else 0
    for first, last in _commit_ranges(batch_rows, rows_per_commit, batches_per_commit, held):
        if stop_after is not None and made >= stop_after:
            break
        name = _name(first, last)
        _new_points(source, points_data, name, first, last).write.mode("overwrite").parquet(
            f"{points_data}/commit={name}"
        )
        pts = spark.read.parquet(points_data).where(F.col("commit") <= F.lit(name))
        stats = layer_summary(pts.select("layer", "x", "y"))
        req = joinplans.JoinRequests(spark, specs, pts, stats, spots=joinplans.layer_spots(pts, stats))
        is_new, params = F.col("commit") == F.lit(name), joinplans.param_table(req)
        parts = joinplans.new_pairs(req, pts.where(is_new), pts.where(~is_new) if held or made else None)
        fresh = reduce(DataFrame.unionByName, [joinplans.pairs(part, columns=["pt_id", "batch_id"], params=params) for part in parts])
        fresh.select(
            "spec_id", "a_pt_id", "b_pt_id", F.greatest("a_batch_id", "b_batch_id").alias("first_batch")
        ).write.mode("overwrite").parquet(f"{pairs_data}/commit={name}")
        touch(spark, f"{log}/{name}")
        made += 1
    return made
