"""Cell listings of the join requests: grid cells, median-split trees and the
rows each side contributes to a cell.

These expose the join's partitioning as tables of their own, to inspect
load and skew or to lay data out by cell.  A grid is defined by the joint
box of both layers; a median-split tree by the more compact layer (smaller
total sample variance, ties to layer_b).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointjoin.operators import grid as gridops
from pointjoin.operators import kd as kdops
from pointjoin.operators.join import joint_box
from pointjoin.plans import joins as joinplans
from pointjoin.plans.hygiene import CLEAN_POINTS_CTE
from pointjoin.plans.specs import VALID_JOIN_SPECS_CTE
from pointjoin.plans.pairs import requests
from pointjoin.sources.shared import new_folder
from pointjoin.sources.tables import read_written

GRID_PARAMS_SCHEMA = (
    "spec_id long, xmin double, xmax double, ymin double, ymax double, wx double, wy double, nx long, ny long"
)


def grid_params(req: joinplans.JoinRequests) -> DataFrame:
    """One row per grid request with a clean point: joint box, cell widths and counts."""
    rows = []
    for s in req.specs:
        sa, sb = req.layer_stats(s, "a"), req.layer_stats(s, "b")
        xmin, xmax, ymin, ymax = joint_box(sa, sb)
        if xmin is None:
            continue
        x0, wx, nx = gridops.axis_grid(xmin, xmax, s["nx"])
        y0, wy, ny = gridops.axis_grid(ymin, ymax, s["ny"])
        rows.append((s["spec_id"], x0, xmax, y0, ymax, wx, wy, nx, ny))
    return req.spark.createDataFrame(rows, GRID_PARAMS_SCHEMA)


def _grid_requests(spark: SparkSession, folder: str) -> joinplans.JoinRequests:
    return requests(spark, folder, lambda s: s["method"] == "grid")


def _cols(*names):
    return [F.col(n) for n in names]


def spec_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell rectangle of every grid request."""
    return gridops.grid_cells(grid_params(_grid_requests(spark, folder)))


def _assigned(req: joinplans.JoinRequests, params: DataFrame) -> DataFrame:
    a = req.side("a", ["pt_id", "layer", "x", "y"]).join(F.broadcast(params), "spec_id")
    return gridops.grid_assign(a, *_cols("xmin", "wx", "nx", "ymin", "wy", "ny"))


def _halo(req: joinplans.JoinRequests, params: DataFrame) -> DataFrame:
    eps = req.spec_table().select("spec_id", "eps")
    b = req.side("b", ["pt_id", "layer", "x", "y"]).join(F.broadcast(params.join(eps, "spec_id")), "spec_id")
    return gridops.grid_halo(b, *_cols("xmin", "wx", "nx", "ymin", "wy", "ny"), F.col("eps"))


def grid_assign_points(spark: SparkSession, folder: str) -> DataFrame:
    """The one grid cell of each layer_a point of every grid request."""
    req = _grid_requests(spark, folder)
    return _assigned(req, grid_params(req)).select("spec_id", "pt_id", "ix", "iy", "cell_id")


def grid_halo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each layer_b point of every grid request copied to every cell within eps."""
    req = _grid_requests(spark, folder)
    return _halo(req, grid_params(req)).select("spec_id", "pt_id", "cell_id")


def _cell_load(req: joinplans.JoinRequests) -> DataFrame:
    params = grid_params(req)
    a = _assigned(req, params).groupBy("spec_id", "cell_id").agg(F.count(F.lit(1)).alias("a_count"))
    b = _halo(req, params).groupBy("spec_id", "cell_id").agg(F.count(F.lit(1)).alias("b_copies"))
    z = F.lit(0).cast("long")
    out = a.join(b, ["spec_id", "cell_id"], "full").select(
        "spec_id", "cell_id", F.coalesce("a_count", z).alias("a_count"), F.coalesce("b_copies", z).alias("b_copies")
    )
    return out.withColumn("comparisons", F.col("a_count") * F.col("b_copies"))


def grid_cell_load(spark: SparkSession, folder: str) -> DataFrame:
    """Points, copies and implied comparisons of every occupied grid cell."""
    return _cell_load(_grid_requests(spark, folder))


def dense_cell_report(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The `top` grid cells with most comparisons per grid request, with their share."""
    load = _cell_load(_grid_requests(spark, folder)).where(F.col("comparisons") > 0)
    totals = load.groupBy("spec_id").agg(F.sum("comparisons").alias("_total"))
    w = Window.partitionBy("spec_id").orderBy(F.col("comparisons").desc(), F.col("cell_id"))
    ranked = load.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(top))
    return ranked.join(totals, "spec_id").select(
        "spec_id", "rank", "cell_id", "comparisons", (F.col("comparisons") / F.col("_total")).alias("share")
    )


def cluster_by_cell(celled: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by their cell so that each cell's rows sit in one partition."""
    if partitions:
        return celled.repartition(int(partitions), *keys)
    return celled.repartition(*keys)


def cluster_points_by_cell(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each grid request's celled layer_a points with every cell stored together.

    Rows are hash-partitioned by (spec_id, cell_id) and sorted by cell within
    each partition, then written under one folder per request
    (spec_id=<id>), so that a cell is never split across files.  Returns the
    written table read back.
    """
    req = _grid_requests(spark, folder)
    celled = _assigned(req, grid_params(req)).select("spec_id", "pt_id", "ix", "iy", "cell_id")
    target = out_dir or new_output_dir(spark, "cells")
    laid = cluster_by_cell(celled, ["spec_id", "cell_id"]).sortWithinPartitions("spec_id", "cell_id")
    laid.write.mode("error").partitionBy("spec_id").parquet(target)
    return read_written(spark, target, laid.schema).select("spec_id", "pt_id", "ix", "iy", "cell_id")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's shared work folder."""
    return new_folder(spark, name)


# --- median-split trees ---------------------------------------------------------------


def _kd_requests(spark: SparkSession, folder: str) -> joinplans.JoinRequests:
    return requests(spark, folder, lambda s: s["method"] == "kd")


def _split_table(spark: SparkSession, splits: dict) -> DataFrame:
    return spark.createDataFrame(kdops.split_rows(splits), "spec_id long, node long, level int, axis string, split double")


def kd_splits_sampled(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Median-split tree of every kd request, fitted on its share of the defining layer."""
    req = _kd_requests(spark, folder)
    return _split_table(spark, joinplans.kd_splits(req, req.specs, seed=seed))


def kd_splits_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median-split tree of every kd request over the whole defining layer."""
    req = _kd_requests(spark, folder)
    return _split_table(spark, joinplans.kd_splits(req, req.specs, exact=True))


def _exact_tree(req: joinplans.JoinRequests) -> DataFrame:
    """(spec_id, depth, splits, defining layer, other layer, eps) per kd request."""
    splits = joinplans.kd_splits(req, req.specs, exact=True)
    rows = []
    for s in req.specs:
        side = joinplans.defining(req, s)
        own, other = (s["layer_a"], s["layer_b"]) if side == "a" else (s["layer_b"], s["layer_a"])
        rows.append((s["spec_id"], int(s["depth"]), splits[s["spec_id"]], own, other, float(s["eps"])))
    return req.spark.createDataFrame(
        rows, "spec_id long, depth int, splits array<double>, own_layer string, other_layer string, eps double"
    )


def kd_assign_points(spark: SparkSession, folder: str) -> DataFrame:
    """The one median-split cell of each point of the defining layer."""
    req = _kd_requests(spark, folder)
    tree = F.broadcast(_exact_tree(req))
    pts = req.points.select("pt_id", "layer", "x", "y").join(tree, F.col("layer") == F.col("own_layer"))
    return pts.select("spec_id", "pt_id", kdops.kd_cell("x", "y", F.col("splits"), F.col("depth")).alias("cell_id"))


def kd_halo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each point of the other layer copied to every median-split cell within eps."""
    req = _kd_requests(spark, folder)
    tree = F.broadcast(_exact_tree(req))
    pts = req.points.select("pt_id", "layer", "x", "y").join(tree, F.col("layer") == F.col("other_layer"))
    cells = kdops.kd_reach_cells("x", "y", F.col("splits"), F.col("depth"), F.col("eps"), F.col("eps"))
    return pts.select("spec_id", "pt_id", F.explode(cells).alias("cell_id"))


def kd_cell_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rectangle and defining-point count of every median-split cell."""
    req = _kd_requests(spark, folder)
    splits = joinplans.kd_splits(req, req.specs, exact=True)
    rows = []
    for s in req.specs:
        for cell, x_lo, x_hi, y_lo, y_hi in kdops.leaf_bounds(splits[s["spec_id"]], int(s["depth"])):
            rows.append((s["spec_id"], cell, x_lo, x_hi, y_lo, y_hi))
    bounds = spark.createDataFrame(
        rows, "spec_id long, cell_id long, x_lo double, x_hi double, y_lo double, y_hi double"
    )
    tree = F.broadcast(
        spark.createDataFrame(
            [
                (s["spec_id"], int(s["depth"]), splits[s["spec_id"]],
                 s["layer_a"] if joinplans.defining(req, s) == "a" else s["layer_b"])
                for s in req.specs
            ],
            "spec_id long, depth int, splits array<double>, own_layer string",
        )
    )
    counts = (
        req.points.select("layer", "x", "y")
        .join(tree, F.col("layer") == F.col("own_layer"))
        .groupBy("spec_id", kdops.kd_cell("x", "y", F.col("splits"), F.col("depth")).alias("cell_id"))
        .agg(F.count(F.lit(1)).alias("n_points"))
    )
    return bounds.join(counts, ["spec_id", "cell_id"], "left").select(
        "spec_id", "cell_id", "x_lo", "x_hi", "y_lo", "y_hi", F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points")
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
GRID_CTE = f"""{CLEAN_POINTS_CTE},
{VALID_JOIN_SPECS_CTE},
box AS (SELECT v.spec_id, v.eps, v.layer_a, v.layer_b, v.nx AS nx0, v.ny AS ny0,
    min(c.x) AS xmin, max(c.x) AS xmax, min(c.y) AS ymin, max(c.y) AS ymax
  FROM valid v JOIN clean c ON c.layer IN (v.layer_a, v.layer_b) WHERE v.method = 'grid' GROUP BY ALL),
g AS (SELECT *,
    CASE WHEN xmax > xmin THEN nx0 ELSE 1 END::BIGINT AS nx, CASE WHEN ymax > ymin THEN ny0 ELSE 1 END::BIGINT AS ny,
    CASE WHEN xmax > xmin THEN (xmax - xmin) / nx0 ELSE 1.0 END AS wx,
    CASE WHEN ymax > ymin THEN (ymax - ymin) / ny0 ELSE 1.0 END AS wy FROM box),
assigned AS (SELECT g.spec_id, a.pt_id,
    least(g.nx - 1, greatest(0, floor((a.x - g.xmin) / g.wx)))::INTEGER AS ix,
    least(g.ny - 1, greatest(0, floor((a.y - g.ymin) / g.wy)))::INTEGER AS iy, g.nx
  FROM g JOIN clean a ON a.layer = g.layer_a),
halo_bounds AS (SELECT g.spec_id, b.pt_id, g.nx,
    least(g.nx - 1, greatest(0, floor((b.x - g.eps - g.xmin) / g.wx)))::BIGINT AS ix0,
    least(g.nx - 1, greatest(0, floor((b.x + g.eps - g.xmin) / g.wx)))::BIGINT AS ix1,
    least(g.ny - 1, greatest(0, floor((b.y - g.eps - g.ymin) / g.wy)))::BIGINT AS iy0,
    least(g.ny - 1, greatest(0, floor((b.y + g.eps - g.ymin) / g.wy)))::BIGINT AS iy1
  FROM g JOIN clean b ON b.layer = g.layer_b),
halo AS (SELECT spec_id, pt_id, ix + nx * iy AS cell_id FROM (
  SELECT spec_id, pt_id, nx, unnest(range(ix0, ix1 + 1)) AS ix, iy0, iy1 FROM halo_bounds) t,
  LATERAL (SELECT unnest(range(t.iy0, t.iy1 + 1)) AS iy)),
load AS (SELECT spec_id, cell_id, coalesce(a_count, 0) AS a_count, coalesce(b_copies, 0) AS b_copies,
    coalesce(a_count, 0) * coalesce(b_copies, 0) AS comparisons
  FROM (SELECT spec_id, ix + nx * iy AS cell_id, count(*) AS a_count FROM assigned GROUP BY ALL) a
  FULL JOIN (SELECT spec_id, cell_id, count(*) AS b_copies FROM halo GROUP BY ALL) b USING (spec_id, cell_id))"""

SPEC_GRID_CELLS_SQL = f"""WITH {GRID_CTE},
c AS (SELECT g.*, i.ix, j.iy FROM g, LATERAL (SELECT unnest(range(0, g.nx))::INTEGER AS ix) i,
  LATERAL (SELECT unnest(range(0, g.ny))::INTEGER AS iy) j)
SELECT spec_id, ix + nx * iy AS cell_id, ix, iy,
  xmin + ix * wx AS cell_xmin, CASE WHEN ix = nx - 1 THEN xmax ELSE xmin + (ix + 1) * wx END AS cell_xmax,
  ymin + iy * wy AS cell_ymin, CASE WHEN iy = ny - 1 THEN ymax ELSE ymin + (iy + 1) * wy END AS cell_ymax
FROM c"""

GRID_ASSIGN_POINTS_SQL = f"WITH {GRID_CTE} SELECT spec_id, pt_id, ix, iy, ix + nx * iy AS cell_id FROM assigned"

GRID_HALO_POINTS_SQL = f"WITH {GRID_CTE} SELECT spec_id, pt_id, cell_id FROM halo"

GRID_CELL_LOAD_SQL = f"WITH {GRID_CTE} SELECT spec_id, cell_id, a_count, b_copies, comparisons FROM load"

DENSE_CELL_REPORT_SQL = f"""WITH {GRID_CTE},
ranked AS (SELECT spec_id, cell_id, comparisons,
    row_number() OVER (PARTITION BY spec_id ORDER BY comparisons DESC, cell_id)::INTEGER AS rank,
    comparisons / sum(comparisons) OVER (PARTITION BY spec_id) AS share
  FROM load WHERE comparisons > 0)
SELECT spec_id, rank, cell_id, comparisons, share FROM ranked WHERE rank <= 10"""

CLUSTER_POINTS_BY_CELL_SQL = GRID_ASSIGN_POINTS_SQL
