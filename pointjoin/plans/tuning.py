"""Choosing a join method and its tuning from the shape of the data.

The work of a cell join is the number of (a, b) comparisons, the sum over
cells of a_count * b_copies, plus the copies of the copied side that are
shuffled.  For every valid request this job estimates both on a repeatable
sample of the two layers for four candidates: the requested grid and
median-split settings, a grid sized to cells about four radii wide, and a
median-split tree deep enough for about 64 points per cell.  It then
picks the candidate with the smallest estimated cost.  Only cells are
counted here (not the fine sub-cells the join adds), so the figures compare
the methods' own partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators import join as joinops
from pointjoin.operators.filters import sample_mask
from pointjoin.plans import joins as joinplans
from pointjoin.plans.pairs import requests

SAMPLE_ROWS = 200_000
CELL_WIDTH_RADII = 4.0
MAX_AUTO_CELLS = 4096
POINTS_PER_LEAF = 64
# Relative cost of shuffling one copied row against one comparison.
COPY_COST = 4.0


def _auto_grid(stats_a, stats_b, eps: float) -> tuple[int, int]:
    xmin, xmax, ymin, ymax = joinops.joint_box(stats_a, stats_b)
    if xmin is None:
        return 1, 1

    def axis(lo, hi):
        if eps <= 0:
            return MAX_AUTO_CELLS
        return int(min(MAX_AUTO_CELLS, max(1, math.ceil((hi - lo) / (CELL_WIDTH_RADII * eps)))))

    return axis(xmin, xmax), axis(ymin, ymax)


def _auto_depth(n: int) -> int:
    return int(min(16, max(0, round(math.log2(max(1.0, n / POINTS_PER_LEAF))))))


def candidates(req: joinplans.JoinRequests) -> list[tuple]:
    """(key, spec_id, label, method, nx, ny, depth) of every candidate setting."""
    out = []
    for s in req.specs:
        sa, sb = req.layer_stats(s, "a"), req.layer_stats(s, "b")
        side = joinplans.defining(req, s)
        n_def = int(((sa if side == "a" else sb) or {}).get("n") or 0)
        nx, ny = _auto_grid(sa, sb, float(s["eps"]))
        opts = [
            ("requested grid", "grid", int(s["nx"]), int(s["ny"]), 0),
            ("sized grid", "grid", nx, ny, 0),
            ("requested kd", "kd", 1, 1, int(s["depth"])),
            ("sized kd", "kd", 1, 1, _auto_depth(n_def)),
        ]
        for i, (label, method, gx, gy, depth) in enumerate(opts):
            out.append((s["spec_id"] * 8 + i, s["spec_id"], label, method, gx, gy, depth))
    return out


def choose_join_method(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Estimated comparisons and copies of four settings per request, and the cheapest.

    Columns: spec_id, requested_method, setting, method, nx, ny, depth,
    est_comparisons, est_copies, est_cost, chosen (true on the cheapest
    setting of each request).
    """
    req = requests(spark, folder)
    cands = candidates(req)
    if not cands:
        return spark.createDataFrame(
            [], "spec_id long, requested_method string, setting string, method string, nx int, ny int, depth int, "
            "est_comparisons double, est_copies double, est_cost double, chosen boolean"
        )
    largest = max((v.get("n") or 0 for v in req.stats.values()), default=0)
    frac = min(1.0, SAMPLE_ROWS / max(1, largest))
    # Tree splits per candidate depth, fitted once per distinct depth.
    kd_specs = {}
    for key, spec_id, _, method, _, _, depth in cands:
        if method == "kd":
            kd_specs.setdefault(depth, []).append(spec_id)
    by_id = {s["spec_id"]: s for s in req.specs}
    splits = {}
    for depth, ids in kd_specs.items():
        fitted = joinplans.kd_splits(req, [dict(by_id[i], depth=depth) for i in sorted(set(ids))])
        for i in ids:
            splits[(i, depth)] = fitted[i]
    rows = []
    for key, spec_id, _, method, gx, gy, depth in cands:
        s = by_id[spec_id]
        sa, sb = req.layer_stats(s, "a"), req.layer_stats(s, "b")
        if method == "grid":
            rows.append(joinops.grid_param_row(key, float(s["eps"]), sa, sb, gx, gy))
        else:
            rows.append(
                joinops.kd_param_row(key, float(s["eps"]), splits[(spec_id, depth)], depth)
            )
    params = spark.createDataFrame(rows, joinops.PARAM_SCHEMA)
    keys = spark.createDataFrame([(c[0], c[1]) for c in cands], "key long, spec_id long")

    def side(which: str) -> DataFrame:
        pts = req.side(which, ["pt_id", "layer", "x", "y"]).where(sample_mask(seed, "pt_id", F.lit(frac)))
        pts = pts.join(F.broadcast(keys), "spec_id").select(F.col("key").alias("spec_id"), "x", "y")
        cells = joinops.attach_params(pts, params)
        return cells.select("spec_id", F.explode(joinops.coarse_cells(which)).alias("cell"))

    a = side("a").groupBy("spec_id", "cell").agg(F.count(F.lit(1)).alias("na"))
    b = side("b").groupBy("spec_id", "cell").agg(F.count(F.lit(1)).alias("nb"))
    comp = a.join(b, ["spec_id", "cell"]).groupBy("spec_id").agg(F.sum(F.col("na") * F.col("nb")).alias("_c"))
    copies = side("a").union(side("b")).groupBy("spec_id").agg(F.count(F.lit(1)).alias("_k"))
    est = copies.join(comp, "spec_id", "left").select(
        F.col("spec_id").alias("key"),
        (F.coalesce(F.col("_c"), F.lit(0)) / F.lit(frac * frac)).alias("est_comparisons"),
        (F.col("_k") / F.lit(frac)).alias("est_copies"),
    )
    info = spark.createDataFrame(
        [(c[0], c[1], by_id[c[1]]["method"], c[2], c[3], c[4], c[5], c[6]) for c in cands],
        "key long, spec_id long, requested_method string, setting string, method string, nx int, ny int, depth int",
    )
    out = info.join(est, "key", "left").select(
        "spec_id", "requested_method", "setting", "method", "nx", "ny", "depth",
        F.coalesce("est_comparisons", F.lit(0.0)).alias("est_comparisons"),
        F.coalesce("est_copies", F.lit(0.0)).alias("est_copies"),
    )
    out = out.withColumn("est_cost", F.col("est_comparisons") + F.lit(COPY_COST) * F.col("est_copies"))
    best = out.groupBy("spec_id").agg(F.min(F.struct("est_cost", "setting")).alias("_b"))
    return out.join(best, "spec_id").select(
        "spec_id", "requested_method", "setting", "method", "nx", "ny", "depth",
        "est_comparisons", "est_copies", "est_cost", (F.col("setting") == F.col("_b.setting")).alias("chosen"),
    )
