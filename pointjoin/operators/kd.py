"""Median-split (k-d) cells as built-in column expressions.

A tree of depth d is an array of 2^d - 1 split values indexed by node: the
root is node 1 and node k has children 2k (values <= split) and 2k + 1.
Level l splits on x when l is even and on y when it is odd.  Leaves
2^d .. 2^(d+1) - 1 are cells 0 .. 2^d - 1.  An empty node's split is +inf,
which sends everything to its low child and keeps the join exact.

Fitting splits large nodes level by level, one selection for all requests at
once, and fits the subtrees below them in separate tasks.  The driver only
ever holds the split values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from pointjoin.functions.geometry import as_col, reach
from pointjoin.operators.filters import sample_mask
from pointjoin.operators.stats import select_rank

INF = float("inf")
MAX_DEPTH = 24
#: Joins use no more levels than this: their cells are refined by a fine grid
#: anyway, so deeper trees would add splits but save no comparisons.
JOIN_DEPTH = 14


def _levels(depth) -> Column:
    d = as_col(depth).cast("int") if not isinstance(depth, int) else F.lit(depth)
    return F.when(d > 0, F.sequence(F.lit(0), d - 1)).otherwise(F.array().cast("array<int>"))


def _pow2(d: Column) -> Column:
    return F.pow(F.lit(2.0), d.cast("double")).cast("long")


def _axis_value(level: Column, x: Column, y: Column) -> Column:
    return F.when(level % 2 == 0, x).otherwise(y)


def kd_cell(x, y, splits, depth) -> Column:
    """Leaf cell of a point: walk down the splits, ties go low."""
    x, y, s = as_col(x), as_col(y), as_col(splits)
    d = as_col(depth).cast("long") if not isinstance(depth, int) else F.lit(depth).cast("long")
    node = F.aggregate(
        _levels(depth),
        F.lit(1).cast("long"),
        lambda k, lvl: k * 2
        + F.when(_axis_value(lvl, x, y) > F.element_at(s, k.cast("int")), F.lit(1).cast("long")).otherwise(
            F.lit(0).cast("long")
        ),
    )
    return node - _pow2(d)


def kd_reach_cells(x, y, splits, depth, rx, ry) -> Column:
    """Array of leaf cells reachable within (rx, ry): at split s on value v a
    point goes low if v - r <= s and high if v + r > s, possibly both."""
    x, y, s = as_col(x), as_col(y), as_col(splits)
    rx, ry = as_col(rx), as_col(ry)
    d = as_col(depth).cast("int") if not isinstance(depth, int) else F.lit(depth)

    def step(nodes, lvl):
        v = _axis_value(lvl, x, y)
        r = _axis_value(lvl, rx, ry)

        def children(k):
            split = F.element_at(s, k.cast("int"))
            low = F.when(v - r <= split, k * 2)
            high = F.when(v + r > split, k * 2 + 1)
            return F.filter(F.array(low, high), lambda z: z.isNotNull())

        return F.flatten(F.transform(nodes, children))

    leaves = F.aggregate(_levels(depth), F.array(F.lit(1).cast("long")), step)
    offset = _pow2(d)
    return F.transform(leaves, lambda k: k - offset)


def kd_assign(points: DataFrame, splits, depth, x: str = "x", y: str = "y") -> DataFrame:
    """Adds cell_id, the one median-split cell of each point."""
    return points.withColumn("cell_id", kd_cell(F.col(x), F.col(y), splits, depth))


def kd_halo(points: DataFrame, splits, depth, eps, x: str = "x", y: str = "y", padded: bool = False) -> DataFrame:
    """One row per point and median-split cell it can reach within eps."""
    rx = reach(F.col(x), eps) if padded else as_col(eps)
    ry = reach(F.col(y), eps) if padded else as_col(eps)
    return points.withColumn("cell_id", F.explode(kd_reach_cells(F.col(x), F.col(y), splits, depth, rx, ry)))


#: Locations of a node whose whole subtree is fitted in one task, 80 MB of them.  Splitting a
#: larger node reads all points several times.
SUBTREE_ROWS = 2_000_000


def _subtree(locations: pa.Table, depth: dict) -> pa.Table:
    """Splits of a node and of all nodes below it that hold points, from its weighted locations."""
    spec, root = locations["spec_id"][0].as_py(), locations["node"][0].as_py()
    axes, weights = [locations[c].to_numpy() for c in ("x", "y")], locations["weight"].to_numpy()
    found, waiting = [], [(root, np.arange(len(weights)))]
    while waiting:
        node, rows = waiting.pop()
        level = node.bit_length() - 1
        if level == depth[spec] or not len(rows):
            continue
        values = axes[level % 2][rows]
        order = np.argsort(values)
        passed = np.cumsum(weights[rows][order])
        split = float(values[order[np.searchsorted(passed, (passed[-1] + 1) // 2)]])
        found.append((spec, node, split))
        low = values <= split
        waiting += [(2 * node, rows[low]), (2 * node + 1, rows[~low])]
    columns = zip(*found, strict=True) if found else ([], [], [])
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["spec_id", "node", "split"])


def fit_splits(
    points: DataFrame,
    depth: dict,
    exact: bool = False,
    fraction: dict | None = None,
    seed: int = 0,
) -> dict:
    """Median splits per key.

    `points` has spec_id, pt_id, x and y; `depth` maps spec_id to the tree
    depth.  With `exact`, each split is the value ranked ceil(m/2) among the
    node's m points (no sample).  Otherwise each point is kept with
    probability fraction[spec_id], decided by hashing (seed, pt_id), and the
    same rule applies to the kept points, so neither the number of tasks nor
    a rerun changes a split.

    All requests are fitted together.  Nodes too large for one task are split
    level by level, each level one selection over all rows; once every node
    fits, each task fits the subtrees of its nodes.  Returns
    {spec_id: [split of node 1, ..., split of node 2^d - 1]}.
    """
    spark = points.sparkSession
    depth = {k: int(v) for k, v in depth.items()}
    for d in depth.values():
        if d < 0 or d > MAX_DEPTH:
            raise ValueError(f"depth must lie in 0..{MAX_DEPTH}")
    splits = {k: [INF] * ((1 << d) - 1) for k, d in depth.items()}
    max_depth = max(depth.values(), default=0)
    if max_depth == 0:
        return splits
    work = points.select("spec_id", "pt_id", "x", "y")
    if not exact:
        frac = _spec_table(spark, {k: float(v) for k, v in (fraction or {}).items()}, "fraction")
        work = work.join(F.broadcast(frac), "spec_id").where(
            sample_mask(seed, "pt_id", F.col("fraction"))
        ).drop("fraction")
    # Points at one location stay together, so a crowded one is a single row.
    work = work.groupBy("spec_id", "x", "y").agg(F.count(F.lit(1)).alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for level in range(max_depth):
            live = [k for k, d in depth.items() if d > level]
            table = spark.createDataFrame(
                [(k, splits[k][: (1 << level) - 1]) for k in live], "spec_id long, _splits array<double>"
            )
            node = kd_cell(F.col("x"), F.col("y"), F.col("_splits"), level) + F.lit(1 << level)
            cur = work.join(F.broadcast(table), "spec_id").select("spec_id", node.alias("node"), "x", "y", "weight")
            largest = cur.groupBy("spec_id", "node").count().agg(F.max("count")).first()[0] or 0
            if largest <= SUBTREE_ROWS:
                found = cur.groupBy("spec_id", "node").applyInArrow(lambda t: _subtree(t, depth), "spec_id long, node long, split double")
            else:
                v = F.col("x") if level % 2 == 0 else F.col("y")
                rows = cur.select("spec_id", "node", v.alias("v"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("weight"))).alias("_")).drop("_")
                found = select_rank(rows, ["spec_id", "node"], "v", F.ceil(F.col("n") / F.lit(2.0)), near=0.5).withColumnRenamed("v", "split")
            for r in found.select("spec_id", "node", "split").toLocalIterator():
                splits[r["spec_id"]][r["node"] - 1] = float(r["split"])
            if largest <= SUBTREE_ROWS:
                break
    finally:
        work.unpersist()
    return splits


def _spec_table(spark: SparkSession, values: dict, name: str) -> DataFrame:
    rows = [(int(k), v) for k, v in values.items()]
    return spark.createDataFrame(rows or [(None, None)], f"spec_id long, {name} double")


def split_rows(splits: dict) -> list[tuple]:
    """(spec_id, node, level, axis, split) rows for every inner node."""
    out = []
    for spec, values in splits.items():
        for i, s in enumerate(values):
            node = i + 1
            level = int(math.floor(math.log2(node)))
            out.append((spec, node, level, "x" if level % 2 == 0 else "y", s))
    return out


def leaf_bounds(splits: list[float], depth: int) -> list[tuple]:
    """(cell_id, x_lo, x_hi, y_lo, y_hi) of each leaf; the root is unbounded."""
    box = {1: (-INF, INF, -INF, INF)}
    for node in range(1, 1 << depth):
        x_lo, x_hi, y_lo, y_hi = box[node]
        s = splits[node - 1]
        level = int(math.floor(math.log2(node)))
        if level % 2 == 0:
            box[2 * node] = (x_lo, s, y_lo, y_hi)
            box[2 * node + 1] = (s, x_hi, y_lo, y_hi)
        else:
            box[2 * node] = (x_lo, x_hi, y_lo, s)
            box[2 * node + 1] = (x_lo, x_hi, s, y_hi)
    return [(leaf - (1 << depth), *box[leaf]) for leaf in range(1 << depth, 1 << (depth + 1))]
