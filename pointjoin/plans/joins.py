"""Run distance-join requests (join_specs rows) as one Spark plan.

All valid requests run together: the clean points of each request's layers
are joined (by layer) to a broadcast request table, giving the A side and the
B side of every request in two DataFrames, and one salted cell join produces
all pairs.  The driver only computes per-layer statistics and k-d splits,
which are small and bounded by the catalogue and the tree depth.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators import clean as cleanops
from pointjoin.operators import join as joinops
from pointjoin.operators import kd as kdops
from pointjoin.operators.filters import sample_mask
from pointjoin.operators.stats import layer_summary
from pointjoin.plans import specs as specops
from pointjoin.sources.shared import stored

#: Points of each layer that the width of the join's sub-cells is chosen by.
SPOTS = 10_000

PAIR_COLUMNS = ["spec_id", "a_pt_id", "a_x", "a_y", "b_pt_id", "b_x", "b_y"]


@dataclass
class JoinRequests:
    """Valid requests, the clean points they read and per-layer statistics."""

    spark: SparkSession
    specs: list[dict]
    points: DataFrame  # clean points: pt_id, layer, x, y (+ payload)
    stats: dict
    b_points: DataFrame | None = None  # the points of layer_b, where they are not those of layer_a's table
    spots: dict | None = None  # (x, y) of a few points of each layer
    sampled: DataFrame | None = None  # a small part of the points, from which the join's samples are taken
    copied: str = "b"  # the side whose points the join copies to every cell in reach, best the smaller one

    @property
    def spec_ids(self) -> list[int]:
        return [s["spec_id"] for s in self.specs]

    def spec_table(self) -> DataFrame:
        """spec_id, layer_a, layer_b, eps, method of the valid requests (small, local)."""
        key = tuple(s["spec_id"] for s in self.specs)
        cached = self.__dict__.get("_spec_table")
        if cached is None or cached[0] != key:
            rows = [(s["spec_id"], s["layer_a"], s["layer_b"], float(s["eps"]), s["method"]) for s in self.specs]
            df = self.spark.createDataFrame(rows, "spec_id long, layer_a string, layer_b string, eps double, method string")
            self.__dict__["_spec_table"] = (key, df)
        return self.__dict__["_spec_table"][1]

    def side(self, which: str, columns: list[str] | None = None) -> DataFrame:
        """Clean points of each request's layer_a (which='a') or layer_b ('b'), with spec_id."""
        layer = "layer_a" if which == "a" else "layer_b"
        req = self.spec_table().select("spec_id", F.col(layer).alias("layer"))
        pts = self.b_points if which == "b" and self.b_points is not None else self.points
        pts = pts if columns is None else pts.select(*columns)
        return pts.join(F.broadcast(req), "layer")

    def layer_stats(self, spec: dict, which: str) -> dict | None:
        return self.stats.get(spec["layer_a" if which == "a" else "layer_b"])


def load_requests(
    spark: SparkSession,
    plane_points: DataFrame,
    join_specs: DataFrame,
    layers: DataFrame,
    where=None,
    payload: bool = False,
    keep: bool = False,
    sample: bool = False,
) -> JoinRequests:
    """Validate requests and prepare the clean points of the layers they name.

    `where` optionally filters the valid request dicts (for example, only
    grid requests).  With `payload`, every plane_points column is carried.
    With `keep`, the clean points are stored, so that copies are dropped once
    and not again by every step that reads the points.  With `sample` too,
    the points that joins of single points sample are stored apart, if any
    layer is so large that its keys may need splitting.
    """
    specs = specops.valid_join_specs(join_specs, layers)
    if where is not None:
        specs = [s for s in specs if where(s)]
    used = sorted({s["layer_a"] for s in specs} | {s["layer_b"] for s in specs})
    cols = None if payload else ["pt_id", "layer", "x", "y"]
    pts = cleanops.clean_points(plane_points.where(F.col("layer").isin(used)), cols)
    if keep:
        pts = stored(pts, "clean-points")
    stats = layer_summary(pts.select("layer", "x", "y")) if specs else {}
    large = any(s["n"] > joinops.DEFAULT_HOT_ROWS for s in stats.values())
    sampled = stored(sampled_points(pts, stats), "sampled-points") if keep and sample and large else None
    spots = layer_spots(pts if sampled is None else sampled, stats) if keep else None
    return JoinRequests(spark, specs, pts, stats, spots=spots, sampled=sampled)


def _with_spot_share(points: DataFrame, stats: dict) -> DataFrame:
    """Add `_share`, the share of the layer's points that are spots."""
    shares = [(layer, SPOTS / s["n"]) for layer, s in stats.items() if s["n"]]
    return points.join(F.broadcast(points.sparkSession.createDataFrame(shares, "layer string, _share double")), "layer")


def layer_spots(points: DataFrame, stats: dict) -> dict:
    """(x, y) of about SPOTS points of each layer, picked by their pt_id."""
    picked = _with_spot_share(points, stats).where(sample_mask(1, "pt_id", F.col("_share"))).select("layer", "x", "y").toArrow()
    layers, at = np.array(picked["layer"].to_pylist()), np.stack([picked[c].to_numpy() for c in ("x", "y")], axis=1)
    return {layer: at[layers == layer] for layer, s in stats.items() if s["n"]}


def sampled_points(points: DataFrame, stats: dict) -> DataFrame:
    """The points that are spots or in the sample for hot keys.

    Both samples are picked by pt_id, so they are the same taken from here as from all points.
    """
    picked = sample_mask(1, "pt_id", F.col("_share")) | joinops.in_hot_sample(F.xxhash64("pt_id"))
    return _with_spot_share(points, stats).where(picked).select(*points.columns)


def cell_width(req: JoinRequests, spec: dict, eps: float) -> float:
    """Width of the join's sub-cells for a request; layers of unknown density get that of the radius alone."""
    a, b = ((req.spots or {}).get(spec[f"layer_{side}"]) for side in ("a", "b"))
    if a is None or b is None:
        return joinops.fine_width(eps)
    sizes = (req.layer_stats(spec, side)["n"] for side in ("a", "b"))
    return joinops.thin_width(eps, a[::2], b[1::2], *sizes)  # no point meets itself


def defining(req: JoinRequests, spec: dict) -> str:
    sa, sb = req.layer_stats(spec, "a"), req.layer_stats(spec, "b")
    return joinops.defining_side(sa and sa["total_var"], sb and sb["total_var"])


def kd_splits(
    req: JoinRequests, specs: list[dict], exact: bool = False, seed: int = 0, min_depth_cells: bool = False
) -> dict:
    """Splits of every k-d request, fitted on its defining layer."""
    if not specs:
        return {}
    rows = [(s["spec_id"], s["layer_a"] if defining(req, s) == "a" else s["layer_b"]) for s in specs]
    table = req.spark.createDataFrame(rows, "spec_id long, layer string")
    pts = req.points.select("pt_id", "layer", "x", "y").join(F.broadcast(table), "layer")
    depth = {s["spec_id"]: int(s["depth"]) for s in specs}
    fraction = {s["spec_id"]: float(s["fraction"]) for s in specs}
    return kdops.fit_splits(pts, depth, exact=exact, fraction=fraction, seed=seed)


def param_table(
    req: JoinRequests, method: str | None = None, eps_factor: float = 1.0, seed: int = 0
) -> DataFrame:
    """One parameter row per request: its cells, radius and fine sub-cell width.

    `method` forces one method for every request; otherwise each request's
    own method is used.
    """
    rows = []
    kd_specs = [{**s, "depth": min(int(s["depth"]), kdops.JOIN_DEPTH)} for s in req.specs if (method or s["method"]) == "kd"]
    splits = kd_splits(req, kd_specs, seed=seed)
    depth = {s["spec_id"]: s["depth"] for s in kd_specs}
    for s in req.specs:
        m = method or s["method"]
        eps = float(s["eps"]) * eps_factor
        width = cell_width(req, s, eps)
        if m == "grid":
            sa, sb = req.layer_stats(s, "a"), req.layer_stats(s, "b")
            rows.append(joinops.grid_param_row(s["spec_id"], eps, sa, sb, s["nx"], s["ny"], width))
        else:
            rows.append(joinops.kd_param_row(s["spec_id"], eps, splits[s["spec_id"]], depth[s["spec_id"]], width))
    return req.spark.createDataFrame(rows, joinops.PARAM_SCHEMA)


def _join_options(req: JoinRequests, method: str | None, kw: dict) -> dict:
    """Arguments of the cell join that follow from the requests, unless given."""
    # No key can hold more rows than its layer, so small layers never need splitting.
    largest = max((v.get("n") or 0 for v in req.stats.values()), default=0)
    return {
        "salt": largest > kw.get("hot_rows", joinops.DEFAULT_HOT_ROWS),
        "methods": sorted({method or s["method"] for s in req.specs}) or ["grid"],
        **kw,
    }


def near_other_layer(req: JoinRequests, rows: DataFrame, eps_factor: float) -> DataFrame:
    """Drop points too far from the other layer's extent to have a partner, before they are copied or shuffled."""
    extents = [
        (s["spec_id"], float(s["eps"]) * eps_factor, *joinops.shared_extent(req.layer_stats(s, "a"), req.layer_stats(s, "b")))
        for s in req.specs
    ]
    names = ["_eps", "_xlow", "_xhigh", "_ylow", "_yhigh"]
    table = req.spark.createDataFrame(extents, "spec_id long, " + ", ".join(f"{n} double" for n in names))
    near = joinops.may_match("x", "y", *names)
    return rows.join(F.broadcast(table), "spec_id").where(near).drop(*names)


def pairs(
    req: JoinRequests,
    method: str | None = None,
    eps_factor: float = 1.0,
    columns: list[str] | None = None,
    a_fraction: dict | None = None,
    seed: int = 0,
    params: DataFrame | None = None,
    **kw,
) -> DataFrame:
    """spec_id plus a_<col> and b_<col> for every qualifying pair of every request.

    `a_fraction` maps spec_id to a share of layer_a points to keep, decided
    by hashing (seed, pt_id); the pairs of the kept points are exact.
    `params` takes a `param_table` made before with the same method and factor.
    """
    cols = columns or ["pt_id", "x", "y"]
    if params is None:
        params = param_table(req, method, eps_factor)

    def side_rows(which: str, req: JoinRequests = req) -> DataFrame:
        s = near_other_layer(req, req.side(which), eps_factor)
        if which == "a" and a_fraction is not None:
            frac = req.spark.createDataFrame(
                [(int(k), float(v)) for k, v in a_fraction.items()], "spec_id long, _frac double"
            )
            s = s.join(F.broadcast(frac), "spec_id").where(sample_mask(seed, "pt_id", F.col("_frac")))
        return _rows(s, *cols)

    kw = _counted(req, side_rows, kw)
    return _joined(req, side_rows("a"), side_rows("b"), params, cols, _join_options(req, method, kw))


def _counted(req: JoinRequests, side_rows, kw: dict) -> dict:
    """`kw` with the sampled rows of both sides, if there are any and they suit the join."""
    if req.sampled is None or req.b_points is not None or "hot_rows" in kw:
        return kw
    few = replace(req, points=req.sampled)
    return {"counted": (side_rows("a", few), side_rows("b", few)), **kw}


def _joined(req: JoinRequests, a: DataFrame, b: DataFrame, params: DataFrame, cols: list[str], options: dict) -> DataFrame:
    """spec_id plus a_<col> and b_<col> for the pairs of both sides, of which the join copies `req.copied`."""
    if req.copied == "b":
        return joinops.pair_rows(a, b, params, cols, cols, **options)
    found = joinops.pair_rows(b, a, params, cols, cols, **options)
    return found.select("spec_id", *[F.col(f"{was}_{c}").alias(f"{now}_{c}") for now, was in ("ab", "ba") for c in cols])


def new_pairs(req: JoinRequests, new: DataFrame, old: DataFrame | None) -> list[JoinRequests]:
    """Requests that together give every pair with a new point once: all with new, and new with old.

    Both copy only new points to the cells in reach, so that an old point is
    moved once for each side it is on, however far the radius reaches.
    The statistics of `req` must cover both tables; without an old one, all points are new.
    """
    if old is None:
        return [replace(req, points=new)]
    return [replace(req, points=new.unionByName(old), b_points=new), replace(req, points=new, b_points=old, copied="a")]


def _rows(side: DataFrame, *columns: str) -> DataFrame:
    """Rows of one side as the cell join takes them, told apart by pt_id."""
    return side.select("spec_id", F.xxhash64("pt_id").alias("_hid"), *dict.fromkeys(["x", "y", *columns]))


def locations(req: JoinRequests, which: str, eps_factor: float = 1.0) -> DataFrame:
    """Locations of each request's layer_a or layer_b with their number of points `w`, as the cell join takes them.

    Points are merged once for each layer, however many requests name it.
    """
    points = req.b_points if which == "b" and req.b_points is not None else req.points
    merged = points.groupBy("layer", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    only = {"b_points": merged} if which == "b" else {"points": merged}
    spots = near_other_layer(req, replace(req, **only).side(which), eps_factor)
    return spots.select("spec_id", "x", "y", F.xxhash64("x", "y").alias("_hid"), "w")


def location_pairs(
    req: JoinRequests,
    method: str | None = None,
    eps_factor: float = 1.0,
    a_fraction: dict | None = None,
    seed: int = 0,
    **kw,
) -> DataFrame:
    """spec_id, a_x, a_y, a_w, b_x, b_y, b_w for every pair of locations within eps.

    The points of each side that sit at the same coordinates are merged into
    one location whose weight w is their number.  The merge is a grouped
    count, combined map-side, so a location holding a large share of a layer
    reaches the join as one row per task instead of all its points, and the
    join compares locations, not points.  Under bag semantics the number of
    point pairs behind a location pair is a_w * b_w, so counts built on these
    rows are exact without listing the pairs of a crowded location.
    `a_fraction` is as for `pairs`; points are kept before they are merged.
    """
    params = param_table(req, method, eps_factor)
    if a_fraction is None:
        a = locations(req, "a", eps_factor)
    else:
        frac = req.spark.createDataFrame([(int(k), float(v)) for k, v in a_fraction.items()], "spec_id long, _frac double")
        kept = near_other_layer(req, req.side("a", ["pt_id", "layer", "x", "y"]), eps_factor)
        kept = kept.join(F.broadcast(frac), "spec_id").where(sample_mask(seed, "pt_id", F.col("_frac")))
        a = kept.groupBy("spec_id", "x", "y").agg(F.count(F.lit(1)).alias("w")).withColumn("_hid", F.xxhash64("x", "y"))
    cols = ["x", "y", "w"]
    return _joined(req, a, locations(req, "b", eps_factor), params, cols, _join_options(req, method, kw))


def pair_weight() -> Column:
    """Number of point pairs behind a row of `location_pairs`."""
    return F.col("a_w") * F.col("b_w")


def partners(req: JoinRequests, how: str, points: bool = False, **kw) -> tuple[DataFrame, list[str]]:
    """Join every clean layer_a point to what lies within its request's radius in layer_b, by the join type `how`.

    That are locations with their weight b_w or, with `points`, other points
    with b_pt_id.  Returns the join and the columns to group by beside
    a_pt_id, so that a point's partners are gathered where they are.
    """

    def side_rows(which: str, req: JoinRequests = req) -> DataFrame:
        rows = req.side(which, ["pt_id", "layer", "x", "y"])
        return _rows(rows if which == "a" else near_other_layer(req, rows, 1.0), "pt_id")

    if points:
        b, columns = side_rows("b"), ["pt_id"]
        kw = {**_counted(req, side_rows, kw), "apart": F.col("a_pt_id") != F.col("b_pt_id")}
    else:
        b, columns = locations(req, "b"), ["w"]
    return joinops.near_rows(side_rows("a"), b, param_table(req), ["pt_id"], columns, how=how, **_join_options(req, None, kw))


def neighbour_counts(req: JoinRequests) -> DataFrame:
    """spec_id, pt_id and pair count of every clean layer_a point of every request (0 included)."""
    near, keys = partners(req, "left")
    counts = near.groupBy(*keys, "a_pt_id").agg(F.sum("b_w").alias("neighbours"))
    return counts.select("spec_id", F.col("a_pt_id").alias("pt_id"), F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"))


def pair_counts(req: JoinRequests, loc_pairs: DataFrame | None = None) -> DataFrame:
    """spec_id, method_norm, pair_count for every valid request (0 included)."""
    lp = loc_pairs if loc_pairs is not None else location_pairs(req)
    counts = lp.groupBy("spec_id").agg(F.sum(pair_weight()).alias("pair_count"))
    specs = req.spec_table().select("spec_id", F.col("method").alias("method_norm"))
    return specs.join(counts, "spec_id", "left").select(
        "spec_id", "method_norm", F.coalesce("pair_count", F.lit(0).cast("long")).alias("pair_count")
    )
