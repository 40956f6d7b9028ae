"""Exact eps-distance joins as one cell equi-join plus the exact test.

Every request (spec) carries a parameter row: its radius, its cells (an
equal-width grid or k-d splits) and the width of its fine sub-cells.  Side a is *assigned* (each point gets exactly one
key) and side b is *copied* (each point gets every key within the radius).  A key is (spec_id, cell, gx, gy): the request's own cell refined by
a global grid of fine sub-cells, so that comparisons stay proportional to the
output even when the requested cells are coarse.  Since only one side is
copied, every qualifying pair meets under exactly one key and no
de-duplication is needed.  All partners of an a point meet it under its one
key, so what is asked for each a point is settled where the join put it.

Skew: a key holding very many rows would make one task compare them all.
Such hot keys are found by a grouped count (combined map-side), bounded in
number, broadcast, and split: the assigned rows of a hot key are spread over
`sa` buckets by a hash, the copied rows over `sb` buckets, and each row is
replicated across the other side's buckets, so every pair still meets
exactly once and no task holds more than `hot_rows` rows of a side.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointjoin.functions.geometry import as_col, is_finite, reach, squared_distance
from pointjoin.functions.random import uniform01
from pointjoin.operators import grid as gridops
from pointjoin.operators import kd as kdops

DEFAULT_HOT_ROWS = 50_000
# Fine sub-cells are this many radii wide: copies per copied point are about
# (1 + 2/FINE_WIDTH_RADII)^2 and comparisons about (FINE_WIDTH_RADII + 2)^2 / pi
# times the output.  Copies are shuffled, comparisons are not.
FINE_WIDTH_RADII = 4.0
# Where points lie thinly for the radius, sub-cells are widened until a point meets about
# this many of the other side, since comparing so few costs less than copying.
COMPARED_ROWS = 12
# Fine cell numbers are clamped to this magnitude.  Clamping keeps their order, so no
# pair is lost; it only puts points that are far out for the radius into one cell.
FINE_INDEX_LIMIT = 2.0**38
# Coordinates closer to 0 than this can have a squared distance that rounds to 0.
ALMOST_ZERO = 1e-140

PARAM_SCHEMA = (
    "spec_id long, method string, eps double, g double, "
    "xmin double, wx double, nx long, ymin double, wy double, ny long, "
    "depth int, splits array<double>"
)


def check_eps(eps) -> float:
    """A radius must be a finite number >= 0."""
    if eps is None:
        raise ValueError("eps must not be null")
    e = float(eps)
    if not math.isfinite(e) or e < 0:
        raise ValueError(f"eps must be finite and >= 0, got {eps!r}")
    return e


def fine_width(eps: float) -> float:
    """Width of the sub-cells for a radius; a radius of 0 needs none."""
    return FINE_WIDTH_RADII * eps or 1.0


def thin_width(eps: float, a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Width of the sub-cells for layers of n_a and n_b points, from samples of their (x, y).

    The width decides only what the join costs, so small samples do.
    """
    width = fine_width(eps)
    if not eps or not len(a) or not len(b):
        return width
    for _ in range(40):
        wider = 2 * width
        cells, where = np.unique(np.floor(np.concatenate([a, b]) / wider) @ [1, 1j], return_inverse=True)
        in_a, in_b = (np.bincount(part, minlength=len(cells)) for part in (where[: len(a)], where[len(a) :]))
        met = float(in_a @ in_b) / (len(a) * len(b))
        if met * max(n_a, n_b) > COMPARED_ROWS:
            break
        width = wider
    return width


def joint_box(*stats: dict | None) -> tuple:
    present = [s for s in stats if s and s.get("n")]
    if not present:
        return None, None, None, None
    return (
        min(s["xmin"] for s in present),
        max(s["xmax"] for s in present),
        min(s["ymin"] for s in present),
        max(s["ymax"] for s in present),
    )


def shared_extent(stats_a: dict | None, stats_b: dict | None) -> tuple[float, float, float, float]:
    """Where the extents of both sides overlap, as (xlow, xhigh, ylow, yhigh); low > high if they lie apart."""
    if not (stats_a and stats_a.get("n") and stats_b and stats_b.get("n")):
        return -math.inf, math.inf, -math.inf, math.inf
    return (
        max(stats_a["xmin"], stats_b["xmin"]),
        min(stats_a["xmax"], stats_b["xmax"]),
        max(stats_a["ymin"], stats_b["ymin"]),
        min(stats_a["ymax"], stats_b["ymax"]),
    )


def may_match(x, y, eps, xlow, xhigh, ylow, yhigh) -> Column:
    """Whether a point reaches the shared extent; no other point can have a partner within eps."""
    x, y = as_col(x), as_col(y)
    rx, ry = reach(x, eps), reach(y, eps)
    return (
        (x + rx >= as_col(xlow)) & (x - rx <= as_col(xhigh)) & (y + ry >= as_col(ylow)) & (y - ry <= as_col(yhigh))
    )


def grid_param_row(spec_id, eps, stats_a, stats_b, nx=None, ny=None, width: float | None = None) -> tuple:
    """Parameter row of a grid request: the grid over both sides' joint box."""
    xmin, xmax, ymin, ymax = joint_box(stats_a, stats_b)
    x0, wx, nxx = gridops.axis_grid(xmin, xmax, nx)
    y0, wy, nyy = gridops.axis_grid(ymin, ymax, ny)
    return (int(spec_id), "grid", float(eps), width or fine_width(eps), x0, wx, nxx, y0, wy, nyy, 0, [])


def kd_param_row(spec_id, eps, splits: list[float], depth: int, width: float | None = None) -> tuple:
    """Parameter row of a k-d request."""
    g = width or fine_width(eps)
    return (int(spec_id), "kd", float(eps), g, 0.0, 1.0, 1, 0.0, 1.0, 1, int(depth), [float(s) for s in splits])


def defining_side(total_var_a, total_var_b) -> str:
    """'a' when side a is strictly more compact; a tie or nulls pick 'b'."""
    if total_var_a is None:
        return "b"
    if total_var_b is None:
        return "a"
    return "a" if total_var_a < total_var_b else "b"


def coarse_cells(side: str, methods=("grid", "kd")) -> Column:
    """Array of the request cells a row reaches (one cell on side a).

    Only the cell expressions of the methods present are built.
    """
    x, y = F.col("x"), F.col("y")
    rx, ry = (reach(v, F.col("eps")) if side == "b" else F.lit(0.0) for v in (x, y))
    grid_cells = kd_cells = None
    if "grid" in methods:
        ixs = gridops.index_range(x, F.col("xmin"), F.col("wx"), F.col("nx"), rx)
        iys = gridops.index_range(y, F.col("ymin"), F.col("wy"), F.col("ny"), ry)
        every = F.flatten(F.transform(ixs, lambda i: F.transform(iys, lambda j: i + F.col("nx") * j)))
        # Most rows reach one cell, for which no arrays need combining.
        grid_cells = F.when((F.size(ixs) == 1) & (F.size(iys) == 1), F.array(ixs[0] + F.col("nx") * iys[0])).otherwise(every)
    if "kd" in methods:
        # Both corners of the reach in one cell: no split parts them, so it is the only one.
        low, high = (kdops.kd_cell(x + sign * rx, y + sign * ry, F.col("splits"), F.col("depth")) for sign in (-1, 1))
        every = kdops.kd_reach_cells(x, y, F.col("splits"), F.col("depth"), rx, ry)
        kd_cells = F.when(low == high, F.array(low)).otherwise(every)
    if grid_cells is None:
        return kd_cells
    if kd_cells is None:
        return grid_cells
    return F.when(F.col("method") == "kd", kd_cells).otherwise(grid_cells)


def _own_cell(methods) -> Column:
    """The request cell of a point."""
    ix, iy = (gridops.cell_index(v, F.col(f"{v}min"), F.col(f"w{v}"), F.col(f"n{v}")) for v in ("x", "y"))
    on_grid = ix + F.col("nx") * iy
    if "kd" not in methods:
        return on_grid
    in_tree = kdops.kd_cell("x", "y", F.col("splits"), F.col("depth"))
    return F.when(F.col("method") == "kd", in_tree).otherwise(on_grid) if "grid" in methods else in_tree


def _fine_cell(edge: Column) -> Column:
    return F.floor(F.greatest(F.least(edge / F.col("g"), F.lit(FINE_INDEX_LIMIT)), F.lit(-FINE_INDEX_LIMIT)))


def _same_value(v: Column) -> Column:
    return F.xxhash64(F.when(F.abs(v) < ALMOST_ZERO, F.lit(0.0)).otherwise(v))


def _fine_range(v: Column) -> Column:
    r = reach(v, F.col("eps"))
    return F.when(F.col("eps") == 0, F.array(_same_value(v))).otherwise(F.sequence(_fine_cell(v - r), _fine_cell(v + r)))


def _param_fields() -> list[tuple[str, str]]:
    return [tuple(f.strip().split(" ", 1)) for f in PARAM_SCHEMA.split(",")]


def attach_params(side_rows: DataFrame, params) -> DataFrame:
    """Add the request parameters to each row.

    `params` is either the parameter table (one row per request, built on
    the driver from a bounded list of requests, so it is broadcast and
    joined on spec_id) or a single parameter row, given as a tuple, whose
    values become literals that Spark folds into the expressions.
    """
    if isinstance(params, DataFrame):
        return side_rows.join(F.broadcast(params), "spec_id")
    fields = [(n, t) for n, t in _param_fields() if n != "spec_id"]
    values = dict(zip([n for n, _ in _param_fields()], params))
    lits = []
    for name, typ in fields:
        v = values[name]
        c = F.array(*[F.lit(float(x)) for x in v]) if typ.startswith("array") else F.lit(v)
        lits.append(c.cast(typ).alias(name))
    return side_rows.select("*", *lits)


def keyed(side_rows: DataFrame, params, side: str, methods=None) -> DataFrame:
    """Attach the request parameters and give each row its keys: one on side a, every key in reach on side b.

    `side_rows` has spec_id, x, y, _hid and payload columns; `params` is as
    for `attach_params`.
    """
    rows = attach_params(side_rows, params)
    if methods is None:
        methods = (params[1],) if isinstance(params, tuple) else ("grid", "kd")
    x, y = F.col("x"), F.col("y")
    if side == "a":
        at = [F.when(F.col("eps") == 0, _same_value(v)).otherwise(_fine_cell(v)) for v in (x, y)]
        # No cell is null.  An inner join would compute each of them twice, to drop null keys first.
        cell = F.coalesce(_own_cell(methods), F.lit(0).cast("long"))
        return rows.withColumns({"_cell": cell, "_gx": at[0], "_gy": at[1]})
    # No array is empty.  `explode` would compute each of them twice, to filter the rows by its size first.
    return (
        rows.withColumn("_cell", F.explode_outer(coarse_cells(side, tuple(methods))))
        .withColumn("_gx", F.explode_outer(_fine_range(x)))
        .withColumn("_gy", F.explode_outer(_fine_range(y)))
    )


# The finest parts come first, because rows are sorted by these columns.
KEYS = ["_gx", "_gy", "_cell", "spec_id"]


# Share of rows that the hot-key count looks at.  A key only needs splitting
# when it holds more than hot_rows rows, and such a key still shows about
# HOT_SAMPLE_ROWS rows in a sample of this share, so its estimate is close.
HOT_SAMPLE_ROWS = 2000


def in_hot_sample(hid: Column, hot_rows: int = DEFAULT_HOT_ROWS) -> Column:
    """Whether the count of hot keys looks at the row with this key."""
    q = HOT_SAMPLE_ROWS / float(hot_rows)
    return uniform01(F.lit(0), hid, "hot") < F.lit(q) if q < 1.0 else F.lit(True)


def _hot_keys(
    a_rows: DataFrame, b_rows: DataFrame, params, hot_rows: int, methods=None
) -> DataFrame:
    """Keys with more than hot_rows rows on either side, with split factors.

    Counted on a hashed sample of the rows (scaled back up), so detection
    reads the inputs but keys and shuffles only a small share of them.
    """
    scale = F.lit(max(1.0, float(hot_rows) / HOT_SAMPLE_ROWS))

    def counts(rows: DataFrame, side: str, name: str) -> DataFrame:
        kept = rows.where(in_hot_sample(F.col("_hid"), hot_rows))
        return keyed(kept, params, side, methods).groupBy(*KEYS).agg((F.count(F.lit(1)) * scale).alias(name))

    ca, cb = counts(a_rows, "a", "_na"), counts(b_rows, "b", "_nb")
    # Keys are split from half the limit: an estimate a little low still splits.
    t = per = F.lit(float(hot_rows) / 2.0)
    hot = (
        ca.where(F.col("_na") > t)
        .join(cb.where(F.col("_nb") > t), KEYS, "full")
        .select(
            *KEYS,
            F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("_na"), F.lit(0.0)) / per)).cast("int").alias("_sa"),
            F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("_nb"), F.lit(0.0)) / per)).cast("int").alias("_sb"),
        )
        .where((F.col("_sa") > 1) | (F.col("_sb") > 1))
    )
    return hot


def _bucket(hid: Column, n: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(hid, F.lit(salt)), n.cast("long")).cast("int")


def near_rows(
    a_rows: DataFrame,
    b_rows: DataFrame,
    params,
    a_cols: list[str],
    b_cols: list[str],
    how: str = "inner",
    whole: bool = False,
    apart: Column | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    salt: bool = True,
    methods=None,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, list[str]]:
    """The join of both sides within each request's eps, and the columns that it spread the rows by.

    With `whole`, and for any `how` but an inner join, an a row has all its
    partners in one task, so that grouping by the returned columns and the
    row's own key moves nothing again.  `apart` is a further condition
    on a_<a_cols> and b_<b_cols>.  x and y come as a_x, a_y, b_x and b_y.
    `counted` has those rows of both sides that are `in_hot_sample`, and
    maybe others, so that hot keys are found without reading all rows.
    """
    ak = keyed(a_rows, params, "a", methods)
    bk = keyed(b_rows, params, "b", methods)
    join_keys = list(KEYS)
    hot = None
    if salt:
        found = _hot_keys(*(counted or (a_rows, b_rows)), params, hot_rows, methods)
        few = found.collect()  # at most a few keys for every `hot_rows` rows
        hot = F.broadcast(a_rows.sparkSession.createDataFrame(few, found.schema)) if few else None
    if hot is not None:
        one = F.lit(1)
        sb = one if whole or how != "inner" else F.coalesce("_sb", one)
        ak = ak.join(hot, KEYS, "left").withColumns({"_sa": F.coalesce("_sa", one), "_sb": sb})
        ak = ak.withColumn("_ka", _bucket(F.col("_hid"), F.col("_sa"), "a")).withColumn("_kb", F.explode(F.sequence(F.lit(0), F.col("_sb") - 1)))
        bk = bk.join(hot, KEYS, "left").withColumns({"_sa": F.coalesce("_sa", one), "_sb": sb})
        bk = bk.withColumn("_kb", _bucket(F.col("_hid"), F.col("_sb"), "b")).withColumn("_ka", F.explode(F.sequence(F.lit(0), F.col("_sa") - 1)))
        join_keys += ["_ka", "_kb"]
    ak = ak.select(*join_keys, "eps", *[F.col(c).alias(f"a_{c}") for c in dict.fromkeys(["x", "y", *a_cols])])
    bk = bk.select(*[F.col(k).alias(f"_b{k}") for k in join_keys], *[F.col(c).alias(f"b_{c}") for c in dict.fromkeys(["x", "y", *b_cols])])
    near = squared_distance("a_x", "a_y", "b_x", "b_y") <= F.col("eps") * F.col("eps")
    for k in join_keys:
        near = near & (F.col(k) == F.col(f"_b{k}"))
    return ak.join(bk, near if apart is None else near & apart, how), join_keys


def pair_rows(a_rows: DataFrame, b_rows: DataFrame, params, a_cols: list[str], b_cols: list[str], **kw) -> DataFrame:
    """All (a, b) within each request's eps: spec_id, a_<a_cols>, b_<b_cols>.

    a_rows and b_rows have spec_id, x, y, _hid (a row key for bucketing) and
    the payload columns to carry.  Further arguments are those of `near_rows`:
    `methods` names the cell methods among the requests (both when unknown).
    """
    joined, _ = near_rows(a_rows, b_rows, params, a_cols, b_cols, **kw)
    return joined.select("spec_id", *[f"a_{c}" for c in a_cols], *[f"b_{c}" for c in b_cols])


def row_hash(df: DataFrame, id_col: str | None) -> Column:
    """A per-row key: the hash of `id_col`, or of all columns when there is none."""
    if id_col:
        return F.xxhash64(F.col(id_col))
    return F.xxhash64(*[F.col(c) for c in df.columns])


def number_copies(df: DataFrame) -> DataFrame:
    """Add `_copy`, which counts identical rows from 1.

    With it every row has a key of its own that a retried task computes again
    in the same way, unlike a row's position.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop("_copies")


def _side_stats(df: DataFrame, x: str, y: str) -> dict:
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("xmin"),
        F.max(x).alias("xmax"),
        F.min(y).alias("ymin"),
        F.max(y).alias("ymax"),
        F.var_samp(x).alias("var_x"),
        F.var_samp(y).alias("var_y"),
    ).collect()[0].asDict()
    if r["n"] < 2:
        r["var_x"] = r["var_y"] = None
    r["total_var"] = None if r["var_x"] is None else r["var_x"] + r["var_y"]
    return r


def distance_join(
    a: DataFrame,
    b: DataFrame,
    eps: float,
    method: str = "grid",
    nx: int | None = None,
    ny: int | None = None,
    depth: int = 6,
    fraction: float = 0.1,
    seed: int = 0,
    x: str = "x",
    y: str = "y",
    id_col: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every pair (a, b) with (a.x-b.x)^2 + (a.y-b.y)^2 <= eps^2.

    Output columns are all of a's columns prefixed a_ and all of b's
    prefixed b_.  Rows with a null, NaN or infinite coordinate match nothing.
    `method` picks the cells ('grid' or 'kd'); the tuning arguments change
    cost only, never rows.  Bag semantics: p copies of a point against q
    copies of another give p*q rows.
    """
    e = check_eps(eps)
    method = method.strip().lower()
    if method not in ("grid", "kd"):
        raise ValueError(f"unknown method {method!r}")
    spark = a.sparkSession
    a_ok = a.where(is_finite(x) & is_finite(y))
    b_ok = b.where(is_finite(x) & is_finite(y))
    sa, sb = _side_stats(a_ok, x, y), _side_stats(b_ok, x, y)
    if method == "grid":
        row = grid_param_row(0, e, sa, sb, nx, ny)
    else:
        depth = min(depth, kdops.JOIN_DEPTH)
        side = defining_side(sa["total_var"], sb["total_var"])
        fit_on = a_ok if side == "a" else b_ok
        pts = fit_on.select(
            F.lit(0).cast("long").alias("spec_id"),
            row_hash(fit_on, id_col).alias("pt_id"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )
        splits = kdops.fit_splits(pts, {0: depth}, fraction={0: fraction}, seed=seed)[0]
        row = kd_param_row(0, e, splits, depth)
    params = row
    a_cols, b_cols = list(a.columns), list(b.columns)
    salt = max(sa["n"], sb["n"]) > hot_rows
    extent = shared_extent(sa, sb)

    def side_rows(df: DataFrame) -> DataFrame:
        columns = df.columns
        df = df.where(may_match(F.col(x).cast("double"), F.col(y).cast("double"), e, *extent))
        if salt and not id_col:
            df = number_copies(df)
        return df.select(
            F.lit(0).cast("long").alias("spec_id"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
            row_hash(df, id_col).alias("_hid"),
            *[F.col(c).alias(f"_c_{i}") for i, c in enumerate(columns)],
        )

    pairs = pair_rows(
        side_rows(a_ok), side_rows(b_ok), params,
        [f"_c_{i}" for i in range(len(a_cols))], [f"_c_{i}" for i in range(len(b_cols))],
        hot_rows=hot_rows,
        salt=salt,
    )
    return pairs.select(
        *[F.col(f"a__c_{i}").alias(f"a_{c}") for i, c in enumerate(a_cols)],
        *[F.col(f"b__c_{i}").alias(f"b_{c}") for i, c in enumerate(b_cols)],
    )


def count_pairs(a: DataFrame, b: DataFrame, eps: float, method: str = "grid", **kw) -> DataFrame:
    """One-row table with the number of pairs within eps (pair_count)."""
    return distance_join(a, b, eps, method=method, **kw).agg(F.count(F.lit(1)).alias("pair_count"))
