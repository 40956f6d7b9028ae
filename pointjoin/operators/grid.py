"""Equal-width grid cells as built-in column arithmetic.

A grid is six numbers: the box's lower corner, the cell widths and the cell
counts nx, ny.  Cells are numbered cell_id = ix + nx * iy.  The cell of a
coordinate is a floor division clamped into the grid, so a point on a shared
edge takes the higher cell and a point on the box maximum the last one.
Parameters may be literals or per-row columns, which lets one plan serve many
join requests, each with its own grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointjoin.functions.geometry import as_col, reach

DEFAULT_CELLS = 16


def axis_grid(lo: float | None, hi: float | None, n: int | None) -> tuple[float, float, int]:
    """(lower edge, cell width, cell count) for one axis.

    A zero-width or empty axis gets one cell; its width is set to 1 so that
    the cell arithmetic never divides by zero.
    """
    n = int(n) if n else DEFAULT_CELLS
    if n < 1:
        raise ValueError("cell count must be at least 1")
    if lo is None or hi is None:
        return 0.0, 1.0, 1
    width = (hi - lo) / n
    if not width > 0:
        return float(lo), 1.0, 1
    return float(lo), width, n


def cell_index(v, lo, width, n) -> Column:
    """Clamped cell number of coordinate v: min(n-1, max(0, floor((v-lo)/width)))."""
    raw = F.floor((as_col(v) - as_col(lo)) / as_col(width))
    return F.least(as_col(n).cast("long") - 1, F.greatest(F.lit(0).cast("long"), raw))


def index_range(v, lo, width, n, radius) -> Column:
    """Cell numbers from cell_index(v - radius) to cell_index(v + radius)."""
    v = as_col(v)
    r = as_col(radius)
    return F.sequence(cell_index(v - r, lo, width, n), cell_index(v + r, lo, width, n))


def grid_assign(points: DataFrame, xmin, wx, nx, ymin, wy, ny, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ix, iy and cell_id: the one grid cell of each point."""
    ix = cell_index(F.col(x), xmin, wx, nx)
    iy = cell_index(F.col(y), ymin, wy, ny)
    return (
        points.withColumn("ix", ix.cast("int"))
        .withColumn("iy", iy.cast("int"))
        .withColumn("cell_id", F.col("ix").cast("long") + as_col(nx).cast("long") * F.col("iy").cast("long"))
    )


def grid_halo(
    points: DataFrame, xmin, wx, nx, ymin, wy, ny, eps, x: str = "x", y: str = "y", padded: bool = False
) -> DataFrame:
    """One row per point and grid cell within eps of it on each axis.

    The copies form a square block of cells around the point's own cell.
    With `padded`, the reach is a hair wider than eps so that rounding at a
    cell edge can never lose a pair; the exact reach is what a listing of
    the copies reports.
    """
    rx = reach(F.col(x), eps) if padded else as_col(eps)
    ry = reach(F.col(y), eps) if padded else as_col(eps)
    return (
        points.withColumn("_ix", F.explode(index_range(F.col(x), xmin, wx, nx, rx)))
        .withColumn("_iy", F.explode(index_range(F.col(y), ymin, wy, ny, ry)))
        .withColumn("cell_id", F.col("_ix") + as_col(nx).cast("long") * F.col("_iy"))
        .drop("_ix", "_iy")
    )


def grid_cells(params: DataFrame) -> DataFrame:
    """One row per cell of each grid in `params`.

    `params` has xmin, xmax, ymin, ymax, wx, wy, nx, ny and any key columns;
    the last cell's upper edge on each axis is the box maximum.
    """
    keys = [c for c in params.columns if c not in {"xmin", "xmax", "ymin", "ymax", "wx", "wy", "nx", "ny"}]
    cells = params.withColumn("ix", F.explode(F.sequence(F.lit(0), F.col("nx").cast("int") - 1))).withColumn(
        "iy", F.explode(F.sequence(F.lit(0), F.col("ny").cast("int") - 1))
    )
    x_hi = F.when(F.col("ix") == F.col("nx") - 1, F.col("xmax")).otherwise(
        F.col("xmin") + (F.col("ix") + 1) * F.col("wx")
    )
    y_hi = F.when(F.col("iy") == F.col("ny") - 1, F.col("ymax")).otherwise(
        F.col("ymin") + (F.col("iy") + 1) * F.col("wy")
    )
    return cells.select(
        *keys,
        (F.col("ix").cast("long") + F.col("nx").cast("long") * F.col("iy").cast("long")).alias("cell_id"),
        F.col("ix").cast("int").alias("ix"),
        F.col("iy").cast("int").alias("iy"),
        (F.col("xmin") + F.col("ix") * F.col("wx")).alias("cell_xmin"),
        x_hi.alias("cell_xmax"),
        (F.col("ymin") + F.col("iy") * F.col("wy")).alias("cell_ymin"),
        y_hi.alias("cell_ymax"),
    )
