"""Planar geometry as built-in column expressions (they stay inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative and absolute slack added to the radius when cells are reached.
# The final pair test always uses the exact radius, so a wider reach only
# costs a few extra comparisons, while a reach that is too short would lose
# pairs to rounding at a cell edge.
REACH_RELATIVE_SLACK = 1e-9
REACH_MAGNITUDE_SLACK = 1e-12


def as_col(value) -> Column:
    """A Column for a column, a column name or a plain number."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def is_finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def squared_distance(ax, ay, bx, by) -> Column:
    """(ax - bx)^2 + (ay - by)^2 in double arithmetic."""
    dx = as_col(ax) - as_col(bx)
    dy = as_col(ay) - as_col(by)
    return dx * dx + dy * dy


def within_distance(ax, ay, bx, by, eps) -> Column:
    """Inclusive distance test on squared distance, with no square root."""
    e = as_col(eps).cast("double")
    return squared_distance(ax, ay, bx, by) <= e * e


def reach(v, eps) -> Column:
    """How far around coordinate v a point must look for partners within eps.

    Slightly more than eps, so that v - reach and v + reach, rounded to
    doubles, still cover every coordinate whose pair passes the exact test.
    """
    v = as_col(v)
    e = as_col(eps)
    return e * F.lit(1.0 + REACH_RELATIVE_SLACK) + F.abs(v) * F.lit(REACH_MAGNITUDE_SLACK)


def normalise_zero(c) -> Column:
    """Map -0.0 to 0.0 so that coordinates compare and group as numbers."""
    return as_col(c) + F.lit(0.0)
