"""Range filters and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointjoin.functions.geometry import as_col
from pointjoin.functions.random import uniform01

SAMPLE_SALT = "sample"


def in_box(xmin, xmax, ymin, ymax, x: str = "x", y: str = "y") -> Column:
    """All four edges inclusive; a null edge matches nothing."""
    return F.col(x).between(as_col(xmin), as_col(xmax)) & F.col(y).between(as_col(ymin), as_col(ymax))


def filter_box(points: DataFrame, box, x: str = "x", y: str = "y") -> DataFrame:
    """Points inside box = (xmin, xmax, ymin, ymax), edges inclusive."""
    xmin, xmax, ymin, ymax = box
    return points.where(in_box(xmin, xmax, ymin, ymax, x, y))


def filter_near_extent(points: DataFrame, box, eps: float, x: str = "x", y: str = "y") -> DataFrame:
    """Points inside `box` grown by eps on every side; an empty box keeps nothing."""
    xmin, xmax, ymin, ymax = box
    if xmin is None:
        return points.where(F.lit(False))
    e = float(eps)
    return points.where(in_box(xmin - e, xmax + e, ymin - e, ymax + e, x, y))


def sample_mask(seed, key: str, fraction) -> Column:
    """Keep a row with probability `fraction`, decided by hashing (seed, key).

    The same seed keeps the same rows under any partitioning, and a larger
    fraction keeps a superset.
    """
    return uniform01(seed, F.col(key), SAMPLE_SALT) < as_col(fraction)


def sample_points(points: DataFrame, fraction: float = 0.1, seed: int = 0, key: str = "pt_id") -> DataFrame:
    """A repeatable Bernoulli sample of the rows."""
    return points.where(sample_mask(seed, key, fraction))
