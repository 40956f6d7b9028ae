"""Convex hulls with exact tests, so that no corner is lost or invented by rounding."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointjoin.sources.shared import stored

Point = tuple[float, float]
#: Relative error of a turn computed in doubles.
_TURN_ERROR = 1e-15
#: Hulls that are merged in one group.
MERGED = 32


def turn(a: Point, b: Point, c: Point) -> int:
    """1 if a, b, c turn left, -1 if right, 0 if they lie on one line, exactly."""
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    size = abs(left) + abs(right)
    if 1e-280 < size < 1e300 and abs(left - right) > _TURN_ERROR * size:
        return 1 if left > right else -1
    (ax, ay), (bx, by), (cx, cy) = (tuple(map(Fraction, p)) for p in (a, b, c))
    exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (exact > 0) - (exact < 0)


def corners(points: list[Point]) -> list[Point]:
    """Corners of the convex hull counterclockwise from the smallest x, then y."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(ordered) -> list[Point]:
        kept: list[Point] = []
        for p in ordered:
            while len(kept) > 1 and turn(kept[-2], kept[-1], p) <= 0:
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return chain(points) + chain(reversed(points))


def _not_inside(hull: list[Point], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which points may lie outside the hull or on its edge."""
    inside = np.full(len(x), len(hull) > 2)
    with np.errstate(all="ignore"):
        for (ax, ay), (bx, by) in zip(hull, hull[1:] + hull[:1], strict=True):
            left, right = (bx - ax) * (y - ay), (by - ay) * (x - ax)
            inside &= left - right > 1e-280 + 4 * _TURN_ERROR * (np.abs(left) + np.abs(right))
    return ~inside


def grown(hull: list[Point], x: np.ndarray, y: np.ndarray) -> list[Point]:
    """The hull of `hull` and further points."""
    if len(x):
        with np.errstate(all="ignore"):
            ends = [f(v) for v in (x, y, x + y, x - y) for f in (np.argmin, np.argmax)]
        hull = corners(hull + [(float(x[k]), float(y[k])) for k in ends])
        out = _not_inside(hull, x, y)
        hull = corners(hull + list(zip(x[out].tolist(), y[out].tolist(), strict=True)))
    return hull


def _rows(hulls: dict, part: int) -> pa.RecordBatch:
    rows = [(part, group, k, *p) for group, hull in hulls.items() for k, p in enumerate(hull, 1)]
    part, group, corner, x, y = zip(*rows, strict=True) if rows else ([],) * 5
    kinds = [pa.int32(), pa.string(), pa.int32(), pa.float64(), pa.float64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip((part, group, corner, x, y), kinds, strict=True)], ["part", "layer", "corner", "x", "y"])


def layer_hulls(points: DataFrame) -> DataFrame:
    """(layer, corner, x, y): the corners of each layer's hull, numbered counterclockwise.

    Every task keeps one hull for each layer while it reads its points once;
    the hulls are then merged in groups until one for each layer is left.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hulls, part = {}, 0
        for batch in batches:
            layers = batch["layer"].dictionary_encode()
            part, codes = (batch["part"][0].as_py() if batch.num_rows else part), layers.indices.to_numpy()
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            for k, layer in enumerate(layers.dictionary.to_pylist()):
                hulls[layer] = grown(hulls.get(layer, []), x[codes == k], y[codes == k])
        yield _rows(hulls, part)

    def merged(table: pa.Table) -> pa.Table:
        hull = grown([], table["x"].to_numpy(), table["y"].to_numpy())
        return pa.Table.from_batches([_rows({table["layer"][0].as_py(): hull}, table["part"][0].as_py())])

    schema = "part int, layer string, corner int, x double, y double"
    rows = points.select("layer", "x", "y", F.spark_partition_id().alias("part"))
    hulls = stored(rows.mapInArrow(of_task, schema), "hulls")
    parts = (hulls.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 0:
        parts = parts // MERGED
        hulls = hulls.withColumn("part", F.floor(F.col("part") / MERGED).cast("int")).groupBy("layer", "part").applyInArrow(merged, schema)
    return hulls.select("layer", "corner", "x", "y")
