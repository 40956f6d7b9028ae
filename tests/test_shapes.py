"""Outlines, density maps, strays and the store by area against direct computation."""

import math
import os
import random
import re
from fractions import Fraction

import pytest

from pointjoin.operators import hull
from tests.helpers import duck_rows

TABLE_SETS = pytest.mark.parametrize("tables", ["sf0.001", "odd"])
POINTS = """SELECT layer, pt_id, x, y FROM (SELECT DISTINCT pt_id, layer, x, y FROM plane_points WHERE isfinite(x) AND isfinite(y))"""


def layers_of(folder):
    layers = {}
    for layer, pt_id, x, y in duck_rows(folder, POINTS)[1]:
        layers.setdefault(layer, {})[pt_id] = (x, y)
    return layers


def by_layer(rows, columns):
    found = {}
    for r in rows:
        found.setdefault(r.layer, []).append(tuple(r[c] for c in columns))
    return found


def exact_hull(points):
    """Gift wrapping with fractions."""
    points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    found = points[:1]
    while len(points) > 1:
        best = None
        for p in points:
            if p == found[-1]:
                continue
            (ax, ay), (px, py) = found[-1], p
            side = 0 if best is None else (best[0] - ax) * (py - ay) - (best[1] - ay) * (px - ax)
            farther = best is not None and side == 0 and abs(px - ax) + abs(py - ay) > abs(best[0] - ax) + abs(best[1] - ay)
            if best is None or side < 0 or farther:
                best = p
        if best == found[0]:
            break
        found.append(best)
    return [(float(x), float(y)) for x, y in found]


def test_corners_that_rounding_would_hide():
    rng = random.Random(2)
    for _ in range(300):
        scale = rng.choice([1e-300, 1e-9, 1.0, 1e150, 1e300])
        points = [(rng.randint(0, 6) * scale, rng.randint(0, 6) * scale * 0.1) for _ in range(rng.randint(1, 20))]
        points += [(math.nextafter(x, math.inf), y) for x, y in points[:3]]
        assert hull.corners(points) == exact_hull(points)
