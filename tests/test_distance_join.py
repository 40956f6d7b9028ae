"""The distance join operator on small hand-made tables, checked by brute force."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointjoin import count_pairs, distance_join
from tests.helpers import brute_pairs

LATTICE = [(float(i), float(j)) for i in range(5) for j in range(5)]


def table(spark, pts):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, x double, y double")


def pairs_of(spark, a, b, eps, **kw):
    df = distance_join(table(spark, a), table(spark, b), eps, **kw)
    return sorted((r.a_id, r.b_id) for r in df.select("a_id", "b_id").collect())


METHODS = [
    dict(method="grid", nx=4, ny=4),
    dict(method="grid", nx=8, ny=2),
    dict(method="grid", nx=10, ny=10),
    dict(method="kd", depth=3, fraction=1.0),
]

CASES = [
    ([(0, 0)], [(3, 4), (5, 0), (4, 4), (0, 0)], 5.0, 3),
    ([(1, 1), (1, 1)], [(1, 1), (1, 1), (1, 1)], 0.0, 6),
    (LATTICE, LATTICE, 1.0, 105),
    (LATTICE, LATTICE, 1.5, 169),
    (LATTICE, LATTICE, 10.0, 625),
    ([(0, 0), (4, 4), (1.75, 1.75), (1.75, 2.25), (2.25, 1.75), (2.25, 2.25)], [(2, 2)], 0.5, 4),
    ([(0, 0), (1, 1)], [(1, 1)], 0.001, 1),
    ([(2, 0), (2, 1), (2, 2)], [(2, 0.5), (2, 5)], 0.5, 2),
    ([(0, 0), (1, 1)], [(1.25, 1), (50, 50)], 0.5, 1),
    ([(-10, 0), (0, 0), (10, 0)], [(0.25, 0), (1, 0)], 0.5, 1),
    ([(0, 0), (1, 1)], [(9, 9), (10, 10)], 1.0, 0),
    ([(-1e-20, 0)], [(1, 0)], 1.0, 1),
    ([(50000, 50000), (50000.5, 50000)], [(50000, 50000.5)], 0.5, 1),
]


@pytest.mark.parametrize("kw", METHODS, ids=lambda k: "-".join(f"{a}{b}" for a, b in k.items()))
@pytest.mark.parametrize("a,b,eps,n", CASES)
def test_hand_made_cases(spark, a, b, eps, n, kw):
    got = pairs_of(spark, a, b, eps, **kw)
    assert got == brute_pairs(a, b, eps)
    assert len(got) == n


def test_side_swap_keeps_argument_order(spark):
    a = [(-10, 0), (0, 0), (10, 0)]
    b = [(0.25, 0), (1, 0)]
    assert pairs_of(spark, a, b, 0.5, method="kd") == [(1, 0)]
    assert pairs_of(spark, b, a, 0.5, method="kd") == [(0, 1)]


def test_payload_columns_are_kept_with_prefixes(spark):
    a = spark.createDataFrame([(1, 0.0, 0.0, "p", 99)], "id long, x double, y double, tag string, cell_id int")
    b = spark.createDataFrame([(7, 0.5, 0.0, 3)], "id long, x double, y double, cell_id int")
    out = distance_join(a, b, 1.0)
    assert out.columns == ["a_id", "a_x", "a_y", "a_tag", "a_cell_id", "b_id", "b_x", "b_y", "b_cell_id"]
    assert [tuple(r) for r in out.collect()] == [(1, 0.0, 0.0, "p", 99, 7, 0.5, 0.0, 3)]


def test_empty_and_bad_points(spark):
    empty = spark.createDataFrame([], "id long, x double, y double")
    pts = table(spark, [(0, 0), (1, 1)])
    for method in ("grid", "kd"):
        assert distance_join(empty, pts, 1.0, method=method).count() == 0
        assert distance_join(pts, empty, 1.0, method=method).count() == 0
        assert count_pairs(empty, empty, 1.0, method=method).first()[0] == 0
    # Made-up rows with null, NaN and infinite coordinates: they match nothing.
    bad = spark.createDataFrame(
        [(0, None, 0.0), (1, float("nan"), 0.0), (2, float("inf"), 0.0), (3, 0.0, 0.0)], "id long, x double, y double"
    )
    for method in ("grid", "kd"):
        got = distance_join(bad, bad, 1e9, method=method).select("a_id", "b_id").collect()
        assert [tuple(r) for r in got] == [(3, 3)]
    one = table(spark, [(0, 0)])
    assert distance_join(one, one, 0.0, method="kd").count() == 1


@pytest.mark.parametrize("eps", [-1.0, float("nan"), float("inf"), None])
def test_invalid_radius_is_rejected(spark, eps):
    pts = table(spark, [(0, 0)])
    with pytest.raises(ValueError):
        distance_join(pts, pts, eps)


def test_hot_key_splitting_keeps_every_pair(spark):
    # Many identical points: every key is hot at this threshold, so rows are spread and replicated.
    a = [(1.0, 1.0)] * 30 + [(2.0, 2.0)] * 5
    b = [(1.0, 1.0)] * 20 + [(1.5, 1.0)] * 3
    for method in ("grid", "kd"):
        got = pairs_of(spark, a, b, 0.6, method=method, hot_rows=4)
        assert got == brute_pairs(a, b, 0.6)


coords = st.floats(min_value=-20, max_value=20, allow_nan=False).map(lambda v: round(v, 2))
points = st.lists(st.tuples(coords, coords), min_size=0, max_size=25)


@settings(max_examples=6, deadline=None)
@given(a=points, b=points, eps=st.sampled_from([0.0, 0.5, 1.0, 3.0]),
       shape=st.sampled_from([(None, None), (1, 7), (5, 3)]), depth=st.integers(0, 5))
def test_grid_kd_and_brute_force_agree(spark, a, b, eps, shape, depth):
    want = brute_pairs(a, b, eps)
    assert pairs_of(spark, a, b, eps, method="grid", nx=shape[0], ny=shape[1]) == want
    assert pairs_of(spark, a, b, eps, method="kd", depth=depth, fraction=0.5) == want
    mirrored = sorted((j, i) for i, j in pairs_of(spark, b, a, eps))
    assert mirrored == want
    if eps > 0:
        assert set(want) <= set(brute_pairs(a, b, eps * 2))
    assert all(math.isfinite(v) for p in a + b for v in p)


def test_sampled_hot_key_detection_keeps_every_pair(spark):
    # 3000 copies of one location meet one partner; the far points have none.
    a = [(5.0, 5.0)] * 3000
    b = [(5.0, 5.0)] + [(100.0 + i, -100.0) for i in range(50)]
    df = distance_join(table(spark, a), table(spark, b), 0.1, hot_rows=2500)
    assert df.count() == 3000
    assert df.where("b_id != 0").count() == 0


def test_identical_rows_in_a_hot_cell_are_spread(spark):
    # Identical rows with no id column: every copy must still pair with every partner.
    a = spark.createDataFrame([(1.0, 1.0)] * 40, "x double, y double")
    b = spark.createDataFrame([(1.0, 1.0)] * 30, "x double, y double")
    assert distance_join(a, b, 0.5, hot_rows=8).count() == 1200


def test_any_depth_is_accepted(spark):
    points = spark.range(200).selectExpr("cast(id AS double) AS x", "0.0D AS y")
    assert distance_join(points, points, 1.0, method="kd", depth=40).count() == 598
