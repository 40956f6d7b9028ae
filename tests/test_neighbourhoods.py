"""Clusters, thinned layers and matched layers against direct computation over all pairs."""

import os

import duckdb
import numpy as np
import pytest

from pointjoin.operators import relabel
from pointjoin.plans import neighbourhoods
from pointjoin.plans.pairs import PAIRS_CTE
from tests.helpers import TABLES, assert_matches_sql

TABLE_SETS = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


def query(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def near_points(folder, same_layer):
    """{spec_id: {pt_id: {other pt_id: d2}}} for requests within one layer or across two."""
    test = "=" if same_layer else "<>"
    specs = f"WITH {PAIRS_CTE} SELECT v.spec_id, a.pt_id FROM valid v JOIN clean a ON a.layer = v.layer_a WHERE v.layer_a {test} v.layer_b"
    near = {}
    for spec, pt in query(folder, specs):
        near.setdefault(spec, {})[pt] = {}
    pairs = f"WITH {PAIRS_CTE} SELECT p.spec_id, a_pt_id, b_pt_id, d2 FROM pairs p JOIN valid v USING (spec_id) WHERE v.layer_a {test} v.layer_b"
    for spec, a, b, d2 in query(folder, pairs):
        near[spec][a][b] = d2
    return near


@TABLE_SETS
def test_density_clusters_match_a_search_from_each_core_point(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    want = []
    for spec, near in near_points(folder, True).items():
        core = {p for p, others in near.items() if len(others) >= 4}
        cluster = {}
        for p in sorted(core):
            stack = [p]
            while stack:
                q = stack.pop()
                if q not in cluster:
                    cluster[q] = p
                    stack += [r for r in near[q] if r in core]
        for p, others in near.items():
            reached = [cluster[q] for q in others if q in core]
            role = "core" if p in core else "border" if reached else "noise"
            want.append((spec, p, role, cluster[p] if p in core else min(reached, default=None)))
    assert {w[2] for w in want} == {"core", "border", "noise"}
    assert sorted(map(tuple, neighbourhoods.density_clusters(spark, folder).collect()), key=repr) == sorted(want, key=repr)


@TABLE_SETS
def test_thinned_layers_are_spaced_out_and_complete(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = neighbourhoods.thin_layer(spark, folder).collect()
    near = near_points(folder, True)
    assert sorted((r.spec_id, r.pt_id) for r in got) == sorted((s, p) for s, points in near.items() for p in points)
    kept = {(r.spec_id, r.pt_id) for r in got if r.keeper == r.pt_id}
    for r in got:
        reach = [(d2, q) for q, d2 in near[r.spec_id][r.pt_id].items() if (r.spec_id, q) in kept]
        assert r.keeper == min(reach)[1]
        assert (r.spec_id, r.pt_id) not in kept or len(reach) == 1


@TABLE_SETS
def test_matched_layers_equal_a_walk_through_all_pairs(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    want = {}
    for spec, near in near_points(folder, False).items():
        for d2, a, b in sorted((d2, a, b) for a, others in near.items() for b, d2 in others.items()):
            if (spec, a, "a") not in want and (spec, b, "b") not in want:
                want[spec, a, "a"], want[spec, b, "b"] = (b, d2), (a, d2)
    sides = " UNION ALL ".join(
        f"SELECT spec_id, pt_id, '{s}' FROM valid JOIN clean ON layer = layer_{s} WHERE layer_a <> layer_b" for s in "ab"
    )
    rows = [(*key, *want.get(key, (None, None))) for key in query(folder, f"WITH {PAIRS_CTE} {sides}")]
    assert any(r[3] is not None for r in rows)
    assert sorted(map(tuple, neighbourhoods.match_layers(spark, folder).collect()), key=repr) == sorted(rows, key=repr)


def test_crowded_locations_are_matched_by_id(spark):
    """Two locations at one distance share a crowd's points in the order of ids; equal places match as a whole."""
    a = [(1, k, 0.0) for k in range(0, 40, 2)] + [(1, 100 + k, 50.0) for k in range(30)]
    b = [(1, 200 + k, -1.0 if k % 3 else 1.0) for k in range(25)] + [(1, 300 + k, 50.0) for k in range(20)]
    numbered = [neighbourhoods._numbered(spark.createDataFrame(s, "spec_id long, pt_id long, x double").selectExpr("*", "0.0D AS y")) for s in (a, b)]
    pairs = sorted((abs(x - z), i, j) for _, i, x in a for _, j, z in b if abs(x - z) <= 1)
    spots = [s for _, s in numbered]
    near = spots[0].alias("p").join(spots[1].alias("q"), "spec_id").selectExpr(
        "spec_id", "p.node AS u", "q.node AS v", "(p.x - q.x) * (p.x - q.x) AS d2", "p.weight AS u_weight", "q.weight AS v_weight"
    ).where("d2 <= 1")
    want, used = set(), set()
    for _, i, j in pairs:
        if i not in used and j not in used:
            used |= {i, j}
            want.add((i, j))
    ids = [{(r.node, r.nth): r.pt_id for r in points.collect()} for points, _ in numbered]
    got = neighbourhoods.closest_first(near, numbered[0][0], numbered[1][0]).collect()
    assert {(ids[0][r.u, r.a_nth], ids[1][r.v, r.b_nth]) for r in got} == want and len(got) == len(want)


def test_only_crowds_in_reach_of_the_other_layer_are_numbered(spark, small, monkeypatch):
    """Points with a place of their own and crowds far from the other layer need no numbers to be matched."""
    numbered, number = [], neighbourhoods._numbered
    monkeypatch.setattr(neighbourhoods, "_numbered", lambda points: numbered.append(points) or number(points))
    neighbourhoods.match_layers(spark, small)
    crowded = """SELECT s.spec_id, s.pt_id FROM (SELECT v.spec_id, c.*, count(*) OVER (PARTITION BY v.spec_id, x, y) AS n
        FROM valid v JOIN clean c ON c.layer = v.layer_{0} WHERE layer_a <> layer_b) s
      WHERE n > 1 AND EXISTS (SELECT 1 FROM pairs p WHERE p.spec_id = s.spec_id AND p.{0}_pt_id = s.pt_id)"""
    for points, side in zip(numbered, "ab", strict=True):
        want = query(small, f"WITH {PAIRS_CTE} {crowded.format(side)}")
        assert sorted((r.spec_id, r.pt_id) for r in points.collect()) == sorted(want)


@TABLE_SETS
def test_hot_spots_match_points_dealt_one_by_one(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    pairs = "SELECT DISTINCT layer_a, layer_b FROM valid WHERE layer_a <> layer_b"
    sql = f"""WITH {PAIRS_CTE}, maps AS ({pairs})
    SELECT layer_a, layer_b, floor(x / 8)::BIGINT, floor(y / 8)::BIGINT, layer = layer_a FROM maps JOIN clean ON layer IN (layer_a, layer_b)"""
    maps = {}
    for a, b, gx, gy, own in query(folder, sql):
        maps.setdefault((a, b), []).append((gx, gy, own))
    got = {}
    for r in neighbourhoods.hot_spots(spark, folder).collect():
        got.setdefault((r.layer_a, r.layer_b), {})[r.gx, r.gy] = r
    rng = np.random.default_rng(0)
    for pair, rows in maps.items():
        own = np.array([r[2] for r in rows])
        if own.all() or not own.any():
            assert pair not in got
            continue
        squares, place = np.unique([r[:2] for r in rows], axis=0, return_inverse=True)
        points, n, a = np.bincount(place), len(own), own.sum()
        counted = np.bincount(place, own)
        scores = (counted * n - points * a) / np.sqrt(points * float(a) * (n - a))
        dealt = np.array([np.bincount(place, rng.permutation(own)) for _ in range(1_000)])
        highest = ((dealt * n - points * a) / np.sqrt(points * float(a) * (n - a))).max(1)
        found = got.pop(pair)
        assert set(found) == set(map(tuple, squares.tolist()))
        for square, size, labelled, value in zip(squares.tolist(), points, counted, scores, strict=True):
            r = found[tuple(square)]
            assert (r.points, r.a_points) == (size, labelled) and r.score == pytest.approx(value, abs=1e-9)
            assert r.p_value == pytest.approx((highest >= value - 1e-9).mean(), abs=0.08)
    assert not got


def test_a_planted_hot_spot_stands_out_over_many_blocks(spark):
    """Squares of ten points each, a tenth of them labelled; the best one has nine."""
    squares = spark.range(5_000).selectExpr("0L AS map", "id AS gx", "0L AS gy", "10L AS points", "5000L AS all_labelled", "50000L AS everything")
    highest = relabel.highest_scores(squares).first().highest
    assert len(highest) == relabel.PARTS * relabel.PART_SIZE
    assert relabel.score(9.0, 10.0, 5_000.0, 50_000.0) > highest[-1]
    assert relabel.score(2.0, 10.0, 5_000.0, 50_000.0) < highest[0]


def test_labels_of_very_large_maps_keep_their_mean_and_spread():
    points, labels = np.array([5, 2_000_000_000, 3_000_000_000]), np.full(20_000, 1_000_000_000)
    dealt = relabel.deal(np.random.default_rng(1), points, labels)
    assert (dealt.sum(0) == labels).all() and (dealt >= 0).all() and (dealt.max(1) <= points).all()
    assert dealt.mean(1) == pytest.approx(points / 5, rel=0.02)
    assert dealt[1].std() == pytest.approx((1e9 * 0.4 * 0.6 * 0.8) ** 0.5, rel=0.03)


@TABLE_SETS
def test_space_time_clustering_matches_all_pairs(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(neighbourhoods.space_time_clustering(spark, folder), folder, neighbourhoods.SPACE_TIME_CLUSTERING_SQL)


@pytest.mark.parametrize("window", [1, 7, 256, 1_000])
def test_timely_pairs_match_all_pairs(spark, window):
    rng = np.random.default_rng(window)
    a, b = (np.concatenate((rng.integers(-3_000, 3_000, 200), rng.integers(0, 3, 20) * window)) for _ in range(2))
    tables = [spark.createDataFrame([(1, int(t)) for t in times], "spec_id long, at long") for times in (a, b)]
    assert neighbourhoods.timely_pairs(*tables, window).first().timely == (np.abs(a[:, None] - b) <= window).sum()


def test_timely_pairs_sort_no_more_than_three_rows_a_point(spark, monkeypatch):
    tables, sizes = [spark.range(n).selectExpr("0L AS spec_id", "id * 7919 % 100003 AS at") for n in (300, 500)], []
    monkeypatch.setattr(neighbourhoods, "stored", lambda df, name: sizes.append(df.count()) or df.persist())
    neighbourhoods.timely_pairs(*tables, 5000).collect()
    assert sizes == [2 * 300 + 500]
