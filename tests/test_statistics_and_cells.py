"""Jobs whose answers are bounds or structures: medians, quantiles, samples,
median-split trees, connected groups, cluster centres and generated points."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointjoin.operators.kd import leaf_bounds
from pointjoin.plans import cells, pairs, synthetic
from tests.helpers import duck_rows
from pointjoin.plans.hygiene import CLEAN_POINTS_CTE
from pointjoin.plans.pairs import PAIRS_CTE


def clean_values(folder):
    _, rows = duck_rows(folder, f"WITH {CLEAN_POINTS_CTE} SELECT pt_id, layer, x, y FROM clean")
    by_layer = defaultdict(list)
    for pt_id, layer, x, y in rows:
        by_layer[layer].append((pt_id, x, y))
    return by_layer


def positions(values, v):
    s = sorted(values)
    lo = s.index(v) + 1
    hi = len(s) - s[::-1].index(v)
    return lo, hi


def _exact_tree(points, depth):
    """Median splits by sorting, for checking: returns the split of each node."""
    splits = {}
    members = {1: points}
    for node in range(1, 1 << depth):
        level = int(math.log2(node))
        vals = sorted(p[level % 2] for p in members.get(node, []))
        s = vals[math.ceil(len(vals) / 2) - 1] if vals else math.inf
        splits[node] = s
        members[2 * node] = [p for p in members.get(node, []) if p[level % 2] <= s]
        members[2 * node + 1] = [p for p in members.get(node, []) if p[level % 2] > s]
    return splits


def test_exact_kd_tree_matches_sorting(spark, small):
    tree = cells.kd_splits_exact(spark, small).collect()
    req = pairs.requests(spark, small, lambda s: s["method"] == "kd")
    by_layer = clean_values(small)
    from pointjoin.plans.joins import defining

    for s in req.specs:
        layer = s["layer_a"] if defining(req, s) == "a" else s["layer_b"]
        want = _exact_tree([(x, y) for _, x, y in by_layer[layer]], int(s["depth"]))
        got = {r.node: r.split for r in tree if r.spec_id == s["spec_id"]}
        assert got == want


def test_kd_cells_partition_the_defining_points(spark, small):
    bounds = cells.kd_cell_bounds(spark, small).collect()
    assign = cells.kd_assign_points(spark, small).collect()
    per = defaultdict(int)
    for r in assign:
        per[(r.spec_id, r.cell_id)] += 1
    for b in bounds:
        assert per.get((b.spec_id, b.cell_id), 0) == b.n_points
    assert sum(b.n_points for b in bounds) == len(assign)


def test_leaf_bounds_follow_the_splits():
    leaves = leaf_bounds([0.0, -1.0, 1.0], 2)
    assert leaves[0] == (0, -math.inf, 0.0, -math.inf, -1.0)
    assert leaves[3] == (3, 0.0, math.inf, 1.0, math.inf)


def test_eps_components_match_union_find(spark, small):
    _, rows = duck_rows(small, f"""WITH {PAIRS_CTE}
        SELECT spec_id, a_pt_id, b_pt_id FROM pairs WHERE spec_id IN (SELECT spec_id FROM valid WHERE layer_a = layer_b)""")
    _, nodes = duck_rows(small, f"""WITH {PAIRS_CTE}
        SELECT spec_id, pt_id FROM a_points WHERE spec_id IN (SELECT spec_id FROM valid WHERE layer_a = layer_b)""")
    parent = {}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for s, p in nodes:
        parent[(s, p)] = (s, p)
    for s, a, b in rows:
        ra, rb = find((s, a)), find((s, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k[1])
    want = {}
    for (s, _), members in groups.items():
        for m in members:
            want[(s, m)] = (min(members), len(members))
    got = {(r.spec_id, r.pt_id): (r.component, r.size) for r in pairs.eps_components(spark, small).collect()}
    assert got == want


def test_approximate_pair_count_is_close(spark, small):
    _, exact = duck_rows(small, pairs.SPEC_PAIR_COUNTS_SQL)
    exact = dict(exact)
    for r in pairs.approx_pair_count(spark, small).collect():
        assert abs(r.estimate - exact[r.spec_id]) <= max(0.1 * exact[r.spec_id], 100)


def test_generated_points_follow_their_distributions(spark, small):
    specs = {s["spec_id"]: s for s in synthetic.valid_gen_specs(spark, small)}
    uni = synthetic.generate_uniform(spark, small).toPandas()
    for sid, g in uni.groupby("spec_id"):
        s, n = specs[sid], len(g)
        assert n == s["n_points"] and sorted(g["id"]) == list(range(n))
        lo, hi = s["low_eff"], s["high_eff"]
        for axis in ("x", "y"):
            v = g[axis].to_numpy()
            assert (v >= lo).all() and (v < hi).all()
            assert abs(v.mean() - (lo + hi) / 2) <= 4 * (hi - lo) / math.sqrt(12 * n)
            counts = np.histogram(v, bins=10, range=(lo, hi))[0]
            assert (abs(counts - n / 10) <= 4 * math.sqrt(0.09 * n) + 1).all()
    gau = synthetic.generate_gaussian(spark, small).toPandas()
    for sid, g in gau.groupby("spec_id"):
        s, n = specs[sid], len(g)
        var, shift = s["variance"], s["shift"]
        for axis in ("x", "y"):
            v = g[axis].to_numpy()
            assert abs(v.mean() - shift) <= 4 * math.sqrt(var / n)
            assert abs(v.var(ddof=1) - var) <= 4 * var * math.sqrt(2 / n)
            assert abs((abs(v - shift) <= math.sqrt(var)).mean() - 0.683) <= 0.05
    blobs = synthetic.generate_blobs(spark, small).toPandas()
    for (sid, c), g in blobs.groupby(["spec_id", "cluster"]):
        s = specs[sid]
        q, r = divmod(s["n_points"], s["centers_eff"])
        assert len(g) == q + (1 if c < r else 0)
        if len(g) >= 100:
            for axis, centre in (("x", "centre_x"), ("y", "centre_y")):
                off = g[axis] - g[centre]
                assert abs(off.mean()) <= 4 * s["std_eff"] / math.sqrt(len(g))
                assert abs(off.std(ddof=1) - s["std_eff"]) <= 0.1 * s["std_eff"]
    again = synthetic.generate_uniform(spark, small).toPandas()
    assert again.sort_values(["spec_id", "id"]).reset_index(drop=True).equals(
        uni.sort_values(["spec_id", "id"]).reset_index(drop=True)
    )


def test_method_choice_marks_one_setting_per_request(spark, small):
    from pointjoin.plans import tuning

    rows = tuning.choose_join_method(spark, small).collect()
    by_spec = defaultdict(list)
    for r in rows:
        by_spec[r.spec_id].append(r)
        assert r.est_comparisons >= 0 and r.est_copies >= 0
    _, valid = duck_rows(small, pairs.PAIR_COUNTS_SQL)
    assert set(by_spec) == {v[0] for v in valid}
    for rs in by_spec.values():
        assert len(rs) == 4 and sum(r.chosen for r in rs) == 1
        best = min(r.est_cost for r in rs)
        assert [r for r in rs if r.chosen][0].est_cost == best


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_sampled_kd_tree_splits_hold_their_bounds(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    first = cells.kd_splits_sampled(spark, folder).collect()
    again = cells.kd_splits_sampled(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    req = pairs.requests(spark, folder, lambda s: s["method"] == "kd")
    by_layer = clean_values(folder)
    from pointjoin.plans.joins import defining

    # A tree of depth 0 has no inner nodes and so no rows.
    assert {r.spec_id for r in first} == {s["spec_id"] for s in req.specs if int(s["depth"]) > 0}
    for s in req.specs:
        layer = s["layer_a"] if defining(req, s) == "a" else s["layer_b"]
        xy = np.array([(x, y) for _, x, y in by_layer[layer]], dtype=float).reshape(-1, 2)
        depth = int(s["depth"])
        rows = {r.node: r for r in first if r.spec_id == s["spec_id"]}
        assert sorted(rows) == list(range(1, 2**depth))
        splits = {k: r.split for k, r in rows.items()}
        for k, r in rows.items():
            level = k.bit_length() - 1
            assert r.level == level and r.axis == ("x" if level % 2 == 0 else "y")
        node = np.ones(len(xy), dtype=np.int64)
        for level in range(depth):
            v = xy[:, level % 2]
            for k in range(2**level, 2 ** (level + 1)):
                members = v[node == k]
                split = splits[k]
                if math.isinf(split):
                    assert split > 0
                    continue
                assert split in set(members.tolist())
                if len(members) >= 10_000:
                    rank = (members <= split).sum() / len(members)
                    assert 0.25 <= rank <= 0.75
            s_here = np.array([splits[k] for k in node])
            node = 2 * node + (v > s_here)


def test_large_nodes_are_split_like_small_ones(spark, monkeypatch):
    from pointjoin.operators import kd

    points = spark.range(3000).selectExpr("0 AS spec_id", "id AS pt_id", "cast(hash(id) % 50 AS double) AS x", "cast(id % 7 AS double) AS y")
    whole = kd.fit_splits(points, {0: 7}, exact=True)
    monkeypatch.setattr(kd, "SUBTREE_ROWS", 60)
    assert kd.fit_splits(points, {0: 7}, exact=True) == whole


def test_a_layer_that_fits_a_task_is_not_split_level_by_level(spark, monkeypatch):
    from pointjoin.operators import kd

    monkeypatch.setattr(kd, "select_rank", None)
    points = spark.range(300_000).selectExpr("0 AS spec_id", "id AS pt_id", "cast(id AS double) AS x", "cast(-id AS double) AS y")
    assert kd.fit_splits(points, {0: 2}, exact=True) == {0: [149_999.0, -75_000.0, -225_000.0]}


def test_trees_do_not_depend_on_the_number_of_tasks(spark):
    from pointjoin.operators.kd import fit_splits

    points = spark.range(5000).selectExpr("id % 2 AS spec_id", "id AS pt_id", "cast(hash(id) % 997 AS double) AS x", "cast(hash(id, 1) AS double) AS y")
    for exact in (True, False):
        trees = [fit_splits(points.repartition(n), {0: 4, 1: 2}, exact=exact, fraction={0: 0.3, 1: 0.9}) for n in (3, 7, 11)]
        assert trees[0] == trees[1] == trees[2]


def test_lower_median_of_long_tie_runs(spark):
    from pointjoin.operators.stats import lower_median

    rng = np.random.default_rng(7)
    groups = {
        "ties": [5.0] * 3000 + list(rng.normal(size=1500)) + list(rng.normal(loc=9, size=1500)),
        "one": [2.5],
        "two": [-0.0, 1.0],
        "spread": list(rng.uniform(-1, 1, size=4001)),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    got = {r.g: (r.n, r.v) for r in lower_median(spark.createDataFrame(rows, "g string, v double"), ["g"]).collect()}
    for g, vals in groups.items():
        s = sorted(vals)
        assert got[g] == (len(s), s[math.ceil(len(s) / 2) - 1])


@pytest.mark.parametrize("window_rows", [1_000_000, 5])
def test_rank_with_tiebreak_over_long_tie_runs(spark, monkeypatch, window_rows):
    from pointjoin.operators import stats

    # Small limits force several narrowing passes over the tied ids.
    monkeypatch.setattr(stats, "RANK_WINDOW_ROWS", window_rows)
    monkeypatch.setattr(stats, "RANK_BUCKETS", 4)
    rng = np.random.default_rng(11)
    ids = rng.choice(10**15, size=6000, replace=False)
    vals = np.concatenate([np.full(3000, 1.5), rng.normal(size=3000)])
    rows = [("hot" if i < 4000 else "cold", float(v), int(t)) for i, (v, t) in enumerate(zip(vals, ids))]
    rows += [("one", 0.0, -3), ("pair", 2.0, 9), ("pair", 2.0, -(2**62))]
    df = spark.createDataFrame(rows, "g string, v double, t long")
    for near in (1 / 3, 0.5, 2 / 3):
        rank = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(near)))
        got = {r.g: (r.n, r.v, r.t) for r in stats.select_rank(df, ["g"], "v", rank, near=near, tiebreak=["t"]).collect()}
        for g in {r[0] for r in rows}:
            s = sorted((v, t) for gg, v, t in rows if gg == g)
            k = max(1, math.ceil(len(s) * near))
            assert got[g] == (len(s), *s[k - 1])
