"""Jobs that write: resuming after a stop, refusing to overwrite; and plan shape."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pointjoin import distance_join
from pointjoin.operators import join
from pointjoin.operators.join import fine_width, in_hot_sample
from pointjoin.plans import cells, hygiene, ingest, joins, neighbourhoods, pairs, runs, synthetic
from pointjoin.plans.increments import merge_pairs
from pointjoin.sources.tables import read_table
from tests.helpers import assert_matches_sql, bag


def test_incremental_load_resumes_to_the_same_table(spark, small, out_dir):
    src = read_table(spark, small, "plane_points")
    one_go = os.path.join(out_dir, "one")
    ingest.incremental_load(src, one_go, batches_per_commit=200)
    stepped = os.path.join(out_dir, "stepped")
    made = ingest.incremental_load(src, stepped, batches_per_commit=200, stop_after=2)
    assert made == 2
    ingest.incremental_load(src, stepped, batches_per_commit=200)
    # Running again after completion changes nothing.
    assert ingest.incremental_load(src, stepped, batches_per_commit=200) == 0
    a = spark.read.parquet(f"{one_go}/data").drop("commit").collect()
    b = spark.read.parquet(f"{stepped}/data").drop("commit").collect()
    assert bag(a) == bag(b)
    assert len(b) == src.select("pt_id").distinct().count()


def test_pair_merge_resumes_to_the_same_pairs(spark, small, out_dir):
    merge_pairs(spark, small, out_dir, batches_per_commit=150, stop_after=1)
    merge_pairs(spark, small, out_dir, batches_per_commit=150)
    got = spark.read.parquet(f"{out_dir}/pairs/data").select("spec_id", "a_pt_id", "b_pt_id").collect()
    want = pairs.distance_join_all(spark, small).select("spec_id", "a_pt_id", "b_pt_id").collect()
    assert bag(got) == bag(want)


def test_pairs_with_new_points_copy_only_new_points(spark, small):
    req = pairs.requests(spark, small)
    parts = joins.new_pairs(req, req.points.where("pt_id % 3 = 0"), req.points.where("pt_id % 3 <> 0"))
    for part in parts:
        copied = part.b_points if part.copied == "b" else part.points
        assert copied.where("pt_id % 3 <> 0").isEmpty()
    got = [r for part in parts for r in joins.pairs(part).select(*joins.PAIR_COLUMNS).collect()]
    assert bag(got) == bag(joins.pairs(req).where("a_pt_id % 3 = 0 OR b_pt_id % 3 = 0").select(*joins.PAIR_COLUMNS).collect())


def test_joins_take_the_same_samples_from_stored_points(spark, small, monkeypatch):
    monkeypatch.setattr(joins, "SPOTS", 20)
    assert pairs.requests(spark, small, sample=True).sampled is None  # small layers need no count of hot keys
    monkeypatch.setattr(join, "DEFAULT_HOT_ROWS", 10)
    plain, apart = pairs.requests(spark, small), pairs.requests(spark, small, sample=True)
    assert apart.sampled.count() < plain.points.count() / 2
    assert {k: bag(v.tolist()) for k, v in apart.spots.items()} == {k: bag(v.tolist()) for k, v in plain.spots.items()}
    hot = in_hot_sample(F.xxhash64("pt_id"))
    assert bag(apart.sampled.where(hot).collect()) == bag(plain.points.where(hot).collect()) != []


def test_nearest_partners_count_hot_keys_on_the_sample(spark, small, monkeypatch):
    counted, hot_keys = [], join._hot_keys
    monkeypatch.setattr(join, "_hot_keys", lambda a, b, *rest: counted.extend([a, b]) or hot_keys(a, b, *rest))
    monkeypatch.setattr(join, "DEFAULT_HOT_ROWS", 10)
    got = pairs.nearest_within_eps(spark, small)
    assert all("sampled-points" in file for rows in counted for file in rows.inputFiles()) and len(counted) == 2
    assert_matches_sql(got, small, pairs.NEAREST_WITHIN_EPS_SQL)


def test_joins_find_the_tree_cell_of_a_point_once(spark, small):
    plan = joins.pairs(pairs.requests(spark, small), method="kd")._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan and "isnotnull((aggregate(" not in plan


def test_pair_merge_widens_cells_where_points_lie_thinly(spark, small, out_dir, monkeypatch):
    made, param_table = [], joins.param_table
    monkeypatch.setattr(joins, "param_table", lambda req: made.append(param_table(req)) or made[-1])
    merge_pairs(spark, small, out_dir)
    assert any(r["g"] > fine_width(r["eps"]) for table in made for r in table.collect())


def test_run_join_specs_skips_finished_requests(spark, small, out_dir):
    first = {r.spec_id: r.pair_count for r in runs.run_join_specs(spark, small, out_dir).collect()}
    runs_before = os.listdir(f"{out_dir}/runs")
    again = {r.spec_id: r.pair_count for r in runs.run_join_specs(spark, small, out_dir).collect()}
    assert first == again and os.listdir(f"{out_dir}/runs") == runs_before


def test_exports_refuse_an_existing_folder(spark, small, out_dir):
    ingest.export_layer_csv(spark, small, out_dir + "/layers")
    with pytest.raises(AnalysisException):
        ingest.export_layer_csv(spark, small, out_dir + "/layers")


def test_generated_files_read_back_exactly(spark, small, out_dir):
    report = synthetic.run_gen_specs(spark, small, out_dir).collect()
    specs = {s["spec_id"]: s for s in synthetic.valid_gen_specs(spark, small)}
    assert {r.spec_id: r.rows_written for r in report} == {k: s["n_points"] for k, s in specs.items()}
    some = sorted(specs)[0]
    back = spark.read.schema("x double, y double").csv(f"{out_dir}/spec={some}").collect()
    made = synthetic.generate(spark, specs[some]).select("x", "y").collect()
    assert bag(back) == bag(made)
    # A rerun keeps the finished folders.
    assert {r.spec_id: r.rows_written for r in synthetic.run_gen_specs(spark, small, out_dir).collect()} == {
        r.spec_id: r.rows_written for r in report
    }


def test_resume_with_only_a_request_without_pairs_left(spark, small, out_dir):
    first = {r.spec_id: r.pair_count for r in runs.run_join_specs(spark, small, out_dir).collect()}
    empty = min(k for k, n in first.items() if n == 0)
    done = f"{out_dir}/_done"
    mark = next(name for name in os.listdir(done) if name.startswith(f"{empty}@"))
    assert os.path.isdir(f"{out_dir}/runs/{mark.split('@')[1]}/spec_id={empty}")
    os.remove(f"{done}/{mark}")
    for _ in range(2):
        assert {r.spec_id: r.pair_count for r in runs.run_join_specs(spark, small, out_dir).collect()} == first


def test_every_request_gets_a_folder_of_pairs(spark, small, out_dir):
    runs.export_pairs_csv(spark, small, f"{out_dir}/csv")
    valid = {s["spec_id"] for s in pairs.requests(spark, small).specs}
    assert {int(d.split("=")[1]) for d in os.listdir(f"{out_dir}/csv") if d.startswith("spec_id=")} == valid


def test_generated_points_never_replace_a_foreign_folder(spark, small, out_dir):
    spec = min(synthetic.valid_gen_specs(spark, small), key=lambda s: s["spec_id"])
    target = f"{out_dir}/spec={spec['spec_id']}"
    os.makedirs(target)
    with open(f"{target}/mine.txt", "w") as file:
        file.write("keep")
    with pytest.raises(FileExistsError):
        synthetic.run_gen_specs(spark, small, out_dir)
    assert open(f"{target}/mine.txt").read() == "keep"


def test_clean_points_are_written_by_layer_beside_their_quarantine(spark, small, out_dir):
    clean = hygiene.clean_points(spark, small, out_dir)
    assert {d.split("=")[1] for d in os.listdir(f"{out_dir}/points") if "=" in d} == {r.layer for r in clean.select("layer").distinct().collect()}
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == hygiene.points_quarantine(spark, small).count()


def test_one_far_point_does_not_widen_the_join_cells(spark):
    from pointjoin.operators.join import grid_param_row, keyed

    a = spark.range(4000).selectExpr("id", "cast(id AS double) / 4000 AS x", "cast(id * 7 % 4000 AS double) / 4000 AS y")
    far = a.unionByName(spark.createDataFrame([(9999, 1e12, -1e12)], "id long, x double, y double"))
    assert distance_join(far, far, 0.001).count() == distance_join(a, a, 0.001).count() + 1
    assert distance_join(far, far, 0.0).count() == 4001
    row = grid_param_row(0, 0.001, {"n": 1, "xmin": 0.0, "xmax": 1e12, "ymin": -1e12, "ymax": 1.0}, None)
    side = far.selectExpr("0L AS spec_id", "x", "y", "id AS _hid")
    assert keyed(side, row, "a").groupBy("_cell", "_gx", "_gy").count().agg({"count": "max"}).first()[0] < 20


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_plan_has_no_cross_product_or_python(spark):
    a = spark.range(100).selectExpr("id", "cast(id as double) as x", "cast(id % 7 as double) as y")
    for method in ("grid", "kd"):
        plan = _plan(distance_join(a, a, 1.5, method=method))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_splitting_crowded_cells_moves_no_copy_twice(spark):
    a = spark.range(100).selectExpr("id", "cast(id as double) as x", "cast(id % 7 as double) as y")
    plan = _plan(distance_join(a, a, 1.5, id_col="id", hot_rows=10))
    assert plan.count("SortMergeJoin") - plan.count("FullOuter") <= 1


def test_methods_that_agree_are_compared_without_joining_their_pairs(spark, small):
    assert "FullOuter" not in _plan(pairs.method_agreement_check(spark, small))


def test_pairs_that_one_method_misses_are_counted(spark, small, monkeypatch):
    find = pairs.joinplans.pairs
    spec = next(s["spec_id"] for s in pairs.requests(spark, small).specs if s["layer_a"] == s["layer_b"])

    def forgetful(req, method=None, **kw):
        found = find(req, method=method, **kw)
        return found.where(f"spec_id <> {spec} OR a_pt_id <> b_pt_id") if method == "kd" else found

    monkeypatch.setattr(pairs.joinplans, "pairs", forgetful)
    got = {r.spec_id: r for r in pairs.method_agreement_check(spark, small).collect()}
    missed = got[spec].grid_pairs - got[spec].kd_pairs
    assert missed > 0
    assert {k: (r.only_grid, r.only_kd) for k, r in got.items()} == {k: (missed if k == spec else 0, 0) for k in got}


def test_a_backlog_is_merged_in_growing_commits():
    ranges = ingest._commit_ranges([(k, 10) for k in range(1000)], 20, None, 0)
    assert ranges[0] == (0, 1) and len(ranges) < 12
    assert [k for first, last in ranges for k in range(first, last + 1)] == list(range(1000))


def test_archive_join_reads_only_needed_columns(spark, small):
    plan = _plan(pairs.distance_join_grid(spark, small))
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True


@pytest.fixture(scope="module")
def nothing_delivered(spark, small, tmp_path_factory):
    """The archive with its requests, but without points and point files."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("plane_points", "point_lines", "join_specs", "layers"):
        table = read_table(spark, small, name)
        (table.limit(0) if name.startswith("p") else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    ingest.ingest_point_files, ingest.incremental_point_load, cells.cluster_points_by_cell,
    neighbourhoods.density_clusters, neighbourhoods.thin_layer, neighbourhoods.match_layers,
    
])
def test_empty_point_tables_give_empty_results(spark, nothing_delivered, job):
    assert job(spark, nothing_delivered).collect() == []
