"""Layer spread, the side that defines the cells, copies around cells, rejected lines, and joins that trim and split."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointjoin import distance_join
from pointjoin.operators.join import fine_width, may_match, number_copies, shared_extent, thin_width
from pointjoin.plans import cells, ingest, joins, pairs
from pointjoin.sources.tables import read_table
from tests.helpers import brute_pairs


@pytest.fixture(scope="module")
def clean(spark, small):
    """Clean points by layer: {layer: {pt_id: (x, y)}}."""
    found = defaultdict(dict)
    for r in read_table(spark, small, "plane_points").select("layer", "pt_id", "x", "y").collect():
        if None not in (r.x, r.y) and math.isfinite(r.x) and math.isfinite(r.y):
            found[r.layer][r.pt_id] = (r.x, r.y)
    return found


def _spread(points):
    if len(points) < 2:
        return None
    return sum(statistics.variance(axis) for axis in zip(*points.values(), strict=True))


def test_every_line_is_accepted_or_rejected_once(spark, small):
    lines = {(r.file_path, r.line_no): r.line_text for r in read_table(spark, small, "point_lines").collect()}
    accepted = [(r.file_path, r.line_no) for r in ingest.ingest_point_files(spark, small).select("file_path", "line_no").collect()]
    rejected = ingest.point_file_rejects(spark, small).collect()
    assert all(r.reason and r.line_text == lines[r.file_path, r.line_no] for r in rejected)
    assert sorted(accepted + [(r.file_path, r.line_no) for r in rejected]) == sorted(lines)


def test_points_out_of_reach_are_dropped_before_the_join(spark):
    a = [(float(i), 0.0) for i in range(100)]
    b = [(float(i), 1.0) for i in range(95, 300)]
    extent = shared_extent({"n": 100, "xmin": 0.0, "xmax": 99.0, "ymin": 0.0, "ymax": 0.0}, {"n": 205, "xmin": 95.0, "xmax": 299.0, "ymin": 1.0, "ymax": 1.0})
    left, right = (spark.createDataFrame(rows, "x double, y double") for rows in (a, b))
    assert left.where(may_match("x", "y", F.lit(1.0), *extent)).count() == 6  # 94 to 99
    assert distance_join(left, right, 1.0).count() == len(brute_pairs(a, b, 1.0)) == 5


def test_crowded_keys_are_split_without_losing_pairs(spark, small):
    req = pairs.requests(spark, small)
    want = {r.spec_id: r.pair_count for r in joins.pair_counts(req).collect() if r.pair_count}
    split = joins.pairs(req, hot_rows=20).groupBy("spec_id").count().collect()
    assert {r.spec_id: r["count"] for r in split} == want


def test_identical_rows_get_keys_of_their_own(spark):
    rows = spark.createDataFrame([(1.0, 2.0)] * 60 + [(None, 2.0)] * 2, "x double, y double")
    assert number_copies(rows).distinct().count() == 62
    assert distance_join(rows, rows, 0.5, hot_rows=10).count() == 3600


def test_neighbours_are_counted_where_the_join_found_them(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joins.neighbour_counts(pairs.requests(spark, small))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


def test_sub_cells_are_wide_where_points_lie_thinly():
    rng = np.random.default_rng(0)
    a, b = rng.random((2, 2000, 2)) * 100
    assert thin_width(0.001, a, b, 2000, 2000) > 100 * fine_width(0.001)
    assert thin_width(5.0, a, b, 2_000_000, 2_000_000) == fine_width(5.0)
    assert thin_width(0.0, a, b, 2000, 2000) == fine_width(0.0)


def test_notes_are_not_copied_to_cells(spark, small):
    plan = pairs.distance_join_with_payload(spark, small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    copied = [below for line, below in zip(plan, plan[1:], strict=False) if "Generate explode" in line]
    assert copied and not any("note" in rows for rows in copied)
