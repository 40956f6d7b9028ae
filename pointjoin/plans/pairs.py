"""Jobs built on the pairs of the distance-join requests.

Each job reads the archive folder, validates join_specs against the layer
catalogue, and runs all valid requests together as one salted cell join
(see `pointjoin.operators.join`).  Everything after the join is a grouped
aggregation keyed by (spec_id, point) or spec_id, which Spark combines
map-side, or a per-group top-k that Spark limits before the shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointjoin.functions.geometry import squared_distance
from pointjoin.operators.components import connected_components
from pointjoin.operators.clean import POINT_COLUMNS
from pointjoin.plans import joins as joinplans
from pointjoin.plans.hygiene import CLEAN_POINTS_CTE
from pointjoin.plans.specs import VALID_JOIN_SPECS_CTE
from pointjoin.sources.tables import read_table

PAIR_COLUMNS = joinplans.PAIR_COLUMNS
SWEEP_FACTORS = (0.5, 1.0, 2.0)
HISTOGRAM_BANDS = 10


def requests(spark: SparkSession, folder: str, where=None, payload: bool = False, sample: bool = False) -> joinplans.JoinRequests:
    """Valid join requests of the archive in `folder`, with their clean points."""
    return joinplans.load_requests(
        spark,
        read_table(spark, folder, "plane_points"),
        read_table(spark, folder, "join_specs"),
        read_table(spark, folder, "layers"),
        where=where,
        payload=payload,
        keep=True,
        sample=sample,
    )


def _with_d2(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("d2", squared_distance("a_x", "a_y", "b_x", "b_y"))


def distance_join_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs within eps of every valid grid-method request."""
    req = requests(spark, folder, lambda s: s["method"] == "grid")
    return joinplans.pairs(req).select(*PAIR_COLUMNS)


def distance_join_kd(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs within eps of every valid median-split request."""
    req = requests(spark, folder, lambda s: s["method"] == "kd")
    return joinplans.pairs(req).select(*PAIR_COLUMNS)


def distance_join_all(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs within eps of every valid request, each by its own method."""
    return joinplans.pairs(requests(spark, folder)).select(*PAIR_COLUMNS)


def distance_join_with_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of every valid request carrying all point columns of both sides.

    Points are paired by their ids; the other columns join the pairs found, so
    that notes are not copied to every cell in reach.
    """
    req = requests(spark, folder, payload=True)
    out = joinplans.pairs(req, columns=["pt_id", "layer"])
    for side in ("a", "b"):
        points = req.points.select(*[F.col(c).alias(f"{side}_{c}") for c in POINT_COLUMNS])
        out = out.join(points, [f"{side}_pt_id", f"{side}_layer"])
    return out.select(
        "spec_id", *[f"a_{c}" for c in POINT_COLUMNS], *[f"b_{c}" for c in POINT_COLUMNS]
    )


def self_join_unordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each unordered pair of different points once (a_pt_id < b_pt_id), for self-join requests."""
    req = requests(spark, folder, lambda s: s["layer_a"] == s["layer_b"])
    return joinplans.pairs(req).where(F.col("a_pt_id") < F.col("b_pt_id")).select(*PAIR_COLUMNS)


def distance_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """layer_a points with at least one partner within eps."""
    found, _ = joinplans.partners(requests(spark, folder), "left_semi")
    return found.select("spec_id", F.col("a_pt_id").alias("pt_id"), F.col("a_x").alias("x"), F.col("a_y").alias("y"))


def distance_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """layer_a points with no partner within eps."""
    alone, _ = joinplans.partners(requests(spark, folder), "left_anti")
    return alone.select("spec_id", F.col("a_pt_id").alias("pt_id"), F.col("a_x").alias("x"), F.col("a_y").alias("y"))


def neighbour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean layer_a point with its number of partners within eps (0 included)."""
    return joinplans.neighbour_counts(requests(spark, folder)).select("spec_id", "pt_id", "neighbours")


def eps_sweep_counts(spark: SparkSession, folder: str, factors=SWEEP_FACTORS) -> DataFrame:
    """Pair counts at several multiples of each request's radius.

    One join of weighted locations at the largest radius; each smaller
    radius is a conditional sum over those rows, so the sweep costs one join,
    not one per factor.
    """
    req = requests(spark, folder)
    top = max(factors)
    p = _with_d2(joinplans.location_pairs(req, eps_factor=top))
    eps = req.spec_table().select("spec_id", "eps")
    w = joinplans.pair_weight()
    counts = p.join(F.broadcast(eps), "spec_id").groupBy("spec_id").agg(
        *[
            F.sum(F.when(F.col("d2") <= (F.col("eps") * F.lit(f)) * (F.col("eps") * F.lit(f)), w)).alias(f"_c{i}")
            for i, f in enumerate(factors)
        ]
    )
    grid = eps.crossJoin(
        spark.createDataFrame([(i, float(f)) for i, f in enumerate(factors)], "_i int, factor double")
    )
    picked = F.element_at(F.array(*[F.col(f"_c{i}") for i in range(len(factors))]), F.col("_i") + 1)
    return grid.join(counts, "spec_id", "left").select(
        "spec_id",
        "factor",
        (F.col("factor") * F.col("eps")).alias("radius"),
        F.coalesce(picked, F.lit(0).cast("long")).alias("pair_count"),
    )


def pair_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per tenth of the radius, min(9, floor(10 d / eps)); band 0 when eps is 0."""
    req = requests(spark, folder)
    eps = req.spec_table().select("spec_id", "eps")
    p = _with_d2(joinplans.location_pairs(req)).join(F.broadcast(eps), "spec_id")
    n = HISTOGRAM_BANDS
    band = F.when(
        F.col("eps") > 0, F.least(F.lit(n - 1).cast("long"), F.floor(F.lit(float(n)) * F.sqrt("d2") / F.col("eps")))
    ).otherwise(F.lit(0).cast("long"))
    counts = p.groupBy("spec_id", band.cast("int").alias("band")).agg(F.sum(joinplans.pair_weight()).alias("pairs"))
    bands = eps.select("spec_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("band"))
    return bands.join(counts, ["spec_id", "band"], "left").select(
        "spec_id", "band", F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs")
    )


def nearest_within_eps(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest partner within eps of every layer_a point (ties to the smaller pt_id), or nulls."""
    near, keys = joinplans.partners(requests(spark, folder, sample=True), "left", points=True)
    nearest = F.min(F.when(F.col("b_pt_id").isNotNull(), F.struct("d2", "b_pt_id"))).alias("_m")
    return _with_d2(near).groupBy(*keys, "a_pt_id").agg(nearest).select(
        "spec_id", F.col("a_pt_id").alias("pt_id"), F.col("_m.b_pt_id").alias("nn_pt_id"), F.col("_m.d2").alias("nn_d2")
    )


def k_nearest_within_eps(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to k nearest partners within eps of every layer_a point, ranked by (d2, pt_id).

    A point's partners are ranked in the task that found them.
    """
    near, keys = joinplans.partners(requests(spark, folder), "inner", points=True, whole=True)
    w = Window.partitionBy(*keys, "a_pt_id").orderBy("d2", "b_pt_id")
    ranked = _with_d2(near).select(*keys, "a_pt_id", "b_pt_id", "d2").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= int(k)).select(
        "spec_id", F.col("a_pt_id").alias("pt_id"), "rank", "b_pt_id", "d2"
    )


def join_spec_report(spark: SparkSession, folder: str) -> DataFrame:
    """Input sizes, pair count and spread of neighbours per valid request."""
    req = requests(spark, folder)
    nc = joinplans.neighbour_counts(req)
    agg = nc.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("a_points"),
        F.sum("neighbours").alias("pairs"),
        F.count(F.when(F.col("neighbours") > 0, 1)).alias("a_matched"),
        F.max("neighbours").alias("max_neighbours"),
    )
    sizes = spark.createDataFrame(
        [
            (s["spec_id"], int((req.layer_stats(s, "b") or {}).get("n") or 0))
            for s in req.specs
        ],
        "spec_id long, b_points long",
    )
    z = F.lit(0).cast("long")
    return sizes.join(agg, "spec_id", "left").select(
        "spec_id",
        F.coalesce("a_points", z).alias("a_points"),
        "b_points",
        F.coalesce("pairs", z).cast("long").alias("pairs"),
        F.coalesce("a_matched", z).alias("a_matched"),
        F.coalesce("max_neighbours", z).alias("max_neighbours"),
        F.when(F.coalesce("a_points", z) > 0, F.col("pairs") / F.col("a_points")).alias("mean_neighbours"),
    )


def top_neighbour_points(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The `top` layer_a points with most partners per request (ties to the smaller pt_id)."""
    nc = joinplans.neighbour_counts(requests(spark, folder))
    w = Window.partitionBy("spec_id").orderBy(F.col("neighbours").desc(), F.col("pt_id"))
    return (
        nc.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(top))
        .select("spec_id", "rank", "pt_id", "neighbours")
    )


def pair_digest(pairs: DataFrame) -> DataFrame:
    """spec_id, pair count and 128-bit digest of each request's set of (a_pt_id, b_pt_id), in any order.

    Digests are combined map-side, so no pair is shuffled.
    """
    halves = [F.bit_xor(F.xxhash64(F.lit(k), "a_pt_id", "b_pt_id")) for k in (0, 1)]
    return pairs.groupBy("spec_id").agg(F.count(F.lit(1)).alias("pairs"), F.array(*halves).alias("digest"))


def method_agreement_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid request by both methods and compare the pair sets.

    Sets are compared by count and digest.  Only where these differ are both
    sets joined, to count the pairs that one method alone has found.
    """
    req = requests(spark, folder, sample=True)
    grid, kd = ({r["spec_id"]: r for r in pair_digest(joinplans.pairs(req, method=m)).collect()} for m in ("grid", "kd"))
    unlike = [s for s in req.specs if grid.get(s["spec_id"]) != kd.get(s["spec_id"])]
    alone = {r["spec_id"]: r for r in _found_by_one(replace(req, specs=unlike)).collect()} if unlike else {}
    rows = []
    for s in req.spec_ids:
        counts = [found[s]["pairs"] if s in found else 0 for found in (grid, kd)]
        rows.append((s, *counts, *([alone[s]["only_grid"], alone[s]["only_kd"]] if s in alone else [0, 0])))
    return spark.createDataFrame(rows, "spec_id long, grid_pairs long, kd_pairs long, only_grid long, only_kd long")


def _found_by_one(req: joinplans.JoinRequests) -> DataFrame:
    """Number of pairs of each request that only one of the methods finds."""
    keys = ["spec_id", "a_pt_id", "b_pt_id"]
    g = joinplans.pairs(req, method="grid").select(*keys, F.lit(1).alias("_g"))
    k = joinplans.pairs(req, method="kd").select(*keys, F.lit(1).alias("_k"))
    return g.join(k, keys, "full").groupBy("spec_id").agg(
        F.count(F.when(F.col("_k").isNull(), 1)).alias("only_grid"),
        F.count(F.when(F.col("_g").isNull(), 1)).alias("only_kd"),
    )


def approx_pair_count(
    spark: SparkSession, folder: str, target_sample: int = 200_000, min_fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Estimate each request's pair count from a sample of its layer_a points.

    Each layer_a point is kept with probability p (decided by hashing seed
    and pt_id) and joined against the whole of layer_b; the kept pairs
    divided by p estimate the total without bias.  p is chosen per request so
    that about `target_sample` points are kept, never below `min_fraction`;
    small layers are therefore counted exactly.
    """
    req = requests(spark, folder)
    fractions = {}
    for s in req.specs:
        n = int((req.layer_stats(s, "a") or {}).get("n") or 0)
        fractions[s["spec_id"]] = 1.0 if n <= target_sample else max(min_fraction, target_sample / n)
    p = joinplans.location_pairs(req, a_fraction=fractions, seed=seed)
    counts = p.groupBy("spec_id").agg(F.sum(joinplans.pair_weight()).alias("_kept"))
    frac = spark.createDataFrame([(k, v) for k, v in fractions.items()], "spec_id long, _p double")
    return frac.join(counts, "spec_id", "left").select(
        "spec_id", (F.coalesce(F.col("_kept"), F.lit(0)).cast("double") / F.col("_p")).alias("estimate")
    )


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair count of every valid request by its own method, the figure a run prints."""
    req = requests(spark, folder)
    return joinplans.pair_counts(req)


def eps_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of each self-join layer, linking points closer than eps.

    Components come from iterated star contractions over the link table
    (each round a grouped minimum and a join), so no group is ever gathered
    in one task; every point is labelled by its group's smallest pt_id.
    """
    req = requests(spark, folder, lambda s: s["layer_a"] == s["layer_b"])
    links = joinplans.pairs(req).where(F.col("a_pt_id") < F.col("b_pt_id"))
    edges = links.select("spec_id", F.col("a_pt_id").alias("u"), F.col("b_pt_id").alias("v"))
    nodes = req.side("a", ["pt_id", "layer", "x", "y"]).select("spec_id", F.col("pt_id").alias("node"))
    comp = connected_components(nodes, edges, key=["spec_id"])
    sizes = comp.groupBy("spec_id", "component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, ["spec_id", "component"]).select(
        "spec_id", F.col("node").alias("pt_id"), "component", "size"
    )


# Reference SQL (DuckDB): brute-force pairs with no cells, used by the tests
# to check the jobs above.
PAIRS_CTE = f"""{CLEAN_POINTS_CTE},
{VALID_JOIN_SPECS_CTE},
pairs AS (
  SELECT v.spec_id, v.method, v.eps, a.pt_id AS a_pt_id, a.x AS a_x, a.y AS a_y, b.pt_id AS b_pt_id, b.x AS b_x, b.y AS b_y,
    (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
  FROM valid v JOIN clean a ON a.layer = v.layer_a JOIN clean b ON b.layer = v.layer_b
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= v.eps * v.eps),
a_points AS (SELECT v.spec_id, a.pt_id, a.x, a.y FROM valid v JOIN clean a ON a.layer = v.layer_a)"""

_PAIR_SELECT = "SELECT spec_id, a_pt_id, a_x, a_y, b_pt_id, b_x, b_y FROM pairs"

DISTANCE_JOIN_GRID_SQL = f"WITH {PAIRS_CTE} {_PAIR_SELECT} WHERE method = 'grid'"
DISTANCE_JOIN_KD_SQL = f"WITH {PAIRS_CTE} {_PAIR_SELECT} WHERE method = 'kd'"
SELF_JOIN_UNORDERED_PAIRS_SQL = f"""WITH {PAIRS_CTE} {_PAIR_SELECT}
WHERE spec_id IN (SELECT spec_id FROM valid WHERE layer_a = layer_b) AND a_pt_id < b_pt_id"""

DISTANCE_JOIN_WITH_PAYLOAD_SQL = f"""WITH {PAIRS_CTE}
SELECT p.spec_id, a.pt_id AS a_pt_id, a.layer AS a_layer, a.x AS a_x, a.y AS a_y, a.note AS a_note,
  a.seen_at AS a_seen_at, a.loaded_at AS a_loaded_at, a.batch_id AS a_batch_id,
  b.pt_id AS b_pt_id, b.layer AS b_layer, b.x AS b_x, b.y AS b_y, b.note AS b_note,
  b.seen_at AS b_seen_at, b.loaded_at AS b_loaded_at, b.batch_id AS b_batch_id
FROM pairs p JOIN clean a ON a.pt_id = p.a_pt_id JOIN clean b ON b.pt_id = p.b_pt_id"""

DISTANCE_SEMI_JOIN_SQL = f"WITH {PAIRS_CTE} SELECT DISTINCT spec_id, a_pt_id AS pt_id, a_x AS x, a_y AS y FROM pairs"

DISTANCE_ANTI_JOIN_SQL = f"""WITH {PAIRS_CTE}
SELECT spec_id, pt_id, x, y FROM a_points p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.spec_id = p.spec_id AND q.a_pt_id = p.pt_id)"""

_NEIGHBOURS_CTE = f"""{PAIRS_CTE},
nc AS (SELECT p.spec_id, p.pt_id, count(q.b_pt_id) AS neighbours
  FROM a_points p LEFT JOIN pairs q ON q.spec_id = p.spec_id AND q.a_pt_id = p.pt_id GROUP BY p.spec_id, p.pt_id)"""

NEIGHBOUR_COUNTS_SQL = f"WITH {_NEIGHBOURS_CTE} SELECT spec_id, pt_id, neighbours FROM nc"

PAIR_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT v.spec_id, v.method AS method_norm, count(p.a_pt_id) AS pair_count
FROM valid v LEFT JOIN pairs p USING (spec_id) GROUP BY v.spec_id, v.method"""

EPS_SWEEP_COUNTS_SQL = f"""WITH {CLEAN_POINTS_CTE},
{VALID_JOIN_SPECS_CTE},
f AS (SELECT unnest([0.5, 1.0, 2.0]) AS factor),
d AS (SELECT v.spec_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
  FROM valid v JOIN clean a ON a.layer = v.layer_a JOIN clean b ON b.layer = v.layer_b
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= (v.eps * 2.0) * (v.eps * 2.0))
SELECT v.spec_id, f.factor, f.factor * v.eps AS radius,
  (SELECT count(*) FROM d WHERE d.spec_id = v.spec_id AND d.d2 <= (v.eps * f.factor) * (v.eps * f.factor)) AS pair_count
FROM valid v CROSS JOIN f"""

PAIR_DISTANCE_HISTOGRAM_SQL = f"""WITH {PAIRS_CTE},
bands AS (SELECT v.spec_id, b.band FROM valid v CROSS JOIN (SELECT range::INTEGER AS band FROM range(10)) b),
hist AS (SELECT spec_id, CASE WHEN eps > 0 THEN least(9, floor(10.0 * sqrt(d2) / eps))::INTEGER ELSE 0 END AS band,
  count(*) AS pairs FROM pairs GROUP BY ALL)
SELECT b.spec_id, b.band, coalesce(h.pairs, 0) AS pairs FROM bands b LEFT JOIN hist h USING (spec_id, band)"""

NEAREST_WITHIN_EPS_SQL = f"""WITH {PAIRS_CTE},
best AS (SELECT spec_id, a_pt_id, arg_min(b_pt_id, (d2, b_pt_id)) AS nn_pt_id, min(d2) AS nn_d2
  FROM pairs WHERE a_pt_id <> b_pt_id GROUP BY spec_id, a_pt_id)
SELECT p.spec_id, p.pt_id, b.nn_pt_id, b.nn_d2
FROM a_points p LEFT JOIN best b ON b.spec_id = p.spec_id AND b.a_pt_id = p.pt_id"""

K_NEAREST_WITHIN_EPS_SQL = f"""WITH {PAIRS_CTE}
SELECT spec_id, pt_id, rank, b_pt_id, d2 FROM (
  SELECT spec_id, a_pt_id AS pt_id, b_pt_id, d2,
    row_number() OVER (PARTITION BY spec_id, a_pt_id ORDER BY d2, b_pt_id)::INTEGER AS rank
  FROM pairs WHERE a_pt_id <> b_pt_id) WHERE rank <= 5"""

JOIN_SPEC_REPORT_SQL = f"""WITH {_NEIGHBOURS_CTE},
bsz AS (SELECT v.spec_id, count(b.pt_id) AS b_points FROM valid v LEFT JOIN clean b ON b.layer = v.layer_b GROUP BY v.spec_id),
agg AS (SELECT spec_id, count(*) AS a_points, sum(neighbours) AS pairs, count(*) FILTER (WHERE neighbours > 0) AS a_matched,
  max(neighbours) AS max_neighbours FROM nc GROUP BY spec_id)
SELECT s.spec_id, coalesce(a.a_points, 0) AS a_points, s.b_points, coalesce(a.pairs, 0)::BIGINT AS pairs,
  coalesce(a.a_matched, 0) AS a_matched, coalesce(a.max_neighbours, 0) AS max_neighbours,
  CASE WHEN coalesce(a.a_points, 0) > 0 THEN a.pairs / a.a_points END AS mean_neighbours
FROM bsz s LEFT JOIN agg a USING (spec_id)"""

TOP_NEIGHBOUR_POINTS_SQL = f"""WITH {_NEIGHBOURS_CTE}
SELECT spec_id, rank, pt_id, neighbours FROM (
  SELECT spec_id, pt_id, neighbours,
    row_number() OVER (PARTITION BY spec_id ORDER BY neighbours DESC, pt_id)::INTEGER AS rank FROM nc)
WHERE rank <= 10"""

METHOD_AGREEMENT_CHECK_SQL = f"""WITH {PAIRS_CTE}
SELECT v.spec_id, count(p.a_pt_id) AS grid_pairs, count(p.a_pt_id) AS kd_pairs, 0::BIGINT AS only_grid, 0::BIGINT AS only_kd
FROM valid v LEFT JOIN pairs p USING (spec_id) GROUP BY v.spec_id"""


EXPORT_PAIRS_CSV_SQL = f"WITH {PAIRS_CTE} SELECT spec_id, a_x, a_y, b_x, b_y FROM pairs"

PAIR_KEYS_SQL = f"WITH {PAIRS_CTE} SELECT spec_id, a_pt_id, b_pt_id FROM pairs"

SPEC_PAIR_COUNTS_SQL = f"""WITH {PAIRS_CTE}
SELECT v.spec_id, count(p.a_pt_id) AS pair_count FROM valid v LEFT JOIN pairs p USING (spec_id) GROUP BY v.spec_id"""

PAIR_MERGE_SQL = f"""WITH {PAIRS_CTE}
SELECT p.spec_id, p.a_pt_id, p.b_pt_id, greatest(a.batch_id, b.batch_id) AS first_batch
FROM pairs p JOIN clean a ON a.pt_id = p.a_pt_id JOIN clean b ON b.pt_id = p.b_pt_id"""
