"""Jobs that read structure from which points of a layer lie near each other.

All of them start from one distance join of locations (see
`pointjoin.operators.locations`), which is stored and then read by every
later step.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pointjoin.functions.geometry import squared_distance
from pointjoin.operators.components import connected_components
from pointjoin.operators.join import pair_rows
from pointjoin.operators.locations import merge_locations, number_rows, tell_points
from pointjoin.operators.relabel import TOLERANCE, highest_scores, score
from pointjoin.plans import joins as joinplans
from pointjoin.plans.pairs import PAIRS_CTE, requests
from pointjoin.sources.shared import stored


def side_points(req: joinplans.JoinRequests, which: str) -> DataFrame:
    return req.side(which, ["pt_id", "layer", "x", "y"]).select("spec_id", "pt_id", "x", "y")


def near_locations(req: joinplans.JoinRequests, a: DataFrame, b: DataFrame) -> DataFrame:
    """(spec_id, u, v, d2, u_weight, v_weight) for the locations u of `a` and v of `b` within each request's radius."""

    def rows(spots: DataFrame) -> DataFrame:
        return spots.select("spec_id", "x", "y", F.xxhash64("node").alias("_hid"), "node", "weight")

    columns = ["x", "y", "node", "weight"]
    near = pair_rows(rows(a), rows(b), joinplans.param_table(req, "grid"), columns, columns, methods=["grid"])
    return near.select(
        "spec_id", F.col("a_node").alias("u"), F.col("b_node").alias("v"),
        squared_distance("a_x", "a_y", "b_x", "b_y").alias("d2"), F.col("a_weight").alias("u_weight"), F.col("b_weight").alias("v_weight"),
    )


def _self_joins(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Points, locations and near locations of every request that joins a layer with itself."""
    req = requests(spark, folder, lambda s: s["layer_a"] == s["layer_b"])
    points = stored(side_points(req, "a"), "points")
    spots = stored(merge_locations(points, ["spec_id"]), "locations")
    return points, spots, stored(near_locations(req, spots, spots), "near")


def density_clusters(spark: SparkSession, folder: str, min_points: int = 4) -> DataFrame:
    """Dense clusters and noise in each self-joined layer (DBSCAN).

    A point with at least `min_points` points within the radius, itself
    included, is 'core'.  Chains of core points form clusters, named by their
    smallest core pt_id.  Another point near a core one is 'border' and goes to
    the smallest-named cluster in reach; the rest is 'noise'.
    """
    points, spots, near = _self_joins(spark, folder)
    core = near.groupBy("spec_id", "u").agg(F.sum("v_weight").alias("around")).where(F.col("around") >= min_points)
    core = stored(core.select("spec_id", F.col("u").alias("node")), "core")
    to_core = stored(near.select("spec_id", "u", F.col("v").alias("node")).join(core, ["spec_id", "node"]), "near-core")
    from_core = core.select("spec_id", F.col("node").alias("u"))
    links = to_core.join(from_core, ["spec_id", "u"]).where("u < node").select("spec_id", "u", F.col("node").alias("v"))
    clusters = stored(connected_components(core, links, key=["spec_id"]), "clusters")
    border = (
        to_core.join(from_core, ["spec_id", "u"], "left_anti").join(clusters, ["spec_id", "node"])
        .groupBy("spec_id", F.col("u").alias("node")).agg(F.min("component").alias("nearby"))
    )
    role = F.when(F.col("component").isNotNull(), "core").when(F.col("nearby").isNotNull(), "border").otherwise("noise")
    located = (
        spots.join(clusters, ["spec_id", "node"], "left").join(border, ["spec_id", "node"], "left")
        .select("spec_id", "x", "y", role.alias("role"), F.coalesce("component", "nearby").alias("cluster"))
    )
    return tell_points(points, located, ["spec_id"]).select("spec_id", "pt_id", "role", "cluster")


def spaced_out(near: DataFrame) -> DataFrame:
    """(spec_id, u): the locations to drop so that no two near ones are left and every dropped one is near one that stays.

    In each round a location stays if a hash puts it before all its undecided
    neighbours, which are then dropped.  The number of rounds grows with the
    logarithm of the table.
    """
    order = [F.struct(F.xxhash64(c), F.col(c)) for c in ("u", "v")]
    open_pairs = stored(near.where("u <> v").select("spec_id", "u", "v"), "undecided")
    dropped = open_pairs.select("spec_id", "u").limit(0)
    while not open_pairs.isEmpty():
        first = open_pairs.groupBy("spec_id", "u").agg(F.min(order[1]).alias("rival")).where(order[0] < F.col("rival"))
        out = open_pairs.join(first.select("spec_id", F.col("u").alias("v")), ["spec_id", "v"]).select("spec_id", "u").distinct()
        out = stored(out, "dropped")
        dropped = dropped.unionByName(out)
        rest = open_pairs.join(out, ["spec_id", "u"], "left_anti").join(out.withColumnRenamed("u", "v"), ["spec_id", "v"], "left_anti")
        open_pairs = stored(rest.select("spec_id", "u", "v"), "undecided")
    return dropped


def thin_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Thin each self-joined layer to points farther apart than the radius, and name the kept point nearest to each point.

    Which points stay depends on their ids and places alone.
    """
    points, spots, near = _self_joins(spark, folder)
    dropped = spaced_out(near)
    to_kept = near.join(dropped.withColumnRenamed("u", "v"), ["spec_id", "v"], "left_anti")
    keeper = to_kept.groupBy("spec_id", F.col("u").alias("node")).agg(F.min(F.struct("d2", "v")).alias("nearest"))
    located = spots.join(keeper, ["spec_id", "node"]).select("spec_id", "x", "y", F.col("nearest.v").alias("keeper"))
    return tell_points(points, located, ["spec_id"]).select("spec_id", "pt_id", "keeper")


def _numbered(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points with their location's node and their place there by pt_id, and the locations."""
    spots = stored(merge_locations(points, ["spec_id"]), "locations")
    at_node = tell_points(points, spots.drop("weight"), ["spec_id"]).select("spec_id", "node", "pt_id")
    return stored(number_rows(at_node, ["spec_id", "node"], ["pt_id"]), "numbered"), spots


def closest_first(near: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Match points one to one by going through all pairs by distance, ties by both ids.

    `near` has the pairs of near locations, `a` and `b` the numbered points of
    each side's crowded ones, others may be missing.  A pair that comes before all others of both its ends is matched at
    once, whatever happens elsewhere, so each round settles all such pairs.
    Points of one location are taken in the order of their ids; two locations
    without rivals at their distance are matched as a whole.  Returns
    (spec_id, u, v, d2, a_nth, b_nth) for every match.
    """
    waiting = near.select(
        "spec_id", "u", "v", "d2", F.col("u").alias("a_id"), F.col("v").alias("b_id"), F.col("u_weight").alias("a_left"),
        F.col("v_weight").alias("b_left"), F.lit(0).cast("long").alias("a_nth"), F.lit(0).cast("long").alias("b_nth"),
    )
    waiting, matched = stored(waiting, "waiting"), None
    crowd = {"u": a.where("n > 1"), "v": b.where("n > 1")}
    while not waiting.isEmpty():
        u, v = W.partitionBy("spec_id", "u"), W.partitionBy("spec_id", "v")
        ranked = waiting.withColumns({
            "best_b": F.min(F.struct("d2", "b_id")).over(u), "rivals_b": F.count(F.lit(1)).over(W.partitionBy("spec_id", "u", "d2")),
        }).withColumns({
            "best_a": F.min(F.struct("d2", "a_id")).over(v), "rivals_a": F.count(F.lit(1)).over(W.partitionBy("spec_id", "v", "d2")),
        })
        first = (F.col("best_b") == F.struct("d2", "b_id")) & (F.col("best_a") == F.struct("d2", "a_id"))
        alone = (F.col("rivals_a") == 1) & (F.col("rivals_b") == 1)
        taken = ranked.where(first).withColumn("taken", F.when(alone, F.least("a_left", "b_left")).otherwise(F.lit(1)))
        taken = stored(taken.select(*waiting.columns, "taken"), "taken")
        matched = taken if matched is None else matched.unionByName(taken)
        for end, side in (("u", "a"), ("v", "b")):
            # What is left of the locations that lost points, and the smallest id there.
            after = taken.select(
                "spec_id", end, (F.col(f"{side}_left") - F.col("taken")).alias("left"), (F.col(f"{side}_nth") + F.col("taken")).alias("nth")
            )
            ids = crowd[end].select("spec_id", F.col("node").alias(end), "nth", F.col("pt_id").alias("id"))
            after = after.join(ids, ["spec_id", end, "nth"], "left")
            waiting = waiting.join(after, ["spec_id", end], "left").where(F.col("left").isNull() | (F.col("left") > 0)).withColumns({
                f"{side}_left": F.coalesce("left", f"{side}_left"), f"{side}_nth": F.coalesce("nth", f"{side}_nth"), f"{side}_id": F.coalesce("id", f"{side}_id"),
            }).drop("left", "nth", "id")
        waiting = stored(waiting.select(*taken.drop("taken").columns), "waiting")
    if matched is None:
        return waiting.select("spec_id", "u", "v", "d2", "a_nth", "b_nth")
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1))
    return matched.select("spec_id", "u", "v", "d2", "a_nth", "b_nth", step.alias("step")).select(
        "spec_id", "u", "v", "d2", (F.col("a_nth") + F.col("step")).alias("a_nth"), (F.col("b_nth") + F.col("step")).alias("b_nth")
    )


def crowds_in_reach(points: DataFrame, spots: DataFrame, near: DataFrame, end: str) -> DataFrame:
    """(spec_id, pt_id, x, y): the points of locations that hold several and are the `end` ('u' or 'v') of a near pair."""
    met = near.where(F.col(f"{end}_weight") > 1).select("spec_id", F.col(end).alias("node")).distinct()
    crowds = stored(spots.where("weight > 1").join(met, ["spec_id", "node"]).select("spec_id", "layer", "x", "y"), "crowds")
    return stored(points.join(crowds, ["layer", "x", "y"]).select("spec_id", "pt_id", "x", "y"), "crowded")


def match_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Match the points of two layers one to one, closest first, within each request's radius.

    One row per point of either layer; a point without a partner has nulls.
    Locations are merged once for each layer, and only the points of crowded
    ones in reach of the other layer are numbered.
    """
    req = requests(spark, folder, lambda s: s["layer_a"] != s["layer_b"])
    located = replace(req, points=stored(merge_locations(req.points, ["layer"]), "locations"))
    spots = [joinplans.near_other_layer(req, located.side(which), 1.0) for which in ("a", "b")]
    near = stored(near_locations(req, *spots), "near")
    crowds = [_numbered(crowds_in_reach(req.points, s, near, end))[0] for s, end in zip(spots, "uv", strict=True)]
    found = closest_first(near, *crowds)
    for points, end, side in zip(crowds, "uv", "ab", strict=True):
        ids = points.select("spec_id", F.col("node").alias(end), F.col("nth").alias(f"{side}_nth"), "pt_id")
        # A location is named by its smallest pt_id, which is the only one where no crowd is.
        found = found.join(ids, ["spec_id", end, f"{side}_nth"], "left").withColumn(f"{side}_id", F.coalesce("pt_id", end)).drop("pt_id")
    found = stored(found.select("spec_id", "a_id", "b_id", "d2"), "matches")

    def report(side: str, other: str) -> DataFrame:
        partners = found.select("spec_id", F.col(f"{side}_id").alias("pt_id"), F.col(f"{other}_id").alias("partner"), "d2")
        points = req.side(side, ["pt_id", "layer"]).select("spec_id", "pt_id")
        return points.join(partners, ["spec_id", "pt_id"], "left").select("spec_id", "pt_id", F.lit(side).alias("side"), "partner", "d2")

    return report("a", "b").unionByName(report("b", "a"))


def layer_offset(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """The shift between the two layers of each request that brings most points together.

    Layer b is shifted by i and j radii, up to `steps` either way, and the
    pairs within the radius are counted.  All shifts are counted in one join:
    each pair of locations near enough for any of them adds to the few shifts
    that bring it together.  Ties go to the shorter shift, then the smaller i
    and j; without any pair the result is 0.
    """
    req = requests(spark, folder, lambda s: s["layer_a"] != s["layer_b"] and s["eps"] > 0)

    def rows(which: str) -> DataFrame:
        spots = merge_locations(side_points(req, which), ["spec_id"])
        return spots.select("spec_id", "x", "y", F.xxhash64("node").alias("_hid"), "weight", F.col("x").alias("at_x"), F.col("y").alias("at_y"))

    columns = ["weight", "at_x", "at_y"]
    reach = (steps + 1) * 2**0.5 * (1 + 1e-9)  # radii from the middle of the tried shifts to their farthest corner
    near = pair_rows(rows("a"), rows("b"), joinplans.param_table(req, "grid", eps_factor=reach), columns, columns, methods=["grid"])
    near = near.join(F.broadcast(req.spec_table().select("spec_id", "eps")), "spec_id")
    eps, shifts = F.col("eps"), {}
    for name, c in (("i", "x"), ("j", "y")):
        about = F.floor((F.col(f"a_at_{c}") - F.col(f"b_at_{c}")) / eps)
        first, last = F.greatest(about - 1, F.lit(-steps)), F.least(about + 2, F.lit(steps))
        shifts[name] = F.when(first <= last, F.sequence(first, last))
    near = near.withColumn("i", F.explode(shifts["i"])).withColumn("j", F.explode(shifts["j"]))
    dx, dy = (F.col(f"a_at_{c}") - F.col(f"b_at_{c}") - F.col(k) * eps for c, k in (("x", "i"), ("y", "j")))
    together = near.where(dx * dx + dy * dy <= eps * eps).groupBy("spec_id", "i", "j").agg(F.sum(F.col("a_weight") * F.col("b_weight")).alias("pairs"))
    length = F.col("i") * F.col("i") + F.col("j") * F.col("j")
    best = F.min(F.struct((-F.col("pairs")).alias("pairs"), length.alias("length"), "i", "j")).alias("best")
    found = together.groupBy("spec_id").agg(best, F.max(F.when(length == 0, F.col("pairs"))).alias("unshifted"))
    return req.spec_table().select("spec_id").join(found, "spec_id", "left").select(
        "spec_id", *[F.coalesce(F.col(f"best.{k}"), F.lit(0)).cast("int").alias(k) for k in "ij"],
        F.coalesce(-F.col("best.pairs"), F.lit(0)).cast("long").alias("pairs"), F.coalesce("unshifted", F.lit(0)).cast("long").alias("unshifted_pairs"),
    )


def hot_spots(spark: SparkSession, folder: str, side: float = 8.0, seed: int = 0) -> DataFrame:
    """Squares where one layer has more points than another leads one to expect, with their significance.

    For each requested pair of different layers, the points of both are counted
    in squares.  `score` tells how far layer_a exceeds its share of a square's
    points, and `p_value` how often the best square of the whole map would
    score as high if the points were dealt to the two layers at random.
    """
    req = requests(spark, folder, lambda s: s["layer_a"] != s["layer_b"])
    pairs = sorted({(s["layer_a"], s["layer_b"]) for s in req.specs})
    maps = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "map long, layer_a string, layer_b string")
    counts = stored(
        req.points.groupBy("layer", F.floor(F.col("x") / side).alias("gx"), F.floor(F.col("y") / side).alias("gy")).agg(F.count(F.lit(1)).alias("points")),
        "squares",
    )
    sides = [
        counts.join(F.broadcast(maps.select("map", F.col(f"layer_{which}").alias("layer"))), "layer")
        .select("map", "gx", "gy", "points", (F.col("points") * labelled).alias("a_points"))
        for which, labelled in (("a", 1), ("b", 0))
    ]
    squares = sides[0].unionByName(sides[1]).groupBy("map", "gx", "gy").agg(F.sum("a_points").alias("a_points"), F.sum("points").alias("points"))
    totals = squares.groupBy("map").agg(F.sum("a_points").alias("all_labelled"), F.sum("points").alias("everything"))
    squares = stored(squares.join(F.broadcast(totals.where("0 < all_labelled AND all_labelled < everything")), "map"), "maps")
    numbers = [F.col(c).cast("double") for c in ("a_points", "points", "all_labelled", "everything")]
    scored = squares.withColumn("score", score(*numbers)).join(F.broadcast(highest_scores(squares, seed)), "map").join(F.broadcast(maps), "map")
    reached = F.size(F.filter("highest", lambda best: best >= F.col("score") - TOLERANCE))
    # The map as it is counts as one of the possible ones.
    return scored.select("layer_a", "layer_b", "gx", "gy", "a_points", "points", "score", ((reached + 1) / (F.size("highest") + 1)).alias("p_value"))


def timely_pairs(a: DataFrame, b: DataFrame, window: int) -> DataFrame:
    """(spec_id, timely): pairs of rows (spec_id, at) of `a` and `b` at most `window` apart, without listing them.

    Each row of `a` asks how many rows of `b` lie before the end of its window
    and how many before the start.  Questions and rows are sorted by time over
    all tasks, so that running counts answer them, however many times are equal.
    """
    events = b.select("spec_id", "at", F.lit(0).alias("asks"))
    for edge, sign in ((window, 1), (-window - 1, -1)):
        events = events.unionByName(a.select("spec_id", (F.col("at") + F.lit(edge)).alias("at"), F.lit(sign).alias("asks")))
    row, order = (F.col("asks") == 0).cast("long"), ["at", F.abs("asks")]  # rows come before the questions of their time
    dealt = stored(events.repartitionByRange("spec_id", *order).withColumn("part", F.spark_partition_id()), "times")
    parts = dealt.groupBy("spec_id", "part").agg(F.sum(row).alias("held"))  # a row for each request and task
    earlier = F.coalesce(F.sum("held").over(W.partitionBy("spec_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    here = F.sum(row).over(W.partitionBy("spec_id", "part").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    counted = dealt.withColumn("here", here).join(F.broadcast(parts.select("spec_id", "part", earlier.alias("earlier"))), ["spec_id", "part"])
    return counted.groupBy("spec_id").agg(F.sum(F.col("asks") * (F.col("here") + F.col("earlier"))).alias("timely"))


def space_time_clustering(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Whether points near each other were also seen at nearly the same time (Knox test), for each request.

    `ratio` compares the share of timely pairs among near ones with that among
    all pairs; near 1, space and time are unrelated.  Points without a time of
    observation are left out.  Requests for the same two layers share one count
    of timely pairs, which depends on neither the radius nor the order of the layers.
    """
    req = requests(spark, folder, payload=True)
    window = hours * 3_600_000_000
    at = F.unix_micros(F.col("seen_at").cast("timestamp")).alias("at")
    seen = stored(req.points.where(F.col("seen_at").isNotNull()).select("pt_id", "layer", "x", "y", at), "seen")
    near = joinplans.pairs(replace(req, points=seen), "grid", columns=["pt_id", "at"]).where("a_pt_id <> b_pt_id")
    near = near.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("near_pairs"), F.count_if(F.abs(F.col("a_at") - F.col("b_at")) <= window).alias("both_pairs")
    )
    both = {s["spec_id"]: tuple(sorted((s["layer_a"], s["layer_b"]))) for s in req.specs}
    numbers = {pair: k for k, pair in enumerate(sorted(set(both.values())))}
    table = spark.createDataFrame([(k, *pair) for pair, k in numbers.items()], "spec_id long, first string, second string")
    sides = [seen.join(F.broadcast(table.select("spec_id", F.col(c).alias("layer"))), "layer").select("spec_id", "at") for c in ("first", "second")]
    timely = timely_pairs(*sides, window).withColumnRenamed("spec_id", "pair")
    pairs = spark.createDataFrame([(k, numbers[pair]) for k, pair in both.items()], "spec_id long, pair long")
    found = req.spec_table().join(pairs, "spec_id").join(timely, "pair", "left").join(near, "spec_id", "left")
    for side in ("a", "b"):
        found = found.join(seen.groupBy(F.col("layer").alias(f"layer_{side}")).agg(F.count(F.lit(1)).alias(f"in_{side}")), f"layer_{side}", "left")
    found = found.fillna(0, ["in_a", "in_b", "timely", "near_pairs", "both_pairs"])
    itself = F.when(F.col("layer_a") == F.col("layer_b"), F.col("in_a")).otherwise(0)
    found = found.select(
        "spec_id", (F.col("in_a") * F.col("in_b") - itself).alias("all_pairs"), "near_pairs", (F.col("timely") - itself).alias("timely_pairs"), "both_pairs"
    )
    ratio = (F.col("both_pairs") / F.col("near_pairs")) / (F.col("timely_pairs") / F.col("all_pairs"))
    return found.withColumn("ratio", F.when((F.col("near_pairs") > 0) & (F.col("timely_pairs") > 0), ratio))


# Reference SQL (DuckDB): all pairs, one by one.
SPACE_TIME_CLUSTERING_SQL = f"""WITH {PAIRS_CTE},
seen AS (SELECT * FROM clean WHERE seen_at IS NOT NULL),
tested AS (SELECT v.spec_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= v.eps * v.eps AS near,
    abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 86400000000 AS timely
  FROM valid v JOIN seen a ON a.layer = v.layer_a JOIN seen b ON b.layer = v.layer_b AND a.pt_id <> b.pt_id),
counted AS (SELECT spec_id, count(*) AS all_pairs, count_if(near) AS near_pairs, count_if(timely) AS timely_pairs, count_if(near AND timely) AS both_pairs
  FROM tested GROUP BY spec_id)
SELECT v.spec_id, coalesce(all_pairs, 0)::BIGINT AS all_pairs, coalesce(near_pairs, 0)::BIGINT AS near_pairs, coalesce(timely_pairs, 0)::BIGINT AS timely_pairs,
  coalesce(both_pairs, 0)::BIGINT AS both_pairs,
  CASE WHEN near_pairs > 0 AND timely_pairs > 0 THEN (both_pairs / near_pairs) / (timely_pairs / all_pairs) END AS ratio
FROM valid v LEFT JOIN counted USING (spec_id)"""

# Reference SQL (DuckDB): every shift counted by itself.
LAYER_OFFSET_SQL = f"""WITH {PAIRS_CTE},
asked AS (SELECT * FROM valid WHERE layer_a <> layer_b AND eps > 0),
steps AS (SELECT range::INTEGER AS k FROM range(-5, 6)),
shifts AS (SELECT p.k AS i, q.k AS j FROM steps p CROSS JOIN steps q),
counted AS (SELECT v.spec_id, i, j, count(*) AS pairs FROM asked v CROSS JOIN shifts
  JOIN clean a ON a.layer = v.layer_a JOIN clean b ON b.layer = v.layer_b
    AND (a.x - b.x - i * v.eps) * (a.x - b.x - i * v.eps) + (a.y - b.y - j * v.eps) * (a.y - b.y - j * v.eps) <= v.eps * v.eps
  GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY spec_id ORDER BY pairs DESC, i * i + j * j, i, j) AS place FROM counted)
SELECT v.spec_id, coalesce(r.i, 0) AS i, coalesce(r.j, 0) AS j, coalesce(r.pairs, 0) AS pairs, coalesce(c.pairs, 0) AS unshifted_pairs
FROM asked v LEFT JOIN ranked r ON r.spec_id = v.spec_id AND place = 1 LEFT JOIN counted c ON c.spec_id = v.spec_id AND c.i = 0 AND c.j = 0"""
