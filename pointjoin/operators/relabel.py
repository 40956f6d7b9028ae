"""Significance of counts on a map, by dealing the labels anew many times.

Each relabeling deals the labelled points at random over all points.  Only
counts are drawn, never single points: first how many labels fall to each
block of squares, then how they spread over the squares of a block.  Blocks
are small and independent of each other, so a map may have any number of
squares and points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relabelings are drawn in this many parts of this many each.
PARTS, PART_SIZE = 9, 111
SQUARES_PER_BLOCK = 2_048
#: Above this population numpy draws no hypergeometric numbers.
_EXACT = 1_000_000_000
#: Scores closer than this are equal.
TOLERANCE = 1e-9


def score(labelled, points, all_labelled, everything):
    """How far the labelled points of a square exceed their expected number, for numbers, arrays or columns."""
    return (labelled * everything - points * all_labelled) / (points * all_labelled * (everything - all_labelled)) ** 0.5


def _draw(rng: np.random.Generator, points: int, others: int, labels: np.ndarray) -> np.ndarray:
    """How many of `labels`, dealt over `points` and `others`, fall to `points`."""
    total = points + others
    if total < _EXACT:
        return rng.hypergeometric(points, others, labels)
    share = labels / total
    mean, spread = points * share, np.sqrt(points * share * (1 - share) * others / (total - 1))
    many = np.minimum(mean, points - mean) > 10_000
    drawn = np.where(many, np.rint(rng.normal(mean, spread)).astype(np.int64), rng.binomial(points, share))
    return np.clip(drawn, np.maximum(0, labels - others), np.minimum(points, labels))


def deal(rng: np.random.Generator, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Deal labels over groups of points: one row for each group, one column for each entry of `labels`."""
    left, others = labels.astype(np.int64), int(points.sum())
    dealt = np.zeros((len(points), len(labels)), np.int64)
    for k, size in enumerate(points.tolist()):
        others -= size
        dealt[k] = _draw(rng, size, others, left)
        left = left - dealt[k]
    return dealt


def _deal_blocks(blocks: pa.Table, seed: int) -> pa.Table:
    blocks = blocks.sort_by("block")
    first = blocks.slice(0, 1).to_pylist()[0]
    rng = np.random.default_rng([seed, first["map"], first["part"]])
    dealt = deal(rng, blocks["points"].to_numpy(), np.full(PART_SIZE, first["all_labelled"]))
    return pa.table({"map": blocks["map"], "block": blocks["block"], "part": blocks["part"], "dealt": pa.array(dealt.tolist(), pa.list_(pa.int64()))})


def _best_scores(squares: pa.Table, shares: pa.Table, seed: int) -> pa.Table:
    """The highest score of one block in each relabeling."""
    squares, shares = squares.sort_by([("gx", "ascending"), ("gy", "ascending")]), shares.sort_by("part")
    first = squares.slice(0, 1).to_pylist()[0]
    points = squares["points"].to_numpy()
    rng = np.random.default_rng([seed, first["map"], PARTS, first["block"]])
    best = []
    for labels in shares["dealt"].to_pylist():
        scores = score(deal(rng, points, np.array(labels)).astype(float), points[:, None].astype(float), float(first["all_labelled"]), float(first["everything"]))
        best.append(scores.max(0))
    values = np.concatenate(best)
    return pa.table({"map": np.full(len(values), first["map"]), "relabeling": np.arange(len(values)), "best": values})


def highest_scores(squares: DataFrame, seed: int = 0) -> DataFrame:
    """(map, highest): the sorted highest scores of each map over all relabelings.

    `squares` has (map, gx, gy, points, all_labelled, everything): the points
    of each square, and the labelled and all points of its map, which must
    hold both labelled and other points.
    """
    count = squares.groupBy("map").agg(F.ceil(F.count(F.lit(1)) / SQUARES_PER_BLOCK).alias("blocks"))
    dealt = squares.join(count, "map").withColumn("block", F.pmod(F.xxhash64("gx", "gy"), F.col("blocks"))).drop("blocks")
    blocks = dealt.groupBy("map", "block").agg(F.sum("points").alias("points"), F.first("all_labelled").alias("all_labelled"))
    shares = (
        blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).groupBy("map", "part")
        .applyInArrow(lambda rows: _deal_blocks(rows, seed), "map long, block long, part int, dealt array<long>")
    )
    best = dealt.groupBy("map", "block").cogroup(shares.groupBy("map", "block")).applyInArrow(
        lambda left, right: _best_scores(left, right, seed), "map long, relabeling long, best double"
    )
    return best.groupBy("map", "relabeling").agg(F.max("best").alias("best")).groupBy("map").agg(F.sort_array(F.collect_list("best")).alias("highest"))
