"""Groups of near-duplicate vectors by an epsilon grid order join.

Unit vectors are laid out along the leading principal directions of the table
and sorted by label and by their cells in a grid as wide as the search radius.
The sorted table is a sequence of blocks.  Two intervals of the sequence are
joined by joining their parts, and left out as soon as their labels or their
boxes in the leading directions are provably too far apart.  What remains are
pairs of blocks, which separate tasks compare row by row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pointjoin.operators.components import connected_components
from pointjoin.sources.shared import stored
from pointjoin.sources.tables import read_table

#: Directions that the sort order and the boxes use, and the rows that they are fitted on.
DIRECTIONS, FITTED_ROWS = 6, 4_096
#: Rows of a block, and rows that one task of the sort takes.
BLOCK_ROWS, SORTED_ROWS = 4_096, 65_536
#: Parts that an interval of the sequence is cut into.
PARTS = 8
#: Rounding that distances between boxes allow for.
_SLACK = 1e-9
#: Equal vectors are counted in this many parts, so that many copies do not meet in one task.
_SHARES = 64


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, scaled to length 1."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def principal_directions(rows: DataFrame) -> np.ndarray:
    """Leading principal directions, as columns, of a fixed choice of at most FITTED_ROWS vectors."""
    chosen = rows.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(FITTED_ROWS).toArrow()
    if not chosen.num_rows:
        return np.zeros((1, 1))
    unit = _unit(chosen["vector"])
    return np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T


def compare_blocks(left: pa.Table, right: pa.Table, cosine: float) -> pa.Table:
    """Compare two blocks, or `left` with itself if `right` is empty.

    Returns, for each row with a near one across, how many vectors those are
    and the smallest row that links within these blocks lead to.
    """
    alone = right.num_rows == 0
    right = left if alone else right
    rows, columns = _unit(left["vector"]), _unit(right["vector"])
    (ids, labels, weights), (other_ids, other_labels, other_weights) = (
        [t[c].to_numpy() for c in ("node", "label", "weight")] for t in (left, right)
    )
    near = np.empty((len(ids), len(other_ids)), bool)
    links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
    for k in range(0, len(ids), 512):
        part = slice(k, k + 512)
        near[part] = (rows[part] @ columns.T >= cosine) & (labels[part, None] == other_labels) & (ids[part, None] != other_ids)
        links[part] = near[part] @ other_weights
        other_links += weights[part] @ near[part]

    least, other_least = ids.copy(), other_ids.copy()
    fresh, other_fresh = near.any(axis=1), near.any(axis=0)
    while fresh.any():  # one group of linked rows at a time: rows lead to columns, and those to further rows
        members, others, reached = [], [], np.flatnonzero(fresh)[:1]
        while len(reached):
            fresh[reached] = False
            across = np.flatnonzero(near[reached].any(axis=0) & other_fresh)
            other_fresh[across] = False
            members.append(reached)
            others.append(across)
            reached = np.flatnonzero(near[:, across].any(axis=1) & fresh)
        members, others = np.concatenate(members), np.concatenate(others)
        least[members] = other_least[others] = min(ids[members].min(), other_ids[others].min())
    if alone:
        sides = [(ids, links, np.minimum(least, other_least))]
    else:
        sides = [(ids, links, least), (other_ids, other_links, other_least)]
    return pa.concat_tables([pa.table({"node": i[n > 0], "links": n[n > 0], "least": m[n > 0]}) for i, n, m in sides])


def _apart(axes: range) -> Column:
    """Squared distance of the boxes x and y."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"x.low{k}") - F.col(f"y.high{k}"), F.col(f"y.low{k}") - F.col(f"x.high{k}")) for k in axes]
    return sum((g * g for g in gaps), F.lit(0.0))


def near_blocks(blocks: DataFrame, count: int, radius: float, axes: range) -> DataFrame:
    """Pairs (first <= second) of blocks that may hold vectors within `radius` of each other.

    `blocks` has the number `block`, below `count`, the range of labels and the box of each.
    """
    edges = [(f"{e}{k}", f) for k in ["_label", *axes] for e, f in (("low", F.min), ("high", F.max))]
    width = PARTS ** max(1, math.ceil(math.log(max(count, 2), PARTS)))
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "first long, second long")
    while width > 1:
        width //= PARTS
        number = F.floor(F.col("block") / width)
        boxes = blocks.groupBy(number.alias("number")).agg(*[f(name).alias(name) for name, f in edges])
        boxes = boxes.withColumn("parent", F.floor(F.col("number") / PARTS))
        x, y = boxes.alias("x"), boxes.alias("y")
        same_labels = (F.col("x.low_label") <= F.col("y.high_label")) & (F.col("y.low_label") <= F.col("x.high_label"))
        pairs = (
            pairs.join(x, F.col("first") == F.col("x.parent")).join(y, F.col("second") == F.col("y.parent"))
            .where((F.col("x.number") <= F.col("y.number")) & same_labels & (_apart(axes) <= radius**2 + _SLACK))
            .select(F.col("x.number").alias("first"), F.col("y.number").alias("second"))
        )
    return pairs


def link_vectors(rows: DataFrame, cosine: float) -> DataFrame:
    """(node, links, least) for different vectors `rows` (node, label, vector, weight); a node may have several rows."""
    directions = principal_directions(rows)
    axes, radius = range(directions.shape[1]), math.sqrt(max(0.0, 2 - 2 * cosine))

    def project(vectors: pa.Array) -> pa.Array:
        places = _unit(vectors) @ directions if len(vectors) else np.zeros((0, len(axes)))
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * len(axes), places.ravel())

    placed = stored(rows.withColumn("place", F.arrow_udf(project, "array<double>")("vector")), "vectors")
    order = ["label", *[F.floor(F.col("place")[k] / (radius or 1.0)) for k in axes], "node"]
    sequence = placed.repartitionByRange(max(1, math.ceil(placed.count() / SORTED_ROWS)), *order).withColumn("part", F.spark_partition_id())
    within = W.partitionBy("part").orderBy(*order)
    sequence = stored(sequence.withColumn("nth", F.floor((F.row_number().over(within) - 1) / BLOCK_ROWS)), "sequence")
    parts, blocks = sequence.agg(F.max("part") + 1, F.max("nth") + 1).first()
    sequence = sequence.withColumn("block", F.col("part") * F.lit(blocks or 1) + F.col("nth"))

    box = [f(F.col("place")[k]).alias(f"{e}{k}") for k in axes for e, f in (("low", F.min), ("high", F.max))]
    summary = sequence.groupBy("block").agg(F.min("label").alias("low_label"), F.max("label").alias("high_label"), *box)
    pairs = stored(near_blocks(stored(summary, "blocks"), (parts or 1) * (blocks or 1), radius, axes), "pairs")
    columns = [F.col(c).alias(c) for c in ("first", "second", "node", "label", "weight", "vector")]  # new columns for each side
    left = sequence.join(pairs, F.col("block") == F.col("first")).select(*columns)
    right = sequence.join(pairs.where("first < second"), F.col("block") == F.col("second")).select(*columns)
    return (
        left.groupBy("first", "second").cogroup(right.groupBy("first", "second"))
        .applyInArrow(lambda a, b: compare_blocks(a, b, cosine), "node long, links long, least long")
    )


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`, and group what links connect.

    Returns one row per row of `vectors`: its id, `n_links`, the number of
    other ids that it is linked with directly, `component_id`, the smallest id
    that links lead to, and `kept`, true for that one id of each group.  Rows
    without a label, and vectors that are null, empty, all zeros, hold a null,
    NaN or infinite component, or have another length than most, have no
    links.  Repeated rows count as one vector; so do rows without an id, whose
    `component_id` and `kept` are null.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(finite, F.lit(False)) & F.col("id").isNotNull() & F.col("label").isNotNull()
    common = rows.where(usable).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable & (F.size("vector") == (common["length"] if common else 0))

    # Equal vectors are compared once.  Their copies are counted, and later told the result, in shares.
    content = [F.xxhash64("label", "vector").alias("content"), F.xxhash64(F.lit(1), "label", "vector").alias("content2")]
    keyed = rows.where(usable).select("*", *content, F.pmod(F.xxhash64("id"), F.lit(_SHARES)).alias("share"))
    shares = keyed.groupBy("content", "content2", "share").agg(
        F.min("id").alias("node"), F.count_distinct("id").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    shares = stored(shares, "shares")
    different = shares.groupBy("content", "content2").agg(
        F.min("node").alias("node"), F.sum("weight").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    found = stored(link_vectors(different.select("node", "label", "vector", "weight"), cosine), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("node"), found.where("node <> least").select(F.col("node").alias("u"), F.col("least").alias("v")))
    told = (
        different.select("content", "content2", "node", "weight").join(links, "node", "left").join(groups, "node", "left")
        .select("content", "content2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    told = shares.select("content", "content2", "share").join(told, ["content", "content2"])
    linked = keyed.select("id", "content", "content2", "share").join(told, ["content", "content2", "share"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the embeddings of each label."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
