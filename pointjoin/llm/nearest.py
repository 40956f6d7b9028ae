"""Approximate nearest neighbours by a permutation index.

A vector is described by the pivots nearest to it, in order.  It is posted in
the inverted files of the first few, and a query reads only the files of its
own nearest pivots.  Rows found there are ranked by the footrule distance
between the two orders, and true distances are measured for the best of them.
How many files to read and how many rows to measure is learnt from a sample,
so that clustered vectors cost little and evenly spread ones are still found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pointjoin.sources.shared import stored
from pointjoin.sources.tables import read_table

#: The index is fitted on at most this many different vectors; some of them become pivots.
SAMPLE = 8_192
#: Pivots are this many times the square root of the number of vectors, within the sample.
PIVOT_DENSITY = 4
#: Pivots in a vector's order, and how many of their files hold the vector.
ORDER, POSTED = 64, 2
#: Sampled vectors whose true neighbours show how far to search.
TRIALS = 500
#: Rows and queries of one inverted file that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.zeros((0, 1))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that take part.

    Left out are rows whose vector is null, empty, all zeros or holds a null,
    NaN or infinite component, and vectors of another length than most have.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common["length"] if common else 0))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the `length` pivots nearest to each vector, nearest first."""
    distance = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    nearest = np.sort(np.argpartition(distance, length - 1, axis=1)[:, :length], axis=1)
    return np.take_along_axis(nearest, np.argsort(np.take_along_axis(distance, nearest, 1), axis=1, kind="stable"), 1).astype(np.int16)


def closeness(order: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """How well each of `orders` agrees with `order`: half the footrule distance, taken from its largest value.

    A pivot missing from an order counts as standing just behind its end.
    """
    steps = np.arange(len(order), 0, -1, dtype=np.int32)
    weights = np.zeros(pivots, np.int32)
    weights[order] = steps
    return np.minimum(weights[orders], steps).sum(1)


@dataclass(frozen=True)
class Index:
    """Pivots, the number of files a query reads, and the least closeness of rows that it measures."""

    pivots: np.ndarray
    files: int
    least: int

    @property
    def length(self) -> int:
        return min(ORDER, len(self.pivots))


def fit_index(sample: np.ndarray, total: int, k: int, missed: float) -> Index:
    """Fit an index for `total` vectors on a random sample of them.

    The search goes as far as it takes to find the true neighbours of sampled
    vectors, but for the share `missed` at either filter.  As the sample is
    thinner than the table, fewer than k of its vectors are as near as the k
    nearest of all, and only those count.
    """
    pivots = sample[: math.ceil(PIVOT_DENSITY * math.sqrt(total))]
    count, length = len(pivots), min(ORDER, len(pivots))
    orders = pivot_order(sample, pivots, length)
    near = min(len(sample) - 1, math.ceil(k * len(sample) / total))
    files, agreement = [0], []
    for row in range(max(0, len(sample) - TRIALS), len(sample)):
        distance = ((sample - sample[row]) ** 2).sum(1)
        distance[row] = np.inf
        found = orders[np.argsort(distance, kind="stable")[:near]]
        places = np.argsort(pivot_order(sample[row : row + 1], pivots, count)[0])
        files += places[found[:, :POSTED]].min(1).tolist()
        agreement += closeness(orders[row], found, count).tolist()
    least = np.quantile(agreement, missed, method="lower") if agreement else 0
    return Index(pivots, int(np.quantile(files, 1 - missed, method="higher")) + 1, int(least))


def _lists(rows: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Arrow lists of shorts from a matrix, or from the first `sizes` values of each row."""
    sizes = np.full(len(rows), rows.shape[1]) if sizes is None else sizes
    values = rows[np.arange(rows.shape[1]) < sizes[:, None]]
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(values.astype(np.int16)))


def add_order(rows: DataFrame, index: Index) -> DataFrame:
    """Add `order`, the pivots nearest to the vector."""

    @F.arrow_udf("array<smallint>")
    def order(vectors: pa.Array) -> pa.Array:
        return _lists(pivot_order(_matrix(vectors), index.pivots, index.length) if len(vectors) else np.zeros((0, 1)))

    return rows.withColumn("order", order("vector"))


def add_files(queries: DataFrame, index: Index, held: np.ndarray, k: int) -> DataFrame:
    """Add `files`, those that a query reads: enough of them to hold k vectors besides its own."""

    @F.arrow_udf("array<smallint>")
    def files(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return _lists(np.zeros((0, 1)))
        order = pivot_order(_matrix(vectors), index.pivots, len(index.pivots))
        enough = (np.cumsum(held[order], axis=1) <= k).sum(1) + 1
        return _lists(order, np.minimum(np.maximum(enough, index.files), len(index.pivots)))

    return queries.withColumn("files", files("vector"))


def search_block(rows: pa.Table, queries: pa.Table, k: int, index: Index) -> pa.Table:
    """The k best rows of one part of an inverted file for each of its queries."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        ids, vectors, orders = rows["ids"].to_pylist(), _matrix(rows["vector"]), _matrix(rows["order"])
        first = np.array([i[0] for i in ids])
        for query, vector, order in zip(queries["id"].to_pylist(), _matrix(queries["vector"]), _matrix(queries["order"]), strict=True):
            agreement = closeness(order, orders, len(index.pivots))
            best = np.flatnonzero(agreement >= index.least)
            if len(best) <= k:
                best = np.lexsort((first, -agreement))[: k + 1]
            distance = np.sqrt(((vectors[best] - vector) ** 2).sum(1))
            nearest = np.lexsort((first[best], distance))[: k + 1]  # one of them may hold the query alone
            pairs = sorted((d, i) for d, row in zip(distance[nearest].tolist(), best[nearest].tolist(), strict=True) for i in ids[row] if i != query)[:k]
            found["query_id"] += [query] * len(pairs)
            found["vec_id"] += [i for _, i in pairs]
            found["score"] += [d for d, _ in pairs]
    return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0, missed: float = 0.02
) -> DataFrame:
    """The k rows of `vectors` found nearest to each row of `queries`, by Euclidean distance.

    A query never finds rows with its own id; with fewer than k others it gets
    them all.  Ties go to the smaller id.  See usable_vectors for the rows that
    take no part.  `missed` is the share of true neighbours that may be lost at
    either filter of the index; a smaller one costs time.  Returns `query_id`,
    `rank` from 1, `vec_id` and `score`, the exact distance in double precision.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    # Equal vectors are indexed once, with as many of their ids as a result can show.
    by_id = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    different = rows.distinct().withColumn("nth", by_id).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    different = stored(different, "vectors")
    sample = different.select("vector").orderBy(F.xxhash64(F.lit(seed), "vector")).limit(SAMPLE).toArrow()["vector"]
    if not len(sample):
        return rows.select(F.col("id").cast("long").alias("query_id"), F.lit(1).alias("rank"), F.col("id").cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    index = fit_index(_matrix(sample), different.count(), k, missed)
    indexed = stored(add_order(different, index), "index")
    held = np.zeros(len(index.pivots), np.int64)
    for home in indexed.groupBy(F.get("order", F.lit(0)).alias("file")).count().collect():  # at most a row for each pivot
        held[home["file"]] = home["count"]

    posted = indexed.withColumn("file", F.explode(F.slice("order", 1, POSTED)))
    asked = rows.distinct().join(queries.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    asked = add_files(add_order(asked, index), index, held, k).withColumn("file", F.explode("files")).drop("files")
    parts = posted.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_parts")).join(
        asked.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_parts")), "file"
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, copied to every part of the other."""
        return table.join(F.broadcast(parts), "file").withColumns({
            own: F.pmod(F.xxhash64("vector", *(["id"] if "id" in table.columns else [])), F.col(f"{own}s")).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)),
        }).drop("row_parts", "query_parts")

    keys = ["file", "row_part", "query_part"]
    found = (
        dealt(posted, "row_part", "query_part").groupBy(*keys).cogroup(dealt(asked, "query_part", "row_part").groupBy(*keys))
        .applyInArrow(lambda left, right: search_block(left, right, k, index), "query_id long, vec_id long, score double")
    )
    nearest_first = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors of each embedding whose id is divisible by `every`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
