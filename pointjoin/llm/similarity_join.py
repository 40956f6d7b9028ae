"""Groups of near-duplicate texts by the Jaccard similarity of their word shingles.

Two sets that are similar enough share a token among the first few of each,
under any one order of all tokens.  Candidates come from an order that puts
rare tokens first, so common passages hardly ever bring two texts together.
They must then also share a token among the first few under two other orders
before their full sets are compared.

Only the groups are wanted, not all pairs.  Each list of texts with a common
token is therefore first compared with one of its members, which settles lists
of copies at once; only where a list still spans several groups do further
members follow, until every list lies in one group or has no untested pair
left.  No link is lost, and lists of linked copies cost no pair for each pair
of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pointjoin.llm.columns import mark_members
from pointjoin.llm.shingles import mix, shingle_sets
from pointjoin.operators.components import connected_components
from pointjoin.sources.shared import shared_folder, task_count
from pointjoin.sources.tables import read_table

#: Least similarity, in hundredths.
LEAST = 75
#: Tokens whose frequency is known to every task (5 bytes each): the most common ones.
#: They only steer the order; any order gives the same result.
COMMON_TOKENS = 4_000_000
#: Texts per range of token codes that are counted together.
RANGE_TEXTS = 4_000
#: Each further pass over unsettled lists compares this many times more members.
WIDEN = 16


def prefix_length(n: int) -> int:
    """Tokens of which a similar set shares at least one, under any order."""
    return n - -(-LEAST * n // 100) + 1 if n else 0


def _codes(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(32)).astype(np.uint32)


def _packed(codes: np.ndarray) -> bytes:
    """Ascending codes as differences, byte place by byte place, so that the high bytes compress to nothing."""
    return np.diff(codes, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(steps.ravel(), dtype=np.uint32)


def common_tokens(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the most common tokens, ascending, and the logarithm of the number of texts that have them."""
    ranges = max(8, math.ceil(docs.count() / RANGE_TEXTS))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.sort(np.concatenate([_codes(s) for s in shingle_sets(batch["text"])] or [np.zeros(0, np.uint32)]))
            cuts = np.searchsorted(codes, np.arange(ranges + 1, dtype=np.uint64) * (1 << 32) // ranges)
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(filled, pa.int64()), "codes": pa.array([_packed(codes[cuts[k] : cuts[k + 1]]) for k in filled], pa.binary()),
            })

    def count(table: pa.Table) -> pa.Table:
        codes, uses = np.unique(np.concatenate([_unpacked(c) for c in table["codes"].to_pylist()]), return_counts=True)
        often = uses > 2
        levels = np.round(4 * np.log2(uses[often])).astype(np.uint8)
        sizes = np.bincount(levels, minlength=256)
        return pa.table({
            "codes": [codes[often].tobytes()], "levels": [levels.tobytes()], "sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())),
        })

    counted = (
        docs.select(F.col(text_col).alias("text")).mapInArrow(spread, "part long, codes binary")
        .groupBy("part").applyInArrow(count, "codes binary, levels binary, sizes array<long>").checkpoint()
    )
    sizes = counted.select(F.posexplode("sizes").alias("level", "tokens")).groupBy("level").agg(F.sum("tokens").alias("tokens")).collect()
    least, room = 256, COMMON_TOKENS
    for row in sorted(sizes, key=lambda r: -r["level"]):
        room -= row["tokens"]
        if room < 0:
            break
        least = row["level"]

    def most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, levels = (np.frombuffer(b"".join(batch[c].to_pylist()), kind) for c, kind in (("codes", np.uint32), ("levels", np.uint8)))
            chosen = levels >= least
            yield pa.RecordBatch.from_pydict({"codes": [codes[chosen].tobytes()], "levels": [levels[chosen].tobytes()]})

    rows = counted.mapInArrow(most_common, "codes binary, levels binary").collect()
    codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint32)
    order = np.argsort(codes)
    return codes[order], np.frombuffer(b"".join(r["levels"] for r in rows), np.uint8)[order]


def describe_sets(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], id_col: str, text_col: str) -> DataFrame:
    """(doc, n, digest, tokens): size and digest of each text's set, and its first tokens in the order from rare to common."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, levels = shared.value
        for batch in batches:
            sizes, digests, firsts = [], [], []
            for own in shingle_sets(batch["text"]):
                level = np.zeros(len(own), np.uint8)
                if len(codes) and len(own):
                    at = np.minimum(np.searchsorted(codes, _codes(own)), len(codes) - 1)
                    level = np.where(codes[at] == _codes(own), levels[at], level)
                firsts.append(own[np.argsort(level, kind="stable")[: prefix_length(len(own))]].view(np.int64))
                sizes.append(len(own))
                digests.append(own.sum(dtype=np.uint64).tobytes() + mix(own).sum(dtype=np.uint64).tobytes())
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in firsts]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate(firsts) if firsts else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"], "n": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()), "tokens": tokens})

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(describe, "doc long, n long, digest binary, tokens array<long>")


def _may_link(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether two sets can be similar if the tokens at these places are the first they share."""
    needed = F.ceil(LEAST * (n + other_n) / (100 + LEAST))
    return (F.least(n - at, other_n - other_at) >= needed) & (100 * F.least(n, other_n) >= LEAST * F.greatest(n, other_n))


def _full_sets(docs: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Full sets of the member texts, and by chance of a few others."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"], "tokens": pa.array(sets, pa.binary())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return mark_members(rows, members, ["doc"], "member").where("member").select("doc", "text").mapInArrow(whole, "doc long, tokens binary")


def _linked(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Those of the pairs (u, v) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                p, q = prefix_length(len(a)), prefix_length(len(b))
                # Both sets are in ascending order: their ends are the first tokens of two more orders.
                near = len(np.intersect1d(a[:p], b[:q], assume_unique=True)) and len(np.intersect1d(a[-p:], b[-q:], assume_unique=True))
                both = len(np.intersect1d(a, b, assume_unique=True)) if near else 0
                kept.append(bool(both) and 100 * both >= LEAST * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_pydict({"u": batch["u"], "v": batch["v"]}).filter(pa.array(kept, pa.bool_()))

    pairs = pairs.checkpoint()
    sets = _full_sets(docs, pairs.select(F.explode(F.array("u", "v")).alias("doc")), id_col, text_col)
    left, right = (sets.select(F.col("doc").alias(end), F.col("tokens").alias(side)) for end, side in (("u", "left"), ("v", "right")))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "left", "right").mapInArrow(compare, "u long, v long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of each text's shingle set and the group it belongs to.

    Two rows are linked if their sets' Jaccard similarity is `LEAST` hundredths
    or more; `component_id` is the smallest id reachable by links.  A text
    without words has an empty set and no links.  Rows that share an id count
    as one document; rows without an id have no links and no group.

    Returns the id, `n_shingles` and `component_id` of every row.
    """
    shared_folder(docs.sparkSession)
    described = describe_sets(docs, common_tokens(docs, text_col), id_col, text_col).checkpoint()
    filled = described.where((F.col("n") > 0) & F.col("doc").isNotNull())
    classes = filled.groupBy("n", "digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = filled.select("n", "digest", "doc").join(classes.where(F.col("copies") > 1), ["n", "digest"]).select("doc", "first").distinct().checkpoint()
    distinct = filled.join(copies.where(F.col("doc") != F.col("first")), "doc", "left_anti")

    postings = distinct.select("doc", "n", F.posexplode("tokens").alias("at", "token"))
    by_token = W.partitionBy("token").orderBy("doc")
    member = F.struct("doc", "n", "at")
    lists = (
        postings.select("token", "doc", "n", "at", F.row_number().over(by_token).alias("place"), F.first(member).over(by_token).alias("head"), F.lead("doc").over(by_token).alias("next"))
        .where((F.col("place") > 1) | F.col("next").isNotNull()).drop("next").checkpoint()
    )

    head = (F.col(f"head.{c}") for c in ("n", "at"))
    pairs = (
        lists.where((F.col("head.doc") != F.col("doc")) & _may_link(F.col("n"), F.col("at"), *head))
        .select(F.col("head.doc").alias("u"), F.col("doc").alias("v")).distinct()
    )
    edges = _linked(pairs, docs, id_col, text_col).checkpoint()
    tasks = task_count(docs.sparkSession, lists.count())
    lists = lists.drop("head").coalesce(tasks)
    nodes = lists.select(F.col("doc").alias("node")).distinct()
    groups = connected_components(nodes, edges).coalesce(tasks).checkpoint()
    done, width = 1, WIDEN
    while True:
        grouped = lists.join(groups.withColumnRenamed("node", "doc"), "doc").coalesce(tasks)
        open_lists = (
            grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("place").alias("length"))
            .where((F.col("low") != F.col("high")) & (F.col("length") > done + 1)).select("token")
        )
        lists = grouped.join(open_lists, "token", "left_semi").drop("component").coalesce(tasks).checkpoint()
        if lists.isEmpty():
            break
        unsettled = lists.join(groups.withColumnRenamed("node", "doc"), "doc").coalesce(tasks)
        heads = unsettled.where((F.col("place") > done) & (F.col("place") <= done + width)).select(
            "token", *[F.col(c).alias(f"head_{c}") for c in ("doc", "n", "at", "place", "component")]
        )
        pairs = (
            unsettled.join(heads, "token")
            .where((F.col("place") > F.col("head_place")) & (F.col("component") != F.col("head_component")))
            .where(_may_link(F.col("n"), F.col("at"), F.col("head_n"), F.col("head_at")))
            .select(F.least("head_doc", "doc").alias("u"), F.greatest("head_doc", "doc").alias("v")).distinct()
        )
        found = _linked(pairs, docs, id_col, text_col).checkpoint()
        if not found.isEmpty():
            # The groups so far are stars already; only the new links have to be worked in.
            stars = groups.where(F.col("node") != F.col("component")).select(F.col("component").alias("u"), F.col("node").alias("v"))
            groups = connected_components(nodes, stars.unionByName(found)).coalesce(tasks).checkpoint()
        done, width = done + width, width * WIDEN

    result = (
        described.select("doc", "n").join(copies, "doc", "left").withColumn("node", F.coalesce("first", "doc"))
        .join(groups, "node", "left")
    )
    group = F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("doc"))
    return result.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), group.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near-duplicate group's smaller id to stand for them."""
    groups = similar_groups(docs)
    return docs.join(groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
