"""Shards of nearly equal size that never split equal texts.

Texts are laid out in the order of a hash, so equal texts are neighbours and
form one atomic group.  The ordered groups are cut into contiguous shards
with the smallest possible largest shard: a binary search finds the smallest
capacity for which filling one shard after the other needs no more shards
than asked for.  Groups are held per hash range, a number that does not
depend on the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pointjoin.sources.shared import shared_folder
from pointjoin.sources.tables import read_table

#: Ranges of the text hash; each is an atomic group of the cut.
RANGES = 1 << 16
#: Parts of a shard that are numbered separately, so no task numbers a whole shard.
PARTS = 1024
ROW_OVERHEAD = 8


def shards_needed(sizes: list[int], capacity: int) -> int:
    """Shards that a greedy fill of the ordered groups takes."""
    shards, room = 0, -1
    for size in sizes:
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Smallest size of the largest shard when ordered groups are cut into `shards`."""
    low, high = max([*sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sizes, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard after the first; a shard is left empty only for want of groups."""
    if not sizes:
        return []
    capacity = smallest_capacity(sizes, shards)
    cuts, room = [], capacity
    for k, size in enumerate(sizes):
        scarce = k and len(sizes) - k <= shards - 1 - len(cuts)
        if size > room or scarce:
            cuts.append(k)
            room = capacity
        room -= size
    return cuts


def plan_shards(ranges: list[tuple[int, int]], shards: int) -> tuple[list[int], list[int]]:
    """Ranges that fill a shard on their own, and the first range of every further shard but one.

    `ranges` are (range, size) in order.  A range above the fair share of what
    is left, such as one text with very many copies, takes a shard for itself,
    so that it doesn't set the capacity of all others.
    """
    alone: list[int] = []
    rest = ranges
    while len(alone) < shards - 1 and rest:
        largest = max(rest, key=lambda r: r[1])
        if largest[1] * (shards - len(alone)) <= sum(size for _, size in rest):
            break
        alone.append(largest[0])
        rest = [r for r in rest if r[0] != largest[0]]
    return alone, [rest[k][0] for k in contiguous_cuts([size for _, size in rest], shards - len(alone))]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of `shards` shards of nearly equal bytes.

    A row's size is the UTF-8 length of its text plus `ROW_OVERHEAD`; a null
    text counts as empty.  Rows with equal texts share a shard.  `slot` numbers
    a shard's rows from 0 without gaps, in a fixed order.

    Returns the id, `size`, `text_crc32`, `shard` and `slot` of every row; an
    empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    shared_folder(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(RANGES)).cast("int").alias("hash_range"),
    ).checkpoint()
    sizes = rows.groupBy("hash_range").agg(F.sum("size").alias("size")).orderBy("hash_range").collect()
    alone, cuts = plan_shards([(r["hash_range"], r["size"]) for r in sizes], shards)
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("hash_range") >= cut).cast("int")
    for k, hot in enumerate(alone):
        shard = F.when(F.col("hash_range") == hot, F.lit(k)).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).cast("int")
    )
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    first = (
        placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    )
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return placed.withColumn("within", within).join(F.broadcast(first), ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal bytes, copies of a text together."""
    placed = assign_shards(read_table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
