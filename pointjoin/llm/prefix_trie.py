"""Tree of the prefixes that conversations share.

Conversations are sorted as sequences of turns, so the members of a prefix
stand next to each other.  Each task takes a stretch of the sorted table and
keeps, between neighbours, the number of leading turns that they share.  A
sparse table of range minima over these numbers lets every prefix find the
first and the last of its members by two binary searches of its own.  Counts
below a prefix are then differences of running sums.  Prefixes that reach over
the end of a stretch are few; their partial counts are added up afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointjoin.sources.shared import stored

#: Turns and conversations that one task takes.
ROWS_PER_STRETCH = 100_000
_TURN_BYTES = 16
_NOTHING = hashlib.sha256(b"").hexdigest()
_NODE = (
    "stretch int, key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>"
)


class RangeMinima:
    """Minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def lowest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value of each range first..last."""
        result, level = np.empty(len(first), self.levels[0].dtype), np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            result[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << int(k)) + 1])
        return result

    def last_member(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Farthest row after `at` up to which all values are at least `least`."""
        end, at = len(self.levels[0]), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at + (1 << k) < end
            at += np.where(fits & (self.levels[k][np.where(fits, at + 1, 0)] >= least), 1 << k, 0)
        return at

    def first_member(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Farthest row before `at` such that all values after it, up to `at`, are at least `least`."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at >= 1 << k
            at -= np.where(fits & (self.levels[k][np.where(fits, at + 1 - (1 << k), 0)] >= least), 1 << k, 0)
        return at


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """Number of leading turns that each path but the first shares with the one before it."""
    sizes = np.array([len(p) // _TURN_BYTES for p in paths], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    shared, limit = np.zeros(max(0, len(paths) - 1), np.int64), np.minimum(sizes[1:], sizes[:-1])
    alike, depth = np.arange(len(shared)), 0
    while len(alike := alike[limit[alike] > depth]):
        alike = alike[(turns[starts[alike] + depth] == turns[starts[alike + 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
    return shared


def _prefix_keys(path: bytes, depth: int) -> list[str]:
    """A key for each prefix of 0..depth turns."""
    state, keys = hashlib.sha256(), [_NOTHING]
    for k in range(depth):
        state.update(path[k * _TURN_BYTES : (k + 1) * _TURN_BYTES])
        keys.append(state.hexdigest())
    return keys


def stretch_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Prefixes of one stretch, given the paths just before and just after it (as far as there are any)."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    n, paths, stretch = rows.num_rows, rows["path"].to_pylist(), rows["stretch"][0].as_py()
    beside = dict(zip(neighbours["is_before"].to_pylist(), neighbours["path"].to_pylist(), strict=True))
    ids = rows["conv_id"].to_numpy()
    sizes = np.array([len(p) // _TURN_BYTES for p in paths], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    text = np.concatenate(([0], np.cumsum(rows["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False))))

    before = int(shared_turns([beside[True], paths[0]])[0]) if True in beside else -1
    after = int(shared_turns([paths[-1], beside[False]])[0]) if False in beside else -1
    inside = shared_turns(paths)
    table = RangeMinima(np.concatenate(([-1], inside)))
    with_last, with_next = np.concatenate(([before], inside)), np.concatenate((inside, [after]))

    # One candidate for each prefix: at its first member, one turn longer than what is shared with the row before.
    least = table.levels[0] + 1
    counts = sizes - least + 1
    first_node = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(np.arange(n), counts)
    depth = np.arange(len(at)) - first_node[at] + least[at]
    first, last = table.first_member(at, depth), table.last_member(at, depth)
    parent_at = table.first_member(at, depth - 1)
    parent = np.where(depth > 0, first_node[parent_at] + depth - 1 - least[parent_at], -1)

    def up_to(row: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Text length of a row's first turns."""
        return text[starts[row] + turn] - text[starts[row]]

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values)))

    every = np.arange(n)
    all_text, new_text = running(up_to(every, sizes)), running(up_to(every, sizes) - up_to(every, np.maximum(with_last, 0)))
    leaves = running(with_next < sizes)
    above = np.maximum(depth - 1, 0)
    n_convs = last - first + 1
    repeated = all_text[last + 1] - all_text[first] - n_convs * up_to(first, above)
    distinct = new_text[last + 1] - new_text[first + 1] + up_to(first, sizes[first]) - up_to(first, np.maximum(above, with_last[first]))
    is_new = (depth > with_last[at]) & (depth > 0)
    n_children = np.bincount(parent[is_new], minlength=len(at))
    smallest = RangeMinima(ids).lowest(first, last)

    # Conversations that end at a prefix are its first members.
    differs = np.flatnonzero(np.concatenate((inside < np.maximum(sizes[1:], sizes[:-1]), [True]))) + 1
    ends_before = np.where(sizes[first] == depth, differs[np.searchsorted(differs, first, "right")], first)
    is_open = ((first == 0) & (depth <= before)) | ((last == n - 1) & (depth <= after))
    left_keys, right_keys = _prefix_keys(paths[0], max(before, 0)), _prefix_keys(paths[-1], max(after, 0))
    keys, ends, digests = [None] * len(at), [None] * len(at), [_NOTHING] * len(at)
    for k in np.flatnonzero(is_open).tolist():
        keys[k] = left_keys[depth[k]] if first[k] == 0 and depth[k] <= before else right_keys[depth[k]]
        ends[k], digests[k] = ids[first[k] : ends_before[k]], None
    for k in np.flatnonzero(~is_open & (ends_before > first)).tolist():
        digests[k] = hashlib.sha256(",".join(map(str, ids[first[k] : ends_before[k]].tolist())).encode()).hexdigest()
    parent_open = (parent >= 0) & is_open[parent]
    columns = {
        "stretch": pa.array(np.full(len(at), stretch, np.int32)), "key": pa.array(keys, pa.string()),
        "parent_key": pa.array([keys[p] if o else None for p, o in zip(parent.tolist(), parent_open.tolist(), strict=True)], pa.string()),
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | parent_open),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": leaves[last + 1] - leaves[first], "saved_tokens": repeated - distinct,
        "ends_sha256": pa.array(digests, pa.string()), "ends": pa.array(ends, pa.list_(pa.int64())),
    }
    return pa.table(columns)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each key; rows come sorted, and no more than one batch is held."""
    key, state = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch({"key": [key], "digest": [state.hexdigest()]})

    for batch in batches:
        ids, names = batch["conv_id"].to_numpy(), batch["key"].to_pylist()
        first = 0
        while first < len(names):
            name = names[first]
            last = first + 1
            while last < len(names) and names[last] == name:
                last += 1
            if name != key:
                if state:
                    yield done()
                key, state = name, hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ids[first:last].tolist())).encode())
            first = last
    if state:
        yield done()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, lengths): each conversation as the digests and text lengths of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.char_length(text).alias("length"))
    rows = turns.select("conv_id", turn.alias("turn")).where(F.col("conv_id").isNotNull())
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct(), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return paths.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.length").alias("lengths"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of turns that conversations begin with, from the empty one.

    `turns` has conv_id, turn, role and text.  Turns are taken by `turn`, nulls
    first, ties by role and then by a digest of role and text; a null role or
    text counts as empty, and rows without a conv_id belong to no conversation.
    `conversations` may name more conversations by conv_id, which then have no
    turns.  Without any conversation the result is empty.  A conversation's
    turns are brought together as 24 bytes each, never as texts.

    Returns `conv_id`, the smallest member; `depth`, the number of turns;
    `parent_conv_id`, the smallest member of the prefix one turn shorter;
    `n_convs`; `n_children`; `n_leaves`, the prefixes below (or this one) that
    nothing continues; `saved_tokens`, the characters saved below if the last
    text of every prefix is kept once only; `ends_sha256`, the digest of the
    ascending, comma-separated ids of conversations that end here.
    """
    paths = stored(turn_paths(turns, conversations), "paths")
    rows = paths.agg(F.coalesce(F.sum(F.size("lengths") + 1), F.lit(0))).first()[0]
    tasks = max(1, math.ceil(rows / ROWS_PER_STRETCH))
    stretches = stored(paths.repartitionByRange(tasks, "path", "conv_id").withColumn("stretch", F.spark_partition_id()), "stretches")

    edges = stretches.groupBy("stretch").agg(F.min("path").alias("lowest"), F.max("path").alias("highest"))
    used = sorted(r[0] for r in stretches.select("stretch").distinct().collect())  # one number a task
    beside = turns.sparkSession.createDataFrame(
        list(zip(used, [None, *used][:-1], [*used, None][1:], strict=True)), "stretch int, last int, next int"
    )
    to_last = F.struct(F.col("last").alias("stretch"), F.lit(False).alias("is_before"), F.col("lowest").alias("path"))
    to_next = F.struct(F.col("next").alias("stretch"), F.lit(True).alias("is_before"), F.col("highest").alias("path"))
    neighbours = edges.join(F.broadcast(beside), "stretch").select(F.inline(F.array(to_last, to_next))).where(F.col("stretch").isNotNull())

    nodes = stretches.groupBy("stretch").cogroup(neighbours.groupBy("stretch")).applyInArrow(stretch_nodes, _NODE)
    nodes = stored(nodes, "prefixes")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    reaching = nodes.where(F.col("key").isNotNull())
    merged = reaching.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts])
    smallest = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    ids = reaching.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
    digests = ids.mapInArrow(_digest_ends, "key string, digest string")
    across = merged.join(smallest, "parent_key", "left").join(digests, "key", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), *counts, F.coalesce("digest", F.lit(_NOTHING)).alias("ends_sha256")
    )
    # A prefix whose parent reaches over the end of its stretch learns that parent's smallest member here.
    parents = reaching.select("stretch", F.col("key").alias("parent_key")).distinct().join(smallest, "parent_key")
    within = nodes.where(F.col("key").isNull()).join(parents, ["stretch", "parent_key"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *counts, "ends_sha256"
    )
    return within.unionByName(across)
