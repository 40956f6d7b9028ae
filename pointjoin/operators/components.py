"""Connected components of a large undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): each round is a grouped
minimum and a join, and the graph contracts to one star per component,
centred on the component's smallest node, in O(log^2 n) rounds.  Plain
label propagation would need as many rounds as the longest chain, which for
points on a lattice can be hundreds.  Each round's edges are checkpointed so
the lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointjoin.sources.shared import shared_folder, task_count


def _cut(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u"), F.col("v")).unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    d = _undirected(edges)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).coalesce(tasks)  # the small star removes repeated edges


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    d = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    j = d.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select(F.col("u"), F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).coalesce(tasks).distinct().coalesce(tasks)


def _signature(edges: DataFrame) -> tuple:
    r = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
    return tuple(r)


def connected_components(nodes: DataFrame, edges: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    `nodes` has (key..., node) and `edges` has (key..., u, v) with long ids;
    `key` columns (for example a request id) keep separate graphs apart, which
    is done by numbering nodes per key with the key folded into the id.
    Returns (key..., node, component).
    """
    key = key or []
    if key:
        # Fold the key into the ids: rank keys densely on the driver (a short list).
        keys = [tuple(r) for r in nodes.select(*key).distinct().collect()]
        if len(keys) > 1 << 20:
            raise ValueError("too many separate graphs")
        kt = nodes.sparkSession.createDataFrame(
            [(*k, i) for i, k in enumerate(keys)], nodes.select(*key).schema.add("_kid", "long")
        )
        n2 = nodes.join(F.broadcast(kt), key)
        e2 = edges.join(F.broadcast(kt), key)
        packed_edges = e2.select(
            F.struct(F.col("_kid").alias("k"), F.col("u").alias("n")).alias("u"),
            F.struct(F.col("_kid").alias("k"), F.col("v").alias("n")).alias("v"),
        )
        packed_nodes = n2.select(F.struct(F.col("_kid").alias("k"), F.col("node").alias("n")).alias("node"))
        comp = _components(packed_nodes, packed_edges)
        out = comp.select(
            F.col("node.k").alias("_kid"), F.col("node.n").alias("node"), F.col("component.n").alias("component")
        )
        return out.join(F.broadcast(kt), "_kid").select(*key, "node", "component")
    return _components(nodes.select("node"), edges.select("u", "v"))


def _components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    e = _cut(edges.where(F.col("u") != F.col("v")).distinct())
    sig = _signature(e)
    settled = False
    while not settled:
        tasks = task_count(e.sparkSession, sig[0])
        e = _cut(_small_star(_large_star(e.coalesce(tasks), tasks), tasks))
        before, sig = sig, _signature(e)
        settled = before == sig
    star = _undirected(e).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return (
        nodes.join(star, nodes["node"] == star["u"], "left")
        .select(nodes["node"], F.coalesce(star["component"], nodes["node"]).alias("component"))
    )
