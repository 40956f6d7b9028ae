"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointjoin.llm import vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, cosine):
    """(id, links, component, kept) of each row by comparing every pair."""
    usable = {i: (np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    for i, (v, label) in usable.items():
        for j, (w, other) in usable.items():
            if i != j and label == other and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i].add(j)
    least = {}
    for i in sorted(links):
        stack = [i]
        while stack:
            k = stack.pop()
            if k not in least:
                least[k] = i
                stack += links[k]
    return sorted((i, len(links[i]), least[i], least[i] == i) for i, _, _ in rows)


def made_up(n, size, rng):
    """Vectors around few centres, some of them copies, some unusable."""
    centres = rng.normal(size=(max(1, n // 8), size))
    rows = []
    for k, i in enumerate(rng.permutation(10 * n)[:n].tolist()):
        vector = centres[rng.integers(len(centres))] + rng.normal(size=size) * rng.choice([0, 0.1, 0.3, 0.5])
        rows.append((i, np.float32(vector * rng.choice([1, 50])).tolist(), [0, 0, 0, 1, 2, None][k % 6]))
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1)]
    return rows + [(10 * n + k, v, 0) for k, v in enumerate(odd)]


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_groups, "SORTED_ROWS", 8 * block_rows)
    rows = made_up(600, 6, np.random.default_rng(block_rows))
    got = vector_groups.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 0.93)


def test_distant_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 50)
    met = []
    angles = np.linspace(0, 6.28, 2000)
    vectors = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))], 0) for k, a in enumerate(angles)], SCHEMA)
    near_blocks = vector_groups.near_blocks
    monkeypatch.setattr(vector_groups, "near_blocks", lambda *args: met.append(near_blocks(*args)) or met[0])
    assert vector_groups.near_duplicates(vectors, cosine=0.9999).where("n_links > 0").count() == 2000
    assert met[0].count() < 0.3 * 40 * 41 / 2


def test_repeated_rows_other_columns_and_empty_tables(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (7, [1.0, 0.1], 1), (8, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("node", "part", "block", "place", "content", "share")})
    got = vector_groups.near_duplicates(vectors)
    assert sorted(map(tuple, got.collect()), key=repr) == [(5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (8, 0, 8, True), (None, 0, None, None)]
    assert vector_groups.near_duplicates(vectors.limit(0)).collect() == []
