"""The prefix tree against a tree built turn by turn, on made-up conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pointjoin.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def tree(conversations):
    """Every prefix of {id: [(role, text), ...]} as the tuple that the operator returns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        rows.append((
            min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def rows_of(spark, conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


@pytest.mark.parametrize("rows_per_stretch", [7, 40, 100_000])
def test_prefixes_match_a_tree_built_turn_by_turn(spark, monkeypatch, rows_per_stretch):
    monkeypatch.setattr(prefix_trie, "ROWS_PER_STRETCH", rows_per_stretch)
    rng = random.Random(1)
    turns = [("user", "Hi"), ("user", "é😀"), ("assistant", "Hi"), ("", ""), ("us", "erHi")]
    made_up = {rng.randrange(10**6): [rng.choice(turns[: rng.randint(1, 5)]) for _ in range(rng.choice([0, 1, 2, 3, 3, 3, 12]))] for _ in range(60)}
    made_up |= {10**7 + k: [("user", "the same")] * 3 for k in range(20)}
    got = prefix_trie.prefix_trie(*rows_of(spark, made_up)).collect()
    assert sorted(map(tuple, got), key=repr) == tree(made_up)


def test_nulls_ties_repeats_and_other_columns(spark):
    rows = [(1, None, "user", "a"), (1, 2, None, None), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("path", "stretch", "digest", "key", "lengths")})
    got = prefix_trie.prefix_trie(turns)
    assert sorted(map(tuple, got.collect()), key=repr) == tree({1: [("user", "a"), ("", "")], 2: [("user", "a"), ("user", "a")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
