"""Runs of repeated words against a search over all periods, on made-up texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pointjoin.llm.word_runs import add_runs, find_runs, run_report


def all_runs(words, shortest):
    """Every maximal stretch of every period, without those that have a smaller period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - period + 1):
            matches = k + period < len(words) and words[k] == words[k + period]
            if matches and start is None:
                start = k
            elif not matches and start is not None:
                if k - start >= period and k - start + period >= shortest:
                    found.setdefault((start, k - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng):
    """Words of few kinds, with powers of a random phrase and repeated stretches put in."""
    words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 4)):
        at = rng.randint(0, len(words))
        phrase = [rng.choice("abcde") for _ in range(rng.randint(1, 9))]
        words[at:at] = (phrase * rng.randint(1, 8))[: rng.randint(1, 60)]
        if rng.random() < 0.5:
            at = rng.randint(0, len(words))
            words += words[at:] + words[at : at + rng.randint(0, 20)]
    return words


@pytest.mark.parametrize("shortest", [1, 2, 5, 12])
def test_runs_match_a_search_over_all_periods(shortest):
    rng = random.Random(shortest)
    for _ in range(1500):
        words = made_up(rng)
        assert find_runs([w.encode() for w in words], shortest) == all_runs(words, shortest), words


def test_long_texts_of_one_word_or_one_line():
    assert find_runs([b"no"] * 200_000) == [(0, 200_000, 1)]
    line = [b"%d" % k for k in range(40)]
    assert find_runs([b"x", *line * 2_000, b"y"]) == [(1, 80_000, 40)]


def test_columns_of_the_report_and_odd_rows(spark):
    text = "É a b c d " + "x  Y\n" * 7 + "end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, " \n"), (1, text)], "doc_id long, text string").withColumn("found", F.lit("other"))
    got = {r.doc_id: r for r in run_report(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, empty, empty) and tuple(got[3])[1:] == tuple(got[2])[1:]
    digests = [hashlib.sha256(s.encode()).hexdigest() for s in ("4,14,2\n", "É a b c d x Y end")]
    assert tuple(got[1]) == (1, 1, 4, 14, 2, 7000, *digests)
    runs = add_runs(docs).where("doc_id = 1").first()
    assert [tuple(r) for r in runs.runs] == [(4, 14, 2)] and runs.collapsed == "É a b c d x Y end"
    assert run_report(docs.limit(0)).collect() == []
    assert add_runs(docs.withColumn("Runs", F.lit(1))).columns[-3:] == ["Runs", "_runs", "collapsed"]
