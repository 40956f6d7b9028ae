"""Passages that repeat themselves at once, found word by word.

Reading on, each word meets the earlier places where it stood.  Every such
place lies on a diagonal, named by its distance (the lag), whose length of
matching words grows by one, or ends when the next word does not continue it.
A diagonal that ends with at least as many matches as its lag has seen a
passage repeat, and the run is reported there and then.  Only words whose
neighbours were there before too are looked at, since every run needs several
matches in a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointjoin.llm.columns import unused
from pointjoin.llm.shingles import mix

#: Words that a run has at least.
SHORTEST_RUN = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _earlier_places(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of equal stretches of `size` words, grouped and ascending; where each place's group begins, and where it stands."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words), 1)}
    codes = mix(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
    stretches = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        stretches = stretches * _STEP + codes[k : k + len(stretches)]
    places = np.argsort(stretches, kind="stable")
    ordered = stretches[places]
    begins = np.maximum.accumulate(np.where(np.concatenate(([True], ordered[1:] != ordered[:-1])), np.arange(len(places)), 0))
    group, standing = np.empty_like(places), np.empty_like(places)
    group[places], standing[places] = begins, np.arange(len(places))
    return places, group, standing


def find_runs(words: list[bytes], shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period.

    A run is a stretch of at least `shortest` words and two periods that has
    this smallest period and cannot be extended.
    """
    size = max(1, (shortest + 1) // 2)  # matches in a row that the shortest run has
    if len(words) < max(shortest, 2):
        return []
    places, group, standing = _earlier_places(words, size)
    since, latest = np.zeros(len(words), np.int64), np.full(len(words), -2, np.int64)
    active, runs, previous = np.zeros(0, np.int64), [], -2

    def end(lags: np.ndarray, at: int) -> None:
        matches = at - since[lags] + size
        for lag, matched in zip(lags.tolist(), matches.tolist(), strict=True):
            if matched >= lag and matched + lag >= shortest:
                runs.append((int(since[lag]) - lag, matched + lag, lag))

    known_before = np.flatnonzero(standing > group)
    # A row of such places gives no diagonal more matches than it is long, so longer lags cannot end as runs.
    rows = np.split(known_before, np.flatnonzero(np.diff(known_before) > 1) + 1)
    longest = np.repeat([len(row) + size - 1 for row in rows], [len(row) for row in rows])
    nearest = known_before - places[standing[known_before] - 1]
    worth = nearest <= longest
    columns = known_before, nearest, places[group[known_before]], longest
    only, begun = 0, 0  # the only active lag, if there is just one, and where its matches began
    for at, lag, earliest, longest_lag in zip(*(c[worth].tolist() for c in columns), strict=True):
        if lag == only and at == previous + 1 and at - begun + size >= lag and earliest >= begun - lag:
            latest[lag] = previous = at  # deep inside a run, with no earlier place outside it
            continue
        if at != previous + 1:
            end(active, previous)
            active = active[:0]
        known = places[group[at] : standing[at]]
        begun = int(since[lag]) if latest[lag] == at - 1 else at
        if at - begun + size >= lag:
            # Inside a run of the nearest lag, all earlier places are whole periods away and tell nothing new.
            known = known[: np.searchsorted(known, begun - lag)]
            lags = np.concatenate(([lag], at - known[::-1]))
        else:
            lags = at - known[::-1]
        lags = lags[: np.searchsorted(lags, longest_lag, "right")]
        fresh = lags[latest[lags] != at - 1]
        since[fresh] = at
        for lag in lags[at - since[lags] + size >= lags].tolist():
            lags = lags[(lags <= lag) | (lags % lag != 0) | (at - lags < since[lag] - lag)]
        latest[lags] = at
        end(active[latest[active] != at], previous)
        active, previous = lags, at
        only = int(lags[0]) if len(lags) == 1 else 0
        begun = int(since[only])
    end(active, previous)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by single spaces."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def _runs_and_text(texts: pa.Array) -> pa.Array:
    runs, kept = [], []
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()
        found = find_runs(words)
        runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
        kept.append(without_repeats(words, found))
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "text"])


def add_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Add every text's runs of repeated words, and the text without the repeats.

    Words are parted by ASCII white space and compared exactly.  `runs_col`
    lists start (a word number from 0), length and period in words;
    `collapsed_col` keeps each run's first period only.  Null and empty texts
    have no runs and an empty collapsed text.  If `docs` has a column of
    either name, the new one gets a leading underscore.
    """
    runs_col, collapsed_col = unused(docs, runs_col), unused(docs, collapsed_col)
    found = unused(docs, "found")
    search = F.arrow_udf(_runs_and_text, "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>")
    rows = docs.withColumn(found, search(F.col(text_col)))
    return rows.select(*docs.columns, F.col(found)["runs"].alias(runs_col), F.col(found)["text"].alias(collapsed_col))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; `exponent_milli` is how often it repeats, in thousandths.
    """
    rows = add_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    length, period = best["length"], -best["period"]
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["start"]).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
