"""Remove runs of lines that repeat an earlier run, by fingerprints of windows.

A window is a sequence of whole lines just long enough to hold `RUN_WORDS`
words, and its fingerprint is the hash of all its lines, blank ones included.
One window begins at every line and one ends there, so that the windows inside
a run of that many words cover all of its lines.  A line therefore belongs to
a repeated run exactly if one of its windows stands earlier in the collection,
and the first holder of each fingerprint is the only one to compare with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from pointjoin.llm.columns import unused
from pointjoin.llm.shingles import mix, powers, runs_of_texts, word_hashes
from pointjoin.sources.shared import shared_folder
from pointjoin.sources.tables import read_table

RUN_WORDS = 10
#: Makes blank lines, whose hash is 0, count in a fingerprint.
_LINE = np.uint64(0x9E3779B97F4A7C15)


def line_table(data: np.ndarray, begin: int, end: int, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word count of every line of one text; a line without words has hash 0."""
    breaks = np.flatnonzero(data[begin:end] == 10) + begin
    cuts = np.searchsorted(starts, np.concatenate(([begin], breaks, [end])))
    counts = np.diff(cuts)
    order = np.arange(len(words), dtype=np.uint64)
    order -= np.repeat(cuts[:-1], counts).astype(np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * (2 * order + np.uint64(3)) ** np.uint64(3))))
    return (sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64), counts


def windows(hashes: np.ndarray, counts: np.ndarray, run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first and last line of the shortest windows of `run_words` words that begin or end at each line."""
    n = len(hashes)
    total = np.concatenate(([0], np.cumsum(counts)))
    lines = np.arange(n)
    ends = np.searchsorted(total, total[:-1] + run_words) - 1  # n if too few words follow
    begins = np.searchsorted(total, total[1:] - run_words, "right") - 1  # -1 if too few words precede
    ahead, behind = ends < n, begins >= 0
    pairs = np.unique(np.concatenate((lines[ahead] * n + ends[ahead], begins[behind] * n + lines[behind])))
    first, last = pairs // max(n, 1), pairs % max(n, 1)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(hashes.view(np.uint64) ^ _LINE) * up[:n], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * down[first]).view(np.int64), first.astype(np.int32), last.astype(np.int32)


_WINDOWS = StructType([
    StructField("prints", ArrayType(LongType())), StructField("firsts", ArrayType(IntegerType())), StructField("lasts", ArrayType(IntegerType())),
])


@F.arrow_udf(_WINDOWS)
def _windows(texts: pa.Array) -> pa.Array:
    columns: tuple[list, list, list] = ([], [], [])
    for data, bounds in runs_of_texts(texts):
        starts, words = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        for k in range(len(bounds) - 1):
            own = slice(cuts[k], cuts[k + 1])
            hashes, counts = line_table(data, bounds[k], bounds[k + 1] - 1, starts[own], words[own])
            for column, values in zip(columns, windows(hashes, counts), strict=True):
                column.append(values)
    types = (pa.int64(), pa.int32(), pa.int32())
    arrays = []
    for column, kind in zip(columns, types, strict=True):
        offsets = np.concatenate(([0], np.cumsum([len(v) for v in column]))).astype(np.int32)
        values = np.concatenate(column) if column else np.zeros(0)
        arrays.append(pa.ListArray.from_arrays(offsets, pa.array(values.astype(kind.to_pandas_dtype()))))
    return pa.StructArray.from_arrays(arrays, ["prints", "firsts", "lasts"])


@F.arrow_udf(ArrayType(BooleanType()))
def _covered(found: pa.Array) -> pa.Array:
    """For each text, whether each line up to the last repeated one lies in a repeated window."""
    offsets, values = found.offsets.to_numpy(), found.values
    firsts, lasts = values.field("first").to_numpy(), values.field("last").to_numpy()
    covered = []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        size = int(lasts[begin:end].max(initial=-1)) + 2
        steps = np.bincount(firsts[begin:end], minlength=size) - np.bincount(lasts[begin:end] + 1, minlength=size)
        covered.append(np.cumsum(steps)[:-1] > 0)
    sizes = np.concatenate(([0], np.cumsum([len(c) for c in covered]))).astype(np.int32)
    return pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(covered) if covered else np.zeros(0, bool)))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """Delete runs of lines that repeat a run earlier in the collection.

    Lines are equal when their words are, with A-Z lower-cased; blank lines
    match each other.  A run has at least `RUN_WORDS` words.  Earlier means a
    smaller integer id, then a smaller hash of the text, then an earlier line;
    rows without an id come last, and equal rows count as one.  Nulls and
    texts without a repeated run stay as they are, and a text that is all
    repetition becomes empty.

    Returns the columns of `docs` and, if named, `removed_col`, the number of
    lines deleted; if `docs` has a column of that name, the new one gets a
    leading underscore.
    """
    shared_folder(docs.sparkSession)
    doc, body, gone = (unused(docs, name) for name in ("doc_key", "body_key", "gone"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.withColumns({doc: key, body: F.xxhash64(text_col)})
    prints = (
        keyed.where(F.length(text_col) > 0).select(F.col(doc).alias("doc"), F.col(body).alias("body"), _windows(text_col).alias("windows"))
        .select("doc", "body", "windows.*").checkpoint()
        .select("doc", "body", F.explode(F.arrays_zip("prints", "firsts", "lasts")).alias("window"))
        .select("doc", "body", F.col("window.prints").alias("print"), F.col("window.firsts").alias("first"), F.col("window.lasts").alias("last"))
    )
    sources = (
        prints.groupBy("print").agg(F.min(F.struct("doc", "body", "first", "last")).alias("source"), F.count(F.lit(1)).alias("uses"))
        .where(F.col("uses") > 1).select("print", "source")
    )
    # Within one text a window repeats its source only if it begins after the source's end.
    elsewhere = (F.col("doc") != F.col("source.doc")) | (F.col("body") != F.col("source.body"))
    found = prints.join(sources, "print").where(elsewhere | (F.col("first") > F.col("source.last")))
    per_text = (
        found.groupBy(F.col("doc").alias(doc), F.col("body").alias(body)).agg(F.collect_list(F.struct("first", "last")).alias(gone))
        .withColumn(gone, _covered(gone))
    )
    kept = F.filter(F.split(text_col, "\n"), lambda line, k: ~F.coalesce(F.get(F.col(gone), k), F.lit(False)))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = keyed.join(per_text, [doc, body], "left")
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if removed_col:
        columns.append(F.when(F.col(gone).isNull(), 0).otherwise(F.size(F.filter(gone, lambda line: line))).alias(unused(docs, removed_col)))
    return joined.select(columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document, or an earlier part, already has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), removed_col="removed_lines")
