"""Quality scores of texts from their statistics, by kernel ridge regression.

Random Fourier features (Rahimi and Recht, 2007) turn a Gaussian kernel over
document statistics into a linear model.  Its normal equations are sums, so
every partition adds up its own labelled rows and the driver solves one small
system.  The sums are kept per fold: scores of each fold by the model of the
others calibrate the final model with an isotonic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pointjoin.llm.shingles import runs_of_texts, word_hashes
from pointjoin.sources.shared import shared_folder
from pointjoin.sources.tables import read_table

FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
FOLDS = 4
#: At most about this many labelled rows are used for fitting, chosen by a hash of their id.
TRAINING_ROWS = 400_000

_LETTER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _MARK, _SYMBOL, _OTHER = range(9)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    kinds[128:] = _OTHER
    for chars, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", _LETTER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER), (b"0123456789", _DIGIT),
        (b" \t\r\v\f", _SPACE), (b"\n", _BREAK), (b".,;:'\"()-", _STOP), (b"!?", _MARK),
    ):
        kinds[list(chars)] = kind
    return kinds


_KINDS = _byte_kinds()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text has all zeros but is scored like any other."""
    rows = []
    for data, bounds in runs_of_texts(texts):
        n = len(bounds) - 1
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(n), sizes)
        kinds = np.bincount(owner * 9 + _KINDS[data[: bounds[-1]]], minlength=9 * n).reshape(n, 9)
        starts, words = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        counts = np.diff(cuts)
        same = np.concatenate(([False], words[1:] == words[:-1]))
        echoes = np.concatenate(([0], np.cumsum(same)))
        distinct, top = np.zeros(n), np.zeros(n)
        for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
            if b > a:
                own = np.sort(words[a:b])
                edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                distinct[k], top[k] = len(edges) - 1, np.diff(edges).max()
        chars, per_word = np.maximum(sizes, 1), np.maximum(counts, 1)
        stats = [np.log1p(sizes), np.log1p(counts), (sizes - kinds[:, _SPACE] - kinds[:, _BREAK]) / per_word / 5]
        stats += [np.sqrt(kinds[:, k] / chars) for k in (_UPPER, _DIGIT, _BREAK, _STOP, _MARK, _SYMBOL, _OTHER)]
        stats += [distinct / per_word, np.log1p(distinct), top / per_word, (echoes[cuts[1:]] - echoes[cuts[:-1]]) / per_word]
        rows.append(np.stack(stats, axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 14))


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    stats = text_statistics(texts)
    offsets = np.arange(len(stats) + 1, dtype=np.int32) * 14
    return pa.ListArray.from_arrays(offsets, stats.ravel())


def statistics(text: Column) -> Column:
    return _statistics(text)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights per held-back fold (the last: none) and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate((waves, np.ones((len(stats), 1))), axis=1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated score from 0 to 1; a small share of the raw score keeps order within the curve's steps."""
        raw = self.features(stats) @ self.weights[-1]
        return 0.998 * np.interp(raw, *self.curve) + 0.002 * np.clip(raw, 0, 1)


def _add_up(rows: DataFrame, terms, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of terms(fold, label, statistics) over all rows.

    Each of a few partitions adds up its own rows and one task adds up their
    sums, so the driver gets a single one.
    """

    def partition_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += terms(batch["fold"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["statistics"]))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def sum_of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py()).reshape(shape)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = rows.coalesce(8).mapInArrow(partition_sum, "total binary").repartition(1)
    # Sorted, so that a rerun adds them up in the same order.
    sums = parts.sortWithinPartitions("total").mapInArrow(sum_of_sums, "total binary").collect()
    return sum((np.frombuffer(r["total"]).reshape(shape) for r in sums), np.zeros(shape))


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on (id, label, statistics) rows; label 1 is good and rows with a null label are left out.

    Without any label every text scores 0.5; with one class only, all scores are that class.
    """
    shared_folder(labelled.sparkSession)
    usable = labelled.where(F.col("label").isNotNull())
    n = usable.count()
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000))
    rows = usable.where(part < int(1_000_000 * min(1.0, TRAINING_ROWS / max(n, 1)))).select(
        F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.col("label").cast("double").alias("label"), "statistics",
    ).checkpoint()  # a bounded table, so the few tasks that add it up read nothing else
    moments = _add_up(rows, lambda fold, label, x: np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)]), (3, 14))
    count = max(moments[0, 0], 1)
    centre = moments[1] / count
    scale = np.sqrt(np.maximum(moments[2] / count - centre**2, 1e-6))
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre, scale, rng.normal(0, 1 / KERNEL_WIDTH, (14, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros((FOLDS + 1, FEATURES + 1)), (np.array([0.0]), np.array([0.5])),
    )
    if not moments[0, 0]:
        return model

    def equations(fold: np.ndarray, label: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.stack([z[fold == k].T @ np.column_stack((z[fold == k], label[fold == k])) for k in range(FOLDS)])

    per_fold = _add_up(rows, equations, (FOLDS, FEATURES + 1, FEATURES + 2))
    for k in range(FOLDS + 1):
        left = per_fold.sum(0) - (per_fold[k] if k < FOLDS else 0)
        model.weights[k] = np.linalg.solve(left[:, :-1] + RIDGE * max(count, 1) / FEATURES * np.eye(FEATURES + 1), left[:, -1])

    def held_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = (model.features(_matrix(batch["statistics"])) * model.weights[batch["fold"].to_numpy()]).sum(1)
                yield pa.RecordBatch.from_pydict({"label": batch["label"], "raw": pa.array(raw)})

    scores = rows.mapInArrow(held_back, "label double, raw double")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scores)
    model.curve = (curve.boundaries.toArray(), curve.predictions.toArray())
    return model


def quality_score(stats: Column, model: QualityModel) -> Column:
    """Score column from a statistics column."""

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.score(_matrix(x)), 0, 1) if len(x) else np.zeros(0))

    return score(stats)


def held_out(id_col: Column) -> Column:
    """A third of all ids, by checksum, whose labels are never used for fitting."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows outside the held-out third, as fit_quality takes them."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return described.join(known, "doc_id").select(F.col("doc_id").alias("id"), "label", "statistics")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    shared_folder(spark)
    docs = read_table(spark, folder, "documents")
    described = docs.select("doc_id", statistics(F.col("text")).alias("statistics")).checkpoint()
    model = fit_quality(training_rows(described, read_table(spark, folder, "labels")))
    scored = described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is 0.5 or more, with all their columns."""
    shared_folder(docs.sparkSession)
    described = docs.select("doc_id", statistics(F.col("text")).alias("statistics"))
    model = fit_quality(training_rows(described, labels).checkpoint())
    return docs.where(quality_score(statistics(F.col("text")), model) >= 0.5)
