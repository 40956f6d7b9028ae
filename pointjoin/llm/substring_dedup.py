"""Remove repeated passages by content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text.  A chunk begins where the
hash is the least within `REACH` bytes on either side, so borders depend on
the nearby bytes only and an insertion moves no border beyond its own
neighbourhood.  From each border on, as many whole chunks as make up
`PASSAGE_BYTES` are compared by one digest.  So all that is deleted stands
earlier in one piece at least that long; shorter coincidences, and passages
put together from several places, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pointjoin.llm.columns import unused
from pointjoin.llm.shingles import mix, powers, runs_of_texts
from pointjoin.sources.shared import shared_folder
from pointjoin.sources.tables import read_table

REACH = 20
PASSAGE_BYTES = 80

_GEAR = np.random.default_rng(20260302).integers(0, 1 << 32, 256, dtype=np.uint32)
_DIGEST = np.random.default_rng(20260303).integers(1, 1 << 63, 256, dtype=np.uint64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte over the 16 bytes that end there: h = (h << 2) + gear[byte]."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint32(2 * width)
        h = longer
    return h


def _least_within(h: np.ndarray, reach: int) -> np.ndarray:
    """Minimum over the `reach` values from each position on."""
    low, width = h, 1
    while width < reach:
        step = min(width, reach - width)
        shifted = np.full_like(low, np.iinfo(h.dtype).max)
        shifted[:-step] = low[step:]
        low, width = np.minimum(low, shifted), width + step
    return low


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Positions in the bytes at which a new chunk begins, without 0."""
    if len(data) <= 2 * REACH:
        return np.zeros(0, np.int64)
    h = gear_hashes(data)
    ahead = _least_within(h, REACH + 1)
    at = np.arange(REACH, len(h) - REACH)
    # Strictly less than all before, and no more than all after: of equal hashes the first one counts.
    least = (h[at] == ahead[at]) & (h[at] < _least_within(h, REACH)[at - REACH])
    return at[least] + 1


def passage_ends(edges: np.ndarray) -> np.ndarray:
    """For each border that has so much text after it, the number of the border that ends its passage."""
    ends = np.searchsorted(edges, edges + PASSAGE_BYTES)
    return ends[ends < len(edges)]


_CHUNKS = StructType([StructField("digests", ArrayType(LongType())), StructField("sizes", ArrayType(IntegerType()))])


@F.arrow_udf(_CHUNKS)
def _chunks(texts: pa.Array) -> pa.Array:
    digests, sizes = [], []
    for data, bounds in runs_of_texts(texts):
        up, down = powers(len(data) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_DIGEST[data] * up[: len(data)])))
        for begin, end in zip(bounds[:-1].tolist(), (bounds[1:] - 1).tolist(), strict=True):
            edges = np.concatenate(([begin], chunk_borders(data[begin:end]) + begin, [end]))
            if end == begin:
                edges = edges[:1]
            last = passage_ends(edges)
            digests.append(mix((sums[edges[last]] - sums[edges[: len(last)]]) * down[edges[: len(last)]]).view(np.int64))
            sizes.append(np.diff(edges).astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(np.cumsum([0, *map(len, column)]).astype(np.int32), np.concatenate(column) if column else np.zeros(0, kind))
        for column, kind in ((digests, np.int64), (sizes, np.int32))
    ]
    return pa.StructArray.from_arrays(lists, ["digests", "sizes"])


def repeated_spans(sizes: np.ndarray, repeats: np.ndarray) -> list[tuple[int, int]]:
    """(first byte, bytes) of what the repeated passages cover; `repeats` holds their first chunks."""
    edges = np.concatenate(([0], np.cumsum(sizes)))
    repeats = np.sort(repeats)
    begins, ends = edges[repeats], edges[passage_ends(edges)[repeats]]
    first = np.concatenate(([True], begins[1:] > ends[:-1]))
    last = np.concatenate((first[1:], [True]))
    return list(zip(begins[first].tolist(), (ends[last] - begins[first]).tolist(), strict=True))


def _cut(texts: Iterator[pa.RecordBatch], text_col: str, sizes: str, repeats: str, removed: str) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        kept, gone = [], []
        for text, own_sizes, own_repeats in zip(batch[text_col], batch[sizes], batch[repeats], strict=True):
            spans = repeated_spans(own_sizes.values.to_numpy(), own_repeats.values.to_numpy()) if own_repeats.is_valid else []
            if spans:
                data, parts, at = text.as_py().encode(), [], 0
                for begin, length in spans:
                    parts.append(data[at:begin])
                    at = begin + length
                # A border may fall inside a character, whose rest goes with the passage.
                kept.append(b"".join([*parts, data[at:]]).decode("utf-8", "ignore"))
            else:
                kept.append(text.as_py())
            gone.append(sum(length for _, length in spans))
        columns = {c: batch[c] for c in batch.schema.names if c not in (sizes, repeats)}
        columns |= {text_col: pa.array(kept, pa.string()), removed: pa.array(gone, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "removed_bytes") -> DataFrame:
    """Delete passages that an earlier text, or the same text before, has in one piece.

    Earlier means a smaller integer id, then a smaller hash of the text, then
    an earlier place; rows without an id come last, and equal rows count as
    one.  Nulls, and texts without a repeated passage, stay as they are.

    Returns the columns of `docs` and `removed_col`, the UTF-8 bytes deleted;
    if `docs` has a column of that name, the new one gets a leading underscore.
    """
    removed_col = unused(docs, removed_col)
    shared_folder(docs.sparkSession)
    doc, body, sizes, repeats = (unused(docs, name) for name in ("doc_key", "body_key", "sizes", "repeats"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.withColumns({doc: key, body: F.xxhash64(text_col)})
    chunked = (
        keyed.where(F.length(text_col) > 0).select(F.col(doc).alias("doc"), F.col(body).alias("body"), _chunks(text_col).alias("chunks"))
        .select("doc", "body", "chunks.*").checkpoint()
    )
    chunks = chunked.select("doc", "body", F.posexplode("digests").alias("at", "digest"))
    first = (
        chunks.groupBy("digest").agg(F.min(F.struct("doc", "body", "at")).alias("source"), F.count(F.lit(1)).alias("uses"))
        .where(F.col("uses") > 1).select("digest", "source")
    )
    later = chunks.join(first, "digest").where(F.struct("doc", "body", "at") != F.col("source"))
    per_text = later.groupBy("doc", "body").agg(F.collect_set("at").alias("repeats"))
    found = chunked.select("doc", "body", "sizes").distinct().join(per_text, ["doc", "body"]).select(
        F.col("doc").alias(doc), F.col("body").alias(body), F.col("sizes").alias(sizes), F.col("repeats").alias(repeats)
    )
    joined = keyed.join(found, [doc, body], "left").select(*docs.columns, sizes, repeats)
    schema = StructType([*docs.schema.fields, StructField(removed_col, LongType())])
    return joined.mapInArrow(lambda batches: _cut(batches, text_col, sizes, repeats, removed_col), schema)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one already has."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
