"""Exact duplicate texts by progressive refinement.

Texts are first told apart by their length, then by a hash of their first
characters, and only texts that still share both with another one are hashed
in full.  The surviving (length, prefix) groups travel as a bit set of fixed
size, so the full hash is computed where each text is read and no text is
shuffled.  A text that hits a survivor's bit by chance is merely hashed
without need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.llm.columns import ascii_lower, mark_members
from pointjoin.sources.shared import shared_folder
from pointjoin.sources.tables import read_table

PREFIX_CHARS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """Group equal texts and mark the row that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty.  Of equal texts the row with the largest id stays.
    Rows repeated under one id cannot be told apart and share their mark; a
    row without an id stays only if its whole group has none.

    Returns one row per input row: the id, `keep_id`, `group_size`, `kept`
    and `text_sha256`, which is null for texts told apart without it unless
    `hash_all` asks for the hash of every text.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("body"))
    keyed = texts.select(
        "id", "body", F.octet_length("body").alias("length"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix")
    )
    # Counted in one pass and combined before the shuffle: a text alone with its length is alone here too.
    survivors = keyed.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select("length", "prefix")
    marked = mark_members(keyed, survivors, ["length", "prefix"], "crowded")
    crowded = F.col("crowded")
    digest = F.sha2(F.col("body").cast("binary"), 256)
    hashed = marked.select(
        "id", crowded, (digest if hash_all else F.when(crowded, digest)).alias("text_sha256")
    ).checkpoint()
    groups = (
        hashed.where("crowded")
        .groupBy("text_sha256")
        .agg(F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    keep = F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.col("last_id"))
    return hashed.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the hash of its text."""
    return exact_duplicates(read_table(spark, folder, "documents"), hash_all=True)


#: DuckDB lower() also changes other letters, so A-Z are mapped one by one.
DOCUMENT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM t
"""
