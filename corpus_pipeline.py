"""Turn a table of raw documents into tokens ready for training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
and read back before the next one, so a lost executor repeats one stage at
most.  All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.llm.bpe import encode_texts, read_vocabulary
from pointjoin.llm.columns import unused
from pointjoin.llm.line_dedup import remove_repeated_lines
from pointjoin.llm.mixing import mix_sources
from pointjoin.llm.quality import keep_good_texts
from pointjoin.llm.similarity_join import keep_one_per_group
from pointjoin.sources.shared import new_folder
from pointjoin.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labels, scores below one half."""
    return keep_good_texts(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines seen in an earlier document, and documents of which nothing is left; texts empty from the start stay."""
    removed = unused(docs, "removed_lines")
    return remove_repeated_lines(docs, removed_col=removed).where((F.col(removed) == 0) | (F.length("text") > 0)).drop(removed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in shuffled order."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; the texts themselves are not kept."""
    encoded = encode_texts(docs, read_vocabulary(spark))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("reject low quality", reject_low_quality),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = read_table(spark, folder, "documents")
    work = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{work}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
