"""Validation jobs over the request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointjoin.plans import specs as specops
from pointjoin.sources.tables import read_table


def join_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distance-join request can run, with which method, or why not."""
    return specops.join_spec_validation(read_table(spark, folder, "join_specs"), read_table(spark, folder, "layers"))


def gen_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each synthetic-point request can run, or why not."""
    return specops.gen_spec_validation(read_table(spark, folder, "gen_specs"))


def box_query_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each rectangle query can match points, or why not."""
    return specops.box_query_validation(read_table(spark, folder, "query_boxes"), read_table(spark, folder, "layers"))
