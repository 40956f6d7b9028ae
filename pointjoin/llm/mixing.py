"""Mix sources to target weights by Poisson replication.

Each source gets the repetition rate that brings its expected share of the
output to its weight.  A document's number of copies is a Poisson draw with
that mean, found by inverting the distribution at a number hashed from the
seed and the document, so a rerun or a retried task makes the same copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pointjoin.llm.columns import unused
from pointjoin.sources.tables import read_table

#: Up to this many probabilities (16 MB), the table of all sources is broadcast.
BROADCAST_STEPS = 2_000_000
#: Beyond that, each source's rows are spread over this many join keys.
SPREAD = 64
#: Default weights are source sizes to this power: large sources still lead, but less.
TEMPER = 0.7


def log_poisson(rate: Column, k: Column) -> Column:
    """Logarithm of the probability that a Poisson number with this mean is k."""
    stirling = F.log(2 * math.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3))) + 1 / (1260 * F.pow(k, F.lit(5)))
    return F.when(k <= 20, k * F.log(rate) - rate - F.log(F.factorial(k.cast("int")))).otherwise(k * F.log(rate / k) + k - rate - stirling)


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, least, steps): cumulative Poisson probabilities of each source's numbers from `least` up.

    Only numbers within 12 standard deviations of the rate are listed; all
    others together are less likely than a 53-bit number can tell from 0.
    """
    reach = 12 * F.sqrt("rate")
    numbers = F.sequence(F.greatest(F.floor(F.col("rate") - reach), F.lit(0)), F.ceil(F.col("rate") + reach + 20))
    likely = rates.where("rate > 0").withColumn("k", F.explode(numbers)).withColumn("p", F.exp(log_poisson(F.col("rate"), F.col("k"))))
    likely = likely.withColumn("p", F.sum("p").over(W.partitionBy("source").orderBy("k")))
    return likely.groupBy("source").agg(F.min("k").alias("least"), F.sort_array(F.collect_list("p")).alias("steps"))


def source_rates(docs: DataFrame, source_col: str, weights: DataFrame | None, growth: float) -> DataFrame:
    """Repetition rate of every source: (source, rate)."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("rows", F.lit(TEMPER)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "rows", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        )
    total = weighted.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("weight") / total["weight"] * growth * total["rows"] / F.col("rows")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    growth: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """Repeat documents so that sources meet their target weights, and shuffle them.

    `weights` has (source, weight); sources it lacks, and weights below 0, get
    none.  Without it, weights are source sizes to the power `TEMPER`.  A null
    source is a source of its own.  The result has about `growth` times the
    rows of `docs` in a random but repeatable order, with the columns of
    `docs` and, if named, `copy_col` counting a document's copies from 1; if
    `docs` has a column of that name, the new one gets a leading underscore.
    """
    rates = poisson_steps(source_rates(docs, source_col, weights, growth))
    few = (rates.agg(F.sum(F.size("steps"))).first()[0] or 0) <= BROADCAST_STEPS
    draw, least, steps, source, spread, copy, place = (unused(docs, c) for c in ("draw", "least", "steps", "rate_source", "spread", "copy_no", "place"))
    hashed = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    drawn = docs.withColumn(draw, F.shiftrightunsigned(hashed, 11) * F.lit(2.0**-53))
    rates = rates.select(F.col("source").alias(source), F.col("least").alias(least), F.col("steps").alias(steps))
    same = drawn[source_col].eqNullSafe(rates[source])
    if few:
        joined = drawn.join(F.broadcast(rates), same)
    else:
        drawn = drawn.withColumn(spread, F.pmod(hashed, F.lit(SPREAD)))
        spread_rates = rates.withColumn(f"{spread}_of", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = drawn.join(spread_rates, drawn[source_col].eqNullSafe(spread_rates[source]) & (drawn[spread] == spread_rates[f"{spread}_of"]))
    copies = (F.col(least) + F.size(F.filter(F.col(steps), lambda p: p <= F.col(draw)))).cast("int")
    mixed = (
        joined.withColumn(copy, copies).where(F.col(copy) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(draw), F.col(id_col), F.col(copy)))
        .repartition(F.col(place)).sortWithinPartitions(place)
    )
    return mixed.select(*[mixed[c] for c in docs.columns], *([F.col(copy).alias(unused(docs, copy_col))] if copy_col else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated to tempered source weights, in shuffled order."""
    return mix_sources(read_table(spark, folder, "documents"), copy_col="copy_no")
