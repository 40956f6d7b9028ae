"""Bounds, dispersion and order statistics of point tables.

Every statistic is one grouped aggregation that Spark combines map-side, so a
layer holding a third of all rows adds partial states, not a hot task.  The
exact rank selection avoids sorting a whole group in one task: an approximate
sketch brackets the wanted rank, and only the rows inside the bracket are
ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType


def bounds(points: DataFrame, by: list[str] | None = None, x: str = "x", y: str = "y") -> DataFrame:
    """Point count and bounding box, overall or per group `by`."""
    aggs = [
        F.count(F.lit(1)).alias("n_points"),
        F.min(x).alias("xmin"),
        F.max(x).alias("xmax"),
        F.min(y).alias("ymin"),
        F.max(y).alias("ymax"),
    ]
    return points.groupBy(*(by or [])).agg(*aggs)


def joint_bounds(a: DataFrame, b: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Smallest box holding both tables."""
    both = a.select(F.col(x).alias("x"), F.col(y).alias("y")).unionByName(
        b.select(F.col(x).alias("x"), F.col(y).alias("y"))
    )
    return bounds(both).drop("n_points")


def dispersion(points: DataFrame, by: list[str] | None = None, x: str = "x", y: str = "y") -> DataFrame:
    """Sample variance per axis (divisor n - 1) and their sum; null under two rows."""
    out = points.groupBy(*(by or [])).agg(
        F.var_samp(x).alias("var_x"), F.var_samp(y).alias("var_y"), F.count(F.lit(1)).alias("_n")
    )
    vx = F.when(F.col("_n") >= 2, F.col("var_x"))
    vy = F.when(F.col("_n") >= 2, F.col("var_y"))
    return out.select(*(by or []), vx.alias("var_x"), vy.alias("var_y"), (vx + vy).alias("total_var"))


def layer_summary(points: DataFrame, by: str = "layer") -> dict:
    """Count, box and variances per group, collected to the driver.

    The result has one small row per group (per layer), so its size is
    bounded by the catalogue, not by the data.
    """
    rows = (
        points.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("x").alias("xmin"),
            F.max("x").alias("xmax"),
            F.min("y").alias("ymin"),
            F.max("y").alias("ymax"),
            F.var_samp("x").alias("var_x"),
            F.var_samp("y").alias("var_y"),
        )
        .collect()
    )
    out = {}
    for r in rows:
        d = r.asDict()
        if d["n"] < 2:
            d["var_x"] = d["var_y"] = None
        d["total_var"] = None if d["var_x"] is None else d["var_x"] + d["var_y"]
        out[d.pop(by)] = d
    return out


def approx_quantiles(
    points: DataFrame, value: str, probabilities: list[float], by: list[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group as an array, each a data value.

    With accuracy A the returned value's rank is within n / A of the target.
    """
    return points.groupBy(*by).agg(
        F.percentile_approx(F.col(value), F.array(*[F.lit(float(p)) for p in probabilities]), accuracy).alias(
            "quantiles"
        )
    )


def axis_median_approx(points: DataFrame, by: list[str], relative_error: float = 0.1) -> DataFrame:
    """Approximate median of x and of y per group: (by..., axis, median)."""
    accuracy = max(1, int(round(1.0 / relative_error))) if relative_error > 0 else 1_000_000
    # A tighter sketch than the error allows costs little and keeps the answer
    # far inside the allowed rank band.
    accuracy = max(accuracy, 1000)
    long_form = _axes_long(points, by)
    return long_form.groupBy(*by, "axis").agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))


def _axes_long(points: DataFrame, by: list[str]) -> DataFrame:
    return points.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("x").alias("axis"), F.col("x").alias("v")),
                F.struct(F.lit("y").alias("axis"), F.col("y").alias("v")),
            )
        ).alias("_p"),
    ).select(*by, "_p.axis", "_p.v")


def select_rank(
    values: DataFrame,
    by: list[str],
    value: str,
    rank: Column,
    near: float,
    accuracy: int = 100000,
    slack: int = 4,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Exact value at a 1-based rank per group, computed without a global sort.

    `rank` is an expression of the group size, a column named "n" (for the
    lower median, ceil(n / 2)); `near` is the probability that rank is close
    to (0.5 for a median).  One aggregation counts each group and sketches
    the values just below and above `near`; rows under that bracket are
    counted and only the rows inside it are ranked.  The sketch's rank error
    is at most n / accuracy, so the bracket holds the wanted row; a group
    whose check fails anyway (tiny groups) is redone with an open bracket.
    `tiebreak` columns order rows of equal value.  Returns (by..., n, value,
    tiebreak...).
    """
    v = F.col(value)
    lo_p = max(0.0, near - slack / accuracy)
    hi_p = min(1.0, near + slack / accuracy)
    stats = (
        values.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(v, F.array(F.lit(lo_p), F.lit(hi_p)), accuracy).alias("_b"),
        )
        .select(
            *by,
            "n",
            rank.cast("long").alias("_k"),
            F.col("_b")[0].alias("_lo"),
            F.col("_b")[1].alias("_hi"),
        )
    )
    return _select_in_bracket(values, stats, by, value, tiebreak or [])


def _select_in_bracket(
    values: DataFrame, stats: DataFrame, by: list[str], value: str, tiebreak: list[str]
) -> DataFrame:
    v = F.col(value)
    joined = values.join(F.broadcast(stats), by)
    below = joined.groupBy(*by).agg(
        F.count(F.when(v < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when((v >= F.col("_lo")) & (v <= F.col("_hi")), 1)).alias("_inside"),
    )
    checked = stats.join(below, by).withColumn("_r", F.col("_k") - F.col("_below"))
    ok = (F.col("_r") >= 1) & (F.col("_r") <= F.col("_inside"))
    # Open the bracket of any group whose check failed.
    fixed = checked.select(
        *by,
        "n",
        F.when(ok, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(ok, F.col("_r")).otherwise(F.col("_k")).alias("_r"),
    )
    inside = values.join(F.broadcast(fixed), by).where((v >= F.col("_lo")) & (v <= F.col("_hi")))
    # Equal values are interchangeable, so count them (combined map-side) and
    # rank distinct values: a run of ties, however long, is one row.
    counts = inside.groupBy(*by, "n", "_r", v).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*by).orderBy(v).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(upto))
    hit = (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
    chosen = cum.where(hit).select(*by, "n", v, (F.col("_r") - F.col("_cum") + F.col("_c")).alias("_r"))
    if not tiebreak:
        return chosen.select(*by, "n", v.alias(value))
    # Among the rows of the chosen value, the wanted one is the _r-th by the
    # tiebreak columns.
    tied = inside.select(*by, v, *tiebreak).join(chosen, [*by, value])
    if len(tiebreak) == 1 and isinstance(values.schema[tiebreak[0]].dataType, (LongType, IntegerType)):
        return select_by_integer_rank(tied, by, tiebreak[0]).select(*by, "n", v.alias(value), *tiebreak)
    w = Window.partitionBy(*by).orderBy(*[F.col(c) for c in tiebreak])
    ranked = tied.withColumn("_pos", F.row_number().over(w))
    return ranked.where(F.col("_pos") == F.col("_r")).select(*by, "n", v.alias(value), *tiebreak)


# A range of rows this small is ranked with a window in one task.
RANK_WINDOW_ROWS = 1_000_000
# Each narrowing pass cuts a range of integers into this many equal parts.
RANK_BUCKETS = 4096


def select_by_integer_rank(rows: DataFrame, by: list[str], t: str) -> DataFrame:
    """The row holding the _r-th smallest integer `t` of each group.

    `rows` carries by..., t and the wanted 1-based rank _r (constant per
    group).  Instead of ranking a group in one task, its range of t is cut
    into RANK_BUCKETS equal parts whose rows are counted (combined
    map-side); the part holding the rank becomes the new range, with the
    rank less the rows before it.  Each pass divides the width of the range
    by RANK_BUCKETS, so a 64-bit range needs at most six passes before every
    range holds at most RANK_WINDOW_ROWS rows and is ranked with a window.
    The per-group ranges are control data, one row per group.
    """
    spark = rows.sparkSession
    tc = F.col(t)
    state = rows.groupBy(*by).agg(
        F.min(t).alias("_tlo"), F.max(t).alias("_thi"), F.first("_r").alias("_r"), F.count(F.lit(1)).alias("_m")
    )
    schema = state.schema
    state_rows = state.collect()
    for _ in range(8):
        if all(r["_m"] <= RANK_WINDOW_ROWS or r["_tlo"] == r["_thi"] for r in state_rows):
            break
        current = spark.createDataFrame(state_rows, schema)
        within = rows.drop("_r").join(F.broadcast(current), by).where(
            (tc >= F.col("_tlo")) & (tc <= F.col("_thi"))
        )
        width = F.col("_thi").cast("double") - F.col("_tlo").cast("double") + F.lit(1.0)
        offset = tc.cast("double") - F.col("_tlo").cast("double")
        part = F.least(F.floor(offset / width * F.lit(float(RANK_BUCKETS))), F.lit(RANK_BUCKETS - 1))
        parts = within.groupBy(*by, "_r", part.alias("_p")).agg(
            F.count(F.lit(1)).alias("_c"), F.min(t).alias("_plo"), F.max(t).alias("_phi")
        )
        upto = Window.partitionBy(*by).orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = parts.withColumn("_cum", F.sum("_c").over(upto))
        hit = (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
        state_rows = (
            cum.where(hit)
            .select(
                *by,
                F.col("_plo").alias("_tlo"),
                F.col("_phi").alias("_thi"),
                (F.col("_r") - F.col("_cum") + F.col("_c")).alias("_r"),
                F.col("_c").alias("_m"),
            )
            .collect()
        )
    current = spark.createDataFrame(state_rows, schema).select(*by, "_tlo", "_thi", F.col("_r").alias("_rr"))
    within = rows.join(F.broadcast(current), by).where((tc >= F.col("_tlo")) & (tc <= F.col("_thi")))
    w = Window.partitionBy(*by).orderBy(tc)
    ranked = within.withColumn("_pos", F.row_number().over(w))
    return ranked.where(F.col("_pos") == F.col("_rr")).drop("_tlo", "_thi", "_rr", "_pos")


def lower_median(values: DataFrame, by: list[str], value: str = "v") -> DataFrame:
    """Exact value at position ceil(n/2) per group: (by..., n, value)."""
    return select_rank(values, by, value, F.ceil(F.col("n") / F.lit(2.0)), near=0.5)


def axis_median_exact(points: DataFrame, by: list[str]) -> DataFrame:
    """Exact lower median of x and of y per group: (by..., axis, median)."""
    long_form = _axes_long(points, by)
    return lower_median(long_form, [*by, "axis"], "v").select(*by, "axis", F.col("v").alias("median"))


def axis_quantiles_approx(
    points: DataFrame, by: list[str], probabilities: list[float], accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of x and y per group: (by..., axis, q, value)."""
    long_form = _axes_long(points, by)
    q = approx_quantiles(long_form, "v", probabilities, [*by, "axis"], accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(
        *by, "axis", F.explode(F.arrays_zip(probs.alias("q"), F.col("quantiles").alias("value"))).alias("_z")
    ).select(*by, "axis", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
