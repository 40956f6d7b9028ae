"""Parse raw lines of headerless point files into typed points.

A line is accepted when, after stripping white space from the line and from
each comma-separated field, it has at least two fields and the first two are
plain decimal numbers that are finite as doubles.  Everything else goes to a
quarantine with a reason.  All tests are built-in string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits with an optional decimal
# point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _classify(lines: DataFrame, text: str) -> DataFrame:
    stripped = strip_space(F.col(text))
    fields = F.split(stripped, ",", -1)
    f1 = strip_space(F.get(fields, 0))
    f2 = strip_space(F.get(fields, 1))
    x = f1.try_cast("double")
    y = f2.try_cast("double")
    finite_x = x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    finite_y = y.isNotNull() & (F.abs(y) < F.lit(float("inf")))
    reason = (
        F.when(stripped == "", F.lit("blank line"))
        .when(F.size(fields) < 2, F.lit("fewer than two fields"))
        .when((f1 == "") | (f2 == ""), F.lit("empty field"))
        .when(~f1.rlike(PLAIN_DECIMAL) | ~f2.rlike(PLAIN_DECIMAL), F.lit("not a plain decimal number"))
        .when(~finite_x | ~finite_y, F.lit("not finite as a double"))
    )
    return lines.withColumn("_reason", reason).withColumn(
        "_x", F.when(F.col("_reason").isNull(), x)
    ).withColumn("_y", F.when(F.col("_reason").isNull(), y))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): a line delivered twice counts once."""
    return lines.dropDuplicates(["file_path", "line_no"])


def parse_point_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Classify each line; adds `layer`, `x`, `y` (null when rejected) and `reason`.

    `layer` is the part of file_path before the first '/'.
    """
    out = _classify(lines, text)
    return out.select(
        *[F.col(c) for c in lines.columns],
        F.substring_index(F.col("file_path"), "/", 1).alias("layer"),
        F.col("_x").alias("x"),
        F.col("_y").alias("y"),
        F.col("_reason").alias("reason"),
    )


def accepted_points(parsed: DataFrame) -> DataFrame:
    """The typed point table: accepted lines only."""
    return parsed.where(F.col("reason").isNull()).select("file_path", "line_no", "layer", "x", "y")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines exactly as delivered, with a reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line_text", "reason")
