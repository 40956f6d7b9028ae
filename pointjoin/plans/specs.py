"""Validation of request tables: distance-join, point-generation and box requests.

Each check is a column expression, so validation is one narrow pass with a
join against the layer catalogue; the first failing check names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointjoin.functions.geometry import is_finite

DEFAULTS = {"nx": 16, "ny": 16, "depth": 6, "fraction": 0.1}


def normalise_name(c) -> Column:
    """Trim white space (any Unicode space) and lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def _catalogue(layers: DataFrame, name: str) -> DataFrame:
    """Catalogue lookup table; the catalogue is a short fixed list, so it is broadcast."""
    return F.broadcast(layers.select(F.col("layer").alias(name), F.lit(True).alias(f"_{name}_known")).distinct())


def validate_join_specs(specs: DataFrame, layers: DataFrame) -> DataFrame:
    """All join_specs columns plus method_norm, valid and reason."""
    m = normalise_name("method")
    method_norm = F.when(m.isin("grid", "kd"), m)
    checked = (
        specs.join(_catalogue(layers, "layer_a"), "layer_a", "left")
        .join(_catalogue(layers, "layer_b"), "layer_b", "left")
        .withColumn("method_norm", method_norm)
    )
    eps = F.col("eps")
    reason = _first_reason(
        [
            (eps.isNull(), "eps is null"),
            (~is_finite(eps), "eps is not finite"),
            (eps < 0, "eps is negative"),
            (F.col("method_norm").isNull(), "unknown method"),
            (F.col("_layer_a_known").isNull(), "layer_a is not in the catalogue"),
            (F.col("_layer_b_known").isNull(), "layer_b is not in the catalogue"),
        ]
    )
    return checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *specs.columns, "method_norm", "valid", "reason"
    )


def join_spec_validation(specs: DataFrame, layers: DataFrame) -> DataFrame:
    return validate_join_specs(specs, layers).select("spec_id", "method_norm", "valid", "reason")


def valid_join_specs(specs: DataFrame, layers: DataFrame) -> list[dict]:
    """Valid requests as dicts with defaults filled in, collected to the driver.

    The request table is a short list of jobs to run (control data), not
    point data.
    """
    rows = validate_join_specs(specs, layers).where("valid").orderBy("spec_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        d["method"] = d.pop("method_norm")
        for k, v in DEFAULTS.items():
            if d.get(k) is None or (isinstance(d.get(k), float) and d[k] != d[k]):
                d[k] = v
        out.append(d)
    return out


def validate_gen_specs(gen: DataFrame) -> DataFrame:
    """All gen_specs columns plus family_norm, valid, reason and filled parameters."""
    fam = normalise_name("family")
    low = F.coalesce(F.col("low"), F.lit(-50.0))
    high = F.coalesce(F.col("high"), F.lit(50.0))
    centers = F.coalesce(F.col("centers"), F.lit(40))
    std = F.coalesce(F.col("std"), F.lit(1.0))
    var = F.col("variance")
    shift = F.col("shift")
    reason = _first_reason(
        [
            (~fam.isin("uniform", "blobs", "gaussian"), "unknown_family"),
            (F.col("n_points").isNull() | (F.col("n_points") < 1), "bad_count"),
            (F.col("seed").isNull(), "no_seed"),
            (
                fam.isin("uniform", "blobs") & ~(is_finite(low) & is_finite(high) & (low < high)),
                "bad_box",
            ),
            ((fam == "blobs") & ~((centers >= 1) & is_finite(std) & (std > 0)), "bad_blob_params"),
            (
                (fam == "gaussian")
                & ~(var.isNotNull() & is_finite(var) & (var > 0) & shift.isNotNull() & is_finite(shift)),
                "bad_gaussian_params",
            ),
        ]
    )
    return gen.select(
        *gen.columns,
        fam.alias("family_norm"),
        reason.alias("reason"),
        reason.isNull().alias("valid"),
        low.alias("low_eff"),
        high.alias("high_eff"),
        centers.cast("int").alias("centers_eff"),
        std.alias("std_eff"),
    )


def gen_spec_validation(gen: DataFrame) -> DataFrame:
    return validate_gen_specs(gen).select("spec_id", "family_norm", "valid", "reason")


def validate_boxes(boxes: DataFrame, layers: DataFrame) -> DataFrame:
    """All query_boxes columns plus layer_norm, valid and reason."""
    cat = F.broadcast(layers.select(F.col("layer").alias("layer_norm"), F.lit(True).alias("_known")).distinct())
    b = boxes.withColumn("layer_norm", normalise_name("layer")).join(cat, "layer_norm", "left")
    edges = [F.col(c) for c in ("xmin", "xmax", "ymin", "ymax")]
    any_null = edges[0].isNull() | edges[1].isNull() | edges[2].isNull() | edges[3].isNull()
    reason = _first_reason(
        [
            (F.col("layer_norm").isNull(), "no_layer"),
            (F.col("_known").isNull(), "unknown_layer"),
            (any_null, "null_edge"),
            ((F.col("xmin") > F.col("xmax")) | (F.col("ymin") > F.col("ymax")), "inverted"),
        ]
    )
    return b.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *boxes.columns, "layer_norm", "valid", "reason"
    )


def box_query_validation(boxes: DataFrame, layers: DataFrame) -> DataFrame:
    return validate_boxes(boxes, layers).select("box_id", "layer_norm", "valid", "reason")


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.
VALID_JOIN_SPECS_CTE = """valid AS (
  SELECT spec_id, layer_a, layer_b, eps, lower(trim(method)) AS method,
    coalesce(nx, 16) AS nx, coalesce(ny, 16) AS ny, coalesce(depth, 6) AS depth, coalesce(fraction, 0.1) AS fraction
  FROM join_specs
  WHERE eps IS NOT NULL AND isfinite(eps) AND eps >= 0 AND lower(trim(method)) IN ('grid', 'kd')
    AND layer_a IN (SELECT layer FROM layers) AND layer_b IN (SELECT layer FROM layers))"""

JOIN_SPEC_VALIDATION_SQL = """
SELECT spec_id,
  CASE WHEN lower(trim(method)) IN ('grid', 'kd') THEN lower(trim(method)) END AS method_norm,
  reason IS NULL AS valid, reason
FROM (SELECT *, CASE
    WHEN eps IS NULL THEN 'eps is null'
    WHEN NOT isfinite(eps) THEN 'eps is not finite'
    WHEN eps < 0 THEN 'eps is negative'
    WHEN lower(trim(method)) NOT IN ('grid', 'kd') THEN 'unknown method'
    WHEN layer_a NOT IN (SELECT layer FROM layers) THEN 'layer_a is not in the catalogue'
    WHEN layer_b NOT IN (SELECT layer FROM layers) THEN 'layer_b is not in the catalogue'
  END AS reason FROM join_specs)"""

GEN_SPEC_VALIDATION_SQL = """
SELECT spec_id, family_norm, reason IS NULL AS valid, reason FROM (
  SELECT spec_id, lower(trim(family)) AS family_norm, CASE
    WHEN lower(trim(family)) NOT IN ('uniform', 'blobs', 'gaussian') THEN 'unknown_family'
    WHEN n_points IS NULL OR n_points < 1 THEN 'bad_count'
    WHEN seed IS NULL THEN 'no_seed'
    WHEN lower(trim(family)) IN ('uniform', 'blobs') AND NOT (isfinite(coalesce(low, -50.0))
      AND isfinite(coalesce(high, 50.0)) AND coalesce(low, -50.0) < coalesce(high, 50.0)) THEN 'bad_box'
    WHEN lower(trim(family)) = 'blobs' AND NOT (coalesce(centers, 40) >= 1 AND isfinite(coalesce(std, 1.0))
      AND coalesce(std, 1.0) > 0) THEN 'bad_blob_params'
    WHEN lower(trim(family)) = 'gaussian' AND NOT coalesce(variance IS NOT NULL AND isfinite(variance) AND variance > 0
      AND shift IS NOT NULL AND isfinite(shift), false) THEN 'bad_gaussian_params'
  END AS reason FROM gen_specs)"""

BOX_QUERY_VALIDATION_SQL = """
SELECT box_id, layer_norm, reason IS NULL AS valid, reason FROM (
  SELECT box_id, lower(trim(layer)) AS layer_norm, CASE
    WHEN layer IS NULL THEN 'no_layer'
    WHEN lower(trim(layer)) NOT IN (SELECT layer FROM layers) THEN 'unknown_layer'
    WHEN xmin IS NULL OR xmax IS NULL OR ymin IS NULL OR ymax IS NULL THEN 'null_edge'
    WHEN xmin > xmax OR ymin > ymax THEN 'inverted'
  END AS reason FROM query_boxes)"""
