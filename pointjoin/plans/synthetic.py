"""Synthetic point tables: uniform, clustered (blobs) and round Gaussian.

Each request (a gen_specs row) becomes spark.range(n) with values hashed
from (seed, id), so a table is generated in parallel over as many
partitions as its size needs, and any rerun or recomputed partition
produces the same values.  Requests are independent: one request's rows
depend only on its own parameters.
"""

from __future__ import annotations

import math
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointjoin.operators.join import count_pairs
from pointjoin.functions.random import standard_normal, uniform01
from pointjoin.plans import specs as specops
from pointjoin.plans.cells import new_output_dir
from pointjoin.sources.csv import read_points_csv, write_points_csv
from pointjoin.sources.fs import exists, rename, touch
from pointjoin.sources.tables import read_table

ROWS_PER_PARTITION = 2_000_000
BENCHMARK_EPS = 1.0


def _range(spark: SparkSession, n: int) -> DataFrame:
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    return spark.range(0, int(n), 1, parts)


def uniform_points(spark: SparkSession, n: int, seed: int, low: float = -50.0, high: float = 50.0) -> DataFrame:
    """(id, x, y) with x and y independent and uniform on [low, high)."""

    def axis(salt):
        v = F.lit(float(low)) + F.lit(float(high) - float(low)) * uniform01(seed, F.col("id"), salt)
        # Rounding can land exactly on `high`; such a value wraps to `low`.
        return F.when(v < F.lit(float(high)), v).otherwise(F.lit(float(low)))

    return _range(spark, n).select("id", axis("ux").alias("x"), axis("uy").alias("y"))


def blob_points(
    spark: SparkSession, n: int, seed: int, centers: int = 40, std: float = 1.0, low: float = -50.0, high: float = 50.0
) -> DataFrame:
    """(id, x, y, cluster, centre_x, centre_y): isotropic Gaussian clusters.

    Centres are uniform in [low, high] on both axes.  Cluster sizes are
    n div centers, the first n mod centers one larger; ids are numbered
    cluster by cluster.
    """
    q, r = divmod(int(n), int(centers))
    big = r * (q + 1)
    i = F.col("id")
    cluster = F.when(i < F.lit(big), F.floor(i / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((i - F.lit(big)) / F.lit(max(q, 1)))
    ).cast("int")
    span = F.lit(float(high) - float(low))
    base = _range(spark, n).withColumn("cluster", cluster)
    cx = F.lit(float(low)) + span * uniform01(seed, F.col("cluster"), "cx")
    cy = F.lit(float(low)) + span * uniform01(seed, F.col("cluster"), "cy")
    return base.select(
        "id",
        (cx + F.lit(float(std)) * standard_normal(seed, i, "bx")).alias("x"),
        (cy + F.lit(float(std)) * standard_normal(seed, i, "by")).alias("y"),
        "cluster",
        cx.alias("centre_x"),
        cy.alias("centre_y"),
    )


def gaussian_points(spark: SparkSession, n: int, seed: int, variance: float, shift: float) -> DataFrame:
    """(id, x, y), each coordinate shift + sqrt(variance) * a standard normal."""
    sd = F.lit(math.sqrt(float(variance)))
    return _range(spark, n).select(
        "id",
        (F.lit(float(shift)) + sd * standard_normal(seed, F.col("id"), "gx")).alias("x"),
        (F.lit(float(shift)) + sd * standard_normal(seed, F.col("id"), "gy")).alias("y"),
    )


def valid_gen_specs(spark: SparkSession, folder: str) -> list[dict]:
    """Valid generation requests with defaults filled in (a short control list)."""
    rows = specops.validate_gen_specs(read_table(spark, folder, "gen_specs")).where("valid").orderBy("spec_id").collect()
    return [r.asDict() for r in rows]


def generate(spark: SparkSession, spec: dict) -> DataFrame:
    """(id, x, y) of one validated request, plus cluster columns for blobs."""
    fam = spec["family_norm"]
    n, seed = int(spec["n_points"]), int(spec["seed"])
    if fam == "uniform":
        return uniform_points(spark, n, seed, spec["low_eff"], spec["high_eff"])
    if fam == "blobs":
        return blob_points(spark, n, seed, spec["centers_eff"], spec["std_eff"], spec["low_eff"], spec["high_eff"])
    return gaussian_points(spark, n, seed, spec["variance"], spec["shift"])


def _family(spark: SparkSession, folder: str, family: str, columns: list[str]) -> DataFrame:
    parts = [
        generate(spark, s).select(F.lit(s["spec_id"]).cast("long").alias("spec_id"), *columns)
        for s in valid_gen_specs(spark, folder)
        if s["family_norm"] == family
    ]
    if not parts:
        schema = "spec_id long, id long, x double, y double"
        if family == "blobs":
            schema += ", cluster int, centre_x double, centre_y double"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every valid uniform request."""
    return _family(spark, folder, "uniform", ["id", "x", "y"])


def generate_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every valid blobs request, with cluster and centre."""
    return _family(spark, folder, "blobs", ["id", "x", "y", "cluster", "centre_x", "centre_y"])


def generate_gaussian(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every valid gaussian request."""
    return _family(spark, folder, "gaussian", ["id", "x", "y"])


def write_generated(spark: SparkSession, spec: dict, path: str) -> None:
    """Write one request as headerless x,y CSV unless its finished copy is there.

    The points are written to a fresh folder beside the target, which gets a
    marker naming the request and is then renamed.  A stop before that leaves
    the target absent.  A target without this request's marker belongs to
    someone else and is an error.
    """
    folder, name = path.rsplit("/", 1)
    wanted = zlib.crc32(repr(sorted(spec.items())).encode())
    marker = f"_request-{wanted:08x}"
    if exists(spark, path):
        if exists(spark, f"{path}/{marker}"):
            return
        raise FileExistsError(f"{path} exists and was not written for this request")
    fresh = f"{folder}/_unfinished/{name}-{uuid.uuid4().hex}"
    write_points_csv(generate(spark, spec), fresh)
    touch(spark, f"{fresh}/{marker}")
    rename(spark, fresh, path)


def run_gen_specs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Generate every valid request as a CSV folder (spec=<id>) and report rows written.

    Rows written are counted from the files, so the report reflects what
    the folders hold.  Invalid requests are listed by `gen_spec_validation`.
    """
    out = out_dir or new_output_dir(spark, "generated")
    specs = valid_gen_specs(spark, folder)
    for s in specs:
        write_generated(spark, s, f"{out}/spec={s['spec_id']}")
    fam = spark.createDataFrame([(s["spec_id"], s["family_norm"]) for s in specs], "spec_id long, family_norm string")
    if not specs:
        return fam.withColumn("rows_written", F.lit(0).cast("long"))
    back = read_points_csv(spark, out).groupBy(F.col("spec").cast("long").alias("spec_id")).agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    return fam.join(back, "spec_id", "left").select(
        "spec_id", "family_norm", F.coalesce("rows_written", F.lit(0).cast("long")).alias("rows_written")
    )


def synthetic_join_benchmark(
    spark: SparkSession, folder: str, eps: float = BENCHMARK_EPS, out_dir: str | None = None, method: str = "grid"
) -> DataFrame:
    """Pair counts within eps of the paired synthetic tables (s, s+1) for odd s.

    Both tables are generated and written as CSV first, then read back and
    joined, as a benchmark run over files would.
    """
    out = out_dir or new_output_dir(spark, "benchmark")
    specs = {s["spec_id"]: s for s in valid_gen_specs(spark, folder)}
    rows = []
    for s_id in sorted(specs):
        t = specs.get(s_id + 1)
        if s_id % 2 != 1 or t is None or t["family_norm"] != specs[s_id]["family_norm"]:
            continue
        a_path, b_path = f"{out}/spec={s_id}", f"{out}/spec={s_id + 1}"
        write_generated(spark, specs[s_id], a_path)
        write_generated(spark, t, b_path)
        a, b = read_points_csv(spark, a_path), read_points_csv(spark, b_path)
        n = count_pairs(a, b, eps, method=method).first()[0]
        rows.append((s_id, s_id + 1, float(eps), int(specs[s_id]["n_points"]), int(t["n_points"]), int(n)))
    return spark.createDataFrame(
        rows, "a_spec long, b_spec long, eps double, a_rows long, b_rows long, pair_count long"
    )
