import math

import duckdb

TABLES = ["plane_points", "point_lines", "query_boxes", "layers", "join_specs", "gen_specs"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, folder, sql):
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert bag(got) == bag(want)


def brute_pairs(a, b, eps):
    """All (i, j) with squared distance <= eps^2; a and b are lists of (x, y)."""
    out = []
    for i, (ax, ay) in enumerate(a):
        for j, (bx, by) in enumerate(b):
            if ax is None or bx is None or ay is None or by is None:
                continue
            if not all(math.isfinite(v) for v in (ax, ay, bx, by)):
                continue
            dx, dy = ax - bx, ay - by
            if dx * dx + dy * dy <= eps * eps:
                out.append((i, j))
    return sorted(out)
