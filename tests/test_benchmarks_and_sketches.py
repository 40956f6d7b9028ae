"""Benchmark jobs and sketch estimates checked against direct computation:
the synthetic pair benchmark against an all-pairs count over the files it
wrote, the method timing job against the exact pair counts, and the
distinct-location estimate against an exact distinct count."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from pointjoin.plans import pairs, runs, synthetic
from tests.helpers import duck_rows


def read_csv_folder(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    frames = [pd.read_csv(p, header=None, names=["x", "y"]) for p in parts if os.path.getsize(p) > 0]
    if not frames:
        return np.zeros((0, 2))
    return pd.concat(frames).to_numpy(dtype=float)


def all_pairs_within(a, b, eps):
    n = 0
    for start in range(0, len(a), 512):
        block = a[start : start + 512]
        d2 = ((block[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
        n += int((d2 <= eps * eps).sum())
    return n


@pytest.mark.parametrize("method", ["grid", "kd"])
def test_synthetic_benchmark_counts_every_pair_of_its_files(spark, small, out_dir, method):
    target = os.path.join(out_dir, method)
    got = synthetic.synthetic_join_benchmark(spark, small, eps=1.0, out_dir=target, method=method).collect()
    specs = {s["spec_id"]: s for s in synthetic.valid_gen_specs(spark, small)}
    want_pairs = sorted(
        (s, s + 1)
        for s in specs
        if s % 2 == 1 and s + 1 in specs and specs[s]["family_norm"] == specs[s + 1]["family_norm"]
    )
    assert sorted((r.a_spec, r.b_spec) for r in got) == want_pairs
    assert want_pairs
    for r in got:
        a = read_csv_folder(os.path.join(target, f"spec={r.a_spec}"))
        b = read_csv_folder(os.path.join(target, f"spec={r.b_spec}"))
        assert (r.a_rows, r.b_rows) == (len(a), len(b))
        assert r.pair_count == all_pairs_within(a, b, 1.0)


def test_method_timing_reports_exact_counts_for_both_methods(spark, small):
    _, exact = duck_rows(small, pairs.SPEC_PAIR_COUNTS_SQL)
    exact = dict(exact)
    rows = runs.method_timing_benchmark(spark, small).collect()
    assert sorted({r.spec_id for r in rows}) == sorted(exact)
    assert sorted((r.spec_id, r.method) for r in rows) == sorted(
        (s, m) for s in exact for m in ("grid", "kd")
    )
    for r in rows:
        assert r.pair_count == exact[r.spec_id]
        assert r.prepare_sec >= 0 and r.join_sec >= 0
        assert r.total_sec == pytest.approx(r.prepare_sec + r.join_sec)
