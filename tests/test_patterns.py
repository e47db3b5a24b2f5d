"""Pattern features and feature selection against plain loops."""

import math
import os
import random

import numpy as np
import pytest

from runout.operators import patterns as pt

SERIES = [[], [3.0], [1.0, 1.0], [1.0, 2.0, 1.0], [1.0, 2.0, 1.0, 2.0, 1.0], [0.0, 2.0, 0.0, 3.0, 5.0], [4.0] * 12,
          [float(i) for i in range(1, 13)], [float(i * i % 7) for i in range(59)], [0.1 * (i * 5 % 11) for i in range(51)]]


@pytest.fixture
def series(spark):
    return spark.createDataFrame([(i, "m", x) for i, x in enumerate(SERIES)], "sku long, measure string, x array<double>")


def same(got, want):
    return got is want or (got is not None and want is not None and got == pytest.approx(want, abs=1e-9))


def std(x):
    return math.sqrt(sum((v - sum(x) / len(x))**2 for v in x) / len(x))


def matching(x, m, r):
    cuts = [x[i:i + m] for i in range(len(x) - m + 1)]
    return [sum(all(abs(u - v) <= r + 1e-9 for u, v in zip(a, b)) for b in cuts) for a in cuts]


def test_entropies_match_a_double_loop(series):
    got = {r["sku"]: r for r in pt.template_entropy(series).collect()}
    for i, x in enumerate(SERIES):
        pairs = [sum(c - 1 for c in matching(x, m, 0.2 * std(x))) for m in (2, 3)] if x else [0, 0]
        assert same(got[i]["sample_entropy"], math.log(pairs[0] / pairs[1]) if all(pairs) else None), i
        for q in (10, 30, 50, 70, 90):
            want = None if not x else 0.0
            if len(x) > 3:
                f = [sum(math.log(c / len(own)) for c in own) / len(own)
                     for own in (matching(x, m, q / 100 * std(x)) for m in (2, 3))]
                want = abs(f[0] - f[1])
            assert same(got[i][f"approx_entropy_{q}"], want), (i, q)
    assert got[4]["sample_entropy"] == pytest.approx(math.log(2))


def test_corridor_changes_match_a_loop(series):
    got = {(r["sku"], r["low"], r["high"]): r for r in pt.corridor_changes(series).collect()}
    assert len(got) == 15 * len(SERIES)
    for (i, low, high), r in got.items():
        x = SERIES[i]
        want = [None] * 4
        if x:
            a, b = (np.quantile(x, q / 100) for q in (low, high))
            inside = lambda v: a - 1e-9 <= v <= b + 1e-9
            d = [v - u for u, v in zip(x, x[1:]) if inside(u) and inside(v)]
            want = [m for e in (d, [abs(v) for v in d]) for m in ((sum(e) / len(e), std(e)**2) if e else (0, 0))]
        assert all(same(r[c], w) for c, w in zip(("mean", "var", "abs_mean", "abs_var"), want)), (i, low, high)


def test_chunk_trends_match_a_fitted_line(series):
    got = {(r["sku"], r["size"], r["statistic"]): r for r in pt.chunk_trends(series).collect()}
    assert len(got) == 12 * len(SERIES)
    r = got[7, 5, "mean"]
    assert (r["slope"], r["intercept"]) == (pytest.approx(4.25), pytest.approx(3.25))
    for (i, size, name), r in got.items():
        x = SERIES[i]
        if len(x) <= size:
            assert r["slope"] is r["intercept"] is r["r"] is r["stderr"] is None
            continue
        y = [getattr(np, name)(x[k:k + size]) for k in range(0, len(x), size)]
        slope, intercept = np.polyfit(range(len(y)), y, 1)
        assert r["slope"] == pytest.approx(slope, abs=1e-6) and r["intercept"] == pytest.approx(intercept, abs=1e-6)
        left = sum((v - intercept - slope * k)**2 for k, v in enumerate(y))
        sxx = sum((k - (len(y) - 1) / 2)**2 for k in range(len(y)))
        assert r["stderr"] == pytest.approx(math.sqrt(left / (len(y) - 2) / sxx) if len(y) > 2 else 0, abs=1e-6)
        assert r["r"] == pytest.approx(0 if std(y) < 1e-9 else slope * math.sqrt(sxx) / (std(y) * math.sqrt(len(y))), abs=1e-6)


def mean_ranks(v):
    return [sum(u < w for u in v) + (sum(u == w for u in v) + 1) / 2 for w in v]
