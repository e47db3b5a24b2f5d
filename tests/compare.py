"""Row-set comparison of a Spark result with an expected table."""

import math
from decimal import Decimal

import numpy as np


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (np.floating, Decimal)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10]
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        both_missing = (a is None or (isinstance(a, float) and math.isnan(a))) and \
                       (b is None or (isinstance(b, float) and math.isnan(b)))
        return both_missing
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and \
            all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual_rows, expected_rows, key, columns, rel=1e-9, abs_=1e-9, max_report=5):
    """Compare two row lists (dicts) matched on ``key`` columns."""
    def k(r):
        return tuple(_norm(r[c]) for c in key)

    act = {k(r): r for r in actual_rows}
    exp = {k(r): r for r in expected_rows}
    assert len(act) == len(actual_rows), "duplicate keys in result"
    missing = set(exp) - set(act)
    extra = set(act) - set(exp)
    assert not missing and not extra, f"missing {list(missing)[:max_report]} extra {list(extra)[:max_report]}"
    bad = []
    for key_value, e in exp.items():
        a = act[key_value]
        for c in columns:
            if not close(a[c], e[c], rel, abs_):
                bad.append((key_value, c, a[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:max_report]}"
