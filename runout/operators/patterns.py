"""Per-series features that compare days with each other: repeating patterns, changes
inside a corridor, and trends from one chunk of days to the next.

They need matrices of day pairs, for which Spark has no expression.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from .batches import by_length

TOLERANCE = 1e-9
SAMPLE_SHARE = 0.2
APPROX_PERCENTS = (10, 30, 50, 70, 90)
QUANTILES = (0, 20, 40, 60, 80, 100)
CHUNK_SIZES = (5, 10, 50)


def entropies(x: np.ndarray) -> list[tuple]:
    """Sample entropy, and approximate entropy at each tolerance, of each row of ``x``."""
    k, n = x.shape
    nothing = np.full(k, np.nan)
    if n == 0:
        return [((), [nothing] * (1 + len(APPROX_PERCENTS)))]
    if n <= 3:
        approx = [np.zeros(k)] * len(APPROX_PERCENTS)
    apart = np.abs(x[:, :, None] - x[:, None, :])
    two = np.maximum(apart[:, :-1, :-1], apart[:, 1:, 1:])
    three = np.maximum(two[:, :-1, :-1], apart[:, 2:, 2:]) if n > 2 else two[:, :0, :0]
    spread = x.std(axis=1)

    def matches(far: np.ndarray, share: float) -> np.ndarray:
        return far <= (share * spread + TOLERANCE)[:, None, None]

    pairs = [(matches(far, SAMPLE_SHARE).sum(axis=(1, 2)) - far.shape[1]) / 2 for far in (two, three)]
    with np.errstate(divide="ignore", invalid="ignore"):
        sample = np.where((pairs[0] > 0) & (pairs[1] > 0), np.log(pairs[0] / pairs[1]), np.nan)
    if n > 3:
        approx = [np.abs(np.subtract(*(np.log(matches(far, q / 100).mean(axis=2)).mean(axis=1) for far in (two, three))))
                  for q in APPROX_PERCENTS]
    return [((), [sample, *approx])]


def template_entropy(series: DataFrame) -> DataFrame:
    """How far patterns of two and three days repeat, one row per (sku, measure).

    ``sample_entropy`` is null when no pattern repeats; ``approx_entropy_q`` takes values within q %
    of the series' spread as equal.
    """
    return by_length(series, entropies, {}, dict.fromkeys(
        ["sample_entropy", *(f"approx_entropy_{q}" for q in APPROX_PERCENTS)], "double"))


def corridors(x: np.ndarray) -> list[tuple]:
    """Moments of the changes inside each corridor between two quantiles."""
    k, n = x.shape
    pairs = list(combinations(range(len(QUANTILES)), 2))
    if n == 0:
        return [((QUANTILES[a], QUANTILES[b]), [np.full(k, np.nan)] * 4) for a, b in pairs]
    edges = np.quantile(x, np.array(QUANTILES) / 100, axis=1)
    change = np.diff(x, axis=1)
    out = []
    for a, b in pairs:
        inside = (x >= edges[a][:, None] - TOLERANCE) & (x <= edges[b][:, None] + TOLERANCE)
        used = inside[:, 1:] & inside[:, :-1]
        count = np.maximum(used.sum(axis=1), 1)
        moments = []
        for d in (change, np.abs(change)):
            mean = np.where(used, d, 0).sum(axis=1) / count
            moments += [mean, np.where(used, (d - mean[:, None])**2, 0).sum(axis=1) / count]
        out.append(((QUANTILES[a], QUANTILES[b]), moments))
    return out


def corridor_changes(series: DataFrame) -> DataFrame:
    """Mean and variance of day-to-day changes whose two days both lie between two quantiles of the
    series, and of their absolute values; 0 without such a change, null without values."""
    return by_length(series, corridors, {"low": "int", "high": "int"}, dict.fromkeys(
        ["mean", "var", "abs_mean", "abs_var"], "double"))


def chunk_lines(x: np.ndarray) -> list[tuple]:
    """The least-squares line through each statistic of consecutive chunks."""
    k, n = x.shape
    out = []
    for size in CHUNK_SIZES:
        if n <= size:
            out += [((size, s), [np.full(k, np.nan)] * 4) for s in ("max", "min", "mean", "var")]
            continue
        chunks = [x[:, i:i + size] for i in range(0, n, size)]
        for name in ("max", "min", "mean", "var"):
            y = np.stack([getattr(c, name)(axis=1) for c in chunks], axis=1)
            t = np.arange(y.shape[1]) - (y.shape[1] - 1) / 2
            off = y - y.mean(axis=1, keepdims=True)
            sxx, syy, sxy = (t**2).sum(), (off**2).sum(axis=1), (off * t).sum(axis=1)
            flat = np.ptp(y, axis=1) <= TOLERANCE
            slope = np.where(flat, 0, sxy / sxx)
            r = np.where(flat, 0, np.clip(sxy / np.sqrt(sxx * np.where(flat, 1, syy)), -1, 1))
            free = y.shape[1] - 2
            error = np.where(flat, 0, np.sqrt((1 - r**2) * syy / sxx / free)) if free else np.zeros(k)
            first = np.where(flat, y[:, 0], y.mean(axis=1) + slope * t[0])
            out.append(((size, name), [slope, first, r, error]))
    return out


def chunk_trends(series: DataFrame) -> DataFrame:
    """Trend of the maximum, minimum, mean and variance of consecutive chunks of 5, 10 and 50 values.

    The last chunk may be shorter.  Null when the series fills one chunk at most.
    """
    return by_length(series, chunk_lines, {"size": "int", "statistic": "string"}, dict.fromkeys(
        ["slope", "intercept", "r", "stderr"], "double"))
