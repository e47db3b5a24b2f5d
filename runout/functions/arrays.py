"""Expressions over 30-day probability arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import HORIZON

UNIFORM_PROBS = [0.0333] * 29 + [0.0343]
"""The flat baseline: 0.0333 on the first 29 days and 0.0343 on the last."""


def uniform_probs() -> Column:
    return F.array(*[F.lit(p) for p in UNIFORM_PROBS])


def flat(value: float, width: int = HORIZON) -> Column:
    return F.array_repeat(F.lit(float(value)), width)


def _sql(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(a: str | Column) -> Column:
    return F.aggregate(_sql(a), F.lit(0.0), lambda acc, x: acc + x)


def cumulative(a: str | Column) -> Column:
    """Running totals of an array."""
    a = _sql(a)
    return F.transform(a, lambda _, i: F.aggregate(F.slice(a, 1, i + 1), F.lit(0.0), lambda s, x: s + x))


def is_usable(probs: str | Column, width: int = HORIZON) -> Column:
    """A forecast with ``width`` finite values."""
    p = _sql(probs)
    return (p.isNotNull() & (F.size(p) == width)
            & F.forall(p, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))))


def normalize_round(probs: str | Column, places: int = 4, width: int = HORIZON) -> Column:
    """Divide by the row total and round half-even; a zero row becomes flat.

    ``probs`` should be a column reference: it is read several times.
    """
    p = _sql(probs).cast("array<double>")
    s = array_sum(p)
    scale = float(10 ** places)
    return F.when(s == 0, F.transform(flat(1.0 / width, width), lambda x: F.rint(x * scale) / scale)).otherwise(
        F.transform(p, lambda x: F.rint(x / s * scale) / scale))


def with_normalize_round(df, src: str, dst: str, places: int = 4, width: int = HORIZON):
    """:func:`normalize_round` with the row total computed once as a column."""
    scale = float(10 ** places)
    df = df.withColumn("_nr_s", array_sum(F.col(src).cast("array<double>")))
    out = F.when(F.col("_nr_s") == 0, F.transform(flat(1.0 / width, width), lambda x: F.rint(x * scale) / scale)) \
        .otherwise(F.transform(src, lambda x: F.rint(x / F.col("_nr_s") * scale) / scale))
    return df.withColumn(dst, out).drop("_nr_s")


def with_round_preserving_sum(df, src: str, dst: str, places: int = 4, width: int = HORIZON):
    """Round ``src`` to ``places`` decimals so that each row sums to exactly 1.

    In units of 10^-places: floor every entry, then give one extra unit to the
    entries with the largest remainders, the earlier day first on ties.  A
    zero row becomes flat first.

    Intermediate arrays are separate columns used only as the array argument
    of a higher-order function, so each is evaluated once per row even when
    the optimizer folds the projections together.
    """
    units = 10 ** places
    df = df.withColumn("_rp_s", array_sum(F.col(src).cast("array<double>")))
    q = F.when(F.col("_rp_s") == 0, flat(float(units) / width, width)).otherwise(
        F.transform(src, lambda x: x / F.col("_rp_s") * float(units)))
    df = df.withColumn("_rp_q", q)
    df = (df.withColumn("_rp_parts", F.array_sort(F.transform(
              "_rp_q", lambda x, k: F.struct((F.floor(x) - x).alias("neg_rem"), k.alias("k"),
                                             F.floor(x).alias("fl")))))
            .withColumn("_rp_def", F.lit(units) - F.aggregate("_rp_q", F.lit(0).cast("bigint"),
                                                              lambda a, x: a + F.floor(x))))
    df = df.withColumn("_rp_units", F.array_sort(F.transform(
        "_rp_parts", lambda p, i: F.struct(p["k"].alias("k"),
                                           (p["fl"] + F.when(i < F.col("_rp_def"), 1).otherwise(0)).alias("u")))))
    out = F.transform("_rp_units", lambda p: p["u"] / float(units))
    return df.withColumn(dst, out).drop("_rp_s", "_rp_q", "_rp_parts", "_rp_def", "_rp_units")


def ranked_probability_score(probs: str | Column, target_day: str | Column, width: int = HORIZON) -> Column:
    """Sum over days of (cumulative forecast - cumulative one-hot truth)^2.

    Not divided by the width and not renormalised.
    """
    p, t = _sql(probs), _sql(target_day)
    init = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("s"))

    def step(acc, k):
        c = acc["c"] + p[k]
        h = F.when(k >= t, F.lit(1.0)).otherwise(F.lit(0.0))
        return F.struct(c.alias("c"), (acc["s"] + (c - h) * (c - h)).alias("s"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), init, step, lambda acc: acc["s"])


def one_hot(target_day: str | Column, width: int = HORIZON) -> Column:
    """A ``width``-wide indicator; a day outside the range gives all zeros."""
    t = _sql(target_day)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda k: F.when(k == t, F.lit(1.0)).otherwise(F.lit(0.0)))


def argmax_first(a: str | Column) -> Column:
    """Zero-based index of the first maximum."""
    a = _sql(a)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def argmin_first(a: str | Column) -> Column:
    a = _sql(a)
    return (F.array_position(a, F.array_min(a)) - 1).cast("int")


def sharpen(probs: str | Column, alpha: float | Column, threshold: float | Column) -> Column:
    """p + alpha * clip(p - threshold, 0, 1), element-wise, not renormalised."""
    p = _sql(probs)
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    th = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.transform(p, lambda x: x + a * F.least(F.greatest(x - th, F.lit(0.0)), F.lit(1.0)))
