"""Aggregate expressions shared by the per-series and per-group features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expr import col

STAT_FIELDS = (
    "sum", "mean", "median", "std", "var", "var_gt_std",
    "min", "max", "abs_energy", "zeros", "non_zeros",
)
"""The eleven summary statistics reused by many feature families."""


def stat_block(v: str | Column, fields: tuple[str, ...] = STAT_FIELDS) -> list[Column]:
    """Aggregates of the non-null values of ``v``.

    Population std and var; with no values every number is 0 and the flag false.
    """
    v = col(v).cast("double")
    zero = F.lit(0.0)
    var, std = F.var_pop(v), F.stddev_pop(v)
    exprs = {
        "sum": F.coalesce(F.sum(v), zero),
        "mean": F.coalesce(F.avg(v), zero),
        "median": F.coalesce(F.median(v), zero),
        "std": F.coalesce(std, zero),
        "var": F.coalesce(var, zero),
        # var > std holds exactly when var > 1; comparing with 1 keeps the
        # flag stable when rounding leaves a variance of 1 a bit above or below.
        "var_gt_std": F.coalesce(var > F.lit(1.0 + 1e-12), F.lit(False)),
        "min": F.coalesce(F.min(v), zero),
        "max": F.coalesce(F.max(v), zero),
        "abs_energy": F.coalesce(F.sum(v * v), zero),
        "zeros": F.count_if(v == 0),
        "non_zeros": F.count_if(v != 0),
    }
    return [exprs[f].alias(f) for f in fields]


def bucketed_stat_blocks(v: str | Column, bucket: Column, buckets: int, name: str,
                         fields: tuple[str, ...] = STAT_FIELDS) -> Column:
    """An array with one stat-block struct per bucket 0..buckets-1.

    Every bucket is present; an empty bucket holds zeros.  Computed by
    conditional aggregation in a single pass, so no join fills the gaps.
    """
    v = col(v)
    return F.array(*[
        F.struct(F.lit(b).alias(name), *stat_block(F.when(bucket == b, v), fields))
        for b in range(buckets)
    ])


def linear_trend_columns(n: Column, x0: Column, sxx: Column, syy: Column, sxy: Column,
                         xbar: Column, ybar: Column) -> list[Column]:
    """OLS of y on x from sufficient statistics.

    n = 1: intercept y0 and the rest 0.  Constant y: slope 0, r 0, p 1,
    stderr 0.  n = 2: stderr 0 and p 0 unless constant.  n = 0: nulls.
    The p-value is the two-sided t-test, I(1 - r^2; (n - 2) / 2, 1/2).
    """
    nd = n.cast("double")
    slope = F.when(sxx > 0, sxy / sxx).otherwise(F.lit(0.0))
    const = syy <= 0
    r_raw = F.when(const | (sxx <= 0), F.lit(0.0)).otherwise(sxy / F.sqrt(sxx * syy))
    r = F.least(F.greatest(r_raw, F.lit(-1.0)), F.lit(1.0))
    one_minus_r2 = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    df = nd - 2
    p_general = F.when(one_minus_r2 <= 0, F.lit(0.0)).otherwise(
        F.call_function(
            "reflect",
            F.lit("org.apache.commons.math3.special.Beta"),
            F.lit("regularizedBeta"),
            one_minus_r2, df / 2, F.lit(0.5),
        ).cast("double")
    )
    stderr_general = F.when(sxx > 0, F.sqrt(one_minus_r2 * syy / sxx / df)).otherwise(F.lit(0.0))
    null = F.lit(None).cast("double")
    is0, is1, is2 = n == 0, n == 1, n == 2
    return [
        F.when(is0, null).when(is1 | const, F.lit(0.0)).otherwise(slope).alias("slope"),
        F.when(is0, null).when(is1 | const, x0).otherwise(ybar - slope * xbar).alias("intercept"),
        F.when(is0, null).when(is1 | const, F.lit(0.0)).otherwise(r).alias("r"),
        F.when(is0, null).when(is1, F.lit(0.0)).when(const, F.lit(1.0))
         .when(is2, F.lit(0.0)).otherwise(p_general).alias("p"),
        F.when(is0, null).when(is1 | const | is2, F.lit(0.0)).otherwise(stderr_general).alias("stderr"),
    ]


def trend_aggregates(y: str | Column, x: str | Column) -> list[Column]:
    """Sufficient statistics for :func:`linear_trend_columns` (nulls skipped)."""
    y, x = col(y).cast("double"), col(x).cast("double")
    both = F.when(y.isNotNull() & x.isNotNull(), F.lit(1))
    return [
        F.count(both).alias("_n"),
        F.min_by(y, F.when(y.isNotNull(), x)).alias("_x0"),
        F.coalesce(F.regr_sxx(y, x), F.lit(0.0)).alias("_sxx"),
        F.coalesce(F.regr_syy(y, x), F.lit(0.0)).alias("_syy"),
        F.coalesce(F.regr_sxy(y, x), F.lit(0.0)).alias("_sxy"),
        F.regr_avgx(y, x).alias("_xbar"),
        F.regr_avgy(y, x).alias("_ybar"),
    ]


def trend_from_aggregates(of: str = "") -> list[Column]:
    """The line from the columns of :func:`trend_aggregates`, whose names start with ``of``."""
    return linear_trend_columns(*[F.col(of + c) for c in ("_n", "_x0", "_sxx", "_syy", "_sxy", "_xbar", "_ybar")])
