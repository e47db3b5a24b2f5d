"""Arithmetic helpers with explicit IEEE semantics under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(a: str | Column, b: str | Column) -> Column:
    """a / b as IEEE doubles: x/0 is +inf or -inf, 0/0 is NaN, null stays null."""
    a, b = col(a).cast("double"), col(b).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
        .otherwise(F.lit(NAN))
    )


def ratio_or_zero(a: str | Column, b: str | Column) -> Column:
    """a / b, with 0 when b is 0 or either side is null."""
    return F.coalesce(F.try_divide(col(a).cast("double"), col(b).cast("double")), F.lit(0.0))


def is_finite(x: str | Column) -> Column:
    x = col(x)
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(INF)) & (x != F.lit(-INF))


def round_half_even(x: str | Column, places: int = 4) -> Column:
    """Round to ``places`` decimals, ties to even (NumPy's rounding)."""
    scale = float(10 ** places)
    return F.rint(col(x) * scale) / scale


def num_text(x: str | Column) -> Column:
    """A number as text in Java's shortest round-trip form."""
    return col(x).cast("string")


TIE_DIGITS = 10
"""Significant digits at which two floating statistics count as equal."""


def tie_key(x: str | Column, digits: int = TIE_DIGITS) -> Column:
    """``x`` rounded to ``digits`` significant digits, for ranking with ties.

    Sums of the same values added in another order (as partial aggregates
    merge in shuffle order) can differ in the last bits; ranking on the
    rounded value makes such equal statistics a tie that a fixed rule
    breaks, instead of an accident of addition order.  Zero, NaN, infinities
    and null pass through.
    """
    x = col(x).cast("double")
    k = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    up = F.pow(F.lit(10.0), k)
    down = F.pow(F.lit(10.0), -k)
    rounded = F.when(k >= 0, F.round(x * up, 0) / up).otherwise(F.round(x / down, 0) * down)
    return F.when(x.isNull() | (x == 0) | ~is_finite(x), x).otherwise(rounded)


def tie_key_sql(x: str, digits: int = TIE_DIGITS) -> str:
    """DuckDB text of :func:`tie_key`."""
    k = f"({digits - 1} - floor(log10(abs({x}))))"
    return (f"(CASE WHEN {x} IS NULL OR {x} = 0 OR NOT isfinite({x}) THEN {x} "
            f"WHEN {k} >= 0 THEN round({x} * pow(10.0, {k})) / pow(10.0, {k}) "
            f"ELSE round({x} / pow(10.0, -{k})) * pow(10.0, -{k}) END)")
