"""Per-SKU series features.

The numeric measures are unpivoted once into a long frame
``(sku, measure, date, value, pos, n, prev)`` by an ``explode`` that keeps
the panel's sku partitioning.  ``pos`` is the zero-based index among the
non-null values, ``n`` their count and ``prev`` the previous non-null value.
Each feature family is a list of aggregate expressions over that frame, so
single families and the wide tables alike are one ``groupBy(sku, measure)``
with partial aggregation and no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import argmax_first, argmin_first
from ..functions.calendar import week_of_month, weekday
from ..functions.expr import num_text, tie_key
from ..functions.stats import STAT_FIELDS, bucketed_stat_blocks, stat_block, trend_aggregates, trend_from_aggregates
from ..spec import ATTRIBUTES, MEASURES

SYMMETRY_LEVELS = (0.3, 0.5, 0.7)
ENERGY_CHUNKS = (3, 5, 10)
TAIL_SIZES = (3, 5)


def measure_long(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """Long form of the numeric measures with position, count and previous value."""
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in measures])
    long = panel.select("sku", "date", F.explode(arr).alias("_e")).select(
        "sku", "date", "_e.measure", "_e.value")
    w = Window.partitionBy("sku", "measure").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = F.col("value")
    return long.select(
        "sku", "measure", "date", "value",
        F.when(v.isNotNull(), F.count(v).over(upto) - 1).cast("int").alias("pos"),
        F.count(v).over(every).cast("int").alias("n"),
        F.last(v, ignorenulls=True).over(before).alias("prev"),
    )


# ---- aggregate families over the long frame ------------------------------------------

def stat_block_aggs(prefix: str = "") -> list[Column]:
    return [c.alias(prefix + f) for c, f in zip(stat_block("value"), STAT_FIELDS)]


def last_locations_aggs() -> list[Column]:
    v, pos = F.col("value"), F.col("pos")
    minus_one = F.lit(-1)
    return [
        F.coalesce(F.max_by(pos, F.when(v.isNotNull(), F.struct(v, pos))), minus_one).cast("int").alias("last_max"),
        F.coalesce(F.max_by(pos, F.when(v.isNotNull(), F.struct(-v, pos))), minus_one).cast("int").alias("last_min"),
        F.coalesce(F.max(F.when(v == 0, pos)), minus_one).cast("int").alias("last_zero"),
        F.coalesce(F.max(F.when(v != 0, pos)), minus_one).cast("int").alias("last_non_zero"),
    ]


def tail_energy_aggs(chunks=ENERGY_CHUNKS) -> list[Column]:
    v, pos, n = F.col("value"), F.col("pos"), F.col("n")
    total = F.sum(v * v)
    out = []
    for c in chunks:
        last = F.sum(F.when(pos >= n - F.greatest(F.lit(1), F.floor(n / c)), v * v))
        out.append(F.coalesce(F.when(total > 0, last / total), F.lit(0.0)).alias(f"energy_ratio_{c}"))
    return out


def trend_aggs() -> list[Column]:
    return trend_aggregates("value", "pos")


def change_aggs() -> list[Column]:
    d = F.col("value") - F.col("prev")
    return [F.struct(*stat_block(d)).alias("change"), F.struct(*stat_block(F.abs(d))).alias("abs_change")]


def tail_aggs(sizes=TAIL_SIZES) -> list[Column]:
    v, pos, n = F.col("value"), F.col("pos"), F.col("n")
    return [F.struct(*stat_block(F.when(pos >= n - s, v))).alias(f"last_{s}") for s in sizes]


def weekday_aggs() -> list[Column]:
    return [bucketed_stat_blocks("value", weekday("date"), 7, "weekday").alias("weekday_profile")]


def month_week_aggs() -> list[Column]:
    return [bucketed_stat_blocks("value", week_of_month("date"), 4, "bucket").alias("month_week_profile")]


def symmetry_columns(levels=SYMMETRY_LEVELS, of: str = "") -> list[Column]:
    """Flags over stat-block columns mean, median, max and min, whose names start with ``of``."""
    gap = F.abs(F.col(f"{of}mean") - F.col(f"{of}median"))
    rng = F.col(f"{of}max") - F.col(f"{of}min")
    return [(gap < F.lit(r) * rng).alias("symmetric_" + f"{r:.1f}".replace(".", "")) for r in levels]


def profile_extreme_columns(profile_col: str) -> list[Column]:
    """Bucket of most / fewest zeros and non-zeros and largest / smallest mean."""
    arr = F.col(profile_col)
    zeros = F.transform(arr, lambda s: s["zeros"])
    non_zeros = F.transform(arr, lambda s: s["non_zeros"])
    # Bucket means equal to the tie digits are a tie, whatever the rounding
    # of sums over buckets of different size.
    means = F.transform(arr, lambda s: tie_key(s["mean"]))
    return [
        argmax_first(zeros).alias("most_zeros"), argmin_first(zeros).alias("least_zeros"),
        argmax_first(non_zeros).alias("most_non_zeros"), argmin_first(non_zeros).alias("least_non_zeros"),
        argmax_first(means).alias("max_mean"), argmin_first(means).alias("min_mean"),
    ]


# ---- operators -------------------------------------------------------------------------

def per_series(long: DataFrame, aggs: list[Column]) -> DataFrame:
    return long.groupBy("sku", "measure").agg(*aggs)


def stat_blocks(long: DataFrame) -> DataFrame:
    return per_series(long, stat_block_aggs())


def basic_stats(long: DataFrame) -> DataFrame:
    """Sum, mean, sample std, min and max; all null except sum = 0 without values."""
    v = F.col("value")
    return per_series(long, [
        F.coalesce(F.sum(v), F.lit(0.0)).alias("sum"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")])


def last_locations(long: DataFrame) -> DataFrame:
    return per_series(long, last_locations_aggs())


def symmetry_flags(long: DataFrame) -> DataFrame:
    stats = per_series(long, stat_block_aggs())
    return stats.select("sku", "measure", *symmetry_columns())


def tail_energy_ratio(long: DataFrame) -> DataFrame:
    return per_series(long, tail_energy_aggs())


def linear_trend(long: DataFrame) -> DataFrame:
    return per_series(long, trend_aggs()).select("sku", "measure", *trend_from_aggregates())


def change_stats(long: DataFrame) -> DataFrame:
    return change_rows(per_series(long, change_aggs()))


def change_rows(agg: DataFrame) -> DataFrame:
    """A row per kind of change from a row per series."""
    kinds = F.array(F.struct(F.lit("change").alias("kind"), F.col("change").alias("s")),
                    F.struct(F.lit("abs_change").alias("kind"), F.col("abs_change").alias("s")))
    return (agg.select("sku", "measure", F.explode(kinds).alias("_k"))
            .select("sku", "measure", "_k.kind", *[F.col(f"_k.s.{f}").alias(f) for f in STAT_FIELDS]))


def tail_stats(long: DataFrame, sizes=TAIL_SIZES) -> DataFrame:
    return tail_rows(per_series(long, tail_aggs(sizes)), sizes)


def tail_rows(agg: DataFrame, sizes=TAIL_SIZES) -> DataFrame:
    """A row per number of last values from a row per series."""
    arr = F.array(*[F.struct(F.lit(s).alias("size"), F.col(f"last_{s}").alias("s")) for s in sizes])
    return (agg.select("sku", "measure", F.explode(arr).alias("_k"))
            .select("sku", "measure", "_k.size", *[F.col(f"_k.s.{f}").alias(f) for f in STAT_FIELDS]))


def weekday_profile(long: DataFrame) -> DataFrame:
    return bucket_rows(per_series(long, weekday_aggs()), "weekday_profile")


def bucket_rows(agg: DataFrame, profile: str) -> DataFrame:
    """A row per bucket of ``profile`` from a row per series."""
    return agg.select("sku", "measure", F.explode(profile).alias("_b")).select("sku", "measure", "_b.*")


def month_week_profile(long: DataFrame) -> DataFrame:
    return bucket_rows(per_series(long, month_week_aggs()), "month_week_profile")


def profile_extremes(long: DataFrame) -> DataFrame:
    return extreme_rows(per_series(long, weekday_aggs() + month_week_aggs()))


def extreme_rows(agg: DataFrame) -> DataFrame:
    """A row per profile with its buckets that stand out, from a row per series."""
    profiles = F.array(
        F.struct(F.lit("weekday").alias("profile"), *profile_extreme_columns("weekday_profile")),
        F.struct(F.lit("month_week").alias("profile"), *profile_extreme_columns("month_week_profile")))
    return agg.select("sku", "measure", F.explode(profiles).alias("_p")).select("sku", "measure", "_p.*")


# ---- per-SKU tables over the wide panel --------------------------------------------------

def series_span(panel: DataFrame) -> DataFrame:
    """Row count, first and last date, days between them, calendar parts of the last."""
    agg = panel.groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return agg.select("sku", *span_columns().values())


def span_columns() -> dict[str, Column]:
    """The span of a series by name, from its ``n_rows``, ``first_date`` and ``last_date``."""
    last = F.col("last_date")
    parts = {
        "n_rows": F.col("n_rows"), "first_date": F.col("first_date"), "last_date": last,
        "days_between": F.datediff(last, F.col("first_date")).cast("int"),
        "last_day": F.dayofmonth(last), "last_month": F.month(last),
        "last_weekday": weekday(last), "last_week_of_month": week_of_month(last)}
    return {name: value.alias(name) for name, value in parts.items()}


def _typed_text(c: str) -> Column:
    return num_text(F.col(c)) if c in MEASURES else F.col(c)


def series_endpoints(panel: DataFrame, cols=MEASURES + ATTRIBUTES) -> DataFrame:
    """First and last value in date order of each column, as text."""
    agg = panel.groupBy("sku").agg(*[
        F.struct(F.lit(c).alias("column"),
                 F.min_by(_typed_text(c), F.col("date")).alias("first"),
                 F.max_by(_typed_text(c), F.col("date")).alias("last")).alias(f"_e{i}")
        for i, c in enumerate(cols)])
    arr = F.array(*[F.col(f"_e{i}") for i in range(len(cols))])
    return agg.select("sku", F.explode(arr).alias("_e")).select("sku", "_e.*")


def series_mode(panel: DataFrame, cols=MEASURES + ATTRIBUTES, key: str = "sku") -> DataFrame:
    """Most frequent non-null value (smallest wins a tie), its count and share.

    Numbers are compared as numbers and text by code points.  Value counts
    are a partial aggregate by (key, column, value); the pick is a second
    aggregate on the same partitioning.
    """
    numeric = [c for c in cols if c in MEASURES]
    text = [c for c in cols if c not in MEASURES]
    rows = panel.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parts = []
    for group, cast in ((numeric, "double"), (text, "string")):
        if not group:
            continue
        arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value")) for c in group])
        long = panel.select(key, F.explode(arr).alias("_e")).select(key, "_e.column", "_e.value")
        counts = long.groupBy(key, "column", "value").agg(F.count(F.lit(1)).alias("_c"))
        best = counts.groupBy(key, "column").agg(
            F.min(F.struct(F.col("value").isNull().alias("_null"), (-F.col("_c")).alias("_neg"),
                           F.col("value"))).alias("_b"))
        value = F.col("_b.value")
        if cast == "double":
            value = (F.when(F.col("column") == "sold_quantity", value.cast("bigint").cast("string"))
                     .otherwise(value.cast("string")))
        parts.append(best.select(
            key, "column", value.alias("mode"),
            F.when(F.col("_b._null"), F.lit(0)).otherwise(-F.col("_b._neg")).cast("bigint").alias("mode_count")))
    modes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (modes.join(rows, key)
            .withColumn("mode_share", F.col("mode_count") / F.col("_rows")).drop("_rows"))


def collect_series(panel: DataFrame, cols=MEASURES) -> DataFrame:
    """Each column's values in date order, in one cell; nulls kept in place.

    A SKU's series is bounded by the days of the panel, not by data volume.
    """
    ordered = panel.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("date", *cols))).alias("_s"))
    return ordered.select("sku", F.col("_s.date").alias("dates"), *[F.col(f"_s.{c}").alias(c) for c in cols])


def lag_vector(series: Column, width: int = 29, pad: int = -1) -> Column:
    """The last ``width`` values, right-aligned and left-padded with ``pad``."""
    return F.slice(F.concat(F.array_repeat(F.lit(pad).cast("bigint"), width), series), -width, width)


def series_json(df: DataFrame, cols, direction: str = "to_json", element_type: str = "bigint") -> DataFrame:
    """Convert series columns between arrays and JSON text."""
    if direction == "to_json":
        return df.select(*[F.to_json(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
    return df.select(*[F.from_json(F.col(c), f"array<{element_type}>").alias(c) if c in cols else F.col(c)
                       for c in df.columns])
