"""Per-category (group) features.

A SKU's group is its listing's ``item_domain_id``; a null category is the
group 'None'.  One category may hold a large share of all rows, so every
group statistic is an aggregate with map-side partial aggregation, never a
collection of a group's rows.  Calendar profiles and their exact medians
come from counts of distinct values, dealt out by ranges.  Daily tables have one row per (group, date, measure) and stay
small: they are bounded by the number of categories times the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_of_month, weekday
from ..functions.expr import tie_key
from ..functions.stats import STAT_FIELDS, stat_block, trend_aggregates, trend_from_aggregates
from ..session import store
from ..spec import GROUP, MEASURES
from .series import series_mode

CALENDAR_FIELDS = ("sum", "mean", "median", "std", "var", "min", "max", "zeros", "non_zeros")


def group_long(panel_grouped: DataFrame, measures=MEASURES) -> DataFrame:
    """(item_domain_id, sku, date, measure, value) from a panel with its group."""
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return panel_grouped.select(GROUP, "sku", "date", F.explode(arr).alias("_e")).select(
        GROUP, "sku", "date", "_e.measure", "_e.value")


def group_size(panel_grouped: DataFrame) -> DataFrame:
    return panel_grouped.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.countDistinct("sku").alias("n_skus"))


def group_mode(panel_grouped: DataFrame, cols) -> DataFrame:
    return series_mode(panel_grouped, cols, key=GROUP).drop("mode_share")


def group_stats(long: DataFrame) -> DataFrame:
    return long.groupBy(GROUP, "measure").agg(*stat_block("value"))


def group_daily(long: DataFrame) -> DataFrame:
    v = F.col("value")
    return long.groupBy(GROUP, "date", "measure").agg(
        F.count(v).alias("count"), F.sum(v).alias("sum"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"),
        F.count_if(v == 0).alias("zeros"), F.count_if(v != 0).alias("non_zeros"))


def group_trend(daily: DataFrame) -> DataFrame:
    """OLS of the daily means against their rank among dates with a mean."""
    w = Window.partitionBy(GROUP, "measure").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    ranked = daily.withColumn("pos", F.when(F.col("mean").isNotNull(), F.count("mean").over(w) - 1))
    return (ranked.groupBy(GROUP, "measure").agg(*trend_aggregates("mean", "pos"))
            .select(GROUP, "measure", *trend_from_aggregates()))


def value_counts(long: DataFrame) -> DataFrame:
    """Distinct values of each group and measure, with how often they occur: ``n0`` on all days, ``n1`` to ``n7``
    per weekday and ``n8`` to ``n11`` per week of the month.

    Ranges of values (``_range``, in order) are stored together, so a large group is spread over many tasks.  A
    null value is kept with counts of 0.
    """
    days = [F.lit(True), *[weekday("date") == b for b in range(7)], *[week_of_month("date") == b for b in range(4)]]
    counts = long.groupBy(GROUP, "measure", "value").agg(*[
        F.count_if(d & F.col("value").isNotNull()).alias(f"n{i}") for i, d in enumerate(days)])
    dealt = counts.repartitionByRange(GROUP, "measure", "value").withColumn("_range", F.spark_partition_id())
    return store(dealt, "group-value-counts")


def group_profiles(long: DataFrame) -> DataFrame:
    """Per group and measure the summary statistics of all its values (``all``), and of those on each weekday and
    in each week of the month (``weekday_profile`` and ``month_week_profile``, arrays with an entry per bucket).

    Each range of values is summed up first.  That gives the mean, and the rank at which a range starts, from
    which the second pass takes deviations and finds the medians.
    """
    key, v, counts = [GROUP, "measure"], F.col("value"), value_counts(long)
    names = [c for c in counts.columns if c not in (*key, "value", "_range")]
    parts, totals, before, found, blocks = [], [], [], [], []
    earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    for n in names:
        c, x = F.col(n), F.when(F.col(n) > 0, v)
        parts += [F.sum(c).alias(n), F.sum(x * c).alias(f"{n}_sum"), F.min(x).alias(f"{n}_min"),
                  F.max(x).alias(f"{n}_max"), F.sum(x * x * c).alias(f"{n}_energy"),
                  F.sum(F.when(v == 0, c).otherwise(0)).alias(f"{n}_zeros")]
        totals += [F.sum(n).alias(f"{n}_all"), F.min(f"{n}_min").alias(f"{n}_min"), F.max(f"{n}_max").alias(f"{n}_max"),
                   *[F.sum(f"{n}_{f}").alias(f"{n}_{f}") for f in ("sum", "energy", "zeros")]]
        before.append(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before"))
        # Equal values have no spread; their sum over their number can miss them by a rounding step.
        whole, low, high = F.col(f"{n}_all"), F.col(f"{n}_min"), F.col(f"{n}_max")
        mean = F.try_divide(F.col(f"{n}_sum"), whole)
        off = x - F.when(low == high, low).otherwise(mean)
        end = F.col(f"{n}_before") + F.col(f"{n}_upto")
        at = lambda rank: F.max(F.when((rank < end) & (rank >= end - c), v))
        found += [F.sum(off * off * c).alias(f"{n}_squares"), at(F.floor((whole - 1) / 2)).alias(f"{n}_lower"),
                  at(F.floor(whole / 2)).alias(f"{n}_upper")]
        var = F.try_divide(F.col(f"{n}_squares"), whole)
        stats = {"sum": F.col(f"{n}_sum"), "mean": mean, "median": 0.5 * F.col(f"{n}_lower") + 0.5 * F.col(f"{n}_upper"),
                 "std": F.sqrt(var), "var": var, "min": low, "max": high, "abs_energy": F.col(f"{n}_energy")}
        stats = {f: F.coalesce(s, F.lit(0.0)) for f, s in stats.items()} | {
            "var_gt_std": F.coalesce(var > F.lit(1.0 + 1e-12), F.lit(False)), "zeros": F.col(f"{n}_zeros"),
            "non_zeros": whole - F.col(f"{n}_zeros")}
        blocks.append([stats[f].alias(f) for f in STAT_FIELDS])
    ranges = counts.groupBy(*key, "_range").agg(*parts)
    whole = ranges.groupBy(*key).agg(*totals)
    upto = Window.partitionBy(*key, "_range").orderBy("value")
    ranked = (counts.select("*", *[F.sum(n).over(upto).alias(f"{n}_upto") for n in names])
              .join(ranges.select(*key, "_range", *before), [*key, "_range"]).join(whole, key))
    buckets = [F.struct(F.lit(b).alias("bucket"), *s) for b, s in zip([*range(7), *range(4)], blocks[1:])]
    return ranked.groupBy(*key).agg(*found).join(whole, key).select(
        *key, F.struct(*blocks[0]).alias("all"), F.array(*buckets[:7]).alias("weekday_profile"),
        F.array(*buckets[7:]).alias("month_week_profile"))


def group_calendar_profile(long: DataFrame) -> DataFrame:
    def named(profile: str) -> Column:
        return F.transform(f"{profile}_profile", lambda s: F.struct(F.lit(profile).alias("profile"), s.alias("s")))

    return (group_profiles(long)
            .select(GROUP, "measure", F.explode(F.concat(named("weekday"), named("month_week"))).alias("_p"))
            .select(GROUP, "measure", "_p.profile", "_p.s.bucket", *[F.col(f"_p.s.{f}").alias(f) for f in CALENDAR_FIELDS]))


def _day_of(value, date="date", largest=True):
    """Day of month of the date holding the largest (smallest) value; the
    earliest date wins a tie; dates without a value are skipped.  Floating
    values equal to :data:`TIE_DIGITS` significant digits are a tie."""
    v = F.col(value)
    if value not in ("zeros", "non_zeros"):
        v = tie_key(v)
    key = F.when(v.isNotNull(), F.struct((-v if largest else v).alias("_k"), F.col(date).alias("_d")))
    return F.dayofmonth(F.min_by(F.col(date), key))


def group_zero_days(daily: DataFrame) -> DataFrame:
    return daily.groupBy(GROUP, "measure").agg(
        _day_of("zeros", largest=True).alias("most_zeros_day"),
        _day_of("zeros", largest=False).alias("least_zeros_day"),
        _day_of("non_zeros", largest=True).alias("most_non_zeros_day"),
        _day_of("non_zeros", largest=False).alias("least_non_zeros_day"))


def group_level_extremes(daily: DataFrame) -> DataFrame:
    return daily.groupBy(GROUP, "measure").agg(
        F.max("sum").alias("max_sum"), _day_of("sum", largest=True).alias("max_sum_day"),
        F.min("sum").alias("min_sum"), _day_of("sum", largest=False).alias("min_sum_day"),
        F.max("mean").alias("max_mean"), _day_of("mean", largest=True).alias("max_mean_day"),
        F.min("mean").alias("min_mean"), _day_of("mean", largest=False).alias("min_mean_day"))


def group_dispersion_extremes(daily: DataFrame) -> DataFrame:
    """Extremes of the daily sample std and var over dates with 2+ values.

    Without such a date the values are 0 and the days the day of month of
    the group's first date.
    """
    multi = F.col("count") >= 2
    d = daily.withColumn("_std", F.when(multi, F.col("std"))).withColumn("_var", F.when(multi, F.col("var")))
    agg = d.groupBy(GROUP, "measure").agg(
        F.dayofmonth(F.min("date")).alias("_first_day"),
        F.max("_std").alias("max_std"), _day_of("_std", largest=True).alias("max_std_day"),
        F.min("_std").alias("min_std"), _day_of("_std", largest=False).alias("min_std_day"),
        F.max("_var").alias("max_var"), _day_of("_var", largest=True).alias("max_var_day"),
        F.min("_var").alias("min_var"), _day_of("_var", largest=False).alias("min_var_day"))
    cols = []
    for stat in ("max_std", "min_std", "max_var", "min_var"):
        cols.append(F.coalesce(F.col(stat), F.lit(0.0)).alias(stat))
        cols.append(F.coalesce(F.col(f"{stat}_day"), F.col("_first_day")).alias(f"{stat}_day"))
    return agg.select(GROUP, "measure", *cols)


def group_demand_summary(panel_grouped: DataFrame, demand: str = "sold_quantity") -> DataFrame:
    """Per group: rows, distinct SKUs, mean and population std of demand."""
    return panel_grouped.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("group_rows"), F.countDistinct("sku").alias("group_skus"),
        F.avg(demand).alias("group_mean"), F.stddev_pop(demand).alias("group_std"))


def attach_group_features(sku_groups: DataFrame, group_features: DataFrame) -> DataFrame:
    """Give each SKU its group's features; the 'None' group joins like any other.

    The group table has one row per category; adaptive execution broadcasts
    it when its measured size is below the broadcast threshold.
    """
    return sku_groups.join(group_features, GROUP, "inner")

