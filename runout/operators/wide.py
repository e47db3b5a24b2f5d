"""Wide feature tables: the families of a series side by side, one row per key.

Every column is built with its role (see ``prepare.feature``), so selection and
normalisation never guess from names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import STAT_FIELDS, trend_from_aggregates
from ..session import store
from ..spec import ATTRIBUTES, GROUP, MEASURES
from . import group as gr
from . import series as sr
from .prepare import feature
from .summaries import summarize

STAT_ROLES = {"sum": "total", "abs_energy": "total", "zeros": "count", "non_zeros": "count", "var_gt_std": "flag"}
"""Roles of summary statistics; the others are numbers."""
SPAN_ROLES = {"n_rows": "total", "first_date": "date", "last_date": "date", "days_between": "total"}
"""Roles of span columns; the others are calendar numbers."""
PROFILES = {"weekday": 7, "month_week": 4}
TREND = ("slope", "intercept", "r", "p", "stderr")
EXTREMES = ("most_zeros", "least_zeros", "most_non_zeros", "least_non_zeros", "max_mean", "min_mean")

Feature = tuple[Column, str, str, str, tuple[str, ...]]
"""Value, name below the measure, role, family, and the names that add up to its whole."""


def block(values: Column, prefix: str, family: str = "", suffix: str = "", fixed: bool = False) -> list[Feature]:
    """A block of summary statistics; totals over a ``fixed`` number of rows are plain numbers."""
    whole = (f"{prefix}__zeros{suffix}", f"{prefix}__non_zeros{suffix}")
    out = []
    for f in STAT_FIELDS:
        role = STAT_ROLES.get(f, "number")
        out.append((values[f], f"{prefix}__{f}{suffix}",
                    "number" if fixed and role == "total" else role, family, whole if role == "count" else ()))
    return out


def profiles(family: str = "", of: str = "") -> list[Feature]:
    """Statistics per weekday and week of the month, and the buckets that stand out."""
    out = []
    for name, buckets in PROFILES.items():
        values = f"{of}{name}_profile"
        for b in range(buckets):
            out += block(F.col(values)[b], name, family or name, f"_{b}")
        for value, extreme in zip(sr.profile_extreme_columns(values), EXTREMES):
            out.append((value, f"{name}__{extreme}", "calendar", family or name, ()))
    return out


def side_by_side(agg: DataFrame, key: str, features: list[Feature], prefix: str = "") -> DataFrame:
    """One row per key from one row per (key, measure).

    Each measure's features travel as one struct, so the aggregate has three
    values to carry, not hundreds.
    """
    packed = agg.select(key, "measure", F.struct(*[v.alias(name) for v, name, *_ in features]).alias("_f"))
    rows = packed.groupBy(key).agg(*[
        F.first(F.when(F.col("measure") == m, F.col("_f")), ignorenulls=True).alias(m) for m in MEASURES])
    return rows.select(key, *[
        feature(F.col(m)[name], f"{prefix}{m}__{name}", role, family, tuple(f"{prefix}{m}__{w}" for w in whole))
        for m in MEASURES for _, name, role, family, whole in features])


def series_features(panel: DataFrame) -> DataFrame:
    """Every per-series family of each measure, one row per SKU."""
    return summarize(panel).select("sku", *summary_features())


def summary_features() -> list[Column]:
    return [feature(value, f"{m}__{name}", role, family, tuple(f"{m}__{w}" for w in whole))
            for m in MEASURES for value, name, role, family, whole in measure_features(f"{m}.")]


def sku_features(panel: DataFrame) -> DataFrame:
    """Span, first, last and most frequent values, packed series and every series family of a SKU, from one
    pass over the panel."""
    span = [feature(value, c, SPAN_ROLES.get(c, "calendar")) for c, value in sr.span_columns().items()]
    ends, modes = [], []
    for c in MEASURES + ATTRIBUTES:
        of = F.col(f"facts.{c}")
        role = "number" if c in MEASURES else "category"
        value = lambda fact: of[fact].cast("double") if c in MEASURES else of[fact]
        ends += [feature(value(end), f"{c}__{end}", role) for end in ("first", "last")]
        modes += [feature(value("mode"), f"{c}__mode", role),
                  feature(of["mode_count"], f"{c}__mode_count", "count", share_of=("n_rows",)),
                  feature(of["mode_count"] / F.col("n_rows"), f"{c}__mode_share", "number")]
    return summarize(panel, columns=MEASURES + ATTRIBUTES).select(
        "sku", *span, *ends, *modes, *packed_series(), *summary_features())


def measure_features(of: str) -> list[Feature]:
    """The features of a measure from its summaries, whose names start with ``of``."""
    features = block(F.col(f"{of}all"), "all")
    features += [(flag, f"all__symmetric_{r}", "flag", "", ())
                 for flag, r in zip(sr.symmetry_columns(of=f"{of}all."), ("03", "05", "07"))]
    features += [(F.col(f"{of}locations.{c}"), f"all__{c}_location", "position", "", ("all__zeros", "all__non_zeros"))
                 for c in ("last_max", "last_min", "last_zero", "last_non_zero")]
    features += [(F.col(f"{of}energy.energy_ratio_{c}"), f"all__energy_ratio_{c}", "number", "", ())
                 for c in sr.ENERGY_CHUNKS]
    features += [(value, f"trend__{c}", "number", "", ())
                 for value, c in zip(trend_from_aggregates(f"{of}trend."), TREND)]
    features += [f for kind in ("change", "abs_change") for f in block(F.col(of + kind), kind)]
    features += [f for n in sr.TAIL_SIZES for f in block(F.col(f"{of}last_{n}"), f"last_{n}", fixed=True)]
    return features + profiles(of=of)


def typed(text: Column, column: str) -> tuple[Column, str]:
    """A column's value given as text, in its own type, and its role."""
    return (text.cast("double"), "number") if column in MEASURES else (text, "category")


def mode_features(modes: DataFrame, key: str, rows: str, prefix: str = "", family: str = "") -> DataFrame:
    """Each column's most frequent value and how often it occurs in the ``rows`` of the key."""
    wide = modes.groupBy(key).agg(*[
        F.first(F.when(F.col("column") == c, F.struct(*[x for x in modes.columns if x.startswith("mode")])),
                ignorenulls=True).alias(c) for c in MEASURES + ATTRIBUTES])
    out = []
    for c in MEASURES + ATTRIBUTES:
        value, role = typed(F.col(c)["mode"], c)
        out += [feature(value, f"{prefix}{c}__mode", role, family),
                feature(F.col(c)["mode_count"], f"{prefix}{c}__mode_count", "count", family, (rows,))]
    return wide.select(key, *out)


def packed_series() -> list[Column]:
    """The measures in date order as JSON text, from the ``facts`` of a SKU."""
    return [feature(F.to_json(f"facts.{m}.series"), f"{m}__series", "series") for m in MEASURES]


def group_features(panel_grouped: DataFrame) -> DataFrame:
    """Every category family of each measure, one row per category.

    The rows of the panel and the daily table are stored, as several families read them.
    """
    panel_grouped = store(panel_grouped, "grouped-panel")
    long = gr.group_long(panel_grouped)
    daily = store(gr.group_daily(long), "group-daily")
    agg = gr.group_profiles(long)
    features = block(F.col("all"), "all", "group") + profiles("group")
    for part in (gr.group_trend(daily), gr.group_zero_days(daily), gr.group_level_extremes(daily),
                 gr.group_dispersion_extremes(daily)):
        names = [c for c in part.columns if c not in (GROUP, "measure")]
        daily_names = {c: f"daily__{c}" for c in names}
        agg = agg.join(part.withColumnsRenamed(daily_names), [GROUP, "measure"])
        features += [(F.col(n), n, "calendar" if c.endswith("_day") else "total" if c.endswith("_sum") else "number",
                      "group", ()) for c, n in daily_names.items()]
    size = gr.group_size(panel_grouped).select(
        GROUP, feature(F.col("n_rows"), "group__rows", "total", "group"),
        feature(F.col("n_skus"), "group__skus", "total", "group"))
    modes = mode_features(gr.group_mode(panel_grouped, MEASURES + ATTRIBUTES), GROUP, "group__rows", "group__", "group")
    return size.join(modes, GROUP).join(side_by_side(agg, GROUP, features, "group__"), GROUP)
