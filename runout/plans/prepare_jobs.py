"""Feature preparation jobs: cover features, imputation, encodings, scaling
and the wide feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_of_month, weekday
from ..functions.expr import ieee_div, ratio_or_zero
from ..operators import prepare as pp
from ..operators import series as sr
from ..operators import splits as sp
from ..operators import wide
from ..operators.panel import group_key
from ..operators.summaries import summarize
from ..session import output_path, store, write_and_reload
from ..spec import ATTRIBUTES, DEMAND, GROUP, ITEM_COLUMNS, MEASURES
from .common import PANEL_SQL, listings, requests, sales_panel


# ---- stock cover -------------------------------------------------------------------

def scoped_demand(panel: DataFrame, scopes) -> DataFrame:
    """Per SKU and scope ('all' or 'lastN' rows): demand moments and mean minutes."""
    w = Window.partitionBy("sku").orderBy(F.col("date").desc())
    ranked = panel.withColumn("_back", F.row_number().over(w))
    v, a = F.col(DEMAND).cast("double"), F.col("minutes_active")
    structs = []
    for scope in scopes:
        keep = F.lit(True) if scope == "all" else F.col("_back") <= int(scope[4:])
        sv, sa = F.when(keep, v), F.when(keep, a)
        structs.append(F.struct(F.lit(scope).alias("scope"), F.sum(sv).alias("t"), F.min(sv).alias("mn"),
                                F.max(sv).alias("mx"), F.avg(sv).alias("m"), F.stddev_pop(sv).alias("s"),
                                F.var_pop(sv).alias("var"), F.avg(sa).alias("a")))
    agg = ranked.groupBy("sku").agg(
        F.array(*structs).alias("_sc"),
        F.min_by(v, F.when(v.isNotNull(), F.col("date"))).alias("first_value"),
        F.max_by(v, F.when(v.isNotNull(), F.col("date"))).alias("last_value"))
    return agg.select("sku", "first_value", "last_value", F.explode("_sc").alias("_s")).select(
        "sku", "first_value", "last_value", "_s.*")


def cover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of cover and spread per request for the whole history, the last
    five rows and the SKU's category; non-finite values imputed per scope."""
    panel = sales_panel(spark, data_dir, [DEMAND])
    req = requests(spark, data_dir).join(panel.select("sku").distinct(), "sku", "left_semi")
    own = scoped_demand(panel.withColumn("minutes_active", F.lit(None).cast("double")), ["all", "last5"]) \
        .select("sku", "scope", "m", "s")
    items = listings(spark, data_dir, ["sku", GROUP]).select("sku", group_key().alias(GROUP))
    # A SKU that is not listed has no category, so nothing to compare with there.
    sku_group = panel.select("sku").distinct().join(items, "sku", "left")
    grp = panel.join(items, "sku").groupBy(GROUP).agg(F.avg(DEMAND).alias("m"), F.stddev_pop(DEMAND).alias("s"))
    group_rows = sku_group.join(grp, GROUP, "left").select("sku", F.lit("group").alias("scope"), "m", "s")
    stats = own.unionByName(group_rows)
    rows = req.join(stats, "sku")
    d, spread = pp.cover(F.col("target_stock"), F.col("m"), F.col("s"))
    # Each scope is read twice, to fit its statistics and to apply them.
    rows = store(rows.select("request_id", "scope", d.alias("cover"), spread.alias("spread")), "cover")
    out = None
    for scope in ("all", "last5", "group"):
        part = rows.where(F.col("scope") == scope)
        fixed = pp.apply_impute_non_finite(part, pp.fit_impute_non_finite(part, ["cover", "spread"]))
        out = fixed if out is None else out.unionByName(fixed)
    return out


def cover_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover, spreads, threshold flags and activity-adjusted cover for the
    whole history and the last 3 and 5 rows (non-finite values kept)."""
    panel = sales_panel(spark, data_dir, [DEMAND, "minutes_active"])
    req = requests(spark, data_dir)
    stats = scoped_demand(panel, ["all", "last3", "last5"])
    rows = req.join(stats, "sku")
    stock = F.col("target_stock").cast("double")
    d = ieee_div(stock, F.col("m"))
    return rows.select(
        "request_id", "scope", d.alias("cover"), ieee_div(F.col("s") * d, F.col("m")).alias("std_cover"),
        ieee_div(F.col("var") * d, F.col("m")).alias("var_cover"),
        (F.col("t") >= stock).alias("sum_ge"), (F.col("mn") >= stock).alias("min_ge"),
        (F.col("mx") >= stock).alias("max_ge"), (d * F.col("a") / 1440.0).alias("active_cover"),
        (F.col("first_value") >= stock).alias("first_ge"), (F.col("last_value") >= stock).alias("last_ge"))


def impute_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock over mean demand per request, with non-finite ratios replaced by
    statistics of the finite ones."""
    panel = sales_panel(spark, data_dir, [DEMAND])
    means = panel.groupBy("sku").agg(F.avg(DEMAND).alias("m"))
    rows = requests(spark, data_dir).join(means, "sku", "left").select(
        "request_id", F.when(F.col("m").isNull(), F.lit(float("nan")))
        .otherwise(ieee_div(F.col("target_stock"), F.col("m"))).alias("ratio"))
    return pp.apply_impute_non_finite(rows, pp.fit_impute_non_finite(rows, ["ratio"]))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir, [DEMAND])
    return panel.groupBy("sku").agg(F.stddev_samp(DEMAND).alias("std")).fillna({"std": 0.0})


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered vocabularies of the sales and listing categories,
    counted over the panel rows joined to their listings."""
    panel = sales_panel(spark, data_dir, ["currency", "listing_type", "shipping_logistic_type"])
    joined = panel.join(listings(spark, data_dir, ["sku", "site_id", GROUP]), "sku")
    return pp.fit_vocabulary(joined, ["listing_type", "shipping_logistic_type", "currency", "site_id", GROUP])


def counts_to_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode count over SKU rows, and zero / non-zero shares of the values."""
    panel = sales_panel(spark, data_dir, list(MEASURES))
    modes = sr.series_mode(panel, MEASURES).select("sku", "column", "mode_count")
    rows = panel.groupBy("sku").agg(F.count(F.lit(1)).alias("_rows"))
    long = sr.measure_long(panel)
    zeros = long.groupBy("sku", "measure").agg(F.count_if(F.col("value") == 0).alias("_z"),
                                               F.count_if(F.col("value") != 0).alias("_nz"))
    out = (modes.join(rows, "sku").join(zeros.withColumnRenamed("measure", "column"), ["sku", "column"]))
    total = F.col("_z") + F.col("_nz")
    return out.select("sku", "column", (F.col("mode_count") / F.col("_rows")).alias("mode_rate"),
                      ratio_or_zero(F.col("_z"), total).alias("zero_rate"),
                      ratio_or_zero(F.col("_nz"), total).alias("non_zero_rate"))


def scale_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the last date scaled to [0, 1) and last locations
    of the maximum and of a zero relative to the series length."""
    panel = sales_panel(spark, data_dir, [DEMAND])
    long = sr.measure_long(panel.withColumn("current_price", F.lit(None)).withColumn("minutes_active", F.lit(None)),
                           [DEMAND])
    locs = sr.per_series(long, sr.last_locations_aggs() + [F.max("n").alias("n"), F.max("date").alias("last_date")])
    last = F.col("last_date")
    n = F.col("n").cast("double")
    return locs.select(
        "sku", (weekday(last) / 7.0).alias("weekday_scaled"), (week_of_month(last) / 4.0).alias("week_scaled"),
        ((F.dayofmonth(last) - 1) / 31.0).alias("day_scaled"),
        F.when(n > 0, F.col("last_max") / n).alias("last_max_rel"),
        F.when(n > 0, F.col("last_zero") / n).alias("last_zero_rel"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of per-SKU demand mean and std, fitted on training histories
    (all but the last 30 rows of SKUs with more than 30 rows) and applied to
    every request's full history."""
    panel = sales_panel(spark, data_dir, [DEMAND])
    v = F.coalesce(F.col(DEMAND), F.lit(0)).cast("double")
    w = Window.partitionBy("sku").orderBy(F.col("date").desc())
    ranked = panel.withColumn("_back", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy("sku")))
    train = (ranked.where((F.col("_n") > 30) & (F.col("_back") > 30)).groupBy("sku")
             .agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std")))
    stats = pp.fit_standardize(train, ["mean", "std"])
    full = panel.groupBy("sku").agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"))
    rows = requests(spark, data_dir).join(full, "sku", "left")
    return pp.apply_standardize(rows, stats, "_z").select("request_id", "mean_z", "std_z")


# ---- wide feature tables -------------------------------------------------------------

ITEM_ROLES = {"item_title": "text", "item_id": "key", "product_id": "key", "product_family_id": "key"}
"""Roles of listing attributes; the others are categories."""


def full_feature_table(panel: DataFrame, items: DataFrame) -> DataFrame:
    """Listing attributes, span, endpoints, modes, packed series and every series
    family of a SKU, and all features of its category: one row per listed SKU."""
    items_g = items.select("sku", pp.feature(group_key(), GROUP, "key"), *[
        pp.feature(F.col(c), c, ITEM_ROLES.get(c, "category")) for c in ITEM_COLUMNS if c != GROUP])
    groups = wide.group_features(panel.join(items_g.select("sku", GROUP), "sku"))
    return items_g.join(wide.sku_features(panel), "sku").join(groups, GROUP, "left")


def full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir)
    return full_feature_table(panel, listings(spark, data_dir))


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-generation table: attributes, span, endpoints, modes, basic
    statistics and the three packed series as JSON text."""
    panel = sales_panel(spark, data_dir)
    items = listings(spark, data_dir)
    # Text columns are text already; numbers become text as well.
    text = lambda c, fact: F.col(f"facts.{c}.{fact}").cast("string")
    ends = [text(c, end).alias(f"{c}__{end}") for c in MEASURES + ATTRIBUTES for end in ("first", "last")]
    modes = [v for c in MEASURES + ATTRIBUTES for v in (
        text(c, "mode").alias(f"{c}__mode"), (F.col(f"facts.{c}.mode_count") / F.col("n_rows")).alias(f"{c}__mode_share"))]
    stats = []
    for m in MEASURES:
        of, n = F.col(f"{m}.all"), F.col(f"{m}.trend._n")
        std = F.when(n > 1, F.sqrt(F.try_divide(F.col(f"{m}.trend._syy"), n - 1)))
        stats += [of["sum"].alias(f"{m}__sum"), F.when(n > 0, of["mean"]).alias(f"{m}__mean"), std.alias(f"{m}__std"),
                  F.when(n > 0, of["min"]).alias(f"{m}__min"), F.when(n > 0, of["max"]).alias(f"{m}__max")]
    rows = summarize(panel, ("all", "trend"), columns=MEASURES + ATTRIBUTES)
    return items.join(rows.select("sku", *sr.span_columns().values(), *ends, *modes, *stats, *wide.packed_series()), "sku")


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table with counts as shares and without what grows with the history."""
    return pp.normalize_features(full_features(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model columns by role, without the category and calendar families."""
    return pp.select_features(full_features(spark, data_dir))


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature preparation, written to storage: the holdout split, the
    recent history of requested SKUs, the training feature table (history
    rows of eligible SKUs) and the prediction feature table (full history
    of requested SKUs).  Returns the prediction table."""
    panel = write_and_reload(sales_panel(spark, data_dir), output_path(spark, "prepared", "panel"))
    items = listings(spark, data_dir)
    req = requests(spark, data_dir)
    split = write_and_reload(sp.holdout_split(panel), output_path(spark, "prepared", "split"), partition_by=["part"])
    sp.recent_history(panel, req, rows=29).write.mode("overwrite").parquet(output_path(spark, "prepared", "recent"))
    history = split.where(F.col("part") == "history").drop("part", "horizon_day")
    full_feature_table(history, items).write.mode("overwrite").parquet(output_path(spark, "prepared", "train_features"))
    asked = panel.join(req.select("sku").distinct(), "sku", "left_semi")
    return write_and_reload(full_feature_table(asked, items), output_path(spark, "prepared", "predict_features"))


FILL_MISSING_SQL = "WITH " + PANEL_SQL + """
SELECT sku, coalesce(stddev_samp(sold_quantity), 0) AS std FROM p GROUP BY sku"""

COUNTS_TO_RATES_SQL = "WITH " + PANEL_SQL + """,
cells AS (
  SELECT sku, c.column_name, c.v FROM p,
  LATERAL (VALUES ('sold_quantity', CAST(sold_quantity AS DOUBLE)), ('current_price', current_price),
                  ('minutes_active', minutes_active)) AS c(column_name, v)),
r AS (SELECT sku, count(*) AS n_rows FROM p GROUP BY sku),
top AS (SELECT sku, column_name, max(c) AS mode_count
        FROM (SELECT sku, column_name, v, count(*) AS c FROM cells WHERE v IS NOT NULL GROUP BY ALL)
        GROUP BY sku, column_name),
z AS (SELECT sku, column_name, count(*) FILTER (WHERE v = 0) AS zeros, count(*) FILTER (WHERE v <> 0) AS non_zeros
      FROM cells GROUP BY sku, column_name)
SELECT z.sku, z.column_name AS "column", coalesce(top.mode_count, 0) / r.n_rows AS mode_rate,
       CASE WHEN zeros + non_zeros = 0 THEN 0 ELSE zeros / (zeros + non_zeros) END AS zero_rate,
       CASE WHEN zeros + non_zeros = 0 THEN 0 ELSE non_zeros / (zeros + non_zeros) END AS non_zero_rate
FROM z JOIN r ON z.sku = r.sku
LEFT JOIN top ON top.sku = z.sku AND top.column_name = z.column_name"""

ENCODE_CATEGORIES_SQL = "WITH " + PANEL_SQL + """,
j AS (SELECT p.listing_type, p.shipping_logistic_type, p.currency, l.site_id, l.item_domain_id
      FROM p JOIN listings l ON p.sku = l.sku),
cells AS (
  SELECT c.column_name, coalesce(c.v, 'None') AS value FROM j,
  LATERAL (VALUES ('listing_type', listing_type), ('shipping_logistic_type', shipping_logistic_type),
                  ('currency', currency), ('site_id', site_id), ('item_domain_id', item_domain_id))
    AS c(column_name, v)),
cnt AS (SELECT column_name, value, count(*) AS c FROM cells GROUP BY column_name, value)
SELECT column_name AS "column", value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value COLLATE "C") - 1 AS INT) AS code,
       c AS "count"
FROM cnt"""

SCALE_POSITIONS_SQL = "WITH " + PANEL_SQL + """,
nn AS (SELECT sku, date, CAST(sold_quantity AS DOUBLE) AS x,
              row_number() OVER (PARTITION BY sku ORDER BY date) - 1 AS pos
       FROM p WHERE sold_quantity IS NOT NULL),
e AS (SELECT sku, count(*) AS n, max(x) AS mx FROM nn GROUP BY sku),
s AS (SELECT nn.sku, e.n,
             max(pos) FILTER (WHERE x = e.mx) AS last_max, coalesce(max(pos) FILTER (WHERE x = 0), -1) AS last_zero
      FROM nn JOIN e ON nn.sku = e.sku GROUP BY nn.sku, e.n),
d AS (SELECT sku, max(date) AS last_date FROM p GROUP BY sku)
SELECT d.sku,
       CASE WHEN s.n > 0 THEN (isodow(d.last_date) - 1) / 7 END AS weekday_scaled,
       CASE WHEN s.n > 0 THEN floor(4 * day(d.last_date) / (day(last_day(d.last_date)) + 1)) / 4 END AS week_scaled,
       CASE WHEN s.n > 0 THEN (day(d.last_date) - 1) / 31 END AS day_scaled,
       s.last_max / s.n AS last_max_rel, s.last_zero / s.n AS last_zero_rel
FROM d LEFT JOIN s ON d.sku = s.sku"""
