"""Jobs over the sales panel: ingestion, splits, labels, folds and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arrays import one_hot
from ..functions.calendar import week_of_month, weekday
from ..functions.expr import tie_key_sql
from ..operators import panel as pn
from ..operators import series as sr
from ..operators import splits as sp
from ..operators import summaries as sm
from ..session import output_path, write_and_reload
from ..sources.tables import load
from ..spec import ATTRIBUTES, DEMAND, HORIZON, MEASURES, MIN_HISTORY, SEED
from .common import HORIZON_SQL, PANEL_SQL, listings, requests, sales_panel, truth


def ingest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feed, quarantine bad rows with reasons and store the
    clean panel: one row per (sku, date), largest quantity kept."""
    raw = load(spark, data_dir, "daily_sales")
    date = pn.parse_date("date")
    reasons = F.filter(F.array(
        F.when(F.col("sku").isNull(), F.lit("null_sku")),
        F.when(date.isNull(), F.lit("bad_date")),
        F.when(F.col("sold_quantity") < 0, F.lit("negative_quantity")),
        F.when(F.col("current_price") < 0, F.lit("negative_price")),
        F.when((F.col("minutes_active") < 0) | (F.col("minutes_active") > 1440), F.lit("minutes_out_of_range")),
    ), lambda r: r.isNotNull())
    checked = raw.withColumn("_reasons", reasons)
    bad = checked.where(F.size("_reasons") > 0).withColumn("reason", F.concat_ws(",", "_reasons")).drop("_reasons")
    bad.write.mode("overwrite").parquet(output_path(spark, "ingest", "quarantine"))
    good = checked.where(F.size("_reasons") == 0).drop("_reasons")
    clean = pn.prepare_panel(good)
    cols = ["sku", "date", "sold_quantity", "current_price", "currency", "listing_type",
            "shipping_logistic_type", "shipping_payment", "minutes_active"]
    return write_and_reload(clean.select(*cols), output_path(spark, "ingest", "daily_sales"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and 30-row horizon of every SKU with over 30 demand rows."""
    split = sp.holdout_split(sales_panel(spark, data_dir, [DEMAND]))
    out = split.select("sku", "date", DEMAND, "part", "horizon_day")
    stored = write_and_reload(out, output_path(spark, "split"), partition_by=["part"])
    return stored.select("sku", "date", DEMAND, "part", F.col("horizon_day").cast("int"))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 latest rows of every requested SKU, stored for prediction."""
    p = sales_panel(spark, data_dir, list(MEASURES))
    kept = sp.recent_history(p, requests(spark, data_dir), rows=29)
    out = kept.select("sku", "date", *MEASURES, "pos")
    return write_and_reload(out, output_path(spark, "recent_history"))


def filter_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = pn.history_counts(sales_panel(spark, data_dir, [DEMAND]))
    return counts.where(F.col("n_demand") > MIN_HISTORY).select("sku", F.col("n_demand").alias("n_rows"))


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.horizon_demand(sp.holdout_split(sales_panel(spark, data_dir, [DEMAND])))


def drop_zero_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout-eligible SKUs whose horizon sells something."""
    totals = _horizon(spark, data_dir).groupBy("sku").agg(F.sum("sold").cast("bigint").alias("horizon_total"))
    return totals.where(F.col("horizon_total") > 0)


def changed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose text attribute takes two or more values, per attribute."""
    p = sales_panel(spark, data_dir, list(ATTRIBUTES))
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ATTRIBUTES])
    long = p.select("sku", F.explode(arr).alias("_e")).select("sku", "_e.column", "_e.value")
    counts = long.groupBy("sku", "column", "value").agg(F.count(F.lit(1)).alias("_c"))
    per = counts.groupBy("column", "sku").agg(F.count(F.lit(1)).alias("n_values"),
                                              F.max("_c").alias("_top"), F.sum("_c").alias("_rows"))
    return per.where(F.col("n_values") >= 2).select(
        "column", "sku", "n_values", (F.col("_top") / F.col("_rows")).alias("mode_share"))


def enrich_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sales_panel(spark, data_dir, [DEMAND])
    items = listings(spark, data_dir)
    return pn.enrich_with_items(p, items, "inner", ["item_domain_id", "item_id", "site_id", "product_id",
                                                    "product_family_id"])


def unrequested_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = sales_panel(spark, data_dir, [DEMAND]).groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"))
    return pn.exclude_keys(counts, requests(spark, data_dir), "sku")


def attach_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its SKU's history summary; unknown SKUs are flagged
    ``found = false`` and written to an error table."""
    p = sales_panel(spark, data_dir, [DEMAND])
    summary = p.groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(DEMAND).alias("mean_sold"))
    req = requests(spark, data_dir)
    out = (req.join(summary.withColumn("found", F.lit(True)), "sku", "left")
           .select("request_id", "sku", "target_stock", F.coalesce("found", F.lit(False)).alias("found"),
                   "n_rows", "mean_sold"))
    stored = write_and_reload(out, output_path(spark, "attach_requests"))
    stored.where(~F.col("found")).write.mode("overwrite").parquet(output_path(spark, "attach_requests_unknown"))
    return stored


def restrict_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sales_panel(spark, data_dir, [DEMAND])
    return pn.restrict_to_requests(p, requests(spark, data_dir)).select("sku", "date", DEMAND)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["current_price", "minutes_active", *ATTRIBUTES]
    return sp.latest_snapshot(sales_panel(spark, data_dir, cols), cols)


def cumulative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.cumulative_demand(_horizon(spark, data_dir)).select("sku", F.col("k").cast("int"), "sold", "cumulative")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stockout_candidates(sp.cumulative_demand(_horizon(spark, data_dir)))


def stockout_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(spark, data_dir)


def sample_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_targets(_candidates(spark, data_dir), per_sku=3, seed=SEED)


def sample_targets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_targets_by_day(sp.cumulative_demand(_horizon(spark, data_dir)), seed=SEED, keep_zero=True)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "daily_sales", ["sku"]).where(F.col("sku").isNotNull())
    return sp.assign_folds(raw, folds=4, seed=SEED)


def build_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four seeded folds, stored as the marked panel (partitioned by the fold
    whose horizon a row is, -1 for none) plus requests and truth per fold."""
    p = sales_panel(spark, data_dir)
    folds = sp.build_folds(p, folds=4, seed=SEED)
    root = output_path(spark, "folds")
    folds["panel"].write.mode("overwrite").partitionBy("holdout_fold").parquet(f"{root}/panel")
    labels = write_and_reload(folds["labels"], f"{root}/labels", partition_by=["fold"])
    labels.select("fold", F.col("sku").alias("request_id"), "sku", "target_stock").write.mode("overwrite") \
        .partitionBy("fold").parquet(f"{root}/requests")
    labels.select("fold", F.col("sku").alias("request_id"), "sku", "target_day").write.mode("overwrite") \
        .partitionBy("fold").parquet(f"{root}/truth")
    return labels.select(F.col("fold").cast("int"), "sku", "target_stock", F.col("target_day").cast("int"))


def fold_training_rows(spark: SparkSession, folds_root: str, fold: int) -> DataFrame:
    """Training rows of one fold from a stored fold panel (partition pruning)."""
    return spark.read.parquet(f"{folds_root}/panel").where(F.col("holdout_fold") != fold)


def shuffle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    shuffled = sp.shuffle_examples(_candidates(spark, data_dir), ["sku", "target_stock"], seed=SEED)
    return shuffled.select("position", "sku", "target_stock", "target_day")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = (load(spark, data_dir, "daily_sales", ["date"]).select(pn.parse_date("date").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    d = F.col("date")
    return dates.select("date", F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                        weekday(d).alias("weekday"), week_of_month(d).alias("week_of_month"))


def series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    series = sr.collect_series(sales_panel(spark, data_dir, [DEMAND]), [DEMAND])
    as_json = series.select("sku", F.to_json(F.col(DEMAND)).alias("sold_json"))
    return as_json.select("sku", "sold_json", F.from_json("sold_json", "array<bigint>").alias("back"))


def lag_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    series = sr.collect_series(sales_panel(spark, data_dir, [DEMAND]), [DEMAND])
    x = F.transform(DEMAND, lambda v: F.coalesce(v, F.lit(0).cast("bigint")))
    return series.select("sku", sr.lag_vector(x, 29, -1).alias("lags"))


def one_hot_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return truth(spark, data_dir).select("request_id", one_hot("target_day").alias("truth"))


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.collect_series(sales_panel(spark, data_dir, list(MEASURES)), list(MEASURES))


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.series_span(sales_panel(spark, data_dir, [DEMAND]))


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.series_endpoints(sales_panel(spark, data_dir))


def series_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.series_mode(sales_panel(spark, data_dir))


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.measure_long(sales_panel(spark, data_dir, list(MEASURES)))


def _summaries(spark: SparkSession, data_dir: str, families: list[str]) -> DataFrame:
    return sm.by_measure(sm.summarize(sales_panel(spark, data_dir, list(MEASURES)), families))


def basic_stats(spark, data_dir):
    return sr.basic_stats(_long(spark, data_dir))


def stat_block(spark, data_dir):
    return sr.stat_blocks(_long(spark, data_dir))


def last_locations(spark, data_dir):
    return sr.last_locations(_long(spark, data_dir))


def symmetry_flags(spark, data_dir):
    return sr.symmetry_flags(_long(spark, data_dir))


def tail_energy_ratio(spark, data_dir):
    return sr.tail_energy_ratio(_long(spark, data_dir))


def linear_trend(spark, data_dir):
    return sr.linear_trend(_long(spark, data_dir))


def change_stats(spark, data_dir):
    return sr.change_rows(_summaries(spark, data_dir, ["change", "abs_change"]))


def tail_stats(spark, data_dir):
    return sr.tail_rows(_summaries(spark, data_dir, ["last_3", "last_5"]))


def weekday_profile(spark, data_dir):
    return sr.bucket_rows(_summaries(spark, data_dir, ["weekday_profile"]), "weekday_profile")


def month_week_profile(spark, data_dir):
    return sr.bucket_rows(_summaries(spark, data_dir, ["month_week_profile"]), "month_week_profile")


def profile_extremes(spark, data_dir):
    return sr.extreme_rows(_summaries(spark, data_dir, ["weekday_profile", "month_week_profile"]))




HOLDOUT_SPLIT_SQL = "WITH " + HORIZON_SQL + """
SELECT sku, date, sold_quantity,
       CASE WHEN rn <= 30 THEN 'horizon' ELSE 'history' END AS part,
       CASE WHEN rn <= 30 THEN CAST(30 - rn AS INT) END AS horizon_day
FROM ranked WHERE n_demand > 30"""

RECENT_HISTORY_SQL = "WITH " + PANEL_SQL + """,
r AS (SELECT p.*, row_number() OVER (PARTITION BY sku ORDER BY date DESC) AS rn
      FROM p WHERE sku IN (SELECT sku FROM stock_requests)),
k AS (SELECT *, count(*) OVER (PARTITION BY sku) AS kept FROM r WHERE rn <= 29)
SELECT sku, date, sold_quantity, current_price, minutes_active, CAST(kept - rn AS INT) AS pos FROM k"""

FILTER_MIN_HISTORY_SQL = "WITH " + PANEL_SQL + """
SELECT sku, count(sold_quantity) AS n_rows FROM p GROUP BY sku HAVING count(sold_quantity) > 30"""

DROP_ZERO_DEMAND_SQL = "WITH " + HORIZON_SQL + """
SELECT sku, CAST(sum(sold) AS BIGINT) AS horizon_total FROM horizon GROUP BY sku HAVING sum(sold) > 0"""

CUMULATIVE_DEMAND_SQL = "WITH " + HORIZON_SQL + """
SELECT sku, k, sold, CAST(sum(sold) OVER (PARTITION BY sku ORDER BY k) AS BIGINT) AS cumulative FROM horizon"""

STOCKOUT_CANDIDATES_SQL = "WITH " + HORIZON_SQL + """,
c AS (SELECT sku, k, CAST(sum(sold) OVER (PARTITION BY sku ORDER BY k) AS BIGINT) AS cum FROM horizon)
SELECT sku, cum AS target_stock, CAST(min(k) AS INT) AS target_day FROM c WHERE cum > 0 GROUP BY sku, cum"""

UNREQUESTED_SKUS_SQL = "WITH " + PANEL_SQL + """
SELECT sku, count(*) AS n_rows FROM p WHERE sku NOT IN (SELECT sku FROM stock_requests) GROUP BY sku"""

RESTRICT_TO_REQUESTS_SQL = "WITH " + PANEL_SQL + """
SELECT sku, date, sold_quantity FROM p WHERE sku IN (SELECT sku FROM stock_requests)"""

ENRICH_WITH_ITEMS_SQL = "WITH " + PANEL_SQL + """
SELECT p.sku, p.date, p.sold_quantity, l.item_domain_id, l.item_id, l.site_id, l.product_id, l.product_family_id
FROM p JOIN listings l ON p.sku = l.sku"""

ATTACH_REQUESTS_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT sku, count(*) AS n_rows, avg(sold_quantity) AS mean_sold FROM p GROUP BY sku)
SELECT r.request_id, r.sku, r.target_stock, s.sku IS NOT NULL AS found, s.n_rows, s.mean_sold
FROM stock_requests r LEFT JOIN s ON r.sku = s.sku"""

LATEST_SNAPSHOT_SQL = "WITH " + PANEL_SQL + """
SELECT sku,
       arg_max(current_price, date) FILTER (WHERE current_price IS NOT NULL) AS current_price,
       arg_max(minutes_active, date) FILTER (WHERE minutes_active IS NOT NULL) AS minutes_active,
       arg_max(currency, date) FILTER (WHERE currency IS NOT NULL) AS currency,
       arg_max(listing_type, date) FILTER (WHERE listing_type IS NOT NULL) AS listing_type,
       arg_max(shipping_logistic_type, date) FILTER (WHERE shipping_logistic_type IS NOT NULL)
           AS shipping_logistic_type,
       arg_max(shipping_payment, date) FILTER (WHERE shipping_payment IS NOT NULL) AS shipping_payment
FROM p GROUP BY sku"""

CALENDAR_PARTS_SQL = """
WITH d AS (SELECT DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date FROM daily_sales
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT date, CAST(day(date) AS INT) AS day, CAST(month(date) AS INT) AS month,
       CAST(isodow(date) - 1 AS INT) AS weekday,
       CAST(floor(4 * day(date) / (day(last_day(date)) + 1)) AS INT) AS week_of_month
FROM d WHERE date IS NOT NULL"""

SERIES_SPAN_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT sku, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM p GROUP BY sku)
SELECT sku, n_rows, first_date, last_date, CAST(last_date - first_date AS INT) AS days_between,
       CAST(day(last_date) AS INT) AS last_day, CAST(month(last_date) AS INT) AS last_month,
       CAST(isodow(last_date) - 1 AS INT) AS last_weekday,
       CAST(floor(4 * day(last_date) / (day(last_day(last_date)) + 1)) AS INT) AS last_week_of_month
FROM s"""

MEASURE_LONG_SQL = PANEL_SQL + """,
long AS (
  SELECT sku, date, m.measure, m.value FROM p,
  (VALUES ('sold_quantity'), ('current_price'), ('minutes_active')) AS t(measure_name)
  CROSS JOIN LATERAL (SELECT measure_name AS measure,
      CASE measure_name WHEN 'sold_quantity' THEN CAST(p.sold_quantity AS DOUBLE)
                        WHEN 'current_price' THEN p.current_price ELSE p.minutes_active END AS value) AS m),
lp AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN
              CAST(count(value) OVER (PARTITION BY sku, measure ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 AS INT)
            END AS pos,
         count(value) OVER (PARTITION BY sku, measure) AS n
  FROM long)"""
"""DuckDB CTE ``lp``: the measures in long form with position among non-null values."""

def stat_columns_sql(v: str = "value") -> str:
    """DuckDB select list of the eleven summary statistics of ``v``.

    var > std holds exactly when var > 1, stated here in exact decimal
    arithmetic so that a variance of exactly 1 is not flipped by rounding.
    """
    dv = f"CAST({v} AS DECIMAL(38, 6))"
    return f"""coalesce(sum({v}), 0) AS sum, coalesce(avg({v}), 0) AS mean,
       coalesce(median({v}), 0) AS median, coalesce(stddev_pop({v}), 0) AS std,
       coalesce(var_pop({v}), 0) AS var,
       coalesce(count({v}) * sum({dv} * {dv}) - sum({dv}) * sum({dv}) > count({v}) * count({v}), false)
         AS var_gt_std,
       coalesce(min({v}), 0) AS min, coalesce(max({v}), 0) AS max,
       coalesce(sum({v} * {v}), 0) AS abs_energy,
       count(*) FILTER (WHERE {v} = 0) AS zeros, count(*) FILTER (WHERE {v} <> 0) AS non_zeros"""


STAT_BLOCK_SQL = "WITH " + MEASURE_LONG_SQL + """
SELECT sku, measure, """ + stat_columns_sql() + """
FROM lp GROUP BY sku, measure"""

_SERIES_KEYS_SQL = """,
keys AS (SELECT DISTINCT sku, measure FROM lp),
nn AS (SELECT sku, measure, date, value, pos, n FROM lp WHERE value IS NOT NULL)"""

CHANGE_STATS_SQL = "WITH " + MEASURE_LONG_SQL + _SERIES_KEYS_SQL + """,
d AS (SELECT sku, measure, value - lag(value) OVER (PARTITION BY sku, measure ORDER BY date) AS dv FROM nn),
kd AS (SELECT keys.sku, keys.measure, k.kind,
              CASE k.kind WHEN 'change' THEN d.dv ELSE abs(d.dv) END AS value
       FROM keys CROSS JOIN (VALUES ('change'), ('abs_change')) AS k(kind)
       LEFT JOIN d ON d.sku = keys.sku AND d.measure = keys.measure)
SELECT sku, measure, kind, """ + stat_columns_sql() + """
FROM kd GROUP BY sku, measure, kind"""

TAIL_STATS_SQL = "WITH " + MEASURE_LONG_SQL + _SERIES_KEYS_SQL + """,
kd AS (SELECT keys.sku, keys.measure, z.size, nn.value
       FROM keys CROSS JOIN (VALUES (3), (5)) AS z(size)
       LEFT JOIN nn ON nn.sku = keys.sku AND nn.measure = keys.measure AND nn.pos >= nn.n - z.size)
SELECT sku, measure, CAST(size AS INT) AS size, """ + stat_columns_sql() + """
FROM kd GROUP BY sku, measure, size"""

WEEKDAY_PROFILE_SQL = "WITH " + MEASURE_LONG_SQL + _SERIES_KEYS_SQL + """,
kd AS (SELECT keys.sku, keys.measure, w.weekday, nn.value
       FROM keys CROSS JOIN (SELECT CAST(range AS INT) AS weekday FROM range(7)) AS w
       LEFT JOIN nn ON nn.sku = keys.sku AND nn.measure = keys.measure AND isodow(nn.date) - 1 = w.weekday)
SELECT sku, measure, weekday, """ + stat_columns_sql() + """
FROM kd GROUP BY sku, measure, weekday"""

MONTH_WEEK_PROFILE_SQL = "WITH " + MEASURE_LONG_SQL + _SERIES_KEYS_SQL + """,
kd AS (SELECT keys.sku, keys.measure, b.bucket, nn.value
       FROM keys CROSS JOIN (SELECT CAST(range AS INT) AS bucket FROM range(4)) AS b
       LEFT JOIN nn ON nn.sku = keys.sku AND nn.measure = keys.measure
                   AND floor(4 * day(nn.date) / (day(last_day(nn.date)) + 1)) = b.bucket)
SELECT sku, measure, bucket, """ + stat_columns_sql() + """
FROM kd GROUP BY sku, measure, bucket"""

SYMMETRY_FLAGS_SQL = "WITH " + MEASURE_LONG_SQL + """,
s AS (SELECT sku, measure, count(value) AS n, avg(value) AS mean, median(value) AS median,
             max(value) - min(value) AS spread FROM lp GROUP BY sku, measure)
SELECT sku, measure,
       coalesce(n > 0 AND spread > 0 AND abs(mean - median) < 0.3 * spread, false) AS symmetric_03,
       coalesce(n > 0 AND spread > 0 AND abs(mean - median) < 0.5 * spread, false) AS symmetric_05,
       coalesce(n > 0 AND spread > 0 AND abs(mean - median) < 0.7 * spread, false) AS symmetric_07
FROM s"""

BASIC_STATS_SQL = "WITH " + MEASURE_LONG_SQL + """
SELECT sku, measure, coalesce(sum(value), 0) AS sum, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM lp GROUP BY sku, measure"""

LAST_LOCATIONS_SQL = "WITH " + MEASURE_LONG_SQL + """,
e AS (SELECT sku, measure, max(value) AS mx, min(value) AS mn FROM lp GROUP BY sku, measure)
SELECT lp.sku, lp.measure,
       CAST(coalesce(max(pos) FILTER (WHERE value = mx), -1) AS INT) AS last_max,
       CAST(coalesce(max(pos) FILTER (WHERE value = mn), -1) AS INT) AS last_min,
       CAST(coalesce(max(pos) FILTER (WHERE value = 0), -1) AS INT) AS last_zero,
       CAST(coalesce(max(pos) FILTER (WHERE value <> 0), -1) AS INT) AS last_non_zero
FROM lp JOIN e ON lp.sku = e.sku AND lp.measure = e.measure GROUP BY lp.sku, lp.measure"""

TAIL_ENERGY_RATIO_SQL = "WITH " + MEASURE_LONG_SQL + """
SELECT sku, measure,
  coalesce(CASE WHEN sum(value * value) > 0 THEN sum(value * value) FILTER (WHERE pos >= n - greatest(1, n // 3))
                / sum(value * value) END, 0) AS energy_ratio_3,
  coalesce(CASE WHEN sum(value * value) > 0 THEN sum(value * value) FILTER (WHERE pos >= n - greatest(1, n // 5))
                / sum(value * value) END, 0) AS energy_ratio_5,
  coalesce(CASE WHEN sum(value * value) > 0 THEN sum(value * value) FILTER (WHERE pos >= n - greatest(1, n // 10))
                / sum(value * value) END, 0) AS energy_ratio_10
FROM lp GROUP BY sku, measure"""

LAG_VECTOR_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT sku, list(CAST(coalesce(sold_quantity, 0) AS BIGINT) ORDER BY date) AS x FROM p GROUP BY sku)
SELECT sku, list_concat(list_transform(range(greatest(0, 29 - len(x))), lambda i: CAST(-1 AS BIGINT)),
                        x[greatest(1, len(x) - 28):]) AS lags FROM s"""

ONE_HOT_TRUTH_SQL = """
SELECT request_id, list_transform(range(30), lambda k: CASE WHEN k = target_day THEN 1.0 ELSE 0.0 END) AS truth
FROM stockout_days"""

MODE_COLUMNS = ("sold_quantity", "current_price", "minutes_active", "currency", "listing_type",
                "shipping_logistic_type", "shipping_payment")


def mode_sql(source: str, key: str) -> str:
    """DuckDB CTEs ``mv`` (value counts per key and column) and ``best``
    (the most frequent value, smallest first on a tie) over ``source``."""
    numeric = ", ".join(f"('{c}', CAST({c} AS DOUBLE), NULL)" for c in MODE_COLUMNS[:3])
    text = ", ".join(f"('{c}', NULL, {c})" for c in MODE_COLUMNS[3:])
    return f""",
cells AS (
  SELECT {key}, c.column_name, c.num, c.txt FROM {source},
  LATERAL (VALUES {numeric}, {text}) AS c(column_name, num, txt)),
mv AS (SELECT {key}, column_name, num, txt, count(*) FILTER (WHERE num IS NOT NULL OR txt IS NOT NULL) AS c
       FROM cells GROUP BY ALL),
best AS (
  SELECT {key}, column_name, num, txt, c FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, column_name
                                 ORDER BY c DESC, num ASC NULLS LAST, txt COLLATE "C" ASC NULLS LAST) AS rn
    FROM mv) WHERE rn = 1)"""


def mode_text_sql(column="column_name") -> str:
    return (f"CASE WHEN {column} = 'sold_quantity' THEN CAST(CAST(num AS BIGINT) AS VARCHAR) "
            "WHEN num IS NOT NULL THEN CAST(num AS VARCHAR) ELSE txt END")


SERIES_MODE_SQL = "WITH " + PANEL_SQL + mode_sql("p", "sku") + """,
r AS (SELECT sku, count(*) AS n_rows FROM p GROUP BY sku)
SELECT best.sku, column_name AS "column", """ + mode_text_sql() + """ AS mode, c AS mode_count,
       c / n_rows AS mode_share
FROM best JOIN r ON best.sku = r.sku"""

CHANGED_ATTRIBUTES_SQL = "WITH " + PANEL_SQL + """,
cells AS (
  SELECT sku, c.column_name, c.v FROM p,
  LATERAL (VALUES ('currency', currency), ('listing_type', listing_type),
                  ('shipping_logistic_type', shipping_logistic_type), ('shipping_payment', shipping_payment))
    AS c(column_name, v)),
cnt AS (SELECT sku, column_name, v, count(*) AS c FROM cells GROUP BY sku, column_name, v),
s AS (SELECT sku, column_name, count(*) AS n_values, max(c) AS top, sum(c) AS n_rows
      FROM cnt GROUP BY sku, column_name)
SELECT column_name AS "column", sku, n_values, top / n_rows AS mode_share FROM s WHERE n_values >= 2"""


def _bucket_first_sql(order: str) -> str:
    return (f"CAST(first_value(bucket) OVER (PARTITION BY sku, measure, profile ORDER BY {order}, bucket) AS INT)")


PROFILE_EXTREMES_SQL = "WITH " + MEASURE_LONG_SQL + _SERIES_KEYS_SQL + """,
kd AS (
  SELECT keys.sku, keys.measure, 'weekday' AS profile, w.b AS bucket, nn.value
  FROM keys CROSS JOIN (SELECT CAST(range AS INT) AS b FROM range(7)) AS w
  LEFT JOIN nn ON nn.sku = keys.sku AND nn.measure = keys.measure AND isodow(nn.date) - 1 = w.b
  UNION ALL
  SELECT keys.sku, keys.measure, 'month_week', m.b, nn.value
  FROM keys CROSS JOIN (SELECT CAST(range AS INT) AS b FROM range(4)) AS m
  LEFT JOIN nn ON nn.sku = keys.sku AND nn.measure = keys.measure
              AND floor(4 * day(nn.date) / (day(last_day(nn.date)) + 1)) = m.b),
bs AS (SELECT sku, measure, profile, bucket, count(*) FILTER (WHERE value = 0) AS zeros,
              count(*) FILTER (WHERE value <> 0) AS non_zeros, coalesce(avg(value), 0) AS mean
       FROM kd GROUP BY sku, measure, profile, bucket)
SELECT DISTINCT sku, measure, profile,
       """ + _bucket_first_sql("zeros DESC") + """ AS most_zeros,
       """ + _bucket_first_sql("zeros ASC") + """ AS least_zeros,
       """ + _bucket_first_sql("non_zeros DESC") + """ AS most_non_zeros,
       """ + _bucket_first_sql("non_zeros ASC") + """ AS least_non_zeros,
       """ + _bucket_first_sql(tie_key_sql("mean") + " DESC") + """ AS max_mean,
       """ + _bucket_first_sql(tie_key_sql("mean") + " ASC") + """ AS min_mean
FROM bs"""

SERIES_ENDPOINTS_SQL = "WITH " + PANEL_SQL + """,
cells AS (
  SELECT sku, date, c.column_name, c.v FROM p,
  LATERAL (VALUES ('sold_quantity', CAST(sold_quantity AS VARCHAR)), ('current_price', CAST(current_price AS VARCHAR)),
                  ('minutes_active', CAST(minutes_active AS VARCHAR)), ('currency', currency),
                  ('listing_type', listing_type), ('shipping_logistic_type', shipping_logistic_type),
                  ('shipping_payment', shipping_payment)) AS c(column_name, v))
SELECT DISTINCT sku, column_name AS "column",
       first_value(v) OVER (PARTITION BY sku, column_name ORDER BY date) AS "first",
       first_value(v) OVER (PARTITION BY sku, column_name ORDER BY date DESC) AS "last"
FROM cells"""

COLLECT_SERIES_SQL = "WITH " + PANEL_SQL + """
SELECT sku, list(date ORDER BY date) AS dates, list(sold_quantity ORDER BY date) AS sold_quantity,
       list(current_price ORDER BY date) AS current_price, list(minutes_active ORDER BY date) AS minutes_active
FROM p GROUP BY sku"""

SERIES_JSON_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT sku, list(sold_quantity ORDER BY date) AS x FROM p GROUP BY sku)
SELECT sku, CAST(to_json(x) AS VARCHAR) AS sold_json, x AS back FROM s"""
