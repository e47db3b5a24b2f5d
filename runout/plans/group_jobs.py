"""Jobs computing per-category features over the sales panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import group as gr
from ..operators.panel import panel_with_group
from ..spec import ATTRIBUTES, DEMAND, GROUP, MEASURES
from .common import PANEL_SQL, listings, sales_panel
from ..functions.expr import tie_key_sql
from .data_jobs import mode_sql, mode_text_sql, stat_columns_sql


def grouped_panel(spark: SparkSession, data_dir: str, values=MEASURES) -> DataFrame:
    """Panel rows of listed SKUs with their category ('None' for null)."""
    return panel_with_group(sales_panel(spark, data_dir, list(values)), listings(spark, data_dir, ["sku", GROUP]))


def _long(spark, data_dir):
    return gr.group_long(grouped_panel(spark, data_dir))


def _daily(spark, data_dir):
    return gr.group_daily(_long(spark, data_dir))


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_size(grouped_panel(spark, data_dir, [DEMAND]))


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_mode(grouped_panel(spark, data_dir, MEASURES + ATTRIBUTES), MEASURES + ATTRIBUTES)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_stats(_long(spark, data_dir))


def group_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_trend(_daily(spark, data_dir))


def group_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_calendar_profile(_long(spark, data_dir))


def group_zero_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_zero_days(_daily(spark, data_dir))


def group_level_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_level_extremes(_daily(spark, data_dir))


def group_dispersion_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.group_dispersion_extremes(_daily(spark, data_dir))


def group_features_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed SKU with its category's size and demand statistics."""
    pg = grouped_panel(spark, data_dir, [DEMAND])
    summary = gr.group_demand_summary(pg)
    skus = pg.select("sku", GROUP).distinct()
    return gr.attach_group_features(skus, summary).select(
        "sku", GROUP, "group_rows", "group_skus", "group_mean", "group_std")


GROUPED_SQL = PANEL_SQL + """,
g AS (SELECT p.*, coalesce(l.item_domain_id, 'None') AS item_domain_id FROM p JOIN listings l ON p.sku = l.sku),
gl AS (
  SELECT item_domain_id, sku, date, m.measure, m.value FROM g,
  (VALUES ('sold_quantity'), ('current_price'), ('minutes_active')) AS t(measure_name)
  CROSS JOIN LATERAL (SELECT measure_name AS measure,
      CASE measure_name WHEN 'sold_quantity' THEN CAST(g.sold_quantity AS DOUBLE)
                        WHEN 'current_price' THEN g.current_price ELSE g.minutes_active END AS value) AS m)"""
"""DuckDB CTEs ``g`` (panel rows with their category) and ``gl`` (long form)."""

GROUP_SIZE_SQL = "WITH " + GROUPED_SQL + """
SELECT item_domain_id, count(*) AS n_rows, count(DISTINCT sku) AS n_skus FROM g GROUP BY item_domain_id"""

GROUP_STATS_SQL = "WITH " + GROUPED_SQL + """
SELECT item_domain_id, measure, """ + stat_columns_sql() + """
FROM gl GROUP BY item_domain_id, measure"""

GROUP_MODE_SQL = "WITH " + GROUPED_SQL + mode_sql("g", "item_domain_id") + """
SELECT item_domain_id, column_name AS "column", """ + mode_text_sql() + """ AS mode, c AS mode_count FROM best"""

GROUP_DAILY_SQL = "WITH " + GROUPED_SQL + """
SELECT item_domain_id, date, measure, count(value) AS count, sum(value) AS sum, avg(value) AS mean,
       stddev_samp(value) AS std, var_samp(value) AS var,
       count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value <> 0) AS non_zeros
FROM gl GROUP BY item_domain_id, date, measure"""

GROUP_FEATURES_ATTACH_SQL = "WITH " + GROUPED_SQL + """,
s AS (SELECT item_domain_id, count(*) AS group_rows, count(DISTINCT sku) AS group_skus,
             avg(sold_quantity) AS group_mean, stddev_pop(sold_quantity) AS group_std FROM g GROUP BY item_domain_id)
SELECT DISTINCT g.sku, g.item_domain_id, s.group_rows, s.group_skus, s.group_mean, s.group_std
FROM g JOIN s ON g.item_domain_id = s.item_domain_id"""

GROUP_ZERO_DAYS_SQL = "WITH " + GROUPED_SQL + """,
gd AS (SELECT item_domain_id, measure, date, count(*) FILTER (WHERE value = 0) AS zeros,
              count(*) FILTER (WHERE value <> 0) AS non_zeros
       FROM gl GROUP BY item_domain_id, measure, date)
SELECT DISTINCT item_domain_id, measure,
  CAST(day(first_value(date) OVER (PARTITION BY item_domain_id, measure ORDER BY zeros DESC, date)) AS INT)
    AS most_zeros_day,
  CAST(day(first_value(date) OVER (PARTITION BY item_domain_id, measure ORDER BY zeros ASC, date)) AS INT)
    AS least_zeros_day,
  CAST(day(first_value(date) OVER (PARTITION BY item_domain_id, measure ORDER BY non_zeros DESC, date)) AS INT)
    AS most_non_zeros_day,
  CAST(day(first_value(date) OVER (PARTITION BY item_domain_id, measure ORDER BY non_zeros ASC, date)) AS INT)
    AS least_non_zeros_day
FROM gd"""


def _extreme_sql(stat: str, direction: str, ok: str = "true") -> str:
    """Day of month of the earliest date holding the extreme of ``stat``,
    values equal to the tie digits counting as equal."""
    return (f"CAST(day(first_value(date) OVER (PARTITION BY item_domain_id, measure "
            f"ORDER BY {ok} DESC, {tie_key_sql(stat)} {direction} NULLS LAST, date)) AS INT)")


GROUP_LEVEL_EXTREMES_SQL = "WITH " + GROUPED_SQL + """,
gd AS (SELECT item_domain_id, measure, date, sum(value) AS s, avg(value) AS m
       FROM gl GROUP BY item_domain_id, measure, date),
agg AS (SELECT item_domain_id, measure, max(s) AS max_sum, min(s) AS min_sum, max(m) AS max_mean,
               min(m) AS min_mean FROM gd GROUP BY item_domain_id, measure),
days AS (SELECT DISTINCT item_domain_id, measure,
           """ + _extreme_sql("s", "DESC") + """ AS max_sum_day, """ + _extreme_sql("s", "ASC") + """ AS min_sum_day,
           """ + _extreme_sql("m", "DESC") + """ AS max_mean_day, """ + _extreme_sql("m", "ASC") + """ AS min_mean_day
         FROM gd)
SELECT agg.item_domain_id, agg.measure,
       max_sum, CASE WHEN max_sum IS NOT NULL THEN max_sum_day END AS max_sum_day,
       min_sum, CASE WHEN min_sum IS NOT NULL THEN min_sum_day END AS min_sum_day,
       max_mean, CASE WHEN max_mean IS NOT NULL THEN max_mean_day END AS max_mean_day,
       min_mean, CASE WHEN min_mean IS NOT NULL THEN min_mean_day END AS min_mean_day
FROM agg JOIN days ON agg.item_domain_id = days.item_domain_id AND agg.measure = days.measure"""

GROUP_DISPERSION_EXTREMES_SQL = "WITH " + GROUPED_SQL + """,
gd AS (SELECT item_domain_id, measure, date, count(value) >= 2 AS ok, stddev_samp(value) AS sd,
              var_samp(value) AS v
       FROM gl GROUP BY item_domain_id, measure, date),
agg AS (SELECT item_domain_id, measure,
               coalesce(max(sd) FILTER (WHERE ok), 0) AS max_std, coalesce(min(sd) FILTER (WHERE ok), 0) AS min_std,
               coalesce(max(v) FILTER (WHERE ok), 0) AS max_var, coalesce(min(v) FILTER (WHERE ok), 0) AS min_var
        FROM gd GROUP BY item_domain_id, measure),
days AS (SELECT DISTINCT item_domain_id, measure,
           """ + _extreme_sql("sd", "DESC", "ok") + """ AS max_std_day,
           """ + _extreme_sql("sd", "ASC", "ok") + """ AS min_std_day,
           """ + _extreme_sql("v", "DESC", "ok") + """ AS max_var_day,
           """ + _extreme_sql("v", "ASC", "ok") + """ AS min_var_day
         FROM gd)
SELECT agg.item_domain_id, agg.measure, max_std, max_std_day, min_std, min_std_day,
       max_var, max_var_day, min_var, min_var_day
FROM agg JOIN days ON agg.item_domain_id = days.item_domain_id AND agg.measure = days.measure"""

GROUP_CALENDAR_PROFILE_SQL = "WITH " + GROUPED_SQL + """,
keys AS (SELECT DISTINCT item_domain_id, measure FROM gl),
buckets AS (SELECT 'weekday' AS profile, CAST(range AS INT) AS bucket FROM range(7)
            UNION ALL SELECT 'month_week', CAST(range AS INT) FROM range(4)),
kd AS (
  SELECT keys.item_domain_id, keys.measure, b.profile, b.bucket, gl.value
  FROM keys CROSS JOIN buckets AS b
  LEFT JOIN gl ON gl.item_domain_id = keys.item_domain_id AND gl.measure = keys.measure
              AND gl.value IS NOT NULL
              AND b.bucket = CASE b.profile WHEN 'weekday' THEN isodow(gl.date) - 1
                                            ELSE floor(4 * day(gl.date) / (day(last_day(gl.date)) + 1)) END)
SELECT item_domain_id, measure, profile, bucket,
       coalesce(sum(value), 0) AS sum, coalesce(avg(value), 0) AS mean, coalesce(median(value), 0) AS median,
       coalesce(stddev_pop(value), 0) AS std, coalesce(var_pop(value), 0) AS var,
       coalesce(min(value), 0) AS min, coalesce(max(value), 0) AS max,
       count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value <> 0) AS non_zeros
FROM kd GROUP BY item_domain_id, measure, profile, bucket"""
