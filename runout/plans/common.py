"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.panel import PANEL_VALUES, prepare_panel, tie_break_columns
from ..sources.tables import load


def sales_panel(spark: SparkSession, data_dir: str, values=PANEL_VALUES) -> DataFrame:
    """The clean panel P: dates parsed, one row per (sku, date).

    Only the columns in ``values`` are read from storage.
    """
    raw = load(spark, data_dir, "daily_sales", ["sku", "date", *tie_break_columns(values)])
    return prepare_panel(raw, values)


def listings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return load(spark, data_dir, "listings", columns)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stock_requests")


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stockout_days")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_forecasts")


PANEL_SQL = """p AS (
  SELECT sku, d AS date, sold_quantity, current_price, currency, listing_type,
         shipping_logistic_type, shipping_payment, minutes_active
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY sku, d
             ORDER BY sold_quantity DESC NULLS LAST, current_price DESC NULLS LAST,
                      minutes_active DESC NULLS LAST, currency DESC NULLS LAST, listing_type DESC NULLS LAST,
                      shipping_logistic_type DESC NULLS LAST, shipping_payment DESC NULLS LAST) AS rn
    FROM (SELECT * EXCLUDE (date),
                 CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
          FROM daily_sales)
    WHERE d IS NOT NULL AND sku IS NOT NULL)
  WHERE rn = 1)"""
"""DuckDB text of the clean panel P, as a CTE named ``p``: one row per
(sku, date), the largest quantity kept, ties broken by the other values."""

HORIZON_SQL = PANEL_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY date DESC) AS rn,
         count(sold_quantity) OVER (PARTITION BY sku) AS n_demand
  FROM p),
horizon AS (
  SELECT sku, CAST(30 - rn AS INT) AS k, CAST(coalesce(sold_quantity, 0) AS BIGINT) AS sold
  FROM ranked WHERE n_demand > 30 AND rn <= 30)"""
"""DuckDB CTEs ``p``, ``ranked`` and ``horizon`` (sku, k, sold) of the holdout."""
