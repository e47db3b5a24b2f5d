"""Profiling jobs over the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as pr
from ..session import output_path
from ..sources.tables import load
from ..spec import ATTRIBUTES, DEMAND, MEASURES
from .common import PANEL_SQL, listings, requests, sales_panel

LISTING_CATEGORIES = ["item_domain_id", "site_id", "product_id", "product_family_id"]


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sales_panel(spark, data_dir, list(ATTRIBUTES))
    items = listings(spark, data_dir)
    return pr.category_profile([("daily_sales", p, list(ATTRIBUTES)), ("listings", items, LISTING_CATEGORIES)])


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sales_panel(spark, data_dir, list(MEASURES))
    req = requests(spark, data_dir)
    return pr.numeric_profile([(c, p) for c in MEASURES] + [("target_stock", req)])


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: raw and panel rows, SKUs, titles, dates, requests.

    Four global aggregates run as Spark jobs; only their scalar results meet
    on the driver to form the one-row report.
    """
    raw = load(spark, data_dir, "daily_sales", ["sku"]).agg(F.count(F.lit(1)).alias("raw_rows"))
    p = sales_panel(spark, data_dir, [DEMAND]).agg(
        F.count(F.lit(1)).alias("panel_rows"), F.countDistinct("sku").alias("skus"),
        F.countDistinct("date").alias("dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    items = listings(spark, data_dir, ["sku", "item_title"]).agg(
        F.count(F.lit(1)).alias("listed_skus"), F.countDistinct("item_title").alias("titles"))
    req = requests(spark, data_dir).agg(F.count(F.lit(1)).alias("requests"),
                                        F.countDistinct("sku").alias("requested_skus"))
    row = {**raw.first().asDict(), **p.first().asDict(), **items.first().asDict(), **req.first().asDict()}
    schema = ("raw_rows bigint, panel_rows bigint, skus bigint, listed_skus bigint, titles bigint, dates bigint, "
              "first_date date, last_date date, requests bigint, requested_skus bigint")
    names = [f.split()[0] for f in schema.split(", ")]
    one = spark.createDataFrame([tuple(row[n] for n in names)], schema)
    return one.select("raw_rows", "panel_rows", "skus", "listed_skus", "titles", "dates", "first_date",
                      "last_date", "requests", "requested_skus")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.null_counts([("daily_sales", load(spark, data_dir, "daily_sales")),
                           ("listings", load(spark, data_dir, "listings"))])


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe_table(load(spark, data_dir, "daily_sales"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_shares(sales_panel(spark, data_dir, list(ATTRIBUTES)), list(ATTRIBUTES))


def _lengths(spark, data_dir):
    return sales_panel(spark, data_dir, [DEMAND]).groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"))


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.history_length_distribution(_lengths(spark, data_dir), requests(spark, data_dir))


def compare_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = sales_panel(spark, data_dir, [DEMAND, "current_price"])
    per_sku = p.groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(DEMAND).alias("total_sold"),
                                   F.avg(DEMAND).alias("mean_sold"), F.avg("current_price").alias("mean_price"))
    return pr.compare_cohorts(per_sku, requests(spark, data_dir),
                              ["n_rows", "total_sold", "mean_sold", "mean_price"])


def _stat_rows(source: str, column: str, pairs) -> list:
    return [F.struct(F.lit(source).alias("source"), F.lit(column).alias("column"), F.lit(name).alias("statistic"),
                     value.cast("string").alias("value"),
                     (value.cast("double") if numeric else F.lit(None).cast("double")).alias("num"))
            for name, value, numeric in pairs]


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ranges, vocabulary sizes and numeric summaries in long form,
    stored as a JSON metadata document for later jobs."""
    p = sales_panel(spark, data_dir)
    items = listings(spark, data_dir)
    req = requests(spark, data_dir)
    d = F.col("date")
    parts = [p.agg(F.array(*_stat_rows("daily_sales", "", [
        ("rows", F.count(F.lit(1)), True), ("distinct_sku", F.countDistinct("sku"), True),
        ("distinct_date", F.countDistinct(d), True),
        ("min_date", F.date_format(F.min(d), "yyyy-MM-dd"), False),
        ("max_date", F.date_format(F.max(d), "yyyy-MM-dd"), False)])).alias("s")),
        items.agg(F.array(*_stat_rows("listings", "", [
            ("rows", F.count(F.lit(1)), True), ("distinct_sku", F.countDistinct("sku"), True),
            ("distinct_item_title", F.countDistinct("item_title"), True)])).alias("s"))]
    for source, df, cols in (("daily_sales", p, list(ATTRIBUTES)), ("listings", items, ["item_domain_id", "item_id",
                                                                                        "item_title", "site_id",
                                                                                        "product_id",
                                                                                        "product_family_id"])):
        parts.append(df.agg(F.array(*[s for c in cols for s in _stat_rows(source, c, [
            ("cardinality", F.countDistinct(F.coalesce(F.col(c), F.lit("None"))), True)])]).alias("s")))
    for source, df, c in [("daily_sales", p, m) for m in MEASURES] + [("stock_requests", req, "target_stock")]:
        v = F.col(c)
        parts.append(df.agg(F.array(*_stat_rows(source, c, [
            ("min", F.min(v), True), ("max", F.max(v), True), ("mean", F.avg(v), True),
            ("var", F.var_samp(v), True), ("std", F.stddev_samp(v), True), ("sum", F.sum(v), True),
            ("distinct", F.countDistinct(v), True)])).alias("s")))
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    out = rows.select(F.explode("s").alias("_r")).select("_r.*")
    path = output_path(spark, "metadata")
    out.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(out.schema).json(path)


VALUE_SHARES_SQL = "WITH " + PANEL_SQL + """,
long AS (SELECT 'currency' AS "column", currency AS value FROM p UNION ALL
         SELECT 'listing_type', listing_type FROM p UNION ALL
         SELECT 'shipping_logistic_type', shipping_logistic_type FROM p UNION ALL
         SELECT 'shipping_payment', shipping_payment FROM p),
c AS (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, count, round(count * 100.0 / sum(count) OVER (PARTITION BY "column"), 2) AS pct FROM c"""

HISTORY_LENGTH_DISTRIBUTION_SQL = "WITH " + PANEL_SQL + """,
n AS (SELECT sku, count(*) AS n_rows FROM p GROUP BY sku)
SELECT 'all' AS cohort, n_rows, count(*) AS skus FROM n GROUP BY n_rows
UNION ALL
SELECT 'requested', n_rows, count(*) FROM n WHERE sku IN (SELECT sku FROM stock_requests) GROUP BY n_rows"""

DATASET_PROFILE_SQL = "WITH " + PANEL_SQL + """
SELECT (SELECT count(*) FROM daily_sales) AS raw_rows, (SELECT count(*) FROM p) AS panel_rows,
       (SELECT count(DISTINCT sku) FROM p) AS skus, (SELECT count(*) FROM listings) AS listed_skus,
       (SELECT count(DISTINCT item_title) FROM listings) AS titles, (SELECT count(DISTINCT date) FROM p) AS dates,
       (SELECT min(date) FROM p) AS first_date, (SELECT max(date) FROM p) AS last_date,
       (SELECT count(*) FROM stock_requests) AS requests,
       (SELECT count(DISTINCT sku) FROM stock_requests) AS requested_skus"""

NUMERIC_PROFILE_SQL = "WITH " + PANEL_SQL + """,
long AS (SELECT 'sold_quantity' AS "column", CAST(sold_quantity AS DOUBLE) AS v FROM p UNION ALL
         SELECT 'current_price', current_price FROM p UNION ALL
         SELECT 'minutes_active', minutes_active FROM p UNION ALL
         SELECT 'target_stock', CAST(target_stock AS DOUBLE) FROM stock_requests)
SELECT "column", count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean, sum(v) AS sum,
       var_samp(v) AS var, stddev_samp(v) AS std, count(DISTINCT v) AS distinct,
       count(*) FILTER (WHERE v IS NULL) AS nulls
FROM long GROUP BY 1"""


def _missing_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for c, floating in columns:
        miss = f"{c} IS NULL OR isnan({c})" if floating else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", "
                     f"count(*) FILTER (WHERE {miss}) AS missing, count(*) AS \"rows\" FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _missing_sql("daily_sales", [
    ("sku", False), ("date", False), ("sold_quantity", False), ("current_price", True), ("currency", False),
    ("listing_type", False), ("shipping_logistic_type", False), ("shipping_payment", False),
    ("minutes_active", True)]) + "\nUNION ALL\n" + _missing_sql("listings", [
        ("sku", False), ("item_domain_id", False), ("item_id", False), ("item_title", False),
        ("site_id", False), ("product_id", False), ("product_family_id", False)])
"""DuckDB statement of :func:`null_counts` over the declared columns."""

CATEGORY_PROFILE_SQL = "WITH " + PANEL_SQL + """,
cells AS (
  SELECT 'daily_sales' AS tbl, c.column_name, coalesce(c.v, 'None') AS level FROM p,
  LATERAL (VALUES ('currency', currency), ('listing_type', listing_type),
                  ('shipping_logistic_type', shipping_logistic_type), ('shipping_payment', shipping_payment))
    AS c(column_name, v)
  UNION ALL
  SELECT 'listings', c.column_name, coalesce(c.v, 'None') FROM listings,
  LATERAL (VALUES ('item_domain_id', item_domain_id), ('site_id', site_id), ('product_id', product_id),
                  ('product_family_id', product_family_id)) AS c(column_name, v)),
cnt AS (SELECT tbl, column_name, level, count(*) AS c FROM cells GROUP BY tbl, column_name, level)
SELECT tbl AS "table", column_name AS "column", level, c AS "count",
       CAST(row_number() OVER (PARTITION BY tbl, column_name ORDER BY c DESC, level COLLATE "C") AS INT) AS rank,
       count(*) OVER (PARTITION BY tbl, column_name) AS cardinality
FROM cnt"""

COMPARE_COHORTS_SQL = "WITH " + PANEL_SQL + """,
s AS (SELECT sku, count(*) AS n_rows, sum(sold_quantity) AS total_sold, avg(sold_quantity) AS mean_sold,
             avg(current_price) AS mean_price FROM p GROUP BY sku),
f AS (SELECT s.*, CASE WHEN sku IN (SELECT sku FROM stock_requests) THEN 'requested' ELSE 'other' END AS cohort
      FROM s),
l AS (SELECT cohort, c.feature, c.v FROM f,
      LATERAL (VALUES ('n_rows', CAST(n_rows AS DOUBLE)), ('total_sold', CAST(total_sold AS DOUBLE)),
                      ('mean_sold', mean_sold), ('mean_price', mean_price)) AS c(feature, v)),
a AS (SELECT feature, cohort, CAST(count(v) AS DOUBLE) AS n, avg(v) AS mean, stddev_samp(v) AS std,
             min(v) AS mn, median(v) AS med, max(v) AS mx FROM l GROUP BY feature, cohort),
u AS (SELECT feature, cohort, t.statistic, t.value FROM a,
      LATERAL (VALUES ('count', n), ('mean', mean), ('std', std), ('min', mn), ('median', med), ('max', mx))
        AS t(statistic, value)),
w AS (SELECT feature, statistic, max(value) FILTER (WHERE cohort = 'requested') AS requested,
             max(value) FILTER (WHERE cohort = 'other') AS other FROM u GROUP BY feature, statistic)
SELECT feature, statistic, requested, other, requested IS DISTINCT FROM other AS differs FROM w"""


def _describe_number_sql(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS \"column\", count({v}) AS \"count\", avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max, NULL::BIGINT AS \"unique\", "
            f"NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM daily_sales")


def _describe_text_sql(c: str) -> str:
    return (f"SELECT '{c}', coalesce(sum(n), 0), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*), "
            f"arg_min(value, (-n, value COLLATE \"C\")), max(n) "
            f"FROM (SELECT {c} AS value, count(*) AS n FROM daily_sales WHERE {c} IS NOT NULL GROUP BY {c})")


DESCRIBE_TABLE_SQL = "\nUNION ALL\n".join(
    [_describe_number_sql(c) for c in ("sku", "sold_quantity", "current_price", "minutes_active")]
    + [_describe_text_sql(c) for c in ("date", "currency", "listing_type", "shipping_logistic_type",
                                       "shipping_payment")])
"""DuckDB statement of :func:`describe_table` over the declared columns."""
