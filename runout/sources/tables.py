"""Declared schemas, table loading and generic readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("sku", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("sold_quantity", T.LongType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listing_type", T.StringType()),
    T.StructField("shipping_logistic_type", T.StringType()),
    T.StructField("shipping_payment", T.StringType()),
    T.StructField("minutes_active", T.DoubleType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("sku", T.LongType()),
    T.StructField("item_domain_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_title", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_family_id", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sku", T.LongType()),
    T.StructField("target_stock", T.LongType()),
])

TRUTH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sku", T.LongType()),
    T.StructField("target_day", T.IntegerType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "stock_requests": REQUESTS_SCHEMA,
    "stockout_days": TRUTH_SCHEMA,
    "model_forecasts": FORECASTS_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema.

    ``columns`` prunes the scan to the columns a job needs.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a table by file extension.

    Parquet; CSV with a header; ``.json`` as a document holding an array of
    records; ``.jl`` / ``.jsonl`` as JSON lines.  Any other extension is an
    error.
    """
    lower = path.lower().rstrip("/")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if lower.endswith(".parquet"):
        return reader.parquet(path)
    if lower.endswith(".csv") or lower.endswith(".csv.gz"):
        if schema is None:
            reader = reader.option("inferSchema", "true")
        return reader.option("header", "true").csv(path)
    if lower.endswith(".json"):
        return reader.option("multiLine", "true").json(path)
    if lower.endswith(".jl") or lower.endswith(".jsonl"):
        return reader.json(path)
    raise ValueError(f"unsupported table format: {path}")


def write_table(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV or Parquet by extension, creating folders and overwriting."""
    lower = path.lower().rstrip("/")
    writer = df.write.mode("overwrite")
    if lower.endswith(".parquet"):
        writer.parquet(path)
    elif lower.endswith(".csv"):
        writer.option("header", str(header).lower()).csv(path)
    elif lower.endswith(".csv.gz"):
        writer.option("header", str(header).lower()).option("compression", "gzip").csv(path)
    else:
        raise ValueError(f"unsupported table format: {path}")
