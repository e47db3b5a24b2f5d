"""Data profiling: vocabularies, numeric summaries, counts and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import NULL_LEVEL


def _long_text(df: DataFrame, table: str, cols, null_level: str | None = NULL_LEVEL) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                             (F.coalesce(F.col(c), F.lit(null_level)) if null_level is not None else F.col(c))
                             .alias("level")) for c in cols])
    return df.select(F.explode(arr).alias("_e")).select("_e.*")


def category_profile(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per (table, column, level): count, rank (1 = most frequent, ties by
    code points) and the column's cardinality.  Null is the level 'None'."""
    longs = [_long_text(df, name, cols) for name, df, cols in tables]
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    counts = long.groupBy("table", "column", "level").agg(F.count(F.lit(1)).alias("count"))
    by_col = Window.partitionBy("table", "column")
    ranked = Window.partitionBy("table", "column").orderBy(F.col("count").desc(), F.col("level"))
    return counts.select("table", "column", "level", "count",
                         F.row_number().over(ranked).cast("int").alias("rank"),
                         F.count(F.lit(1)).over(by_col).alias("cardinality"))


def _finite_or_null(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def numeric_profile(columns: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per numeric column: count, min, max, mean, sum, sample var and std,
    distinct values and nulls (NaN counted as null)."""
    parts = []
    for name, df in columns:
        v = _finite_or_null(name)
        parts.append(df.select(v.alias("v")).agg(
            F.lit(name).alias("column"), F.count("v").alias("count"), F.min("v").alias("min"),
            F.max("v").alias("max"), F.avg("v").alias("mean"), F.sum("v").alias("sum"),
            F.var_samp("v").alias("var"), F.stddev_samp("v").alias("std"),
            F.countDistinct("v").alias("distinct"), F.count_if(F.col("v").isNull()).alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Missing values (null, or NaN for floating columns) per column."""
    parts = []
    for name, df in tables:
        floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
        exprs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            miss = F.col(c).isNull() | F.isnan(F.col(c)) if c in floating else F.col(c).isNull()
            exprs.append(F.count_if(miss).alias(c))
        agg = df.agg(*exprs)
        arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in df.columns])
        parts.append(agg.select(F.lit(name).alias("table"), F.explode(arr).alias("_e"), F.col("_rows").alias("rows"))
                     .select("table", "_e.column", "_e.missing", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_table(df: DataFrame) -> DataFrame:
    """Numbers: count, mean, sample std, min, exact quartiles, max.  Text:
    count, distinct, most frequent value (ties by code points) and its count."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float")]
    text = [c for c in df.columns if c not in numeric]
    parts = []
    for c in numeric:
        v = F.col(c).cast("double")
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        parts.append(df.agg(F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), q.alias("_q"),
                            F.max(v).alias("max"))
                     .select("column", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                             F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
                             F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
                             F.lit(None).cast("bigint").alias("freq")))
    for c in text:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(
            F.lit(c).alias("column"), F.sum("n").cast("bigint").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top"))
            .select("column", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                    *[F.lit(None).cast("double").alias(x) for x in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                    "unique", F.col("_top.value").alias("top"), (-F.col("_top.neg")).cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_shares(df: DataFrame, cols) -> DataFrame:
    """Per (column, non-null value): count and its percentage of the
    column's non-null rows, rounded half-up to 2 decimals."""
    long = _long_text(df, "", cols, null_level=None).where(F.col("level").isNotNull())
    counts = long.groupBy("column", F.col("level").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = Window.partitionBy("column")
    return counts.select("column", "value", "count",
                         F.round(F.col("count") * 100.0 / F.sum("count").over(total), 2).alias("pct"))


def history_length_distribution(lengths: DataFrame, requested: DataFrame) -> DataFrame:
    """SKUs per history length for every SKU and for requested SKUs."""
    every = lengths.groupBy("n_rows").agg(F.count(F.lit(1)).alias("skus")).withColumn("cohort", F.lit("all"))
    req = lengths.join(requested.select("sku").distinct(), "sku", "left_semi")
    asked = req.groupBy("n_rows").agg(F.count(F.lit(1)).alias("skus")).withColumn("cohort", F.lit("requested"))
    return every.unionByName(asked).select("cohort", "n_rows", "skus")


COHORT_STATISTICS = ("count", "mean", "std", "min", "median", "max")


def compare_cohorts(per_sku: DataFrame, requested: DataFrame, features) -> DataFrame:
    """Summaries of per-SKU features for requested and other SKUs side by side."""
    flagged = (per_sku.join(requested.select("sku").distinct().withColumn("_req", F.lit(True)), "sku", "left")
               .withColumn("cohort", F.when(F.col("_req"), F.lit("requested")).otherwise(F.lit("other"))))
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    long = flagged.select("cohort", F.explode(arr).alias("_e")).select("cohort", "_e.feature", "_e.v")
    v = F.col("v")
    agg = long.groupBy("feature", "cohort").agg(
        F.count(v).cast("double").alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.median(v).alias("median"), F.max(v).alias("max"))
    stats = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in COHORT_STATISTICS])
    longer = agg.select("feature", "cohort", F.explode(stats).alias("_s")).select("feature", "cohort", "_s.*")
    wide = longer.groupBy("feature", "statistic").pivot("cohort", ["requested", "other"]).agg(F.first("value"))
    return wide.select("feature", "statistic", "requested", "other",
                       (~F.col("requested").eqNullSafe(F.col("other"))).alias("differs"))
