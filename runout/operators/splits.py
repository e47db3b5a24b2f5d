"""Holdout splits, labels drawn from cumulative demand, folds and orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from ..spec import DEMAND, HORIZON, MIN_HISTORY, SEED


def seeded_hash(seed: int, *cols) -> Column:
    """A reproducible 64-bit hash of ``cols`` under ``seed``."""
    return F.xxhash64(F.lit(f"{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def days_left() -> Column:
    """How many later rows the SKU of a row has.  A panel is read in the order it has, by (sku, date)."""
    whole = Window.partitionBy("sku")
    return F.count(F.lit(1)).over(whole) - F.row_number().over(whole.orderBy("date"))


def holdout_split(panel: DataFrame, horizon: int = HORIZON, more_than: int = MIN_HISTORY,
                  count_nulls: bool = False) -> DataFrame:
    """Label each row of an eligible SKU as history or horizon.

    A SKU takes part if it has strictly more than ``more_than`` rows with
    non-null demand, or any demand with ``count_nulls``; its ``horizon`` latest rows are the horizon
    (``horizon_day`` 0..horizon-1 in date order), all earlier rows the
    history.  Both windows read the panel in the order it has, by (sku, date).
    """
    whole = Window.partitionBy("sku")
    ranked = (panel
              .withColumn("_n", F.count(F.lit(1) if count_nulls else DEMAND).over(whole))
              .withColumn("_rn", days_left() + 1))
    in_horizon = F.col("_rn") <= horizon
    return (ranked.where(F.col("_n") > more_than)
            .withColumn("part", F.when(in_horizon, F.lit("horizon")).otherwise(F.lit("history")))
            .withColumn("horizon_day", F.when(in_horizon, (F.lit(horizon) - F.col("_rn")).cast("int")))
            .drop("_n", "_rn"))


def recent_history(panel: DataFrame, requests: DataFrame | None, rows: int | None = 29) -> DataFrame:
    """The ``rows`` latest rows of each requested SKU, with ``pos`` 0..rows-1.

    ``rows=None`` keeps every row.  The per-SKU top-k is planned as a window
    group limit, so rows beyond the limit are dropped before the sort.
    """
    p = panel if requests is None else panel.join(requests.select("sku").distinct(), "sku", "left_semi")
    latest_first = Window.partitionBy("sku").orderBy(F.col("date").desc())
    ranked = p.withColumn("_rn", F.row_number().over(latest_first))
    if rows is not None:
        ranked = ranked.where(F.col("_rn") <= rows)
    kept = Window.partitionBy("sku")
    return (ranked.withColumn("pos", (F.count(F.lit(1)).over(kept) - F.col("_rn")).cast("int"))
            .drop("_rn"))


def latest_snapshot(panel: DataFrame, cols) -> DataFrame:
    """Per SKU, the value on the latest date where each column is not null."""
    return panel.groupBy("sku").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in cols
    ])


def horizon_demand(split: DataFrame) -> DataFrame:
    """Horizon rows as (sku, k, sold) with null demand read as 0."""
    return (split.where(F.col("part") == "horizon")
            .select("sku", F.col("horizon_day").alias("k"),
                    F.coalesce(F.col(DEMAND), F.lit(0)).cast("bigint").alias("sold")))


def cumulative_demand(horizon: DataFrame) -> DataFrame:
    """Running total of sales over each SKU's horizon."""
    w = Window.partitionBy("sku").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return horizon.withColumn("cumulative", F.sum("sold").over(w).cast("bigint"))


def stockout_candidates(cumulative: DataFrame) -> DataFrame:
    """Every distinct positive running total with the first day it is reached."""
    return (cumulative.where(F.col("cumulative") > 0)
            .groupBy("sku", F.col("cumulative").alias("target_stock"))
            .agg(F.min("k").cast("int").alias("target_day")))


def sample_targets(candidates: DataFrame, per_sku: int = 3, seed: int = SEED) -> DataFrame:
    """Up to ``per_sku`` candidates per SKU, uniform without replacement.

    The draw orders each SKU's candidates by a seeded hash, so it is
    reproducible and independent of partitioning.
    """
    w = Window.partitionBy("sku").orderBy(seeded_hash(seed, "sku", "target_stock"), "target_stock")
    return (candidates.withColumn("_draw", F.row_number().over(w))
            .where(F.col("_draw") <= per_sku).drop("_draw"))


def sample_targets_by_day(cumulative: DataFrame, seed: int = SEED, keep_zero: bool = True) -> DataFrame:
    """One label per SKU from a uniformly drawn day with a positive running total.

    The label is the first day that total is reached, so long plateaus are
    drawn more often.  A SKU whose horizon sells nothing yields (0, 0) when
    ``keep_zero``, else nothing.
    """
    first_day = Window.partitionBy("sku", "cumulative")
    with_first = cumulative.withColumn("_first", F.min("k").over(first_day))
    positive = F.col("cumulative") > 0
    drawn = with_first.groupBy("sku").agg(
        F.min_by(F.struct(F.col("cumulative").alias("target_stock"), F.col("_first").alias("target_day")),
                 F.when(positive, F.struct(seeded_hash(seed, "sku", "k"), F.col("k")))).alias("_d"))
    out = drawn.select("sku", F.col("_d.target_stock").cast("bigint").alias("target_stock"),
                       F.col("_d.target_day").cast("int").alias("target_day"))
    if keep_zero:
        return out.select("sku", F.coalesce("target_stock", F.lit(0).cast("bigint")).alias("target_stock"),
                          F.coalesce("target_day", F.lit(0)).alias("target_day"))
    return out.where(F.col("target_stock").isNotNull())


def fold_of(sku: str | Column = "sku", folds: int = 4, seed: int = SEED) -> Column:
    """Fold 0..folds-1 of a SKU: a function of the key and seed only."""
    return F.pmod(seeded_hash(seed, sku), F.lit(folds)).cast("int")


def assign_folds(df: DataFrame, folds: int = 4, seed: int = SEED) -> DataFrame:
    """Each distinct SKU with its shuffled fold."""
    return df.select("sku").distinct().withColumn("fold", fold_of("sku", folds, seed))


def build_folds(panel: DataFrame, folds: int = 4, seed: int = SEED, horizon: int = HORIZON,
                more_than: int = MIN_HISTORY) -> dict[str, DataFrame]:
    """Backtest folds.

    Every SKU lands in one fold.  A SKU of fold f is held out when it has
    more than ``more_than`` rows and sells something in its last
    ``horizon`` rows; one stock level is drawn from its horizon's running
    totals.  Because a SKU belongs to exactly one fold, all folds are built
    in one pass: ``panel`` marks each row with ``holdout_fold`` (the fold
    whose test horizon it is, or -1), so the training rows of fold f are the
    rows with ``holdout_fold != f`` and its horizon rows those with
    ``holdout_fold == f``.
    """
    split = holdout_split(panel, horizon, more_than, count_nulls=True)
    cum = cumulative_demand(horizon_demand(split))
    targets = sample_targets(stockout_candidates(cum), per_sku=1, seed=seed)
    labelled = targets.withColumn("fold", fold_of("sku", folds, seed))
    held = labelled.select("sku", "fold")
    # The horizon of a held-out SKU is its last rows, so the marks need no join of the panel with its own split.
    marked = (panel.withColumn("_left", days_left())
              .join(held, "sku", "left")
              .withColumn("holdout_fold",
                          F.when((F.col("_left") < horizon) & F.col("fold").isNotNull(), F.col("fold"))
                          .otherwise(F.lit(-1)).cast("int"))
              .drop("_left", "fold"))
    requests = labelled.select("fold", "sku", "target_stock", "target_day")
    return {"panel": marked, "labels": requests}


def global_ordinal(df: DataFrame, key: str, name: str = "ordinal", ranges: int | None = None) -> DataFrame:
    """Number the rows 0..N-1 in ascending ``key`` order without a single-task window.

    Spark deals the rows into ranges of the key, ``ranges`` of them or as many
    as the session shuffles into.  The dealt rows are stored, numbered inside
    each range, and each range starts after the rows of those before it.
    Keys are assumed unique.
    """
    dealt = df.repartitionByRange(key) if ranges is None else df.repartitionByRange(ranges, key)
    stored = store(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return (stored.withColumn("_nth", nth).join(starts, "_range")
            .withColumn(name, (F.col("_start") + F.col("_nth")).cast("bigint"))
            .drop("_range", "_nth", "_start"))


def shuffle_examples(df: DataFrame, key_cols, seed: int = SEED) -> DataFrame:
    """A reproducible permutation: ``position`` 0..N-1 in seeded-hash order."""
    hashed = df.withColumn("_h", seeded_hash(seed, *key_cols))
    return global_ordinal(hashed, "_h", "position").drop("_h")
