"""The clean sales panel and the joins and filters over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import ATTRIBUTES, DEMAND, ITEM_COLUMNS, MEASURES, MIN_HISTORY, NULL_LEVEL

PANEL_VALUES = ("sold_quantity", "current_price", "minutes_active") + ATTRIBUTES
"""Value columns of the panel, in the order that breaks ties between repeats."""

ROWS_IN_MEMORY = 1_000_000
"""Rows of a partition that a task sorts without spilling."""

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: str = "date"):
    """A ``YYYY-MM-DD`` text as a date; anything else is null."""
    text = F.col(c)
    # A cast reads dates several times faster than a format; the pattern keeps out other forms it takes.
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def tie_break_columns(values) -> list[str]:
    """Columns a job must read to pick the same repeat as the full panel.

    Repeats are ranked by the values in ``PANEL_VALUES`` order, so the
    winner's values up to a column depend only on the columns up to it: a
    job needs the prefix ending at the last column it uses.
    """
    last = max([PANEL_VALUES.index(c) for c in values if c in PANEL_VALUES] + [0])
    return list(PANEL_VALUES[:last + 1])


def partition_by_sku(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a table of ``rows`` rows, hash-partitioned by ``sku`` for sorting.

    Spark merges partitions by the size of their compressed files, but daily rows take over ten times as much memory.
    So the partitions of a large table are counted out by its rows, which keeps Spark from merging them.
    """
    needed = -(-rows // ROWS_IN_MEMORY)
    if needed < 16:
        return df.repartition("sku")
    return df.repartition(max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "sku")


def prepare_panel(raw: DataFrame, values: tuple[str, ...] | list[str] = PANEL_VALUES) -> DataFrame:
    """One row per (sku, date) with the date parsed.

    Where a key repeats, the row with the largest ``sold_quantity`` wins (null
    lowest); remaining ties go to the largest of the other values, so the
    result does not depend on file order and every job sees the same values.
    Rows whose date does not parse are left out.  Only the columns up to the
    last one a job uses are read (see :func:`tie_break_columns`).

    The panel is hash-partitioned by ``sku`` once; every per-SKU window and
    aggregate downstream reuses that partitioning without another shuffle.
    """
    order = tie_break_columns(values)
    parsed = raw.select("sku", parse_date("date").alias("date"), *order).where(
        F.col("sku").isNotNull() & F.col("date").isNotNull())
    kept = (partition_by_sku(parsed, raw.count())
            .groupBy("sku", "date")
            .agg(F.max(F.struct(*order)).alias("_row")))
    return kept.select("sku", "date", *[F.col(f"_row.{c}").alias(c) for c in order if c in values])


def categories_as_levels(df: DataFrame, cols) -> DataFrame:
    """Categorical columns as strings with null as the ordinary level 'None'."""
    cols = set(cols)
    return df.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def with_history_count(panel: DataFrame) -> DataFrame:
    """Add ``n_demand``: the SKU's rows with non-null demand."""
    return panel.withColumn("n_demand", F.count(DEMAND).over(Window.partitionBy("sku")))


def filter_min_history(panel: DataFrame, more_than: int = MIN_HISTORY) -> DataFrame:
    """Rows of SKUs with strictly more than ``more_than`` non-null demand rows."""
    return with_history_count(panel).where(F.col("n_demand") > more_than).drop("n_demand")


def history_counts(panel: DataFrame) -> DataFrame:
    """Per SKU: rows of the panel and rows with non-null demand."""
    return panel.groupBy("sku").agg(F.count(F.lit(1)).alias("n_rows"), F.count(DEMAND).alias("n_demand"))


def enrich_with_items(panel: DataFrame, items: DataFrame, how: str = "inner",
                      columns=ITEM_COLUMNS) -> DataFrame:
    """Add static listing attributes to the daily rows.

    No broadcast hint: listings grow with the SKU count, so adaptive
    execution measures the listing side at run time and broadcasts it only
    when it is below the broadcast threshold; otherwise the panel, already
    partitioned by sku, meets it in a sort-merge join.
    """
    return panel.join(items.select("sku", *columns), "sku", how)


def restrict_to_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """History of requested SKUs only (each SKU once, however often asked)."""
    return panel.join(requests.select("sku"), "sku", "left_semi")


def exclude_keys(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``other`` (EXCEPT by key)."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*on), on, "left_anti")


def group_key(col: str = "item_domain_id"):
    """The category of a SKU; a null category is the group 'None'."""
    return F.coalesce(F.col(col), F.lit(NULL_LEVEL))


def panel_with_group(panel: DataFrame, items: DataFrame) -> DataFrame:
    """Panel rows of listed SKUs with their group key ``item_domain_id``."""
    return panel.join(items.select("sku", group_key().alias("item_domain_id")), "sku", "inner")
