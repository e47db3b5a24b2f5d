"""Series as arrays, and array functions that work on many series at once.

A panel is partitioned by SKU and sorted by date already, so a partition is packed into one row
per SKU as it streams by: no further sort, and no row per day and measure.  Series of equal
length form a matrix, on which a worker runs a few array operations instead of a loop per series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import MEASURES

DAYS_AT_ONCE = 200_000
SERIES_AT_ONCE = 512

Compute = Callable[[np.ndarray], list[tuple]]
"""From a matrix with one series per row to (key values, value columns) per output row; NaN is no value."""


def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of SKU and ``_day`` as tables that hold every SKU whole."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= DAYS_AT_ONCE:
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(table["_day"].to_numpy() == 1)[-1])
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held)


def pack_series(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per SKU: an array of each measure's non-null values in date order.

    A SKU's series is bounded by the days of the panel, not by data volume.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_series(batches):
            starts = np.flatnonzero(table["_day"].to_numpy() == 1)
            packed = [table["sku"].combine_chunks().take(pa.array(starts))]
            for m in measures:
                kept = np.concatenate([[0], np.cumsum(table[m].is_valid().to_numpy())])
                offsets = kept[np.append(starts, table.num_rows)].astype("int32")
                packed.append(pa.ListArray.from_arrays(pa.array(offsets), table[m].drop_null().combine_chunks()))
            yield pa.RecordBatch.from_arrays(packed, ["sku", *measures])

    # The window asks for whole SKUs in date order, which a panel has already.
    day = F.row_number().over(Window.partitionBy("sku").orderBy("date"))
    rows = panel.select("sku", day.alias("_day"), *[F.col(m).cast("double").alias(m) for m in measures])
    return rows.mapInArrow(run, ", ".join(["sku long", *(f"{m} array<double>" for m in measures)]))


def series_arrays(panel: DataFrame, measures=MEASURES) -> DataFrame:
    """(sku, measure, x): the non-null values of each measure in date order."""
    return by_measure(pack_series(panel, measures), measures)


def by_measure(packed: DataFrame, measures=MEASURES) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])
    return packed.select("sku", F.explode(cells).alias("_e")).select("sku", "_e.measure", "_e.x")


def evaluate(x: pa.ListArray, compute: Compute) -> dict[tuple, np.ndarray]:
    """The value columns of each key, with an entry per series of ``x``."""
    starts, flat = x.offsets.to_numpy(), x.values.to_numpy(zero_copy_only=False)
    lengths, out = np.diff(starts), {}
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        for first in range(0, len(own), SERIES_AT_ONCE):
            some = own[first:first + SERIES_AT_ONCE]
            for key, columns in compute(flat[starts[some][:, None] + np.arange(n)]):
                if key not in out:
                    out[key] = np.full((len(columns), len(x)), np.nan)
                out[key][:, some] = columns
    return out


def by_length(series: DataFrame, compute: Compute, keys: dict[str, str], values: dict[str, str]) -> DataFrame:
    """Run ``compute`` on series (sku, measure, x); ``keys`` and ``values`` name its columns and their types."""
    schema = ", ".join(["sku long", "measure string", *(f"{c} {t}" for c, t in (keys | values).items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, columns in evaluate(batch.column("x"), compute).items():
                constant = [pa.repeat(pa.scalar(k, ARROW[t]), batch.num_rows) for k, t in zip(key, keys.values())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("sku"), batch.column("measure"), *constant, *typed(columns, values.values())],
                    ["sku", "measure", *keys, *values])

    return series.select("sku", "measure", "x").mapInArrow(run, schema)


ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}


def typed(columns: np.ndarray, types) -> list[pa.Array]:
    return [pa.array(c, from_pandas=True).cast(ARROW[t]) for c, t in zip(columns, types)]
