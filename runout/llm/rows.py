"""Keep chosen rows of a large stored table without moving the table.

Texts are far larger than decisions about them.  A decision is one bit per row, packed 64
to a number, so the bits of tens of millions of rows can go to every worker, and each
worker filters the texts that it reads.  Larger tables are filtered one range of
rows at a time; what is sent at once stays bounded and each text is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store

ROWS_AT_ONCE = 2**25
"""Rows whose bits are sent to all workers at once: 2^19 numbers, under 20 MB."""


def store_numbered(table: DataFrame, row: str, name: str) -> DataFrame:
    """``table`` stored with a unique number per row in column ``row``, ascending within each file."""
    return store(table.withColumn(row, F.monotonically_increasing_id()), name)


def keep_rows(table: DataFrame, row: str, chosen: DataFrame) -> DataFrame:
    """Rows of ``table``, as ``store_numbered`` returned it, whose number is in the one column of ``chosen``."""
    number = F.col(chosen.columns[0])
    words = store(chosen.groupBy(F.shiftright(number, 6).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(`{chosen.columns[0]}` & 63 as int))")).alias("_bits")), "chosen-rows")
    # Row numbers leave gaps between the parts of a table, so ranges are cut by part.
    parts = words.groupBy(F.shiftright("_word", 27).alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    ranges, held = [], ROWS_AT_ONCE
    for part, n in parts:
        if held + 64 * n > ROWS_AT_ONCE:
            ranges.append([part, part])
            held = 0
        ranges[-1][1], held = part, held + 64 * n

    def kept(first: int, last: int) -> DataFrame:
        bits = words.where(F.col("_word").between(first << 27, ((last + 1) << 27) - 1))
        found = table.where(F.col(row).between(first << 33, ((last + 1) << 33) - 1)).join(
            F.broadcast(bits), F.shiftright(row, 6) == F.col("_word"))
        return found.where(F.expr(f"getbit(_bits, cast(`{row}` & 63 as int)) = 1")).select(*table.columns)

    return reduce(DataFrame.union, [kept(*r) for r in ranges]) if ranges else table.limit(0)
