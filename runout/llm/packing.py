"""Pack documents into training sequences of a fixed number of tokens.

Only document lengths decide how well sequences fill, and there are at most as
many lengths as tokens in a sequence.  So the packing is planned on the number
of pieces of each length: each step fills one sequence and repeats it as often as
its lengths last.  Workers then look up each piece's place by its length and its
rank among the pieces of that length.  Neither the plan nor what reaches Spark's
driver grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import store
from .tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
ARROW_TYPES = [pa.int64() if c.endswith("long") else pa.int32() for c in PIECES.split(", ")]
TEXTS_AT_ONCE = 100
TASKS_AT_ONCE = 500
"""Tasks whose ranks, one per length, are sent to all workers at once: a million at most for sequences of 2048 tokens."""


def fill_one(left: np.ndarray, capacity: int) -> Counter:
    """Lengths of one sequence, from ``left[n]`` unpacked documents of n tokens: best two fit.

    Takes the longest documents that fit.  While a gap remains, the smallest one
    gives way to the two unpacked documents that fill its place and the gap best.
    """
    left, chosen, gap = left.copy(), Counter(), capacity
    sizes = np.flatnonzero(left)
    while gap and len(sizes := sizes[(sizes <= gap) & (left[sizes] > 0)]):
        longest = int(sizes[-1])
        n = min(int(left[longest]), gap // longest)
        chosen[longest] += n
        left[longest] -= n
        gap -= n * longest
    while gap:
        smallest = min(chosen)
        room = gap + smallest
        first = np.flatnonzero(left[:room] > 0)
        if not len(first):
            break
        fits = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
        second = fits[room - first]
        twice = (second == first) & (left[first] < 2)
        second[twice] = fits[first[twice] - 1]
        total = np.where(second > 0, first + second, 0)
        best = int(total.argmax())
        if total[best] <= smallest:
            break
        chosen[smallest] -= 1
        left[smallest] += 1
        if not chosen[smallest]:
            del chosen[smallest]
        for n in (int(first[best]), int(second[best])):
            chosen[n] += 1
            left[n] -= 1
        gap = room - int(total[best])
    return chosen


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of n tokens each.

    A row gives ``copies`` pieces of ``length``, from the ``first``-th on, the same
    ``offset`` in the sequences from ``sequence`` on.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for n, count in counts.items():
        left[n] = count
    taken, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        chosen = fill_one(left, capacity)
        copies = min(int(left[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            for _ in range(k):
                rows.append((n, int(taken[n]), copies, sequence, offset))
                taken[n] += copies
                offset += n
            left[n] -= k * copies
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, numbered by task and length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, end = TaskContext.get().partitionId(), Counter(), np.array([END_ID], "<u4").tobytes()
        encode = encoder(tokenizer).encode
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some, rows, texts = batch.slice(start, TEXTS_AT_ONCE), [], []
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(some["text"].to_pylist())):
                    ids += end
                    texts.append(ids)
                    at, n = 0, (len(ids) // 4 - 1) % capacity + 1
                    for piece in range((len(ids) // 4 + capacity - 1) // capacity):
                        rows.append((doc_id, piece, at, n, zlib.crc32(ids[4 * at:4 * (at + n)]), task, seen[n]))
                        seen[n] += 1
                        at, n = at + n, capacity
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), ARROW_TYPES)]
                if keep_ids:
                    ends = np.cumsum([0, *(r[3] for r in rows)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(texts), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    A document is its ids and an end id.  Longer ones are cut into full pieces, of
    which the first may be shorter.  Returns a row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``, and the ``ids`` if asked for.  Null and
    empty texts are one end id; repeated rows are packed each; ids may be null;
    further columns are ignored; an empty table gives no sequences.
    """
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    cut = store(pieces(docs, tokenizer, capacity, keep_ids), "pieces")
    by_task = store(cut.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, capacity)
    length, first, base, offset = (places[c].to_numpy() for c in ("length", "first", "sequence", "offset"))
    key = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(key, (lengths.to_numpy() << 48) + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": base[row] + ranks.to_numpy() - first[row], "offset": offset[row]})

    own = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def placed(first_task: int) -> DataFrame:
        """The pieces of a fixed number of tasks; what is sent to all workers for them is bounded by that."""
        tasks = F.col("task").between(first_task, first_task + TASKS_AT_ONCE - 1)
        ranked = cut.where(tasks).join(F.broadcast(earlier.where(tasks)), ["task", "length"])
        # Only lengths and ranks go to Python; the ids stay where they are.
        return ranked.select(*own, place("length", F.col("before") + F.col("nth")).alias("place"))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier = store(by_task.select("task", "length", before.alias("before")), "piece-ranks")
    last = earlier.agg(F.max("task")).first()[0] or 0
    parts = reduce(DataFrame.union, map(placed, range(0, last + 1, TASKS_AT_ONCE)))
    return parts.select(*own, "place.sequence_id", "place.offset")


def pack_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
