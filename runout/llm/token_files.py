"""Token ids in compressed files that many readers decode at once.

A file set is a Parquet dataset of segments in ascending doc_id order.  A segment
holds the ids of consecutive documents, coded by a static range asymmetric numeral
system: one frequency table serves all its blocks; a block interleaves 32 coder
states and stores where its words begin, its states and a checksum, so any block
decodes without the others.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import output_path, store
from .tokens import encoder, tokenizer_file

END_ID = 1
SEGMENT_IDS = 1 << 20
"""Ids after which a segment is closed; its last document stays whole."""
STATES = 32
STEPS = 512
"""A block holds STATES x STEPS ids."""
TABLE_BITS = 18
"""Frequencies add up to 2 ** TABLE_BITS; an alphabet may have half as many symbols."""
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEADER = struct.Struct("<4sIIII")
MAGIC = b"RANS"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to the sum 2 ** TABLE_BITS, at least 1 for each symbol that occurs."""
    total = 1 << TABLE_BITS
    if np.count_nonzero(counts) > total // 2:
        raise ValueError("too many different symbols for the frequency table")
    scaled = np.where(counts > 0, np.maximum(1, counts * total // max(1, int(counts.sum()))), 0)
    while (rest := total - int(scaled.sum())) != 0:
        largest = np.argsort(-scaled, kind="stable")[:4096]
        share = np.minimum(np.maximum(1, abs(rest) * scaled[largest] // total), scaled[largest] - (rest < 0))
        share = np.minimum(share, np.maximum(0, abs(rest) - np.r_[0, np.cumsum(share)[:-1]]))
        scaled[largest] += share if rest > 0 else -share
    return scaled


def _layout(n: int) -> tuple[int, int]:
    """Blocks and steps for n ids."""
    blocks = max(1, -(-n // (STATES * STEPS)))
    return blocks, STEPS if blocks > 1 else -(-n // STATES)


def encode_segment(ids: np.ndarray) -> bytes:
    """Code ids (at least one) as: header, blocks' word counts, checksums and states, packed table, words."""
    blocks, steps = _layout(len(ids))
    counts = np.bincount(ids)
    freq = frequencies(counts)
    start = np.cumsum(freq) - freq
    padded = np.full(blocks * steps * STATES, counts.argmax(), dtype=np.int64)
    padded[:len(ids)] = ids
    grid = padded.reshape(blocks, steps, STATES)
    f_all, s_all = freq[grid].astype(np.uint64), start[grid].astype(np.uint64)
    words = np.zeros(grid.shape, dtype="<u4")
    spilled = np.zeros(grid.shape, dtype=bool)
    state = np.full((blocks, STATES), LOW, dtype=np.uint64)
    bits, limit = np.uint64(TABLE_BITS), np.uint64(1 << (63 - TABLE_BITS))
    for step in range(steps - 1, -1, -1):
        f = f_all[:, step]
        full = state >= limit * f
        words[:, step], spilled[:, step] = state.astype(np.uint32), full
        state = np.where(full, state >> WORD, state)
        high = state // f
        state = (high << bits) + (state - high * f) + s_all[:, step]
    sums = np.array([zlib.crc32(b.astype("<u4").tobytes()) for b in grid], dtype="<u4")
    used = np.flatnonzero(freq)
    table = zlib.compress(np.diff(used, prepend=0).astype("<u4").tobytes() + freq[used].astype("<u4").tobytes(), 1)
    return b"".join([HEADER.pack(MAGIC, len(ids), len(used), len(table), blocks),
                     spilled.sum(axis=(1, 2)).astype("<u4").tobytes(), sums.tobytes(), state.astype("<u8").tobytes(),
                     table, words[spilled].tobytes()])


def decode_segment(data: bytes, block: int | None = None) -> np.ndarray:
    """The ids of a segment, or those of one block; a damaged block raises ValueError."""
    magic, n, symbols, table_size, blocks = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    _, steps = _layout(n)
    at = HEADER.size
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(2, blocks)
    state = np.frombuffer(data, "<u8", blocks * STATES, at + 8 * blocks).reshape(blocks, STATES)
    at += 8 * blocks * (1 + STATES)
    used, freq = np.frombuffer(zlib.decompress(data[at:at + table_size]), "<u4").reshape(2, symbols).astype(np.int64)
    used = np.cumsum(used)
    words = np.r_[np.frombuffer(data, "<u4", offset=at + table_size), np.uint32(0)].astype(np.uint64)
    following = np.cumsum(sizes, dtype=np.int64) - sizes
    wanted = slice(None) if block is None else slice(block, block + 1)
    state, following = state[wanted], following[wanted]
    symbol = np.repeat(np.arange(symbols), freq)
    start, share = (np.cumsum(freq) - freq).astype(np.uint64), freq.astype(np.uint64)
    bits, mask = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1)
    out = np.empty((len(state), steps, STATES), dtype="<u4")
    for step in range(steps):
        slot = state & mask
        s = symbol[slot]
        out[:, step] = used[s]
        state = share[s] * (state >> bits) + slot - start[s]
        low = state < LOW
        order = np.cumsum(low, axis=1)
        word = words[np.minimum(following[:, None] + order - 1, len(words) - 1)]
        state = np.where(low, (state << WORD) | word, state)
        following = following + order[:, -1]
    if [zlib.crc32(b.tobytes()) for b in out] != sums[wanted].tolist():
        raise ValueError("a block's ids do not match its checksum")
    first = (block or 0) * steps * STATES
    return out.reshape(-1)[:n - first]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode whole texts of ``docs`` (doc_id, text), end each with an end id, and write them below ``path``.

    Documents are in ascending order of id, null ids first and equal ids by text.  A
    null text is empty and so has the end id alone; further columns are ignored; an empty table gives files
    without segments.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, end = TaskContext.get().partitionId(), 0, np.array([END_ID], "<u4").tobytes()
        encode = encoder(tokenizer).encode
        names, parts, total = [], [], 0

        def closed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"task": [task], "segment": [number], "n_ids": [len(ids)], "doc_ids": [names],
                                 "lengths": [[len(p) // 4 for p in parts]], "data": [encode_segment(ids)]})

        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start:start + 500]
                for doc_id, ids in zip(some["doc_id"], encode(list(some["text"]))):
                    names.append(None if pd.isna(doc_id) else int(doc_id))
                    parts.append(ids + end)
                    total += len(ids) // 4 + 1
                    if total >= SEGMENT_IDS:
                        yield closed()
                        names, parts, total, number = [], [], 0, number + 1
        if parts:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(segments, "task int, segment int, n_ids long, doc_ids array<long>, lengths array<int>, "
                                  "data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids_crc32`` and, unless left out, the ``ids``.

    ``start`` counts the ids before a document in all files; the checksum is that of its ids as read.
    """
    files = spark.read.parquet(path)
    sizes = files.select("task", "segment", "n_ids")
    within = F.sum("n_ids").over(Window.partitionBy("task").orderBy("segment")) - F.col("n_ids")
    tasks = sizes.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    starts = store(sizes.withColumn("within", within).join(before, "task").select(
        "task", "segment", (F.col("before") + F.col("within")).alias("base")), "segment-starts")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.lengths, dtype=np.int64)
                own = np.split(decode_segment(row.data).view("<i4"), ends[:-1])
                out = pd.DataFrame({
                    "task": row.task, "segment": row.segment, "doc_id": pd.array(row.doc_ids, dtype="Int64"),
                    "start": ends - row.lengths, "n_tokens": row.lengths, "ids_crc32": [zlib.crc32(i) for i in own]})
                yield out.assign(ids=own) if keep_ids else out

    decoded = files.select("task", "segment", "doc_ids", "lengths", "data").mapInPandas(
        decode, "task int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long"
                + ", ids array<int>" * keep_ids)
    return decoded.join(starts, ["task", "segment"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * keep_ids)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and summarise what they hold."""
    path = output_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

    return read_token_files(spark, path, keep_ids=False)
