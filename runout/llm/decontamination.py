"""Benchmark passages inside training documents.

A document is compared with each benchmark item in windows as long as the item.
Windows and items have SimHash fingerprints over their five-word shingles; an index
of four fingerprint blocks leads to every item within the search radius, and the
exact similarity of the weighted shingles decides.  A window that shares no
shingle with an item has similarity zero, so only windows around shared
shingles are fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
"""Differing bits searched.  Windows at similarity 0.8 differ in 10 of 64 bits on average, with a deviation of 3."""
ITEMS_PER_PASS = 20_000
"""Benchmark items held by a worker at once; larger benchmarks are searched in several passes."""
WINDOWS_AT_ONCE = 4096
BLOCK = np.uint64(0xFFFF)
SHIFTS = np.arange(0, 64, 16, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


PLAIN = bytes(ord(" ") if chr(c) in ".,;:!?\"'()" else c + 32 if 65 <= c <= 90 else c for c in range(256))
"""Bytes with ASCII letters in lower case and punctuation as space."""


def words_of(text: str | None) -> list[bytes]:
    """ASCII-lower-cased words; punctuation ends a word like a space."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    grams = zip(*(words[i:] for i in range(SHINGLE_WORDS)))
    return np.array([xxhash.xxh64_intdigest(b" ".join(g)) for g in grams], dtype=np.uint64)


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` consecutive shingles."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    ones = total[size:] - total[:-size]
    return np.packbits(2 * ones > size, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shingles weigh as often as they occur."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """Items of one pass, found by shingle, by size and by fingerprint block.

    Items of fewer than five words have no shingle; they are found where all their words stand in a row.
    """

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.counts, self.prints = [], [], []
        self.by_shingle: dict[int, set[int]] = defaultdict(set)
        self.short: dict[int, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        by_size = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary))
            if len(words) < SHINGLE_WORDS:
                if words:
                    self.short[len(words)][b" ".join(words)].append(item_id)
                continue
            hashes, number = shingle_hashes(words), len(self.ids)
            for key in self.keys(words)[1].tolist():
                self.by_shingle[key].add(number)
            by_size[len(hashes)].append(number)
            self.ids.append(item_id)
            self.counts.append(Counter(hashes.tolist()))
            self.prints.append(window_prints(hashes, len(hashes))[0])
        self.known = np.array(sorted(self.by_shingle), dtype=np.uint64)
        self.possible = np.zeros(1 << 20, dtype=bool)
        self.possible[self.known >> np.uint64(44)] = True
        self.prints = np.array(self.prints, dtype=np.uint64)
        self.by_size = {size: np.array(own) for size, own in by_size.items()}
        self.blocks: dict[int, np.ndarray] = {}

    def keys(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles made of benchmark words only, and a key for each."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        n = len(ids) - SHINGLE_WORDS + 1
        if n < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        strange = np.r_[0, np.cumsum(ids < 0)]
        at = np.flatnonzero(strange[SHINGLE_WORDS:] == strange[:n])
        key = np.zeros(len(at), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            key = key * MIX + ids[at + k].astype(np.uint64) + np.uint64(1)
        return at, key

    def near_blocks(self, size: int) -> np.ndarray:
        """For each fingerprint block and value, whether an item of this size is within a quarter of the radius."""
        if size not in self.blocks:
            values, near = np.arange(1 << 16, dtype=np.uint64), np.zeros((4, 1 << 16), dtype=bool)
            for k, shift in enumerate(SHIFTS):
                for own in np.unique(self.prints[self.by_size[size]] >> shift & BLOCK):
                    near[k] |= np.bitwise_count(values ^ own) <= RADIUS // 4
            self.blocks[size] = near
        return self.blocks[size]

    def search(self, text: str | None) -> list[tuple[int | None, int, int, float]]:
        """Items in a text: (item_id, first word, words, similarity) of each one's best window."""
        words = words_of(text)
        return self.exact(words) + self.similar(words)

    def exact(self, words: list[bytes]) -> list[tuple[int | None, int, int, float]]:
        """Items shorter than a shingle, at their first place."""
        found = []
        for size, items in self.short.items():
            seen = set()
            for first, gram in enumerate(map(b" ".join, zip(*(words[i:] for i in range(size))))):
                if gram in items and gram not in seen:
                    seen.add(gram)
                    found += [(item_id, first, size, 1.0) for item_id in items[gram]]
        return found

    def similar(self, words: list[bytes]) -> list[tuple[int | None, int, int, float]]:
        """Items of a shingle or more, by their best window."""
        at, key = self.keys(words)
        likely = self.possible[key >> np.uint64(44)]
        at, key = at[likely], key[likely]
        if not len(at):
            return []
        shared = np.isin(key, self.known)
        around = defaultdict(list)
        for position, k in zip(at[shared].tolist(), key[shared].tolist()):
            for size in {self.counts[i].total() for i in self.by_shingle[k]}:
                around[size].append(position)
        best: dict[int, tuple[float, int, int]] = {}
        for size, anchors in around.items():
            for i, found in self.compare(words, size, np.array(anchors)):
                best[i] = max(best.get(i, found), found)
        return [(self.ids[i], -first, n + SHINGLE_WORDS - 1, sim) for i, (sim, first, n) in sorted(best.items())]

    def compare(self, words: list[bytes], size: int, anchors: np.ndarray) -> Iterator[tuple[int, tuple[float, int, int]]]:
        """Items of ``size`` shingles similar to windows that hold an anchor."""
        total = len(words) - SHINGLE_WORDS + 1
        own = min(size, total)
        reach = np.zeros(total - own + 2, dtype=np.int64)
        np.add.at(reach, np.clip(anchors - own + 1, 0, total - own), 1)
        np.add.at(reach, np.minimum(anchors, total - own) + 1, -1)
        starts = np.flatnonzero(np.cumsum(reach)[:-1])
        cuts = np.flatnonzero(np.diff(starts) > 1) + 1
        items, near = self.by_size[size], self.near_blocks(size)
        for run in np.split(starts, cuts):
            for first in range(int(run[0]), int(run[-1]) + 1, WINDOWS_AT_ONCE):
                last = min(first + WINDOWS_AT_ONCE, int(run[-1]) + 1)
                hashes = shingle_hashes(words[first:last + own + SHINGLE_WORDS - 2])
                prints = window_prints(hashes, own)
                hit = np.flatnonzero(np.any([near[k][prints >> s & BLOCK] for k, s in enumerate(SHIFTS)], axis=0))
                apart = np.bitwise_count(prints[hit, None] ^ self.prints[items])
                for w, i in np.argwhere(apart <= RADIUS)[np.argsort(apart[apart <= RADIUS], kind="stable")].tolist():
                    begin = int(hit[w])
                    sim = similarity(self.counts[items[i]], Counter(hashes[begin:begin + own].tolist()))
                    if sim >= SIMILARITY:
                        yield int(items[i]), (sim, -(first + begin), own)


LEAKS = "array<struct<item_id:bigint,first_word:bigint,n_words:int,similarity:double>>"


def _search(items: Broadcast):
    """A column function that searches texts for the broadcast items."""
    @F.pandas_udf(LEAKS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, names = BenchmarkIndex(items.value), ("item_id", "first_word", "n_words", "similarity")
        for batch in texts:
            yield pd.Series([[dict(zip(names, leak)) for leak in index.search(t)] for t in batch], dtype=object)

    # Spark repeats a deterministic function wherever its result is filtered and used.
    return search.asNondeterministic()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, into: str = "leaks") -> DataFrame:
    """``docs`` with a column ``into``: the benchmark items (item_id, text) found in ``text``, with their place.

    Null and empty texts hold none, and repeated rows are searched each; other columns pass through, and one already named ``into`` is replaced.
    An empty benchmark finds nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    passes = ceil(items.count() / ITEMS_PER_PASS)
    found = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted(((r[0], r[1]) for r in own), key=str))
        found.append(_search(shared)(F.col("text")))
    return docs.withColumn(into, F.concat(*found) if found else F.array().cast(LEAKS))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    mark = "_leaks"
    while mark in docs.columns:
        mark += "_"
    return find_benchmark_text(docs, benchmark, mark).where(F.size(mark) == 0).drop(mark)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``: a row per document and item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
