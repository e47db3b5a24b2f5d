"""Near-duplicate documents by the shingles they share.

Documents are linked when their sets of three-word shingles have a Jaccard similarity of at
least ``similarity``; links chain into groups.  Copies with equal sets count once.

1. A set's signature holds 32 minimum hashes.  Two sets differ in each with a probability of
   one minus their similarity, so linked ones differ in at most 15, but for about 4 in a million.
2. The signature is split into eight chunks of four.  Of two signatures that differ in at most
   15 places, some chunk differs in at most one.  Each signature is filed under every chunk
   with each of its places left out in turn, so all such pairs meet in a file.
3. A file compares whole signatures and sizes, and passes on who belongs together, not
   all pairs.
4. The full sets of each candidate group are then compared, which decides the links.

Files and groups beyond a fixed size are cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store
from .near_duplicates import _smallest_linked as smallest_linked
from .near_duplicates import components
from .rows import keep_rows, store_numbered

SHINGLE_WORDS = 3
SIMILARITY = 0.85
VALUES = 32
CHUNK = 4
MAX_DISTANCE = 2 * (VALUES // CHUNK) - 1
"""Differing values up to which some chunk is sure to differ in at most one."""
FILE_ROWS = 4096
GROUP_TEXTS = 2048
GROUP_SHINGLES = 2**21
"""Sizes up to which a file, or the texts of a group, are one block."""
COLUMNS_AT_ONCE = 4096

_draw = np.random.default_rng(11)
FACTORS = _draw.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS = _draw.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's three-word shingles; a shorter text is one shingle, no words are none.

    ASCII letters are lower-cased, and words split at ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, words), dtype=np.uint64, count=len(words))
    last = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:last] * WORD_FACTORS[0]
    for k in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * WORD_FACTORS[k] + hashes[k:last + k]
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of the smallest of ``shingles`` under each of 32 hash functions."""
    low = np.full(VALUES, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, len(shingles) // 8192 + 1):
        mixed = (part ^ (part >> np.uint64(29)))[:, None] * FACTORS
        low = np.minimum(low, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    return (low >> np.uint64(32)).astype("<u4")


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the set, its signature, and the set itself."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                sets = [shingle_set(t) for t in some["text"].to_pylist()]
                raw = [s.tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh128_digest(r) for r in raw], pa.binary()),
                     pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                     pa.array(raw, pa.binary())], ["doc_id", "n_shingles", "digest", "signature", "shingles"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, n_shingles long, digest binary, signature binary, shingles binary")


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """``rows`` with columns ``i, j``: those of one key in one block (0, 0), or in every pair of ``blocks`` blocks."""
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return rows.withColumn("_pair", F.explode(pairs)).select(*rows.columns, "_pair.i", "_pair.j")


def whole_groups(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables that cut no group in two, with the number of each row's group."""
    rest: list[pa.RecordBatch] = []

    def cut(last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        table = pa.Table.from_batches(rest).combine_chunks()
        keys = [table[n].to_numpy() for n in names]
        new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        group = np.cumsum(np.r_[0, new])
        end = len(group) if last else int(np.searchsorted(group, group[-1]))
        return table.slice(0, end), group[:end], table.slice(end)

    for batch in batches:
        if batch.num_rows:
            # A batch that only continues the open group is not looked through again.
            same = rest and all(rest[-1][n][-1] == batch[n][-1] for n in names)
            rest.append(batch)
            if not same:
                table, group, open_ = cut(last=False)
                rest = open_.to_batches()
                if len(group):
                    yield table, group
    if rest:
        yield cut(last=True)[:2]


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b), a > b, that connect all sets (id, n, signature) whose signatures are near and sizes may match."""
    def file_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype="<u4").reshape(-1, VALUES)
            short = pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary())
            for c in range(0, VALUES, CHUNK):
                for left_out in range(CHUNK):
                    key = np.full(len(values), c * CHUNK + left_out, dtype=np.uint64)
                    for k in range(CHUNK):
                        if k != left_out:
                            key = (key ^ (key >> np.uint64(29))) * FACTORS[k] + values[:, c + k]
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["id"], batch["n"], short],
                                                     ["key", "id", "n", "short"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ("key", "i", "j")):
            alone = np.bincount(group) == 1
            rows = np.flatnonzero(~alone[group])
            group, ids, n = group[rows], table["id"].to_numpy()[rows], table["n"].to_numpy()[rows]
            short = np.frombuffer(b"".join(table["short"].take(rows).to_pylist()), np.uint8).reshape(-1, VALUES)
            found, left = [], np.arange(len(rows))
            for step in range(1, len(rows)):
                left = left[left + step < len(rows)]
                left = left[group[left] == group[left + step]]
                if not len(left):
                    break
                a, b = n[left], n[left + step]
                near = left[np.minimum(a, b) >= SIMILARITY * np.maximum(a, b) - 1e-6]
                near = near[(short[near] != short[near + step]).sum(axis=1) <= MAX_DISTANCE]
                found.append((near, near + step))
            if found:
                root = smallest_linked(len(rows), *(np.concatenate(side) for side in zip(*found)))
                own = np.flatnonzero(root != np.arange(len(rows)))
                pair = ids[own], ids[root[own]]
                yield pa.RecordBatch.from_pydict({"a": np.maximum(*pair), "b": np.minimum(*pair)})

    filed = store(sets.mapInArrow(file_, "key long, id long, n long, short binary"), "signature-files")
    large = store(filed.groupBy("key").agg(F.count("*").alias("rows")).where(f"rows > {FILE_ROWS}"), "large-files")
    small = filed.withColumns({"i": F.lit(0).cast("long"), "j": F.lit(0).cast("long")})
    if not large.isEmpty():
        cut = in_blocks(filed.join(large, "key"), "key", F.ceil(F.col("rows") / FILE_ROWS)).drop("rows")
        small = small.join(large.select("key"), "key", "left_anti").unionByName(cut)
    dealt = small.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id")
    links = dealt.select("key", "i", "j", "id", "n", "short").mapInArrow(compare, "a long, b long")
    return links.where("a != b").distinct()


def similar_pairs(sets: list[np.ndarray], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of all pairs of sets with at least that Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(shared > 1) - 1
    useful = np.flatnonzero(shared[shingle] > 1)
    useful = useful[np.argsort(shingle[useful], kind="stable")]
    row, column = owner[useful], number[shingle[useful]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[b - 1]) + 1 - start)), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes - common
    # Whole hundredths, so that a pair at the threshold itself is decided exactly.
    i, j = np.nonzero(100 * common.astype(np.int64) >= round(100 * similarity) * either.astype(np.int64))
    return i[i < j], j[i < j]


def confirmed_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all truly similar sets (id, shingles) of each ``cluster``, compared within blocks i, j."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ("cluster", "i", "j")):
            ids, raw = table["id"].to_numpy(), table["shingles"]
            out = []
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    own = [np.frombuffer(s.as_buffer(), dtype="<u8") for s in raw[a:b]]
                    root = smallest_linked(b - a, *similar_pairs(own))
                    linked = np.flatnonzero(root != np.arange(b - a))
                    out.append((ids[a + linked], ids[a + root[linked]]))
            if out:
                left, right = (np.concatenate(side) for side in zip(*out))
                yield pa.RecordBatch.from_pydict({"a": np.maximum(left, right), "b": np.minimum(left, right)})

    dealt = sets.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "id")
    return dealt.select("cluster", "i", "j", "id", "shingles").mapInArrow(compare, "a long, b long").where("a != b").distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets chain at a similarity of 0.85 or more.

    Returns ``doc_id, n_shingles`` (size of the set), ``component_id`` (the group's smallest doc_id) and
    ``kept`` (whether that is the document itself), one row per input row.  Null and wordless texts
    have no shingles and are linked with nothing, each its own group; repeated rows
    are copies of each other; a row without id gets its group's smallest id, null if there is
    none, and is not kept.  Further columns are ignored.  An empty table gives an empty result.
    """
    sets = store_numbered(shingle_sets(docs, id_col, text_col), "row", "shingle-sets")
    texts = sets.where("n_shingles > 0")
    distinct = store(texts.groupBy("digest").agg(
        F.min("row").alias("id"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
        F.first("signature").alias("signature")), "distinct-sets")
    clusters = components(candidate_links(distinct.select("id", "n", "signature"))).select(
        F.col("node").alias("id"), F.col("root").alias("cluster"))
    clusters = store(clusters.union(clusters.select("cluster", "cluster")).distinct(), "candidate-groups")
    sizes = clusters.join(distinct.select("id", "n"), "id").groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / GROUP_TEXTS), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("blocks"))
    held = keep_rows(sets.select("row", "shingles"), "row", clusters.select("id")).withColumnRenamed("row", "id")
    dealt = in_blocks(held.join(clusters.join(sizes, "cluster"), "id"), "cluster", F.col("blocks"))
    stars = components(confirmed_links(dealt))
    rooted = (distinct.select("digest", "id", "first_id").join(stars.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("digest", "component_id")
    grouped = texts.select("doc_id", "n_shingles", "digest").join(named, "digest").drop("digest")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
