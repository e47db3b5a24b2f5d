"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most ``max_distance`` bits
are linked, and links chain into groups.  The search works on distinct
fingerprints, so thousands of exact copies cost one row:

1. Cut the 64 bits into six blocks.  Fingerprints that differ in at most three
   bits agree on at least three of the six, so each fingerprint is filed under
   its 20 triples of blocks, and every pair to be linked meets in some file.
2. Inside a file, each fingerprint carries its Hamming distances to a table of
   pivot fingerprints.  By the triangle inequality two fingerprints are at
   least as far apart as the largest difference of their pivot distances;
   pairs beyond the limit go, the survivors' own distance is measured.
3. A file passes on one link per member to the smallest member of its local
   group, never all pairs, and the links are contracted into stars over the
   whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store
from .rows import keep_rows, store_numbered

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PIVOTS = 16
"""Reference fingerprints of the distance table."""
SMALL_FILE = 256
"""Files above this size are split once more before pairs are compared."""

BLOCKS = [((1 << hi) - (1 << lo)) for lo, hi in ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))]
TRIPLES = np.array([a | b | c for a, b, c in combinations(BLOCKS, 3)], dtype=np.uint64)
INTERLEAVED = np.array([sum(1 << i for i in range(k, 64, 4)) for k in range(4)], dtype=np.uint64)
PIVOT_TABLE = np.random.default_rng(7).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text; 0 for a text without words.

    ASCII letters are lower-cased and words split at ASCII white space.  A bit
    is set when more than half of the shingles' hashes set it; a text shorter
    than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long), a row per input row."""
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            bits = np.array([simhash(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(bits.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fp"))


def _pairs(group: np.ndarray, fp: np.ndarray, limit: int, split: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all fingerprints of one group that are within ``limit`` bits.

    ``group`` is sorted.  Groups above SMALL_FILE are refiled by four interleaved
    quarters of the bits, one of which a pair within three bits shares.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    size = np.repeat(sizes, sizes)
    if split and limit < len(INTERLEAVED):
        large = np.flatnonzero(size > SMALL_FILE)
        if len(large):
            for quarter in INTERLEAVED:
                part = fp[large] & quarter
                order = np.lexsort((part, group[large]))
                g, p = group[large][order], part[order]
                refiled = np.cumsum(np.r_[0, (g[1:] != g[:-1]) | (p[1:] != p[:-1])])
                i, j = _pairs(refiled, fp[large][order], limit, split=False)
                found.append((large[order][i], large[order][j]))
        rows = np.flatnonzero((size > 1) & (size <= SMALL_FILE))
    else:
        rows = np.flatnonzero(size > 1)
    group, bits = group[rows], fp[rows]
    table = np.bitwise_count(bits[:, None] ^ PIVOT_TABLE).astype(np.int8)
    left = np.arange(len(rows))
    for step in range(1, len(rows)):
        left = left[left + step < len(rows)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        near = left[np.abs(table[left] - table[left + step]).max(axis=1) <= limit]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= limit]
        if len(near):
            found.append((rows[near], rows[near + step]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions, the smallest position reachable over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b), a > b, that connect all distinct fingerprints within ``max_distance`` bits (at most 3)."""
    if not 0 <= max_distance <= 3:
        raise ValueError("six blocks guarantee pairs of up to three differing bits")
    files = prints.select("fp", F.explode(F.array([
        F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(int(mask.astype(np.int64)))).alias("bits"))
        for k, mask in enumerate(TRIPLES)])).alias("file")).select("fp", "file.k", "file.bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rest["k"] == rest["k"].iloc[-1]) & (rest["bits"] == rest["bits"].iloc[-1])
            whole, rest = rest[~last], rest[last]
            yield local_links(whole)
        if rest is not None:
            yield local_links(rest)

    def local_links(rows: pd.DataFrame) -> pd.DataFrame:
        k, bits = rows["k"].to_numpy(), rows["bits"].to_numpy()
        fp = rows["fp"].to_numpy()
        if len(fp) < 2:
            return pd.DataFrame({"a": fp[:0], "b": fp[:0]})
        group = np.cumsum(np.r_[0, (k[1:] != k[:-1]) | (bits[1:] != bits[:-1])])
        root = _smallest_linked(len(fp), *_pairs(group, fp.view(np.uint64), max_distance))
        own = np.flatnonzero(root != np.arange(len(fp)))
        return pd.DataFrame({"a": np.maximum(fp[own], fp[root[own]]), "b": np.minimum(fp[own], fp[root[own]])})

    dealt = files.repartition("k", "bits").sortWithinPartitions("k", "bits", "fp")
    return dealt.select("k", "bits", "fp").mapInPandas(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with its component's smallest node.

    Alternates two contractions until nothing changes: each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.  What
    is left are stars around the smallest nodes.  Each round is stored, so a
    lost executor costs one round at most.
    """
    edges, before = store(edges.select("a", "b"), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest).distinct())
        edges = store(small, "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints chain within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the
    group's smallest doc_id), one row per input row.  Null and wordless texts have
    fingerprint zero and group like any other; repeated rows are copies of each
    other; a row without id gets its group's smallest id, null if the group has
    none.  Further columns are ignored.  An empty table gives an empty result.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = components(links(distinct, max_distance))
    rooted = (distinct.join(stars.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the first by (doc_id, place in the table).

    Rows without id come last in their group, and different texts that share an id each count.
    Decisions are made on row numbers, and the texts are filtered where they lie.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = store_numbered(docs, row, "numbered-documents")
    groups = near_duplicates(numbered, id_col=row, **options).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = numbered.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return keep_rows(numbered, row, first.select(row)).drop(row)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
