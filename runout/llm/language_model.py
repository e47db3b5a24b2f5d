"""How likely a text is, by a byte-level language model learnt from the corpus.

The model is a context-tree weighting of the running text (``context_tree``): each byte is predicted after
the bytes before it, across words, by as many counts as the corpus gives.  Words end in a space and texts in a
line break, so the probabilities of all texts add up to one.

The tree grows with the corpus and lies in stored tables, one row per branch.  Chunks of documents send the distinct
byte contexts that they hold, with counts, to the branches; each branch scores its contexts once, and the scores
return to the chunks, which add them up along their texts.  The words of a chunk are stored as codes into its own
vocabulary and are counted over all chunks for a plain unigram score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import store
from .context_tree import BRANCH, DEPTH, PIECE, Branches, Counter, Places, byte_contexts, counted, top_predictions

CHUNK_TOKENS = 5_000_000
"""Tokens after which a chunk is closed.  Larger chunks repeat fewer words and contexts of each other."""
KEYS_AT_ONCE = 200_000
"""Contexts from which a tree is built at once.  A larger branch is still built whole."""
END = b"\n"
"""What ends a text; no word can hold it."""
PRIOR = 0.1
"""Count added to each token by the plain unigram model."""

Branch = tuple[int, np.ndarray, np.ndarray]
"""The nearest bytes that name a branch, its keys in order, and their counts."""


def packed(values: np.ndarray, kind: str = "<u8") -> bytes:
    """Whole numbers, compressed byte plane by byte plane: most have high bytes alike."""
    width = np.dtype(kind).itemsize
    return zlib.compress(np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(-1, width).T).tobytes(), 1)


def unpacked(data: bytes, kind: str = "<u8") -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def count_contexts(counter: Counter, texts: list[bytes], learn: list[bool]) -> None:
    """Add the byte contexts of ``texts``, those of texts not learnt from with a count of zero."""
    taught = np.array(learn, dtype=bool)
    for keys, owner in byte_contexts(texts):
        own = taught[owner]
        counter.add(*counted(keys[own]))
        asked, _ = counted(keys[~own])
        counter.add(asked, np.zeros(len(asked), np.int64))


def by_branch(keys: np.ndarray, counts: np.ndarray) -> list[dict]:
    names = (keys >> np.uint64(8 * (DEPTH + 1 - BRANCH))).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]).tolist() + [len(keys)]
    return [{"branch": int(names[a]), "keys": packed(keys[a:b]), "counts": packed(counts[a:b])} for a, b in zip(cuts, cuts[1:])]


def chunked(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, learn) as chunks of codes into the chunk's own vocabulary, the most frequent word first.

    ``branches`` holds the distinct byte contexts of a chunk with their counts in texts to learn from.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        known, ids, learn, codes, total = {END: 0}, [], [], [], 0
        contexts, texts, waiting = Counter(), [], 0

        def closed() -> pd.DataFrame:
            taught = [c for c, own in zip(codes, learn) if own]
            counts = np.bincount(np.concatenate(taught), minlength=len(known)) if taught else np.zeros(len(known), np.int64)
            every, words = np.concatenate(codes), list(known)
            order = np.argsort(-np.bincount(every), kind="stable")
            rank = np.empty(len(order), dtype="<u4")
            rank[order] = np.arange(len(order))
            return pd.DataFrame({
                "chunk": [(task << 32) + number], "doc_ids": [ids], "learn": [learn], "sizes": [[len(c) for c in codes]],
                "codes": [packed(rank[every], "<u4")], "words": [[words[i] for i in order]], "counts": [counts[order]],
                "branches": [by_branch(*contexts.sums())]})

        for batch in batches:
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["learn"]):
                words = (text or "").encode("utf-8", "replace").lower().split()
                words.append(END)
                codes.append(np.array([known.setdefault(w, len(known)) for w in words], dtype="<i4"))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                learn.append(bool(own))
                texts.append(b" ".join(words))
                total, waiting = total + len(words), waiting + len(texts[-1])
                if waiting >= PIECE or total >= CHUNK_TOKENS:
                    count_contexts(contexts, texts, learn[-len(texts):])
                    texts, waiting = [], 0
                if total >= CHUNK_TOKENS:
                    yield closed()
                    known, ids, learn, codes, total, number = {END: 0}, [], [], [], 0, number + 1
                    contexts = Counter()
        if codes:
            if texts:
                count_contexts(contexts, texts, learn[-len(texts):])
            yield closed()

    return docs.select("doc_id", "text", "learn").mapInPandas(
        chunks, "chunk long, doc_ids array<long>, learn array<boolean>, sizes array<int>, codes binary, words array<binary>, "
                "counts array<long>, branches array<struct<branch:int,keys:binary,counts:binary>>")


def several(branches: Iterable[Branch]) -> Iterator[list[Branch]]:
    """Whole branches in lists of about KEYS_AT_ONCE keys, each list in order."""
    ready, size = [], 0
    for branch in branches:
        ready.append(branch)
        size += len(branch[1])
        if size >= KEYS_AT_ONCE:
            yield sorted(ready, key=lambda b: b[0])
            ready, size = [], 0
    if ready:
        yield sorted(ready, key=lambda b: b[0])


def grown(branches: list[Branch]) -> Branches:
    return Branches(np.concatenate([keys for _, keys, _ in branches]), np.concatenate([counts for *_, counts in branches]))


def rows_of(batches: Iterator[pd.DataFrame], *names: str) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*[batch[n] for n in names]))


def learn_tree(contexts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The stored branches (branch, keys, counts) of ``contexts``, rows of the same columns, and the predictions above them.

    What reaches the driver are sums for 255 choices after each of 256 bytes at most.
    """
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def merged() -> Iterator[Branch]:
            for branch, rows in groupby(rows_of(batches, "branch", "keys", "counts"), lambda row: row[0]):
                counter = Counter()
                for _, keys, counts in rows:
                    counter.add(unpacked(keys), unpacked(counts).astype(np.int64))
                yield branch, *counter.sums()

        for branches in several(merged()):
            for branch, keys, counts in branches:
                yield pd.DataFrame({"branch": [branch], "keys": [packed(keys)], "counts": [packed(counts)],
                                    "nearest": [None], "sums": [None]})
            sums = grown(branches).summary()
            used = np.flatnonzero(sums[:, 0].any(1))
            if len(used):
                none = [None] * len(used)
                yield pd.DataFrame({"branch": none, "keys": none, "counts": none, "nearest": used,
                                    "sums": [sums[byte].ravel() for byte in used]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"nearest": rows["nearest"].iloc[:1], "sums": [np.sum(list(rows["sums"]), axis=0)]})

    tree = store(contexts.repartition("branch").sortWithinPartitions("branch").mapInPandas(
        merge, "branch int, keys binary, counts binary, nearest int, sums array<double>"), "context-tree")
    sums = np.zeros((256, 3, 256))
    # At most 256 branches share their nearest byte, and each adds to one row of sums.
    for row in tree.where("nearest IS NOT NULL").select("nearest", "sums").groupBy("nearest").applyInPandas(
            add, "nearest int, sums array<double>").collect():
        sums[row["nearest"]] = np.reshape(row["sums"], (3, 256))
    return tree.where("branch IS NOT NULL").select("branch", "keys", "counts"), top_predictions(sums)


def score_contexts(entries: DataFrame) -> DataFrame:
    """Log10 probabilities of the bytes of ``entries`` (chunk, branch, keys, counts), as (chunk, keys, scores)."""
    tree, top = learn_tree(entries.select("branch", "keys", "counts"))
    top = entries.sparkSession.sparkContext.broadcast(top)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stored = ((b, unpacked(k), unpacked(c).astype(np.int64)) for b, k, c in rows_of(batches, "branch", "keys", "counts"))
        for branches in several(stored):
            scores, at = grown(branches).log10(top.value).astype("<f4"), 0
            for branch, keys, _ in branches:
                yield pd.DataFrame({"chunk": [-1], "branch": [branch], "keys": [packed(keys)],
                                    "scores": [scores[at:at + len(keys)].tobytes()]})
                at += len(keys)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, data, scores in rows_of(batches, "chunk", "keys", "scores"):
            keys = unpacked(data)
            if chunk < 0:
                known, values = keys, np.frombuffer(scores, "<f4")
            else:
                yield pd.DataFrame({"chunk": [chunk], "keys": [data], "scores": [values[np.searchsorted(known, keys)].tobytes()]})

    scored = tree.mapInPandas(predict, "chunk long, branch int, keys binary, scores binary")
    asked = entries.select("chunk", "branch", "keys", F.lit(None).cast("binary").alias("scores"))
    # The scores of a branch come first, then the chunks that ask for them, one by one.
    return scored.union(asked).repartition("branch").sortWithinPartitions("branch", "chunk").mapInPandas(
        look_up, "chunk long, keys binary, scores binary")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` (doc_id, text, learn), learnt from rows with ``learn`` true.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score`` per row; the
    base score is that of a unigram model over words.  Null texts are empty: one end token.  Null
    ids may occur, repeated rows count each, further columns are ignored, and without rows to learn
    from every choice is even.
    """
    chunks = store(chunked(docs.withColumn("learn", F.coalesce("learn", F.lit(False)))), "chunks")
    contexts = score_contexts(chunks.select("chunk", F.inline("branches")))
    same = Window.partitionBy("word")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "e")).select(
        "chunk", "code", F.col("e.words").alias("word"), F.col("e.counts").alias("own"))
    words = store(words.select("chunk", "code", F.sum("own").over(same).alias("n"), (
        F.row_number().over(same.orderBy("chunk")) == 1).alias("first")), "chunk-words")
    distinct, total = words.where("first AND n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def add_up(chunk: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        row, own = chunk.iloc[0], values[values["keys"].isna()].sort_values("code")
        n = own["n"].to_numpy(dtype=np.int64)
        plain = np.log10((n + PRIOR) / (total + PRIOR * (distinct + 1)))
        codes, words = unpacked(row["codes"], "<u4"), list(row["words"])
        ends = np.cumsum(row["sizes"])
        starts = ends - row["sizes"]
        add = lambda v: np.add.reduceat(v[codes], starts)
        held = values[values["keys"].notna()]
        places = Places(np.concatenate([unpacked(keys) for keys in held["keys"]]))
        scores = np.concatenate([np.frombuffer(s, "<f4") for s in held["scores"]])
        texts = (b" ".join([words[c] for c in codes[a:b].tolist()]) for a, b in zip(starts, ends))
        score = np.zeros(len(ends))
        for keys, owner in byte_contexts(texts):
            score += np.bincount(owner, scores[places.find(keys)], len(ends))
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], dtype="Int64"), "learn": row["learn"], "n_tokens": row["sizes"],
            "n_known": add((n > 0).astype(np.int64)), "train_tokens": total, "base_score": add(plain), "score": score})

    none = F.lit(None)
    values = words.select(F.col("chunk").alias("of_chunk"), "code", "n", none.cast("binary").alias("keys"), none.cast(
        "binary").alias("scores")).union(contexts.select("chunk", none.cast("int"), none.cast("long"), "keys", "scores"))
    return chunks.select("chunk", "doc_ids", "learn", "sizes", "codes", "words").groupBy("chunk").cogroup(
        values.groupBy("of_chunk")).applyInPandas(add_up, "doc_id long, learn boolean, n_tokens long, n_known long, "
                                                         "train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of all ``documents``, learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(True))
    return score_texts(docs.withColumn("learn", learn)).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
