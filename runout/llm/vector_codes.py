"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by rounds of assigning parts and averaging, over all rows.  Most parts
need no comparison of their own: a metric tree over each part position groups near
parts into balls that cache the sum and count of what they hold.  A ball inherits the
entries that may be nearest to something in its parent, drops those that its own
radius rules out, and goes to an entry whole once that is the only one left.

Trees are built once, a few ten thousand vectors each, and stored beside their
vectors.  A round sends one sum per tree and entry to Spark, which adds them up; only
the codebooks, whose size is a parameter, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import store

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 2**20
"""Largest scaled component: below it all distances are exact in a double."""
TREE_VECTORS = 32768
LEAF = 16
SLACK = 1e-6
"""Allowance for rounding when distances to a ball's centre are compared."""


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered points to whole-numbered entries."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point; each new anchor is the point farthest from its own and takes what is nearer to it."""
    owner = np.zeros(len(points), dtype=np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    anchors = [0]
    while len(anchors) < count:
        far = int(away.argmax())
        if away[far] == 0:
            break
        between = np.linalg.norm(points[anchors] - points[far], axis=1)
        # A point nearer to its anchor than half way to the new one stays.
        open_ = np.flatnonzero(away > between[owner] / 2 - SLACK)
        new = np.linalg.norm(points[open_] - points[far], axis=1)
        taken = open_[new < away[open_]]
        away[taken], owner[taken] = new[new < away[open_]], len(anchors)
        anchors.append(far)
    return owner


class BallTree:
    """A metric tree over points, built from the middle out.

    Arrays hold for each ball its ``sum``, ``count``, ``radius`` around the mean, the
    ``start`` of its points in ``order`` and its two ``below`` (-1 for a leaf).  The last ball holds all points.
    """

    FIELDS = ("sum", "count", "radius", "start", "below", "order")

    def __init__(self, **arrays: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        balls: list[tuple] = []
        order: list[np.ndarray] = []

        def leaf(rows: np.ndarray) -> int:
            own = points[rows]
            total = own.sum(axis=0)
            radius = float(np.linalg.norm(own - total / len(own), axis=1).max())
            balls.append((total, len(rows), radius, -1, -1, rows))
            return len(balls) - 1

        def join(a: int, b: int) -> int:
            total, count = balls[a][0] + balls[b][0], balls[a][1] + balls[b][1]
            radius = max(float(np.linalg.norm(balls[k][0] / balls[k][1] - total / count)) + balls[k][2] for k in (a, b))
            balls.append((total, count, radius, a, b, None))
            return len(balls) - 1

        def grow(rows: np.ndarray) -> int:
            owner = _anchors(points[rows], max(2, int(len(rows)**0.5))) if len(rows) > LEAF else np.zeros(len(rows), int)
            if not owner.any():
                return leaf(rows)
            by_owner = np.argsort(owner, kind="stable")
            groups = np.split(rows[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1)
            tops = [grow(g) for g in groups]
            centre = np.array([balls[t][0] / balls[t][1] for t in tops])
            radius = np.array([balls[t][2] for t in tops])
            cost = np.linalg.norm(centre[:, None] - centre, axis=2) + radius[:, None] + radius
            np.fill_diagonal(cost, np.inf)
            for _ in range(len(tops) - 1):
                a, b = divmod(int(cost.argmin()), len(tops))
                tops[a] = join(tops[a], tops[b])
                centre[a], radius[a] = balls[tops[a]][0] / balls[tops[a]][1], balls[tops[a]][2]
                cost[b], cost[:, b] = np.inf, np.inf
                alive = np.isfinite(cost[a])
                cost[a, alive] = cost[alive, a] = (np.linalg.norm(centre[alive] - centre[a], axis=1)
                                                   + radius[alive] + radius[a])
            return tops[a]

        # Points in the order of the tree's leaves, so that each ball holds one stretch of them.
        todo, start, at = [grow(np.arange(len(points)))], np.zeros(len(balls), dtype=np.int64), 0
        while todo:
            ball = todo.pop()
            start[ball] = at
            if balls[ball][3] < 0:
                order.append(balls[ball][5])
                at += balls[ball][1]
            else:
                todo += [balls[ball][4], balls[ball][3]]
        return cls(sum=np.array([b[0] for b in balls]), count=np.array([b[1] for b in balls]),
                   radius=np.array([b[2] for b in balls]), start=start,
                   below=np.array([b[3:5] for b in balls]), order=np.concatenate(order))

    def assign(self, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(balls, points, entry): balls owned whole by an entry, then points of the leaves that are not; one of the two is empty."""
        none = np.zeros(0, dtype=np.int64)
        balls = np.array([len(self.count) - 1])
        wanted = np.ones((1, len(entries)), dtype=bool)
        while len(balls):
            centre = self.sum[balls] / self.count[balls, None]
            away = np.sqrt(np.maximum(squared_distances(centre, entries), 0))
            away[~wanted] = np.inf
            wanted &= away <= (away.min(axis=1) + 2 * self.radius[balls] + SLACK)[:, None]
            owned = wanted.sum(axis=1) == 1
            yield balls[owned], none, wanted[owned].argmax(axis=1)
            leaf = ~owned & (self.below[balls, 0] < 0)
            if leaf.any():
                sizes = self.count[balls[leaf]]
                rows = np.repeat(self.start[balls[leaf]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows = self.order[rows]
                exact = squared_distances(points[rows], entries)
                exact[~np.repeat(wanted[leaf], sizes, axis=0)] = np.inf
                yield none, rows, exact.argmin(axis=1)
            inner = ~owned & ~leaf
            balls = self.below[balls[inner]].ravel()
            wanted = np.repeat(wanted[inner], 2, axis=0)

    def totals(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and count of the points nearest to each entry."""
        sums, counts = np.zeros(entries.shape), np.zeros(len(entries), dtype=np.int64)
        for balls, rows, entry in self.assign(points, entries):
            np.add.at(sums, entry, self.sum[balls] if len(balls) else points[rows])
            np.add.at(counts, entry, self.count[balls] if len(balls) else 1)
        return sums, counts

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of each point."""
        found = np.zeros(len(points), dtype=np.int64)
        for balls, rows, entry in self.assign(points, entries):
            for ball, own in zip(balls, entry):
                found[self.order[self.start[ball]:self.start[ball] + self.count[ball]]] = own
            found[rows] = entry[:len(rows)]
        return found


def part_bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each part of a vector starts and ends; equal parts if the width allows."""
    return [(width * k // parts, width * (k + 1) // parts) for k in range(parts)]


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, not empty, and finite in every component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def build_trees(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """``vectors`` (vec_id, label, vector) dealt into blocks with a tree per part: one row per block."""
    bounds = part_bounds(width, parts)
    kept = {"ids": pa.list_(pa.int64()), "points": pa.binary()} | {f: pa.list_(pa.binary()) for f in BallTree.FIELDS}

    def block(rows: pa.Table) -> pa.RecordBatch:
        points = np.floor(rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
        if np.abs(points).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} are not supported")
        points = points.reshape(-1, width)
        trees = [BallTree.build(points[:, a:b]) for a, b in bounds]
        label = rows["label"].combine_chunks()
        arrays = [pa.array([rows["vec_id"].to_pylist()], kept["ids"]), pa.array([points.astype("<i4").tobytes()])]
        arrays += [pa.array([[getattr(t, f).tobytes() for t in trees]], kept[f]) for f in BallTree.FIELDS]
        arrays.append(pa.ListArray.from_arrays(pa.array([0, len(label)], pa.int32()), label))
        return pa.RecordBatch.from_arrays(arrays, [*kept, "labels"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                n += batch.num_rows
            if n >= TREE_VECTORS:
                yield block(pa.Table.from_batches(waiting))
                waiting, n = [], 0
        if n:
            yield block(pa.Table.from_batches(waiting))

    schema = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("points", T.BinaryType())]
                          + [T.StructField(f, T.ArrayType(T.BinaryType())) for f in BallTree.FIELDS]
                          + [T.StructField("labels", T.ArrayType(vectors.schema["label"].dataType))])
    return vectors.mapInArrow(build, schema)


def _read_block(row: dict, bounds: list[tuple[int, int]]) -> Iterator[tuple[BallTree, np.ndarray]]:
    """The trees of a stored block with their points."""
    points = np.frombuffer(row["points"], dtype="<i4").reshape(-1, bounds[-1][1]).astype(float)
    for k, (a, b) in enumerate(bounds):
        read = {f: np.frombuffer(row[f][k], dtype=float if f in ("sum", "radius") else np.int64) for f in BallTree.FIELDS}
        read["sum"], read["below"] = read["sum"].reshape(-1, b - a), read["below"].reshape(-1, 2)
        yield BallTree(**read), points[:, a:b]


def average(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry moved to the rounded-down mean of its parts; unused ones stay."""
    bounds = part_bounds(sum(c.shape[1] for c in codebooks), len(codebooks))
    widest = max(c.shape[1] for c in codebooks)
    names = [f"s{d}" for d in range(widest)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for k, (tree, points) in enumerate(_read_block(row, bounds)):
                    sums, counts = tree.totals(points, codebooks[k])
                    used = np.flatnonzero(counts)
                    wide = np.zeros((len(used), widest), dtype=np.int64)
                    wide[:, :sums.shape[1]] = sums[used]
                    yield pa.RecordBatch.from_pydict({"part": np.full(len(used), k), "entry": used, "n": counts[used]}
                                                     | {c: wide[:, d] for d, c in enumerate(names)})

    totals = blocks.drop("ids", "labels").mapInArrow(add, ", ".join(f"{c} long" for c in ["part", "entry", "n", *names]))
    moved = [c.copy() for c in codebooks]
    for part, entry, n, *sums in totals.groupBy("part", "entry").agg(*(F.sum(c) for c in ["n", *names])).collect():
        moved[part][entry] = [s // n for s in sums[:moved[part].shape[1]]]
    return moved


def encode(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Each vector's nearest entries as hex digits, and the squared distance to them."""
    bounds = part_bounds(sum(c.shape[1] for c in codebooks), len(codebooks))
    digits = len(f"{max(map(len, codebooks)) - 1:x}")
    digits += digits % 2

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids", "labels"]).to_pylist()):
                codes, error = [], 0
                for entries, (tree, points) in zip(codebooks, _read_block(row, bounds)):
                    own = tree.nearest(points, entries)
                    codes.append(own)
                    error = error + ((points - entries[own])**2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["labels"][i].values,
                     pa.array(["".join(f"{c:0{digits}x}" for c in own) for own in zip(*codes)]),
                     pa.array(error.astype(np.int64))], ["vec_id", "label", "code", "error"])

    schema = T.StructType([T.StructField("vec_id", T.LongType()),
                           T.StructField("label", blocks.schema["labels"].dataType.elementType),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(code, schema)


def compress_vectors(table: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """Codes of ``parts`` entries for the vectors of ``table`` (vec_id, label and the named column).

    Components count as whole steps of 1/1024, rounded down.  Codebooks start from the vectors with the
    smallest vec_ids and are fitted on all rows; of equally near entries the first is taken.

    Rows whose vector is null, empty, or holds null or non-finite components are left out, as are
    vectors of another length than the one with the smallest vec_id.  Repeated rows count each;
    null ids come last; other columns are ignored; an empty table gives no codes.

    Returns ``vec_id, code`` (hex digits, two for up to 256 entries), ``error`` (squared
    distance in squared steps), ``label_error`` (its sum over rows of equal label, null being one) and
    ``codebooks_sha256`` (digest of all entries' components, comma-joined).
    """
    whole = whole_vectors(table.select(F.col("vec_id").cast("long"), "label", F.col(vector).alias("vector")), "vector")
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else parts
    start = np.floor(np.array([r["vector"] for r in first if len(r["vector"]) == width], dtype=float) * SCALE)
    codebooks = [start.reshape(-1, width)[:, a:b] for a, b in part_bounds(width, parts)]
    blocks = store(build_trees(whole.where(F.size("vector") == width), width, parts), "vector-trees")
    for _ in range(rounds if first else 0):
        codebooks = average(blocks, codebooks)
    digest = hashlib.sha256(",".join(str(int(x)) for c in codebooks for x in c.ravel()).encode()).hexdigest()
    coded = store(encode(blocks, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
