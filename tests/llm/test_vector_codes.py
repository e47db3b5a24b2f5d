"""Vector codes against plain k-means rounds on Python integers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from runout.llm.vector_codes import BallTree, compress_vectors, squared_distances

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // parts
    cut = lambda v, k: v[k * width:(k + 1) * width]
    books = [[cut(v, k) for _, _, v in kept[:entries]] for k in range(parts)]
    apart = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    nearest = lambda v, k: min(range(len(books[k])), key=lambda e: (apart(cut(v, k), books[k][e]), e))
    for _ in range(rounds):
        new = [list(b) for b in books]
        for k in range(parts):
            own = defaultdict(list)
            for _, _, v in kept:
                own[nearest(v, k)].append(cut(v, k))
            for e, members in own.items():
                new[k][e] = [sum(c) // len(members) for c in zip(*members)]
        books = new
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = [(i, label, [nearest(v, k) for k in range(parts)], v) for i, label, v in kept]
    errors = [sum(apart(cut(v, k), books[k][c]) for k, c in enumerate(code)) for _, _, code, v in codes]
    by_label = defaultdict(int)
    for (_, label, _, _), e in zip(codes, errors):
        by_label[label] += e
    return [(i, "".join(f"{c:02x}" for c in code), e, by_label[label], digest)
            for (i, label, code, _), e in zip(codes, errors)]


def test_matches_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 1, 2]), [round(rng.gauss(i % 5, 0.3), 2) for _ in range(8)]) for i in range(400)]
    rows += [(1000 + i, 1, rows[3][2]) for i in range(200)]
    rows += [(-5, 1, None), (-4, 1, [1.0, None] * 4), (-3, 1, [float("nan")] * 8), (-2, 1, [float("-inf")] * 8), (-1, 1, [])]
    # As floats of the table, not of Python.
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = compress_vectors(table, entries=20, rounds=3)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows, 4, 20, 3)


def test_trees_assign_every_point_to_its_nearest_entry():
    rng = np.random.default_rng(3)
    points = np.round(np.concatenate([rng.normal(c, 3, (1500, 4)) for c in (0, 40, 90)] + [np.full((900, 4), 7.0)]))
    entries = np.round(rng.normal(45, 40, (30, 4)))
    entries[7] = entries[3]
    tree = BallTree.build(points)
    expected = squared_distances(points, entries).argmin(axis=1)
    assert (tree.nearest(points, entries) == expected).all()
    sums, counts = tree.totals(points, entries)
    assert (counts == np.bincount(expected, minlength=30)).all()
    assert all((sums[e] == points[expected == e].sum(axis=0)).all() for e in range(30))
    owned = sum(len(balls) for balls, _, _ in tree.assign(points, entries))
    assert owned > 0


def test_empty_table(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
