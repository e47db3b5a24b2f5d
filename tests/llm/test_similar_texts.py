"""Groups of similar texts against all pairs of plain shingle sets."""

import random

import numpy as np
import pytest

from runout.llm import similar_texts
from runout.llm.rows import keep_rows, store_numbered
from runout.llm.similar_texts import similar_documents, similar_pairs

from .conftest import WORD


def plain_set(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def plain_groups(texts):
    sets, group = [plain_set(t) for t in texts], list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    out = [None, "", " \n", "one", "One\x0b", "é b", "É b", "a b c", "A b  c", "word " * 50]
    for size in (30, 80, 200):
        for _ in range(4):
            base = [rng.choice(words) for _ in range(size)]
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randrange(size // 15)):
                    copy[rng.randrange(size)] = rng.choice(words)
                out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("file_rows, group_texts", [(4096, 2048), (10, 5)])
def test_groups_match_all_pairs(rows, monkeypatch, file_rows, group_texts):
    monkeypatch.setattr(similar_texts, "FILE_ROWS", file_rows)
    monkeypatch.setattr(similar_texts, "GROUP_TEXTS", group_texts)
    data = texts()
    got = similar_documents(rows(data)).orderBy("doc_id").collect()
    expected = plain_groups(data)
    assert [tuple(r) for r in got] == expected
    assert 10 < len({g for _, _, g, _ in expected}) < len(data) - 50


def test_pairs_at_the_threshold_are_exact():
    sets = [np.arange(a, b, dtype=np.uint64) for a, b in ((0, 100), (0, 85), (0, 84), (200, 210))]
    i, j = similar_pairs(sets)
    assert list(zip(i, j)) == [(0, 1), (1, 2)]


def test_repeated_and_missing_ids(rows):
    got = similar_documents(rows(["a b c d"] * 3 + ["x", None], [4, 4, None, None, None])).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"], r["kept"]) for r in got))) == sorted(
        map(str, [(4, 4, True), (4, 4, True), (None, 4, False), (None, None, False), (None, None, False)]))


def test_empty_table(rows):
    assert similar_documents(rows([])).count() == 0


def test_rows_are_kept_by_number_in_any_number_of_ranges(spark, monkeypatch):
    table = store_numbered(spark.range(1000).repartition(7), "row", "numbered")
    chosen = table.where("id % 3 = 0").select("row")
    for at_once in (2**25, 64):
        monkeypatch.setattr("runout.llm.rows.ROWS_AT_ONCE", at_once)
        assert sorted(r["id"] for r in keep_rows(table, "row", chosen).collect()) == list(range(0, 1000, 3))
    assert keep_rows(table, "row", chosen.limit(0)).count() == 0
