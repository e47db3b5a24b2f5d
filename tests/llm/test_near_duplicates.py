"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import xxhash

from runout.llm.near_duplicates import keep_first, near_duplicates, simhash

from .conftest import WORD


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    out = [None, "", " \n", "one", "One\x0b", "é\x1ca b", "Éa b"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(400)] = rng.choice(words)
            out.append(" ".join(copy))
    return out


def test_fingerprint_and_groups_match_all_pairs(rows):
    data = texts()
    prints = [plain_fingerprint(t) for t in data]
    assert [simhash(t) for t in data] == prints
    group = list(range(len(data)))
    for _ in data:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates(rows(data)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == group
    assert len(set(group)) < len(data) - 20


def test_large_files_are_compared_in_full():
    import numpy as np

    from runout.llm.near_duplicates import _pairs

    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**64, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 3), dtype=np.uint64)
    fp = np.unique(centre ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    i, j = _pairs(np.zeros(len(fp), int), fp, 3)
    near = np.bitwise_count(fp[:, None] ^ fp) <= 3
    assert {(min(a, b), max(a, b)) for a, b in zip(i.tolist(), j.tolist())} == \
        {(a, b) for a, b in np.argwhere(near).tolist() if a < b}


def test_keep_first_keeps_one_row_of_each_group(rows):
    got = keep_first(rows(["a b c d", "A b c d", "a b c d", "other words entirely here", "x", "x", "y", None],
                          [5, 3, 3, 9, None, None, 3, 1]))
    assert got.columns == ["doc_id", "text"]
    assert sorted(((r["doc_id"], (r["text"] or "").lower()) for r in got.collect()), key=str) == sorted(
        [(3, "a b c d"), (9, "other words entirely here"), (None, "x"), (3, "y"), (1, "")], key=str)


def test_empty_table(rows):
    assert near_duplicates(rows([])).count() == 0
