"""Benchmark passages against every window compared in plain Python."""

import random

from runout.llm.decontamination import BenchmarkIndex, drop_contaminated, find_benchmark_text

rng = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(400)]
say = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
ITEMS = [say(n) for n in (6, 15, 15, 40, 57)]


def best_similarity(doc, item):
    grams = lambda words: [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    a, b = grams(item), grams(doc)
    size, out = min(len(a), len(b)), 0.0
    for s in range(len(b) - size + 1):
        shared, rest = 0, b[s:s + size]
        for g in a:
            if g in rest:
                rest.remove(g)
                shared += 1
        out = max(out, shared / (len(a) + size - shared))
    return out


def test_all_similar_windows_are_found():
    docs = []
    for item in ITEMS:
        for changes in (0, 0, 1, 1, 2):
            copy = list(item)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new"
            docs.append(say(rng.randrange(60)) + copy + say(rng.randrange(60)))
    docs += [ITEMS[3][:37], ITEMS[3][:20], ITEMS[4] * 3, say(3000), []]
    index = BenchmarkIndex([(i, " ".join(t)) for i, t in enumerate(ITEMS)] + [(9, "in no document"), (10, None)])
    for doc in docs:
        found = {i: sim for i, _, _, sim in index.search(" ".join(doc).upper().replace("W7 ", "W7, "))}
        expected = {i: s for i, item in enumerate(ITEMS) if (s := best_similarity(doc, item)) >= 0.8}
        assert found.keys() == expected.keys()
        assert all(abs(found[i] - s) < 1e-9 for i, s in expected.items())


def test_short_items_are_found_word_for_word():
    index = BenchmarkIndex([(1, "What is four?"), (2, "what is FOUR"), (3, "四加四等于几？"), (4, " . "), (5, "one two three four")])
    assert index.search("so what is, four what is four") == [(1, 1, 3, 1.0), (2, 1, 3, 1.0)]
    assert index.search("四加四等于几？ one two three five") == [(3, 0, 1, 1.0)]
    assert index.search("what is") == index.search(None) == []


def test_columns_and_odd_rows(spark):
    item = " ".join(ITEMS[1])
    docs = spark.createDataFrame([(1, f"a {item} b", "x"), (2, None, "y"), (None, item, "z"), (3, "", "_")],
                                 "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (None, None)], "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in find_benchmark_text(docs, benchmark).collect()}
    assert [(r["item_id"], r["first_word"], r["n_words"]) for r in got[1]] == [(5, 1, 15)]
    assert not got[2] and not got[3] and len(got[None]) == 1
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_benchmark_text(docs.limit(0), benchmark).count() == 0
