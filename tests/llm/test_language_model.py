"""The context tree against a direct recursion, and scores against plain counts."""

from collections import Counter, defaultdict
from math import isclose, lgamma, log, log10, pi

import numpy as np
import pytest

from runout.llm import context_tree as ct
from runout.llm import language_model as lm


def direct_log10(taught, text):
    """Context-tree weighting by recursion over contexts as byte strings."""
    seen = defaultdict(lambda: [0, 0])

    def nodes(t):
        padded = ct.BEFORE + t
        for i, byte in enumerate(t):
            for k in range(7, -1, -1):
                yield padded[i:i + ct.DEPTH], (256 + byte) >> (k + 1), byte >> k & 1

    for t in taught:
        for context, node, bit in nodes(t):
            for depth in range(ct.DEPTH + 1):
                seen[context[ct.DEPTH - depth:], node][bit] += 1
    below = defaultdict(list)
    for context, node in list(seen):
        if context:
            below[context[1:], node].append(context)

    def alone(key):
        a, b = seen[key]
        return lgamma(a + .5) + lgamma(b + .5) - lgamma(a + b + 1) - log(pi)

    def mixed(context, node):
        if len(context) == ct.DEPTH:
            return alone((context, node))
        deeper = sum(mixed(c, node) for c in below[context, node])
        return np.logaddexp(alone((context, node)), deeper) - log(2)

    total = 0.0
    for context, node, bit in nodes(text):
        one = 0.5
        for depth in range(ct.DEPTH, -1, -1):
            own = context[ct.DEPTH - depth:]
            if (own, node) not in seen:
                continue
            a, b = seen[own, node]
            kt = (b + .5) / (a + b + 1)
            longer = context[ct.DEPTH - depth - 1:] if depth < ct.DEPTH else None
            if longer is None or (longer, node) not in seen:
                one = kt
            else:
                deeper = sum(mixed(c, node) for c in below[own, node])
                w = 1 / (1 + np.exp(deeper - alone((own, node))))
                one = w * kt + (1 - w) * one
        total += log10(one if bit else 1 - one)
    return total


def tokens(text):
    return (text or "").encode().lower().split() + [lm.END]


@pytest.mark.parametrize("chunk_tokens", [7, 5_000_000])
def test_scores_of_documents(spark, monkeypatch, chunk_tokens):
    monkeypatch.setattr(lm, "CHUNK_TOKENS", chunk_tokens)
    texts = ["The cat sat", "the CAT ran\x0b home", None, "", "the dog Été the", "the cat sat", "new: 猫"] * 3
    learn = [i % 4 != 0 for i in range(len(texts))]
    rows = [(i if i != 5 else None, t, own, 1.0) for i, (t, own) in enumerate(zip(texts, learn))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    taught = [t for t, own in zip(texts, learn) if own]
    counts = Counter(w for t in taught for w in tokens(t))
    total = counts.total()
    got = {r["doc_id"]: r for r in lm.score_texts(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, words = got[i if i != 5 else None], tokens(text)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert isclose(r["base_score"], sum(log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in words))
        if i < 7:
            assert isclose(r["score"], direct_log10([b" ".join(tokens(t)) for t in taught], b" ".join(words)), rel_tol=1e-5)


def test_tables_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "ab", False), (2, None, None)], "doc_id long, text string, learn boolean")
    assert lm.score_texts(docs.limit(0)).count() == 0
    got = {r["doc_id"]: r["score"] for r in lm.score_texts(docs).collect()}
    assert isclose(got[1], 4 * 8 * log10(.5), rel_tol=1e-6) and isclose(got[2], 8 * log10(.5), rel_tol=1e-6)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    texts = [b"abc" * 40, b"", b"x", b"hello there " * 9]
    whole = [np.concatenate(part) for part in zip(*ct.byte_contexts(texts))]
    monkeypatch.setattr(ct, "PIECE", 17)
    pieces = [np.concatenate(part) for part in zip(*ct.byte_contexts(texts))]
    assert all((a == b).all() for a, b in zip(whole, pieces)) and len(whole[0]) == sum(map(len, texts))
    keys, counts = ct.counted(whole[0])
    counter = ct.Counter()
    for part in np.array_split(whole[0], 9):
        counter.add(*ct.counted(part))
    assert all((a == b).all() for a, b in zip(counter.sums(), (keys, counts)))
    assert (keys[ct.Places(keys).find(whole[0])] == whole[0]).all()
