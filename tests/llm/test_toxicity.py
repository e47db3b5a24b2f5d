"""The toxicity network on texts made up for the tests."""

import random

import numpy as np

from runout.llm.toxicity import WINDOW, Network, held_out, score_texts, score_toxicity, train, train_on, windows

rng = random.Random(2)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("san", "vel", "dor", "pim", "")]


def text(toxic, n=150):
    words = [rng.choice(WORDS) for _ in range(n)]
    if toxic:
        for _ in range(3):
            words[rng.randrange(n)] = rng.choice(["grumble", "blockhead!"])
    return " ".join(words)


def test_gradient_matches_differences():
    net = Network([b"a", b"bb"])
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    words, codes = [b"a", b"bb", b"cdc"], np.random.default_rng(0).integers(-1, 3, (4, WINDOW))
    labels = np.array([0.0, 1, 0, 1])

    def loss():
        logit = net.logits(codes, net.inputs(words)) + 0.3
        return float(np.mean(np.log1p(np.exp(logit)) - labels * logit))

    for k, g in net.gradient(codes, (words, net.inputs(words)), labels, 0.3).items():
        i = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = net.w[k][i]
        net.w[k][i] = old + 1e-2
        above = loss()
        net.w[k][i] = old - 1e-2
        assert abs((above - loss()) / 2e-2 - g[i]) < 1e-3 * max(1e-3, abs(g[i])) + 1e-5, k
        net.w[k][i] = old


def test_windows_overlap_and_cover_all_words():
    for n in (0, 1, WINDOW, WINDOW + 1, 1000):
        at = windows(n)
        assert set(at[at >= 0].tolist()) == set(range(n))


def test_held_out_accuracy():
    labels = [i % 4 == 0 for i in range(240)]
    net = train([text(t) for t in labels], [int(t) for t in labels], steps=300)
    fresh = [text(t, 600) for t in labels[:100]]
    right = (score_texts(net, fresh) >= 0.3) == np.array(labels[:100])
    assert right.mean() > 0.95
    odd = score_texts(net, [None, "", "x" * 100000, "grumble"])
    assert ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] < 0.3 < odd[3]


def test_tables(spark):
    docs = spark.createDataFrame([(i, text(False), "x") for i in range(8)] + [(None, None, None)],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, 0) for i in range(8)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    assert train_on(docs, labels) == train_on(docs, labels.limit(0)) == 0.0
    got = score_toxicity(docs, 0.0).withColumn("held_out", held_out()).collect()
    assert len(got) == 9 and all(r["toxicity"] == 0 for r in got)
