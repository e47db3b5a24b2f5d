"""Toxicity of whole texts by a small recurrent network.

Every overlapping window of a text is read in both directions by gated recurrent
units, attention picks the telling words, and the worst window gives the score.
A word enters as an embedding of its own, if the training texts had it often
enough, and as the mean embedding of its character triples.  The network is
trained with numpy on a bounded sample of labelled texts; scoring is distributed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, STRIDE = 48, 16
"""Words in a window, and from one window's start to the next: any 33 words in a row lie whole in one."""
TRAINING_TEXTS = 5000
"""Bound of the labelled sample that training reads."""
WORD_DIM, CHAR_DIM, STATES = 8, 4, 8
CHAR_ROWS = 4096
MIN_TEXTS = 3
"""Training texts a word must occur in for an embedding of its own."""
STEPS, BATCH = 900, 128
REVIEW = 100
"""Steps after which training looks again for each text's worst window."""
THRESHOLD = 0.3


def words_of(text: str | None) -> list[bytes]:
    """ASCII-lower-cased words, without punctuation around them."""
    return [w.strip(b".,;:!?\"'()") or w for w in (text or "").encode("utf-8", "replace").lower().split()]


def char_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the character table for all triples of all words, the words' first triples, and triples to leave out."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    rows = (text[:-2] * 7919 + text[1:-1] * 131 + text[2:]) % CHAR_ROWS
    return np.r_[rows, 0], starts, (starts + sizes)


def windows(n: int) -> np.ndarray:
    """Positions of the words in each window over n words; -1 after the end."""
    starts = np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < n, at, -1)


class Network:
    """Weights, the forward pass over windows of word inputs, and its gradient."""

    def __init__(self, vocabulary: list[bytes], seed: int = 11):
        rng = np.random.default_rng(seed)
        weights = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        size = WORD_DIM + CHAR_DIM
        self.vocabulary = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.w = {"word": 0.3 * rng.normal(size=(len(vocabulary) + 1, WORD_DIM)).astype(np.float32),
                  "char": 0.3 * rng.normal(size=(CHAR_ROWS, CHAR_DIM)).astype(np.float32),
                  "attend": weights(2 * STATES), "out": weights(2 * STATES), "bias": np.zeros(1, np.float32)}
        self.w["word"][0] = 0
        for way in "fb":
            self.w |= {f"in_{way}": weights(size, 3 * STATES), f"rec_{way}": weights(STATES, 3 * STATES),
                       f"off_{way}": np.zeros(3 * STATES, np.float32)}

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Input vectors of distinct words, and a last row of zeros for the space after a text's end."""
        out = np.zeros((len(words) + 1, WORD_DIM + CHAR_DIM), np.float32)
        if words:
            out[:-1, :WORD_DIM] = self.w["word"][[self.vocabulary.get(w, 0) for w in words]]
            rows, starts, between = char_rows(words)
            chars = self.w["char"][rows]
            chars[between] = 0
            out[:-1, WORD_DIM:] = np.add.reduceat(chars, starts) / np.diff(np.r_[starts, len(rows)])[:, None]
        return out

    def read(self, gates: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (steps, windows, STATES) of one direction over gate inputs (steps, windows, 3 * STATES)."""
        steps, n, _ = gates.shape
        h, out, rec = np.zeros((n, STATES), np.float32), np.empty((steps, n, STATES), np.float32), self.w[f"rec_{way}"]
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            inner = h @ rec
            gate = 0.5 + 0.5 * np.tanh(0.5 * (gates[t, :, :2 * STATES] + inner[:, :2 * STATES]))
            reset, keep = gate[:, :STATES], gate[:, STATES:]
            new = np.tanh(gates[t, :, 2 * STATES:] + reset * inner[:, 2 * STATES:])
            if trace is not None:
                trace.append((t, h, reset, keep, new, inner[:, 2 * STATES:]))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention and pooled states of windows; ``real`` marks positions that hold a word."""
        weight = np.where(real, states @ self.w["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ self.w["out"] + self.w["bias"], weight, pooled

    def logits(self, codes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Logits of windows (windows, WINDOW) of rows of ``inputs``; row -1 is the space after the end."""
        gates = {way: inputs @ self.w[f"in_{way}"] + self.w[f"off_{way}"] for way in "fb"}
        out = []
        for start in range(0, len(codes), 2048):
            part = codes[start:start + 2048].T
            states = np.concatenate([self.read(gates[way][part], way) for way in "fb"], axis=2)
            out.append(self.pool(states, part >= 0)[0])
        return np.concatenate(out)

    def gradient(self, codes: np.ndarray, vocabulary: tuple, labels: np.ndarray, shift: float) -> dict[str, np.ndarray]:
        """Gradient of the log loss over windows; ``vocabulary`` is (words, all their inputs)."""
        words, inputs = vocabulary
        part, g = codes.T, {}
        x, trace = inputs[part], {"f": [], "b": []}
        states = np.concatenate([self.read(x @ self.w[f"in_{way}"] + self.w[f"off_{way}"], way, trace[way])
                                 for way in "fb"], axis=2)
        logit, weight, pooled = self.pool(states, part >= 0)
        error = ((0.5 + 0.5 * np.tanh(0.5 * (logit + shift))) - labels).astype(np.float32) / len(labels)
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * self.w["out"]
        d_weight = np.einsum("tns,ns->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,tns->s", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.w["attend"]
        d_x = np.zeros_like(x)
        for k, way in enumerate("fb"):
            rec, d_h = self.w[f"rec_{way}"], np.zeros((len(labels), STATES), np.float32)
            d_rec, d_gates = np.zeros_like(rec), np.empty(x.shape[:2] + (3 * STATES,), np.float32)
            for t, h, reset, keep, new, inner in reversed(trace[way]):
                d_h = d_h + d_states[t, :, k * STATES:(k + 1) * STATES]
                d_new = d_h * (1 - keep) * (1 - new * new)
                d_gate = np.concatenate([d_new * inner * reset * (1 - reset), d_h * (h - new) * keep * (1 - keep)], axis=1)
                d_inner = np.concatenate([d_gate, d_new * reset], axis=1)
                d_gates[t] = np.concatenate([d_gate, d_new], axis=1)
                d_rec += h.T @ d_inner
                d_h = d_h * keep + d_inner @ rec.T
            g[f"rec_{way}"], g[f"off_{way}"] = d_rec, d_gates.sum(axis=(0, 1))
            g[f"in_{way}"] = np.einsum("tnx,tng->xg", x, d_gates, optimize=True)
            d_x += d_gates @ self.w[f"in_{way}"].T
        used, at = np.unique(part[part >= 0], return_inverse=True)
        d_word = np.zeros((len(used), x.shape[2]), np.float32)
        np.add.at(d_word, at, d_x[part >= 0])
        own = [words[i] for i in used]
        g["word"], g["char"] = np.zeros_like(self.w["word"]), np.zeros_like(self.w["char"])
        np.add.at(g["word"], [self.vocabulary.get(w, 0) for w in own], d_word[:, :WORD_DIM])
        g["word"][0] = 0
        rows, starts, between = char_rows(own)
        sizes = np.diff(np.r_[starts, len(rows)])
        each = np.repeat(d_word[:, WORD_DIM:] / sizes[:, None], sizes, axis=0)
        each[between] = 0
        np.add.at(g["char"], rows, each)
        return g


def encode(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, all windows as rows of them (-1 for none), and the text each window belongs to."""
    known: dict[bytes, int] = {}
    codes, owner = [], []
    for i, words in enumerate(texts):
        own = np.array([known.setdefault(w, len(known)) for w in words] + [-1])
        at = windows(len(words))
        codes.append(own[at])
        owner.append(np.full(len(at), i))
    return list(known), np.concatenate(codes), np.concatenate(owner)


def train(texts: list[str | None], labels: list[int], steps: int = STEPS, seed: int = 11) -> Network | float:
    """Fit a network, or return the share of label 1 where the texts hold only one label."""
    share = float(np.mean(labels)) if labels else 0.0
    if share in (0.0, 1.0):
        return share
    split = [words_of(t) for t in texts]
    seen = Counter(w for words in split for w in set(words))
    net = Network(sorted(w for w, n in seen.items() if n >= MIN_TEXTS), seed)
    words, codes, owner = encode(split)
    toxic = np.array(labels)[owner] == 1
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in net.w.items()}
    second = {k: np.zeros_like(v) for k, v in net.w.items()}
    good, bad = np.flatnonzero(~toxic), np.flatnonzero(toxic)
    target = np.repeat(np.float32([0, 1]), BATCH // 2)
    for step in range(1, steps + 1):
        if step > steps // 3 and step % REVIEW == 0:
            # A text counts by its worst window, so from here on the network learns from those.
            order = np.lexsort((-net.logits(codes, net.inputs(words)), owner))
            worst = order[np.r_[True, np.diff(owner[order]) > 0]]
            good, bad = worst[~toxic[worst]], worst[toxic[worst]]
        shift = float(np.log(len(good) / len(bad)))
        chosen = np.r_[rng.choice(good, BATCH // 2), rng.choice(bad, BATCH // 2)]
        own, small = np.unique(codes[chosen], return_inverse=True)
        used = [words[i] for i in own if i >= 0]
        small = small.reshape(BATCH, WINDOW) - (own[0] < 0)
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, d in net.gradient(small, (used, net.inputs(used)), target, shift).items():
            first[k] += 0.1 * (d - first[k])
            second[k] += 0.01 * (d * d - second[k])
            net.w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return net


def score_texts(net: Network | float, texts: list[str | None]) -> np.ndarray:
    """Score of each whole text: that of its most toxic window."""
    if isinstance(net, float):
        return np.full(len(texts), net)
    out = np.zeros(len(texts))
    for start in range(0, len(texts), 1000):
        words, codes, owner = encode([words_of(t) for t in texts[start:start + 1000]])
        np.maximum.at(out, start + owner, 1 / (1 + np.exp(-net.logits(codes, net.inputs(words)).astype(float))))
    return out


def held_out(doc_id="doc_id"):
    """The quarter of documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_TEXTS) -> Network | float:
    """Train on at most ``sample`` labelled documents outside the held-out quarter, chosen by a hash of their id."""
    toxic = labels.where("toxic IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = toxic.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def score_toxicity(docs: DataFrame, net: Network | float, into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the score (0 to 1) of each whole ``text``.

    Null and empty texts get the network's score of no words; other columns pass
    through, and one already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(score_texts(shared.value, list(batch)))

    return docs.withColumn(into, score(F.col("text")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
