"""Context-tree weighting over the bytes of running text.

A byte is eight binary choices.  Each is predicted after the 0 to DEPTH bytes before it by
Krichevsky-Trofimov estimates, mixed over all depths with the weights that their code lengths earn.

A byte and its context form one number, the nearest byte first, so that numbers in order keep contexts
with the same nearest bytes together.  What follows is vectorised over such numbers and their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

DEPTH = 6
"""Bytes of context of the deepest nodes; seven is the most that a number holds beside the byte itself."""
BRANCH = 2
"""Nearest bytes that name a branch of the tree.  Above the branches lie 257 contexts at most."""
BEFORE = b"\n" * DEPTH
"""What stands before each text."""
PIECE = 500_000
"""Bytes turned into numbers at once."""
MIX = np.uint64(0x9E3779B97F4A7C15)
"""An odd number near 2^64 divided by the golden ratio: products with it spread keys over a table."""


def byte_contexts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of ``texts`` with its context as a number, and the index of its text, in pieces of limited size."""
    def numbered(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        sizes = np.array([len(p) for p in parts])
        own = np.ones(len(data), bool)
        own[(np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)] = False
        keys = data[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            keys |= data[DEPTH - back:len(data) - back] << np.uint64(8 * (DEPTH - back + 1))
        return keys[own[DEPTH:]], np.repeat(owners, sizes - DEPTH)

    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        padded = BEFORE + text
        for start in range(0, len(text), PIECE):
            parts.append(padded[start:start + PIECE + DEPTH])
            owners.append(i)
            size += len(parts[-1])
            if size >= PIECE:
                yield numbered(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield numbered(parts, owners)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with how often it occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


class Places:
    """Finds the places of keys in an array that holds them all: a hash table, as a search by halves waits for memory."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, max(4, int(len(keys)).bit_length() + 1)
        self.table = np.full(1 << self.bits, -1, np.int32)
        left, step = np.arange(len(keys), dtype=np.int32), 0
        while len(left):
            slot = self._slots(keys[left], step)
            free = self.table[slot] < 0
            self.table[slot[free]] = left[free]
            left, step = left[self.table[slot] != left], step + 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        mixed = (keys * MIX >> np.uint64(64 - self.bits)).astype(np.int64)
        return mixed + step & (1 << self.bits) - 1

    def find(self, asked: np.ndarray) -> np.ndarray:
        found = self.table[self._slots(asked, 0)]
        left, step = np.flatnonzero(self.keys[found] != asked), 1
        while len(left):
            found[left] = self.table[self._slots(asked[left], step)]
            left, step = left[self.keys[found[left]] != asked[left]], step + 1
        return found


class Counter:
    """Sums of counts per key over many additions, in memory that follows the number of distinct keys."""

    def __init__(self) -> None:
        self.parts, self.size, self.distinct = [], 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 1.25 * self.distinct + PIECE:
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) != 1 or self.size != self.distinct:
            keys = np.concatenate([k for k, _ in self.parts]) if self.parts else np.empty(0, np.uint64)
            counts = np.concatenate([c for _, c in self.parts]) if self.parts else np.empty(0, np.int64)
            self.parts = [added_up(keys, counts)]
            self.size = self.distinct = len(self.parts[0][0])
        return self.parts[0]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, to ten digits."""
    y = x + 6.0
    r = 1 / y
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + r / 12 * (1 - r * r / 30 * (1 - r * r * 2 / 7))
    return series - np.log(x) - np.log(x + 1) - np.log(x + 2) - np.log(x + 3) - np.log(x + 4) - np.log(x + 5)


SMALL = 4096
AFTER = {shift: log_gamma(np.arange(SMALL) + shift) for shift in (0.5, 1.0)}
"""Logs of the gamma function for small counts, which most nodes have."""


def log_gamma_after(count: np.ndarray, shift: float) -> np.ndarray:
    """``log_gamma(count + shift)`` for whole counts."""
    out = AFTER[shift][np.minimum(count, SMALL - 1)]
    large = count >= SMALL
    out[large] = log_gamma(count[large] + shift)
    return out


def code_length(seen: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of ``seen`` bits of which so many are ones."""
    return log_gamma_after(seen - ones, 0.5) + log_gamma_after(ones, 0.5) - log_gamma_after(seen, 1.0) - np.log(np.pi)


def mixed(alone: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node that mixes its own estimate with those of longer contexts, and its own estimate's weight."""
    return np.logaddexp(alone, deeper) - np.log(2), 0.5 + 0.5 * np.tanh(0.5 * (alone - deeper))


class Nodes:
    """The nodes of one depth at which ``bits`` bits of the byte are known, for ``keys`` in order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bits: int):
        known = keys >> np.uint64(8 - bits)
        first = np.r_[True, known[1:] != known[:-1]]
        self.start, self.of = np.flatnonzero(first), np.cumsum(first) - 1
        self.bit = (keys >> np.uint64(7 - bits) & np.uint64(1)).astype(bool)
        self.seen = np.add.reduceat(counts, self.start)
        self.ones = np.add.reduceat(counts * self.bit, self.start)
        self.id = (known[self.start] & np.uint64((1 << bits) - 1)).astype(np.int64) + (1 << bits)
        """Place of the node among the 255 choices that make up a byte."""
        self.log = code_length(self.seen, self.ones)
        self.weight = np.ones(len(self.start))


class Branches:
    """All nodes of whole branches, those of contexts that end in the same BRANCH bytes, from the counts of their keys in order.

    Keys counted zero times are asked for but not learnt from: their nodes leave all predictions as they are.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.counts, self.shorter = [(keys, counts)], []
        for _ in range(BRANCH, DEPTH):
            keys, back = np.unique(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
            counts = np.bincount(back, counts).astype(np.int64)
            self.counts.append((keys, counts))
            self.shorter.append(back)
        self.nearest = (keys >> np.uint64(8 * BRANCH)).astype(np.int64)

    def _levels(self, bits: int) -> list[Nodes]:
        """The nodes at which so many bits are known, the longest contexts first.  Those of other bits never meet them."""
        levels = [Nodes(*self.counts[0], bits)]
        for (keys, counts), back in zip(self.counts[1:], self.shorter):
            own, longer = Nodes(keys, counts, bits), levels[-1]
            own.log, own.weight = mixed(own.log, np.bincount(own.of[back[longer.start]], longer.log, len(own.start)))
            levels.append(own)
        return levels

    def summary(self) -> np.ndarray:
        """Per nearest byte and each of the 255 choices: how often it was seen, how often it was one, its log probability."""
        out = np.zeros((3, 1 << 16))
        for bits in range(8):
            nodes = self._levels(bits)[-1]
            for row, values in zip(out, (nodes.seen, nodes.ones, nodes.log)):
                row += np.bincount(self.nearest[nodes.start] << 8 | nodes.id, values, 1 << 16)
        return out.reshape(3, 256, 256).transpose(1, 0, 2)

    def log10(self, top: np.ndarray) -> np.ndarray:
        """Log10 probability of the byte of each key, given the predictions ``top`` after the nearest byte alone."""
        total = np.zeros(len(self.counts[0][0]))
        for bits in range(8):
            levels = self._levels(bits)
            nodes = levels.pop()
            state = predictions(top[self.nearest[nodes.start], :, nodes.id].T, nodes.seen, nodes.ones, nodes.weight)
            for back in reversed(self.shorter):
                parent, nodes = nodes, levels.pop()
                state = predictions(state[:, parent.of[back[nodes.start]]], nodes.seen, nodes.ones, nodes.weight)
            one = state[0][nodes.of]
            total += np.log10(np.where(nodes.bit, one, 1 - one))
        return total


def predictions(parent: np.ndarray, seen: np.ndarray, ones: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Chance of a one if no longer context was seen; else the part of it that is settled, and the share left to longer contexts.

    A context never seen says nothing: its ``parent`` speaks for it.
    """
    chance, settled, left = parent
    own = (ones + 0.5) / (seen + 1)
    return np.where(seen > 0, (settled + left * own, settled + left * weight * own, left * (1 - weight)),
                    (chance, settled, left))


def top_predictions(sums: np.ndarray) -> np.ndarray:
    """Predictions after each single byte, from the ``sums`` (byte, 3, 256) of the summaries of its branches."""
    seen, ones, deeper = sums[:, 0].astype(np.int64), sums[:, 1].astype(np.int64), sums[:, 2]
    log, weight = mixed(code_length(seen, ones), deeper)
    all_seen, all_ones = seen.sum(0), ones.sum(0)
    _, root_weight = mixed(code_length(all_seen, all_ones), log.sum(0))
    start = np.stack([np.full(256, 0.5), np.zeros(256), np.ones(256)])
    root = predictions(start, all_seen, all_ones, root_weight)
    return np.stack([predictions(root, *own) for own in zip(seen, ones, weight)])
