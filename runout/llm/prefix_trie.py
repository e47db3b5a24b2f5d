"""Which openings conversations share, as a trie of their first turns.

A serving or training job that keeps the state of a shared opening computes it once.
The trie says where that pays: every distinct sequence of first turns is a node, named
by a digest of all turns up to it.

1. Each conversation becomes the path of its digests, from the textless root on.
2. A worker takes some conversations as a shard: it gives each distinct digest a slot by
   a minimal perfect hash, scatters counts into flat arrays, and adds them up through the
   array of parent slots, deepest nodes first.
3. Shards pass on one row per node, and Spark adds these up.  No node's conversations
   ever meet in one task, however many share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store

NODE_BYTES = 16
ROOT = bytes(NODE_BYTES)
NO_CONVERSATION = np.iinfo(np.int64).max
MIXER = 0xD6E8FEB86659FD93
SPARE_PLACES = 2
"""Places per key on each level of the perfect hash."""


class SlotTable:
    """A minimal perfect hash: n distinct 16-byte keys, as rows of two numbers, onto slots 0 to n - 1.

    Keys alone in their place on the first level get the next slots; the others try
    the next level.  Each slot keeps its key, so a foreign key is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.empty_like(keys)
        self.levels: list[np.ndarray] = []
        rest, used = keys, 0
        while len(rest):
            place = self._places(rest, len(self.levels), SPARE_PLACES * len(rest))
            alone = np.bincount(place, minlength=SPARE_PLACES * len(rest)) == 1
            slots = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slots)
            own = slots[place]
            self.keys[own[own >= 0]] = rest[own >= 0]
            used += int(alone.sum())
            rest = rest[own < 0]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))
        # Keys that agree in their low bits must part too, or some levels would never end.
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(MIXER)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of ``keys``, -1 for a key that is not in the table."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            own = slots[self._places(keys[open_], level, len(slots))]
            found[open_[own >= 0]] = own[own >= 0]
            open_ = open_[own < 0]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(axis=1)
        return np.where(known, found, -1)


class Shard:
    """The trie of some conversations in flat arrays, a slot per node."""

    def __init__(self, paths: list[bytes]):
        keys = np.frombuffer(b"".join(paths), dtype="<u8").reshape(-1, 2)
        nodes = np.array([len(p) // NODE_BYTES for p in paths])
        self.last = np.cumsum(nodes) - 1
        self.row_depth = np.arange(len(keys)) - np.repeat(self.last - nodes + 1, nodes)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        new = np.r_[True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1)]
        self.table = SlotTable(keys[order[new]])
        self.slot = self.table.find(keys)
        self.size = len(self.table.keys)
        below = np.flatnonzero(self.row_depth)
        self.parent = np.full(self.size, -1)
        self.parent[self.slot[below]] = self.slot[below - 1]
        if (self.parent[self.slot[below]] != self.slot[below - 1]).any():
            raise ValueError("two different openings have the same digest")
        self.depth = np.zeros(self.size, dtype=np.int64)
        self.depth[self.slot] = self.row_depth
        by_depth = np.argsort(-self.depth, kind="stable")
        cuts = np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        self.levels = np.split(by_depth, cuts)[:-1]

    def rise(self, values: np.ndarray, join: np.ufunc = np.add) -> np.ndarray:
        """``values`` joined over each node's subtree, in place."""
        for level in self.levels:
            join.at(values, self.parent[level], values[level])
        return values

    def columns(self, **values: np.ndarray) -> pa.RecordBatch:
        """A row per node: its digest as two numbers, and ``values``."""
        halves = self.table.keys.view(np.int64)
        return pa.RecordBatch.from_pydict({"hi": halves[:, 0], "lo": halves[:, 1], **values})


def paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Conversations as (conv_id, path, sizes): digests of their openings, root first, and the bytes of each text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    content = F.unhex(F.substring(F.sha2(said, 256), 1, 2 * NODE_BYTES))
    rows = turns.select("conv_id", F.struct(
        "turn", content.alias("content"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("said"))
    chats = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("said")).select(
        F.col("conv_id").cast("long"), F.col("said.content").alias("contents"), F.col("said.size").alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for contents in batch["contents"].to_pylist():
                path = [ROOT]
                for content in contents:
                    path.append(hashlib.sha256(path[-1] + content).digest()[:NODE_BYTES])
                out.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(out, pa.binary()), batch["sizes"]],
                                             ["conv_id", "path", "sizes"])

    return chats.mapInArrow(chain, "conv_id long, path binary, sizes array<long>")


def count_members(chats: DataFrame) -> DataFrame:
    """A row per node: conversations through it and ending at it, the smallest of them, depth and parent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = Shard(batch["path"].to_pylist())
            ends = np.bincount(shard.slot[shard.last], minlength=shard.size)
            first = np.full(shard.size, NO_CONVERSATION)
            np.minimum.at(first, shard.slot[shard.last], batch["conv_id"].to_numpy())
            halves = shard.table.keys.view(np.int64)[shard.parent]
            yield shard.columns(parent_hi=halves[:, 0], parent_lo=halves[:, 1], depth=shard.depth, n_ends=ends,
                                n_convs=shard.rise(ends.copy()), conv_id=shard.rise(first, np.minimum))

    counted = chats.select("conv_id", "path").mapInArrow(
        count, "hi long, lo long, parent_hi long, parent_lo long, depth long, n_ends long, n_convs long, conv_id long")
    return counted.groupBy("hi", "lo").agg(
        F.max("parent_hi").alias("parent_hi"), F.max("parent_lo").alias("parent_lo"), F.max("depth").alias("depth"),
        F.sum("n_ends").alias("n_ends"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def sum_subtrees(chats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: its children, and the childless nodes and saved bytes of its subtree.

    Each node is counted by one conversation, the smallest through it.  Those that a
    conversation counts are the end of its path.
    """
    own = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "n_convs", "n_ends"))).alias("own"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = Shard(batch["path"].to_pylist())
            counted = batch["own"].flatten()
            depth, n_convs, n_ends = (counted.field(k).to_numpy() for k in range(3))
            nodes_of = batch["own"].value_lengths().to_numpy()
            row = np.repeat(shard.last - nodes_of + 1, nodes_of) + np.arange(len(depth)) - np.repeat(
                np.cumsum(nodes_of) - nodes_of, nodes_of)
            # Sizes have no entry for the root, which every path starts with.
            size = np.zeros(len(shard.slot), dtype=np.int64)
            size[shard.row_depth > 0] = batch["sizes"].flatten().to_numpy()
            saved, leaves, children = (np.zeros(shard.size, dtype=np.int64) for _ in range(3))
            slot = shard.slot[row]
            saved[slot] = (n_convs - 1) * size[row]
            leaves[slot] = n_convs == n_ends
            np.add.at(children, shard.parent[slot[depth > 0]], 1)
            yield shard.columns(n_children=children, n_leaves=shard.rise(leaves), saved_tokens=shard.rise(saved))

    joined = chats.join(own, "conv_id").select("path", "sizes", "own")
    return joined.mapInArrow(add, "hi long, lo long, n_children long, n_leaves long, saved_tokens long")


def hash_ends(chats: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their ascending ids, comma-joined.

    Ids are sorted over the whole cluster and joined into stretches first, so that the one
    task that has to hash a common conversation's ids in order reads few rows.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            end, ids = batch["end"].to_pylist(), batch["conv_id"].to_pylist()
            cuts = [0, *(i for i in range(1, len(end)) if end[i] != end[i - 1]), len(end)]
            yield pa.RecordBatch.from_pydict({
                "end": pa.array([end[i] for i in cuts[:-1]], pa.binary()), "first": [ids[i] for i in cuts[:-1]],
                "ids": [",".join(map(str, ids[i:j])) for i, j in zip(cuts, cuts[1:])]})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
                if end == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = end, hashlib.sha256(ids.encode())
            yield as_rows(done)
        if now is not None:
            yield as_rows([(now, digest.hexdigest())])

    def as_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(end for end, _ in done), dtype="<i8").reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"hi": halves[:, 0], "lo": halves[:, 1],
                                           "ends_sha256": pa.array([digest for _, digest in done], pa.string())})

    ends = chats.select(F.substring("path", -NODE_BYTES, NODE_BYTES).alias("end"), "conv_id")
    ends = ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    joined = ends.mapInArrow(stretches, "end binary, first long, ids string")
    return joined.repartition("end").sortWithinPartitions("end", "first").mapInArrow(
        hashed, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns count in order of ``turn``, null first, rows of equal turn in order of their digests.
    Null roles and texts are empty.  ``members`` (conv_id) names conversations that
    may have no turns; they end at the root.  Rows without conv_id are left out; other columns are
    ignored; an empty table has no nodes.

    Returns, per node: ``conv_id`` (the smallest conversation through it), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes of its subtree), ``saved_tokens`` (bytes of text that its subtree need not repeat) and
    ``ends_sha256`` (digest of the ids of conversations that end here).
    """
    chats = store(paths(turns, members), "conversation-paths")
    nodes = store(count_members(chats), "prefix-nodes")
    # The root is the parent of most nodes, so it takes no part in the join.
    root = nodes.where("depth = 0").first()
    top = F.lit(root and root["conv_id"]).cast("long")
    above = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"),
                         F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"))
    own = ["hi", "lo", "conv_id", "depth", "n_convs", "parent_conv_id"]
    named = (nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(own)
             .union(nodes.where("depth = 1").withColumn("parent_conv_id", top).select(own))
             .union(nodes.where("depth > 1").join(above.where("parent_depth > 0"), ["parent_hi", "parent_lo"]).select(own)))
    parts = named.unionByName(sum_subtrees(chats, nodes), allowMissingColumns=True).unionByName(
        hash_ends(chats), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    whole = parts.groupBy("hi", "lo").agg(*(F.max(c).alias(c) for c in own[2:]), *sums, F.max("ends_sha256").alias("ends"))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
