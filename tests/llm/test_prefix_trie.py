"""The trie of shared openings against one built turn by turn."""

import hashlib
import random

import numpy as np

from runout.llm.prefix_trie import SlotTable, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(chats):
    members = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_a_trie_built_turn_by_turn(spark):
    # Invented turns: few different ones, so that conversations share openings.
    rng = random.Random(5)
    said = [("user", "a"), ("user", "ä b"), ("assistant", ""), ("", "a"), ("usera", "")]
    chats = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(-3, 60)}
    chats |= {c: chats[7] for c in range(100, 130)}
    rows = [(c, None if k == 0 else k, role or None, text or None, "x")
            for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie(turns, ids)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(chats)


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    assert sorted((r["depth"], r["n_convs"]) for r in prefix_trie(turns).collect()) == [(0, 2), (1, 2), (2, 1)]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0


def test_slots_are_minimal_and_know_their_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()


def test_keys_that_agree_in_their_low_bits_get_slots():
    high = np.arange(1, 5, dtype=np.uint64) << np.uint64(40)
    keys = np.array([(a, b) for a in high for b in high], dtype=np.uint64)
    assert sorted(SlotTable(keys).find(keys)) == list(range(16))
