"""Packing and token files against direct encoding of each text."""

import os
import zlib

import numpy as np
import pytest

from runout.llm.packing import pack_documents, plan
from runout.llm.token_files import decode_segment, encode_segment, read_token_files, write_token_files
from runout.llm.tokens import TextEncoder

ODD = [None, "", " ", "Hello  world \n\n  again\t \t x", "it's é 　 <|endoftext|> a\x1c!\x1cb  ", "a" * 5000,
       "one two three " * 1500, "tail  ", "\n lead", "é😀\xa0\xa0z", "same", "same",
       "e\u0301a\u0301. don't, DOG'S! x²-y² a_b c.d,e 1st, (foo)bar's ½! 're'll n\u0303~ <s>",
       "\u0130\u0130 I\u0307 A\u0301b ΣΑΣ. Σ \u212a ẞ  WORD Word", " foo.\x1cbar foo.", "日本語 テスト。 OK"]


def direct(name, text, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_equals_whole_texts(name):
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode
    for _ in range(2):
        assert [np.frombuffer(i, "<u4").tolist() for i in encode(ODD)] == [direct(name, t, 0)[:-1] for t in ODD]


def test_every_piece_has_its_place(rows):
    got = pack_documents(rows(ODD), keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
    for i, text in enumerate(ODD):
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == direct("byte_bpe_50k.json", text, 0)
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert all(r["length"] == 2048 for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert sum(r["length"] for r in own) <= 2048


def test_plan_is_tight():
    rng = np.random.default_rng(0)
    lengths = np.minimum(2048, rng.lognormal(6, 1, 20000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    places = plan(counts)
    assert places.groupby("length")["copies"].sum().to_dict() == counts
    sequences = (places["sequence"] + places["copies"]).max()
    assert sequences <= -(-lengths.sum() // 2048) * 1.002 + 1


def test_small_documents_leave_room_for_better_pairs():
    assert plan({6: 1, 3: 1, 2: 2}, 10)["sequence"].max() == 1
    assert plan({7: 1, 2: 1, 5: 0}, 10)["sequence"].max() == 0
    assert len(plan({}, 10)) == 0


@pytest.mark.parametrize("n", [1, 31, 5000, 16384, 16385, 70000])
def test_segments_round_trip_by_block_and_whole(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49408).astype("<u4")
    data = encode_segment(ids)
    assert decode_segment(data).tolist() == ids.tolist()
    last = (n - 1) // 16384
    assert decode_segment(data, last).tolist() == ids[last * 16384:].tolist()
    # A checksum altered on purpose must be noticed.
    damaged = bytearray(data)
    damaged[20 + 4 * max(1, -(-n // 16384))] ^= 1
    with pytest.raises(ValueError):
        decode_segment(bytes(damaged))


def test_token_files_hold_all_documents_in_order(rows, spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(rows(ODD, range(len(ODD), 0, -1)), path)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r["ids"] for r in got] == [direct("word_bpe_49k.json", t, 1) for t in reversed(ODD)]
    assert [r["doc_id"] for r in got] == list(range(1, len(ODD) + 1))
    assert [r["start"] for r in got] == np.cumsum([0] + [len(r["ids"]) for r in got])[:-1].tolist()


def test_empty_table(rows, spark, tmp_path):
    assert pack_documents(rows([])).count() == 0
    write_token_files(rows([]), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
