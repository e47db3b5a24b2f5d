"""Chats folded from event logs.  All turns are made up for the tests."""

from runout.llm.chat import escape, format_chats, parse, render, summarise_chats, unescape

MARKS = "</s>[INST] ok [/INST]"
TURNS = [("user", MARKS), ("assistant", MARKS), ("system", ""), ("assistant", ""), ("", "x\ny"), ("a\\n\nb\\", "[\\INST] <\\\\s> [[INST]<"),
         ("assistant", "é😀 <s"), ("user", "/s>")]


def test_rendering_round_trips():
    text, mask = render(TURNS)
    assert parse(text) == TURNS
    assert [unescape(text[a:b]) for a, b in mask] == [said for role, said in TURNS if role == "assistant"]
    assert "</s>" not in escape(MARKS) and "[INST]" not in escape(MARKS)


def test_log_is_folded_in_sequence(spark):
    log = [(1, 1, 1, "user", "delta", "Hel"), (1, 1, 2, None, "delta", "lo"), (1, 2, 3, "assistant", "delta", "draft"),
           (1, 2, 9, None, "delta", "there"), (1, 2, 8, None, "regenerate", "Hi "), (1, 1, 10, None, "edit", "Hello?"),
           (2, 1, 1, None, "delta", None), (None, 1, 1, "assistant", "delta", "z"), (None, 1, 1, "assistant", "delta", "z")]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, role string, kind string, text string")
    got = {r["conv_id"]: parse(r["formatted"]) for r in format_chats(events).collect()}
    assert got == {1: [("user", "Hello?"), ("assistant", "Hi there")], 2: [("", "")], None: [("assistant", "zz")]}
    total = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in summarise_chats(format_chats(events)).collect()}
    assert total == {1: (2, 8), 2: (1, 0), None: (1, 2)}
    assert format_chats(events.limit(0)).count() == 0
