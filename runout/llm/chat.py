"""Training text from chat event logs.

A log holds what happened, not what was said in the end: replies arrive as streamed
pieces, are edited, or are thrown away and generated again.  The log is partitioned
by message, sorted by sequence number and folded into the final messages, which
are rendered with turn marks and a loss mask over the assistant's words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROMPT = ("[INST]", "[/INST]")
REPLY = ("<s>", "</s>")
"""Marks around what others say (role, line break, text) and around an assistant's reply."""

CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>)")
TURN = re.compile(r"\[INST\](.*?)\[/INST\]|<s>(.*?)</s>", re.S)
RESETS = ("edit", "regenerate")
"""Events whose text replaces all that the message held before; a ``delta`` adds to it."""


def escape(text: str) -> str:
    """``text`` with a backslash inside each string that reads like a mark."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, seq, message, role, text) of events (conv_id, message, seq, role, kind, text).

    A message has the role that its first event names, and the place of its first
    event in the conversation.  Null texts add nothing; events of equal number
    count in order of kind and text.  Null ids are an id like any other.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    reset = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i + 1).otherwise(1)))
    last = F.slice("log", reset, F.size("log"))
    return folded.select("conv_id", F.col("log")[0]["seq"].alias("seq"), "message",
                         F.coalesce(F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"],
                                    F.lit("")).alias("role"),
                         F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string of all turns (role, text), and the spans of the assistant's words in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        if role == "assistant":
            (before, after), inside = REPLY, escape(text)
            mask.append((at + len(before), at + len(before) + len(inside)))
        else:
            (before, after), name = PROMPT, role.replace("\\", "\\b").replace("\n", "\\n")
            inside = escape(f"{name}\n{text}")
        parts += [before, inside, after]
        at += len(before) + len(inside) + len(after)
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that ``render`` was given."""
    turns = []
    for m in TURN.finditer(formatted):
        if m[1] is None:
            turns.append(("assistant", unescape(m[2])))
        else:
            role, _, text = unescape(m[1]).partition("\n")
            turns.append((role.replace("\\n", "\n").replace("\\b", "\\"), text))
    return turns


def format_chats(events: DataFrame) -> DataFrame:
    """Conversations as training text: ``conv_id, formatted, loss_mask`` (spans in code points, end exclusive).

    A conversation is one row, so it has to fit in one.  An empty log gives an empty result; columns
    other than those of an event are ignored.
    """
    turns = F.array_sort(F.collect_list(F.struct("seq", "message", "role", "text")))
    chats = fold_events(events).groupBy("conv_id").agg(turns.alias("turns"))

    @F.pandas_udf("formatted string, loss_mask array<struct<start:bigint,end:bigint>>")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in own]) for own in batch]
            yield pd.DataFrame({"formatted": [text for text, _ in done],
                                "loss_mask": [[{"start": a, "end": b} for a, b in mask] for _, mask in done]})

    return chats.select("conv_id", rendered("turns").alias("out")).select("conv_id", "out.*")


def summarise_chats(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns, and text under the loss mask, with digests."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for conv_id, text, mask in zip(batch["conv_id"], batch["formatted"], batch["loss_mask"]):
                turns = parse(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in mask)
                out.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                            len(learned), digest(learned), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"conv_id": "Int64"})

    return chats.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
