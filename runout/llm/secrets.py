"""Secrets left in text: credentials, access keys, long hexadecimal strings and hard-to-guess values.

Three patterns find secrets by their form.  Beyond them, whatever is assigned to a
credential's name is weighed by how many guesses it would take: the cheapest way to
cut the value into common words, dates, repeats, keyboard walks and single
characters.  Values that are costly to guess are secrets, "password: see below" is not.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from math import log10

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common_words import COMMON_WORDS
from .spans import count_kind, of_kinds, span_text

NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
PLAIN_KINDS = ("assign", "access", "hex")

CREDENTIAL_NAMES = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
CREDENTIAL = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?|auth)"""
    r"""["']?[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+["'`]?([^\s"'`,;<>]+)""")
MIN_GUESSES = 10.0
"""Powers of ten of guesses from which a value counts as a secret."""

LIKELY = (
    "password", "admin", "welcome", "login", "letmein", "secret", "master", "dragon", "monkey", "shadow", "sunshine",
    "princess", "football", "baseball", "summer", "winter", "spring", "autumn", "love", "iloveyou", "hello", "freedom",
    "whatever", "trustno", "superman", "batman", "michael", "jordan", "test", "demo", "guest", "user", "root", "changeme",
    "default", "example", "none", "null", "true", "false", "your", "here", "my", "the", "pass", "key", "token", "access",
    "server", "database", "passwort", "geheim", "hallo", "sommer", "bonjour", "soleil", "hola", "amor")
"""Words people put into passwords and placeholders, the likeliest first."""

WORDS = {w: i for i, w in enumerate(dict.fromkeys(LIKELY + COMMON_WORDS), start=1)}

WORD_LENGTHS = sorted({len(w) for w in WORDS})
DIGIT, LETTER, SYMBOL = log10(10), log10(26), log10(33)
"""Cost of a character that belongs to nothing guessable: the size of its alphabet."""

WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "01234567890", "qazwsxedcrfvtgbyhnujmikolp")
"""Rows and columns of a keyboard, the alphabet and the digits; walks go either way."""

STEPS = {a + b for walk in WALKS for row in (walk, walk[::-1]) for a, b in zip(row, row[1:])}
DAY, MONTH, YEAR = r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])", r"(?:19|20)\d\d"
DATES = [(re.compile(form), cost) for form, cost in (
    (rf"{YEAR}([-/._]?){MONTH}\1{DAY}", 4.6), (rf"{DAY}([-/._]?){MONTH}\1{YEAR}", 4.6),
    (rf"{DAY}([-/._]?){MONTH}\1\d\d", 4.6), (YEAR, 2.1))]
WALK_COST = 1.7
"""Cost of where a keyboard walk starts and which way it goes."""
LONGEST_UNIT = 8


def cheapest_span(starts: list[tuple[int, float]], end: int, unit: int = 1) -> float:
    """Least cost of a walk or repeat from one of ``starts`` (place, cost so far) to ``end``.

    Length costs its logarithm, so an earlier start that is no dearer now never will be: later ones are dropped.
    """
    least, useful = float("inf"), []
    for start, cost in starts:
        total = cost + log10((end - start) / unit)
        if total < least:
            least = total
            useful.append((start, cost))
    starts[:] = useful
    return least


def guess_cost(value: str) -> float:
    """Powers of ten of guesses for ``value``: the cheapest cut into guessable spans.

    Walks and repeats count at every length.  Few starts stay useful, so time grows with the length of the value.
    """
    n, low = len(value), value.lower()
    low = low if len(low) == n else value
    single = array("d", (DIGIT if c.isdigit() else LETTER if c.isalpha() else SYMBOL for c in value))
    best = array("d", [float("inf")]) * (n + 1)
    best[0] = 0.0
    walk_from, walks = 0, []
    repeat_from = [0] * (LONGEST_UNIT + 1)
    repeats = {unit: [[] for _ in range(unit)] for unit in range(1, LONGEST_UNIT + 1)}

    for i in range(n + 1):
        here = min(best[i], best[i - 1] + single[i - 1]) if i else 0.0
        if i > 1:
            if low[i - 2:i] not in STEPS:
                walk_from, walks = i - 1, []
            elif i - walk_from >= 3:
                walks.append((i - 3, best[i - 3] + WALK_COST))
                here = min(here, cheapest_span(walks, i))
            for unit in range(1, min(LONGEST_UNIT, i - 1) + 1):
                if value[i - 1] != value[i - 1 - unit]:
                    if repeat_from[unit] < i - 1 - unit:
                        repeats[unit] = [[] for _ in range(unit)]
                    repeat_from[unit] = i - unit
                elif (start := i - max(2 * unit, 3)) >= repeat_from[unit]:
                    own = repeats[unit][i % unit]
                    own.append((start, best[start] + sum(single[start:start + unit])))
                    here = min(here, cheapest_span(own, i, unit))
        best[i] = here
        for length in WORD_LENGTHS:
            rank = WORDS.get(low[i:i + length])
            if rank and i + length <= n:
                capitals = 0.0 if value[i:i + length].islower() else 0.5
                best[i + length] = min(best[i + length], here + log10(rank + 1) + capitals)
        if i < n and value[i].isdigit():
            for form, cost in DATES:
                if date := form.match(value, i):
                    best[date.end()] = min(best[date.end()], here + cost)
    return round(best[n], 6)


def secret_spans(text: str | None) -> list[tuple[int, int, str, int, float | None]]:
    """Spans (start, rank, kind, end, guess cost) of one text, by start and kind."""
    text, found = text or "", []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, "assign", m.end(), guess_cost(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, "access", m.end(), None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end(), None) for m in HEX.finditer(text)]
    if any(name in low for name in CREDENTIAL_NAMES) and (":" in text or "=" in text):
        plain, at, covered = sorted(found), 0, 0
        for m in CREDENTIAL.finditer(text):
            while at < len(plain) and plain[at][0] < m.end(1):
                covered, at = max(covered, plain[at][3]), at + 1
            if covered <= m.start(1) and (cost := guess_cost(m[1])) >= MIN_GUESSES:
                found.append((m.start(1), 3, "guess", m.end(1), cost))
    return sorted(found, key=lambda s: s[:2])


SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,cost:double>>"


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: the spans found in ``text_col``, by start and kind.

    Positions are code points, the end exclusive.  ``cost`` is the guess cost of an assigned value.
    A null text counts as empty and repeated rows are searched each; other columns pass through, and one already named
    ``into`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "rank", "kind", "end", "cost")
        for batch in texts:
            yield pd.Series([[dict(zip(names, s)) for s in secret_spans(t)] for t in batch], dtype=object)

    return docs.withColumn(into, scan(F.col(f"`{text_col}`")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per row of ``documents``: counts, a digest of the three plain kinds, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")
    return find_secrets(docs).select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in PLAIN_KINDS],
                                     F.sha2(span_text(of_kinds(spans, PLAIN_KINDS)), 256).alias("base_sha256"),
                                     span_text(spans).alias("spans"))
