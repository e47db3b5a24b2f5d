"""Personal data in text: e-mail and IP addresses, card, phone and account numbers.

Regular expressions propose spans, checksums and digit counts confirm them, and
words near a span raise or lower its score.  Everything runs as Spark column
expressions.  Patterns are possessive and start only where a run of their own
characters starts, so long runs of letters or digits cost linear time, and places
are found by running sums and in blocks of the text, so many spans do too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import count_kind, of_kinds, span_text

ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
"""Characters of an international account number (IBAN), and the countries that use so many."""

ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                   for length, codes in ACCOUNT_LENGTHS.items())

LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
"""What proposes a span, in output order of kinds that start together."""

MUST_CONTAIN = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
"""A character without which a text cannot hold the kind."""

SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
"""Score of a confirmed span before its context is read."""

CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|server|host",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|call|mobile|tel|fax|whatsapp",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": r"ssn|social security|national id|tax id",
}
AGAINST = r"version|isbn|order no|serial|example"
"""Words that speak for and against personal data near a span."""

ENTITIES = "array<struct<start:bigint,rank:int,kind:string,end:bigint,score:double>>"
BLOCK = 4096
"""Code points in which long texts are cut to look up places."""
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.3
THRESHOLD = 0.5
"""Score from which the checksum- and context-based kinds count; the first four always do once confirmed."""
ALWAYS = ("email", "ip", "card", "phone")

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 when divided by 97 (ISO 7064)."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = _digits(found)
    n = F.length(digits)
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "iban":
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine) -> Column:
    """Each number of an array combined with all before it, such as running sums.

    Every step doubles how far back a number has looked, so a long array takes few steps.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda x, i: combine(x, F.coalesce(F.get(done, i - step), F.lit(0).cast("bigint")))))


def _blocks(text: Column) -> Column:
    """A text in blocks of BLOCK code points, so that finding a place does not mean reading all before it."""
    return F.when(F.length(text) <= BLOCK, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a text in blocks."""
    first = F.floor(start / BLOCK).cast("int")
    own = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(own, ""), (start - first * BLOCK + 1).cast("int"),
                       F.greatest(end - start, F.lit(0)).cast("int"))


def _located(text: Column, kind: str, found: Column) -> Column:
    """Confirmed matches with their code-point positions, from the lengths of the text between all matches."""
    gaps = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found))
    sizes = F.zip_with(gaps, found, lambda gap, f: (F.length(gap) + F.length(f)).cast("bigint"))
    ends = _bound(sizes, lambda own: _running(own, lambda a, b: a + b))
    spans = F.zip_with(found, ends, lambda f, end: F.struct(
        (end - F.length(f)).alias("start"), end.alias("end"), f.alias("found")))
    return F.when(F.exists(found, lambda f: _confirmed(kind, f)), F.filter(
        spans, lambda s: _confirmed(kind, s["found"]))).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def _scored(blocks: Column, kind: str, spans: Column) -> Column:
    """Spans as (start, rank, kind, end, score), without those below the threshold."""
    def score(s: Column) -> Column:
        before = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat(_between(blocks, before, s["start"]), F.lit(" "),
                                _between(blocks, s["end"], s["end"] + CONTEXT_CHARS)))
        return F.round(F.lit(SCORES[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_STEP).otherwise(0.0)
                       - F.when(near.rlike(AGAINST), CONTEXT_STEP).otherwise(0.0), 2)

    rank = list(PATTERNS).index(kind)
    scored = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
        score(s).alias("score")))
    return scored if kind in ALWAYS else F.filter(scored, lambda s: s["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "entities") -> DataFrame:
    """``docs`` with a column ``into``: the spans found in ``text_col``, by start and kind.

    Each is a struct (start, rank, kind, end, score); positions are code points,
    the end exclusive.  A null text counts as empty and has no spans; other columns
    pass through, and one already named ``into`` is replaced.
    """
    names = [c for c in docs.columns if c != into]
    text = F.coalesce(F.col("_doc")[text_col], F.lit(""))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"))
    found = found.select("_doc", *[
        F.when(F.contains(text, F.lit(MUST_CONTAIN.get(kind, ""))), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(kind) for kind, pattern in PATTERNS.items()])
    found = found.select("_doc", *[_located(text, kind, F.col(kind)).alias(kind) for kind in PATTERNS])
    # Bound to a variable: a plain column could be computed anew for every span.
    any_found = reduce(Column.__or__, [F.size(kind) > 0 for kind in PATTERNS])
    scored = F.when(any_found, _bound(_blocks(text), lambda blocks: F.concat(
        *[_scored(blocks, kind, F.col(kind)) for kind in PATTERNS])))
    return found.select(*[F.col("_doc")[c].alias(c) for c in names],
                        F.coalesce(F.sort_array(scored), F.array().cast(ENTITIES)).alias(into))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text_col`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, that of the first.  Texts without findings, null ones included, stay as they
    are, and so do all other columns.
    """
    spans = "_spans"
    while spans in docs.columns:
        spans += "_"
    text = F.col(f"`{text_col}`")

    def marked(blocks: Column, reach: Column) -> Column:
        def mark(s: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(s["start"] >= covered, F.concat(
                _between(blocks, covered, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        rest = _between(blocks, F.element_at(reach, -1), F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(spans, mark), ""), rest)

    ends = F.transform(spans, lambda s: s["end"])
    clean = _bound(_blocks(text), lambda blocks: _bound(
        _bound(ends, lambda own: _running(own, F.greatest)), lambda reach: marked(blocks, reach)))
    return find_personal_data(docs, text_col, spans).select(*[
        F.when(F.size(spans) > 0, clean).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per row of ``documents``: counts, a digest of the four plain kinds, and all spans with scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "entities")

    spans = F.col("entities")
    return found.select("doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in ALWAYS],
                        F.sha2(span_text(of_kinds(spans, ALWAYS)), 256).alias("base_sha256"),
                        span_text(spans).alias("spans"),
                        F.transform("entities", lambda s: s["score"]).alias("scores"))
