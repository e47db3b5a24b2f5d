"""Personal data against plain Python regular expressions.  All addresses and numbers are made up for the tests."""

import re
from time import perf_counter

from runout.llm.personal_data import ALWAYS, find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), rank, kind, m.end()))
    return sorted(spans)


ODD = [None, "", "a@b.cc_d@e.ff x@yy@zz.com a@b", "é😀 me@mail.example.com, 10.0.0.1 and 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
       "4111 1111 1111 1111 then 4111-1111-1111-1112; +1 (706) 555-3138 +49 30 1234567 ((( ", "1" * 30000 + " " + "a" * 30000,
       "1 2 3 " * 4000, "+1" + " (" * 9000 + "2", "x@a.b" * 500, "call +1 706 555 3138 or 4012888888881881."]


def test_plain_kinds_match_python(rows):
    got = {r["doc_id"]: r["entities"] for r in find_personal_data(rows(ODD)).collect()}
    for i, text in enumerate(ODD):
        plain = [(s["start"], s["rank"], s["kind"], s["end"]) for s in got[i] if s["kind"] in ALWAYS]
        assert plain == expected(text), i


def test_checksums_and_context_decide_further_kinds(rows):
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now",
             "her ssn is 078-05-1120", "part 078-05-1120"]
    kinds = [[s["kind"] for s in r["entities"] if s["kind"] not in ALWAYS]
             for r in find_personal_data(rows(texts)).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_before_capitals_and_digits(rows):
    texts = ["IBAN DE89370400440532013000 Thanks", "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89370400440532013000 2024",
             "NO9386011117947 A", "MT84MALT011000012345MTLCAST001S 7", "DE893704004405320130002024"]
    got = redact(rows(texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["IBAN [IBAN] Thanks", "IBAN [IBAN] BIC COBADEFFXXX", "[IBAN] 2024", "[IBAN] A", "[IBAN] 7", texts[5]]


def test_redaction_keeps_columns_and_order(spark):
    docs = spark.createDataFrame([(1, "é me@a.com, 10.0.0.1!", 5, "x"), (2, None, 6, None), (3, "clean", 7, "y")],
                                 "doc_id long, text string, entities int, _spans string")
    got = redact(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, "é [EMAIL], [IP]!", 5, "x"), (2, None, 6, None), (3, "clean", 7, "y")]


def test_time_grows_with_the_text(rows):
    """Ten times the numbers and addresses take about ten times as long, not a hundred times."""
    def seconds(times):
        docs = rows(["12, 4111 1111 1111 1111; é@ a@b.cc 10.0.0.1 2021 7.5 1234567 " * times]).cache()
        docs.count()
        begin = perf_counter()
        found, clean = find_personal_data(docs).first()["entities"], redact(docs).first()["text"]
        taken = perf_counter() - begin
        assert [len(found), found[-1]["end"]] == [3 * times, 61 * times - 18]
        assert clean == "12, [CARD]; é@ [EMAIL] [IP] 2021 7.5 1234567 " * times
        return taken

    seconds(300)
    short, long = seconds(3000), seconds(30000)
    assert long < 10 * max(short, 1.0)


def test_empty_table(rows):
    assert find_personal_data(rows([])).count() == 0
