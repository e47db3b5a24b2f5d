"""Secret spans against plain patterns.  All credentials are made up for the tests."""

import random
import re
from math import log10

from runout.llm import secrets
from runout.llm.secrets import PLAIN_KINDS, find_secrets, guess_cost, secret_spans

KEY = "AKIA" + "ABCDEFGH12345678"
ODD = [None, "", 'Token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" x', "secret: token: abcdefgh1", "password=token=abcdefghijk",
       f"é😀 {KEY} AKIAAKIA AKIA{KEY}", "to\u212aen=abcdefghij pa\u017fsword=abcdefghij", "ab" * 40000, "api_key='short' APIKEY : longenough.1",
       "token=" * 3000, "passwd" + " " * 5000 + "=x"]


def plain(text):
    rules = ((0, "assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 8),
             (1, "access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (2, "hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32))
    return sorted((m.start(), rank, kind, m.end()) for rank, kind, pattern, good in rules
                  for m in re.finditer(pattern, text or "") if good(m))


def test_plain_kinds_match_their_patterns():
    for text in ODD:
        assert [s[:4] for s in secret_spans(text) if s[2] in PLAIN_KINDS] == plain(text)


def test_guess_cost_takes_the_cheapest_cut():
    assert guess_cost("") == 0
    assert guess_cost("password") < guess_cost("Password") < guess_cost("Password1987") < 6
    for weak in ("qwertyuiop", "aaaaaaaaaaaaaaaa", "abcabcabcabc", "2021-04-13", "letmein123", "changeme"):
        assert guess_cost(weak) < 8, weak
    for strong in ("xK9#qL2$vB7!", "T7f-Qz81_mW0p", "9fQ2zR7kLx"):
        assert guess_cost(strong) >= 10, strong
    assert guess_cost("aZ9$" * 20000) < 12


def exhaustive_cost(value):
    """The cheapest of all cuts, by trying every span at every place."""
    low, best = value.lower(), [0.0]
    single = [secrets.DIGIT if c.isdigit() else secrets.LETTER if c.isalpha() else secrets.SYMBOL for c in value]
    for end in range(1, len(value) + 1):
        costs = []
        for start in range(end):
            span, size = value[start:end], end - start
            if size == 1:
                costs.append(best[start] + single[start])
            if low[start:end] in secrets.WORDS:
                costs.append(best[start] + log10(secrets.WORDS[low[start:end]] + 1) + 0.5 * (not span.islower()))
            costs += [best[start] + cost for form, cost in secrets.DATES if form.fullmatch(span)]
            if size >= 3 and all(low[k:k + 2] in secrets.STEPS for k in range(start, end - 1)):
                costs.append(best[start] + secrets.WALK_COST + log10(size))
            costs += [best[start] + sum(single[start:start + unit]) + log10(size // unit)
                      for unit in range(1, min(secrets.LONGEST_UNIT, size // 2) + 1)
                      if size >= 3 and size % unit == 0 and span == span[:unit] * (size // unit)]
        best.append(min(costs))
    return best[-1]


def test_guess_cost_equals_an_exhaustive_cut():
    rng = random.Random(3)
    parts = ["abc", "default", "qwerty", "aaa", "ab", "2021", "0413", "12", "Pass", "-", "x", "9", "7", "!", "lkj", "word"]
    values = ["abcdefault", "aaaa", "abababa", "20210413", "130421"] + [
        "".join(rng.choice(parts) * rng.choice((1, 1, 2, 5)) for _ in range(rng.randrange(1, 7))) for _ in range(3000)]
    for value in values:
        assert abs(guess_cost(value) - exhaustive_cost(value)) < 2e-6, value


def test_any_number_of_spaces_may_surround_the_sign():
    assert [s[2] for s in secret_spans("pwd" + " " * 50 + "=" + " " * 5000 + "xK9#qL2$vB7!")] == ["guess"]


def test_strong_values_in_credential_context_are_added():
    kinds = lambda t: [s[2] for s in secret_spans(t)]
    assert kinds("pwd: xK9#qL2$vB7!") == ["guess"]
    assert kinds("pwd: qwerty123") == kinds("auth: see below") == kinds("xK9#qL2$vB7!") == []
    assert kinds("password: xK9qL2vB7aQ") == ["assign"]


def test_short_random_values_count_and_ordinary_words_do_not():
    kinds = lambda t: [s[2] for s in secret_spans(t)]
    for value in ("xK9#mP2q", "qhzvkwpxgjtbnd", "vR4!tz8W", "wqzkfhvx"):
        assert kinds(f"pwd: {value}") == ["guess"], value
    assert kinds("password: xK9#mP2q") == ["guess"]
    for value in ("something", "Understand", "documentation", "configuration.", "erforderlich", "impossible", "desconocido"):
        assert kinds(f"pwd: {value}") == [], value


def test_columns_pass_through(spark):
    docs = spark.createDataFrame([(1, "pwd=xK9#qL2$vB7!", "old"), (None, None, None)], "doc_id long, text string, secrets string")
    got = find_secrets(docs).orderBy("doc_id").collect()
    assert [len(r["secrets"]) for r in got] == [0, 1]
    assert find_secrets(docs.limit(0)).count() == 0
