"""Text statistics against plain Python, and planted outliers."""

import random
from collections import Counter

from runout.llm.quality import judge, text_statistics

from .conftest import WORD

ODD = [None, "", " \n \x0b", "a b c a b c a b", "x\n\nx\n x\nx \ny\x1c\n\x1cy", "é😀 #*$%&|<> a|b <<>>", "one two", "a " * 3000,
       "a b c d\na b c d\nq a b c", "l\r\nl\r\nl", "\tlead  double space"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if n[g] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_python(rows):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abcd") for _ in range(rng.randrange(40))) for _ in range(60)]
    got = text_statistics(rows(texts)).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected(text), text


def test_outliers_of_a_group_are_rejected_and_the_rest_kept(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9)))
    clean = [" ".join(word() for _ in range(rng.randrange(80, 300))) for _ in range(300)]
    junk = [" ".join(word() + "###" for _ in range(100)) for _ in range(60)]
    data = [(i, t, "en", "a", "k") for i, t in enumerate(clean)] + [(1000 + i, t, "en", "a", "k") for i, t in enumerate(junk)]
    data += [(2000, clean[0], None, None, "k"), (2001, None, "en", "a", "k"), (None, clean[1], "en", "a", "k"), (5, clean[5], "en", "a", "k")]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, kept string")
    got = judge(docs).collect()
    assert len(got) == len(data)
    kept = Counter((r["doc_id"] or 0) // 1000 if r["doc_id"] != 2001 else "null" for r in got if r["kept"])
    assert kept == {0: 302, 2: 1}
    assert judge(docs.limit(0)).count() == 0


def test_texts_with_a_symbol_every_other_word_are_rejected(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9)))
    clean = [" ".join(word() for _ in range(rng.randrange(60, 300))) for _ in range(300)]
    few = [t + " #1" for t in clean[:20]]
    junk = [" ".join(word() + "#" * (i % 5 < 2) for i in range(n)) for n in range(80, 140)]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(clean + few + junk)],
                                 "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in judge(docs).where("kept").collect()} == set(range(320))
