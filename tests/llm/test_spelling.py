"""Spelling groups against all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

from loadcurve.llm import spelling


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(b[:i] + b[i + 1:] in (a, a[:i] + a[i + 1:] if len(a) == len(b) else a) for i in range(len(b)))


def expected(texts):
    found = Counter(word.translate(spelling._LOWER) for text in texts for word in spelling.WORD.findall(text or ""))
    words = {word: n for word, n in found.items() if len(word) >= 5 and n >= 3}
    form, count = {}, {}
    for word, n in words.items():
        others = [other for other in words if near(word, other)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word], count[word] = best if best and words[best] >= 2 * n else None, len(others)
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, count[word], words.get(form[word])))
    return rows


def test_groups_are_those_of_all_pairs(spark):
    r = random.Random(5)
    base = ["".join(r.choices("abÉé", k=r.randint(4, 7))) for _ in range(60)] + ["z" * 60, "z" * 61, "y" + "z" * 59, "aabba" * 20, "aabba" * 19 + "aaba"]
    texts = [" ".join(r.choices(base, k=30)).replace("a", "A", 3) + f",{r.choice(base)}1{r.choice(base)}×" for _ in range(120)]
    texts += ["kkkkk " * 3 + "kkkkl " * 7 + "kkkll " * 15 + "kklll " * 40 + "aaaa aaaaaa " * 40, "q" * 3000 + " " + "q" * 3001, "q" * 3000, "q" * 3000 + "-" + "q" * 3001 + " " + "q" * 3001, "", None, texts[0], texts[0]]
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    rows = [tuple(row) for row in spelling.spelling_groups(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)
    assert any(form and form != root for _, form, root, *_ in rows)


def test_no_words(spark):
    docs = spark.createDataFrame([("",), (None,), ("12 ab ab ab",)], "text string")
    assert spelling.spelling_groups(docs).count() == 0
    assert spelling.spelling_groups(docs.where("false")).count() == 0
