"""Spelling variants against a brute-force search of all edits."""

import random
from collections import Counter

import pytest

from reelsense.llm import spelling_variants as spelling

WORDS = "word string, near string, n long, hash string"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    held = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 7 and n >= 2}
    near = {w: [v for v in held if one_edit_apart(w, v)] for w in held}
    best = {w: min(vs, key=lambda v: (-held[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if held[v] >= 10 * held[w]}
    out = {}
    for word, n in held.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out[word] = (form, root, n, len(near[word]), held.get(form))
    return out


def grouped(spark, words):
    table = spark.createDataFrame([(w, "n", 1, "h") for w in words], WORDS)
    return {r["word"]: tuple(r[1:]) for r in spelling.group_variants(spark, table).collect()}


def chain():
    """Words each ten times as frequent as the one before, with ties, long words and rare ones."""
    words = ["aaaaaaa"] * 2 + ["aaaaaab"] * 20 + ["aaaaabb"] * 200 + ["aaaabbb"] * 2000 + ["aaaaaa"] * 50 + ["xaaaaaa"] * 20
    words += ["b" * 3000] * 2 + ["b" * 2999] * 30 + ["b" * 1500 + "é" + "b" * 1499] * 4 + ["b" * 2488 + "c"] * 3
    return [*words, "straße" * 2, "straße" * 2, "strasse" * 2, None, None, ""]


@pytest.mark.parametrize("filter_bytes", [spelling.MAX_FILTER_BYTES, 1])
def test_all_variants_are_found(spark, monkeypatch, filter_bytes):
    """Also with filters so full that they let most edits pass."""
    monkeypatch.setattr(spelling, "MAX_FILTER_BYTES", filter_bytes)
    rng = random.Random(3)
    words = chain()
    for _ in range(60):
        word = "".join(rng.choices("abcéÿ", k=rng.randint(7, 9)))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", "é", "ab"]) + word[at + 1 :]] * rng.choice([1, 2, 3, 20, 200])
    want = expected(words)
    assert grouped(spark, words) == want
    assert want["aaaaaaa"][:2] == ("aaaaaab", "aaaabbb")


def test_no_words(spark):
    assert grouped(spark, []) == {}
    assert grouped(spark, ["lonelyword", None]) == {}
    assert grouped(spark, ["lonelyword"] * 2) == {"lonelyword": (None, "lonelyword", 2, 0, None)}


def test_words_of_a_text(spark):
    texts = [("Überfall STRASSENBAHN naïveté\u212Aelvinabc short x1234567y abcdefg×h", ), (None, ), ("", )]
    found = [r[0] for r in spark.createDataFrame(texts, "t string").select(spelling.words_of("t")).collect()]
    assert found == [["Überfall", "strassenbahn", "naïveté", "elvinabc", "abcdefg×h"], None, []]
