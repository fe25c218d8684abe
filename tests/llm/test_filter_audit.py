"""The filter audit against a plain count of every order, and its word counts against Python's."""

import random
import re
from itertools import permutations

import pyarrow as pa

from reelsense.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, text string"


def failed(rows, text, doc_id):
    """The filters that a text fails, counted with regular expressions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
              "E": any((t or "") == text and i < doc_id for i, t, _ in rows)}
    return {name for name, fails in checks.items() if fails}


def expected(rows, labels):
    out = {}
    fails = {i: failed(rows, text, i) for i, text, _ in rows}
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                left = [i for i in ids if not fails[i] & set(order[: step - 1])]
                removed = [i for i in left if name in fails[i]]
                shares[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left) - len(removed), len(removed), sum(name in fails[i] for i in ids) - len(removed),
                    sum(fails[i] == {name} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
    for (part, order, step), counts in out.items():
        counts.append(sum(c[1] for (p, o, s), c in out.items() if p == part and o[s - 1] == order[step - 1]))
    return out


def test_every_order_equals_a_plain_count(spark, words):
    long_text = words(400, 1)
    texts = [long_text, long_text, long_text + " #", "A" * 30, None, "", "", "same " * 300, long_text.upper(), words(199, 2),
             words(200, 2), long_text + "\u2003é", "x|y", long_text]
    rows = [(n * 3 + 1, text, [None, "", "en", "de"][n % 4]) for n, text in enumerate(texts)]
    labels = {1: (1, 0), 4: (1, 1), 10: (0, 1), 25: (1, 0), 999: (1, 1)}
    docs = spark.createDataFrame([(*r, "n", 0) for r in rows], "doc_id long, text string, lang string, digest string, n int")
    marks = spark.createDataFrame([(i, *m, None) for i, m in labels.items()] + [(7, None, None, None)], LABELS)
    found = filter_audit.audit_filters(spark, docs, marks).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == expected(rows, labels)
    assert len(found) == 3 * 600


def test_an_empty_table_gives_no_rows(spark, documents):
    assert filter_audit.audit_filters(spark, documents([]), spark.createDataFrame([], LABELS)).count() == 0


def test_counts_equal_those_of_python():
    rng = random.Random(5)
    # long words that differ in one place, odd white space, letters of one to four bytes
    stems = ["a" * 70, "a" * 69 + "b", "ab" * 40, "é", "\u00a0", "😀x", "Zz", "#", "", "12345678", "123456789", "1234567890123456", "12345678\0"]
    texts = ["".join(rng.choice(stems) + rng.choice(" \t\n\x0b\x0c\r") * rng.randint(0, 2) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts[7:9] = [None, "word " * 400_000]
    found = filter_audit.count_texts(pa.array(texts))
    for text, counts in zip(texts, found.tolist(), strict=True):
        data = (text or "").encode()
        assert counts == [len(data.split()), len(set(data.split())), len(re.findall(rb"[A-Z]", data)), len(text or ""), len(re.findall(rb"[#$%&*|]", data))]
    assert filter_audit.count_texts(pa.array(texts)[490:]).tolist() == found[490:].tolist()
