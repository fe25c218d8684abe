"""Benchmark items found in documents, against a comparison with every item."""

import re

from reelsense.llm import decontamination as dc
from reelsense.sources.tables import read_table


def shingles(text):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    if not found:
        return set()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def brute_force(docs, items):
    found = {}
    for item, text in items:
        wanted = shingles(text)
        for doc, whole in docs:
            share = len(wanted & shingles(whole)) / len(wanted) if wanted else 0
            if share >= 0.8:
                found[doc, item] = max(round(share, 9), found.get((doc, item), 0))
    return found


def as_dict(rows):
    return {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in rows.collect()}


def test_items_of_all_sizes_in_short_and_long_documents(spark, documents, words):
    items = [(k, words(n, 100 + k)) for k, n in enumerate([5, 6, 9, 15, 33, 59, 140, 700])]
    items += [(20, "only four words here"), (21, None), (22, ""), (23, items[3][1])]
    docs = [(k, f"{words(40 * k * k, k)} {text.upper()}. {words(60 * k, 50 + k)}") for k, text in items[:8]]
    broken = items[5][1].split()
    broken[30] = "changed"
    docs += [(30, words(3000, 7) + " " + " ".join(broken) + " " + words(3000, 8)), (31, None), (32, ""), (33, "Only four words, here"),
             (34, " ".join(items[5][1].split()[:20])), (35, words(20000, 9) + " " + items[3][1]), docs[2], (None, items[4][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert as_dict(dc.find_contamination(spark, documents(docs), table)) == brute_force(docs, items)
    kept = dc.drop_contaminated(spark, documents(docs), table)
    bad = {doc for doc, _ in brute_force(docs, items)}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _ in docs if i not in bad)


def test_equals_brute_force_on_the_sample_tables(spark, root):
    docs, items = (read_table(spark, f"{root}/sf0.001", t) for t in ("documents", "benchmark"))
    pairs = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert pairs and as_dict(dc.find_contamination(spark, docs, items)) == pairs


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_contamination(spark, documents([(1, "a b c d e")]), none).count() == 0
    assert dc.drop_contaminated(spark, documents([(1, "a b c d e")]), none).count() == 1
    assert dc.find_contamination(spark, documents([]), spark.createDataFrame([(1, "a b c d e")], none.schema)).count() == 0
