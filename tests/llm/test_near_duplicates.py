"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd

from reelsense.llm import near_duplicates as nd


def shingles(text):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    """Class and number of links of each id, by comparing all pairs of different texts."""
    texts = sorted({t or "" for _, t in rows})
    sets, links, group = {t: shingles(t) for t in texts}, dict.fromkeys(texts, 0), {t: t for t in texts}
    for a, b in combinations(texts, 2):
        common = len(sets[a] & sets[b])
        if common and common >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            links[a] += 1
            links[b] += 1
            old, new = group[a], group[b]
            group = {t: new if g == old else g for t, g in group.items()}
    least = {}
    for i, t in rows:
        least[group[t or ""]] = min(i, least.get(group[t or ""], i))
    return {(i, least[group[t or ""]], links[t or ""]) for i, t in rows}


def edited(text, share, rng):
    return " ".join("new" + str(rng.random())[2:8] if rng.random() < share else w for w in text.split())


def made_rows(words):
    rng, rows = random.Random(5), [(900, None), (901, ""), (902, "one two"), (903, "One, two!"), (904, "..."), (905, "word " * 3000)]
    for base in range(6):
        text = words(rng.randint(30, 200), base)
        rows += [(base * 50 + k, edited(text, rng.choice([0, 0.01, 0.02, 0.05]), rng)) for k in range(12)]
    return rows + [rows[10], rows[10], (950, rows[10][1])]


def test_equals_brute_force(spark, documents, words):
    rows = made_rows(words)
    found = [tuple(r) for r in nd.join_near_duplicates(spark, documents(rows)).collect()]
    assert len(found) == len(rows)
    assert set(found) == brute_force(rows)


def test_crowded_nodes_split_into_blocks_lose_no_link(spark, documents, words, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 5)
    rows = made_rows(words)
    assert {tuple(r) for r in nd.join_near_duplicates(spark, documents(rows)).collect()} == brute_force(rows)


def test_one_document_of_each_class_stays(spark, documents, words):
    rows = made_rows(words)
    docs = documents(rows)
    kept = nd.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c, _ in brute_force(rows)})


def test_rows_without_ids_and_empty_tables(spark, documents):
    docs = documents([(None, "a b c d e f"), (None, "a b c d e f"), (None, "x"), (3, "x")])
    assert {(r["doc_id"], r["class_id"]) for r in nd.join_near_duplicates(spark, docs).collect()} == {(None, None), (None, 3), (3, 3)}
    assert nd.drop_near_duplicates(spark, docs).count() == 2
    assert nd.join_near_duplicates(spark, documents([])).count() == 0
    assert nd.drop_near_duplicates(spark, documents([])).count() == 0


def test_prefixes_are_shortened_until_similar_pairs_meet():
    depth = nd.prefix_depth(0.8)
    assert 1 - (1 - 0.8**depth) ** nd.TREES >= nd.TARGET_RECALL > 1 - (1 - 0.8 ** (depth + 1)) ** nd.TREES
    assert nd.prefix_depth(0.3) < depth < nd.prefix_depth(0.95)


def test_groups_are_never_cut_by_batches():
    rows = pd.DataFrame({"node": np.repeat([1, 2, 3, 4], [5, 1, 7, 2]), "low": 0, "high": 0})
    for size in (1, 2, 4, 20):
        batches = [rows.iloc[a : a + size].reset_index(drop=True) for a in range(0, len(rows), size)]
        seen = [set(b["node"]) for b in nd.whole_groups(iter(batches))]
        assert sum(map(len, seen)) == 4


def test_a_column_with_an_inner_name_stays(spark):
    table = spark.createDataFrame([(1, "a b", "x"), (2, "a b", "y")], "doc_id long, text string, _place string")
    assert [tuple(r) for r in nd.drop_near_duplicates(spark, table).collect()] == [(1, "a b", "x")]
