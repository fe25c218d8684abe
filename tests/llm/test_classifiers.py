"""Held-out accuracy of the classifiers, and their results for odd rows."""

import numpy as np
import pytest

from reelsense.llm import jobs, language, quality, toxicity
from reelsense.llm.toxicity import chain_odds
from reelsense.sources.tables import read_table


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.97), ("document_toxicity", "toxic", 0.97)])
def test_held_out_accuracy(spark, root, job, label, least):
    folder = f"{root}/sf0.1"
    scored = getattr(jobs, job)(spark, folder)
    found = scored.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert scored.count() == read_table(spark, folder, "documents").count()
    assert found["score"].between(0, 1).all()
    assert (found["predicted"] == (found["score"] >= 0.7)).all()
    assert (found["predicted"] == found[label]).mean() > least
    assert found["predicted"][found[label] == 1].mean() > 0.8


def test_held_out_languages(spark, root):
    folder = f"{root}/sf0.1"
    found = jobs.document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


ODD = [(1, None), (2, ""), (3, "12 ... !"), (4, "word " * 50_000), (4, "word " * 50_000), (None, "tea"), (5, "İ" * 10 + "\0 x")]


def test_odd_rows_and_missing_labels(spark, documents):
    docs, no_labels = documents(ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in (quality.score_quality(spark, docs, docs, no_labels), toxicity.score_toxicity(spark, docs, docs, no_labels)):
        found = rows.collect()
        assert len(found) == len(ODD)
        assert {r["predicted"] for r in found} == {0}
    assert quality.score_quality(spark, documents([]), documents([]), no_labels).count() == 0
    assert toxicity.score_toxicity(spark, documents([]), documents([]), no_labels).count() == 0


def test_texts_without_letters_have_no_language(spark, documents):
    known = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None)],
                                  "doc_id long, text string, lang string")
    found = [(r["doc_id"], r["lang_pred"]) for r in language.identify_languages(spark, documents(ODD), known).collect()]
    assert sorted(i for i, p in found if p == "und") == [1, 2, 3]
    assert {p for _, p in found} <= {"und", "en", "de"}
    near = language.identify_languages(spark, documents([(1, "the dog"), (2, "die Katze und der Hund"), (3, "жук")]), known).collect()
    assert [r["lang_pred"] for r in near[:2]] == ["en", "de"]
    assert [r["rejected"] for r in near] == [False, False, True]


def test_toxic_words_are_tagged_with_their_offsets(spark, documents, words):
    # made-up insults for the test
    texts = [(i, f"{words(20, i)} {['zorgle and zorgling', 'fine'][i % 3 > 0]}, {words(20, 500 + i)}") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    docs = documents(texts)
    for row in toxicity.score_toxicity(spark, docs, docs, labels).collect():
        text = texts[row["doc_id"]][1]
        tagged = " ".join(text[int(a) : int(b)] for a, b in (s.split(":") for s in row["spans"].split(",") if s))
        assert row["predicted"] == int("zorgle" in text)
        assert ("zorgle" in tagged) == ("zorgle" in text)


def test_scores_keep_the_natural_shares_of_labels_in_a_small_sample(spark, documents):
    """Made-up texts that tell nothing about their label, one in ten of which is 1."""
    rng = np.random.default_rng(5)
    docs = documents([(i, " ".join(rng.choice(["tea", "cup", "pot", "jug", "mug", "jar"], 20))) for i in range(4000)]).cache()
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 10 == 0)) for i in range(4000)], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert 0.03 < score(spark, docs, docs, labels, max_rows=400).toPandas()["score"].mean() < 0.25


def test_chain_odds_equal_the_plain_recursion():
    rng = np.random.default_rng(2)
    gain, first = rng.lognormal(0, 2, 1000), rng.random(1000) < 0.02
    first[0] = True
    a, b, c, d = 0.7, 0.4, 0.2, 1.0
    expected, odds = [], 1.0
    for g, f in zip(gain, first, strict=True):
        odds = g * (1.0 if f else (a * odds + b) / (c * odds + d))
        expected.append(odds)
    assert np.allclose(chain_odds(gain, first, 1.0, (a, b, c, d))[:1000], expected)


def test_interactions_in_linear_time_equal_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 4)), np.zeros(0), np.ones(0))
    row, value = np.array([0, 2, 5]), np.array([1.0, -2.0, 0.5])
    pairs = sum(model.factors[row[i]] @ model.factors[row[j]] * value[i] * value[j] for i in range(3) for j in range(i))
    margin, _ = model.margins(quality.Features(row, value, np.array([0, 3])))
    assert np.isclose(margin[0], 0.3 + model.weights[row] @ value + pairs)
