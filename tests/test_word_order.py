"""The word-order classifier and cross-validation on made-up texts."""

import pytest

from reelsense.plans import classifier as C
from reelsense.plans import sequence
from reelsense.plans import vocabulary as V
from reelsense.session import shared_dir


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of the same words, whose label only their order tells."""
    shared_dir(spark)
    rows = [(n, ("not good but fun " if n % 2 else "good but not fun ") + f"w{n % 7} w{n % 5}", n % 2) for n in range(120)]
    return spark.createDataFrame(rows, "row_no long, text string, sentiment int")


def test_order_decides_where_words_cannot(spark, corpus, tmp_out):
    vocab = V.fit_vocabulary(corpus).checkpoint()
    examples = C.training_examples(corpus, vocab).checkpoint()
    model = sequence.fit_sequence_classifier(examples)
    assert C.evaluate(model, {"train": examples}).first()["accuracy"] == 1.0
    assert sequence.order_effect(model, examples).first()[0] > 0.1
    assert C.evaluate(C.fit_classifier(examples), {"train": examples}).first()["accuracy"] < 0.8
    # more padding changes nothing, and neither does saving
    C.save_classifier(C.SavedClassifier(model, vocab, 500, 10_000), tmp_out)
    longer = examples.selectExpr("row_no", "label", "concat(features, array_repeat(0, 9)) AS features")
    one, other = ({r["row_no"]: r["probability_negative"] for r in C.predict(m, e).collect()}
                  for m, e in ((model, examples), (C.load_classifier(spark, tmp_out).model, longer)))
    assert one == pytest.approx(other)


def test_folds_keep_copies_together(corpus):
    dealt = C.in_folds(corpus.union(corpus.selectExpr("row_no + 1000", "text", "1 - sentiment")), 3)
    assert dealt.groupBy("text").agg({"fold": "min"}).join(dealt, "text").where("fold <> `min(fold)`").isEmpty()
    measured = C.cross_validate(corpus, 3, sequence.fit_sequence_classifier).collect()
    assert sum(r["rows"] for r in measured) == 120
    assert {r["fold"] for r in measured} <= {1, 2, 3}
    assert sum(r["accuracy"] * r["rows"] for r in measured) / 120 > 0.9


def test_no_rows_give_no_folds(corpus):
    assert C.cross_validate(corpus.limit(0)).count() == 0
