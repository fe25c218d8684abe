"""The classifier jobs: split laws, held-out accuracy, save and reload, and scoring laws.

Learned values are not fixed, so these tests check what must hold for any fit: parts
disjoint and complete, probabilities consistent with predictions, accuracy above the
majority share on held-out rows, and scores that agree between the saved model and its
exported copy.
"""

import math

import pytest
from pyspark.sql import functions as F

from reelsense import jobs
from reelsense.plans import classifier as C
from reelsense.plans import vocabulary as V
from reelsense.sources.tables import read_table

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder(root):
    return f"{root}/{FOLDER}"


def _majority_share(df, label="label"):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_split_is_disjoint_complete_and_stable(spark, folder):
    corpus = jobs.load_training_corpus(spark, folder)
    split = jobs.train_valid_split(spark, folder)
    assert split.count() == corpus.count()
    assert split.select("row_no").distinct().count() == corpus.count()
    assert {r[0] for r in split.select("split").distinct().collect()} <= {"train", "valid"}
    again = jobs.train_valid_split(spark, folder)
    assert split.exceptAll(again).count() == 0
    n = corpus.count()
    valid = split.where(F.col("split") == "valid").count()
    assert abs(valid / n - 0.01) <= 0.002 + 3 * math.sqrt(0.0099 / n)


def test_adding_rows_never_moves_existing_ones(spark, folder):
    corpus = jobs.load_training_corpus(spark, folder)
    first_half = corpus.where(F.col("row_no") % 2 == 0)
    small = C.train_valid_split(first_half).select("row_no", "split")
    full = C.train_valid_split(corpus).select("row_no", "split")
    assert small.exceptAll(full.join(small.select("row_no"), "row_no")).count() == 0


def test_valid_share_is_close_on_a_large_key_range(spark):
    keys = spark.range(200_000).withColumnRenamed("id", "row_no")
    share = C.train_valid_split(keys).where(F.col("split") == "valid").count() / 200_000
    assert abs(share - 0.01) <= 0.002 + 3 * math.sqrt(0.0099 / 200_000)


def test_held_out_accuracy_beats_majority_share(spark, folder):
    # A larger holdout than the job's 1% so that the accuracy estimate means something.
    corpus = jobs.load_training_corpus(spark, folder)
    split = C.train_valid_split(corpus, train_size=0.8)
    vocab = V.fit_vocabulary(split.where(F.col("split") == "train"))
    ex = C.training_examples(split, vocab, key_cols=["row_no", "split"])
    train = ex.where(F.col("split") == "train").drop("split")
    held = ex.where(F.col("split") == "valid").drop("split")
    model = C.fit_classifier(train)
    ev = {r["split"]: r for r in C.evaluate(model, {"train": train, "valid": held}).collect()}
    assert ev["valid"]["rows"] > 50
    assert ev["valid"]["accuracy"] > _majority_share(held)
    assert ev["train"]["accuracy"] > _majority_share(train)


def test_classifier_training_reports_both_parts(spark, folder):
    ev = {r["split"]: r for r in jobs.classifier_training(spark, folder).collect()}
    assert set(ev) == {"train", "valid"}
    split = jobs.train_valid_split(spark, folder)
    for part, row in ev.items():
        assert row["rows"] == split.where(F.col("split") == part).count()
        assert 0.0 <= row["accuracy"] <= 1.0
        assert row["loss"] >= 0.0


def test_reloaded_model_predicts_as_before(spark, folder, tmp_out):
    clf = jobs.trained_classifier(spark, folder)
    _, train, _ = jobs._training_parts(spark, folder)
    before = C.predict(clf.model, train).select("row_no", "probability_negative")
    C.save_classifier(clf, f"{tmp_out}/copy")
    again = C.load_classifier(spark, f"{tmp_out}/copy")
    after = C.predict(again.model, train).select("row_no", "probability_negative")
    diff = before.join(after.withColumnRenamed("probability_negative", "p2"), "row_no") \
        .where(F.abs(F.col("probability_negative") - F.col("p2")) > 1e-12)
    assert diff.count() == 0
    assert again.max_length == V.DEFAULT_MAX_LENGTH and again.vocab_size == V.DEFAULT_VOCAB_SIZE
    assert again.vocab.count() == clf.vocab.count()


def test_train_classifier_predictions(spark, folder):
    out = jobs.train_classifier(spark, folder)
    assert out.columns == ["row_no", "label", "probability_negative", "prediction"]
    bad = out.where((F.col("prediction") == 1) != (F.col("probability_negative") > 0.5))
    assert bad.count() == 0
    assert out.where((F.col("probability_negative") < 0) | (F.col("probability_negative") > 1)).count() == 0
    acc = out.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > _majority_share(out)


def test_training_history_has_every_pass(spark, folder):
    rows = jobs.training_history(spark, folder).orderBy("pass_no").collect()
    assert [r["pass_no"] for r in rows] == [1, 2, 3, 4, 5]
    for r in rows:
        assert 0 <= r["train_accuracy"] <= 1 and 0 <= r["valid_accuracy"] <= 1
        assert r["train_loss"] >= 0 and r["valid_loss"] >= 0
    last = {x["split"]: x for x in jobs.evaluate_classifier(spark, folder).collect()}
    assert rows[-1]["train_accuracy"] == pytest.approx(last["train"]["accuracy"])


@pytest.mark.parametrize("name", [FOLDER, "odd"])
def test_review_classification_laws(spark, root, name):
    folder = f"{root}/{name}"
    first = jobs.review_classification(spark, folder)
    ids = read_table(spark, folder, "reviews").select("id").distinct().count()
    assert first.count() == ids
    assert first.select("review_id").distinct().count() == ids
    assert {r[0] for r in first.select("review_sentiment_class").distinct().collect()} <= {-1, 1}
    again = jobs.review_classification(spark, folder)
    assert first.exceptAll(again).count() == 0


def test_external_model_agrees_with_mllib(spark, folder):
    ext = jobs.score_with_external_model(spark, folder)
    ref = jobs.review_classification(spark, folder)
    joined = ext.join(ref.withColumnRenamed("review_sentiment_class", "ref"), "review_id")
    assert joined.count() == ref.count() == ext.count()
    assert joined.where(F.col("ref") != F.col("review_sentiment_class")).count() == 0
    sums = ext.select(F.max(F.abs(F.col("probability_positive") + F.col("probability_negative") - 1))).first()[0]
    assert sums < 1e-9
