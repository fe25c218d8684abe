"""Costs that must not grow faster than the input."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import functions as F

from reelsense.functions.text import look_up, make_encoder
from reelsense.operators.joins import split_by_keys
from reelsense.plans import classifier as C
from reelsense.plans import sequence
from reelsense.plans import vocabulary as V


def test_scoring_costs_the_same_with_many_telling_features(spark):
    """Picking columns one by one took every text longer, the more features were telling."""
    rows = [(n, ("good fun " if n % 2 else "bad bore ") + f"w{n % 7}", n % 2) for n in range(60)]
    corpus = spark.createDataFrame(rows, "row_no long, text string, sentiment int")
    counted = sequence.with_counts(C.training_examples(corpus, V.fit_vocabulary(corpus)))
    model = sequence.fit_sequence_classifier(counted)
    chosen = next(stage for stage in model.stages if isinstance(stage, ElementwiseProduct))
    assert set(np.flatnonzero(chosen.getScalingVec().toArray())) == set(sequence.telling_features(counted))
    whole, rest = (C.evaluate(m, {"all": counted.drop(*gone)}).first()
                   for m, gone in ((model, ["_counts"]), (sequence.from_counts(model), [])))
    assert whole == rest and whole["accuracy"] == 1.0


def test_encoding_makes_no_python_strings(spark):
    """A worker must not need many times the memory of its batch."""
    encode = make_encoder(["a", "b"], [2, 3]).func
    tokens = pa.array([["a", "c", "b"], None, [], ["b"]])
    assert encode(tokens).to_pylist() == [[2, 1, 3], None, [], [3]]
    assert encode(tokens.slice(3)).to_pylist() == [[3]]
    batch = pa.array([[f"word{n}" for n in range(500)]] * 1000)
    tracemalloc.start()
    encode(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * 500_000


def test_encoding_starts_no_python_workers(spark, monkeypatch):
    """Executors must need no memory for Python, however many texts they encode."""
    rows = [(1, "Good \u00e9t\u00e9 good \U0001f600 it's"), (2, None), (3, ""), (4, "w" * 2000 + " rare \u00e9t\u00e9 good"), (5, "a\\b \r nul\x00 good")]
    texts = spark.createDataFrame(rows, "row_no long, text string").coalesce(1).checkpoint()
    vocab = V.fit_vocabulary(texts.where("row_no <> 4")).checkpoint()
    inside = V.encode_texts(texts, "text", vocab, 50, 3)
    assert "Python" not in inside._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(V, "fits_plan", lambda words: False)
    outside = V.encode_texts(texts, "text", vocab, 50, 3)
    assert "Python" in outside._jdf.queryExecution().executedPlan().toString()
    ids = {r["row_no"]: r["ids"] for r in inside.collect()}
    assert ids == {r["row_no"]: r["ids"] for r in outside.collect()}
    assert ids[2] == ids[3] == [] and ids[4][0] == 1 and ids[4][2] == 2
    monkeypatch.undo()
    assert V.fits_plan(["w"] * 20_000) and not V.fits_plan(["w"] * 20_001) and not V.fits_plan(["w" * 1001])


def test_vocabulary_at_the_plan_limit_is_found_whole(spark):
    words = [f"w{n}" for n in range(20_000)]
    tokens = spark.range(20_010).select(F.array(F.format_string("w%d", "id")).alias("tokens"), "id")
    found = tokens.select("id", look_up(F.col("tokens"), words, list(range(2, 20_002)))[0].alias("word_id"))
    assert found.where("word_id <> if(id < 20000, id + 2, 1)").isEmpty()


def test_only_rows_that_may_match_are_joined(spark):
    rows = spark.range(2000).selectExpr("if(id = 7, null, string(id)) AS id", "id AS n")
    few = spark.createDataFrame([("3",), ("1999",), ("elsewhere",), (None,)], "id string")
    maybe, others = split_by_keys(rows, "id", few)
    assert {3, 7, 1999} <= {r["n"] for r in maybe.collect()}
    assert maybe.count() < 10
    assert maybe.union(others).exceptAll(rows).isEmpty() and maybe.count() + others.count() == 2000
    assert split_by_keys(rows, "id", few.limit(0))[1].count() == 2000


def test_words_counted_by_fold_give_the_vocabulary_of_the_others(spark):
    rows = [(n, f"w{n % 5} w{n % 3} W{n % 11}", n % 3) for n in range(50)]
    corpus = spark.createDataFrame(rows, "row_no long, text string, fold int")
    counts = V.word_counts(corpus, by=("fold",)).where("fold <> 1")
    merged = counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.min("_first").alias("_first"))
    assert V.top_words(merged, 9).collect() == V.fit_vocabulary(corpus.where("fold <> 1"), vocab_size=9).collect()
