"""Scalar functions against Python computed row by row on a grid built here."""

from pyspark.sql import functions as F

from reelsense.functions.scalars import scale_score, standin_review_class, to_sentiment_class


def _python_score(x: int, top: int, scale: float = 2.5) -> float:
    return 0.0 if top == 0 else round(scale + scale * x / top, 2)


def test_scale_score_matches_python_rounding(spark):
    # x from -100 to 100 and top from -2 to 200, numbered from one range
    pairs = spark.range(201 * 203).select((F.floor(F.col("id") / 203) - 100).alias("x"),
                                          (F.col("id") % 203 - 2).alias("top"))
    got = pairs.select("x", "top", scale_score(F.col("x"), F.col("top")).alias("score")).collect()
    assert len(got) == 201 * 203
    bad = [(r["x"], r["top"], r["score"]) for r in got if r["score"] != _python_score(r["x"], r["top"])]
    assert bad == []


def test_scale_score_edges(spark):
    df = spark.createDataFrame([(5, 0), (-30, 10), (10, -10), (None, 10)], "x int, top int")
    got = [r[0] for r in df.select(scale_score(F.col("x"), F.col("top"))).collect()]
    assert got == [0.0, -5.0, 0.0, None]


def test_sentiment_class_tie_is_positive(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.4, 0.6), (0.6, 0.4)], "p double, n double")
    got = [r[0] for r in df.select(to_sentiment_class(F.col("p"), F.col("n"))).collect()]
    assert got == [1, -1, 1]


def test_standin_class_by_last_character(spark):
    ids = ["a0", "b5", "c6", "d9", "ef", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(standin_review_class(F.col("id"))).collect()]
    assert got == [-1, -1, 1, 1, 1, 1]
