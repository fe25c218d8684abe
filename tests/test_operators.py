"""Join operators against brute-force results on small rows built here, odd rows included."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelsense.operators.joins import hot_keys, missing_values, not_in, salted_join
from reelsense.plans import warehouse as W
from tests.compare import rows, spark_rows


def _skewed(spark):
    # One film holds most reviews; a null film id and a film without reviews are included.
    reviews = ([("r%d" % i, "hot") for i in range(300)]
               + [("c%d" % i, "f%d" % (i % 7)) for i in range(40)]
               + [("n1", None), ("n2", None), ("dup", "f1"), ("dup", "f1")])
    films = [("hot", 1), ("hot", 2), ("f1", 3), ("f2", 4), ("f9", 5), (None, 6)]
    big = spark.createDataFrame(reviews, "review_id string, film_id string")
    small = spark.createDataFrame(films, "film_id string, date_id int")
    return big, small


def _brute(big, small, how):
    b, s = spark_rows(big), spark_rows(small)
    out = []
    for rec in b.itertuples(index=False):
        matches = [m for m in s.itertuples(index=False)
                   if rec.film_id is not None and m.film_id == rec.film_id]
        for m in matches:
            out.append((rec.review_id, rec.film_id, m.date_id))
        if how == "left" and not matches:
            out.append((rec.review_id, rec.film_id, None))
    return out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big, small = _skewed(spark)
    got = salted_join(big, small, "film_id", how, min_hot_rows=50)
    got_rows = rows(spark_rows(got.select("review_id", "film_id", "date_id")),
                    ["review_id", "film_id", "date_id"])
    want = rows(pd.DataFrame(_brute(big, small, how), columns=["review_id", "film_id", "date_id"]),
                ["review_id", "film_id", "date_id"])
    assert got_rows == want


def test_hot_keys_bound_and_threshold(spark):
    big, _ = _skewed(spark)
    hot = [r["film_id"] for r in hot_keys(big, "film_id", min_rows=50).collect()]
    assert hot == ["hot"]


def test_hot_rows_are_spread_over_salts(spark):
    big, small = _skewed(spark)
    joined = salted_join(big, small, "film_id", min_hot_rows=50)
    # every hot review meets both rows of the hot film exactly once
    per_review = joined.where(F.col("film_id") == "hot").groupBy("review_id").count()
    assert per_review.where(F.col("count") != 2).count() == 0
    assert per_review.count() == 300


def test_parts_of_a_hot_key_are_no_larger_than_the_threshold_allows(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    [hot] = hot_keys(rows, "k", min_rows=1000).collect()
    assert (hot["k"], hot["_parts"]) == ("hot", 20)
    salts = rows.where("k = 'hot'").groupBy(F.pmod(F.xxhash64("k", "id"), F.lit(20))).count().collect()
    assert len(salts) == 20
    assert max(r["count"] for r in salts) < 1300


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    without_null = spark.createDataFrame([(1,)], "k int")
    assert not_in(left, "k", with_null, "k").count() == 0
    assert [r[0] for r in not_in(left, "k", without_null, "k").collect()] == [2]


def test_missing_values_treats_null_as_equal(spark):
    expected = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    actual = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r[0] for r in missing_values(expected, actual).collect()) == [2]


def test_fact_film_reviews_with_hot_film(spark):
    big, small = _skewed(spark)
    reviews = big.select("review_id", "film_id", F.lit("text").alias("text"))
    films = small.where(F.col("film_id").isNotNull())
    fact = W.fact_film_reviews(films, reviews, None)
    assert fact.where(F.col("film_id") == "hot").count() == 600
    assert fact.where(F.col("review_id") == "dup").count() == 2
    assert fact.where(F.col("film_id").isNull()).count() == 0
    assert set(r[0] for r in fact.select("review_sentiment_class").distinct().collect()) == {0}


def test_apply_review_classes_keeps_rows(spark):
    fact = spark.createDataFrame([("a", 0), ("b", 0), ("a", 0), (None, 0)],
                                 "review_id string, review_sentiment_class int")
    updates = spark.createDataFrame([("a", 1), ("c", -1)], "review_id string, review_sentiment_class int")
    got = sorted((r[0] or "", r[1]) for r in W.apply_review_classes(fact, updates).collect())
    assert got == [("", 0), ("a", 1), ("a", 1), ("b", 0)]
    with pytest.raises(W.RepeatedKeyError):
        W.require_unique_keys(updates.unionByName(updates))


def test_check_no_missing_ids_from_queries(spark):
    from reelsense.plans.quality import check_no_missing_ids

    spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int").createOrReplaceTempView("expected_ids")
    spark.createDataFrame([(1,), (None,), (7,)], "k int").createOrReplaceTempView("actual_ids")
    result = check_no_missing_ids(spark.sql("SELECT k FROM expected_ids"),
                                  spark.sql("SELECT k FROM actual_ids"))
    row = result.summary.first()
    assert (row["expected"], row["actual"], row["passed"]) == (3, 2, False)
    assert [r[0] for r in result.offending.collect()] == [2]
    ok = check_no_missing_ids(spark.sql("SELECT k FROM actual_ids"), spark.sql("SELECT k FROM actual_ids"))
    assert ok.verdict()
