"""A warehouse fed by a stream equals one that is built at once, however its reviews arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsense.plans import classifier, warehouse
from reelsense.sources.tables import read_table, staged_sources
from reelsense.sources.versions import TableStore
from reelsense.streaming import reviews as streams
from reelsense.streaming import warehouse as arrivals
from tests.test_streaming import _arrive, _write_parts


@pytest.fixture()
def by_text(monkeypatch):
    """Classes that follow from a text's hash, so that about half of all edits change them."""
    def score(_, rows, text):
        return rows.withColumn("review_sentiment_class", F.when(F.pmod(F.xxhash64(text), F.lit(2)) == 0, -1).otherwise(1))
    monkeypatch.setattr(classifier, "score_texts", score)


def rows(table):
    return sorted(map(str, table.collect()))


def assert_same_tables(found, wanted):
    for name, table in found.tables().items():
        assert rows(table) == rows(wanted.tables()[name].select(table.columns)), name


@pytest.mark.parametrize(("name", "merge_after"), [("sf0.01", 50), ("odd", 1)])
def test_equals_a_full_build_across_a_restart(spark, root, tmp_out, by_text, monkeypatch, name, merge_after):
    monkeypatch.setattr(arrivals, "MERGE_AFTER", merge_after)
    folder, inbox = f"{root}/{name}", f"{tmp_out}/inbox"
    parts, s = _write_parts(spark, folder, f"{tmp_out}/parts"), staged_sources(spark, folder)
    schema = read_table(spark, folder, "reviews").schema
    for arriving in (parts[:1], parts[1:3], parts[3:]):
        _arrive(spark, arriving, inbox)
        stream = streams.review_stream(spark, inbox, max_files_per_trigger=1, schema=schema)
        found = arrivals.run_warehouse(stream, s.movies, s.credits, s.people, None, f"{tmp_out}/kept")
    classes = classifier.classify_reviews(None, read_table(spark, folder, "reviews"))
    assert_same_tables(found, warehouse.build_warehouse(s.movies, s.reviews, s.credits, s.people, classes))


def test_edits_change_earlier_rows_and_replays_change_nothing(spark, root, tmp_out, monkeypatch):
    scored = []

    def score(_, reviews, text):
        scored.extend(r["review_id"] for r in reviews.collect())
        return reviews.withColumn("review_sentiment_class", F.when(F.contains(text, F.lit("bad")), -1).otherwise(1))
    monkeypatch.setattr(classifier, "score_texts", score)
    s = staged_sources(spark, f"{root}/sf0.001")
    film = s.movies.where("release_date is not null").groupBy("id").count().where("count = 1").first()["id"]
    kind = "id string, movie_id long, content string, updated_at timestamp_ntz, author string, url string"

    def batch(*reviews):
        return spark.createDataFrame([(i, film, text, dt.datetime(2020, 1, day), "a", "u") for i, text, day in reviews], kind)

    # reviews made up for the test; the first call only makes the empty warehouse
    batch().write.parquet(f"{tmp_out}/none")
    arrivals.run_warehouse(streams.review_stream(spark, f"{tmp_out}/none"), s.movies, s.credits, s.people, None, f"{tmp_out}/kept")
    store = lambda: TableStore(spark, f"{tmp_out}/kept")
    first = store().version

    def after(number, reviews):
        scored.clear()
        arrivals.add_reviews(reviews, number, None, f"{tmp_out}/kept")
        fact = store().read("fact_film_review_sentiments")
        return sorted((r["review_id"], r["review_sentiment_class"]) for r in fact.collect()), sorted(scored)

    assert after(11, batch(("r1", "good", 2), ("r2", "bad", 2))) == ([("r1", 1), ("r2", -1)], ["r1", "r2"])
    assert after(12, batch(("r1", "bad", 3), ("r2", "good", 1))) == ([("r1", -1), ("r1", -1), ("r2", -1), ("r2", -1)], ["r1"])
    assert after(12, batch(("r1", "bad", 3), ("r2", "good", 1))) == ([("r1", -1), ("r1", -1), ("r2", -1), ("r2", -1)], [])
    assert store().version == first + 2
