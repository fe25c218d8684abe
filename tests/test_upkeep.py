"""Deliveries taken in one after another give the tables of a full build. All rows are made up."""

import datetime as dt
import types

import pytest
from pyspark.sql import functions as F

from reelsense.plans import classifier, upkeep, warehouse
from reelsense.sources import staging as S
from reelsense.sources.versions import TableStore

MOVIES = "id long, title string, release_date string, id_imdb string"
REVIEWS = "id string, movie_id long, content string, updated_at timestamp_ntz, author string, url string"
CREDITS = "tconst string, ordering string, nconst string, category string, job string, characters string"
PEOPLE = "nconst string, primaryname string, birthyear string, deathyear string, primaryprofession string, knownfortitles string"


@pytest.fixture()
def deliver(spark, tmp_out, monkeypatch):
    """Take in made-up tables and compare the kept warehouse with a full build; returns the delivery and the ids scored."""
    scored = []

    def classify(_, reviews):
        latest = classifier.latest_versions(reviews)
        scored.append(sorted(r["id"] for r in latest.collect()))
        return latest.select(F.col("id").alias("review_id"), F.when(F.contains("content", F.lit("bad")), -1).otherwise(1).alias("review_sentiment_class"))

    monkeypatch.setattr(upkeep.C, "classify_reviews", classify)

    def take(movies, reviews):
        raw = {"movies": spark.createDataFrame(movies, MOVIES), "credits": spark.createDataFrame(
                   [("tt1", "1", "n1", "actor", "\\N", "\\N"), ("tt2", "1", "n1", "actress", "\\N", "\\N"), ("tt2", "2", "n2", "actor", "\\N", "\\N")], CREDITS),
               "people": spark.createDataFrame([("n1", "One", "", "", "", ""), ("n2", "Two", "", "", "", "")], PEOPLE),
               "reviews": spark.createDataFrame([(i, m, t, dt.datetime(2020, 1, day), "a", "u") for i, m, t, day in reviews], REVIEWS)}
        for name, kind in (("video", "boolean"), ("vote_count", "long"), ("vote_average", "decimal(10,6)"), ("original_language", "string"),
                           ("original_title", "string"), ("genre_ids", "string"), ("backdrop_path", "string"), ("adult", "boolean"),
                           ("overview", "string"), ("poster_path", "string"), ("popularity", "decimal(10,6)")):
            raw["movies"] = raw["movies"].withColumn(name, F.lit(None).cast(kind))
        scored.clear()
        delivery = upkeep.take_in(spark, raw, types.SimpleNamespace(), tmp_out)
        now = list(scored)
        full = warehouse.build_warehouse(S.stage_movies(raw["movies"]), S.stage_reviews(raw["reviews"]), S.stage_credits(raw["credits"]),
                                         S.stage_people(raw["people"]), classify(None, raw["reviews"])).tables()
        for name, kept in warehouse.read_warehouse(TableStore(spark, tmp_out)).tables().items():
            assert sorted(map(str, kept.collect())) == sorted(map(str, full[name].select(kept.columns).collect())), name
        return ({r["review_id"]: (r["status"], r["review_sentiment_class"]) for r in delivery.reviews.collect()},
                {r["film_id"]: r["status"] for r in delivery.films.collect()}, now[0] if now else [])

    return take


FILMS = [(1, "Alpha", "2001-03-04", "tt1"), (2, "Beta", "2005-12-31", "tt2"), (3, "Undated", "", "tt3")]


def test_only_new_and_edited_reviews_are_scored(deliver):
    first = [("r1", 1, "good", 1), ("r2", 1, "bad", 1), ("r3", 2, None, 1), ("r4", 9, "good", 1), ("r5", 2, "good", 2)]
    reviews, films, scored = deliver(FILMS, first)
    assert scored == ["r1", "r2", "r3", "r4", "r5"] and set(films.values()) == {"new"}
    # an edit, a late older version, null against empty text, a copy, a review that moved, new ones
    second = [*first, ("r1", 1, "bad", 2), ("r5", 2, "bad", 1), ("r3", 2, "", 2), ("r2", 1, "bad", 1), ("r4", 2, "good", 3), ("r6", 2, "bad", 1), ("r7", 8, "good", 1)]
    reviews, films, scored = deliver(FILMS, second)
    assert reviews == {"r1": ("edited", -1), "r2": ("unchanged", -1), "r3": ("edited", 1), "r4": ("unchanged", 1),
                       "r5": ("unchanged", 1), "r6": ("new", -1), "r7": ("new", 1)}
    assert scored == ["r1", "r3", "r6", "r7"] and set(films.values()) == {"unchanged"}
    assert deliver(FILMS, second)[2] == []


def test_a_delivery_with_new_reviews_only_and_one_that_lacks_some(deliver):
    first = [("r1", 1, "good", 1), ("r2", 2, "bad", 1)]
    deliver(FILMS, first)
    assert deliver(FILMS, [*first, ("r3", 1, "bad", 1)])[2] == ["r3"]
    reviews, _, scored = deliver(FILMS, first[1:])
    assert reviews == {"r2": ("unchanged", -1)} and scored == []


def test_a_changed_catalogue_scores_nothing(deliver):
    reviews = [("r1", 1, "good", 1), ("r2", 2, "bad", 1), ("r3", 3, "good", 1)]
    deliver(FILMS, reviews)
    changed = [(1, "Alpha II", "2001-03-04", "tt1"), (3, "Dated", "2009-01-01", "tt3"), (3, "Dated", "2009-01-01", "tt3")]
    _, films, scored = deliver(changed, reviews)
    assert films == {"1": "changed", "2": "removed", "3": "new"} and scored == []


def test_a_new_classifier_reaches_every_table(spark, deliver, tmp_out, monkeypatch):
    films = [*FILMS, (2, "Beta", "2005-12-31", "tt2")]
    reviews = [("r1", 1, "good", 1), ("r2", 1, "bad", 1), ("r3", 2, "bad", 1), ("r3", 2, "bad", 1), ("r4", 9, "good", 1)]
    deliver(films, reviews)
    raw = spark.createDataFrame([(i, m, t, dt.datetime(2020, 1, day), "a", "u") for i, m, t, day in reviews], REVIEWS)
    monkeypatch.setattr(upkeep.C, "classify_reviews", lambda _, table: table.select(
        F.col("id").alias("review_id"), F.when(F.col("id") == "r1", -1).otherwise(1).alias("review_sentiment_class")).distinct())
    changes = {r["title"]: tuple(r)[1:] for r in upkeep.roll_out(spark, raw, None, tmp_out).collect()}
    # two rows of the film Beta and two of its review: each review row counts four times
    assert changes == {"Alpha": (2, 1, 1, 0, 0), "Beta": (8, 8, 0, -8, 8)}
    store = TableStore(spark, tmp_out)
    for fact in ("fact_film_review_sentiments", "fact_cast_review_sentiments"):
        assert {(r["review_id"], r["review_sentiment_class"]) for r in store.read(fact).collect()} == {("r1", -1), ("r2", 1), ("r3", 1)}
    assert store.read("review_state").where("review_sentiment_class = -1").count() == 1
