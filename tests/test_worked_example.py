"""A small made-up warehouse and a few texts whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from reelsense.functions import text as T
from reelsense.operators.joins import not_in
from reelsense.plans import quality, reports, warehouse
from reelsense.plans import vocabulary as V
from reelsense.sources import raw

FILMS = [(1, "Alpha", "2001-03-04", "tt1", "[18, 35]", 7.0, 10), (2, "Beta", "2001-03-04", "tt2", "[35]", 4.0, 5), (3, "Alpha", "2005-12-31", "tt3", "none", 6.0, 0),
         (4, "Gamma", "2010-01-01", None, "[35,18]", None, 3), (5, "Undated", None, "tt5", "[1]", 9.0, 9), (6, "Unseen", "2012-06-15", "tt6", "[2]", 5.0, 1)]
REVIEWS = [("r1", 1, 1), ("r2", 1, 1), *[(f"r{n}", 2, -1) for n in (3, 4, 5, 6)], ("r7", 3, 1), ("r8", 4, 1), ("r9", 5, 1), ("r10", 99, -1)]
CREDITS = [("tt1", "nm1", "actor"), ("tt1", "nm2", "actress"), ("tt1", "nm3", "director"), ("tt2", "nm2", "actress"), ("tt2", "nm9", "actor"),
           ("tt3", "nm1", "actor"), ("tt5", "nm2", "actress"), ("tt6", "nm1", "actor")]


@pytest.fixture(scope="module")
def movies(spark):
    rows = spark.createDataFrame(FILMS, "id long, title string, day string, id_imdb string, genre_ids string, vote_average double, vote_count long")
    return rows.withColumn("release_date", F.to_timestamp_ntz("day", F.lit("yyyy-MM-dd")))


@pytest.fixture(scope="module")
def wh(spark, movies):
    reviews = spark.createDataFrame([(i, m, "t") for i, m, _ in REVIEWS], "id string, movie_id long, content string")
    scores = spark.createDataFrame([(i, c) for i, _, c in REVIEWS], "review_id string, review_sentiment_class int")
    people = spark.createDataFrame([("nm1", "One"), ("nm2", "Two"), ("nm3", "Three")], "nconst string, primaryname string")
    built = warehouse.build_warehouse(movies, reviews, spark.createDataFrame(CREDITS, "tconst string, nconst string, category string"), people, scores)
    return built, warehouse.scored_reviews(built.dim_reviews, scores)


def rows(table):
    return {tuple(r) for r in table.collect()}


def test_table_sizes(wh):
    assert [t.count() for t in wh[0].tables().values()] == [4, 5, 5, 10, 8, 9]


def test_sentiment_by_film_cast_and_year(wh):
    tables, scored = wh
    films = reports.normalize_sentiment(reports.film_sentiment(tables.dim_films, scored))
    assert rows(films) == {("Alpha", 3, 5.0), ("Gamma", 1, 3.33), ("Beta", -4, -0.83)}
    assert rows(reports.cast_sentiment(tables.dim_cast, tables.dim_films, scored)) == {("One", 9), ("Two", -4)}
    assert rows(reports.cast_sentiment(tables.dim_cast, tables.dim_films, scored, weighted=False)) == {("One", 3), ("Two", -2)}
    assert rows(reports.year_sentiment(tables.dim_films, scored)) == {(2001, -2), (2005, 1), (2010, 1)}
    assert reports.best_film(films).first()["title"] == "Alpha"


def test_rollup(wh):
    found = rows(reports.sentiment_rollup(wh[0].dim_films, wh[1]))
    assert {r for r in found if r[0] in ("total", "year")} == {
        ("total", None, None, None, 8, 4, 4, 0), ("year", 2001, None, None, 6, 2, 4, -2), ("year", 2005, None, None, 1, 1, 0, 1), ("year", 2010, None, None, 1, 1, 0, 1)}
    assert ("month", 2001, 3, None, 6, 2, 4, -2) in found and ("day", 2001, 3, 4, 6, 2, 4, -2) in found and len(found) == 10


def test_votes_genres_and_films_of_the_top_cast(spark, movies, wh):
    tables, scored = wh
    years = reports.year_sentiment(tables.dim_films, scored)
    assert rows(reports.votes_and_sentiment_by_year(movies, years)) == {(2001, -2, 5.5, 2), (2005, 1, None, 0), (2010, 1, None, 0), (2012, None, 5.0, 1)}
    assert rows(reports.genre_sentiment(movies, scored)) == {(18, 2, 3, 3, 1.0), (35, 3, 7, -1, -1 / 7), (None, 1, 1, 1, 1.0)}
    top = spark.createDataFrame([(1, "One"), (2, "Two")], "rank int, full_name string")
    assert rows(reports.top_cast_films(top, tables.dim_cast, tables.dim_films, scored)) == {
        (1, "One", "1", "Alpha", 2, 6), (1, "One", "3", "Alpha", 1, 3), (2, "Two", "1", "Alpha", 2, 4), (2, "Two", "2", "Beta", 4, -8)}


def test_checks(movies, wh):
    tables = wh[0]
    assert rows(quality.missing_review_ids(tables.dim_reviews, tables.fact_film)) == {("r9",), ("r10",)}
    assert rows(quality.check_film_count(movies, tables.dim_films).summary) == {("check_film_count", 4, 5, False)}
    assert rows(quality.check_reviews_in_facts(tables.dim_reviews, tables.fact_film).summary.select("actual")) == {(2,)}
    assert not_in(tables.dim_films, "film_id", tables.fact_film, "film_id").first()["film_id"] == "6"


def test_a_row_removed_from_a_dimension_is_a_violation(wh):
    held = wh[0].tables()
    held["dim_cast"] = held["dim_cast"].where("cast_id <> 'nm2'")
    report = quality.check_references(held)
    broken = {r["table_name"] + "." + r["column_name"]: r["violations"] for r in report.summary.where("not passed").collect()}
    # r9 and r10 are reviews of films without a dated row; nm2 has two reviews of Alpha and four of Beta
    assert broken == {"dim_reviews.film_id": 2, "fact_cast_review_sentiments.cast_id": 6}
    assert report.offending["fact_cast_review_sentiments", "cast_id"].count() == 6


def test_words_ids_and_padding(spark):
    corpus = spark.createDataFrame([(1, "Good, good film!"), (2, "Bad film<br />don't GO"), (3, "!!!")], "row_no long, text string")
    vocab = V.fit_vocabulary(corpus.where("row_no < 3"), vocab_size=5)
    assert {r["word"]: r["word_id"] for r in vocab.collect()} == {"<oov>": 1, "good": 2, "film": 3, "bad": 4}
    encoded = V.encode_texts(corpus, "text", vocab, 5).select("row_no", T.tokenize(F.col("text")), "ids", T.pad_sequence(F.col("ids"), 4))
    assert [list(r[1:]) for r in encoded.orderBy("row_no").collect()] == [
        [["good", "good", "film"], [2, 2, 3], [2, 2, 3, 0]], [["bad", "film", "br", "don't", "go"], [4, 3, 1, 1, 1], [3, 1, 1, 1]], [[], [], [0, 0, 0, 0]]]


def test_quartiles(spark):
    found = reports.describe_sentiment(spark.createDataFrame([(n,) for n in (1, 2, 3, 4)], "sentiment long")).first()
    assert (found["q25"], found["q50"], found["q75"]) == (1.75, 2.5, 3.25)


def test_json_lines_bind_by_name(spark, tmp_path):
    (tmp_path / "films.json").write_text('{"genre_ids": [18, 35], "release_date": "", "id": 7, "more": 1}\n{"id": 8}\n')
    found = raw.read_movies_json(spark, str(tmp_path / "films.json"))
    assert rows(found.select("id", "genre_ids", "release_date")) == {(7, "[18, 35]", ""), (8, None, None)}
