"""Star-schema builders: four dimensions and two sentiment facts.

Dimensions keep the source grain (no deduplication), so a film listed twice is two
``dim_films`` rows and doubles its reviews in the facts, exactly as the warehouse SQL does.
Facts are written once, already scored: review classes are attached at review grain,
before the fan-out to films and credits, so every review is scored exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.functions.scalars import date_parts, standin_review_class
from reelsense.operators.joins import salted_join
from reelsense.schemas import ACTING_CATEGORIES, WAREHOUSE_TABLES
from reelsense.sources.versions import TableStore


def dim_dates(movies: DataFrame) -> DataFrame:
    """Each distinct non-null release date with its year, month and day."""
    dates = movies.where(F.col("release_date").isNotNull()).select("release_date").distinct()
    return dates.select(F.col("release_date").alias("date_id"), *date_parts(F.col("release_date")))


def dim_films(movies: DataFrame) -> DataFrame:
    """``id`` (as decimal text), release date and title of every dated film row."""
    return movies.where(F.col("release_date").isNotNull()).select(
        F.col("id").cast("string").alias("film_id"),
        F.col("release_date").alias("date_id"),
        F.col("title"))


def acting_credits(credits: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Credit x person x dated film combinations for acting credits.

    Credits are concentrated on a few people, so the person join splits hot ``nconst``
    keys. The film side joins on the external title key ``id_imdb``.
    """
    acting = credits.where(F.col("category").isin(*ACTING_CATEGORIES)).select("tconst", "nconst")
    named = salted_join(acting, people.select("nconst", "primaryname"), "nconst")
    dated = movies.where(F.col("release_date").isNotNull()).select(
        F.col("id_imdb").alias("tconst"), F.col("id"))
    return named.join(dated, "tconst")


def dim_cast(credits: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per acting credit on a dated film: person key, film id and person name."""
    return acting_credits(credits, people, movies).select(
        F.col("nconst").alias("cast_id"),
        F.col("id").cast("string").alias("film_id"),
        F.col("primaryname").alias("full_name"))


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """Every staged review row, unfiltered: id, film id as text, content."""
    return reviews.select(
        F.col("id").alias("review_id"),
        F.col("movie_id").cast("string").alias("film_id"),
        F.col("content").alias("text"))


def standin_scores(dim_reviews_df: DataFrame) -> DataFrame:
    """One stand-in class per distinct review id (see ``standin_review_class``)."""
    ids = dim_reviews_df.select("review_id").distinct()
    return ids.select("review_id", standin_review_class(F.col("review_id"))
                      .alias("review_sentiment_class"))


Scores = "DataFrame | Callable[[Column], Column] | None"


def scored_reviews(dim_reviews_df: DataFrame, scores) -> DataFrame:
    """Review rows (film_id, review_id) with their class; 0 where a review is unscored.

    ``scores`` is a table with one row per review id, a function of the review id column
    (such as ``standin_review_class``, applied in place without a join), or ``None``,
    which seeds every review with class 0.
    """
    base = dim_reviews_df.select("film_id", "review_id")
    if scores is None:
        return base.withColumn("review_sentiment_class", F.lit(0))
    if callable(scores):
        return base.withColumn("review_sentiment_class",
                               scores(F.col("review_id")).cast("int"))
    # Copies of a review are equal rows, which no salt tells apart; adaptive execution splits them.
    scored = base.join(scores.select("review_id", "review_sentiment_class"), "review_id", "left")
    return (scored
            .select("film_id", "review_id",
                    F.coalesce(F.col("review_sentiment_class"), F.lit(0))
                    .cast("int").alias("review_sentiment_class")))


def fact_film_reviews(films: DataFrame, reviews: DataFrame, scores: Scores) -> DataFrame:
    """One row per (film row, review row) with equal film_id, carrying the review's class.

    The review side is skewed (one film may hold a large share of all reviews), so the
    join splits hot film ids across salts.
    """
    scored = scored_reviews(reviews, scores).where(F.col("film_id").isNotNull())
    joined = salted_join(scored, films.select("film_id", "date_id"), "film_id")
    return joined.select("date_id", "film_id", "review_id",
                         F.col("review_sentiment_class").cast("int"))


def fact_cast_reviews(cast: DataFrame, films: DataFrame, reviews: DataFrame,
                      scores: Scores, by_film: bool = False) -> DataFrame:
    """One row per (cast row, film row, review row) sharing film_id.

    Credits meet film rows first (credit grain), then the skewed review side joins with
    hot film ids split across salts. ``by_film`` adds the film id that a row comes from.
    """
    credit_films = cast.select("cast_id", "film_id").join(
        films.select("film_id", "date_id"), "film_id")
    scored = scored_reviews(reviews, scores).where(F.col("film_id").isNotNull())
    joined = salted_join(scored, credit_films, "film_id")
    return joined.select("date_id", "cast_id", "review_id",
                         F.col("review_sentiment_class").cast("int"), *["film_id"] * by_film)


def apply_review_classes(fact: DataFrame, updates: DataFrame, key: str = "review_id",
                         column: str = "review_sentiment_class") -> DataFrame:
    """Set ``column`` on every fact row whose ``key`` has an update; other rows keep theirs.

    ``updates`` must hold one row per key. No row is added or removed. The result is a new
    DataFrame: write it to a new location (Parquet tables are not updated in place).
    Use ``require_unique_keys`` first to reject repeated update keys.
    """
    upd = updates.select(F.col(key), F.col(column).alias("_new"))
    return (fact.join(upd, key, "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column)).cast("int"))
            .drop("_new")
            .select(*fact.columns))


class RepeatedKeyError(ValueError):
    """Raised when an update table holds a key more than once."""


def require_unique_keys(updates: DataFrame, key: str = "review_id") -> DataFrame:
    """Return ``updates`` after checking that no key appears on two rows.

    Runs one partially aggregated count per key (a distributed job returning at most one
    row) and raises ``RepeatedKeyError`` before anything is written.
    """
    dup = updates.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise RepeatedKeyError(f"repeated update key: {dup[0][key]!r}")
    return updates


@dataclass
class Warehouse:
    """The six warehouse tables of one build."""

    dim_dates: DataFrame
    dim_films: DataFrame
    dim_cast: DataFrame
    dim_reviews: DataFrame
    fact_film: DataFrame
    fact_cast: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_dates": self.dim_dates,
            "dim_films": self.dim_films,
            "dim_cast": self.dim_cast,
            "dim_reviews": self.dim_reviews,
            "fact_film_review_sentiments": self.fact_film,
            "fact_cast_review_sentiments": self.fact_cast,
        }


def build_warehouse(movies: DataFrame, reviews: DataFrame, credits: DataFrame,
                    people: DataFrame, scores: Scores) -> Warehouse:
    """All six tables from the four staging tables and per-review scores."""
    films = dim_films(movies)
    revs = dim_reviews(reviews)
    cast = dim_cast(credits, people, movies)
    return Warehouse(
        dim_dates=dim_dates(movies),
        dim_films=films,
        dim_cast=cast,
        dim_reviews=revs,
        fact_film=fact_film_reviews(films, revs, scores),
        fact_cast=fact_cast_reviews(cast, films, revs, scores),
    )


def write_warehouse(wh: Warehouse, store: TableStore) -> Warehouse:
    """Write every table anew to ``store`` and read them back; publishing is left to the caller."""
    for name, df in wh.tables().items():
        store.replace(name, df.select(*[c for c, _ in WAREHOUSE_TABLES[name].columns]))
    return read_warehouse(store)


def read_warehouse(store: TableStore) -> Warehouse:
    return Warehouse(*[store.read(name) for name in WAREHOUSE_TABLES])
