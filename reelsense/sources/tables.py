"""Access to the raw source tables kept as Parquet copies in one folder.

A folder holds ``movies``, ``reviews``, ``credits``, ``people`` and ``training_reviews``
(one ``<name>.parquet`` each), the raw sources as the loaders receive them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelsense.sources import staging

RAW_TABLES = ["movies", "reviews", "credits", "people", "training_reviews"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Staged:
    """The four typed staging tables of one source folder."""

    movies: DataFrame
    reviews: DataFrame
    credits: DataFrame
    people: DataFrame


def staged_sources(spark: SparkSession, folder: str) -> Staged:
    return Staged(
        movies=staging.stage_movies(read_table(spark, folder, "movies")),
        reviews=staging.stage_reviews(read_table(spark, folder, "reviews")),
        credits=staging.stage_credits(read_table(spark, folder, "credits")),
        people=staging.stage_people(read_table(spark, folder, "people")),
    )


def training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_training_corpus(read_table(spark, folder, "training_reviews"))
