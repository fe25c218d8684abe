"""Fixed schemas, column limits and keys of the staging and warehouse tables.

Staging tables mirror the raw sources column for column; warehouse tables follow the
star-schema DDL (four dimensions, two facts). Text limits count UTF-8 bytes, as the
warehouse's ``varchar(n)`` columns do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw film records bind by field name; release_date is read as text and parsed later.
MOVIES_RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("vote_average", T.DecimalType(10, 6)),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("genre_ids", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("overview", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("popularity", T.DecimalType(10, 6)),
    T.StructField("id_imdb", T.StringType()),
])

REVIEWS_RAW_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Tab-separated sources bind by position; every field is text.
CREDITS_COLUMNS = ["tconst", "ordering", "nconst", "category", "job", "characters"]
PEOPLE_COLUMNS = ["nconst", "primaryname", "birthyear", "deathyear",
                  "primaryprofession", "knownfortitles"]
MISSING_MARKER = "\\N"

TRAINING_COLUMNS = ["row_no", "text", "sentiment"]

# Categories that make a credit an acting credit (compared case-sensitively).
ACTING_CATEGORIES = ["actor", "actress"]

# Byte limits of the staged text columns, from the staging DDL.
STAGING_BYTE_LIMITS: dict[str, list[tuple[str, int]]] = {
    "movies": [("title", 256), ("original_language", 10), ("original_title", 256),
               ("genre_ids", 1024), ("backdrop_path", 1024), ("overview", 10000),
               ("poster_path", 1024), ("id_imdb", 32)],
    "reviews": [("author", 256), ("content", 40000), ("id", 40), ("url", 256)],
    "credits": [("tconst", 40), ("ordering", 10), ("nconst", 40), ("category", 256),
                ("job", 1024), ("characters", 1024)],
    "people": [("nconst", 40), ("primaryname", 256), ("birthyear", 10), ("deathyear", 10),
               ("primaryprofession", 256), ("knownfortitles", 256)],
}


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a warehouse table: column types, NOT NULL columns, byte limits, key."""

    name: str
    columns: list[tuple[str, str]]
    not_null: list[str]
    max_bytes: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


WAREHOUSE_TABLES: dict[str, TableSpec] = {
    "dim_dates": TableSpec(
        "dim_dates",
        [("date_id", "timestamp_ntz"), ("year", "int"), ("month", "int"), ("day", "int")],
        not_null=["date_id", "year", "month"],
        key=["date_id"],
    ),
    "dim_films": TableSpec(
        "dim_films",
        [("film_id", "string"), ("date_id", "timestamp_ntz"), ("title", "string")],
        not_null=["film_id", "date_id", "title"],
        max_bytes={"film_id": 32, "title": 256},
        key=["film_id"],
    ),
    "dim_cast": TableSpec(
        "dim_cast",
        [("cast_id", "string"), ("film_id", "string"), ("full_name", "string")],
        not_null=["cast_id", "film_id", "full_name"],
        max_bytes={"cast_id": 32, "film_id": 32, "full_name": 256},
        key=["cast_id"],
    ),
    "dim_reviews": TableSpec(
        "dim_reviews",
        [("review_id", "string"), ("film_id", "string"), ("text", "string")],
        not_null=["review_id", "film_id", "text"],
        max_bytes={"review_id": 32, "film_id": 32, "text": 40000},
        key=["review_id"],
    ),
    "fact_film_review_sentiments": TableSpec(
        "fact_film_review_sentiments",
        [("date_id", "timestamp_ntz"), ("film_id", "string"), ("review_id", "string"),
         ("review_sentiment_class", "int")],
        not_null=["date_id", "film_id", "review_id", "review_sentiment_class"],
        max_bytes={"film_id": 32, "review_id": 32},
        key=["date_id", "film_id", "review_id"],
    ),
    "fact_cast_review_sentiments": TableSpec(
        "fact_cast_review_sentiments",
        [("date_id", "timestamp_ntz"), ("cast_id", "string"), ("review_id", "string"),
         ("review_sentiment_class", "int")],
        not_null=["date_id", "cast_id", "review_id", "review_sentiment_class"],
        max_bytes={"cast_id": 32, "review_id": 32},
        key=["date_id", "cast_id", "review_id"],
    ),
}

# Declared references of the warehouse tables: table, column and the table where its values
# must occur in the column of the same name.
REFERENCES = [
    ("dim_films", "date_id", "dim_dates"),
    ("dim_cast", "film_id", "dim_films"),
    ("dim_reviews", "film_id", "dim_films"),
    ("fact_film_review_sentiments", "date_id", "dim_dates"),
    ("fact_film_review_sentiments", "film_id", "dim_films"),
    ("fact_film_review_sentiments", "review_id", "dim_reviews"),
    ("fact_cast_review_sentiments", "date_id", "dim_dates"),
    ("fact_cast_review_sentiments", "cast_id", "dim_cast"),
    ("fact_cast_review_sentiments", "review_id", "dim_reviews"),
]
