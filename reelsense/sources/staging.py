"""Typed staging of the raw sources.

Each ``stage_*`` function takes a raw DataFrame as a reader produced it (JSON lines bound by
field name, tab-separated text bound by position, or a Parquet copy of either) and returns
the staging table: fixed columns and types, missing-value markers mapped to NULL, nothing
trimmed or case-folded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.schemas import (CREDITS_COLUMNS, MISSING_MARKER, MOVIES_RAW_SCHEMA,
                               PEOPLE_COLUMNS)

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BLANK_PATTERN = r"^\s*$"


def parse_release_date(raw: Column) -> Column:
    """Blank text becomes NULL, ``YYYY-MM-DD`` becomes that day at midnight.

    Anything else raises when the row is evaluated, which fails the whole load. Tables are
    written as new versions, so the last good one stays.
    """
    text = raw.cast("string")
    valid = text.rlike(DATE_PATTERN) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull()
    return (F.when(text.isNull() | text.rlike(BLANK_PATTERN), F.lit(None).cast("timestamp_ntz"))
            .when(valid, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd")))
            .otherwise(F.raise_error(F.concat(F.lit("malformed release_date: "), text))
                       .cast("timestamp_ntz")))


def stage_movies(raw: DataFrame) -> DataFrame:
    """Film staging: the fifteen fixed columns bound by name, release_date parsed."""
    cols = []
    for fld in MOVIES_RAW_SCHEMA.fields:
        if fld.name == "release_date":
            cols.append(parse_release_date(F.col(fld.name)).alias(fld.name))
        else:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
    return raw.select(*cols)


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Review staging: author, content, id, url, movie_id; values unchanged."""
    return raw.select(
        F.col("author").cast("string"), F.col("content").cast("string"),
        F.col("id").cast("string"), F.col("url").cast("string"),
        F.col("movie_id").cast("bigint"))


def _null_marker(c: Column) -> Column:
    return F.when((c == F.lit(MISSING_MARKER)) | (c == F.lit("")), F.lit(None).cast("string")) \
        .otherwise(c)


def _stage_delimited(raw: DataFrame, columns: list[str]) -> DataFrame:
    # Fields bind by position; the header line is the row equal to the column names.
    positional = raw.select(*[F.col(src).cast("string").alias(dst)
                              for src, dst in zip(raw.columns[:len(columns)], columns)])
    is_header = reduce(lambda a, b: a & b,
                       [F.col(c).eqNullSafe(F.lit(c)) for c in columns])
    return positional.where(~is_header).select(*[_null_marker(F.col(c)).alias(c) for c in columns])


def stage_credits(raw: DataFrame) -> DataFrame:
    """Credit staging: header line dropped, ``\\N`` and empty fields to NULL, quotes kept."""
    return _stage_delimited(raw, CREDITS_COLUMNS)


def stage_people(raw: DataFrame) -> DataFrame:
    """Person staging: header line dropped, ``\\N`` and empty fields to NULL."""
    return _stage_delimited(raw, PEOPLE_COLUMNS)


def stage_training_corpus(raw: DataFrame) -> DataFrame:
    """Labelled corpus: keep rows with a text and a label of exactly ``0`` or ``1``.

    Label 0 means positive and 1 negative. Malformed labels are bad lines and are
    skipped rather than failing the load.
    """
    label = F.col("sentiment").cast("string")
    return (raw.where(F.col("text").isNotNull() & label.isin("0", "1"))
            .select(F.col("row_no").cast("bigint"), F.col("text").cast("string"),
                    label.cast("int").alias("sentiment")))
