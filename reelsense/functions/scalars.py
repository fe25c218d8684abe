"""Column expressions shared by the warehouse, the reports and the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCALE = 2.5


def standin_review_class(review_id: Column) -> Column:
    """Deterministic stand-in for the classifier: -1 when the id ends in 0-5, else +1.

    Lets the warehouse and its reports be built and compared exactly without a model.
    """
    return F.when(F.substring(review_id, -1, 1).isin("0", "1", "2", "3", "4", "5"), F.lit(-1)) \
        .otherwise(F.lit(1)).cast("int")


def date_parts(ts: Column) -> list[Column]:
    """Calendar year, month and day of a timestamp, as integers."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day")]


def round2(x: Column) -> Column:
    """Round a double to two decimals by its exact binary value (ties to even).

    ``format_number`` with an explicit pattern rounds the exact binary value, as Python's
    ``round(x, 2)`` does; Spark's ``round`` rounds the decimal representation instead.
    """
    return F.call_function("format_number", x.cast("double"), F.lit("0.00")).cast("double")


def scale_score(x: Column, top: Column, scale: float = DEFAULT_SCALE) -> Column:
    """Map a sentiment sum to a 0-to-`2*scale` score against the top sum ``top``.

    ``scale + scale * x / top`` in doubles, rounded to two decimals; 0.0 when ``top`` is 0.
    Not clamped: below 0 when ``x < -top``, reversed when ``top`` is negative.
    """
    raw = F.lit(float(scale)) + F.lit(float(scale)) * x.cast("double") / top.cast("double")
    return F.when(top != 0, round2(raw)).otherwise(F.lit(0.0))


def to_sentiment_class(p_positive: Column, p_negative: Column) -> Column:
    """-1 when the negative label is strictly more probable, else +1 (a tie is positive)."""
    return F.when(p_negative > p_positive, F.lit(-1)).otherwise(F.lit(1)).cast("int")


def report_title_date(run_ts: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD`` of the run, for the report title."""
    return F.date_format(run_ts, "yyyy-MM-dd")


def report_epoch(run_ts: Column) -> Column:
    """Whole epoch seconds of the run, used in the published folder name."""
    return F.unix_timestamp(run_ts.cast("timestamp"))
