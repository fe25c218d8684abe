"""Sentiment rollups, rankings and distributions over the warehouse.

The warehouse report sums classes over fact x dimension joins (film fact x ``dim_films``,
cast fact x ``dim_cast``), where repeated dimension rows multiply. Those sums factor
through per-film and per-person totals, so the rollups here aggregate at film and person
grain first and never rebuild the fact fan-out:

* ``film_totals``: per film id, ``s`` = class sum of its reviews, ``n`` = its film rows, and
  ``w = n * s``, which is that film id's class sum in the film fact.
* per title: sum of ``w`` over the title's film rows.
* per year: sum of ``s`` over dated film rows of the year.
* per person: ``p`` = sum of ``w`` over the person's credits (their cast-fact sum); the report
  multiplies ``p`` by the person's credit count (the key join repeats it), unless unweighted.

Every result equals the direct join, which ``*_from_facts`` compute from written facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.functions.scalars import DEFAULT_SCALE, scale_score

CLASS = "review_sentiment_class"


# ---------------------------------------------------------------- rollups from dimensions

def film_totals(films: DataFrame, scored: DataFrame) -> DataFrame:
    """Per film id with reviews: ``s`` (review class sum), ``n`` (film rows), ``w = n * s``.

    ``scored`` holds (film_id, review_id, class) at review grain. Both aggregations are
    partial per task, so a film holding a large share of reviews costs one row per task.
    """
    s = (scored.where(F.col("film_id").isNotNull()).groupBy("film_id")
         .agg(F.sum(CLASS).cast("bigint").alias("s")))
    n = films.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    return s.join(n, "film_id").withColumn("w", F.col("n") * F.col("s"))


def _totals(films: DataFrame, scored: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    return film_totals(films, scored) if totals is None else totals


def film_sentiment(films: DataFrame, scored: DataFrame | None,
                   totals: DataFrame | None = None) -> DataFrame:
    """Class sum per title over film fact x ``dim_films`` (titles compare exactly).

    ``totals`` (from ``film_totals``) replaces ``scored`` when it is already computed.
    """
    totals = _totals(films, scored, totals).select("film_id", "w")
    return (films.select("film_id", "title").join(totals, "film_id")
            .groupBy("title").agg(F.sum("w").cast("bigint").alias("sentiment")))


def title_weights(films: DataFrame) -> DataFrame:
    """Per (film_id, title): how many times one review of that film counts for the title.

    The title sum joins the film fact (one row per film row and review) to the film rows
    again, so a review of a film with ``n`` rows counts ``n`` times for each of them.
    """
    n = films.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    c = films.groupBy("film_id", "title").agg(F.count(F.lit(1)).alias("c"))
    return c.join(n, "film_id").select("film_id", "title", (F.col("n") * F.col("c")).alias("weight"))


def sentiment_changes(films: DataFrame, reclassified: DataFrame) -> DataFrame:
    """What new review classes change per title, over the same pairs that ``film_sentiment`` sums.

    ``reclassified`` holds one row per review row: ``film_id`` and the classes ``before`` and ``after``.
    """
    sums = {"pairs": F.lit(1), "turned_positive": (F.col("before") < F.col("after")).cast("long"),
            "turned_negative": (F.col("before") > F.col("after")).cast("long"),
            "sentiment_before": F.col("before"), "sentiment_after": F.col("after")}
    by_film = reclassified.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    return by_film.join(title_weights(films), "film_id").groupBy("title").agg(
        *[F.sum(F.col(name) * F.col("weight")).cast("bigint").alias(name) for name in sums])


def year_sentiment(films: DataFrame, scored: DataFrame | None,
                   totals: DataFrame | None = None) -> DataFrame:
    """Class sum per film release year; years without fact rows are absent."""
    totals = _totals(films, scored, totals).select("film_id", "s")
    return (films.select("film_id", F.year("date_id").alias("year")).join(totals, "film_id")
            .groupBy("year").agg(F.sum("s").cast("bigint").alias("sentiment")))


def cast_sentiment_by_year(cast: DataFrame, films: DataFrame, scored: DataFrame) -> DataFrame:
    """Credit-weighted class sum per release year and full name.

    Reviews are summed per film and film rows counted per year before they meet the credits,
    so the product of credits and reviews is never built.
    """
    sums = scored.groupBy("film_id").agg(F.sum("review_sentiment_class").alias("s"))
    years = films.groupBy("film_id", F.year("date_id").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    own = (cast.select("cast_id", "film_id").join(years, "film_id").join(sums, "film_id")
           .groupBy("cast_id", "year").agg(F.sum(F.col("s") * F.col("n")).alias("p")))
    credits = cast.groupBy("cast_id", "full_name").agg(F.count(F.lit(1)).alias("credits"))
    return (own.join(credits, "cast_id").groupBy("year", "full_name")
            .agg(F.sum(F.col("p") * F.col("credits")).cast("bigint").alias("sentiment")))


def cast_totals(cast: DataFrame, films: DataFrame, scored: DataFrame | None,
                totals: DataFrame | None = None) -> DataFrame:
    """Per person with cast-fact rows: ``p`` (their cast-fact class sum), ``credits``, name."""
    totals = _totals(films, scored, totals).select("film_id", "w")
    p = (cast.select("cast_id", "film_id").join(totals, "film_id")
         .groupBy("cast_id").agg(F.sum("w").cast("bigint").alias("p")))
    credits = cast.groupBy("cast_id", "full_name").agg(F.count(F.lit(1)).alias("credits"))
    return p.join(credits, "cast_id")


def cast_sentiment(cast: DataFrame, films: DataFrame, scored: DataFrame | None,
                   weighted: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """Class sum per full name over cast fact x ``dim_cast`` joined on ``cast_id``.

    The key join repeats each person's sum once per acting credit (``weighted``); with
    ``weighted=False`` every cast-fact row counts once.
    """
    t = cast_totals(cast, films, scored, totals)
    value = F.col("p") * F.col("credits") if weighted else F.col("p")
    return t.groupBy("full_name").agg(F.sum(value).cast("bigint").alias("sentiment"))


# ------------------------------------------------------------ rollups from written facts

def film_sentiment_from_facts(fact_film: DataFrame, films: DataFrame) -> DataFrame:
    """As ``film_sentiment``, from a written film fact: aggregate per film id, then join."""
    per_film = fact_film.groupBy("film_id").agg(F.sum(CLASS).alias("w"))
    return (films.select("film_id", "title").join(per_film, "film_id")
            .groupBy("title").agg(F.sum("w").cast("bigint").alias("sentiment")))


def year_sentiment_from_facts(fact_film: DataFrame, dates: DataFrame) -> DataFrame:
    per_date = fact_film.groupBy("date_id").agg(F.sum(CLASS).alias("w"))
    return (dates.select("date_id", "year").join(per_date, "date_id")
            .groupBy("year").agg(F.sum("w").cast("bigint").alias("sentiment")))


def cast_sentiment_from_facts(fact_cast: DataFrame, cast: DataFrame,
                              weighted: bool = True) -> DataFrame:
    per_cast = fact_cast.groupBy("cast_id").agg(F.sum(CLASS).alias("p"))
    credits = cast.groupBy("cast_id", "full_name").agg(F.count(F.lit(1)).alias("credits"))
    value = F.col("p") * F.col("credits") if weighted else F.col("p")
    return (per_cast.join(credits, "cast_id")
            .groupBy("full_name").agg(F.sum(value).cast("bigint").alias("sentiment")))


# ------------------------------------------------------------------- scores and rankings

def normalize_sentiment(df: DataFrame, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Add ``normalized_sentiment``: the 0-to-5 score against the largest ``sentiment``.

    The maximum is a scalar subquery (one aggregate job), not a join.
    """
    top = df.select(F.max("sentiment")).scalar()
    return df.withColumn("normalized_sentiment", scale_score(F.col("sentiment"), top, scale))


def ranked(df: DataFrame, label: str, k: int = 10, best: bool = True) -> DataFrame:
    """The ``k`` best (or worst) rows by ``sentiment`` with ``rank`` 1..k.

    Ties go to the label first in code-point order, a NULL label last. The sort is a
    distributed top-k (``TakeOrderedAndProject``); numbering runs on those k rows only.
    """
    order = [F.desc("sentiment") if best else F.asc("sentiment"), F.asc_nulls_last(label)]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_films(film_norm: DataFrame, k: int = 10) -> DataFrame:
    return ranked(film_norm, "title", k, best=True)


def worst_films(film_norm: DataFrame, k: int = 10) -> DataFrame:
    return ranked(film_norm, "title", k, best=False)


def top_cast(cast_norm: DataFrame, k: int = 10) -> DataFrame:
    return ranked(cast_norm, "full_name", k, best=True)


def best_film(film_norm: DataFrame) -> DataFrame:
    return top_films(film_norm, 1).select("title", "sentiment", "normalized_sentiment")


# --------------------------------------------------------------------------- drill-downs

def review_totals(scored: DataFrame) -> DataFrame:
    """Per film id with reviews: ``reviews``, and how many of them are ``positives`` and ``negatives``."""
    return scored.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col(CLASS) == 1).alias("positives"),
        F.count_if(F.col(CLASS) == -1).alias("negatives"))


def sentiment_rollup(films: DataFrame, scored: DataFrame) -> DataFrame:
    """Film-fact rows and their classes per release day, month and year and in total.

    Reviews are summed per film and films per day first, so only one row per day is rolled up.
    """
    measures = ["reviews", "positives", "negatives"]
    days = (films.select("film_id", "date_id").join(review_totals(scored), "film_id")
            .groupBy("date_id").agg(*[F.sum(m).alias(m) for m in measures]))
    parts = [F.year("date_id").alias("year"), F.month("date_id").alias("month"), F.day("date_id").alias("day")]
    level = F.element_at(F.array(*map(F.lit, ["day", "month", "year", "total"])), F.length(F.replace(F.bin("_grouped"), F.lit("0"))) + 1)
    return (days.select(*parts, *measures).rollup("year", "month", "day")
            .agg(F.grouping_id().alias("_grouped"), *[F.sum(m).cast("bigint").alias(m) for m in measures])
            .select(level.alias("level"), "year", "month", "day", *measures, (F.col("positives") - F.col("negatives")).alias("sentiment")))


def votes_and_sentiment_by_year(movies: DataFrame, years: DataFrame) -> DataFrame:
    """Mean film vote beside the review sentiment of each release year.

    Every dated film row that has votes counts once, however many votes it has. ``years`` is what
    ``year_sentiment`` gives; years without reviews or votes are listed too.
    """
    vote = F.when(F.col("vote_count") != 0, F.col("vote_average"))
    votes = (movies.where(F.col("release_date").isNotNull()).groupBy(F.year("release_date").alias("year"))
             .agg(F.sum(vote).cast("double").alias("votes"), F.count(vote).alias("rated_films")))
    return votes.join(years, "year", "left").select(
        "year", "sentiment", (F.col("votes") / F.nullif("rated_films", F.lit(0))).alias("average_vote"), "rated_films")


def top_cast_films(top: DataFrame, cast: DataFrame, films: DataFrame, scored: DataFrame) -> DataFrame:
    """The films behind the names of ``top`` (``rank`` and ``full_name``), with their share of each score.

    The few names are known before anything is summed, so only their credits meet the reviews.
    """
    names = F.broadcast(top.select("rank", F.col("full_name").alias("_name")))
    credits = (cast.join(names, F.col("full_name").eqNullSafe(F.col("_name"))).groupBy("rank", "full_name", "cast_id")
               .agg(F.count(F.lit(1)).alias("credits")))
    # a person's sum counts once for each of their credits under the name
    roles = (cast.select("cast_id", "film_id").join(credits, "cast_id").groupBy("rank", "full_name", "film_id")
             .agg(F.sum("credits").alias("weight")))
    rows = films.join(roles.select("film_id").distinct(), "film_id", "left_semi").groupBy("film_id", "title").agg(F.count(F.lit(1)).alias("rows"))
    reviews = (scored.join(roles.select("film_id").distinct(), "film_id", "left_semi").groupBy("film_id")
               .agg(F.count_distinct("review_id").alias("reviews"), F.sum(CLASS).alias("s")))
    return roles.join(rows, "film_id").join(reviews, "film_id").select(
        "rank", "full_name", "film_id", "title", "reviews", (F.col("weight") * F.col("rows") * F.col("s")).cast("bigint").alias("sentiment"))


def genre_sentiment(movies: DataFrame, scored: DataFrame) -> DataFrame:
    """Reviews and their mean class per genre; a film counts in each of its genres.

    ``genre_ids`` is a list kept as text. Films without a list of whole numbers have a null genre.
    """
    is_list = F.col("genre_ids").rlike(r"^\s*\[\s*-?\d+\s*(,\s*-?\d+\s*)*\]\s*$")
    genres = F.array_distinct(F.transform(F.regexp_extract_all("genre_ids", F.lit(r"-?\d+"), F.lit(0)), lambda g: g.cast("bigint")))
    films = movies.where(F.col("release_date").isNotNull()).select(
        F.col("id").cast("string").alias("film_id"),
        F.explode(F.when(is_list, genres).otherwise(F.array(F.lit(None).cast("bigint")))).alias("genre_id"))
    rows = films.groupBy("genre_id", "film_id").agg(F.count(F.lit(1)).alias("rows")).join(review_totals(scored), "film_id")
    total, classes = F.sum(F.col("rows") * F.col("reviews")), F.sum(F.col("rows") * (F.col("positives") - F.col("negatives")))
    return rows.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"), total.alias("reviews"), classes.alias("sentiment"),
                                        (classes / total).alias("mean_sentiment"))


# ------------------------------------------------------------------------ distributions

def describe_sentiment(df: DataFrame, column: str = "sentiment") -> DataFrame:
    """Count, mean, sample deviation, extremes and linearly interpolated quartiles.

    ``percentile`` keeps a value-to-count map, so its memory follows the number of
    distinct sums (a range of integers), not the number of titles.
    """
    x = F.col(column)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                   F.min(x).alias("min_value"), q.alias("_q"), F.max(x).alias("max_value"))
            .select(F.col("n").cast("bigint"), F.col("mean").cast("double"),
                    F.col("std").cast("double"), F.col("min_value").cast("bigint"),
                    F.col("_q")[0].cast("double").alias("q25"),
                    F.col("_q")[1].cast("double").alias("q50"),
                    F.col("_q")[2].cast("double").alias("q75"),
                    F.col("max_value").cast("bigint")))


def approx_quartiles(df: DataFrame, column: str = "sentiment", accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; each is an input value with rank error
    at most ``n / accuracy``."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("q25"),
        F.col("_q")[1].cast("bigint").alias("q50"),
        F.col("_q")[2].cast("bigint").alias("q75"))


def sentiment_density(df: DataFrame, column: str = "sentiment", points: int = 1000) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points, bandwidth = sample deviation.

    The grid runs from ``min - R/2`` to ``max + R/2`` (``R = max - min``). Values are first
    counted per distinct value; each distinct value then contributes to every grid point,
    and contributions are summed per point with partial aggregation. No rows when the
    deviation is 0 or undefined.
    """
    x = F.col(column).cast("double")
    # One scalar subquery yields all four statistics as a struct.
    stats = df.select(F.struct(F.count(x).alias("n"), F.stddev_samp(x).alias("h"),
                               F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    hist = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    lo, hi, h, n = stats["lo"], stats["hi"], stats["h"], stats["n"]
    grid = (hist.where(h.isNotNull() & (h > 0))
            .select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    g = (lo - (hi - lo) / 2.0) + F.col("point") * ((hi - lo) * 2.0 / (points - 1))
    z = (g - F.col("v")) / h
    kernel = F.col("c") * F.exp(-(z * z) / 2.0)
    norm = n * h * F.lit((2.0 * 3.141592653589793) ** 0.5)
    return (grid.groupBy("point").agg(F.sum(kernel / norm).alias("density"))
            .withColumn("x", g)
            .select(F.col("point").cast("int"), F.col("x").cast("double"),
                    F.col("density").cast("double")))


def year_sentiment_wide(years: DataFrame) -> DataFrame:
    """One row with one column per release year (column name is the year)."""
    return years.groupBy().pivot("year").agg(F.first("sentiment"))


# ------------------------------------------------------------------------------ sections

def report_sections(top_f: DataFrame, worst_f: DataFrame, top_c: DataFrame,
                    years: DataFrame) -> DataFrame:
    """All report entries in one table: (section, rank, label, sentiment, normalized)."""
    def films(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), "rank", F.col("title").alias("label"),
                         "sentiment", F.col("normalized_sentiment").alias("normalized"))
    cast = top_c.select(F.lit("top_cast").alias("section"), "rank",
                        F.col("full_name").alias("label"), "sentiment",
                        F.col("normalized_sentiment").alias("normalized"))
    # Years are few (one per calendar year), so numbering them in one window is bounded.
    yrs = years.select(F.lit("years").alias("section"),
                       F.row_number().over(Window.orderBy("year")).cast("int").alias("rank"),
                       F.col("year").cast("string").alias("label"), "sentiment",
                       F.lit(None).cast("double").alias("normalized"))
    return (films(top_f, "top_films").unionByName(films(worst_f, "worst_films"))
            .unionByName(cast).unionByName(yrs)
            .select("section", F.col("rank").cast("int"), "label",
                    F.col("sentiment").cast("bigint"), F.col("normalized").cast("double")))
