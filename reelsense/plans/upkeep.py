"""Keeps a written warehouse up to date as new deliveries of its sources arrive.

``take_in`` compares a delivery with what the last one left, by digests per review and per film.
Only new and edited reviews are scored. The review dimension and both facts are split into parts
by film: new reviews are added to their parts, and only parts with edited or removed reviews, or
with films whose rows differ, are built anew. Afterwards every table equals that of a full build.

Besides the warehouse tables, the store keeps ``review_state`` (per review id: digests, the parts
that hold it, and its class) and ``film_state`` (digests of a film's rows in two dimensions).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.joins import split_by_keys
from reelsense.plans import classifier as C
from reelsense.plans import quality, refresh, reports, warehouse
from reelsense.session import shared_dir
from reelsense.sources import staging as S
from reelsense.sources.tables import Staged
from reelsense.sources.versions import PART, TableStore

PARTS = 64
NEW, EDITED, CHANGED, REMOVED, UNCHANGED = "new", "edited", "changed", "removed", "unchanged"


@dataclass
class Delivery:
    """What a delivery changed: reviews (``review_id``, ``status``, class) and films (``film_id``, ``status``)."""

    reviews: DataFrame
    films: DataFrame
    warehouse: warehouse.Warehouse
    scored: int
    published: str | None = None


def film_part(film_id: Column) -> Column:
    return F.pmod(F.xxhash64(film_id), F.lit(PARTS)).cast("int")


def rows_digest(*columns: Column) -> Column:
    """A digest of a group of rows, whatever their order; repeated rows and nulls count."""
    row = F.xxhash64(*[part for c in columns for part in (c, c.isNull())])
    return F.sum(row.cast("decimal(20,0)"))


def review_state(reviews: DataFrame) -> DataFrame:
    """Per review id: digests of its latest text and of all its rows, and the parts that hold them."""
    rows = reviews.select(F.col("id").alias("review_id"), "updated_at", F.unhex(F.sha2("content", 256)).alias("text"),
                          F.col("movie_id").cast("string").alias("film_id"))
    return rows.groupBy("review_id").agg(
        F.max(F.struct("updated_at", "text"))["text"].alias("text"), rows_digest(F.col("film_id"), F.col("text")).alias("rows"),
        F.array_sort(F.collect_set(film_part(F.col("film_id")))).alias("parts"))


def film_state(films: DataFrame, cast: DataFrame) -> DataFrame:
    """Per film id: digests of its film rows and of its cast rows."""
    of_films = films.groupBy("film_id").agg(rows_digest(F.col("date_id"), F.col("title")).alias("films"))
    of_cast = cast.groupBy("film_id").agg(rows_digest(F.col("cast_id"), F.col("full_name")).alias("cast"))
    return of_films.join(of_cast, "film_id", "left")


def compared(before: DataFrame | None, now: DataFrame, key: str) -> DataFrame:
    """Both states side by side, with the columns of ``before`` named ``old_...``; written once."""
    if before is None:
        before = now.limit(0)
    old = before.select(F.col(key).alias("old_key"), *[F.col(c).alias(f"old_{c}") for c in before.columns if c != key])
    shared_dir(now.sparkSession)
    return now.join(old, F.col(key) == F.col("old_key"), "full").checkpoint()


def status(key: str, digests: list[str], changed: str) -> Column:
    same = F.lit(True)
    for digest in digests:
        same &= F.col(digest).eqNullSafe(F.col(f"old_{digest}"))
    return (F.when(F.col("old_key").isNull(), NEW).when(F.col(key).isNull(), REMOVED)
            .when(same, UNCHANGED).otherwise(changed))


def write_facts(store: TableStore, rows: DataFrame, classes: DataFrame, replaced: Iterable[int]) -> None:
    """Add the fact rows of some rows of the review dimension; the parts ``replaced`` lose all earlier ones."""
    films, part = store.read("dim_films"), film_part(F.col("film_id")).alias(PART)
    store.update("fact_film_review_sentiments", warehouse.fact_film_reviews(films, rows, classes).select("*", part), replaced)
    cast_rows = warehouse.fact_cast_reviews(store.read("dim_cast"), films, rows, classes, by_film=True)
    store.update("fact_cast_review_sentiments", cast_rows.select("*", part).drop("film_id"), replaced)


def take_in(spark: SparkSession, raw: dict[str, DataFrame], clf: C.SavedClassifier, folder: str,
            run_ts: dt.datetime | None = None) -> Delivery:
    """Bring the warehouse in ``folder`` up to date with a delivery, or build it if there is none.

    ``raw`` holds the whole raw movies, reviews, credits and people tables as they are now. The
    same classifier must be used for all deliveries until ``roll_out`` brings in another. Checks run on the written tables,
    and the report is published only if the gating ones pass. All tables become visible at once,
    at the very end; a delivery that changes nothing writes nothing.
    """
    store = TableStore(spark, folder)
    built = store.version > 0
    staged = Staged(S.stage_movies(raw["movies"]), S.stage_reviews(raw["reviews"]),
                    S.stage_credits(raw["credits"]), S.stage_people(raw["people"]))
    films, cast = warehouse.dim_films(staged.movies), warehouse.dim_cast(staged.credits, staged.people, staged.movies)
    reviews = compared(store.read("review_state") if built else None,
                       review_state(raw["reviews"]).withColumn("review_sentiment_class", F.lit(None).cast("int")), "review_id")
    reviews = reviews.withColumn("status", status("review_id", ["text"], EDITED))
    catalogue = compared(store.read("film_state") if built else None, film_state(films, cast), "film_id")
    catalogue = catalogue.withColumn("status", status("film_id", ["films", "cast"], CHANGED))

    film_changes = catalogue.where(F.col("status") != UNCHANGED)
    rebuilt = reviews.where((F.col("status") != NEW) & ~F.col("rows").eqNullSafe(F.col("old_rows")))
    film_statuses = catalogue.select(F.coalesce("film_id", "old_key").alias("film_id"), "status")
    to_score = reviews.where(F.col("status").isin(NEW, EDITED)).select(F.col("review_id").alias("id"))
    scored, new_films = to_score.count(), not film_changes.isEmpty()
    if built and not scored and not new_films and rebuilt.isEmpty():
        unchanged = store.read("review_state").select("review_id", F.lit(UNCHANGED).alias("status"), "review_sentiment_class")
        return Delivery(unchanged, film_statuses, warehouse.read_warehouse(store), 0)

    # a part is built anew if rows that it holds go or change
    touched = rebuilt.select(F.explode(F.array_union(F.coalesce("parts", F.array().cast("array<int>")), "old_parts")).alias(PART))
    touched = touched.union(film_changes.select(film_part(F.coalesce("film_id", "old_key"))))
    replaced = [r[0] for r in touched.distinct().collect()] if built else []

    wanted = split_by_keys(raw["reviews"], "id", to_score)[0].join(to_score, "id", "left_semi") if built else raw["reviews"]
    classes = C.classify_reviews(clf, wanted).withColumnRenamed("review_sentiment_class", "new_class")
    state = store.replace("review_state", reviews.where(F.col("review_id").isNotNull()).join(classes, "review_id", "left").select(
        "review_id", "text", "rows", "parts", F.coalesce("new_class", "old_review_sentiment_class").alias("review_sentiment_class"), "status"))

    rows = warehouse.dim_reviews(staged.reviews)
    if built:
        # in parts that are built anew every row is wanted, in the others only new reviews
        in_replaced = F.coalesce(film_part(F.col("film_id")).isin(replaced), F.lit(False)) if replaced else F.lit(False)
        others = rows.where(~in_replaced)
        new = state.where(F.col("status") == NEW).select("review_id")
        added = split_by_keys(others, "review_id", new)[0].join(new, "review_id", "left_semi").select(rows.columns)
        rows = rows.where(in_replaced).union(added) if len(replaced) < PARTS else rows
    if new_films or not built:
        store.replace("film_state", catalogue.where(F.col("film_id").isNotNull()).select("film_id", "films", "cast"))
        store.replace("dim_dates", warehouse.dim_dates(staged.movies))
        store.replace("dim_films", films)
        store.replace("dim_cast", cast)
    store.update("dim_reviews", rows.select("*", film_part(F.col("film_id")).alias(PART)), replaced)
    write_facts(store, rows, state, replaced)

    wh, published = warehouse.read_warehouse(store), None
    if quality.gate_open(refresh.run_checks(staged, wh, store)):
        published = refresh.publish_report(spark, wh, f"{folder}/report", run_ts or dt.datetime.now(dt.timezone.utc))
    store.publish()
    return Delivery(state.select("review_id", "status", "review_sentiment_class"), film_statuses, wh, scored, published)


def roll_out(spark: SparkSession, reviews: DataFrame, clf: C.SavedClassifier, folder: str,
             run_ts: dt.datetime | None = None) -> DataFrame:
    """Replace the classifier of the warehouse in ``folder``; returns what changes per title.

    ``reviews`` is the raw review table of the last delivery. Each review is scored once, and only
    parts that hold a review with another class are built anew. New classes become visible in both
    facts at once, and the report is published again if the last delivery passed the gating checks.
    """
    store = TableStore(spark, folder)
    classes = C.classify_reviews(clf, reviews).withColumnRenamed("review_sentiment_class", "after")
    state = store.replace("review_state", store.read("review_state").withColumnRenamed("review_sentiment_class", "before")
                          .join(classes, "review_id").withColumn("review_sentiment_class", F.col("after")))
    changed = state.where(F.col("before") != F.col("after")).select(F.explode("parts")).distinct()
    replaced = [r[0] for r in changed.collect()]
    write_facts(store, store.read("dim_reviews", replaced), state, replaced)

    wh = warehouse.read_warehouse(store)
    changes = reports.sentiment_changes(wh.dim_films, wh.dim_reviews.select("film_id", "review_id").join(state, "review_id"))
    store.replace("review_state", state.drop("before", "after"))
    if quality.gate_open(store.read("checks")):
        refresh.publish_report(spark, wh, f"{folder}/report", run_ts or dt.datetime.now(dt.timezone.utc))
    store.publish()
    return changes


def fact_rows_by_film(delivery: Delivery) -> DataFrame:
    """Per film of a delivery its status and how many rows each fact builds from it."""
    wh = delivery.warehouse
    reviewed = wh.fact_film.groupBy("film_id").agg(F.count("*").alias("film_fact_rows"))
    credited = wh.dim_cast.groupBy("film_id").agg(F.count("*").alias("credits"))
    counts = delivery.films.join(reviewed, "film_id", "left").join(credited, "film_id", "left").fillna(0, ["film_fact_rows", "credits"])
    return counts.select("film_id", "status", "film_fact_rows", (F.col("film_fact_rows") * F.col("credits")).alias("cast_fact_rows"))
