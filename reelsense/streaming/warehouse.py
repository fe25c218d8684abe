"""Keeps a whole warehouse current while reviews arrive.

Every micro-batch scores the reviews that are new or newer than the version at hand, adds its rows
to the review dimension and both facts, and publishes all tables as one version. Where a newer
version changes a review's class, the parts of the facts with its earlier rows are built anew.

``review_history`` tells per review id, as of each batch that had it: the time of its latest
version, the class of that version, and the parts with its rows. It also shows whether a batch
that is replayed after a stop was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.plans import classifier as C
from reelsense.plans import warehouse
from reelsense.plans.upkeep import film_part, write_facts
from reelsense.session import run_dir, shared_dir
from reelsense.sources import staging as S
from reelsense.sources.tables import read_table
from reelsense.sources.versions import PART, TableStore
from reelsense.streaming.reviews import review_stream

HISTORY = "review_history"
MERGE_AFTER = 50  # writes to a part, after which its rows are put together again
CLASS = "review_sentiment_class"


def current(history: DataFrame) -> DataFrame:
    """Per review id the state after the last batch that had it."""
    last = F.max_by(F.struct("updated_at", CLASS, "parts"), "batch_id").alias("last")
    return history.groupBy("review_id").agg(last).select("review_id", "last.*")


def with_classes(batch: DataFrame, history: DataFrame, clf: C.SavedClassifier) -> DataFrame:
    """State of each review id in the batch, with its class before (``old_class``) and the parts that held it (``old_parts``)."""
    latest = batch.groupBy(F.col("id").alias("review_id")).agg(
        F.max(F.struct("updated_at", "content")).alias("latest"), F.collect_set(film_part(F.col("movie_id").cast("string"))).alias("parts"))
    known = current(history.join(latest.select("review_id"), "review_id", "left_semi")).select(
        "review_id", F.col("updated_at").alias("old_time"), F.col(CLASS).alias("old_class"), F.col("parts").alias("old_parts"))
    both = latest.join(known, "review_id", "left").select("*", "latest.*").drop("latest")
    newer = F.col("old_class").isNull() | F.coalesce(F.col("updated_at") > F.col("old_time"), F.col("old_time").isNull() & F.col("updated_at").isNotNull())
    both = both.withColumn("newer", newer).checkpoint()
    scored = C.score_texts(clf, both.where("newer").select("review_id", "content"), "content").select("review_id", F.col(CLASS).alias("new_class"))
    return both.join(scored, "review_id", "left").select(
        "review_id", F.when(F.col("newer"), F.col("updated_at")).otherwise(F.col("old_time")).alias("updated_at"),
        F.coalesce("new_class", "old_class").alias(CLASS),
        F.array_union("parts", F.coalesce("old_parts", F.array().cast("array<int>"))).alias("parts"), "old_class", "old_parts")


def add_reviews(batch: DataFrame, batch_id: int, clf: C.SavedClassifier, folder: str) -> None:
    """Bring the warehouse in ``folder`` up to date with a batch of raw reviews; a batch counts once."""
    store = TableStore(batch.sparkSession, folder)
    history = store.read(HISTORY)
    if not history.where(F.col("batch_id") == batch_id).isEmpty():
        return
    batch = batch.checkpoint()
    state = with_classes(batch, history, clf).checkpoint()
    entries = state.select(F.lit(batch_id).cast("long").alias("batch_id"), "review_id", "updated_at", CLASS, "parts", F.lit(0).alias(PART))
    if store.scattered(HISTORY, MERGE_AFTER):
        store.replace(HISTORY, current(history).select(F.lit(batch_id - 1).cast("long").alias("batch_id"), "*"))
    history = store.update(HISTORY, entries)

    part, rows = film_part(F.col("film_id")), warehouse.dim_reviews(S.stage_reviews(batch))
    scattered = store.scattered("dim_reviews", MERGE_AFTER)
    store.update("dim_reviews", rows.union(store.read("dim_reviews", scattered)).select("*", part.alias(PART)), scattered)
    changed = state.where(F.col("old_class") != F.col(CLASS)).select(F.explode("old_parts")).distinct()
    rebuilt = sorted({r[0] for r in changed.collect()}.union(scattered))
    if rebuilt:
        rows = rows.where(~part.isin(rebuilt)).union(store.read("dim_reviews", rebuilt))
    write_facts(store, rows, current(history.join(rows.select("review_id"), "review_id", "left_semi")), rebuilt)
    store.publish()


def run_warehouse(stream: DataFrame, movies: DataFrame, credits: DataFrame, people: DataFrame,
                  clf: C.SavedClassifier, folder: str) -> warehouse.Warehouse:
    """Take all reviews that have arrived into the warehouse in ``folder``, which is made on first use.

    ``movies``, ``credits`` and ``people`` are staging tables; they are read on first use only. Late
    reviews count like any other. Rows of one review with the same update time must be equal.
    """
    spark = stream.sparkSession
    shared_dir(spark)
    store = TableStore(spark, folder)
    if store.version == 0:
        none_yet = S.stage_reviews(spark.createDataFrame([], stream.schema))
        warehouse.write_warehouse(warehouse.build_warehouse(movies, none_yet, credits, people, None), store)
        time = stream.schema["updated_at"].dataType.simpleString()
        store.replace(HISTORY, spark.createDataFrame([], f"batch_id long, review_id string, updated_at {time}, {CLASS} int, parts array<int>"))
        store.publish()
    (stream.writeStream.foreachBatch(lambda batch, batch_id: add_reviews(batch, batch_id, clf, folder))
     .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return warehouse.read_warehouse(TableStore(spark, folder))


def stream_warehouse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the folder's reviews into a warehouse of its films and cast; returns the cast fact."""
    from reelsense.jobs import trained_classifier
    movies, credits, people = (stage(read_table(spark, folder, name)) for name, stage in (
        ("movies", S.stage_movies), ("credits", S.stage_credits), ("people", S.stage_people)))
    return run_warehouse(review_stream(spark, f"{folder}/reviews.parquet"), movies, credits, people,
                         trained_classifier(spark, folder), out or run_dir(spark, "stream-warehouse")).fact_cast
