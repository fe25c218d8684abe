"""Structured Streaming over arriving reviews.

Reviews arrive as files; each stream reads them in arrival order, keeps its progress in a
checkpoint under its output folder, and writes every micro-batch to ``<table>/batch_id=N``
with overwrite, so a batch replayed after a failure replaces its own output instead of
adding to it. Readers resolve the current state from those batch folders.

* ``review_facts``: appends each arriving review to the review dimension and, when a film
  row has its id, to the film fact (stream-static join against the film dimension).
* ``film_sentiment``: keeps per-title class sums in streaming state (no watermark: late
  reviews count like any other), emitting changed titles per batch.
* ``review_classes``: scores every new review version once (after de-duplicating exact
  copies) and keeps, per review id, the class of the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelsense.functions.scalars import standin_review_class
from reelsense.plans import classifier as C
from reelsense.plans import reports, warehouse
from reelsense.session import exists, files_under, run_dir, shared_dir
from reelsense.sources import staging as S
from reelsense.sources.tables import read_table


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000,
                  schema: StructType | None = None) -> DataFrame:
    """The review table at ``path``, one file or a folder of them, as a stream, oldest files first.

    A file source needs its schema up front; without ``schema`` it is taken from the files
    already present.
    """
    schema, path = schema or spark.read.parquet(path).schema, path.rstrip("/")
    if any(file.endswith(path.rsplit("/", 1)[-1]) for file, _, _ in files_under(spark, path)):
        path = f"{path[:-1]}[{path[-1]}]"  # the source takes a single file only as a pattern
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(path))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _run(query_builder, checkpoint: str) -> StreamingQuery:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not exists(spark, folder):  # no batch has arrived yet
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(folder)


# ---------------------------------------------------------------------------- review facts

FACT_SCHEMA = "date_id timestamp_ntz, film_id string, review_id string, review_sentiment_class int"
DIM_REVIEWS_SCHEMA = "review_id string, film_id string, text string"


def write_review_facts_batch(batch: DataFrame, batch_id: int, films: DataFrame, out: str,
                             scores=standin_review_class) -> None:
    """Write one micro-batch's review-dimension and film-fact rows under its batch id."""
    revs = warehouse.dim_reviews(S.stage_reviews(batch))
    _write_batch(revs, f"{out}/dim_reviews", batch_id)
    fact = warehouse.fact_film_reviews(films, revs, scores)
    _write_batch(fact, f"{out}/fact_film", batch_id)


def _static(df: DataFrame) -> DataFrame:
    """A static side of a stream, computed once per start and checkpointed to the shared
    folder, so micro-batches read it instead of re-deriving it from its sources."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_review_facts(stream: DataFrame, films: DataFrame, out: str, scores=standin_review_class) -> None:
    """Append arriving reviews to ``out/dim_reviews`` and ``out/fact_film``."""
    films = _static(films)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_review_facts_batch(batch, batch_id, films, out, scores)
    _run(stream.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")


def review_facts_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    dims = _read_batches(spark, f"{out}/dim_reviews", DIM_REVIEWS_SCHEMA)
    facts = _read_batches(spark, f"{out}/fact_film", FACT_SCHEMA)
    return (dims.select("review_id", "film_id", "text"),
            facts.select("date_id", "film_id", "review_id", "review_sentiment_class"))


# -------------------------------------------------------------------------- film sentiment

def run_film_sentiment(stream: DataFrame, films: DataFrame, out: str, scores=standin_review_class) -> None:
    """Keep per-title sums in state; each batch writes the titles it changed."""
    revs = warehouse.dim_reviews(S.stage_reviews(stream)).where(F.col("film_id").isNotNull())
    weighted = (revs.withColumn("cls", scores(F.col("review_id")))
                .join(_static(reports.title_weights(films)), "film_id")
                .select("title", (F.col("cls") * F.col("weight")).alias("v")))
    sums = weighted.groupBy("title").agg(F.sum("v").cast("bigint").alias("sentiment"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/sums", batch_id)
    _run(sums.writeStream.outputMode("update").foreachBatch(per_batch), f"{out}/_checkpoint")


def current_by_key(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """The latest written row per key (highest batch id), from per-batch change folders."""
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id"))
    return changes.groupBy(key).agg(latest.alias("_v")).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def film_sentiment_table(spark: SparkSession, out: str) -> DataFrame:
    changes = _read_batches(spark, f"{out}/sums", "title string, sentiment bigint")
    return current_by_key(changes, "title", ["sentiment"])


# -------------------------------------------------------------------------- review classes

def run_review_classes(stream: DataFrame, clf: C.SavedClassifier, out: str) -> None:
    """Score each new review version once and keep the latest version's class per id."""
    versions = stream.dropDuplicates(["id", "updated_at"])
    scored = C.score_texts(clf, versions.select("id", "updated_at", "content"), "content")
    latest = scored.groupBy("id").agg(F.max(F.struct(
        F.col("updated_at").alias("v"), F.col("review_sentiment_class").alias("c"))).alias("_best"))
    changed = latest.select(F.col("id").alias("review_id"),
                            F.col("_best.c").alias("review_sentiment_class"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/classes", batch_id)
    _run(changed.writeStream.outputMode("update").foreachBatch(per_batch), f"{out}/_checkpoint")


def review_classes_table(spark: SparkSession, out: str) -> DataFrame:
    changes = _read_batches(spark, f"{out}/classes", "review_id string, review_sentiment_class int")
    return current_by_key(changes, "review_id", ["review_sentiment_class"])


# ------------------------------------------------------------------------ jobs over a folder

def _films(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_films(S.stage_movies(read_table(spark, folder, "movies")))


def stream_review_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the folder's reviews into the review dimension and film fact; returns the fact."""
    out = out or run_dir(spark, "stream-review-facts")
    run_review_facts(review_stream(spark, f"{folder}/reviews.parquet"), _films(spark, folder), out)
    return review_facts_tables(spark, out)[1]


def stream_film_sentiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the folder's reviews into per-title sums; returns the current sums."""
    out = out or run_dir(spark, "stream-film-sentiment")
    run_film_sentiment(review_stream(spark, f"{folder}/reviews.parquet"), _films(spark, folder), out)
    return film_sentiment_table(spark, out)


def stream_review_classification(spark: SparkSession, folder: str,
                                 out: str | None = None) -> DataFrame:
    """Stream the folder's reviews through the classifier trained on its corpus."""
    from reelsense.jobs import trained_classifier
    out = out or run_dir(spark, "stream-review-classes")
    clf = trained_classifier(spark, folder)
    run_review_classes(review_stream(spark, f"{folder}/reviews.parquet"), clf, out)
    return review_classes_table(spark, out)
