"""The whole warehouse job and report publishing.

A refresh keeps everything under one run folder. Its tables are versions of a ``TableStore``, so a
stopped run leaves nothing half-published and a rerun replaces whole tables:

    <run>/tables                                     typed staging tables, one class per distinct
                                                     review id, four dimensions, two facts, and
                                                     every check verdict
    <run>/report/sentiment-<epoch>/<section>         published only if the gate is open
    <run>/_SUCCESS_REFRESH                           written last

Written tables are reread before use, which also cuts the lineage of later stages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.scalars import report_epoch, report_title_date
from reelsense.plans import classifier as C
from reelsense.plans import quality, reports, warehouse
from reelsense.session import shared_dir
from reelsense.sources import raw
from reelsense.sources import staging as S
from reelsense.sources.tables import Staged
from reelsense.sources.versions import TableStore


@dataclass
class RefreshResult:
    run: str
    warehouse: warehouse.Warehouse
    gate: DataFrame
    published: str | None


def stage_all(sources: dict[str, DataFrame], store: TableStore) -> Staged:
    """Stage and write the four sources; each staging table is replaced as a whole."""
    stage = {"movies": S.stage_movies, "reviews": S.stage_reviews, "credits": S.stage_credits, "people": S.stage_people}
    return Staged(**{name: store.replace(f"staging_{name}", stage[name](sources[name])) for name in stage})


def run_checks(staged: Staged, wh: warehouse.Warehouse, store: TableStore) -> DataFrame:
    """Write the verdicts of every check on one written build, gates first."""
    results = [
        quality.check_reviews_in_film_fact(wh.dim_reviews, wh.fact_film),
        quality.check_cast_in_cast_fact(wh.dim_cast, wh.dim_reviews, wh.fact_cast),
        quality.check_date_count(staged.movies, wh.dim_dates),
        quality.check_film_count(staged.movies, wh.dim_films),
        quality.check_review_count(staged.reviews, wh.dim_reviews),
        quality.check_cast_count(staged.credits, staged.people, staged.movies, wh.dim_cast),
        quality.check_film_fact_count(wh.dim_films, wh.dim_reviews, wh.fact_film),
        quality.check_cast_fact_count(wh.dim_cast, wh.dim_reviews, wh.fact_cast),
        quality.check_films_in_facts(wh.dim_films, wh.dim_reviews, wh.fact_film),
        quality.check_reviews_in_facts(wh.dim_reviews, wh.fact_film),
        quality.check_cast_in_facts(wh.dim_cast, wh.dim_reviews, wh.fact_cast),
    ]
    classes = quality.check_class_domain(quality.sentiment_classes(wh.fact_film, wh.fact_cast))
    return store.replace("checks", quality.quality_gate(results, classes, quality.check_constraints(wh.tables())))


@dataclass
class Report:
    """Scores per title (``films``), and the rankings and yearly sums drawn from the facts."""

    films: DataFrame
    sections: DataFrame


def build_report(spark: SparkSession, wh: warehouse.Warehouse) -> Report:
    """The report of a written warehouse; each fact is read once for it."""
    shared_dir(spark)
    # Per-title and per-name scores are read by several sections (rankings, maxima, best
    # film, density); checkpointing them keeps the facts to one scan each.
    films = reports.normalize_sentiment(
        reports.film_sentiment_from_facts(wh.fact_film, wh.dim_films)).checkpoint()
    cast = reports.normalize_sentiment(
        reports.cast_sentiment_from_facts(wh.fact_cast, wh.dim_cast)).checkpoint()
    years = reports.year_sentiment_from_facts(wh.fact_film, wh.dim_dates)
    return Report(films, reports.report_sections(
        reports.top_films(films), reports.worst_films(films), reports.top_cast(cast), years).checkpoint())


def publish_report(spark: SparkSession, wh: warehouse.Warehouse, folder: str,
                   run_ts: dt.datetime, fmt: str = "parquet", report: Report | None = None) -> str:
    """Write the report datasets under ``folder/sentiment-<epoch seconds of run_ts>``.

    ``report`` is what ``build_report`` gives for ``wh``, if it is at hand.

    Sections (top_films, worst_films, top_cast, years) each become one dataset, with the
    title (dated ``run_ts``, in UTC unless it names a zone, naming the best film) and the density series beside them.
    """
    run_ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
    ts = spark.range(1).select(F.lit(run_ts).cast("timestamp").alias("ts"))
    epoch = ts.select(report_epoch(F.col("ts"))).first()[0]
    out = f"{folder}/sentiment-{epoch}"
    report = report or build_report(spark, wh)
    report.sections.write.mode("overwrite").partitionBy("section").format(fmt).save(f"{out}/sections")
    best = reports.best_film(report.films).select("title").scalar()
    title = ts.select(F.concat(F.lit("Movie review sentiment report "),
                               report_title_date(F.col("ts"))).alias("title"),
                      best.alias("best_film"))
    title.write.mode("overwrite").format(fmt).save(f"{out}/title")
    reports.sentiment_density(report.films).write.mode("overwrite").format(fmt).save(f"{out}/density")
    return out


def refresh(spark: SparkSession, sources: dict[str, DataFrame], clf: C.SavedClassifier, run: str,
            run_ts: dt.datetime | None = None, strict: bool = False) -> RefreshResult:
    """Load, score, build, check and (if the gate opens) publish, all under ``run``.

    ``sources`` holds the raw movies, reviews, credits and people tables. Every distinct review
    is scored once with ``clf``; both facts are written already scored. With ``strict``, any
    failed check raises after the verdicts are written.
    """
    run_ts, store = run_ts or dt.datetime.now(dt.timezone.utc), TableStore(spark, f"{run}/tables")
    staged = stage_all(sources, store)
    scores = store.replace("scores", C.classify_reviews(clf, sources["reviews"]))
    wh = warehouse.write_warehouse(warehouse.build_warehouse(
        staged.movies, staged.reviews, staged.credits, staged.people, scores), store)
    gate = run_checks(staged, wh, store)
    store.publish()

    published = None
    if quality.gate_open(gate):
        published = publish_report(spark, wh, f"{run}/report", run_ts)
    if strict:
        failed = [r["check_name"] for r in gate.where(~F.col("passed")).collect()]
        if failed:
            raise quality.CheckFailed("checks failed: " + ", ".join(failed))
    spark.createDataFrame([(run_ts, published)], "run_ts timestamp, report string") \
        .write.mode("overwrite").json(f"{run}/_SUCCESS_REFRESH")
    return RefreshResult(run, wh, gate, published)


def refresh_from_files(spark: SparkSession, movies: str, reviews: str, credits: str, people: str,
                       clf: C.SavedClassifier, run: str, run_ts: dt.datetime | None = None) -> RefreshResult:
    """The whole refresh from the forms in which the sources are published.

    ``movies`` and ``reviews`` name ZIP archives of JSON lines, ``credits`` and ``people``
    tab-separated text files, gzipped or not; each may be a file, a folder or a pattern. Archives
    are unpacked side by side into the run folder. Into how many files a source is split makes no
    difference.
    """
    return refresh(spark, {
        "movies": raw.read_movies_json(spark, raw.unpacked(spark, movies, f"{run}/unpacked/movies")),
        "reviews": raw.read_reviews_json(spark, raw.unpacked(spark, reviews, f"{run}/unpacked/reviews")),
        "credits": raw.read_credits_tsv(spark, credits),
        "people": raw.read_people_tsv(spark, people)}, clf, run, run_ts)
