"""Jobs whose result is open within stated laws: approximate quartiles, previews, the gate
and the whole refresh."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reelsense import jobs, sql
from reelsense.sources.tables import RAW_TABLES
from reelsense.sources.versions import TableStore
from tests.compare import  spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_quartiles_within_rank_error(spark, root, name):
    folder = f"{root}/{name}"
    values = sorted(r["sentiment"] for r in jobs.film_sentiment(spark, folder).collect())
    got = jobs.film_sentiment_quartiles_approx(spark, folder).first()
    n = len(values)
    for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        v = got[col]
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(p * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_preview_rows_are_staged_rows(spark, root, name):
    folder = f"{root}/{name}"
    staged = jobs.load_credits_staging(spark, folder)
    got = jobs.preview_source_rows(spark, folder)
    assert got.columns == staged.columns
    assert got.count() == min(10, staged.count())
    assert got.exceptAll(staged).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_quality_gate_matches_each_check(spark, root, name):
    folder = f"{root}/{name}"
    gate = {r["check_name"]: r for r in jobs.quality_gate(spark, folder).collect()}
    for check in [n for n in gate if n not in ("check_constraints", "check_class_domain")]:
        own = getattr(jobs, check)(spark, folder).first()
        assert gate[check]["passed"] == own["passed"], check
    domain = jobs.check_class_domain(spark, folder).first()
    assert gate["check_class_domain"]["passed"] == domain["passed"]
    rules = jobs.check_constraints(spark, folder)
    strict = rules.where(F.col("rule").isin("not_null", "max_bytes") & ~F.col("passed")).count()
    assert gate["check_constraints"]["passed"] == (strict == 0)
    assert {n for n, r in gate.items() if r["gating"]} == {
        "check_reviews_in_film_fact", "check_cast_in_cast_fact"}
    assert len(gate) == 13


def test_refresh_publishes_only_when_gate_opens(spark, root, tmp_out):
    folder = f"{root}/sf0.01"
    jobs.warehouse_refresh(spark, folder, run=f"{tmp_out}/run")
    gate = TableStore(spark, f"{tmp_out}/run/tables").read("checks")
    marker = spark.read.json(f"{tmp_out}/run/_SUCCESS_REFRESH").first().asDict()
    opened = gate.where(F.col("gating") & ~F.col("passed")).count() == 0
    assert (marker.get("report") is not None) == opened
    assert os.path.exists(f"{tmp_out}/run/report") == opened
    if opened:
        sections = spark.read.parquet(f"{marker['report']}/sections")
        assert {r[0] for r in sections.select("section").distinct().collect()} <= {
            "top_films", "worst_films", "top_cast", "years"}
        assert spark.read.parquet(f"{marker['report']}/density").count() == 1000
        assert spark.read.parquet(f"{marker['report']}/title").count() == 1


def test_fetch_copies_then_skips_then_forces(spark, root, tmp_out):
    folder = f"{root}/sf0.001"
    first = spark_rows(jobs.fetch_source_files(spark, folder, dest=tmp_out))
    assert set(first["status"]) == {"copied"} and len(first) == len(RAW_TABLES)
    for name in RAW_TABLES:
        a = open(f"{folder}/{name}.parquet", "rb").read()
        b = open(f"{tmp_out}/{name}.parquet", "rb").read()
        assert a == b
    second = spark_rows(jobs.fetch_source_files(spark, folder, dest=tmp_out))
    assert set(second["status"]) == {"skipped"}
    third = spark_rows(jobs.fetch_source_files(spark, folder, dest=tmp_out, force=True))
    assert set(third["status"]) == {"copied"}


def test_published_report_layout(spark, root, tmp_out):
    import datetime as dt

    from reelsense.plans import refresh
    from reelsense.plans import warehouse as W
    from reelsense.sources.tables import staged_sources
    from reelsense.functions.scalars import standin_review_class

    s = staged_sources(spark, f"{root}/sf0.01")
    wh = W.build_warehouse(s.movies, s.reviews, s.credits, s.people, standin_review_class)
    run_ts = dt.datetime(2024, 5, 6, 7, 8, 9)
    out = refresh.publish_report(spark, wh, tmp_out, run_ts)
    assert out.endswith("/sentiment-1714979289")
    sections = spark.read.parquet(f"{out}/sections")
    assert {r[0] for r in sections.select("section").distinct().collect()} == {
        "top_films", "worst_films", "top_cast", "years"}
    assert spark.read.parquet(f"{out}/density").count() == 1000
    title = spark.read.parquet(f"{out}/title").first()
    assert "2024-05-06" in title["title"]
    assert title["best_film"] == jobs.best_film(spark, f"{root}/sf0.01").first()[0]
