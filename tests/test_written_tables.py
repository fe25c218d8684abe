"""Jobs that keep tables: what they write, tables stored as folders, changed sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsense import jobs
from reelsense.plans import external, quality, refresh, warehouse
from reelsense.functions.scalars import standin_review_class
from reelsense.sources import staging
from reelsense.sources.tables import RAW_TABLES, read_table, staged_sources
from reelsense.streaming import reviews as streams
from tests.compare import assert_same, spark_rows


@pytest.fixture()
def in_parts(spark, root, tmp_path):
    """The sample tables, each as a folder of three files."""
    for name in RAW_TABLES:
        read_table(spark, f"{root}/sf0.01", name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_streams_read_tables_stored_as_folders(spark, in_parts):
    for stream, batch in ((streams.stream_review_facts, jobs.build_fact_film_reviews), (streams.stream_film_sentiment, jobs.film_sentiment),
                          (streams.stream_review_classification, jobs.review_classification)):
        found = stream(spark, in_parts)
        assert found.count() > 0
        assert_same(found, spark_rows(batch(spark, in_parts)))


def test_changed_corpus_is_trained_anew(spark, in_parts):
    def rows():
        return {r["split"]: r["rows"] for r in jobs.evaluate_classifier(spark, in_parts).collect()}

    before = rows()
    half = spark.createDataFrame(read_table(spark, in_parts, "training_reviews").where("row_no % 2 = 0").toPandas())
    half.write.mode("overwrite").parquet(f"{in_parts}/training_reviews.parquet")
    assert sum(rows().values()) < 0.6 * sum(before.values())


def test_a_second_run_gives_the_same_table_and_leaves_the_first(spark, in_parts):
    first = jobs.build_dim_films(spark, in_parts)
    count = first.count()
    assert jobs.build_dim_films(spark, in_parts).count() == count == first.count() > 0


def test_copies_include_every_part_and_the_report_stays(spark, in_parts, tmp_path):
    report = jobs.fetch_source_files(spark, in_parts, f"{tmp_path}/copy")
    assert {r["status"] for r in report.collect()} == {"copied"} == {r["status"] for r in report.collect()}
    assert read_table(spark, f"{tmp_path}/copy", "reviews").count() == read_table(spark, in_parts, "reviews").count()


def test_count_checks_name_the_keys_that_differ(spark, root):
    s = staged_sources(spark, f"{root}/sf0.01")
    wh = warehouse.build_warehouse(s.movies, s.reviews, s.credits, s.people, standin_review_class)
    film = wh.fact_film.select("film_id").first()[0]
    person = wh.fact_cast.select("cast_id").first()[0]
    for check, tables, fact, key, value in (
            (quality.check_film_fact_count, (wh.dim_films, wh.dim_reviews), wh.fact_film, "film_id", film),
            (quality.check_cast_fact_count, (wh.dim_cast, wh.dim_reviews), wh.fact_cast, "cast_id", person)):
        # repeated film rows multiply their cast's rows, so some people differ from the start
        before, after = ({r[key] for r in check(*tables, f).offending.collect()} for f in (fact, fact.where(F.col(key) != value)))
        assert value not in before
        assert after - before == {value}


def test_malformed_dates_fail_the_load(spark, root):
    movies = read_table(spark, f"{root}/sf0.001", "movies").withColumn("release_date", F.lit("2001-13-45"))
    with pytest.raises(Exception, match="2001-13-45"):
        staging.stage_movies(movies).collect()


def test_report_is_named_by_the_utc_time(spark, root, tmp_out):
    s = staged_sources(spark, f"{root}/sf0.001")
    wh = warehouse.build_warehouse(s.movies, s.reviews, s.credits, s.people, standin_review_class)
    noon = dt.datetime(2021, 1, 5, 12)
    for when in (noon, noon.replace(tzinfo=dt.timezone.utc), dt.datetime(2021, 1, 5, 7, tzinfo=dt.timezone(dt.timedelta(hours=-5)))):
        assert refresh.publish_report(spark, wh, tmp_out, when).endswith("/sentiment-1609848000")


def test_exported_models_lie_at_plain_and_file_addresses(tmp_path):
    for number, prefix in enumerate(("", "file:", "file://")):
        path = f"{prefix}{tmp_path}/{number}/model.npz"
        external.export_bag_of_ids([1.0, -1.0], 0.5, path)
        assert external.bag_of_ids_model(path)()(external.np.array([[1, 2, 0]])).shape == (1, 2)
