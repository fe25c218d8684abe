"""The streaming jobs end in the same state as their batch counterparts, across a restart.

Each test splits the review table into part files, streams the first half, stops, adds the
second half and streams again from the same checkpoint. The final tables must equal the
batch job's result row for row: nothing lost, nothing counted twice.
"""

import pyspark.sql.functions as F
import pytest

from reelsense import jobs, sql
from reelsense.sources.tables import read_table
from reelsense.streaming import reviews as streams
from tests.compare import assert_same, duck, spark_rows

FOLDERS = ["sf0.01", "odd"]


def _write_parts(spark, folder: str, dest: str, parts: int = 4) -> list[str]:
    """Write the review table as ``parts`` separate folders of Parquet files, in row order."""
    reviews = read_table(spark, folder, "reviews").withColumn("_part", F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{dest}/part{i}"
        reviews.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, parts: list[str], inbox: str) -> None:
    """Move the parts' files into the stream's input folder (as an uploader would)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for part in parts:
        src = jvm.org.apache.hadoop.fs.Path(part)
        fs = src.getFileSystem(conf)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(inbox))
        for status in fs.listStatus(src):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{inbox}/{part[-5:]}-{name}"))


@pytest.fixture()
def staged_parts(spark, root, tmp_out, request):
    folder = f"{root}/{request.param}"
    parts = _write_parts(spark, folder, f"{tmp_out}/parts")
    return folder, parts, f"{tmp_out}/inbox", f"{tmp_out}/out"


def _stream(spark, inbox: str, schema_folder: str):
    schema = read_table(spark, schema_folder, "reviews").schema
    return streams.review_stream(spark, inbox, schema=schema)


@pytest.mark.parametrize("staged_parts", FOLDERS, indirect=True)
def test_stream_film_sentiment_survives_restart(spark, staged_parts):
    folder, parts, inbox, out = staged_parts
    films = jobs.build_dim_films(spark, folder)
    _arrive(spark, parts[:2], inbox)
    streams.run_film_sentiment(_stream(spark, inbox, folder), films, out)
    _arrive(spark, parts[2:], inbox)
    streams.run_film_sentiment(_stream(spark, inbox, folder), films, out)
    assert_same(streams.film_sentiment_table(spark, out), duck(folder, sql.load("film_sentiment")))


def test_replayed_batch_replaces_its_output(spark, root, tmp_out):
    # A batch that runs again under the same id overwrites its folder instead of adding rows.
    folder = f"{root}/sf0.001"
    films = jobs.build_dim_films(spark, folder)
    batch = read_table(spark, folder, "reviews")
    for _ in range(2):
        streams.write_review_facts_batch(batch, 0, films, tmp_out)
    _, facts = streams.review_facts_tables(spark, tmp_out)
    assert facts.count() == jobs.build_fact_film_reviews(spark, folder).count()


def test_stream_review_classification_matches_batch_scores(spark, root, tmp_out):
    folder = f"{root}/sf0.001"
    clf = jobs.trained_classifier(spark, folder)
    parts = _write_parts(spark, folder, f"{tmp_out}/parts", parts=2)
    inbox, out = f"{tmp_out}/inbox", f"{tmp_out}/out"
    _arrive(spark, parts[:1], inbox)
    streams.run_review_classes(_stream(spark, inbox, folder), clf, out)
    _arrive(spark, parts[1:], inbox)
    streams.run_review_classes(_stream(spark, inbox, folder), clf, out)
    got = spark_rows(streams.review_classes_table(spark, out)).set_index("review_id")
    want = spark_rows(jobs.review_classification(spark, folder)).set_index("review_id")
    assert got.index.is_unique
    assert sorted(got.index) == sorted(want.index)
    assert (got.loc[want.index, "review_sentiment_class"] == want["review_sentiment_class"]).all()
    assert set(got["review_sentiment_class"]) <= {-1, 1}
