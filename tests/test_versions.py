"""Tables in versions: what readers keep, what a failed write leaves, and parts."""

import pytest
from pyspark.sql import functions as F

from reelsense import jobs
from reelsense.sources.tables import read_table
from reelsense.sources.versions import PART, TableStore, read_written, write_table


def values(table):
    return sorted(r[0] for r in table.select("id").collect())


def test_earlier_results_stay_readable(spark, tmp_out):
    first = write_table(spark.range(3), tmp_out)
    second = write_table(spark.range(5), tmp_out)
    assert values(first) == [0, 1, 2]
    assert values(second) == values(read_written(spark, tmp_out)) == [0, 1, 2, 3, 4]


def test_a_failed_write_leaves_the_last_table(spark, tmp_out):
    write_table(spark.range(3), tmp_out)
    with pytest.raises(Exception, match="no good"):
        write_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("no good")).cast("long")).alias("id")), tmp_out)
    assert values(read_written(spark, tmp_out)) == [0, 1, 2]


def test_a_failed_load_leaves_the_last_staging_table(spark, root, tmp_path):
    movies = read_table(spark, f"{root}/sf0.001", "movies")
    for name in ("reviews", "credits", "people"):
        read_table(spark, f"{root}/sf0.001", name).write.parquet(f"{tmp_path}/{name}.parquet")
    movies.write.parquet(f"{tmp_path}/movies.parquet")
    loaded = jobs.load_movies_staging(spark, str(tmp_path))
    movies.withColumn("release_date", F.lit("2001-13-45")).write.mode("overwrite").parquet(f"{tmp_path}/movies.parquet")
    with pytest.raises(Exception, match="2001-13-45"):
        jobs.load_movies_staging(spark, str(tmp_path))
    assert loaded.count() == movies.count()


def test_parts_are_replaced_or_added_to(spark, tmp_out):
    def rows(ids):
        return spark.createDataFrame([(i, i % 3) for i in ids], f"id long, {PART} int")

    store = TableStore(spark, tmp_out)
    store.update("t", rows([0, 1, 2, 3, 4]))
    store.publish()
    before = TableStore(spark, tmp_out).read("t")
    store.update("t", rows([6, 7]), replaced=[0, 2])
    assert values(TableStore(spark, tmp_out).read("t")) == [0, 1, 2, 3, 4]  # not yet published
    store.publish()
    assert values(before) == [0, 1, 2, 3, 4]
    assert values(TableStore(spark, tmp_out).read("t")) == [1, 4, 6, 7]
    assert store.update("t", rows([]), replaced=range(3)).count() == 0


def test_two_runs_cannot_publish_the_same_version(spark, tmp_out):
    one, other = TableStore(spark, tmp_out), TableStore(spark, tmp_out)
    one.replace("t", spark.range(1))
    other.replace("t", spark.range(2))
    one.publish()
    with pytest.raises(RuntimeError, match="meanwhile"):
        other.publish()
    assert values(TableStore(spark, tmp_out).read("t")) == [0]
