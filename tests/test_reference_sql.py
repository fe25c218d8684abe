"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from reelsense import jobs, sql
from reelsense.streaming import reviews as streams
from tests.compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, root, name, folder):
    path = f"{root}/{folder}"
    job = getattr(streams, name) if name.startswith("stream_") else getattr(jobs, name)
    result = job(spark, path)
    assert_same(result, duck(path, sql.load(name)))
