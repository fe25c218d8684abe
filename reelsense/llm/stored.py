"""Intermediate tables written to the shared folder, so that a lost executor loses no work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsense.session import run_dir


def stored(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a folder of its own under ``spark.checkpoint.dir`` and read it back."""
    path = run_dir(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
