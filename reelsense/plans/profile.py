"""Column profiles of raw tables and byte-limit validation of staged sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, non-null values and exact distinct non-null values.

    The table is unpivoted once to (column, value-as-text) pairs; distinct pairs aggregate
    partially per task and are then counted per column. Text keeps decimals and timestamps
    comparing by value, since each column has one type and one canonical rendering. Long values
    are compared by their digest and length.
    """
    cols = df.columns

    def compared(value: Column) -> Column:
        # a digest with a length is longer than any value that stands for itself
        long_value = F.octet_length(value) > 64
        return F.when(long_value, F.concat(F.sha2(value, 256), F.octet_length(value).cast("string"))).otherwise(value)

    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), compared(F.col(c).cast("string")).alias("value"))
        for c in cols])).alias("cell")).select("cell.column_name", "cell.value")
    distinct = (long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"),
                                            F.sum("count").alias("non_null")))
    rows = df.select(F.count(F.lit(1))).scalar()
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, position int")
    return (names.join(distinct, "column_name", "left")
            .select(F.lit(name).alias("table_name"), "column_name",
                    rows.cast("bigint").alias("rows"),
                    F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values")))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


def staging_lengths(name: str, df: DataFrame, limits: list[tuple[str, int]]):
    """Per listed column: values longer than the byte limit and the longest value.

    One aggregation pass over the table. Returns (summary, offending rows per column).
    """
    aggs = []
    for col, limit in limits:
        n = F.octet_length(F.col(col))
        aggs += [F.count_if(n > limit).alias(f"v_{col}"), F.max(n).alias(f"m_{col}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {lim}, `v_{c}`, `m_{c}`" for c, lim in limits)
    summary = wide.selectExpr(
        f"stack({len(limits)}, {stack}) as (column_name, limit_bytes, violations, longest_bytes)")
    summary = summary.select(F.lit(name).alias("table_name"), "column_name",
                             F.col("limit_bytes").cast("int"), F.col("violations").cast("bigint"),
                             F.col("longest_bytes").cast("int"),
                             (F.col("violations") == 0).alias("passed"))
    offending = {c: df.where(F.octet_length(F.col(c)) > lim) for c, lim in limits}
    return summary, offending
