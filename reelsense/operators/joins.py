"""Join operators: a hot-key-aware equi-join and SQL ``NOT IN``.

Reviews concentrate on a few films and credits on a few people, so a plain hash join on
those keys sends a large share of all rows to one task. ``salted_join`` finds the heaviest
keys with a partially aggregated count, spreads their rows over sub-keys and
replicates the matching rows of the other side once per sub-key. Cold keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds this share of all rows, and at least so many. Its rows are split
# into parts of that size, and there can be no more hot keys than the share allows.
HOT_SHARE = 1 / 1000
DEFAULT_MIN_HOT_ROWS = 200_000


def hot_keys(big: DataFrame, key: str, min_rows: int = DEFAULT_MIN_HOT_ROWS) -> DataFrame:
    """The hot keys of ``big``, at most ``1 / HOT_SHARE``, and into how many parts each is split.

    Counting is partially aggregated per task, so a hot key costs one row per task in the
    shuffle.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).count()
    size = F.greatest(F.coalesce(counts.agg(F.sum("count")).scalar(), F.lit(0)) * HOT_SHARE, F.lit(min_rows))
    return counts.where(F.col("count") >= size).select(key, F.ceil(F.col("count") / size).cast("int").alias("_parts"))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key`` with the rows of hot keys of ``big`` split.

    ``how`` is ``inner`` or ``left`` (keeping every ``big`` row). The salt of a ``big`` row is
    a hash of its values, so a recomputed task assigns the same salts.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(big, key, min_hot_rows))
    parts, values = F.coalesce(F.col("_parts"), F.lit(1)), [F.col(c) for c in big.columns]
    b = big.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*values), parts).cast("int")).drop("_parts")
    s = small.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return b.join(s, [key, "_salt"], how).drop("_salt")


# Keys are told apart by this many bits of their hash; the bits take at most 2 MB.
_KEY_BITS = 24
_BITMAP_BITS = 15


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the only column of ``keys``, and those whose key surely is not.

    Only the first need an exact join. The others stay where they are, which spares a shuffle of
    wide rows when few of them have such a key. Every row is in one of both results.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << _KEY_BITS))

    at = place(F.col(keys.columns[0]))
    bits = keys.groupBy(F.shiftright(at, _BITMAP_BITS).alias("_bitmap")).agg(
        F.bitmap_construct_agg(at % (1 << _BITMAP_BITS)).alias("_bits"))
    at = place(F.col(key))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at % (1 << _BITMAP_BITS), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bitmap", F.shiftright(at, _BITMAP_BITS)).join(F.broadcast(bits), "_bitmap", "left")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose ``left_col`` is NOT IN ``right.right_col``, with SQL semantics.

    A NULL on the left is never returned, and a NULL anywhere on the right returns nothing.
    Runs as an anti join on non-null keys plus a one-row null count, instead of the
    null-aware broadcast nested-loop plan that ``NOT IN`` subqueries get.
    """
    keys = right.select(F.col(right_col).alias("_k"))
    right_nulls = keys.select(F.count_if(F.col("_k").isNull())).scalar()
    distinct_keys = keys.where(F.col("_k").isNotNull()).distinct()
    return (left.where(F.col(left_col).isNotNull() & (right_nulls == 0))
            .join(distinct_keys, F.col(left_col) == F.col("_k"), "left_anti"))


def missing_values(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Distinct rows of ``expected`` that are not rows of ``actual``; NULL equals NULL."""
    return expected.distinct().subtract(actual)


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")
