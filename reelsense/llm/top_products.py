"""Exact search for the largest inner products, by buckets of vectors of like length.

Vectors become whole numbers. Candidates are grouped by length into buckets, cut into blocks
of bounded size; queries are cut into blocks too, and each meets every block of candidates.
A query brings a lower bound of its last result, taken from some of the longest vectors. In a
block this bound becomes a least cosine. If even the longest candidate cannot reach it, the
block is passed over; if it is high, candidates are pruned by their largest coordinates in the
query's direction, else by length. What remains is verified by its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.stored import stored

DEFAULT_K = 5
SCALE = 256
SEEDS = 512
BLOCK = 4096
QUERY_BLOCK = 512
BUCKET_RATIO = 1.1
# From this cosine on, single coordinates rule out more candidates than they cost to test.
COORDINATE_COSINE = 0.6
FOCUS = 3
LONG = np.iinfo(np.int64)


def whole_vector(vector: Column) -> Column:
    """Each component as floor(SCALE * x); null if the vector or a component is missing or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(wide) > 0), F.transform(wide, lambda x: F.floor(x * SCALE).cast("long")))


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products with a query; those beyond the range of a long become its ends."""
    largest = np.abs(vectors.astype(np.float64)).max(initial=0) * np.abs(query.astype(np.float64)).max(initial=0) * len(query)
    if largest < LONG.max // 2:
        return vectors @ query
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(x, LONG.min), LONG.max) for x in exact], np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 8 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], ~scores[near]))[:k]]
    return np.lexsort((ids, ~scores))[:k]


def search_block(queries: pd.DataFrame, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's k best in one block that may still count."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    directions = vectors / np.maximum(lengths, 1e-9)[:, None]
    for query_id, query, bound in zip(queries["id"], queries["vector"], queries["bound"], strict=True):
        query = np.asarray(query, np.int64)
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        reach = length * lengths[0]
        used = np.arange(len(ids))
        if bound > 0:
            cosine = bound / max(reach, 1e-9)
            if cosine > 1 + 1e-9:
                continue
            if cosine >= COORDINATE_COSINE:
                # a direction within this angle of the query's is as near to it on every axis
                angle = np.arccos(min(cosine, 1.0))
                for at in np.argsort(-np.abs(query))[:FOCUS]:
                    own = np.arccos(np.clip(query[at] / length, -1, 1))
                    low, high = np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle))
                    value = directions[used, at]
                    used = used[(value >= low - 1e-6) & (value <= high + 1e-6)]
            else:
                used = used[: np.searchsorted(-lengths * length, -bound * (1 - 1e-9), side="right")]
        used = used[ids[used] != query_id]
        scores = products(vectors[used], query)
        used, scores = used[scores >= bound], scores[scores >= bound]
        for at in best(scores, ids[used], k):
            yield query_id, int(ids[used[at]]), int(scores[at])


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "embedding", k: int = DEFAULT_K) -> DataFrame:
    """The k rows of ``vectors`` with the largest products with each row of ``queries``.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Ties go to the smaller id and
    a query never finds its own id. Rows whose id or vector is null, or whose vector is empty or
    has a component that is null or not finite, take no part. Vectors are compared only with
    those of as many components. Rows repeated in id and vector count once. Components and scores
    beyond the range of a long become its ends.
    """
    def whole(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("long").alias("id"), whole_vector(F.col(vector_col)).alias("vector"))
                .where("id is not null and vector is not null").dropDuplicates()
                .withColumn("width", F.size("vector")))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # a bucket holds lengths that differ by at most the ratio
    bucket = F.floor(F.log(F.greatest(squares, F.lit(1))) / (2 * float(np.log(BUCKET_RATIO)))).cast("int")
    every = stored(spark, whole(vectors).withColumn("squares", squares).withColumn("bucket", bucket), "vectors")

    # the seeds are of a fixed number; they only provide lower bounds
    seeds = every.orderBy(F.desc("squares"), "id").limit(SEEDS).select("id", "vector", "width").toPandas()
    by_width = {w: (g["id"].to_numpy(), np.stack(g["vector"].to_numpy())) for w, g in seeds.groupby("width")}
    shared = spark.sparkContext.broadcast(by_width)

    @F.pandas_udf("long")
    def lower_bound(ids: pd.Series, column: pd.Series) -> pd.Series:
        out = []
        for own, vector in zip(ids, column, strict=True):
            seed_ids, seeds = shared.value.get(len(vector), (np.zeros(0), np.zeros((0, len(vector)), np.int64)))
            scores = np.sort(products(seeds, vector)[np.unique(seed_ids, return_index=True)[1]][np.unique(seed_ids) != own])
            out.append(int(scores[-k]) if len(scores) >= k else int(LONG.min))
        return pd.Series(out, dtype=np.int64)

    sizes = every.groupBy("width", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = stored(spark, sizes, "buckets")
    blocks = (every.join(sizes, ["width", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .groupBy("width", "bucket", "block").agg(F.collect_list(F.struct("id", "vector")).alias("rows")))
    asked = whole(queries).withColumn("bound", lower_bound("id", "vector"))
    n_blocks = F.lit(max(1, -(-queries.count() // QUERY_BLOCK)))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("id"), n_blocks))
             .groupBy("width", "part").agg(F.collect_list(F.struct("id", "vector", "bound")).alias("queries")))
    # whole blocks meet, so rows grow with the number of blocks, not of vectors
    spread = asked.join(sizes.select("width", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")), "width")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for queries, rows in zip(batch["queries"], batch["rows"], strict=True):
                ids = np.array([r["id"] for r in rows], np.int64)
                held = np.stack([r["vector"] for r in rows]).astype(np.int64)
                found += search_block(pd.DataFrame.from_records(list(queries)), held, ids, k)
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (spread.join(blocks, ["width", "bucket", "block"]).select("queries", "rows")
             .mapInPandas(search, "query_id long, vec_id long, score long").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
