"""Token counts of documents, kept by digest so that no text is encoded twice.

The store holds one count per digest of a text and digest of a tokenizer's specification.
Documents are first joined with it by digest; of the texts it lacks, each is encoded once,
however many documents have it, and the counts are appended.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelsense.llm.bpe import cached_encoder
from reelsense.llm.stored import stored
from reelsense.llm.text_arrays import chunks
from reelsense.session import exists

DEFAULT_LIMIT = 1024
UNPACKED_ROWS = 512
STORE = "digest string, n_tokens long, version string"


@F.pandas_udf(BinaryType())
def packed(column: pd.Series) -> pd.Series:
    """Texts compressed for the way to other executors, which else takes twice the disk."""
    return column.map(lambda text: zlib.compress(text.encode("utf-8", "replace"), 1))


def token_count(spark: SparkSession, packs: Column, spec: str) -> Column:
    """Number of tokens of each packed text."""
    shared = spark.sparkContext.broadcast(spec)

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        encoder = cached_encoder(shared.value)
        counts: list[int] = []
        for first in range(0, len(column), UNPACKED_ROWS):
            texts = [zlib.decompress(pack).decode("utf-8") for pack in column.iloc[first : first + UNPACKED_ROWS]]
            counts += [n for _, held in chunks(texts) for n in encoder.count_batch(held)]
        return pd.Series(counts, dtype=np.int64)

    return count(packs)


def count_tokens(spark: SparkSession, docs: DataFrame, spec: str, store: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One row per document: id, ``n_bytes`` in UTF-8, ``n_tokens``, and ``over_limit``.

    ``spec`` is the text of a tokenizer JSON file and ``store`` the folder of counts, made on
    first use. Runs may append to it at the same time: a digest stored twice counts once.
    Null counts as empty, which has no tokens. Repeated rows stay.
    """
    version = hashlib.sha256(spec.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    # names a document and its text, without nulls, so that joining and grouping share one shuffle
    place = F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")), "digest").alias("place")

    def known() -> DataFrame:
        if not exists(spark, store):
            return spark.createDataFrame([], STORE).select("digest", "n_tokens")
        counts = spark.read.schema(STORE).parquet(store).where(F.col("version") == version)
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # one document stands for each text, so that many copies do not meet in one task
    missing = rows.groupBy("digest").agg(F.min("id").alias("id")).join(known(), "digest", "left_anti").select(place)
    missing = stored(spark, missing, "uncounted")
    if not missing.isEmpty():
        fresh = (rows.select(place, packed("text").alias("pack")).join(missing, "place").dropDuplicates(["place"])
                 .select(F.substring_index("place", ":", -1).alias("digest"), token_count(spark, F.col("pack"), spec).alias("n_tokens"), F.lit(version).alias("version")))
        fresh.write.partitionBy("version").mode("append").parquet(store)
    return (rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(known(), "digest")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
