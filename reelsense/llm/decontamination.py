"""Benchmark items inside documents, by MinHash containment search over sized windows.

An item is short and a document may be long, so their similarity as sets says little. Items
are therefore partitioned by size, and for each partition documents are read in overlapping
windows about twice that size, in which an item is a large part. A window and an item are
candidates where one of their minimum hashes agrees; the share of the item's shingles that the
whole document contains is then computed exactly.

A bit table of all item shingles, of fixed size, travels to every task. A document without
any of them cannot hold an item and needs no windows; of the others, only the shingles in the
table are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.near_duplicates import text_key
from reelsense.llm.stored import stored
from reelsense.llm.text_arrays import TextChunk, chunks, mix

DEFAULT_CONTAINMENT = 0.8
SIGNATURE = 32
TABLE_BITS = 25
WINDOW_PARTS = 4
# Window lengths in shingles, each about 1.4 times the one before; items of any size fit.
WINDOWS = [WINDOW_PARTS * round(2 * 2 ** (k / 2)) for k in range(50)]

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, SIGNATURE).astype(np.uint64) | np.uint64(1)


def window_of(size: int) -> int:
    """Number of the partition for items of ``size`` shingles: they fill half of its windows or more."""
    return next(k for k, length in enumerate(WINDOWS) if length * 3 >= size * 4)


def table_places(shingles: np.ndarray) -> np.ndarray:
    """The two bits that stand for each shingle in the table."""
    shift = np.uint64(64 - TABLE_BITS)
    return np.stack((shingles >> shift, mix(shingles) >> shift)).astype(np.int64)


def signature_keys(values: np.ndarray, window: int) -> np.ndarray:
    """Keys under which minimum hashes (functions x windows) meet those of the same partition."""
    numbers = np.arange(len(values), dtype=np.uint64)[:, None] + np.uint64(window * SIGNATURE)
    return mix(values ^ (numbers * np.uint64(0x9E3779B97F4A7C15)))


def item_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for first, held in chunks(batch["text"]):
            shingles, offsets = TextChunk(held).shingles()
            for at, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False), first):
                if a < b:
                    own = np.unique(shingles[a:b])
                    window = window_of(len(own))
                    keys = signature_keys((own * _MULTIPLIERS[:, None]).min(axis=1, keepdims=True), window)
                    rows.append((batch["item"].iloc[at], window, own.view(np.int64), keys.ravel().view(np.int64)))
        yield pd.DataFrame(rows, columns=["item", "window", "shingles", "keys"])


def window_keys(shingles: np.ndarray, known: np.ndarray, windows: list[int]) -> np.ndarray:
    """Keys of all windows of a document whose minimum hash comes from a shingle in the table."""
    found = []
    for window in windows:
        part = WINDOWS[window] // WINDOW_PARTS
        starts = np.arange(0, len(shingles), part)
        near = np.logical_or.reduceat(known, starts)
        # windows begin before the first part too, so that each part is in as many of them
        pad = WINDOW_PARTS - 1
        used = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(np.pad(near, pad), WINDOW_PARTS).any(axis=1))
        minima = np.full((SIGNATURE, len(starts) + 2 * pad), np.iinfo(np.uint64).max)
        for number, multiplier in enumerate(_MULTIPLIERS):
            minima[number, pad : pad + len(starts)] = np.minimum.reduceat(shingles * multiplier, starts)
        least = np.min([minima[:, used + k] for k in range(WINDOW_PARTS)], axis=0)
        found.append(np.unique(signature_keys(least, window)))
    return np.unique(np.concatenate(found))


def contaminated_pairs(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       containment: float = DEFAULT_CONTAINMENT) -> DataFrame:
    """Rows of (id, key, item, containment): documents that hold an item, with a digest of their text."""
    shape = "item string, window int, shingles array<bigint>, keys array<bigint>"
    signed = stored(spark, items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                    .dropDuplicates().mapInPandas(item_signatures, shape), "items")
    windows = sorted(r["window"] for r in signed.select("window").distinct().collect())  # at most len(WINDOWS)

    def table_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.unique(np.concatenate([table_places(s.astype(np.int64).view(np.uint64)).ravel() for s in batch["shingles"]] or [[]]))
            places = places.astype(np.int64)
            yield pd.DataFrame({"at": places >> 5, "bits": 1 << (places & 31)})

    # the table has a fixed size, so at most 2 ** (TABLE_BITS - 5) rows arrive however many items there are
    held = (signed.select("shingles").mapInPandas(table_bytes, "at long, bits long")
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[held["at"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("shingles array<bigint>, keys array<bigint>")
    def suspect(column: pd.Series) -> pd.DataFrame:
        rows, table = [], shared.value
        for _, held in chunks(column):
            shingles, offsets = TextChunk(held).shingles()
            one, two = table_places(shingles)
            known = ((table[one >> 5] >> (one & 31)) & (table[two >> 5] >> (two & 31)) & 1).astype(bool)
            for a, b in zip(offsets, offsets[1:], strict=False):
                if not windows or not known[a:b].any():
                    rows.append((None, None))
                    continue
                keys = window_keys(shingles[a:b], known[a:b], windows)
                rows.append((np.unique(shingles[a:b][known[a:b]]).view(np.int64), keys.view(np.int64)))
        return pd.DataFrame(rows, columns=["shingles", "keys"])

    suspects = (docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), suspect(F.col(text_col)).alias("found"))
                .where("found.keys is not null").select("id", "key", "found.*"))
    suspects = stored(spark, suspects.withColumn("row", F.monotonically_increasing_id()), "suspects")
    pairs = (suspects.select("row", F.explode("keys").alias("meets"))
             .join(signed.select("item", F.explode("keys").alias("meets")), "meets").select("row", "item").distinct())
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (pairs.join(suspects.select("row", "id", "key", "shingles"), "row")
            .join(signed.select("item", F.col("shingles").alias("wanted")), "item")
            .select("id", "key", "item", share.alias("containment")).where(F.col("containment") >= containment))


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       containment: float = DEFAULT_CONTAINMENT) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids and the ``containment``.

    That is the share of the item's five-word shingles found anywhere in the document. An item
    of less than five words is one shingle and is found only in texts of just these words;
    items and documents without words match nothing. Repeated rows and ids count once, with
    the greatest containment.
    """
    pairs = contaminated_pairs(spark, docs, items, id_col, text_col, item_col, item_text_col, containment)
    kind = items.schema[item_col].dataType
    return (pairs.groupBy(F.col("id").alias(id_col), F.col("item").cast(kind).alias(item_col))
            .agg(F.max("containment").alias("containment")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      containment: float = DEFAULT_CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    pairs = contaminated_pairs(spark, docs, items, id_col, text_col, item_col, item_text_col, containment)
    held = "_text_key"
    while held in docs.columns:
        held += "_"
    keys = stored(spark, pairs.select(F.col("key").alias(held)).distinct(), "contaminated")
    return docs.join(keys, text_key(text_col) == F.col(held), "left_anti")
