"""How text filters act together: what each removes, alone and after the others.

A filter that looks useful alone may remove only what the others remove anyway. The audit
measures five filters in every order, per part of the corpus, from one pass over the texts.

The pass is a byte transducer. Two tables say, for each state and byte, the next state and what
to count. A byte alone settles whether a word goes on, so numpy runs all steps of a batch at
once. The word spans that it finds go into a hash table, where the bytes of words that meet are
compared, so different words never count as one.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelsense.llm.text_arrays import limit_batches, mix

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"

# States of the transducer: between words and within one.
BETWEEN, WITHIN = 0, 1
# What a step can report.
BEGIN, END, CAPITAL, SYMBOL, LATER_BYTE = 1, 2, 4, 8, 16

CHUNK_BYTES = 1 << 20
# Longer words are compared as Python bytes, the others eight bytes at a time.
LONG_WORD = 64
COUNTS = ["words", "distinct_words", "capitals", "code_points", "symbols"]


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state per byte, and what each state and byte report."""
    byte = np.arange(256)
    next_state = np.where(np.isin(byte, list(SPACES)), BETWEEN, WITHIN).astype(np.uint8)
    always = (CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + SYMBOL * np.isin(byte, list(SYMBOLS))
              + LATER_BYTE * ((byte & 0xC0) == 0x80))
    reports = np.stack([always + BEGIN * (next_state == WITHIN), always + END * (next_state == BETWEEN)])
    return next_state, reports.astype(np.uint8)


NEXT_STATE, REPORTS = transducer()


class Words:
    """Word spans of a few texts, which can be hashed and compared."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, texts: np.ndarray):
        # eight bytes from every position on, in place
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.eights = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
        self.starts, self.lengths, self.texts = starts, lengths, texts

    def eight(self, words: np.ndarray, at: int) -> np.ndarray:
        """The bytes from ``at`` on of words longer than that, zero beyond their ends."""
        spare = np.maximum(8 - (self.lengths[words] - at), 0).astype(np.uint64) * np.uint64(8)
        return self.eights[self.starts[words] + at] << spare

    def hashes(self) -> np.ndarray:
        found = mix(self.texts.astype(np.uint64) << np.uint64(32) ^ self.lengths.astype(np.uint64))
        words, at = np.arange(len(found)), 0
        while len(words):
            found[words] = mix(found[words] ^ self.eight(words, at))
            at += 8
            words = words[self.lengths[words] > at]
        return found

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether words are the same bytes of the same text."""
        same = (self.texts[one] == self.texts[other]) & (self.lengths[one] == self.lengths[other])
        pairs, at = np.flatnonzero(same), 0
        while len(pairs):
            differ = self.eight(one[pairs], at) != self.eight(other[pairs], at)
            same[pairs[differ]] = False
            at += 8
            pairs = pairs[~differ & (self.lengths[one[pairs]] > at)]
        return same

    def distinct(self) -> np.ndarray:
        """One word of each kind, from a hash table with open addressing."""
        table = np.full(1 << (2 * len(self.starts) + 1).bit_length(), -1, np.int64)
        room = np.uint64(len(table) - 1)
        words, places = np.arange(len(self.starts)), self.hashes()
        while len(words):
            slots = (places & room).astype(np.int64)
            free = table[slots] < 0
            table[slots[free]] = words[free]
            left = np.flatnonzero(~self.equal(words, table[slots]))
            words, places = words[left], places[left] + np.uint64(1)
        return table[table >= 0]


def count_chunk(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The columns of ``COUNTS`` for texts that lie in ``data`` one after another within ``bounds``."""
    size = len(bounds) - 1
    begins, ends = bounds[:-1], bounds[1:]
    full = ends > begins
    after = NEXT_STATE[data]
    before = np.concatenate((np.zeros(1, np.uint8), after[:-1])) if len(data) else after
    before[begins[full]] = BETWEEN
    reports = REPORTS.ravel()[before.astype(np.uint16) << 8 | data]

    def per_text(what: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(reports & what), bounds))

    starts = np.flatnonzero(reports & BEGIN)
    cut_off = ends[full][after[ends[full] - 1] == WITHIN]
    lengths = np.sort(np.concatenate((np.flatnonzero(reports & END), cut_off))) - starts
    texts = np.searchsorted(ends, starts, side="right")
    short = lengths <= LONG_WORD
    words = Words(data, starts[short], lengths[short], texts[short])
    distinct = np.bincount(words.texts[words.distinct()], minlength=size)
    long_words = {(text, data[at : at + length].tobytes()) for at, length, text in zip(starts[~short], lengths[~short], texts[~short], strict=True)}
    distinct += np.bincount(np.fromiter((text for text, _ in long_words), np.int64, len(long_words)), minlength=size)
    return np.stack([np.bincount(texts, minlength=size), distinct, per_text(CAPITAL),
                     ends - begins - per_text(LATER_BYTE), per_text(SYMBOL)], axis=1)


def count_texts(texts: pa.Array) -> np.ndarray:
    """The columns of ``COUNTS`` for each text of a batch, in chunks of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros((0, len(COUNTS)), np.int64)
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    found, first = [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        found.append(count_chunk(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]))
        first = last
    return np.concatenate(found)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Words, different words, capitals A to Z, code points and symbols of each text."""
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in count_texts(texts).T], names=COUNTS)


def failures(counts: Column) -> Column:
    """The filters A to D that a text fails, as the sum of their bits."""
    failed = [counts["words"] < MIN_WORDS,
              counts["distinct_words"] * 100 < counts["words"] * MIN_DISTINCT_PERCENT,
              counts["capitals"] * 100 > counts["code_points"] * MAX_CAPITALS_PERCENT,
              counts["symbols"] > 0]
    return sum((F.when(f, 1 << at).otherwise(0) for at, f in enumerate(failed)), F.lit(0))


def all_steps() -> Column:
    """Every step of every order of the filters: the filter's bit and the bits of those before it."""
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": 1 << FILTERS.index(name),
              "before": sum(1 << FILTERS.index(n) for n in order[:at])}
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents per part and set of failed filters, and how many of them are good or toxic.

    Only digests of the texts are shuffled. Copies are counted before they meet, so a text that a
    third of all rows share is no more work than another.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = (labels.groupBy(F.col(id_col).alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), failures(text_counts(text)).alias("failed"))
            .join(judged, "id", "left").fillna(False, ["good", "toxic"]))
    groups = rows.groupBy("digest", "part", "good", "toxic", "failed").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    # all but the first document of a text fail the last filter
    first = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("digest"))).cast("long")
    copy = F.col("failed") + (1 << FILTERS.index("E"))
    copies = groups.withColumn("kept", first).select("*", F.explode(F.array(
        F.struct(F.col("failed").alias("all_failed"), F.col("kept").alias("size")),
        F.struct(copy.alias("all_failed"), (F.col("n") - F.col("kept")).alias("size")))).alias("sized"))
    sized = F.col("sized.size")
    return (copies.where(sized > 0).groupBy("part", F.col("sized.all_failed").alias("failed"))
            .agg(F.sum(sized).alias("n"), F.sum(F.when(F.col("good"), sized).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), sized).otherwise(0)).alias("toxic")))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """What each filter does at each step of each order, per part of the corpus.

    A text fails A with under 200 words, B if under half of its words are different, C if over 3 %
    of its characters are capitals A to Z, D if it holds one of ``#$%&*|``, and E if a document with
    a smaller id has the same text. Words are what ASCII white space separates.

    Columns: ``part``, ``filter_order``, ``step``, and the documents that are ``kept`` after the step
    or ``removed`` by it, that fail its filter but were removed before (``redundant``), that fail no
    other filter (``unique_fails``), the good and toxic ones among the removed (``good_lost``,
    ``toxic_lost``), and ``shapley``: what the filter removes in all 120 orders together.

    A null text counts as empty and a null part as an empty name. Documents without labels are
    neither good nor toxic. Of rows that repeat an id and its text, one counts as the first. An
    empty table gives no rows.
    """
    failed, own, before, n = F.col("failed"), F.col("step_.own"), F.col("step_.before"), F.col("n")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0

    def total(when: Column, value: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("long")

    orders = sum(1 for _ in permutations(FILTERS))
    return (failure_counts(docs, labels, part_col, id_col, text_col).select("*", F.explode(all_steps()).alias("step_"))
            .groupBy("part", F.col("step_.filter_order").alias("filter_order"), F.col("step_.step").alias("step"))
            .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
                 total(failed == own).alias("unique_fails"), total(fails & ~gone, F.col("good")).alias("good_lost"),
                 total(fails & ~gone, F.col("toxic")).alias("toxic_lost"),
                 # a document is removed by the first of the filters that it fails, each being first equally often
                 total(fails, n * F.lit(orders) / F.bit_count(failed)).alias("shapley")))
