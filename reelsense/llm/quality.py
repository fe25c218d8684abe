"""Text quality by a factorisation machine over hashed words and structure statistics.

Every pair of features interacts through low-rank factors. A text is scored in time linear
in its features, because the sum over pairs equals half the difference between the square
of the sum and the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.labels import labelled_sample, sampling_shift
from reelsense.llm.text_arrays import TextChunk, chunks

WORD_BUCKETS = 1 << 16
FACTORS = 8
DEFAULT_MAX_ROWS = 6000
DEFAULT_THRESHOLD = 0.7

STATISTICS = ["log_chars", "log_words", "log_lines", "distinct_words", "repeated_next", "word_length", "letters",
              "digits", "capitals", "spaces", "symbols", "words_per_sentence", "bars_and_tags"]


@dataclass
class Features:
    """Sparse rows: feature numbers and values, and where each row begins."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    def rows(self, first: int, last: int) -> Features:
        a, b = self.offsets[first], self.offsets[last]
        return Features(self.index[a:b], self.value[a:b], self.offsets[first : last + 1] - a)


def statistics(texts: list[str], chunk: TextChunk, words: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    size = chunk.bounds - np.concatenate(([0], chunk.bounds[:-1])) - 1
    raw = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    first = np.concatenate(([0], chunk.bounds[:-1]))

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, first, dtype=np.int64)

    n_chars, n_words = np.maximum(size, 1), np.maximum(chunk.counts, 1)
    same = (words[1:] == words[:-1]) & (chunk.text_of[1:] == chunk.text_of[:-1])
    order = np.lexsort((words, chunk.text_of))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (chunk.text_of[order][1:] != chunk.text_of[order][:-1])
    per_text = np.bincount(chunk.text_of[order][fresh], minlength=chunk.size)
    lines, spaces = count(raw == 10), count((raw == 32) | (raw == 10))
    letters, known = count(chunk.classes == 2), count(chunk.classes > 0)
    return np.column_stack([
        np.log1p(size), np.log1p(chunk.counts), np.log1p(lines),
        per_text / n_words,
        np.bincount(chunk.text_of[1:][same], minlength=chunk.size) / n_words,
        known / n_words,
        letters / n_chars, (known - letters) / n_chars,
        count(raw != chunk.codes) / n_chars,
        spaces / n_chars,
        np.maximum(size - known - spaces, 0) / n_chars,
        np.log1p(chunk.counts / (1 + count((raw == 46) | (raw == 33) | (raw == 63)))),
        count(np.isin(raw, (124, 60, 62, 123, 125))) / n_words,
    ]) * (size > 0)[:, None]


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words as (text, bucket) pairs without repeats, and the statistics."""
    chunk = TextChunk(texts)
    words = chunk.word_hashes()
    pairs = np.unique(chunk.text_of.astype(np.int64) * WORD_BUCKETS + (words >> np.uint64(48)).astype(np.int64))
    return pairs // WORD_BUCKETS, pairs % WORD_BUCKETS, statistics(texts, chunk, words)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def encode(self, texts: list[str]) -> Features:
        """Rows of unit length over words, followed by the standardised statistics."""
        text, bucket, stats = features(texts)
        counts = np.bincount(text, minlength=len(texts))
        width = len(STATISTICS)
        offsets = np.concatenate(([0], np.cumsum(counts + width)))
        index, value = np.empty(offsets[-1], np.int64), np.empty(offsets[-1], np.float32)
        at = np.arange(len(text)) + text * width
        index[at], value[at] = bucket, 1 / np.sqrt(counts[text])
        tail = (offsets[1:, None] - width + np.arange(width)).ravel()
        index[tail] = np.tile(WORD_BUCKETS + np.arange(width), len(texts))
        value[tail] = np.clip((stats - self.center) / self.scale, -4, 4).ravel()
        return Features(index, value, offsets)

    def margins(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and its sums of weighted factors."""
        first = rows.offsets[:-1]
        weighted = self.factors[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(weighted, first, axis=0)
        pairs = 0.5 * (sums**2 - np.add.reduceat(weighted**2, first, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[rows.index] * rows.value, first) + pairs, sums

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.encode(texts))[0], -30, 30)))


def fit(sample: pd.DataFrame, epochs: int = 12, rate: float = 0.05, penalty: float = 1e-4) -> FactorisationMachine:
    """Fit to a sample of ``text``, 0/1 ``label`` and its ``share`` by mini-batches with adaptive steps.

    Without texts of both labels, nothing can be learned and every score is 0.5.
    """
    size, random = WORD_BUCKETS + len(STATISTICS), np.random.default_rng(7)
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy(np.float32)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32),
                                 np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    if len(set(labels)) < 2:
        return model
    stats = np.concatenate([features(held)[2] for _, held in chunks(texts)])
    model.center, model.scale = stats.mean(axis=0), stats.std(axis=0) + 1e-3
    model.factors = random.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
    order = random.permutation(len(texts))
    held = [texts[i] for i in order]
    blocks = [(labels[order[a : a + 200]], model.encode(held[a : a + 200])) for a in range(0, len(held), 200)]
    squares = [np.full(size, 1e-6, np.float32), np.full((size, FACTORS), 1e-6, np.float32)]
    for _ in range(epochs):
        for wanted, rows in blocks:
            margin, sums = model.margins(rows)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - wanted) / len(wanted)
            used, place = np.unique(rows.index, return_inverse=True)
            each = np.repeat(np.arange(len(wanted)), np.diff(rows.offsets))
            slope = error[each] * rows.value
            linear = np.bincount(place, slope, len(used))
            pairs = slope[:, None] * (sums[each] - model.factors[rows.index] * rows.value[:, None])
            pairs = np.column_stack([np.bincount(place, pairs[:, f], len(used)) for f in range(FACTORS)])
            for values, gradient, seen in ((model.weights, linear, squares[0]), (model.factors, pairs, squares[1])):
                gradient = gradient + penalty * values[used]
                seen[used] += gradient**2
                values[used] -= rate * gradient / np.sqrt(seen[used])
            model.bias -= rate * float(error.sum())
    model.bias += sampling_shift(sample)
    return model


def quality_score(spark: SparkSession, text: Column, model: FactorisationMachine) -> Column:
    """Probability, from 0 to 1, that a text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([x for _, held in chunks(column) for x in shared.value.scores(held)], dtype=float)

    return score(text)


def score_quality(spark: SparkSession, docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                  label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = DEFAULT_THRESHOLD, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row per document: id, ``score`` and ``predicted`` (1 from ``threshold`` on).

    The model is fitted to at most about ``max_rows`` of the ``labelled`` documents that
    ``labels`` covers; every whole text of ``docs`` is scored. Null and empty texts get the
    score of an empty text, repeated rows stay, and other columns are not read.
    """
    model = fit(labelled_sample(labelled, labels, label_col, max_rows, id_col, text_col))
    scored = docs.select(F.col(id_col), quality_score(spark, F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
