"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors over hashed pairs and triples of letters. Each
language is clustered into a few centroids, which are compared with a text by cosine; a
text too far from the best one is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.labels import labelled_sample
from reelsense.llm.text_arrays import TextChunk, chunks, mix

BUCKETS = 1 << 12
CENTROIDS = 4
DEFAULT_MAX_ROWS = 6000
UNKNOWN = "und"
CHUNK_TEXTS = 512


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed letter pairs and triples per text, and which texts have letters.

    Whatever is no letter counts as a blank, so that grams also show where words begin and end.
    """
    chunk = TextChunk(texts)
    letters = chunk.classes == 2
    codes = np.where(letters, chunk.codes, 32).astype(np.uint64)
    size = np.diff(chunk.bounds, prepend=0)
    owner = np.repeat(np.arange(chunk.size) * BUCKETS, size)
    pairs = codes[:-1] * np.uint64(1 << 21) + codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) + codes[2:]
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    keys = []
    for grams in (pairs, triples):
        # a gram begins at a letter, or at the blank before one
        used = letters[: len(grams)] | letters[1 : len(grams) + 1]
        keys.append(owner[: len(grams)][used] + (mix(grams[used]) >> shift).astype(np.int64))
    counts = np.bincount(np.concatenate(keys), minlength=chunk.size * BUCKETS).reshape(-1, BUCKETS)
    return counts, np.logical_or.reduceat(letters, chunk.bounds - size)


@dataclass
class LanguageModel:
    weights: np.ndarray
    languages: list[str] = field(default_factory=list)
    centroids: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), np.float32))
    furthest: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts, lettered = gram_counts(texts)
        vectors = (np.log1p(counts) * self.weights).astype(np.float32)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), lettered

    def predict(self, texts: list[str]) -> pd.DataFrame:
        vectors, lettered = self.vectors(texts)
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts)), "rejected": True})
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        return pd.DataFrame({
            "lang_pred": np.where(lettered, np.array(self.languages, object)[best], UNKNOWN),
            "score": score,
            "rejected": ~lettered | (score < self.furthest[best]),
        })


def document_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of each bucket, over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for _, held in chunks(batch["text"], max_texts=CHUNK_TEXTS):
                found[:-1] += (gram_counts(held)[0] > 0).sum(axis=0)
                found[-1] += len(held)
        yield pd.DataFrame({"bucket": np.flatnonzero(found), "n": found[found > 0]})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # one row per bucket at most
    totals = np.zeros(BUCKETS + 1)
    for row in rows:
        totals[row["bucket"]] = row["n"]
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.1


def fit(sample: pd.DataFrame, weights: np.ndarray, passes: int = 8) -> LanguageModel:
    """Cluster the texts of each label of a sample into at most ``CENTROIDS`` centroids."""
    model, random = LanguageModel(weights), np.random.default_rng(7)
    centroids, furthest = [], []
    for language, group in sample.groupby("label"):
        vectors = np.concatenate([model.vectors(held)[0] for _, held in chunks(group["text"], max_texts=CHUNK_TEXTS)])
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            continue
        centers = vectors[random.choice(len(vectors), min(CENTROIDS, len(vectors)), replace=False)]
        for _ in range(passes):
            nearest = (vectors @ centers.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centers)) if (nearest == k).any()])
            centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = vectors @ centers.T
        nearest = cosines.argmax(axis=1)
        for k in range(len(centers)):
            own = cosines[nearest == k, k]
            centroids.append(centers[k])
            # half the similarity of a cluster's most distant texts still belongs to it
            furthest.append(np.quantile(own, 0.01) / 2 if len(own) else 1.0)
            model.languages.append(language)
    if centroids:
        model.centroids, model.furthest = np.stack(centroids).astype(np.float32), np.array(furthest)
    return model


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A column of (lang_pred, score, rejected) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(column: pd.Series) -> pd.DataFrame:
        parts = [shared.value.predict(held) for _, held in chunks(column, max_texts=CHUNK_TEXTS)]
        return pd.concat(parts or [shared.value.predict([""]).head(0)], ignore_index=True)

    return predict(text)


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame, lang_col: str = "lang",
                       id_col: str = "doc_id", text_col: str = "text", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row per document: id, ``lang_pred``, the cosine ``score``, and ``rejected``.

    Gram weights come from all ``labelled`` documents, centroids from at most about
    ``max_rows`` of them. ``lang_pred`` names the nearest language even where ``rejected``
    says that the text is unlike all of them; texts without letters, null and empty ones are
    ``und`` with score 0. Ties go to the first language by name. Repeated rows stay.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull())
    sample = labelled_sample(labelled, labelled, lang_col, max_rows, id_col, text_col)
    model = fit(sample, document_weights(labelled, text_col))
    found = docs.select(F.col(id_col), predicted_language(spark, F.col(text_col), model).alias("found"))
    return found.select(id_col, "found.*")
