"""Toxic spans by a linear-chain conditional random field over the words of a text.

Each word is tagged clean or toxic. Features are hashes of the word, its beginnings and its
ending; two tags follow each other with learned weights. Forward-backward marginals give the
probability of each word, the offsets of toxic spans, and the score of the document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.labels import labelled_sample, sampling_shift
from reelsense.llm.text_arrays import TextChunk, chunks, limit_batches

FEATURE_BITS = 22
PREFIXES = (4, 5, 6, 7, 8)
SUFFIX = 4
DEFAULT_MAX_ROWS = 3000
DEFAULT_THRESHOLD = 0.7


def word_features(chunk: TextChunk) -> np.ndarray:
    """Feature numbers of each word: itself, its first 4 to 8 letters, its last 4."""
    starts, ends = chunk.starts, chunk.ends
    spans = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in PREFIXES), (np.maximum(ends - SUFFIX, starts), ends)]
    salts = np.arange(len(spans), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hashes = [(chunk.hash_spans(a, b) ^ salt) * np.uint64(0x9E3779B97F4A7C15) for (a, b), salt in zip(spans, salts, strict=True)]
    return (np.column_stack(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def chain_odds(gain: np.ndarray, first: np.ndarray, start: float, moves: tuple[float, float, float, float]) -> np.ndarray:
    """Odds x[t] = gain[t] * (a x[t-1] + b) / (c x[t-1] + d), begun anew wherever ``first`` is set.

    The words are laid out in rows that numpy walks side by side: a first pass composes the
    steps of each row, a second one starts from what the rows before it lead to.
    """
    a, b, c, d = moves
    width = max(1, int(np.sqrt(len(gain))))
    height = -(-len(gain) // width)
    room = np.ones(height * width), np.zeros(height * width, bool)
    room[0][: len(gain)], room[1][: len(gain)] = gain, first
    gain, first = room[0].reshape(height, width), room[1].reshape(height, width)
    top, bottom = np.tile([1.0, 0.0], (height, 1)), np.tile([0.0, 1.0], (height, 1))
    for t in range(width):
        new_top = gain[:, t, None] * (a * top + b * bottom)
        new_bottom = c * top + d * bottom
        fresh = first[:, t]
        new_top[fresh], new_bottom[fresh] = np.column_stack((0 * gain[fresh, t], gain[fresh, t] * start)), (0.0, 1.0)
        size = np.abs(new_top).max(axis=1, keepdims=True) + np.abs(new_bottom).max(axis=1, keepdims=True)
        top, bottom = new_top / size, new_bottom / size
    enter, odds = np.empty(height), start
    for row in range(height):
        enter[row] = odds
        odds = (top[row, 0] * odds + top[row, 1]) / max(bottom[row, 0] * odds + bottom[row, 1], 1e-300)
    out = np.empty((height, width))
    for t in range(width):
        enter = gain[:, t] * np.where(first[:, t], start, (a * enter + b) / (c * enter + d))
        out[:, t] = enter
    return out.ravel()


@dataclass
class Tagger:
    """Weights of the features for the toxic tag, and of the moves between tags."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32))
    bias: float = -4.0
    # log weights of staying toxic, of clean to toxic and of toxic to clean, against staying clean
    moves: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0]))
    # weights of a text's evidence, and of one, for its score
    slopes: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))

    def odds(self, features: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds of toxic for each word from the left, from the right, and from itself alone."""
        stay, enter, leave = np.exp(self.moves)
        gain = np.exp(np.clip(self.weights[features].sum(axis=1, dtype=np.float64) + self.bias, -25, 25))
        left = chain_odds(gain, first, 1.0, (stay, enter, leave, 1.0))[: len(gain)]
        right = chain_odds(gain[::-1], last[::-1], 1.0, (stay, leave, enter, 1.0))[: len(gain)][::-1]
        return left, right, gain

    def marginals(self, chunk: TextChunk) -> np.ndarray:
        if not len(chunk.starts):
            return np.zeros(0)
        first, last = edges(chunk)
        left, right, gain = self.odds(word_features(chunk), first, last)
        both = left * right / gain
        return both / (1 + both)

    def evidence(self, chunk: TextChunk, toxic: np.ndarray) -> np.ndarray:
        """Per text: log odds of its most toxic word, log of its expected number of them, one."""
        highest = np.zeros(chunk.size)
        np.maximum.at(highest, chunk.text_of, toxic)
        highest = np.clip(highest, 1e-6, 1 - 1e-6)
        expected = np.bincount(chunk.text_of, np.where(toxic > 0.1, toxic, 0), chunk.size)
        return np.column_stack((np.log(highest / (1 - highest)), np.log(expected + 0.1), np.ones(chunk.size)))

    def score(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """For each text its score and its toxic spans as (start, end) offsets of characters."""
        chunk = TextChunk(texts)
        toxic = self.marginals(chunk)
        margins = np.clip(self.evidence(chunk, toxic) @ self.slopes, -30, 30)
        scores = np.where(chunk.counts > 0, 1 / (1 + np.exp(-margins)), 0)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        before = -2
        for at in np.flatnonzero(toxic >= 0.5).tolist():
            text = int(chunk.text_of[at])
            shift = int(chunk.bounds[text - 1]) if text else 0
            start, end = int(chunk.starts[at]) - shift, int(chunk.ends[at]) - shift
            if at == before + 1 and spans[text]:
                start = spans[text].pop()[0]
            spans[text].append((start, end))
            before = at
        return list(zip(scores.tolist(), spans, strict=True))


def edges(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    change = np.diff(chunk.text_of) != 0
    return np.concatenate(([True], change)), np.concatenate((change, [True]))


def label_words(sample: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Features, toxic flags and text edges of all words of texts labelled as a whole.

    A word of a toxic text is toxic if a feature of it is in at least 1.5 % of the toxic texts,
    three of them at least, and twenty times as frequent there as in clean texts.
    """
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy(bool)
    seen = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    features, owners, bounds = [], [], []
    for start, held in chunks(texts):
        chunk = TextChunk(held)
        if not len(chunk.starts):
            continue
        found = word_features(chunk)
        keys = np.unique((chunk.text_of[:, None].astype(np.int64) << FEATURE_BITS) + found)
        toxic = labels[start + (keys >> FEATURE_BITS)]
        for kind in (0, 1):
            np.add.at(seen[kind], keys[toxic == kind] & ((1 << FEATURE_BITS) - 1), 1)
        features.append(found)
        owners.append(labels[start + chunk.text_of])
        bounds.append(edges(chunk))
    totals = np.array([(~labels).sum(), labels.sum()])
    shares = ((seen + 0.5) / (totals[:, None] + 1)).astype(np.float32)
    telling = (seen[1] >= max(3, 0.015 * totals[1])) & (shares[1] >= 20 * shares[0])
    return features, [owner & telling[found].any(axis=1) for found, owner in zip(features, owners, strict=True)], bounds


def fit(sample: pd.DataFrame, passes: int = 12, rate: float = 0.6, penalty: float = 2e-3) -> Tagger:
    """Fit to a sample of ``text``, 0/1 ``label`` and its ``share`` by gradient steps on the tags' likelihood.

    Without texts of both labels, nothing can be learned and every score is near 0.
    """
    model = Tagger()
    if sample["label"].nunique() < 2:
        model.slopes = np.array([0.0, 0.0, -10.0])
        return model
    features, tags, bounds = label_words(sample)
    squares, move_squares = np.full(len(model.weights), 1e-8, np.float32), np.full(4, 1e-8)
    total = max(1, sum(int(t.sum()) for t in tags))
    for _ in range(passes):
        gradient, moves = np.zeros(len(model.weights), np.float32), np.zeros(4)
        stay, enter, leave = np.exp(model.moves)
        for found, tag, (first, last) in zip(features, tags, bounds, strict=True):
            left, right, gain = model.odds(found, first, last)
            both = left * right / gain
            error = both / (1 + both) - tag
            strong = np.abs(error) > 1e-4
            for column in found[strong].T:
                np.add.at(gradient, column, error[strong].astype(np.float32))
            moves[3] += error.sum()
            x, y = left[:-1][~first[1:]], right[1:][~first[1:]]
            was, now = tag[:-1][~first[1:]], tag[1:][~first[1:]]
            parts = np.stack((x * stay * y, enter * y, x * leave))
            moves[:3] += (parts / (1 + parts.sum(axis=0))).sum(axis=1) - [(was & now).sum(), (~was & now).sum(), (was & ~now).sum()]
        gradient = gradient / total + penalty * model.weights
        squares += gradient**2
        model.weights -= (rate * gradient / np.sqrt(squares)).astype(np.float32)
        moves = moves / total
        move_squares += moves**2
        step = rate * moves / np.sqrt(move_squares)
        model.moves, model.bias = np.clip(model.moves - step[:3], -6, 6), model.bias - step[3]
    calibrate(model, sample)
    return model


def calibrate(model: Tagger, sample: pd.DataFrame) -> None:
    """Fit the weights of a text's evidence to the labels by Newton steps, slightly penalised."""
    texts = [TextChunk(held) for _, held in chunks(sample["text"].tolist())]
    evidence = np.concatenate([model.evidence(chunk, model.marginals(chunk)) for chunk in texts])
    labels, slopes = sample["label"].to_numpy(float), np.zeros(3)
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ slopes, -30, 30)))
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(3)
        slopes = slopes - np.linalg.solve(curve, evidence.T @ (chance - labels) + 0.1 * slopes)
    model.slopes = slopes + [0, 0, sampling_shift(sample)]


def toxicity(spark: SparkSession, text: Column, model: Tagger) -> Column:
    """A column of (score, spans) for a text column; spans read ``start:end``, comma-joined."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans string")
    def tag(column: pd.Series) -> pd.DataFrame:
        rows = [row for _, held in chunks(column) for row in shared.value.score(held)]
        return pd.DataFrame({"score": pd.Series([s for s, _ in rows], dtype=float),
                             "spans": pd.Series([",".join(f"{a}:{b}" for a, b in spans) for _, spans in rows], dtype=object)})

    return tag(text)


def fit_documents(labelled: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                  text_col: str = "text", max_rows: int = DEFAULT_MAX_ROWS) -> Tagger:
    """A tagger fitted to at most about ``max_rows`` labelled documents."""
    return fit(labelled_sample(labelled, labels, label_col, max_rows, id_col, text_col))


def score_toxicity(spark: SparkSession, docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                   label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = DEFAULT_THRESHOLD, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row per document: id, ``score``, ``predicted`` (1 from ``threshold`` on), ``spans``.

    Every whole text of ``docs`` is tagged. Null, empty and wordless texts score 0 and have no
    spans; repeated rows stay; other columns are not read.
    """
    model = fit_documents(labelled, labels, label_col, id_col, text_col, max_rows)
    tagged = docs.select(F.col(id_col), toxicity(spark, F.col(text_col), model).alias("tagged"))
    return tagged.select(id_col, "tagged.score", (F.col("tagged.score") >= threshold).cast("int").alias("predicted"), "tagged.spans")
