"""Secrets in texts, by fixed patterns and by Markov models of characters.

Passwords, access keys and hexadecimal keys are found by their form. Other long tokens are
compared under two character models, one of random strings and one of ordinary words and
identifiers: where the first explains a token far better, it counts as a secret too.
"""

from __future__ import annotations

import hashlib
import random
import re
import sys
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
DEFAULT_MAX_ROWS = 2000
# Natural log of how much likelier a token must be as a random string: rarer than one in a million.
DEFAULT_MARGIN = 14.0
STRINGS_AT_ONCE = 100_000

_CODES = np.full(128, len(ALPHABET), np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans found by their form, as (start, kind number, end), in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def transitions(strings: list[str]) -> np.ndarray:
    """Log probabilities of each character after another, smoothed; the last row begins a string."""
    size = len(ALPHABET)
    counts = np.full((size + 1, size), 0.5)
    for at in range(0, len(strings), STRINGS_AT_ONCE):
        held = [string for string in strings[at : at + STRINGS_AT_ONCE] if string]
        codes = _CODES[np.frombuffer("".join(held).encode("ascii"), np.uint8)]
        before = np.roll(codes, 1)
        before[np.cumsum([0, *map(len, held)])[:-1]] = size
        counts += np.bincount(before * size + codes, minlength=counts.size).reshape(counts.shape)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


@dataclass
class SecretModel:
    """Log likelihood ratio of each pair of characters, random string against identifier."""

    ratios: np.ndarray

    def margin(self, token: str) -> float:
        codes = _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
        return float(self.ratios[np.concatenate(([len(ALPHABET)], codes[:-1])), codes].sum())

    def spans(self, text: str, margin: float) -> list[tuple[int, int, int]]:
        """All spans of a text: those known by form, and random tokens that touch none of them."""
        found = known_spans(text)
        starts = sorted(a for a, _, _ in found)
        # how far the spans reach that begin up to each of these starts
        reach = [0, *accumulate((b for _, _, b in sorted(found)), max)]
        added = []
        for m in TOKEN.finditer(text):
            start, end = m.span()
            if reach[bisect_left(starts, end)] <= start and self.margin(m[0]) > margin:
                added.append((start, 3, end))
        return sorted(found + added)


def labelled_strings(texts: list[str]) -> tuple[list[str], list[str]]:
    """Strings to learn from: secrets, and ordinary words and identifiers.

    Secrets are those that the texts show by their form, and as many strings drawn at random
    over the usual alphabets. Identifiers are the words of the texts, alone and joined.
    """
    rng = random.Random(3)
    secrets, words = [], []
    for text in texts:
        secrets += [re.split(r"[\s\"':=]+", text[a:b])[-1].replace(".", "") for a, _, b in known_spans(text)]
        words += map(sys.intern, re.findall(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]+(?![A-Za-z0-9+/_=-])", text))
    for size in (16, 36, 62, 64):
        letters = {16: "0123456789abcdef", 36: ALPHABET[26:62], 62: ALPHABET[:62], 64: ALPHABET[:64]}[size]
        secrets += ["".join(rng.choices(letters, k=40)) for _ in range(max(500, len(secrets) // 4))]
    words = words or ["identifier"]
    joined = [rng.choice("_-/").join(rng.choices(words, k=3)) for _ in range(len(words) // 10 + 1)]
    camel = ["".join(w.capitalize() for w in rng.choices(words, k=3)) for _ in range(len(words) // 10 + 1)]
    return secrets, words + joined + camel


def fit(texts: list[str]) -> SecretModel:
    secrets, identifiers = labelled_strings(texts)
    return SecretModel(transitions(secrets) - transitions(identifiers))


def sampled_texts(docs: DataFrame, text_col: str, max_rows: int) -> list[str]:
    """About ``max_rows`` different texts at most, picked by a hash of the text, in order."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    share = min(1.0, max_rows / max(1, texts.select(F.xxhash64("text")).distinct().count()))
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    return sorted(r["text"] for r in picked.distinct().collect())


def fit_documents(docs: DataFrame, text_col: str = "text", max_rows: int = DEFAULT_MAX_ROWS) -> SecretModel:
    """Models fitted to all words of about ``max_rows`` different texts at most."""
    return fit(sampled_texts(docs, text_col, max_rows))


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(spark: SparkSession, text: Column, model: SecretModel, margin: float = DEFAULT_MARGIN) -> Column:
    """A column of (n_assign, n_access, n_hex, base_sha256, spans) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(column: pd.Series) -> pd.DataFrame:
        rows = []
        for value in column:
            spans = shared.value.spans(value, margin) if isinstance(value, str) else []
            base = [s for s in spans if s[1] < 3]
            kinds = [kind for _, kind, _ in base]
            rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan(text)


def scan_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_rows: int = DEFAULT_MAX_ROWS, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """One row per document: id, counts by form, a digest of these spans, and all ``spans``.

    Spans read ``kind:start:end`` in code points, by start and then kind, comma-joined. Null
    and empty texts have none. Repeated rows stay and other columns are not read.
    """
    model = fit_documents(docs, text_col, max_rows)
    return docs.select(F.col(id_col), secret_spans(spark, F.col(text_col), model, margin).alias("found")).select(id_col, "found.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, text_col: str = "text", mark: str = "[secret]",
                   max_rows: int = DEFAULT_MAX_ROWS, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """The documents with each secret replaced by a mark; overlapping spans become one."""
    shared = spark.sparkContext.broadcast(fit_documents(docs, text_col, max_rows))

    @F.pandas_udf("string")
    def redact(column: pd.Series) -> pd.Series:
        out = []
        for text in column:
            for start, _, end in reversed(merged(shared.value.spans(text, margin)) if isinstance(text, str) else []):
                text = text[:start] + mark + text[end:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, redact(F.col(text_col)))


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    out: list[tuple[int, int, int]] = []
    for start, kind, end in spans:
        if out and start < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(end, out[-1][2]))
        else:
            out.append((start, kind, end))
    return out
