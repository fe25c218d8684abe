"""Byte-pair encoding and decoding for vocabularies kept as tokenizer JSON files.

Texts are split into pieces with numpy, and each distinct piece is merged once per worker.
Merging keeps the ranks of all adjacent symbol pairs in a segment tree: its root names the
leftmost pair of the lowest rank, and a merge changes only three leaves, so a piece of n
symbols takes O(n log n) steps however long it is. Many pieces are merged side by side.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelsense.llm.text_arrays import chunks, limit_batches

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
MAX_CACHED_PIECES = 100_000
ID = np.dtype("<u4")
NO_PAIR = np.int64(1 << 62)

# Code points that Unicode lists as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers of Unicode 16 that older character tables of Python lack.
NEWER_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
                 (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
                 (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
                 (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEWER_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
                 (0x1E5F1, 0x1E5FA)]
# Capitals of Unicode 16 and 17 with their small letters.
NEWER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
                  **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
ANY_NEWER_CAPITAL = re.compile(f"[{''.join(map(chr, NEWER_CAPITALS))}]")
# Endings that stay with a leading apostrophe as one piece.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _piece_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.full(0x110000, OTHER, np.uint8)
    assigned = 0x33480  # no letters or numbers are assigned beyond
    table[:assigned] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(assigned)]
    for ranges, kind in ((NEWER_LETTERS, LETTER), (NEWER_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def split_pieces(texts: list[str], spaces: bool) -> tuple[list[str], np.ndarray]:
    """Cut texts into pieces that merges never cross; also the number of pieces per text.

    Runs of letters, of numbers and of other characters are pieces, and so are contractions
    such as ``'s`` at the start of a run. With ``spaces``, white space is kept and a single
    blank joins the piece after it; without, it is dropped and each number stands alone.
    """
    joined = "\0".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return [], np.zeros(len(texts), np.int64)
    kinds = _piece_classes()[codes]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1  # the separators
    kinds[ends] = 4
    begins = np.diff(kinds, prepend=5) != 0
    begins[ends] = True
    after = np.flatnonzero(begins[1:] & (kinds[:-1] == SPACE) & (kinds[1:] < SPACE + 2)) + 1
    if spaces:
        begins[after - 1] = True
        begins[after[codes[after - 1] == 0x20]] = False
    else:
        begins |= kinds == NUMBER
    quotes = np.flatnonzero((codes[:-1] == 0x27) & begins[:-1] & (kinds[1:] == LETTER))
    for at in quotes.tolist():
        for ending in CONTRACTIONS:
            if joined.startswith(ending, at + 1):
                begins[at + 1] = False
                begins[at + 1 + len(ending)] = True
                break
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], len(codes))
    kept = kinds[starts] < 4 if spaces else (kinds[starts] < 4) & (kinds[starts] != SPACE)
    starts, stops = starts[kept], stops[kept]
    counts = np.bincount(np.searchsorted(ends, starts), minlength=len(texts))
    return [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], counts


class Merges:
    """Ranks and results of all merges of a vocabulary, for whole arrays of pairs."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.none = max(ids.values()) + 1
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * (self.none + 1) + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)
        self.order = np.append(self.order, 0)
        self.merged = pairs[:, 2]

    def ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of each pair as one number; NO_PAIR where nothing merges."""
        keys = left * (self.none + 1) + right
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, (self.order[found] << 32) | at, NO_PAIR)


class PairTrees:
    """Segment trees over the ranks of adjacent pairs, one tree for each of many pieces.

    A leaf holds the rank and position of the pair that starts there, as one number, and a
    node the least of its leaves: the root is the leftmost pair of the lowest rank. Position
    0 and what follows the last symbol hold no symbol, so that pairs at the edges never merge.
    """

    def __init__(self, pieces: Sequence[bytes], symbols: np.ndarray, merges: Merges):
        """``symbols`` holds the id of each byte, within a piece and at its end."""
        self.merges = merges
        lengths = np.array([len(piece) for piece in pieces])
        self.size = 1 << self.height(int(lengths.max()))
        joined, places = np.frombuffer(b"".join(pieces), np.uint8), np.arange(self.size)
        self.ids = np.full((len(pieces), self.size), merges.none)
        self.ids[(places > 0) & (places <= lengths[:, None])] = symbols[joined, 0]
        self.ids[np.arange(len(pieces)), lengths] = symbols[joined[np.cumsum(lengths) - 1], 1]
        self.before = np.tile(places - 1, (len(pieces), 1))
        self.after = self.before + 2
        self.nodes = np.full((len(pieces), 2 * self.size), NO_PAIR)
        self.nodes[:, self.size : -1] = merges.ranked(self.ids[:, :-1], self.ids[:, 1:], np.arange(self.size - 1))
        level = self.size
        while level > 1:
            pairs = self.nodes[:, level : 2 * level].reshape(len(pieces), -1, 2)
            level >>= 1
            self.nodes[:, level : 2 * level] = pairs.min(axis=2)

    @staticmethod
    def height(length: int) -> int:
        """Levels of a tree for so many symbols, with room on both sides."""
        return (length + 1).bit_length()

    def merge(self) -> list[bytes]:
        """Merge in every piece until no pair of it has a rank; the ids that remain, packed."""
        ids, before, after, nodes = self.ids, self.before, self.after, self.nodes
        rows = np.arange(len(ids))
        while len(rows := rows[nodes[rows, 1] != NO_PAIR]):
            root = nodes[rows, 1]
            at = root & 0xFFFFFFFF
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            ids[rows, at] = self.merges.merged[root >> 32]
            ids[rows, gone] = self.merges.none
            after[rows, at] = right
            before[rows, right] = at
            nodes[rows, self.size + gone] = NO_PAIR
            nodes[rows, self.size + at] = self.merges.ranked(ids[rows, at], ids[rows, right], at)
            nodes[rows, self.size + left] = self.merges.ranked(ids[rows, left], ids[rows, at], left)
            path = np.stack((at, gone, left)) + self.size
            while path[0, 0] > 1:
                path >>= 1
                nodes[rows, path] = np.minimum(nodes[rows, 2 * path], nodes[rows, 2 * path + 1])
        kept = ids != self.merges.none
        packed, ends = ids[kept].astype(ID).tobytes(), (ID.itemsize * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


class Encoder(dict):
    """Token ids of the pieces met so far, packed since there are many.

    ``spec`` is the text of a tokenizer JSON file with a byte-level BPE model.
    """

    def __init__(self, spec: str):
        super().__init__()
        parsed = json.loads(spec)
        model = parsed["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.lower = parsed.get("normalizer") is not None
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.merges = Merges(self.ids, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.symbols = np.array([(self.ids[s], self.ids[s + self.suffix]) for s in byte_symbols()])

    def learn(self, pieces: list[str]) -> None:
        """Merge the pieces not met before, those of like length together."""
        found = set(pieces)
        if len(self) > MAX_CACHED_PIECES:
            # frequent pieces are among those of any batch, and stay
            held = {piece: self[piece] for piece in found.intersection(self)}
            self.clear()
            self.update(held)
        by_height: dict[int, list[tuple[str, bytes]]] = {}
        for piece in found.difference(self):
            data = piece.encode("utf-8", "replace")
            by_height.setdefault(PairTrees.height(len(data)), []).append((piece, data))
        for height, new in by_height.items():
            step = max(1, (1 << 17) >> height)
            for first in range(0, len(new), step):
                names, data = zip(*new[first : first + step], strict=True)
                self.update(zip(names, PairTrees(data, self.symbols, self.merges).merge(), strict=True))

    def normalize(self, text: str) -> str:
        if not self.lower:
            return text
        # lower-case character by character: a final capital sigma gets no special form
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.translate(NEWER_CAPITALS) if not text.isascii() and ANY_NEWER_CAPITAL.search(text) else text

    def split_batch(self, texts: list[str]) -> tuple[list[str], list[int], list[str], np.ndarray]:
        """Parts of the texts between special tokens, and these tokens; the text of each part;
        all pieces; and how many of them each part has."""
        parts, owners = [], []
        for at, text in enumerate(texts):
            split = self.special_pattern.split(text) if "<|" in text else [text]
            parts += split
            owners += [at] * len(split)
        plain = ["" if p in self.special else self.normalize(p) for p in parts]
        pieces, counts = split_pieces(plain, spaces=not self.lower)
        self.learn(pieces)
        return parts, owners, pieces, counts

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text in order; special tokens are kept whole."""
        parts, owners, pieces, counts = self.split_batch(texts)
        ids = list(map(self.__getitem__, pieces))
        out: list[list[bytes]] = [[] for _ in texts]
        first = 0
        for part, owner, stop in zip(parts, owners, np.cumsum(counts).tolist(), strict=True):
            out[owner] += ids[first:stop]
            if part in self.special:
                out[owner].append(np.array(self.special[part], ID).tobytes())
            first = stop
        for packed in out:
            yield np.frombuffer(b"".join(packed), ID).tolist()

    def count_batch(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts, owners, pieces, counts = self.split_batch(texts)
        sizes = np.fromiter(map(len, map(self.__getitem__, pieces)), np.int64, len(pieces)) // ID.itemsize
        totals = np.bincount(np.repeat(owners, counts), sizes, len(texts))
        special = [owner for part, owner in zip(parts, owners, strict=True) if part in self.special]
        return (totals + np.bincount(np.array(special, np.int64), minlength=len(texts))).astype(np.int64).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that the vocabulary gives for ids, special tokens included.

        A vocabulary that lower-cases has no decoder of its own: its tokens are joined by
        blanks, end-of-word marks included. Byte-level vocabularies give back the bytes.
        """
        if self.lower:
            return " ".join([self.tokens[i] for i in ids])
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        out = bytearray()
        for i in ids:
            token = self.tokens[i]
            out += token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        return out.decode("utf-8", "replace")


_loaded: dict[str, Encoder] = {}


def cached_encoder(spec: str) -> Encoder:
    """The encoder of a specification, kept with its merged pieces while the worker lives."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Encoder(spec)
    return _loaded[key]


def read_spec(path: str) -> str:
    """The text of a tokenizer JSON file, which has a fixed size and travels by broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def encode_documents(spark: SparkSession, docs: DataFrame, spec: str, id_col: str = "doc_id",
                     text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids`` and the ``decoded`` text.

    ``ids`` are decimal and joined by one blank. With ``digests``, ``ids_sha256`` and
    ``decoded_sha256`` take the place of both, as lower-case hex. Every whole text is encoded;
    null and empty texts have no tokens. Repeated rows stay repeated, an empty table gives an
    empty result, and other columns are not read.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(spec)
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    shape = StructType([StructField("id", StringType()), StructField("n_tokens", LongType()), *(StructField(n, StringType()) for n in names)])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = cached_encoder(shared.value)
        for batch in batches:
            # results leave chunk by chunk, since they are much longer than the texts
            for first, held in chunks(batch.iloc[:, 1]):
                rows = []
                for ids in encoder.encode_batch(held):
                    row = " ".join(map(str, ids)), encoder.decode(ids)
                    rows.append((len(ids), *(map(_sha256, row) if digests else row)))
                out = pd.DataFrame(rows, columns=["n_tokens", *names])
                out.insert(0, "id", batch.iloc[first : first + len(held), 0].to_numpy())
                yield out

    # ids travel as text: next to nulls, pandas would round long ones
    encoded = docs.select(F.col(id_col).cast("string"), text_col).mapInPandas(encode, shape)
    return encoded.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", *names)
