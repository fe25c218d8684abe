"""Batches of texts as numpy arrays: words, hashes of words and of word shingles.

A batch is cut into chunks of whole texts, so that memory follows the chunk size (or the
longest single text) and no text is ever cut short. Words are runs of letters and digits of
the lower-cased text; everything else separates them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

CHUNK_CHARS = 1 << 19
BATCH_ROWS = 1000
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand Python at most ``BATCH_ROWS`` rows at once, since texts can be long.

    A lower limit of the session's own stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Per code point: 0 separates words, 1 is a digit or other number, 2 is a letter."""
    chars = np.arange(0x110000, dtype="<u4").view("<U1")
    return np.char.isalnum(chars).astype(np.uint8) + np.char.isalpha(chars)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    return np.cumprod(ones[0]), np.cumprod(ones[1])


def chunks(texts: Sequence[str | None], max_chars: int = CHUNK_CHARS,
           max_texts: int = 1 << 14) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts with the position of the first; null counts as empty."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and (size + len(text) > max_chars or len(held) >= max_texts):
            yield first, held
            first, held, size = at, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def lowered(text: str) -> str:
    """Lower case with every character in its old position."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


class TextChunk:
    """The words of a few whole texts."""

    def __init__(self, texts: list[str]):
        self.size = len(texts)
        # where each text ends; a separator that is no word character stands between texts
        self.bounds = np.cumsum([len(t) + 1 for t in texts])
        self.codes = np.frombuffer("\0".join([*map(lowered, texts), ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        self.classes = _character_classes()[self.codes]
        edges = np.flatnonzero(np.diff((self.classes > 0).view(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_of = np.searchsorted(self.bounds, self.starts, side="right")
        self.counts = np.bincount(self.text_of, minlength=self.size)
        self.offsets = np.concatenate(([0], np.cumsum(self.counts)))
        room = 1 << max(12, int(len(self.codes)).bit_length())
        powers, self._inverse = _powers(room)
        sums = np.cumsum((self.codes.astype(np.uint64) + np.uint64(1)) * powers[: len(self.codes)])
        self._sums = np.concatenate((np.zeros(1, np.uint64), sums))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the characters of each span, the same wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words in order, and where each text's begin.

        A text with fewer words has one shingle of all its words; one without words has none.
        """
        words = self.word_hashes()
        counts = np.where(self.counts >= width, self.counts - width + 1, np.minimum(self.counts, 1))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        text = np.repeat(np.arange(self.size), counts)
        first = self.offsets[text] + np.arange(offsets[-1]) - offsets[text]
        length = np.minimum(self.counts[text], width)
        hashes = np.zeros(len(first), np.uint64)
        for j in range(width):
            inside = length > j
            step = words[np.where(inside, first + j, first)] if len(words) else hashes
            hashes = np.where(inside, hashes * _BASE + step, hashes)
        return mix(hashes), offsets
