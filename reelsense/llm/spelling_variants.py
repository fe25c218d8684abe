"""Groups words with their spelling variants: words one edit apart, of which one is far more frequent.

Every word looks for its neighbours by trying its own edits. Most edits are no words, so each is
first looked up in Bloom filters of the vocabulary, one per word length, which every task holds.
Only those found there are shuffled and joined with the vocabulary, which removes false hits.

A pair of neighbours is found from one side only: a deletion from the longer word, and a replaced
letter from the word with the smaller letter. The filters have a greatest size. A vocabulary that
outgrows it causes more false hits to be shuffled, but the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelsense.llm.stored import stored
from reelsense.llm.text_arrays import mix

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_OCCURRENCES = 2
# How much more frequent the usual form of a word must be.
FORM_RATIO = 10

# Words of more letters share the filters of this many lengths.
LENGTHS = 512
# A filter is a row of 64-bit blocks; each word sets a few bits of one block.
BITS_PER_WORD = 24
BITS_SET = 4
MIN_BLOCKS = 64
MAX_FILTER_BYTES = 64 << 20
# Edits that a task tries at once.
EDITS_AT_ONCE = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lower_ascii(word: Column) -> Column:
    """A to Z in lower case; other letters as they are. For words of ``LETTERS`` only."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(word.rlike("[À-Þ]"), F.translate(word, upper, lower)).otherwise(F.lower(word))


def words_of(text: Column) -> Column:
    """All words of a text with at least ``MIN_LETTERS`` letters, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0)), lower_ascii)


def count_words(words: DataFrame) -> DataFrame:
    """The vocabulary of a table of words: those of enough letters and occurrences, with their number ``n``."""
    return (words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_OCCURRENCES))


class Spelled:
    """A few words as code points with sums from which the hash of any edited word follows."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.words = np.repeat(np.arange(len(words)), self.lengths)
        places = np.arange(len(self.codes)) - self.starts[self.words]
        self.powers = np.cumprod(np.full(int(self.lengths.max(initial=0)) + 1, _BASE))[places]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.codes * self.powers)))
        self.before = sums[:-1] - sums[self.starts[self.words]]
        self.hashes = sums[self.starts + self.lengths] - sums[self.starts]

    def deletions(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the letters ``at`` can be left out, and the hashes of the words without them.

        Of a run of equal letters only the last is left out, as the others give the same word.
        """
        following = np.minimum(at + 1, len(self.codes) - 1)
        last = (self.words[following] != self.words[at]) | (self.codes[following] != self.codes[at]) | (following == at)
        at = at[last]
        after = self.hashes[self.words[at]] - self.before[at] - self.codes[at] * self.powers[at]
        return at, self.before[at] + after * _BASE_INVERSE

    def replacements(self, at: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters ``at`` replaced by each greater one of ``letters``, and the hashes of the changed words."""
        row, column = np.nonzero(letters > self.codes[at][:, None])
        at, new = at[row], letters[column]
        return at, self.hashes[self.words[at]] + (new - self.codes[at]) * self.powers[at]


class Filters:
    """Bloom filters of the vocabulary by word length, one after another in one array of blocks."""

    def __init__(self, sizes: dict[int, int]):
        wanted = np.zeros(LENGTHS, np.float64)
        for length, words in sizes.items():
            wanted[length] = max(MIN_BLOCKS, words * BITS_PER_WORD / 64)
        share = min(1.0, MAX_FILTER_BYTES / 8 / max(wanted.sum(), 1))
        self.blocks = np.ceil(wanted * share).astype(np.uint64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()), np.uint64)

    def places(self, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words; the block is -1 where no word has that length."""
        shard, spread = lengths % LENGTHS, mix(hashes)
        size = self.blocks[shard]
        blocks = (self.first[shard] + (spread >> np.uint64(24)) % np.maximum(size, np.uint64(1))).astype(np.int64)
        bits = np.zeros(len(hashes), np.uint64)
        for number in range(BITS_SET):
            bits |= np.uint64(1) << (spread >> np.uint64(6 * number) & np.uint64(63))
        return np.where(size > 0, blocks, -1), bits

    def hold(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether words may be in the vocabulary; never false for one that is."""
        blocks, bits = self.places(lengths, hashes)
        return (blocks >= 0) & (self.bits[blocks] & bits == bits)


def build_filters(spark: SparkSession, vocabulary: DataFrame) -> Filters:
    """Filters that hold every word; tasks set the bits, and only merged blocks reach the driver."""
    length = F.char_length("word") % LENGTHS
    sizes = {r["length"]: r["n"] for r in vocabulary.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    filters = Filters(sizes)

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, bits = filters.places(batch["length"].to_numpy(np.int64), batch["hash"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"block": blocks, "bits": bits.view(np.int64)})

    if sizes:
        # at most MAX_FILTER_BYTES / 8 blocks and the few that short filters have besides
        merged = (vocabulary.select(length.cast("long").alias("length"), "hash").mapInPandas(set_bits, "block long, bits long")
                  .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
        filters.bits[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return filters


@F.pandas_udf(LongType())
def word_hash(words: pd.Series) -> pd.Series:
    return pd.Series(Spelled(list(words)).hashes.view(np.int64))


def neighbours(spark: SparkSession, vocabulary: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``near`` and its ``near_n``."""
    filters = spark.sparkContext.broadcast(build_filters(spark, vocabulary))
    # at most as many rows as LETTERS has letters
    letters = np.sort([ord(r["letter"]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter"))
                      .where("letter <> ''").distinct().collect()]).astype(np.uint64)

    def known_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelled, held = Spelled(list(batch["word"])), filters.value
            step = max(1, EDITS_AT_ONCE // (len(letters) + 1))
            for first in range(0, len(spelled.codes), step):
                at = np.arange(first, min(first + step, len(spelled.codes)))
                for shorter, (edited, hashes) in ((1, spelled.deletions(at)), (0, spelled.replacements(at, letters))):
                    words = spelled.words[edited]
                    known = held.hold(spelled.lengths[words] - shorter, hashes)
                    rows = batch.iloc[words[known]]
                    yield pd.DataFrame({"hash": hashes[known].view(np.int64), "edited": rows["word"], "edited_n": rows["n"]})

    edits = vocabulary.select("word", "n").mapInPandas(known_edits, "hash long, edited string, edited_n long")
    # hashes of different words can be equal, and filters err: only real neighbours stay
    pairs = edits.join(vocabulary, "hash").where(F.levenshtein("edited", "word", 1) == 1)
    return pairs.select(F.explode(F.array(
        F.struct(F.col("word"), F.col("edited").alias("near"), F.col("edited_n").alias("near_n")),
        F.struct(F.col("edited").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def follow_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form`` the last one, its ``root``, when forms of forms are followed.

    Each round doubles how far a word has got. As every form is ``FORM_RATIO`` times as frequent as
    the word before, there are at most five rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(spark, roots.join(further, "root", "left"), "word-roots")
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next is not null").isEmpty():
            return roots


def group_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The vocabulary of ``words`` (a column ``word``) with the usual form of each word.

    Words count from ``MIN_LETTERS`` letters and ``MIN_OCCURRENCES`` occurrences (``n``) on. Two are
    near if one inserted, deleted or replaced letter turns one into the other; ``n_near`` is their
    number. The ``form`` of a word is its most frequent near word, the first in code-point order
    among equals, if that has ``FORM_RATIO`` times its occurrences; ``form_n`` are those of the form.
    ``root`` is the end of the chain of forms, or the word itself. Null words are passed over, and
    an empty table gives no rows.
    """
    vocabulary = stored(spark, count_words(words).withColumn("hash", word_hash("word")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    near = neighbours(spark, vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= F.col("n") * FORM_RATIO
    found = stored(spark, vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = follow_forms(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
