"""Word vocabulary of the classifier, and the texts it turns into id sequences.

The vocabulary ranks words by total occurrences, ties going to the word that appears
first (smallest row key, then earliest position). Ranks 1..vocab_size-2 get ids 2.., id 1
is the out-of-vocabulary token and id 0 is padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.functions.text import (OOV_ID, OOV_TOKEN, fits_plan, last_tokens, look_up, make_decoder,
                                      make_encoder, pad_sequence, tokenize)

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MAX_LENGTH = 500


def tokenized(df: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, tokens)`` for every row."""
    return df.select(F.col(key), tokenize(F.col(text)).alias("tokens"))


def fit_vocabulary(corpus: DataFrame, order_key: str = "row_no", text: str = "text",
                   vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(word, word_id, occurrences)`` for the ``vocab_size - 2`` top words plus ``<oov>``.

    Word counts and first appearances aggregate partially per task, as numbers and so without
    sorting tokens; only the top words are then sorted (a distributed top-k), and numbering runs
    on those bounded rows. ``order_key`` is a whole number.
    """
    return top_words(word_counts(corpus, order_key, text), vocab_size)


def word_counts(corpus: DataFrame, order_key: str = "row_no", text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences and first place of every word, apart for each value of the columns ``by``."""
    tokens = corpus.select(*by, F.col(order_key).alias("_k"), F.posexplode(tokenize(F.col(text))).alias("_pos", "word"))
    place = F.col("_k").cast("decimal(20,0)") * F.lit(1 << 31) + F.col("_pos")
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"), F.min(place).alias("_first"))


def top_words(counts: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The vocabulary that ``word_counts`` of a corpus give."""
    order = [F.desc("occurrences"), F.asc("_first")]
    top = counts.orderBy(*order).limit(max(vocab_size - 2, 0))
    ranked = top.select("word", (F.row_number().over(Window.orderBy(*order)) + 1)
                        .cast("int").alias("word_id"),
                        F.col("occurrences").cast("bigint"))
    oov = counts.sparkSession.range(0, 1, 1, 1).select(
        F.lit(OOV_TOKEN).alias("word"), F.lit(OOV_ID).alias("word_id"), F.lit(None).cast("bigint").alias("occurrences"))
    return ranked.unionByName(oov)


def vocabulary_lists(vocab: DataFrame, vocab_size: int) -> tuple[list[str], list[int]]:
    """The vocabulary as two driver-side lists, for the encoder.

    Collecting is safe: the table has at most ``vocab_size`` rows by construction, and the
    guard below refuses anything larger.
    """
    rows = vocab.where(F.col("word_id") > OOV_ID).select("word", "word_id").limit(vocab_size + 1).collect()
    if len(rows) > vocab_size:
        raise ValueError(f"vocabulary has more than {vocab_size} rows")
    return [r["word"] for r in rows], [int(r["word_id"]) for r in rows]


def encode(df: DataFrame, tokens: str, vocab: DataFrame, vocab_size: int,
           out: str = "ids") -> DataFrame:
    """Add ``out``: the token ids in token order, unknown words as the out-of-vocabulary id.

    Only a vocabulary that is too large for the query plan is looked up in Python workers.
    """
    words, ids = vocabulary_lists(vocab, vocab_size)
    if fits_plan(words):
        return df.withColumn(out, look_up(F.col(tokens), words, ids))
    return df.withColumn(out, make_encoder(words, ids)(F.col(tokens)))


def decode(df: DataFrame, ids: str, vocab: DataFrame, vocab_size: int,
           out: str = "words") -> DataFrame:
    """Add ``out``: the words of an id sequence, padding dropped, for inspecting encodings."""
    words, word_ids = vocabulary_lists(vocab, vocab_size)
    return df.withColumn(out, make_decoder(words, word_ids)(F.col(ids)))


def encode_texts(df: DataFrame, text: str, vocab: DataFrame, vocab_size: int,
                 max_length: int | None = None, out: str = "ids") -> DataFrame:
    """Tokenize ``text`` and encode it; with ``max_length``, only the last tokens that a
    padded sequence keeps are encoded."""
    toks = tokenize(F.col(text))
    if max_length is not None:
        toks = last_tokens(toks, max_length)
    return encode(df.withColumn("_tokens", toks), "_tokens", vocab, vocab_size, out).drop("_tokens")


def padded(df: DataFrame, ids: str, max_length: int = DEFAULT_MAX_LENGTH,
           out: str = "padded") -> DataFrame:
    return df.withColumn(out, pad_sequence(F.col(ids), max_length))
