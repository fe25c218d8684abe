"""Text to token, id and fixed-length sequence expressions for the review classifier."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the tokenizer turns into spaces: ASCII punctuation except the apostrophe,
# plus tab and newline. Apostrophes, digits and carriage returns stay in tokens.
FILTER_CHARS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' + "\t\n"

PAD_ID = 0
OOV_ID = 1
OOV_TOKEN = "<oov>"


def tokenize(text: Column) -> Column:
    """Lower-case word tokens: filter characters become spaces, split on the space
    character, empty pieces dropped. A NULL text gives an empty list."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), FILTER_CHARS,
                         " " * len(FILTER_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def last_tokens(tokens: Column, max_length: int) -> Column:
    """The last ``max_length`` entries of an array (all of it when shorter).

    ``tokens`` stands here once only, as Spark may compute it anew each time that it is named.
    """
    return F.reverse(F.slice(F.reverse(tokens), 1, max_length))


def pad_sequence(ids: Column, max_length: int) -> Column:
    """Exactly ``max_length`` ids: long lists keep their last ids, short ones get zeros
    appended at the end."""
    kept = last_tokens(ids, max_length)
    pad = F.array_repeat(F.lit(PAD_ID), F.greatest(F.lit(max_length) - F.size(kept), F.lit(0)))
    return F.concat(kept, pad).cast("array<int>")


def fits_plan(words: list[str]) -> bool:
    """True when a vocabulary is small enough to be a constant of the query, as ``look_up`` needs it."""
    return len(words) <= 20_000 and max(map(len, words), default=0) <= 1000


def look_up(tokens: Column, words: list[str], word_ids: list[int]) -> Column:
    """The id array of a token array, unknown words as the out-of-vocabulary id.

    The vocabulary is a constant array of small maps, and a word's checksum tells its map. So
    tokens stay inside Spark: executors start no Python workers and hold no batches for them.
    """
    size = 2 * len(words) + 1
    maps: list[dict[str, int]] = [{} for _ in range(size)]
    for word, word_id in zip(words, word_ids):
        maps[zlib.crc32(word.encode()) % size][word] = word_id
    known = F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>", {"mode": "FAILFAST"})
    return F.transform(tokens, lambda word: F.coalesce(
        F.try_element_at(F.get(known, (F.crc32(word) % size).cast("int")), word), F.lit(OOV_ID)))


def make_encoder(words: list[str], word_ids: list[int]):
    """An Arrow-batched column function mapping token arrays to id arrays, for any vocabulary.

    ``words`` and ``word_ids`` are the vocabulary, bounded by its ``vocab_size`` parameter,
    and travel with the function to every task. Each batch flattens its token lists,
    looks every token up in one vectorized hash probe and rebuilds the lists with the
    original offsets, so there is no per-row Python and no shuffle. Tokens stay in Arrow's
    memory and never become Python strings, which would take ten times as much. Tokens without
    a vocabulary row map to the out-of-vocabulary id; an empty list stays empty.
    """
    known = pa.array(words, type=pa.string())
    # the last entry is for unknown words
    ids = np.asarray([*word_ids, OOV_ID], dtype=np.int32)

    @F.arrow_udf("array<int>")
    def encode(tokens: pa.Array) -> pa.Array:
        if isinstance(tokens, pa.ChunkedArray):
            tokens = tokens.combine_chunks()
        pos = pc.fill_null(pc.index_in(pc.list_flatten(tokens), value_set=known), len(known))
        offsets = pc.subtract(tokens.offsets, tokens.offsets[0])
        return pa.ListArray.from_arrays(offsets, pa.array(ids[pos.to_numpy()]), mask=tokens.is_null())

    return encode


def make_decoder(words: list[str], word_ids: list[int]):
    """An Arrow-batched column function mapping id arrays back to word arrays.

    The inverse of ``make_encoder`` for inspection: padding ids are dropped, the
    out-of-vocabulary id becomes ``<oov>``, and an id without a vocabulary row gives NULL.
    The vocabulary travels with the function, bounded as for the encoder.
    """
    size = max(word_ids, default=OOV_ID) + 1
    table = np.full(size, None, dtype=object)
    table[np.asarray(word_ids, dtype=np.int64)] = words
    table[OOV_ID] = OOV_TOKEN

    @F.arrow_udf("array<string>")
    def decode(ids: pa.Array) -> pa.Array:
        if isinstance(ids, pa.ChunkedArray):
            ids = ids.combine_chunks()
        flat = pc.list_flatten(ids).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        keep = flat != PAD_ID
        inside = (flat >= 0) & (flat < size)
        mapped = np.where(inside, table[np.clip(flat, 0, size - 1)], None)[keep]
        rows = np.repeat(np.arange(len(ids)), lengths)[keep]
        counts = np.bincount(rows, minlength=len(ids))
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()),
                                        pa.array(mapped, type=pa.string()), mask=ids.is_null())

    return decode
