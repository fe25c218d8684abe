"""Encoding, decoding and counting against the tokenizers library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from reelsense.llm import bpe, token_counts
from reelsense.sources.tables import read_table

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["", " ", "\n\n a\t\tb \n c  ", "it's ''s 'sabc I'll 'LL don't '\n\n x's", "<|endoftext|>hi <|endoftext|><|startoftext|> a", "ΣΑΣ İstanbul ǅ",
       "a\x1cb\x85c​d", "x" * 5000, "é́ ﬁ ½²③ 12 345", "!!'s !'t 's's", "\0a\0\0b", "👨‍👩‍👧 😀", "a  'm", None]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab's'll re 12.\n  \tçÉ<|") for _ in range(80)) for _ in range(300)]


@pytest.mark.parametrize("name", FILES)
def test_equals_the_library(spark, documents, name):
    library, rows = Tokenizer.from_file(path(name)), texts()
    found = {r["doc_id"]: r for r in bpe.encode_documents(spark, documents(list(enumerate(rows))), bpe.read_spec(path(name))).collect()}
    for at, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[at]["ids"] == " ".join(map(str, ids)), text
        assert found[at]["decoded"] == library.decode(ids, skip_special_tokens=False), text
        assert found[at]["n_tokens"] == len(ids)


@pytest.mark.parametrize("name", FILES)
def test_every_character_equals_the_library(name):
    library, encoder = Tokenizer.from_file(path(name)), bpe.Encoder(bpe.read_spec(path(name)))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    rows = ["".join(f"a{c}b1{c}! " for c in characters[first : first + 64]) for first in range(0, 0x34000, 64)]
    rows.append("".join(characters[0x34000::97]))
    for text, ids, expected in zip(rows, encoder.encode_batch(rows), library.encode_batch(rows, add_special_tokens=False), strict=True):
        assert list(ids) == expected.ids, hex(ord(text[1]))


def test_byte_level_round_trip():
    encoder = bpe.Encoder(bpe.read_spec(path(FILES[1])))
    rows = [t or "" for t in texts()]
    for text, ids in zip(rows, encoder.encode_batch(rows), strict=True):
        assert encoder.decode(ids) == text


def test_dropping_cached_pieces_changes_no_ids(monkeypatch):
    spec, rows = bpe.read_spec(path(FILES[0])), [t or "" for t in texts()]
    expected = list(bpe.Encoder(spec).encode_batch(rows))
    monkeypatch.setattr(bpe, "MAX_CACHED_PIECES", 5)
    encoder = bpe.Encoder(spec)
    assert [ids for first in range(0, len(rows), 7) for ids in encoder.encode_batch(rows[first : first + 7])] == expected


def test_sample_documents_equal_the_library(spark, root):
    docs, library = read_table(spark, f"{root}/odd", "documents").limit(200), Tokenizer.from_file(path(FILES[0]))
    found = {r["doc_id"]: r["n_tokens"] for r in bpe.encode_documents(spark, docs, bpe.read_spec(path(FILES[0]))).collect()}
    assert found == {r["doc_id"]: len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}


def test_counts_are_stored_once_and_reused(spark, documents, tmp_path):
    spec, library, store = bpe.read_spec(path(FILES[1])), Tokenizer.from_file(path(FILES[1])), str(tmp_path / "counts")
    rows = [*enumerate(texts()), (3, ODD[3]), (1000, ODD[3]), (None, "no id"), (None, "no id"), (None, "other")]

    def expected(rows):
        return sorted((i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)

    def counted(rows):
        out = token_counts.count_tokens(spark, documents(rows), spec, store).collect()
        assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in out)
        return sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in out)

    assert counted(rows) == expected(rows)
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for _, t in rows})
    assert counted([*rows, (2000, "one more text")]) == expected([*rows, (2000, "one more text")])
    assert spark.read.parquet(store).count() == stored.count() + 1
    assert counted([]) == []


def test_an_empty_table_is_encoded(spark, documents):
    assert bpe.encode_documents(spark, documents([]), bpe.read_spec(path(FILES[0]))).count() == 0
