"""Jobs over a folder of corpus tables, each a function of (spark, folder).

The folder holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``. Jobs that
need a tokenizer take the folder of its file, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm import (
    bpe,
    decontamination,
    filter_audit,
    language,
    near_duplicates,
    page_text,
    quality,
    secret_scan,
    token_counts,
    top_products,
    toxicity,
    url_filter,
)
from reelsense.llm.labels import in_fold
from reelsense.session import run_dir
from reelsense.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Queries of the vector search: every fiftieth id.
QUERY_STEP = 50
# Sites and languages of the web pages that are decided without the classifier.
PAGE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _held_out(folds: int, fold: int) -> Column:
    return in_fold("doc_id", folds, fold).alias("held_out")


def _tokenizer(name: str, folder: str | None) -> str:
    return bpe.read_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three of four parts of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    scores = quality.score_quality(spark, docs, docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", _held_out(4, 2), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.join_near_duplicates(spark, read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products.top_products(spark, vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four parts of those with a known one."""
    docs = read_table(spark, folder, "documents")
    found = language.identify_languages(spark, docs, docs.where(~in_fold("doc_id", 4, 2)))
    return found.select("doc_id", _held_out(4, 2), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_contamination(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(spark, read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(spark, read_table(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER, tokenizers), digests=True)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, store: str | None = None) -> DataFrame:
    """Token counts of every document; name a ``store`` to keep and reuse them between runs."""
    store = store or run_dir(spark, "token-counts")
    return token_counts.count_tokens(spark, read_table(spark, folder, "documents"), _tokenizer(BYTE_TOKENIZER, tokenizers), store)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three parts of the labelled ones."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    scores = toxicity.score_toxicity(spark, docs, docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", _held_out(3, 1), "score", "predicted", "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(spark, read_table(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to allow or block by their address."""
    return url_filter.filter_urls(spark, read_table(spark, folder, "pages"), PAGE_RULES)
