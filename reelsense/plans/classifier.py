"""Distributed two-class review classifier: split, features, training, evaluation, storage
and scoring.

Labels follow the training corpus: 0 is positive and 1 negative. The model is an MLlib
pipeline over the padded id sequence: ids become a sparse bag-of-ids count vector
(``CountVectorizerModel`` over the id strings, padding excluded) and a logistic regression
fitted with L-BFGS for at most ``passes`` iterations, each one distributed pass over the data.
A fitted model is stored together with its vocabulary and sequence length.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.scalars import to_sentiment_class
from reelsense.operators.joins import split_by_keys
from reelsense.plans import vocabulary as V

DEFAULT_PASSES = 5
DEFAULT_HOLDOUT = 0.01
DEFAULT_SEED = 42
_HASH_BUCKETS = 1_000_000


# ------------------------------------------------------------------------------ splitting

def train_valid_split(corpus: DataFrame, key: str = "row_no", train_size: float = 1 - DEFAULT_HOLDOUT,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'valid') from a seeded hash of ``key``.

    Unstratified and reproducible: a row's part depends only on its key and the seed, so
    the same seed gives the same split and added rows never move existing ones.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))
    return corpus.withColumn("split", F.when(u < F.lit(train_size), F.lit("train")).otherwise(F.lit("valid")))


# ------------------------------------------------------------------------------- features

def training_examples(corpus: DataFrame, vocab: DataFrame, vocab_size: int = V.DEFAULT_VOCAB_SIZE,
                      max_length: int = V.DEFAULT_MAX_LENGTH, key: str = "row_no",
                      key_cols: list[str] | None = None) -> DataFrame:
    """``(key, features, label)``: padded id sequence and the label as a double.

    ``key_cols`` replaces ``key`` when more columns should be carried along.
    """
    enc = V.encode_texts(corpus, "text", vocab, vocab_size, max_length, out="_ids")
    return enc.select(*[F.col(c) for c in (key_cols or [key])],
                      V.pad_sequence(F.col("_ids"), max_length).alias("features"),
                      F.col("sentiment").cast("double").alias("label"))


def _feature_stages(vocab_size: int) -> list:
    ids_as_terms = SQLTransformer(statement=(
        "SELECT *, transform(filter(features, x -> x > 0), x -> CAST(x AS STRING)) AS _id_terms "
        "FROM __THIS__"))
    bag = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(1, vocab_size)], inputCol="_id_terms", outputCol="_bag")
    return [ids_as_terms, bag]


def fit_classifier(examples: DataFrame, vocab_size: int = V.DEFAULT_VOCAB_SIZE,
                   passes: int = DEFAULT_PASSES, reg: float = 0.01) -> PipelineModel:
    """Fit the bag-of-ids logistic regression on ``(features, label)`` rows."""
    lr = LogisticRegression(featuresCol="_bag", labelCol="label", maxIter=passes, regParam=reg,
                            probabilityCol="probability", predictionCol="_lr_prediction")
    features = _feature_stages(vocab_size)
    # the fit reads its rows more than once
    bags = PipelineModel(features).transform(examples).select("_bag", "label").persist()
    try:
        return PipelineModel([*features, lr.fit(bags)])
    finally:
        bags.unpersist()


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``probability_negative`` and ``prediction`` (1 exactly when it exceeds 0.5)."""
    out = model.transform(examples)
    p = vector_to_array(F.col("probability"))
    keep = [c for c in examples.columns]
    return out.select(*keep, p[1].alias("probability_negative"),
                      p[0].alias("probability_positive")) \
        .withColumn("prediction", (F.col("probability_negative") > 0.5).cast("int"))


# ----------------------------------------------------------------------------- evaluation

def evaluate(model: PipelineModel, parts: dict[str, DataFrame]) -> DataFrame:
    """``(split, rows, accuracy, loss)`` per named part; loss is the mean natural-log
    cross-entropy of the probability given to the true label."""
    out = None
    for name, df in parts.items():
        scored = predict(model, df)
        p_true = F.when(F.col("label") == 1.0, F.col("probability_negative")) \
            .otherwise(F.col("probability_positive"))
        agg = scored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("prediction") == F.col("label").cast("int")).cast("double")).alias("accuracy"),
            F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("loss"))
        part = agg.select(F.lit(name).alias("split"), F.col("rows").cast("bigint"),
                          F.col("accuracy").cast("double"), F.col("loss").cast("double"))
        out = part if out is None else out.unionByName(part)
    return out


def fit_with_history(train: DataFrame, valid: DataFrame, vocab_size: int = V.DEFAULT_VOCAB_SIZE,
                     passes: int = DEFAULT_PASSES, reg: float = 0.01) -> tuple[PipelineModel, DataFrame]:
    """The model after ``passes`` passes, and accuracy and loss on both parts after each pass.

    L-BFGS is deterministic, so the model after ``k`` passes is the fit with ``maxIter=k``;
    the last of those fits is the returned model.
    """
    spark = train.sparkSession
    rows, model = [], None
    for k in range(1, passes + 1):
        model = fit_classifier(train, vocab_size, k, reg)
        ev = {r["split"]: r for r in evaluate(model, {"train": train, "valid": valid}).collect()}
        rows.append((k, ev["train"]["accuracy"], ev["train"]["loss"],
                     ev["valid"]["accuracy"], ev["valid"]["loss"]))
    history = spark.createDataFrame(rows, "pass_no int, train_accuracy double, train_loss double, "
                                          "valid_accuracy double, valid_loss double")
    return model, history


def training_history(train: DataFrame, valid: DataFrame, vocab_size: int = V.DEFAULT_VOCAB_SIZE,
                     passes: int = DEFAULT_PASSES, reg: float = 0.01) -> DataFrame:
    """Accuracy and loss on both parts after each pass: one refit per pass count."""
    return fit_with_history(train, valid, vocab_size, passes, reg)[1]


def in_folds(corpus: DataFrame, folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``, a random number from 1 to ``folds`` that equal texts share."""
    return corpus.withColumn("fold", (F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(folds)) + 1).cast("int"))


def cross_validate(corpus: DataFrame, folds: int = 5, fit: Callable[[DataFrame], PipelineModel] | None = None) -> DataFrame:
    """``(fold, rows, accuracy, loss)``: each fold judged by a model that is trained on the others.

    The vocabulary, too, comes from the other folds only. ``fit`` makes a model from training
    examples, by default ``fit_classifier``. Folds without rows are left out.
    """
    dealt = in_folds(corpus, folds).checkpoint()
    # words are counted once for all folds
    counts, parts = V.word_counts(dealt, by=("fold",)).checkpoint(), []
    for fold in sorted(r["fold"] for r in dealt.select("fold").distinct().collect()):
        others = counts.where(F.col("fold") != fold).groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.min("_first").alias("_first"))
        vocab = V.top_words(others).checkpoint()
        examples = training_examples(dealt, vocab, key_cols=["row_no", "fold"]).checkpoint()
        model = (fit or fit_classifier)(examples.where(F.col("fold") != fold).drop("fold"))
        measured = evaluate(model, {"valid": examples.where(F.col("fold") == fold)})
        parts.append(measured.select(F.lit(fold).alias("fold"), "rows", "accuracy", "loss"))
    empty = corpus.sparkSession.createDataFrame([], "fold int, rows bigint, accuracy double, loss double")
    return reduce(DataFrame.unionByName, parts, empty)


# -------------------------------------------------------------------------------- storage

@dataclass
class SavedClassifier:
    """A fitted pipeline with the vocabulary and sequence length it was trained with."""

    model: PipelineModel
    vocab: DataFrame
    max_length: int
    vocab_size: int


def save_classifier(clf: SavedClassifier, path: str, history: DataFrame | None = None) -> None:
    """Store model, vocabulary (Parquet) and parameters (JSON) under ``path``."""
    spark = clf.vocab.sparkSession
    clf.model.write().overwrite().save(f"{path}/model")
    clf.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    params = json.dumps({"max_length": clf.max_length, "vocab_size": clf.vocab_size})
    spark.range(0, 1, 1, 1).select(F.lit(params).alias("params")) \
        .write.mode("overwrite").text(f"{path}/params")
    if history is not None:
        history.write.mode("overwrite").parquet(f"{path}/history")


def load_classifier(spark: SparkSession, path: str) -> SavedClassifier:
    params = json.loads(spark.read.text(f"{path}/params").first()[0])
    return SavedClassifier(PipelineModel.load(f"{path}/model"),
                           spark.read.parquet(f"{path}/vocabulary"),
                           int(params["max_length"]), int(params["vocab_size"]))


# -------------------------------------------------------------------------------- scoring

def latest_versions(reviews: DataFrame, key: str = "id", text: str = "content",
                    version: str = "updated_at") -> DataFrame:
    """One row per review id: the version with the latest ``version`` (NULL oldest), ties
    to the greatest text.

    Repeated ids are found without their texts, so only the few texts that compete are moved and sorted.
    """
    times = reviews.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), F.max(version).alias("_latest"))
    repeated = times.where("_rows > 1")
    same = F.col(key).eqNullSafe(F.col("_key"))
    competing, alone = split_by_keys(reviews.select(key, text, version), key, repeated.select("_key"))
    once = competing.join(repeated, same, "left_anti").select(key, text)
    latest = competing.join(repeated, same & F.col(version).eqNullSafe(F.col("_latest")), "left_semi")
    return alone.select(key, text).union(once).union(latest.groupBy(key).agg(F.max(text).alias(text)))


def score_texts(clf: SavedClassifier, df: DataFrame, text: str) -> DataFrame:
    """Add probabilities and ``review_sentiment_class`` (-1 negative, +1 positive; a tie
    is positive). Texts without tokens are still scored."""
    enc = V.encode_texts(df, text, clf.vocab, clf.vocab_size, clf.max_length, out="_ids")
    feats = enc.withColumn("features", V.pad_sequence(F.col("_ids"), clf.max_length)).drop("_ids")
    scored = predict(clf.model, feats)
    return scored.withColumn(
        "review_sentiment_class",
        to_sentiment_class(F.col("probability_positive"), F.col("probability_negative")))


def classify_reviews(clf: SavedClassifier, reviews: DataFrame, key: str = "id",
                     text: str = "content", version: str = "updated_at") -> DataFrame:
    """``(review_id, review_sentiment_class)``, one row per distinct review id."""
    latest = latest_versions(reviews, key, text, version)
    return score_texts(clf, latest, text).select(
        F.col(key).alias("review_id"), "review_sentiment_class")
