"""A review classifier that reads words in their order.

A padded id sequence becomes its words and its runs of two and three neighbouring words, hashed
into a fixed number of features. Those that clearly prefer one label are kept, and a logistic
regression is fitted to them. All passes over the data are sums that Spark's tasks compute side by
side. The result is an ordinary ``SavedClassifier``, so it is saved, loaded and used for scoring
like the other one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF, NGram, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.plans import classifier as C
from reelsense.session import shared_dir

FEATURES = 1 << 18
# How many standard deviations apart a feature's shares in both labels must be.
CLEAR = 3.5
# One pass counts the features; the others fit the regression.
PASSES = 5
REGULARIZATION = 0.1


def _counting() -> list:
    """From a sequence to its hashed words and runs of words; padding is no word."""
    words = SQLTransformer(statement="SELECT *, transform(filter(features, x -> x > 0), x -> string(x)) AS _words FROM __THIS__")
    runs = [NGram(n=n, inputCol="_words", outputCol=f"_runs_of_{n}") for n in (2, 3)]
    terms = SQLTransformer(statement="SELECT *, concat(_words, _runs_of_2, _runs_of_3) AS _terms FROM __THIS__")
    return [words, *runs, terms, HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_counts")]


def with_counts(examples: DataFrame) -> DataFrame:
    """Examples with their hashed terms, written once for training and evaluation."""
    shared_dir(examples.sparkSession)
    return PipelineModel(_counting()).transform(examples).select(*examples.columns, "_counts").checkpoint()


def from_counts(model: PipelineModel) -> PipelineModel:
    """The part of a fitted model that goes on from the terms of ``with_counts``."""
    return PipelineModel(model.stages[len(_counting()):])


def telling_features(counted: DataFrame) -> list[int]:
    """Features found in clearly different shares of the texts of label 1 and 0, the most telling first."""
    sums = {r["label"]: (r["n"], r["total"].toArray()) for r in counted.groupBy("label").agg(
        F.count("*").alias("n"), Summarizer.sum(F.col("_counts")).alias("total")).collect()}
    if len(sums) < 2:
        return [0]
    (n, negative), (m, positive) = sums[1.0], sums[0.0]
    share = (negative + positive) / (n + m)
    apart = np.abs(negative / n - positive / m) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n + 1 / m))
    found = np.flatnonzero(apart >= CLEAR)
    return found[np.argsort(-apart[found], kind="stable")].tolist() or [int(apart.argmax())]


def fit_sequence_classifier(examples: DataFrame, passes: int = PASSES, reg: float = REGULARIZATION) -> PipelineModel:
    """Fit on ``(features, label)`` rows, where ``features`` is a padded id sequence.

    Examples that come from ``with_counts`` are not hashed again.
    """
    counted = examples if "_counts" in examples.columns else with_counts(examples.select("features", "label"))
    # All other features become zero. Unlike picking columns, this takes no longer when more features are telling.
    kept = np.zeros(FEATURES)
    kept[telling_features(counted)] = 1
    chosen = ElementwiseProduct(scalingVec=Vectors.dense(kept), inputCol="_counts", outputCol="_telling")
    regression = LogisticRegression(featuresCol="_telling", maxIter=passes - 1, regParam=reg,
                                    probabilityCol="probability", predictionCol="_lr_prediction")
    return PipelineModel([*_counting(), chosen, regression.fit(chosen.transform(counted))])


def reversed_ids(features: Column) -> Column:
    """A padded sequence with its ids in reverse order and the padding still at the end."""
    return F.concat(F.reverse(F.filter(features, lambda x: x > 0)), F.filter(features, lambda x: x == 0))


def order_effect(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """How much reading the texts backwards changes their negative probability, on average."""
    there = C.predict(from_counts(model) if "_counts" in examples.columns else model, examples).withColumnsRenamed({"probability_negative": "_there", "features": "_features"})
    there = there.select("_there", reversed_ids(F.col("_features")).alias("features"))
    return C.predict(model, there).agg(F.avg(F.abs(F.col("probability_negative") - F.col("_there"))).alias("order_effect"))
