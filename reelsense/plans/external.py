"""Scoring with sequence models trained elsewhere.

A model is given as ``make_predict_fn``: a function that loads the model once per Python
worker and returns ``predict(batch)``, mapping an ``N x max_length`` int32 matrix of
padded ids to ``N x 2`` probabilities (label 0 positive, label 1 negative). Batches travel
as Arrow through ``predict_batch_udf``. Two loaders are provided: a NumPy ``.npz``
bag-of-ids linear model (which the MLlib classifier can be exported to) and ONNX models
through ONNX Runtime, when that is installed.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.functions.scalars import to_sentiment_class


def _uri(path: str) -> str:
    """A path as an address that Arrow's file systems read: local ones begin ``file:///``."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path if "://" in path else "file://" + path


def _open_output(path: str):
    from pyarrow import fs
    path = _uri(path)
    filesystem, p = fs.FileSystem.from_uri(path)
    filesystem.create_dir(p.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(p)


def export_bag_of_ids(coefficients: np.ndarray, intercept: float, path: str) -> None:
    """Save a binary bag-of-ids logistic model as ``.npz``: weights per id (index 0 is
    padding and weighs nothing) and intercept, in the negative label's logit."""
    buf = io.BytesIO()
    np.savez(buf, weights=np.asarray(coefficients, dtype=np.float64),
             intercept=np.asarray([intercept], dtype=np.float64))
    with _open_output(path) as out:
        out.write(buf.getvalue())


def bag_of_ids_model(path: str):
    """``make_predict_fn`` for a ``.npz`` bag-of-ids logistic model (self-contained, so
    Python workers need not import this package)."""
    path = _uri(path)

    def make_predict_fn():
        import io as io_mod

        import numpy as np_mod
        from pyarrow import fs as pafs
        filesystem, p = pafs.FileSystem.from_uri(path)
        with filesystem.open_input_file(p) as f:
            data = np_mod.load(io_mod.BytesIO(f.read()))
        weights = np_mod.concatenate([[0.0], data["weights"]])  # ids start at 1; 0 is padding
        intercept = float(data["intercept"][0])

        def predict(ids):
            ids = np_mod.clip(ids.astype(np_mod.int64), 0, len(weights) - 1)
            logit = weights[ids].sum(axis=1) + intercept
            p_neg = 1.0 / (1.0 + np_mod.exp(-logit))
            return np_mod.stack([1.0 - p_neg, p_neg], axis=1)
        return predict
    return make_predict_fn


def onnx_model(path: str, input_name: str | None = None):
    """``make_predict_fn`` for an ONNX model taking int32 ids and returning 2 probabilities."""
    path = _uri(path)

    def make_predict_fn():
        import numpy as np_mod
        import onnxruntime as ort
        from pyarrow import fs as pafs
        filesystem, p = pafs.FileSystem.from_uri(path)
        with filesystem.open_input_file(p) as f:
            session = ort.InferenceSession(f.read())
        name = input_name or session.get_inputs()[0].name

        def predict(ids):
            out = session.run(None, {name: ids.astype(np_mod.int32)})[0]
            return np_mod.asarray(out, dtype=np_mod.float64)
        return predict
    return make_predict_fn


def score_sequences(df: DataFrame, padded: str, make_predict_fn, max_length: int,
                    batch_size: int = 512) -> DataFrame:
    """Add ``probability_positive``, ``probability_negative`` and ``review_sentiment_class``
    from a model applied to the padded id column ``padded``."""
    model_udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                                  batch_size=batch_size, input_tensor_shapes=[[max_length]])
    probs: Column = model_udf(F.col(padded))
    return (df.withColumn("_p", probs)
            .withColumn("probability_positive", F.col("_p")[0])
            .withColumn("probability_negative", F.col("_p")[1])
            .drop("_p")
            .withColumn("review_sentiment_class",
                        to_sentiment_class(F.col("probability_positive"),
                                           F.col("probability_negative"))))
