"""Held-out splits and bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose id falls into one of ``folds`` equal parts, whatever the row order."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """Texts and labels of about ``max_rows`` labelled documents at most, in equal parts by label.

    Rows are picked by a hash of their id, so a run repeats the sample. Ids and labels that
    are null are passed over, an id with several labels takes the greatest, and equal texts
    count once. Columns: ``text``, ``label`` and ``share``, the part of the label's rows that was taken.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("label")))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return pd.DataFrame({"text": [], "label": [], "share": []})
    # small classes are taken whole and leave their room to the others
    room, shares = max_rows, {}
    for rank, (label, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        taken = min(size, room // (len(sizes) - rank))
        shares[label], room = taken / size, room - taken
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("label")]
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003)
    # the sample is bounded by max_rows, so it can go to every executor
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked), "_id").select("text", "label"))
    sample = rows.toPandas()
    sample["share"] = sample["label"].map(shares)
    return sample.dropna().drop_duplicates("text").sort_values(["label", "text"], ignore_index=True)


def sampling_shift(sample: pd.DataFrame) -> float:
    """What to add to log odds fitted to a sample of 0/1 labels, so that they hold for all labelled rows."""
    shares = sample.groupby("label")["share"].first()
    return float(np.log(shares[0] / shares[1]))
