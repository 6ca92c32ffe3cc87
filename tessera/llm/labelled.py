"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 3) -> DataFrame:
    """About `rows` random labelled documents at most: doc_id, text and the label as 0 or 1.

    Rows without a label or an id are left out.  The sample of labels is broadcast,
    which its bound allows, so the documents are read once and not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.sample(fraction=share, seed=seed) if share < 1 else known
    return (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
