"""For the learned scores: the split into learning and held-out rows, and a bounded labelled sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls in one of ``folds`` folds; never null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``size`` labelled texts with their 0/1 label, the same ones on every run.

    Only ids travel to choose them, in the order of their hash; the texts are
    read where they lie.  Rows whose label is neither 0 nor 1 are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("sample_id"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("sample_id"), "sample_id").limit(size)
    )
    texts = documents.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("text_id") == F.col("sample_id")).select("text", "label")
