"""From raw documents to model input, in stages that each work on all that the one before kept.

``run(spark, folder)`` writes every stage's result as Parquet under the shared
checkpoint folder and reads it back for the next one.  The first stage numbers
the rows that it keeps in the column ``ROW``, and the later ones tell them apart
by that number, as ids can be missing or repeated.  A stage that is used on its
own numbers the rows itself.  All other columns pass through as they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.exact import exact_duplicates
from surveyframe.llm.leakage import leaked_items
from surveyframe.llm.near import near_duplicates
from surveyframe.llm.pieces import MODEL_FILE, encode_documents
from surveyframe.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_score
from surveyframe.session import shared_dir


# Overlap in percent from which texts count as near copies.
NEAR_PERCENT = 80
# Name of the column with the number of a row; the first stage replaces a column that already has it.
ROW = "corpus_pipeline_row"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic and number the others; the filter learns from the labelled ones."""
    machine = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(machine, "text") < THRESHOLD).withColumn(ROW, F.monotonically_increasing_id())


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows with their numbers; new numbers are stored with the rows, so that they stay when a task is repeated."""
    return docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _numbered(docs)
    kept = exact_duplicates(rows, id_col=ROW).where("kept")
    return rows.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and every document without words."""
    rows = _numbered(docs)
    kept = near_duplicates(rows, percent=NEAR_PERCENT, id_col=ROW).where("kept")
    return rows.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited copies included."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.xxhash64("text").alias("item_id"), "text")
    rows = _numbered(docs)
    leaks = leaked_items(rows, items, id_col=ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left for the model."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_leaks),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
