"""Exact duplicates by content-defined chunk recipes.

Each text is read once.  White space is deleted, the rest is cut where its
own content says so, and only the chunks' digests travel on: a text becomes the
ordered list of its chunks' digests (its recipe), and texts are equal when their
recipes are.  However long a document is, DIGEST_BYTES a chunk are all of it
that a shuffle moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.words import BYTE_BASE, IS_SPACE, _EXACT, mix, text_bytes, text_slices, window_sums

# A chunk ends where the hash of the last WINDOW bytes has its lowest CUT_BITS bits clear.
WINDOW = 16
CUT_BITS = 12
DIGEST_BYTES = 24

CHUNKED = "id long, n_points long, text_sha256 string, recipe array<binary>"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the content asks for a cut."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    starts = np.arange(len(data) - WINDOW + 1)
    rolled = mix(window_sums(_EXACT[data], starts, starts + WINDOW, BYTE_BASE))
    return np.flatnonzero(rolled & np.uint64((1 << CUT_BITS) - 1) == 0) + WINDOW


def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id and text to the normalised text's digest, its recipe and the original's code points."""
    for batch in text_slices(batches, "text"):
        data, bounds = text_bytes(batch["text"])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        kept = ~IS_SPACE[data]
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        data = data[kept]
        cuts = chunk_ends(data)
        whole, recipes = data.tobytes(), []
        digests = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            digests.append(hashlib.sha256(whole[a:b]).hexdigest())
            # A cut depends on the bytes before it, so those of the text before this one don't count.
            inner = cuts[np.searchsorted(cuts, a + WINDOW):np.searchsorted(cuts, b)].tolist()
            ends = [*inner, b] if b > a else []
            recipes.append([hashlib.blake2b(whole[x:y], digest_size=DIGEST_BYTES).digest()
                            for x, y in zip([a, *inner], ends)])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.diff(points)), pa.array(digests), pa.array(recipes, pa.list_(pa.binary()))],
            ["id", "n_points", "text_sha256", "recipe"])


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are identical after deleting ASCII white space.

    Of each group the text with the most code points stays, then the one with
    the smallest id.  Returns one row per input row: the id, ``keep_id`` (the
    row that stays), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Null texts count as empty, and all empty texts are equal.
    Ids must be integers.  Rows that repeat an id are counted each, and just one
    row of a group is kept.  An empty table gives an empty result, and other
    columns play no part.  A row without an id stays only where no row of its
    group has one.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(chunk_texts, CHUNKED).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    stays = F.max(F.struct("n_points", (-F.col("id")).alias("back"), (-F.col("row")).alias("row_back")))
    # Stored first, so that the join deals its rows anew and can split a large group of copies.
    groups = rows.groupBy("recipe").agg(stays.alias("stays"), F.count("*").alias("group_size")).checkpoint()
    return rows.join(groups, "recipe").select(
        F.col("id").alias(id_col), (-F.col("stays.back")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("stays.row_back")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
