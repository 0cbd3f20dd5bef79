"""Benchmark items that leaked into training documents, edited copies included.

Runs of three words that an item shares with a document are seeds.  All runs
of an item count, because an edit can spare any of them.  The passage around
the seeds of one item that fall close together is aligned with the item word by
word (Smith-Waterman), which allows for words put in, left out or replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.words import ragged, text_slices, words

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Share of an item's best possible score from which a passage counts as a copy.
MIN_SCORE = 0.6
# Items held by every task at once; more items take further passes over the documents.
BLOCK_ITEMS = 20_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of word hashes: its share of a full match, and the passage word where it ends."""
    slope = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope  # gaps along the passage
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best / (MATCH * len(item)), end


class Items:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        found = words(pa.array(texts, pa.string()), fold=True)
        self.words, self.bounds = found.hashes, found.bounds
        grams, bounds, starts = found.grams(SEED_WORDS)
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[order]
        self.place = (starts - found.bounds[owner])[order]

    def search(self, batches: Iterator[pa.RecordBatch], min_score: float) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = words(batch["text"], fold=True)
            grams, bounds, starts = found.grams(SEED_WORDS)
            first = np.searchsorted(self.grams, grams)
            hit = np.flatnonzero(self.grams[np.minimum(first, len(self.grams) - 1)] == grams)
            many = np.searchsorted(self.grams, grams[hit], "right") - first[hit]
            seed, hit = ragged(first[hit], many), np.repeat(hit, many)
            doc = np.searchsorted(bounds, hit, "right") - 1
            item, start = self.owner[seed], starts[hit] - self.place[seed]  # where the item would begin
            order = np.lexsort((start, item, doc))
            doc, item, start = doc[order], item[order], start[order]
            length = np.diff(self.bounds)[item]
            new = np.ones(len(doc) + 1, bool)
            new[1:-1] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > length[1:] // 2)
            edges = np.flatnonzero(new)
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                d, i, slack = doc[a], item[a], int(length[a]) // 2
                low = max(int(start[a]) - slack, int(found.bounds[d]))
                high = min(int(start[b - 1]) + int(length[a]) + slack, int(found.bounds[d + 1]))
                own, passage = self.words[self.bounds[i]:self.bounds[i + 1]], found.hashes[low:high]
                if np.isin(passage, own).sum() < min_score * len(own):
                    continue  # too few words in common for the score, in whatever order
                score, end = align(own, passage)
                if score >= min_score:
                    rows.append({"id": batch["id"][int(d)].as_py(), "item": self.ids[i], "score": score,
                                 "last_word": low + end - int(found.bounds[d])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("id", pa.int64()), ("item", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())]))


def leaked_items(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: the document's id, ``item_id``, the best ``score`` and ``last_word``.

    The score is 1 for a full copy, A-Z taken as a-z; ``last_word`` is the
    number of the document's word where the copy ends.  Copies that share no
    three words in a row with their item are not found, and so no items of one or
    two words; null texts hold nothing, and items without an id are left out.
    Rows that repeat an id count as one document or item, with its best score.
    An empty table on either side gives an empty result.
    Items are taken in blocks of about BLOCK_ITEMS, each block against all documents.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")) \
        .where("id is not null and text is not null")
    blocks = max(1, ceil(items.count() / BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        known = Items([x.id for x in own], [x.text for x in own])
        if len(known.grams):
            found.append(texts.mapInArrow(lambda batches, known=known: known.search(batches, min_score),
                                          "id long, item long, score double, last_word long"))
    empty = documents.sparkSession.createDataFrame([], "id long, item long, score double, last_word long")
    best = reduce(DataFrame.union, found or [empty]).groupBy("id", "item") \
        .agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "best.score", "best.last_word")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
