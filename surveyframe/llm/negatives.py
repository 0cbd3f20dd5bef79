"""Hard negatives: rows of another label that an anchor finds nearly as similar as rows of its own.

Vectors are dealt into chunks of bounded size by their id, and the anchors pass
by every chunk.  The scores of a tile of anchors and a chunk are one product of
integer matrices, taken by Strassen's recursion: seven products of half the
size instead of eight, and otherwise additions, which are exact for integers.
Each tile gives up no more than its best few rows for an anchor.  These short
lists are merged in two passes, first those of an anchor's positives, then
those of the window of scores below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.llm.words import ragged

CHUNK_ROWS = 8_192
TILE_ANCHORS = 256
# Matrices with a side of no more than this are multiplied directly.
DIRECT_SIDE = 32

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A hard negative has at least this share, in percent, of the positive's score.
WINDOW_PERCENT = 80

FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


# ---------------------------------------------------------------- exact products

def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of small matrices; by floating-point numbers where these hold every sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices of any shape, with odd sides padded by zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT_SIDE:
        return _direct(a, b)
    a = np.pad(a, [(0, rows % 2), (0, inner % 2)])
    b = np.pad(b, [(0, inner % 2), (0, columns % 2)])
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.zeros((2 * r, 2 * c), np.int64)
    top, right, left, low = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for x, y, plus, minus in [
        (a11 + a22, b11 + b22, (top, low), ()),
        (a21 + a22, b11, (left,), (low,)),
        (a11, b12 - b22, (right, low), ()),
        (a22, b21 - b11, (top, left), ()),
        (a11 + a12, b22, (right,), (top,)),
        (a21 - a11, b11 + b12, (low,), ()),
        (a12 - a22, b21 + b22, (top,), ()),
    ]:
        part = strassen(x, y)
        for block in plus:
            block += part
        for block in minus:
            block -= part
    return out[:rows, :columns]


# ---------------------------------------------------------------- a chunk and its anchors

def whole_numbers(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """Rows of floor(scale * x); vectors shorter than the longest end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), ragged(np.zeros(len(sizes), np.int64), sizes)] = np.floor(scale * values)
    return out


class Chunk:
    """The rows of a chunk by ascending id, each id once."""

    def __init__(self, parts: list[pa.RecordBatch], scale: float):
        table = pa.Table.from_batches(parts).combine_chunks()
        self.ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        self.labels = table["label"].to_numpy()[first]
        self.vectors = whole_numbers(table["vector"].combine_chunks(), scale)[first].T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        inner = min(anchors.shape[1], len(self.vectors))  # components that one side lacks count as zero
        return strassen(anchors[:, :inner], self.vectors[:inner])


def _result(anchor, positive, positive_score, negative=None, negative_score=None) -> pa.RecordBatch:
    none = pa.nulls(len(anchor), pa.int64())
    columns = [anchor, positive, positive_score, none if negative is None else negative,
               none if negative_score is None else negative_score]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                      ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def best_positives(chunk: Chunk, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """The chunk's highest-scored rows with each anchor's label, the smaller id first among equals."""
    least = np.iinfo(np.int64).min
    scores = np.where((labels[:, None] == chunk.labels) & (ids[:, None] != chunk.ids), scores, least)
    rows, found = np.arange(len(ids)), []
    for _ in range(min(POSITIVES, len(chunk.ids))):
        at = scores.argmax(1)  # the first of equal scores, and ids ascend
        best = scores[rows, at]
        some = best > least
        found.append((ids[some], chunk.ids[at[some]], best[some]))
        scores[rows, at] = least
    return _result(*map(np.concatenate, zip(*found)))


def best_negatives(chunk: Chunk, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, positives: np.ndarray,
                   limits: np.ndarray, counts: np.ndarray, percent: int) -> pa.RecordBatch:
    """For each anchor and positive, the chunk's highest-scored rows of other labels inside its window."""
    own = np.split(limits, np.cumsum(counts)[:-1])
    high, low = np.array([x.max() for x in own]), np.array([max(x.min(), 0) for x in own])
    rows, at = np.nonzero((labels[:, None] != chunk.labels) & (scores <= high[:, None])
                          & (100 * scores >= percent * low[:, None]))
    values = scores[rows, at]
    order = np.lexsort((at, -values, rows))
    rows, at, values = rows[order], at[order], values[order]
    before, found = np.cumsum(counts) - counts, []
    for n in range(int(counts.max(initial=0))):
        filled = n < counts[rows]
        own = before[rows[filled]] + n
        limit = limits[own]
        inside = (values[filled] <= limit) & (100 * values[filled] >= percent * limit)
        own, hit = own[inside], np.flatnonzero(filled)[inside]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        own, hit = own[rank < NEGATIVES], hit[rank < NEGATIVES]
        found.append((ids[rows[hit]], positives[own], limits[own], chunk.ids[at[hit]], values[hit]))
    return _result(*map(np.concatenate, zip(*found))) if found else _result(*[np.zeros(0, np.int64)] * 3)


def _mine(scale: float, percent: int):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come chunk by chunk, the chunk's own first and then all anchors."""
        current, parts, chunk = None, [], None
        for batch in batches:
            place = 2 * batch["chunk"].to_numpy() + batch["is_anchor"].cast(pa.int8()).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)] if len(place) else []
            for a, b in zip(edges[:-1], edges[1:]):
                number, is_anchor = divmod(int(place[a]), 2)
                if number != current:
                    current, parts, chunk = number, [], None
                if not is_anchor:
                    parts.append(batch.slice(a, b - a))
                    continue
                if not parts:  # a chunk without rows
                    continue
                chunk = chunk or Chunk(parts, scale)
                for start in range(a, b, TILE_ANCHORS):
                    tile = batch.slice(start, min(TILE_ANCHORS, b - start))
                    ids, labels = tile["id"].to_numpy(), tile["label"].to_numpy()
                    scores = chunk.scores(whole_numbers(tile["vector"], scale))
                    if tile["positives"].null_count:
                        yield best_positives(chunk, ids, labels, scores)
                        continue
                    positives, limits = (tile["positives"].flatten().field(i).to_numpy() for i in (1, 0))
                    counts = pc.list_value_length(tile["positives"]).to_numpy().astype(np.int64)
                    yield best_negatives(chunk, ids, labels, scores, positives, limits, counts, percent)

    return mine


# ---------------------------------------------------------------- all chunks

def _best(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` highest-scored rows of each key; Spark cuts the lists before and after it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = SCALE, percent: int = WINDOW_PERCENT,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    A score is the inner product of floor(scale * x).  An anchor's positives are
    the POSITIVES other rows of its label with the highest scores.  A hard
    negative has another label, no higher score than the positive and at least
    ``percent`` of it; the NEGATIVES highest are returned as ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Among equal scores the smaller id comes first.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, take no part.  Rows that repeat an id must be copies and count
    once; vectors of unequal length are compared as if the shorter one ended in
    zeros.  An empty table gives an empty result.
    """
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                         & ~unusable) \
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor"))
    chunks = ceil(vectors.count() / CHUNK_ROWS) or 1
    positives = "array<struct<score:long,id:long>>"
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(False).alias("is_anchor"),
                        "id", "label", "vector", F.lit(None).cast(positives).alias("positives"))
    anchors = rows.where("is_anchor").dropDuplicates(["id"]).withColumn("positives", F.lit(None).cast(positives))

    def passed(anchors: DataFrame) -> DataFrame:
        """What the anchors find as they pass by every chunk."""
        everywhere = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "is_anchor", "id",
                                    "label", "vector", "positives")
        return dealt.union(everywhere).repartitionById(chunks, "chunk").sortWithinPartitions("chunk", "is_anchor") \
            .mapInArrow(_mine(scale, percent), FOUND)

    near = _best(passed(anchors), ["anchor_id"], "positive_score", "positive_id", POSITIVES) \
        .groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id")))
             .alias("positives"))
    found = passed(anchors.drop("positives").join(near, "id"))
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
