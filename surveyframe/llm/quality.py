"""Quality scores learned from preferences between pairs of documents.

The Bradley-Terry model gives every text a strength, a weighted sum of its
features, and the odds that one text is preferred to another are the
exponential of the difference of their strengths.  Learning therefore needs
no absolute grades, only pairs in which one text is better.

Every good text is compared with every poor one.  These pairs are too many to
list, but how much a pair teaches depends only on its two strengths, so texts
are added up by strength first and the sums are compared.  The strengths then
become scores by a quantile: the cut lies where the learning texts' share of
poor ones ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.learning import in_fold
from surveyframe.llm.words import mix, text_slices, words

THRESHOLD = 0.7
# Texts are added up at places this far apart in strength, or further where the weights
# would otherwise allow for more than MOST_PLACES.
PLACE_WIDTH = 1 / 16
MOST_PLACES = 2_400
# Standardised features end here, on both sides.
LIMIT = 6

_CODES = np.arange(256)
# Kinds of bytes whose shares describe a text; bytes from 128 up are parts of letters in most scripts.
BYTE_KINDS = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, [*b".!?"]),
    "comma": np.isin(_CODES, [*b",;:'\"()-"]),
    "sign": np.isin(_CODES, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
    "break": _CODES == 10,
}
N_FEATURES = 2 * len(BYTE_KINDS) + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text: shares of byte kinds, word lengths, repetition and size."""
    found = words(texts, fold=True)
    n_words = np.diff(found.bounds)
    row = np.repeat(np.arange(len(texts)), n_words)
    per_word = np.maximum(n_words, 1)
    filled = np.flatnonzero(np.diff(found.offsets))

    def count(kind: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts))
        if len(filled):
            out[filled] = np.add.reduceat(kind[found.data].astype(np.int32), found.offsets[filled])
        return out

    lengths = (found.ends - found.starts).astype(float)
    size = np.maximum(np.bincount(row, lengths, len(texts)), 1)
    mean = size / per_word
    spread = np.sqrt(np.maximum(np.bincount(row, lengths**2, len(texts)) / per_word - mean**2, 0))

    def distinct_share(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # The text's number goes into the key, so that one sort serves all texts.
        _, first = np.unique(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
        total = np.bincount(rows, minlength=len(texts))
        return np.where(total > 0, np.bincount(rows[first], minlength=len(texts)) / np.maximum(total, 1), 1.0)

    runs, run_bounds, _ = found.grams(5)
    last = found.data[found.ends - 1] if len(row) else np.zeros(0, np.uint8)
    signed = np.bincount(row, BYTE_KINDS["sign"][last] | (last == ord("!")), len(texts)) / per_word
    shares = [count(kind) / size for kind in BYTE_KINDS.values()]
    columns = [*shares, *[np.sqrt(s) for s in shares], signed, np.log1p(n_words), np.log(mean), np.log1p(spread),
               distinct_share(found.hashes, row),
               distinct_share(runs, np.repeat(np.arange(len(texts)), np.diff(run_bounds)))]
    return np.stack(columns, axis=1)


@dataclass
class PairwiseRanking:
    """Strength of a text, and the cut that separates poor texts from good ones."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    unit: float

    def values(self, features: np.ndarray) -> np.ndarray:
        """Features on a common scale, without outliers."""
        return np.clip((features - self.center) / self.scale, -LIMIT, LIMIT)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (self.values(features) * self.weights).sum(1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 that rises with the strength and is THRESHOLD at the cut."""
        above = (self.strengths(features) - self.cut) / self.unit
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


def quality_features(text: Column | str) -> Column:
    """Array column with the features of whole texts; null texts are described as empty ones."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        slices = text_slices(iter([pa.record_batch([texts], ["text"])]), "text")
        found = np.concatenate([np.zeros((0, N_FEATURES)), *[text_features(part["text"]) for part in slices]])
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * N_FEATURES, found.ravel())

    return features(text)


def _by_features(values: Callable[[np.ndarray], np.ndarray], features: Column | str) -> Column:
    @F.arrow_udf("double")
    def found(features: pa.Array) -> pa.Array:
        return pa.array(values(_matrix(features)))

    return found(features)


def _sums_by_place(ranking: PairwiseRanking, width: float):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of texts and sums of their values by strength and label; the key is twice the place, plus the label.

        A text between two places counts at both, the more the nearer it lies.
        """
        for batch in batches:
            features = _matrix(batch["features"])
            place = ranking.strengths(features) / width
            lower = np.floor(place)
            near = (place - lower)[:, None]
            rows = np.column_stack([np.ones(len(features)), ranking.values(features)])
            key = 2 * lower.astype(np.int64) + batch["label"].to_numpy().astype(np.int64)
            keys, at = np.unique(np.concatenate([key, key + 2]), return_inverse=True)
            columns = np.concatenate([rows * (1 - near), rows * near]).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *[pa.array(np.bincount(at, c, len(keys))) for c in columns]],
                ["key", *[f"sum_{i}" for i in range(N_FEATURES + 1)]])

    return sums


def _weighted_squares(ranking: PairwiseRanking, weights: list[tuple[np.ndarray, np.ndarray]]):
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Products of every two values, added up with each text's weight: by label, strengths and the weights there."""
        total = np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            features = _matrix(batch["features"])
            values, strengths = ranking.values(features), ranking.strengths(features)
            poor, good = (np.interp(strengths, *w) for w in weights)
            total += (values * np.where(batch["label"].to_numpy() == 1, good, poor)[:, None]).T @ values
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["squares"])

    return squares


def _improved(ranking: PairwiseRanking, known: DataFrame, decay: float) -> tuple[PairwiseRanking, float]:
    """One Newton step on the mean loss over all pairs of a good and a poor text, and the largest change of a weight."""
    width = max(PLACE_WIDTH, 2 * LIMIT * np.abs(ranking.weights).sum() / MOST_PLACES)
    names = [f"sum_{i}" for i in range(N_FEATURES + 1)]
    sums = known.mapInArrow(_sums_by_place(ranking, width), ", ".join(["key long", *[f"{n} double" for n in names]])) \
        .groupBy("key").agg(*[F.sum(n).alias(n) for n in names]).toArrow().sort_by("key")
    key, sums = sums["key"].to_numpy(), np.column_stack([sums[n].to_numpy() for n in names])
    (at_poor, poor), (at_good, good) = ((key[key % 2 == k] // 2 * width, sums[key % 2 == k]) for k in (0, 1))
    n_poor, n_good = poor[:, 0], good[:, 0]
    pairs = n_poor.sum() * n_good.sum()
    lead = at_poor[:, None] - at_good

    def loss(factor: float) -> float:
        return n_poor @ np.logaddexp(0, factor * lead) @ n_good / pairs + decay / 2 * factor**2 * (ranking.weights**2).sum()

    # The same sums tell how all weights together should grow or shrink, which saves most of the steps.
    factor = min(2.0 ** (np.arange(-8, 9) / 4), key=loss) if ranking.weights.any() else 1.0
    ranking = replace(ranking, weights=factor * ranking.weights)
    doubt = 1 / (1 + np.exp(-np.clip(factor * lead, -30, 30)))
    bend = doubt * (1 - doubt)
    slope = (doubt @ n_good @ poor[:, 1:] - n_poor @ doubt @ good[:, 1:]) / pairs + decay * ranking.weights
    weights = [(factor * at_poor, bend @ n_good), (factor * at_good, n_poor @ bend)]
    squares = known.mapInArrow(_weighted_squares(ranking, weights), "squares array<double>").toArrow()["squares"]
    mixed = poor[:, 1:].T @ bend @ good[:, 1:]
    curve = (_matrix(squares.combine_chunks()).reshape(-1, N_FEATURES, N_FEATURES).sum(0) - mixed - mixed.T) / pairs
    change = np.linalg.solve(curve + decay * np.eye(N_FEATURES), slope)
    return replace(ranking, weights=ranking.weights - change), float(np.abs(change).max())


def _value_at(values: DataFrame, rank: int, low: float, high: float, parts: int = 10_000) -> float:
    """The ``value`` that ``rank`` others lie below, or a hair less, found by counting in ever narrower ranges."""
    for _ in range(2):
        width = max((high - low) / parts, 1e-12)
        part = F.floor((F.col("value") - low) / width)
        counts = values.groupBy(F.least(F.greatest(part, F.lit(0)), F.lit(parts - 1)).alias("part")).count() \
            .toArrow().sort_by("part")
        low += width * counts["part"][int(np.searchsorted(np.cumsum(counts["count"]), rank, "right"))].as_py()
        high = low + width
    return low


def fit(known: DataFrame, most_steps: int = 50, decay: float = 1e-4) -> PairwiseRanking:
    """Learn from all pairs of a text labelled 1 and one labelled 0 (``features``, ``label``).

    Where one of the labels is missing there is no preference to learn: all
    texts are then equally strong and get a score of THRESHOLD, or below it
    when all known labels are 0.
    """
    each = [F.col("features")[i] for i in range(N_FEATURES)]
    n, good, center, spread = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0)), F.array(*map(F.avg, each)),
                                        F.array(*map(F.stddev_pop, each))).first()
    if not 0 < good < n:
        return PairwiseRanking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(good < n), 1.0)
    ranking = PairwiseRanking(np.array(center), np.array(spread) + 1e-6, np.zeros(N_FEATURES), 0.0, 1.0)
    for _ in range(most_steps):
        ranking, change = _improved(ranking, known, decay)
        if change < 1e-3:
            break
    strengths = known.select(_by_features(ranking.strengths, "features").alias("value"))
    low, high, spread = strengths.agg(F.min("value"), F.max("value"), F.stddev_pop("value")).first()
    # The quantile lies between the last text that counts as poor and the first that counts as good.
    below, above = (_value_at(strengths, int(n - good) - i, low, high) for i in (1, 0))
    return replace(ranking, cut=below + good / n * (above - below), unit=max(spread, 1e-6) / 4)


def learn_from_features(described: DataFrame, labels: DataFrame, label: str = "quality",
                        id_col: str = "doc_id") -> PairwiseRanking:
    """Learn from every labelled row of ``described``, which has an id and ``features``."""
    marks = labels.where(F.col(label).isin(0, 1)) \
        .select(F.col(id_col).alias("marked_id"), F.col(label).cast("double").alias("label"))
    features = described.select(F.col(id_col).alias("text_id"), "features")
    return fit(features.join(marks, F.col("text_id") == F.col("marked_id")).select("features", "label").checkpoint())


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text") -> PairwiseRanking:
    """Learn from every labelled text; only sums over their few features leave the executors.

    Labels other than 0 and 1 and rows without an id teach nothing, and a
    labelled text that occurs twice counts twice.  Without labelled texts, as in
    an empty table, every text gets a score of THRESHOLD.
    """
    described = documents.select(F.col(id_col), quality_features(text_col).alias("features"))
    return learn_from_features(described, labels, label, id_col)


def quality_score(ranking: PairwiseRanking, text: Column | str) -> Column:
    """Score column from 0 to 1 for whole texts; null texts are scored as empty ones, and equal texts alike."""
    return _by_features(ranking.scores, quality_features(text))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of one quarter of the ids are held out from learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Learning and scoring share the features, so every text is read once.
    described = documents.select("doc_id", quality_features("text").alias("features")).checkpoint()
    ranking = learn_from_features(described, labels.where(~in_fold("doc_id", 4, 2)))
    return described.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"),
                            _by_features(ranking.scores, "features").alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
