"""Toxicity scores from a factorization machine over hashed terms.

A linear filter adds up single words.  A factorization machine also learns a
weight for every pair of terms, through a short vector per term, so that an
insult beside the mention of a group can count for more than both alone.
Terms are the hashes of a text's words and of their first bytes, which carries
what is learned over to other endings of the same stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.learning import in_fold, labelled_sample
from surveyframe.llm.words import by_text, distinct, found_hashes, mix, text_slices, words

# Labelled texts that the machine learns from.
SAMPLE_TEXTS = 8_000
STEM_BYTES = (4, 8)
FACTORS = 4
THRESHOLD = 0.7

# A term must stand in so many texts, and its share among toxic texts must be
# so many standard errors above its share among the others.
MIN_TEXTS = 3
MIN_DEVIATIONS = 4.0


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of every text, with the number of the text each stands in."""
    found = words(texts, fold=True)
    stems = [mix(found_hashes(found, fold=True, prefix=n) ^ np.uint64(n)) for n in STEM_BYTES]
    rows = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    return np.tile(rows, 1 + len(stems)), np.concatenate([found.hashes, *stems])


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector for each known term; ``terms`` is sorted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known terms among ``terms``, each once a row, as positions in ``self.terms``."""
        if not len(self.terms):
            return rows[:0], np.zeros(0, np.int64)
        marked = np.zeros(1 << 16, bool)  # most terms are unknown, and a table of low bits shows it at once
        marked[self.terms & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(marked[terms & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.terms, terms[maybe]), len(self.terms) - 1)
        hit = self.terms[at] == terms[maybe]
        return distinct(rows[maybe[hit]], at[hit])

    def margins(self, rows: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of n texts, and the sum of their terms' vectors."""
        sums = np.stack([np.bincount(rows, f[at], n) for f in self.factors])
        squares = sum(np.bincount(rows, f[at] ** 2, n) for f in self.factors)
        return self.bias + np.bincount(rows, self.weights[at], n) + ((sums**2).sum(0) - squares) / 2, sums

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        margins, _ = self.margins(*self.known(*text_terms(texts)), len(texts))
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def telling_terms(sample: DataFrame, toxic: float, n: int) -> DataFrame:
    """Terms that stand in a clearly larger share of the ``toxic`` ones of n texts (``terms``, ``label``)."""
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    share = F.col("texts") / n
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    above = F.col("toxic") / toxic - (F.col("texts") - F.col("toxic")) / (n - toxic)
    return counts.where((F.col("texts") >= MIN_TEXTS) & (above > 0) & (above >= MIN_DEVIATIONS * error)).select("term")


def fit(machine: FactorizationMachine, rows: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = 300,
        rate: float = 0.05, decay: float = 1e-3) -> FactorizationMachine:
    """Learn from the known terms of every text and 0/1 labels, by gradient steps on the logistic loss."""
    n, size = len(labels), len(machine.terms)
    state = np.concatenate([[machine.bias], machine.weights, machine.factors.ravel()])
    mean, spread = np.zeros(len(state)), np.zeros(len(state))
    for step in range(1, steps + 1):
        margins, sums = machine.margins(rows, at, n)
        wrong = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) / n
        pairs = [np.bincount(at, wrong[rows] * (s[rows] - f[at]), size) for s, f in zip(sums, machine.factors)]
        slope = np.concatenate([[wrong.sum()], np.bincount(at, wrong[rows], size), *pairs])
        slope[1:] += decay / size * state[1:]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        machine.bias, machine.weights = float(state[0]), state[1:size + 1]
        machine.factors = state[size + 1:].reshape(FACTORS, size)
    return machine


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows, terms = distinct(*text_terms(batch["text"]))
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms.view(np.int64)))
        yield pa.RecordBatch.from_arrays([lists, batch["label"].cast(pa.float64())], ["terms", "label"])


def _known_terms(machine: FactorizationMachine):
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's known terms as their places in the machine."""
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
            rows, at = machine.known(rows, batch["terms"].flatten().to_numpy().view(np.uint64))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), pa.array(at)), batch["label"]],
                                             ["at", "label"])

    return known


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> FactorizationMachine:
    """Learn from at most ``sample_texts`` labelled texts.

    Executors hash the texts and count their terms.  Only the telling terms, and
    where they stand, come to the driver, which fits the machine.  Without
    texts of both kinds there are none, and every text gets the share of toxic
    labels; so it is with an empty table.  Labels other than 0 and 1 and rows
    without an id teach nothing, and a labelled text that occurs twice counts twice.
    """
    sample = labelled_sample(documents, labels, label, sample_texts, id_col, text_col) \
        .mapInArrow(_sample_terms, "terms array<long>, label double").checkpoint()
    toxic, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    terms = np.zeros(0, np.uint64)
    if 0 < toxic < n:
        terms = np.sort(telling_terms(sample, toxic, n).toArrow()["term"].to_numpy().view(np.uint64))
    machine = FactorizationMachine(terms, float(np.log((toxic + 1) / (n - toxic + 1))), np.zeros(len(terms)),
                                   np.random.default_rng(1).normal(0, 0.05, (FACTORS, len(terms))))
    if not len(terms):
        return machine
    found = sample.mapInArrow(_known_terms(machine), "at array<long>, label double").toArrow()
    at = found["at"].combine_chunks()
    rows = np.repeat(np.arange(len(at)), pc.list_value_length(at).to_numpy())
    return fit(machine, rows, at.flatten().to_numpy(), found["label"].to_numpy())


def toxicity_score(machine: FactorizationMachine, text: Column | str) -> Column:
    """Score column from 0 to 1 for whole texts; null and empty texts get the score of a text without terms."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_text(texts, machine.scores)

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of one third of the ids are held out from learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = learn_toxicity(documents, labels.where(~in_fold("doc_id", 3, 1)))
    return documents.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"),
                            toxicity_score(machine, "text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
