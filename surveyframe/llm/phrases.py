"""Repeated passages removed with Aho-Corasick automata, one for each block of documents.

Documents are dealt into blocks.  Every block sends the hashes of its word
windows once, and learns which of them start in an earlier document
elsewhere: these confirm the recurring passages.  The passages of a block are
compiled into its automaton, and the block's documents are streamed through
it, which finds every occurrence wherever it stands.

A passage that very many documents share is one window of each block, so no
task gets more of it than there are blocks.  Blocks and shards have a size of
their own, so that neither grows with the corpus.
"""

from __future__ import annotations

from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.words import Words, mix, words

WINDOW_WORDS = 13
# Text of a block, and text whose windows one shard compares.
BLOCK_BYTES = 3 << 20
SHARD_BYTES = 16 << 20


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable argsort in the smallest type that holds the values, which numpy sorts by digits if it is short."""
    return np.argsort(values.astype(np.min_scalar_type(int(values.max(initial=0)))), kind="stable")


class Block:
    """The documents of a block in id order, and their distinct windows as they are sent."""

    def __init__(self, table: pa.Table, window: int, shards: int):
        table = table.sort_by("id")
        self.ids = table["id"].to_numpy()
        self.found: Words = words(table["text"].combine_chunks())
        grams, self.bounds, self.starts = self.found.grams(window)
        self.hashes, first, self.which = np.unique(grams, return_index=True, return_inverse=True)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        self.first = self.doc[first]  # first document with the window
        shard = mix(self.hashes ^ np.uint64(window)) % np.uint64(shards)
        order = stable_order(self.first)
        self.order = order[stable_order(shard[order])]
        self.edges = np.searchsorted(shard[self.order], np.arange(shards + 1))


def spelled(codes: np.ndarray) -> tuple[str, int]:
    """Numbered words as a text for the automaton, and its characters a word.

    That is one, or two of separate alphabets where there are more words than
    characters; no character is a surrogate.
    """
    characters, width = codes + 1, 1
    if codes.max(initial=0) > 1_100_000:
        characters, width = np.stack([codes // 500_000 + 1, codes % 500_000 + 500_000], 1).ravel(), 2
    return (characters + 0x800 * (characters >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le"), width


def _send(window: int, shards: int):
    def send(table: pa.Table) -> pa.Table:
        block = Block(table, window, shards)
        filled = np.flatnonzero(np.diff(block.edges))
        parts = [block.order[block.edges[s]:block.edges[s + 1]] for s in filled]
        steps = [np.diff(block.ids[block.first[x]], prepend=0) for x in parts]  # small numbers, which pack well
        return pa.table({"shard": pa.array(filled, pa.int32()),
                         "block": pa.array(np.full(len(filled), table["block"][0].as_py()), pa.int32()),
                         "hashes": pa.array([block.hashes[x].tobytes() for x in parts], pa.binary()),
                         "steps": pa.array([x.tobytes() for x in steps], pa.binary())})

    return send


def _answer(table: pa.Table) -> pa.Table:
    """For each window that a block sent: does it start in a smaller document of another block?"""
    sent = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    docs = np.concatenate([np.cumsum(np.frombuffer(x, np.int64)) for x in table["steps"].to_pylist()])
    names, which = np.unique(np.concatenate(sent), return_inverse=True)
    least = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    earlier = np.split(least[which] < docs, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "earlier": pa.array([np.packbits(x).tobytes() for x in earlier], pa.binary())})


def _remove(window: int, shards: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, window, shards)
        found = block.found
        since = block.first.copy()  # a window is repeated in documents after this one
        for shard, bits in zip(answers["shard"].to_pylist(), answers["earlier"].to_pylist()):
            own = block.order[block.edges[shard]:block.edges[shard + 1]]
            since[own[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)]] = -1
        since = since[block.which]
        doc = block.doc
        _, codes = np.unique(found.hashes, return_inverse=True)
        text, width = spelled(codes)

        # Passages: the longest runs of repeated windows in each document.
        at = np.flatnonzero(since < doc)
        passages = ahocorasick.Automaton()
        if len(at):
            new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(doc[at]) > 0)]))
            limits = np.maximum.reduceat(since[at], new)
            last = at[np.concatenate([new[1:], [len(at)]]) - 1]
            for a, b, limit in zip(block.starts[at[new]].tolist(), (block.starts[last] + window).tolist(),
                                   limits.tolist()):
                passages.add_word(text[width * a:width * b], (b - a, limit))
            passages.make_automaton()
        bounds = found.bounds.tolist()
        edges = np.zeros(len(found.hashes) + 1, np.int64)
        for d in range(len(block.ids) if len(at) else 0):
            for last, (length, limit) in passages.iter(text[width * bounds[d]:width * bounds[d + 1]]):
                if limit < d:
                    end = bounds[d] + (last + 1) // width
                    edges[end - length] += 1
                    edges[end] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        data, parts = found.data.tobytes(), []
        sums = np.concatenate([[0], np.cumsum(~kept)])
        removed = np.diff(sums[found.bounds])
        for d, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if not removed[d]:
                parts.append(b" ".join(data[found.offsets[d]:found.offsets[d + 1]].split()))
                continue
            own = np.flatnonzero(kept[a:b]) + a
            parts.append(b" ".join([data[x:y] for x, y in zip(found.starts[own].tolist(), found.ends[own].tolist())]))
        return pa.table({"id": pa.array(block.ids), "n_words": pa.array(np.diff(found.bounds)),
                         "n_removed": pa.array(removed),
                         "kept_text": pa.array(parts, pa.binary()).cast(pa.string())})

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word of a passage of ``window`` words or more that also stands in a document with a smaller id.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the words
    that are left with one space between them.  Words count as they stand,
    upper case and punctuation included.  Null texts have no words; rows
    without an id are left out; ids must be distinct.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .where("id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = ceil(total / BLOCK_BYTES) + 1, ceil(total / SHARD_BYTES) + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartition("block")
    answers = dealt.groupBy("block") \
        .applyInArrow(_send(window, shards), "shard int, block int, hashes binary, steps binary") \
        .groupBy("shard").applyInArrow(_answer, "block int, shard int, earlier binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remove(window, shards), "id long, n_words long, n_removed long, kept_text string") \
        .withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
