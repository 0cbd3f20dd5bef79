"""Near duplicates by an inverted join of signature coordinates.

A text's signature has one value for each of SIZE hash functions, the least
hash of its shingles.  Two texts agree in a coordinate as often as their
shingle sets overlap.  Texts are posted under the values of their signature,
and those that meet under enough of them for the overlap asked for are compared
in full.

Long posting lists are never merged.  With values ordered from rare to
common, two texts that share n of SIZE values share one of their SIZE - n + 1
rarest, so only these are posted; the common ones are skipped and counted from
the signatures of the pairs that met.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.components import components
from surveyframe.llm.words import WORD_BASE, distinct, mix, ragged, text_slices, window_sums, words

SHINGLE_WORDS = 5
SIZE = 32
# Share of the pairs with just the overlap asked for that may agree in too few coordinates to be compared.
MISSED = 1e-6
# Bytes of shingle hashes in a block of texts that are compared with each other.
BLOCK_BYTES = 16 << 20

_SEEDS = mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates in which texts that overlap by ``percent`` agree, but for MISSED of them; at least one."""
    share, below = percent / 100, 0.0
    for matches in range(SIZE):
        below += comb(SIZE, matches) * share**matches * (1 - share)**(SIZE - matches)
        if below > MISSED:
            return max(matches, 1)
    return SIZE


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the bounds of each text.

    Texts with fewer words than a shingle have one shingle, all their words;
    texts without words have none.
    """
    found = words(texts, fold=True)
    hashes, bounds, _ = found.grams(SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    size = np.diff(found.bounds)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    whole = window_sums(found.hashes, found.bounds[short], found.bounds[short + 1], WORD_BASE)
    rows, hashes = distinct(np.concatenate([rows, short]), np.concatenate([hashes, mix(whole)]))
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id and text to the set's size, its digest and its signature (null without shingles)."""
    for batch in text_slices(batches, "text"):
        hashes, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        values = np.zeros((len(filled), SIZE), np.uint64)
        for i, seed in enumerate(_SEEDS if len(filled) else []):
            values[:, i] = mix(np.minimum.reduceat((hashes ^ mix(seed[None])) * seed, bounds[filled]) ^ seed)
        lists = np.full(batch.num_rows, None, object)
        for row, own in zip(filled, values.view(np.int64)):
            lists[row] = own
        digests = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests), pa.array(lists, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        hashes, bounds = shingle_sets(batch["text"])
        parts = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(parts, pa.binary())], ["id", "shingles"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for low, high in zip(batch["low_set"], batch["high_set"]):
                a, b = np.frombuffer(low.as_buffer(), np.uint64), np.frombuffer(high.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["low"], batch["high"]], ["low", "high"]).filter(pa.array(keep))

    return confirm


def postings(sets: DataFrame, matches: int) -> DataFrame:
    """Each text's rare coordinate values that another text has too, as (value, id) rows.

    Texts that share ``matches`` values have one of these in common.
    """
    all_values = sets.select("id", F.explode("signature").alias("value"))
    counts = all_values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    # Values that no other text has come first in the order and need no posting.
    shared = all_values.join(counts, "value").groupBy("id") \
        .agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("shared"))
    posted = F.lit(SIZE - matches + 1) - (F.lit(SIZE) - F.size("shared"))
    return shared.where(posted > 0).select("id", F.explode(F.slice("shared.value", F.lit(1), posted)).alias("value"))


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links between texts of a block that are not in one group yet; each joins two groups."""
        ids, group = table["id"].to_numpy(), table["component"].to_numpy().copy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
        lists = np.searchsorted(np.sort(codes), np.arange(len(names) + 1))
        ends, found = np.cumsum(sizes), []
        for i in range(len(ids)):
            own = codes[ends[i] - sizes[i]:ends[i]]
            shared = np.bincount(owners[ragged(lists[own], lists[own + 1] - lists[own])], minlength=len(ids))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (group != group[i]))
            for j in near:
                if group[j] != group[i]:
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    group[group == group[j]] = group[i]
        low, high = zip(*found) if found else ((), ())
        return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})

    return compare


def links_between_groups(lists: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links that join different groups, from all pairs that share a posting list.

    ``lists`` has (value, id, component) rows.  Lists with texts of several
    groups are put together where they overlap.  What belongs together is cut
    into blocks of bounded size, and every two blocks meet in one task, which
    returns no more than the links that join groups.
    """
    mixed = lists.groupBy("value").agg(F.min("id").alias("low"), F.min("component").alias("first"),
                                       F.max("component").alias("last")).where("first < last").select("value", "low")
    chained = components(lists.join(mixed, "value").where("low < id").select("low", F.col("id").alias("high")))
    members = chained.select(F.col("node").alias("id"), F.col("component").alias("cluster")) \
        .join(lists.select("id", "component").distinct(), "id").join(shingles.select("id", "shingles"), "id")
    blocks = members.groupBy("cluster") \
        .agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).cast("int").alias("blocks"))
    return (
        members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "id",
                "component", "shingles")
        .groupBy("cluster", "a", "b").applyInArrow(_compare(percent), "low long, high long")
    )


def near_duplicates(documents: DataFrame, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles overlap by ``percent`` of their union, directly or over others.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id in the group) and ``kept`` (whether it is the id's own).
    A-Z count as a-z.  Texts without words are linked with nothing, null texts
    too.  Ids must be distinct; an empty table gives an empty result.

    Equal sets are grouped by their digest first, so copies take no part in
    the search.  Every text is then compared with the first of each of its
    posting lists.  Where texts of one list are still in different groups after
    that, all of them are compared, in blocks.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(signatures, "id long, n_shingles long, digest binary, signature array<long>") \
        .checkpoint()
    filled = signed.where("n_shingles > 0")
    firsts = filled.groupBy("digest").agg(F.min("id").alias("first")).checkpoint()
    sets = filled.join(firsts, (filled["digest"] == firsts["digest"]) & (filled["id"] == firsts["first"])) \
        .select("id", "signature")
    matches = least_matches(percent)
    posted = postings(sets, matches).checkpoint()
    involved = posted.select("id").distinct()
    shingles = texts.join(involved, "id").mapInArrow(_sets, "id long, shingles binary") \
        .join(sets, "id").checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        low, high = (shingles.select(F.col("id").alias(x), F.col("signature").alias(f"{x}_signature"),
                                     F.col("shingles").alias(f"{x}_set")) for x in ("low", "high"))
        met = F.size(F.array_intersect("low_signature", "high_signature")) >= matches
        return pairs.join(low, "low").join(high, "high").where(met) \
            .select("low", "high", "low_set", "high_set").mapInArrow(_confirm(percent), "low long, high long")

    heads = posted.groupBy("value").agg(F.min("id").alias("low"), F.count("*").alias("texts")).where("texts > 1")
    stars = posted.join(heads, "value").where("low < id").select("low", F.col("id").alias("high")).distinct()
    found = links(stars).checkpoint()
    grouped = components(found)
    open_lists = posted.join(grouped, F.col("id") == F.col("node"), "left") \
        .select("value", "id", F.coalesce("component", "id").alias("component")).checkpoint()
    grouped = components(found.union(links_between_groups(open_lists, shingles, percent)))
    of_first = firsts.join(grouped, F.col("first") == F.col("node"), "left") \
        .select("digest", F.coalesce("component", "first").alias("component")).checkpoint()
    return signed.join(of_first, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
