"""Token ids in compressed binary shards that can be read at any position.

Documents are encoded in id order and laid end to end.  Each shard replaces
pairs of ids that follow each other often by new symbols, again and again
(Re-Pair), and stores the rules with the number of ids that every symbol
stands for.  A range of ids is then found from the running sum of those
lengths, and only the symbols that cover it are expanded.

A shard is one row of a Parquet table: ``part`` and ``number`` give its place,
``doc_ids`` (int64) and ``doc_tokens`` (int64) its documents, ``rules``
(pairs of uint32), ``lengths`` (uint32 for each rule) and ``symbols`` (uint32)
its ids; all arrays are little-endian.  Symbols from ``vocabulary`` up are rules.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveyframe.llm.words import IS_SPACE, KnownIds, text_bytes, text_slices
from surveyframe.session import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Ids that a shard holds before the next one begins.
SHARD_TOKENS = 500_000
# Rounds of replacement, and the least number of times that a pair must occur.
ROUNDS = 6
MIN_PAIRS = 24
BUCKET_BITS = 18
# New words go to the tokenizer so many at a time, with a special token between them.
WORDS_AT_ONCE = 64
# Bytes of text encoded at once.
ENCODED_BYTES = 4 << 20

SHARD = ("part int, number int, vocabulary int, doc_ids binary, doc_tokens binary, rules binary, lengths binary, "
         "symbols binary")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space and take A-Z as a-z, and so
    never join what white space separates.  Added tokens, such as an end sign,
    are told from other text by their case, so words that hold one keep theirs.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.between_id = max(added)
        self.between = f" {added[self.between_id]} "
        self.added = list(added.values())
        self.any_added = re.compile(b"|".join(re.escape(x.lower().encode()) for x in self.added))
        self.known = KnownIds(self.encode_words)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids.

        A special token shows where each word ends, unless a word itself holds one.
        """
        if any(token in word for token in self.added for word in words):
            own = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([len(x) for x in own]), np.array([i for x in own for i in x], np.uint32)
        groups = [self.between.join(words[i:i + WORDS_AT_ONCE]) + self.between
                  for i in range(0, len(words), WORDS_AT_ONCE)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        ends = np.flatnonzero(ids == self.between_id) - np.arange(len(words))
        return np.diff(ends, prepend=0), ids[ids != self.between_id]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and how many every text has."""
        texts = texts.fill_null("")
        data, offsets = text_bytes(pc.ascii_lower(texts))
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1] = space[:-2] & ~space[1:-1]  # a word goes with the white space after it
        # A full stop or comma between a letter and white space is a token of its own; set apart, it leaves a known word.
        stops = np.flatnonzero(((data == ord(".")) | (data == ord(","))) & space[2:])
        before = data[np.maximum(stops - 1, 0)]
        begins[stops[(before >= ord("a")) & (before <= ord("z"))]] = True
        begins[offsets] = True
        edges = np.flatnonzero(begins)
        if places := [x.start() for x in self.any_added.finditer(data)]:
            data, original = data.copy(), text_bytes(texts)[0]
            for word in np.unique(np.searchsorted(edges, places, "right")):
                data[edges[word - 1]:edges[word]] = original[edges[word - 1]:edges[word]]
        ids, sums = self.known.look_up(data, edges)
        ends = sums[np.searchsorted(edges, offsets[1:])]
        return np.insert(ids, ends, end_id).astype(np.uint32), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and the number of ids that each rule stands for.

    A round counts all pairs in hashed buckets and replaces every frequent one
    at once; where two of them overlap, the one that occurs more often wins.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = [], np.ones(vocabulary, np.uint32)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        counts = np.bincount(bucket, minlength=1 << BUCKET_BITS)
        names = np.zeros(1 << BUCKET_BITS, np.uint64)
        names[bucket] = pairs  # one pair stands for each bucket, any others there wait for another round
        ranks = np.zeros(len(pairs) + 2, np.int64)
        order = np.where(counts >= MIN_PAIRS, counts << BUCKET_BITS | np.arange(1 << BUCKET_BITS), 0)
        ranks[1:-1] = np.where(names[bucket] == pairs, order[bucket], 0)
        # In a run of equal pairs each place but the first fails the first test, so no two taken places touch.
        taken = np.flatnonzero((ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] >= ranks[2:]))
        uses = np.bincount(bucket[taken], minlength=1 << BUCKET_BITS)
        taken = taken[uses[bucket[taken]] >= MIN_PAIRS // 4]
        if len(taken) < len(symbols) // 50:
            break
        used = np.flatnonzero(uses >= MIN_PAIRS // 4)
        rule = names[used].view(np.uint32).reshape(-1, 2)[:, ::-1]
        new = np.zeros(1 << BUCKET_BITS, np.uint32)
        new[used] = len(lengths) + np.arange(len(used))
        rules.append(rule)
        lengths = np.concatenate([lengths, lengths[rule[:, 0]] + lengths[rule[:, 1]]])
        symbols[taken] = new[bucket[taken]]
        keep = np.ones(len(symbols), bool)
        keep[taken + 1] = False
        symbols = symbols[keep]
    return symbols, np.concatenate(rules or [np.zeros((0, 2), np.uint32)]), lengths[vocabulary:]


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """Replace rules by what they stand for until only ids are left."""
    while (inner := symbols >= vocabulary).any():
        places = np.cumsum(1 + inner) - 1 - inner
        out = np.empty(len(symbols) + int(inner.sum()), np.uint32)
        out[places[~inner]] = symbols[~inner]
        pairs = rules[symbols[inner] - vocabulary]
        out[places[inner]], out[places[inner] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def read_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only the symbols that cover them."""
    symbols, rules = np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    vocabulary = shard["vocabulary"]
    rule = np.maximum(symbols.astype(np.int64) - vocabulary, 0)
    lengths = np.frombuffer(shard["lengths"], "<u4")
    ends = np.cumsum(np.where(symbols < vocabulary, 1, lengths[rule] if len(lengths) else 1))
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last + 1], rules, vocabulary)[start - before:stop - before]


def _shards(path: str, end_id: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        vocabulary = words.tokenizer.get_vocab_size()
        part, number, held = TaskContext.get().partitionId(), 0, []

        def shard() -> pa.RecordBatch:
            docs, counts, ids = (np.concatenate(x) for x in zip(*held))
            symbols, rules, lengths = compress(ids, vocabulary)
            arrays = [docs.astype("<i8"), counts.astype("<i8"), rules, lengths, symbols]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([vocabulary], pa.int32()),
                 *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
                ["part", "number", "vocabulary", "doc_ids", "doc_tokens", "rules", "lengths", "symbols"])

        for batch in text_slices(batches, "text", ENCODED_BYTES):
            ids, counts = words.encode(batch["text"], end_id)
            held.append((batch["id"].to_numpy(), counts, ids))
            if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                yield shard()
                number, held = number + 1, []
        if held:
            yield shard()

    return build


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode whole texts and write them in ascending id order.

    ``tokenizer`` is a file that every executor can open.  Null texts are
    empty and get only the end id; rows without an id are left out, rows that
    repeat one are written each, and an empty table writes no shard.
    """
    documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null") \
        .repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(_shards(tokenizer, end_id), SHARD).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            docs, counts = np.frombuffer(shard["doc_ids"], "<i8"), np.frombuffer(shard["doc_tokens"], "<i8")
            ids = read_range(shard, 0, int(counts.sum())).astype("<u4")
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())]
            place = [pa.array(np.full(len(docs), shard[x], np.int32)) for x in ("part", "number")]
            yield pa.RecordBatch.from_arrays(
                [*place, pa.array(docs), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["part", "number", "doc_id", "inside", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards back: each document's id, where its ids start among all, how many it has and their crc32."""
    shards = spark.read.schema(SHARD).parquet(folder)
    sizes = shards.select("part", "number", "doc_tokens").mapInArrow(_sizes, "part int, number int, size long").checkpoint()
    # Shards are summed up inside the part that wrote them; only the parts' totals, one row each, are summed in one place.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("all"))
    earlier = [window.rowsBetween(Window.unboundedPreceding, -1)
               for window in (Window.orderBy("part"), Window.partitionBy("part").orderBy("number"))]
    starts = parts.select("part", F.coalesce(F.sum("all").over(earlier[0]), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("size").over(earlier[1]), F.lit(0))
    places = sizes.select("part", "number", inside.alias("own")).join(starts, "part") \
        .select("part", "number", (F.col("start") + F.col("own")).alias("before"))
    return shards.mapInArrow(_documents, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long") \
        .join(places, ["part", "number"]) \
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(x, "<i8").sum()) for x in batch["doc_tokens"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["part"], batch["number"], pa.array(sizes, pa.int64())],
                                         ["part", "number", "size"])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document into token files and list what the files hold of each."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder,
                 os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_index(spark, folder)
