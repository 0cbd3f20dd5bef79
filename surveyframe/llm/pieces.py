"""SentencePiece ids of whole texts, and back.

Models of the byte-pair kind merge pieces in the order of their rank, which a
best-path search over piece scores does not reproduce.  What can be computed
apart are stretches that no piece crosses: a space after another character
always begins a new piece.  Giant documents are cut there, their chunks are
encoded by different tasks and their ids joined in order, which gives the ids
of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from surveyframe.llm.words import KnownIds, ragged, text_bytes, text_slices

MODEL_FILE = "piece_bpe_32k.model"
# Texts above this many characters are cut into chunks of about this size.
CHUNK_CHARS = 50_000
# Documents decoded at once.
DECODED_ROWS = 200


@lru_cache(maxsize=2)
def model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def known_ids(path: str) -> KnownIds:
    """Ids of stretches that begin with a space, which the model itself would put before a text."""
    space = model(path).piece_to_id("\u2581")

    def encode(stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x or [space] for x in model(path).encode([x[1:] for x in stretches], num_threads=1)]
        return np.array([len(x) for x in found]), np.array([i for x in found for i in x], np.int32)

    return KnownIds(encode)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that every id stands for, one after the other, and their bounds; signs such as an end have none."""
    own = model(path)
    parts = [b"" if own.is_control(i) or own.is_unknown(i)
             else bytes([int(own.id_to_piece(i)[3:-1], 16)]) if own.is_byte(i)
             else own.id_to_piece(i).replace("\u2581", " ").encode() for i in range(own.get_piece_size())]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


def cut(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """Chunks whose encodings, one after the other, are the encoding of the text.

    The space at a cut is left out, because the model puts one before every
    text that it encodes.  A stretch without such a space stays whole.
    """
    chunks, start = [], 0
    while len(text) - start > size:
        at = text.find(" ", start + size)
        while at > 0 and text[at - 1] == " ":
            at = text.find(" ", at + 1)
        if at < 0 or at + 1 == len(text):
            break
        chunks.append(text[start:at])
        start = at + 1
    return [*chunks, text[start:]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        parts = [cut(text) for text in batch["text"].to_pylist()]
        rows = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows)), pa.array([i for x in parts for i in range(len(x))], pa.int32()),
             pa.array([chunk for x in parts for chunk in x], pa.string())], ["id", "at", "text"])


def encode_texts(texts: pa.Array, path: str) -> pa.ListArray:
    """Ids of whole texts; null and empty texts have none.

    A new piece begins at every space that follows another character, so the
    stretches between such spaces are looked up apart.
    """
    texts = pc.replace_substring(texts.fill_null(""), "\u2581", " ")  # the model's own sign for a space
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(texts)
    space = data == 0x20
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    ids, before = known_ids(path).look_up(data, edges)
    return pa.ListArray.from_arrays(pa.array(before[np.searchsorted(edges, offsets)], pa.int32()), pa.array(ids))


def decode_ids(lists: pa.ListArray, path: str) -> pa.Array:
    """Texts that lists of ids stand for; null gives an empty text."""
    data, bounds = piece_bytes(path)
    lists = lists.fill_null([])
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    starts, counts = bounds[ids], bounds[ids + 1] - bounds[ids]
    if not counts.all():  # signs that no text is encoded to
        return pa.array(model(path).decode(lists.to_pylist()), pa.string())
    first = np.concatenate([[0], ends[:-1]])[np.diff(ends, prepend=0) > 0]
    put_before = first[data[starts[first]] == 0x20]
    starts[put_before] += 1  # the space that the model puts before a text
    counts[put_before] -= 1
    offsets = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])]
    texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets.astype(np.int32)),
                                        pa.py_buffer(data[ragged(starts, counts)]))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:  # single bytes that form no character: the model knows what to put there
        return pa.array(model(path).decode(lists.to_pylist()), pa.string())
    return texts


def piece_ids(text: Column | str, path: str) -> Column:
    """Ids of whole texts as an array column; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [encode_texts(part["text"], path)
                 for part in text_slices(iter([pa.record_batch([texts], ["text"])]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def piece_text(ids: Column | str, path: str) -> Column:
    """Text of id arrays; null has none and gives an empty text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        parts = [decode_ids(lists[i:i + DECODED_ROWS], path) for i in range(0, len(lists), DECODED_ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


def encode_documents(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every document: the id, ``n_pieces`` and ``pieces``.

    ``path`` is a model file that every executor can open.  Null texts count
    as empty; ids can be null or repeated.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    short = texts.where(~giant).select("id", piece_ids("text", path).alias("pieces"))
    rows = texts.where(giant).select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text")
    chunks = rows.mapInArrow(_cut, "id struct<row: long, id: long>, at int, text string").repartition("id", "at")
    joined = chunks.select("id", "at", piece_ids("text", path).alias("own")).groupBy("id") \
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("at", "own")))["own"]).alias("pieces"))
    return short.union(joined.select("id.id", "pieces")).select(F.col("id").alias(id_col), F.size("pieces").alias("n_pieces"), "pieces")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path) \
        .withColumn("decoded", piece_text("pieces", path))
