"""Words of whole texts as hashes, computed on Arrow's byte buffers with numpy.

A word is a run of bytes other than the six ASCII white-space characters, so
in UTF-8 it is the run ``[^\\x20\\x09-\\x0D]+`` of the text.  Hashes are 64 bits
wide and depend only on the word, never on the process or the batch: a
polynomial over the bytes, taken from running sums so that one numpy pass
serves every word of a batch, then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the running sums take eight bytes for each.
SLICE_BYTES = 1 << 20
# Odd multipliers of the byte polynomial and of the word polynomial.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table grows with the longest batch seen."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def window_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each range ``values[start:end]``, the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start+1, ..`` of the given lengths, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum()), dtype=np.int64) + np.repeat(starts - before, counts)


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, value) pair once, by row."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each; null counts as empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


@dataclass
class Words:
    """Words of a batch: document d has bytes ``offsets[d]:offsets[d+1]`` and words ``bounds[d]:bounds[d+1]``."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """The bytes from word ``first`` up to and with word ``last``, white space between them included."""
        return self.data[self.starts[first]:self.ends[last]].tobytes()

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of n words inside a document, bounds by document and each run's first word."""
        counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        starts = ragged(self.bounds[:-1], counts)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return mix(window_sums(self.hashes, starts, starts + n, WORD_BASE)), bounds, starts


def words(texts: pa.Array, fold: bool = False, prefix: int | None = None) -> Words:
    """Find and hash the words of every text.

    ``fold`` takes A-Z as a-z; ``prefix`` hashes only a word's first bytes.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]  # texts lie next to each other without a gap
    starts[filled] = inside[1:-1][filled]
    ends[filled[1:] - 1] = inside[1:-1][filled[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    found = Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, np.zeros(0, np.uint64))
    found.hashes = found_hashes(found, fold, prefix)
    return found


def found_hashes(found: Words, fold: bool = False, prefix: int | None = None) -> np.ndarray:
    """Hashes of words already found, whole or of their first ``prefix`` bytes."""
    ends = found.ends if prefix is None else np.minimum(found.ends, found.starts + prefix)
    return mix(window_sums((_FOLDED if fold else _EXACT)[found.data], found.starts, ends, BYTE_BASE))


def by_text(texts: pa.Array, values) -> pa.Array:
    """Apply ``values`` (texts to a numpy array with one value each) slice by slice."""
    parts = [values(part["text"]) for part in text_slices(iter([pa.record_batch([texts], ["text"])]), "text")]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0))


class KnownIds:
    """Token ids of stretches of text, each distinct stretch encoded once.

    ``encode`` gives the ids of each of a list of stretches: how many every one
    has, and all of them one after the other.  What is held is dropped when it
    grows past MOST_IDS, so memory stays bounded on any number of documents.
    """

    MOST_IDS = 4_000_000

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def look_up(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the text between each two edges, and how many come before every edge."""
        if len(edges) < 2:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        coded = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)),
                                            pa.py_buffer(data)).dictionary_encode()
        if len(self.ids) > self.MOST_IDS:
            self.forget()
        seen = coded.dictionary.to_pylist()
        if new := [x for x in seen if x not in self.places]:
            counts, ids = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.fromiter(map(self.places.__getitem__, seen), np.int64, len(seen))
        starts, which = self.bounds[at], coded.indices.to_numpy()
        counts = (self.bounds[at + 1] - starts)[which]
        return self.ids[ragged(starts[which], counts)], np.concatenate([[0], np.cumsum(counts)])
