"""Removal of passages that several documents share word for word.

Every run of `window` words has a Rabin-Karp hash. A run that also starts in a document of
smaller id is a repeat, and overlapping repeats merge into the longest stretches to remove, so
each passage stays in one document. Spark deals the documents into parts of a few megabytes.
A part lists each of its distinct hashes once, with the first document that has it, so a passage
found everywhere costs one entry a part. The lists are dealt out again by hash and compared, and
each part learns which of its hashes an earlier document has elsewhere.

Hashes have 64 bits, and a second hash picks the place where they are compared. At ten trillion
words that leaves a few runs taken for repeats by chance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PART_BYTES = 4 << 20      # text in a part on average
COMPARE_BYTES = 16 << 20  # text whose hashes are compared in one place on average
KNOWN_WORDS = 500_000     # after which a part begins a new table of word hashes
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
SPANS = "array<struct<first: int, last: int>>"
PACKED = "part long, place long, hashes binary, firsts binary"


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def window_hashes(words: np.ndarray, window: int, base: int) -> np.ndarray:
    """The hash, modulo 2**64, of each run of `window` word hashes, in constant time a run."""
    factors = np.full(len(words) + 1, base, np.uint64)
    inverse = np.full(len(words) + 1, pow(base, -1, 1 << 64), np.uint64)
    factors[0] = inverse[0] = 1
    np.multiply.accumulate(factors, out=factors)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * inverse[:-1], dtype=np.uint64)])
    return (sums[window:] - sums[:-window]) * factors[:len(sums) - window]


class Part:
    """The documents of a part in order of their ids, with all their windows."""

    def __init__(self, docs: pa.Table, id_col: str, text_col: str, window: int, known: WordHashes):
        ids = docs[id_col].combine_chunks().cast(pa.int64()).fill_null(NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.docs, self.ids = docs.take(pa.array(order)), ids[order]
        # bytes are split at the six ASCII white-space characters alone
        self.words = [t.split() if t else [] for t in self.docs[text_col].cast(pa.binary()).to_pylist()]
        if len(known) > KNOWN_WORDS:
            known.clear()
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        n = int(self.ends[-1]) if len(self.ends) else 0
        self.hashed = np.fromiter((known[w] for words in self.words for w in words), np.uint64, n)
        doc = np.repeat(np.arange(len(self.words)), np.diff(self.ends, prepend=0))
        self.starts = np.flatnonzero(np.arange(n) + window <= self.ends[doc]) if n else np.zeros(0, np.int64)
        self.doc = doc[self.starts]
        self.hashes = self.hash(window, BASES[0])

    def hash(self, window: int, base: int) -> np.ndarray:
        """A hash of every window that lies within one document."""
        return window_hashes(self.hashed, window, base)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)


def _pack(groups: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The distinct groups, and for each the bytes of its hashes and first documents."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]]) if len(groups) else np.zeros(1)
    offsets = pa.py_buffer((cuts * 8).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(x[order]))])
              for x in (hashes, firsts)]
    return groups[cuts[:-1].astype(np.int64)], *packed


def _unpack(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, list[int]]:
    """All numbers of a column of packed bytes, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), [len(r) // 8 for r in rows]


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the words of repeated passages of `window` words or more.

    Words are separated by ASCII white space, and those that stay are joined by single spaces.
    Added columns, which replace existing ones of the same names: n_words (before), n_removed, and
    removed, the positions of the first and last word of each removed stretch. A null text has no
    words and becomes empty. Ids are whole numbers: documents of equal id remove nothing from each
    other, and those without an id come last."""
    added = ("n_words", "n_removed", "removed")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_parts, n_places = size // PART_BYTES + 1, size // COMPARE_BYTES + 1
    dealt = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(n_parts)).alias("__part"), *kept)
    known = WordHashes()

    def first_documents(key: tuple, table: pa.Table) -> pa.Table:
        part = Part(table, id_col, text_col, window, known)
        at = np.sort(np.unique(part.hashes, return_index=True)[1])
        places, *packed = _pack((part.hash(window, BASES[1])[at] % np.uint64(n_places)).astype(np.int64),
                                part.hashes[at], part.ids[part.doc[at]])
        return pa.table([np.full(len(places), key[0].as_py()), places, *packed], ["part", "place", "hashes", "firsts"])

    def earlier_elsewhere(key: tuple, table: pa.Table) -> pa.Table:
        hashes, sizes = _unpack(table["hashes"], np.uint64)
        firsts = _unpack(table["firsts"], np.int64)[0]
        order = np.lexsort((firsts, hashes))
        hashes, firsts, parts = hashes[order], firsts[order], np.repeat(table["part"].to_numpy(), sizes)[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        least = firsts[np.flatnonzero(new)[np.cumsum(new) - 1]]
        late = least < firsts
        parts, *packed = _pack(parts[late], hashes[late], least[late])
        return pa.table([parts, np.full(len(parts), key[0].as_py()), *packed], ["part", "place", "hashes", "firsts"])

    def without_repeats(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        part = Part(table, id_col, text_col, window, known)
        hashes, at, which = np.unique(part.hashes, return_index=True, return_inverse=True)
        firsts = part.ids[part.doc[at]]
        firsts[np.searchsorted(hashes, _unpack(earlier["hashes"], np.uint64)[0])] = _unpack(earlier["firsts"], np.int64)[0]
        repeats = part.starts[firsts[which] < part.ids[part.doc]]
        change = np.zeros(len(part.hashed) + 1, np.int64)
        change[repeats] += 1
        change[repeats + window] -= 1
        gone = np.cumsum(change[:-1]) > 0
        texts, spans = [], []
        for words, end in zip(part.words, part.ends):
            cut = gone[end - len(words):end]
            edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist() if cut.any() else []
            spans.append([{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])])
            stay = [0, *edges, len(words)]
            texts.append(b" ".join([w for a, b in zip(stay[::2], stay[1::2]) for w in words[a:b]]) if edges else b" ".join(words))
        new = {text_col: pa.array(texts, pa.binary()).cast(pa.string()),
               "n_words": pa.array([len(w) for w in part.words], pa.int64()),
               "n_removed": pa.array([sum(s["last"] - s["first"] + 1 for s in x) for x in spans], pa.int64()),
               "removed": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))}
        return pa.table([new[c] if c in new else part.docs[c] for c in schema.names], schema.names)

    fields = [StructField(f.name, StringType()) if f.name == text_col else f for f in dealt.schema.fields[1:]]
    spans_type = docs.sparkSession.createDataFrame([], f"removed {SPANS}").schema["removed"]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), spans_type])
    firsts = dealt.groupBy("__part").applyInArrow(first_documents, PACKED)
    earlier = firsts.groupBy("place").applyInArrow(earlier_elsewhere, PACKED)
    return dealt.groupBy("__part").cogroup(earlier.groupBy("part")).applyInArrow(without_repeats, schema)
