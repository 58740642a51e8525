"""Ranked full-text search of a whole corpus for many items at once.

The search runs in reverse: the items are indexed, not the corpus. Each task gets an inverted
index from terms to items, streams the term counts of its documents through it, and keeps for each
item a heap of the best documents so far. The heaps of all tasks are then merged. Items are taken
in blocks of bounded size, so the index that is broadcast never grows with the data.

Scores are integers and equal on every machine. A term weighs more the fewer documents have it;
further occurrences add less and less, and less in long documents."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored

BLOCK_BYTES = 8 << 20    # text of the items that are searched in one pass over the corpus
SCORES = 1 << 20         # scores that a task holds at a time
SLICE = 256              # documents whose terms are counted at a time
NO_ID = np.iinfo(np.int64).max  # documents without an id rank last among equals

#: ASCII letters and digits, letters in lower case, and all bytes of other characters make terms.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(FOLDED).split() if text else []


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of a block of items: the items that hold term t are
    items[starts[t]:starts[t + 1]]."""

    ids: list          # of the items, as given
    numbers: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple]) -> ItemIndex:
        """Index (id, UTF-8 text) rows; repeated rows stay separate items."""
        holders: dict[bytes, list[int]] = {}
        for item, (_, text) in enumerate(rows):
            for term in dict.fromkeys(terms(text)):
                holders.setdefault(term, []).append(item)
        starts = np.cumsum([0, *map(len, holders.values())])
        return cls([r[0] for r in rows], {t: i for i, t in enumerate(holders)}, starts,
                   np.array([i for held in holders.values() for i in held], np.int64))


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """Indexes of blocks of items, each of a bounded size or a single item."""
    rows, size = [], 0
    for row in items.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        if rows and size + len(row[1] or b"") > BLOCK_BYTES:
            yield ItemIndex.build(rows)
            rows, size = [], 0
        rows.append((row[0], row[1] and bytes(row[1])))
        size += len(row[1] or b"") + 100
    if rows:
        yield ItemIndex.build(rows)


def count_terms(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(doc, n_terms, terms, counts): the number of all terms of each document, and how often it
    has each term of a numbered vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for part in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            lengths, sizes, found = [], [0], Counter()
            flat_terms, flat_counts = [], []
            for text in part.column(1).to_pylist():
                words = terms(text)
                found = Counter(map(number, words))
                found.pop(None, None)
                flat_terms += found.keys()
                flat_counts += found.values()
                lengths.append(len(words))
                sizes.append(len(flat_terms))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(flat_terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(flat_counts, pa.int64()))],
                ["doc", "n_terms", "terms", "counts"])
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary"))
    return rows.mapInArrow(run, "doc long, n_terms long, terms array<int>, counts array<long>")


def _best(counted: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """(item, doc, score): for each task and item the k best documents, from stored term counts."""
    n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = np.zeros(len(index.numbers), np.int64)  # of each term of the block, in all documents
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = counted.sparkSession.sparkContext.broadcast((index.starts, index.items, weights))
    n_items = len(index.ids)
    step = max(1, SCORES // n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, weight = shared.value
        heaps: list[list] = [[] for _ in range(n_items)]
        least = np.ones(n_items, np.int64)  # score from which on a document enters the heap
        for part in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            doc = part.column(0).fill_null(NO_ID).to_numpy()
            ends = part.column(2).offsets.to_numpy()
            term, count = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
            row = np.repeat(np.arange(len(doc)), np.diff(ends))
            length = 10 + 90 * part.column(1).to_numpy() * n_docs // max(n_all, 1)
            adds = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
            held = starts[term + 1] - starts[term]   # one entry for each term and each item with it
            entry = np.arange(held.sum()) + np.repeat(starts[term] - np.cumsum(held) + held, held)
            scores = np.zeros((len(doc), n_items), np.int64)
            np.add.at(scores.reshape(-1), np.repeat(row * n_items, held) + items[entry], np.repeat(adds, held))
            for r, item in zip(*np.nonzero(scores >= least)):
                heap, new = heaps[item], (int(scores[r, item]), -int(doc[r]))
                if len(heap) < k:
                    heapq.heappush(heap, new)
                elif new > heap[0]:
                    heapq.heapreplace(heap, new)
                if len(heap) == k:
                    least[item] = heap[0][0]
        found = [(item, None if doc == -NO_ID else -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc", "score"), f)) for f in found], pa.schema(
            [("item", pa.int32()), ("doc", pa.int64()), ("score", pa.int64())]))
    return counted.mapInArrow(run, "item int, doc long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """(item, rank, doc, score): the k documents with the highest scores above 0 for each item, all
    of them if there are fewer; of equal scores the smaller document id ranks higher.

    Null and empty texts have no terms: such documents are never found, such items find nothing.
    Each row of `items` is searched for itself, also if ids repeat or are missing. Documents need
    whole numbers as ids; one without an id ranks after all others of its score."""
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType.simpleString()
    result = spark.createDataFrame([], f"item {kind}, rank int, doc long, score long")
    for index in _blocks(items, item_col, text_col):
        counted = stored(count_terms(docs, index.numbers, id_col, text_col), "term-counts")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        best = _best(counted, index, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(index.ids)), f"item int, id {kind}")
        result = result.union(best.join(F.broadcast(names), "item").select("id", "rank", "doc", "score"))
    return result
