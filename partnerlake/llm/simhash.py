"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has eight bytes. Two that differ in at most k bits differ in at most k bytes,
so they share at least 8 - k bytes at their own positions. An inverted index over positional
bytes finds the pairs that may reach this count; the shared bytes of each pair are tallied,
pairs below the count go, and the differing bits of the rest are counted.

A list for one positional byte would hold a 256th of all documents, and its pairs grow with
the square of that. The bytes are therefore dealt into k + 2 groups: two of them always
agree as a whole, and lists are kept for each pair of groups."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from partnerlake.operators.components import connected_components
from partnerlake.session import ensure_work_dir

HASH_SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z, words are parted by ASCII white space, and repeated shingles count
    again. A text of fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long."""
    @F.pandas_udf(LongType())
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return run(text)


def _lists(max_bits: int) -> list[int]:
    """Bit masks of the positional bytes that make up each kind of posting list."""
    groups = [g for g in np.array_split(range(8), max_bits + 2)]
    masks = []
    for a, b in combinations(groups, 2):
        mask = sum(0xFF << (8 * int(p)) for p in (*a, *b))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes agree."""
    differ = a.bitwiseXOR(b)
    return sum(((F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(255))) == 0).cast("int")
               for i in range(8))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, max_list: int = 256) -> DataFrame:
    """Links (a, b) that connect all fingerprints `fp` at most `max_bits` (1 or 2) apart.

    `prints` holds each fingerprint once. Posting lists of up to `max_list` members are
    paired. In a longer list (many near copies) pairs would grow with the square of its
    length; there every member is listed under itself and its 64 one-bit neighbours
    instead. Two fingerprints are at most two bits apart exactly if they share such a
    listing, which has at most 65 members, so linking each to the smallest connects the same
    fingerprints."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    ensure_work_dir(prints.sparkSession)
    index = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(_lists(max_bits))))).alias("at")).select("fp", "at.*")
    lengths = index.groupBy("kind", "bytes").count().where("count > 1")
    listed = index.join(lengths, ["kind", "bytes"]).checkpoint()

    short = listed.where(F.col("count") <= max_list)
    a, b = F.col("a"), F.col("b")
    pairs = (short.select("kind", "bytes", F.col("fp").alias("a"))
             .join(short.select("kind", "bytes", F.col("fp").alias("b")), ["kind", "bytes"])
             .where(a < b)
             .where(_shared_bytes(a, b) >= 8 - max_bits)
             .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits)
             .select("a", "b"))

    near = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    balls = (listed.where(F.col("count") > max_list).select("fp").distinct()
             .select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(n) for n in near))).alias("at"))
             .groupBy("at").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1))
    if max_bits == 2:
        linked = balls.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    else:
        linked = (balls.where(F.array_contains("members", F.col("at")))
                  .select(F.explode("members").alias("a"), F.col("at").alias("b")))
    return pairs.union(linked.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, its fingerprint (hex) and component_id, the smallest id
    that it reaches over links between fingerprints at most `max_bits` apart.

    Equal fingerprints are reduced to one before the search, so copies never pair up. Null
    and empty texts have fingerprint 0 and are linked like others. A null id gets the
    smallest id of its group, null if there is none; repeated rows each return a row. An
    empty table gives an empty result."""
    ensure_work_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words)
                         .alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(similar_fingerprints(first.select("fp"), max_bits))
    placed = (first.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("fp", "component_id")
    return prints.join(placed, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that a near duplicate of smaller id stands for.

    Columns stay as they are. Rows with a null id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    losers = found.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    return docs.join(losers, id_col, "left_anti").select(*docs.columns)
