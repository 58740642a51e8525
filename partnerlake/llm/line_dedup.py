"""Removal of lines that many documents share, kept reversible by exact reference counts.

A table of reference counts holds, for each distinct line, how many documents contain it.
Lines that reach the limit are also put into cuckoo filters, one small filter for each shard
of the hash range. Almost every line of a corpus is rare, and the filters say so from about
two bytes a common line; only lines that pass them are looked up in the exact counts. Adding
or removing documents changes the counts and inserts into or deletes from the filters, so an
index after a deletion equals one built without the deleted documents."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKETS, SLOTS = 128, 4   # of a filter: room for 512 lines
SHARD_LINES = 256         # common lines a filter holds on average, so that it never fills up
MAX_KICKS = 200


def line_key(line: str) -> bytes | None:
    """16-byte digest of a line without outer white space and with A-Z as a-z; None if empty."""
    kept = line.strip(WHITE_SPACE).encode("utf-8", "replace").lower()
    return hashlib.blake2b(kept, digest_size=16).digest() if kept else None


def line_keys(text: Column) -> Column:
    """The distinct line keys of each text."""
    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in (t or "").split("\n") if (k := line_key(line))})
                          for t in texts], dtype=object)
    return keys(text)


def without_lines(text: Column, drop: Column) -> Column:
    """Each text without the lines whose keys are listed, and its numbers of lines."""
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            gone = set() if drop is None else {bytes(k) for k in drop}
            kept = [x for x in lines if line_key(x) not in gone] if gone else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
    return rest(text, drop)


def count_references(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, n_docs): in how many documents each distinct line occurs. Blank lines have none."""
    return (docs.select(F.explode(line_keys(F.col(text_col))).alias("key"))
            .groupBy("key").agg(F.count("*").alias("n_docs")))


def _place(key: Column, n_shards: int) -> list[Column]:
    """Shard and 64-bit hash of a line key."""
    h = F.xxhash64(key)
    return [F.pmod(F.shiftright(h, 32), F.lit(n_shards)).cast("int").alias("shard"), h.alias("hash")]


def _tag(h: int) -> tuple[int, int, int]:
    """What a filter stores for a hash, and the two buckets that may hold it."""
    tag, first = max(1, h & 0x7FFF), (h >> 16) & (BUCKETS - 1)
    return tag, first, first ^ ((tag * 0x5BD1) & (BUCKETS - 1))


def revise_filter(slots: list[int], spare: list[int], added, removed) -> tuple[list[int], list[int]]:
    """A cuckoo filter after deletions and insertions of 64-bit hashes. A hash for which no
    slot can be freed goes to the exact list `spare`, so nothing is lost in a full filter."""
    slots, spare = list(slots) or [0] * (BUCKETS * SLOTS), list(spare)
    for h in map(int, removed):
        if h in spare:
            spare.remove(h)
            continue
        tag, *buckets = _tag(h)
        at = next((i for b in buckets for i in range(b * SLOTS, b * SLOTS + SLOTS)
                   if slots[i] == tag), None)
        if at is not None:
            slots[at] = 0
    for h in map(int, added):
        tag, bucket, other = _tag(h)
        free = next((i for b in (bucket, other) for i in range(b * SLOTS, b * SLOTS + SLOTS)
                     if not slots[i]), None)
        moves = []
        while free is None and len(moves) < MAX_KICKS:
            at = bucket * SLOTS + len(moves) % SLOTS
            moves.append((at, slots[at]))
            slots[at], tag = tag, slots[at]
            bucket ^= (tag * 0x5BD1) & (BUCKETS - 1)
            free = next((i for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS)
                         if not slots[i]), None)
        if free is not None:
            slots[free] = tag
        else:
            for at, old in reversed(moves):
                slots[at] = old
            spare.append(h)
    return slots, spare


def _revised(*columns: str) -> Column:
    """`revise_filter` of the columns slots, spare, added and removed."""
    @F.pandas_udf("slots array<smallint>, spare array<bigint>")
    def revised(slots: pd.Series, spare: pd.Series, added: pd.Series, removed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([revise_filter(*(() if x is None else x for x in row))
                             for row in zip(slots, spare, added, removed)], columns=["slots", "spare"])
    return revised(*columns)


def _may_hold(h: Column) -> Column:
    """Whether the joined filter may hold a hash: never false for one that it holds."""
    tag = F.greatest(F.lit(1), h.bitwiseAND(F.lit(0x7FFF))).cast("int")
    first = F.shiftright(h, 16).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    other = first.bitwiseXOR((tag * 0x5BD1).bitwiseAND(F.lit(BUCKETS - 1)))
    found = F.array_contains("spare", h)
    for bucket in (first, other):
        for slot in range(SLOTS):
            found = found | (F.get("slots", bucket * SLOTS + slot) == tag)
    return found


@dataclass(frozen=True)
class LineIndex:
    """Reference counts of lines and the filters over those in at least `min_docs` documents."""

    references: DataFrame   # key, n_docs
    filters: DataFrame      # shard, slots, spare
    n_shards: int
    min_docs: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int, text_col: str = "text") -> LineIndex:
        """Index all documents; the tables are stored in the shared work folder."""
        references = stored(count_references(docs, text_col), "line-references")
        common = references.where(F.col("n_docs") >= min_docs)
        n_shards = common.count() // SHARD_LINES + 1
        return cls(references, _new_filters(common, n_shards), n_shards, min_docs)

    def update(self, added: DataFrame | None = None, removed: DataFrame | None = None,
               text_col: str = "text") -> LineIndex:
        """The index after documents came or went. Counts of removed documents are taken off,
        lines without a document leave, and the filters follow those that crossed the limit. Once
        there are over twice as many common lines as the filters are meant for, or under half, all
        are dealt to a fitting number of new filters."""
        changes = [count_references(docs, text_col).select("key", (F.col("n_docs") * sign).alias("change"))
                   for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
        if not changes:
            return self
        both = self.references.select("key", F.col("n_docs").alias("before"), F.lit(0).alias("change"))
        for change in changes:
            both = both.union(change.select("key", F.lit(0), "change"))
        moved = stored(both.groupBy("key").agg(F.sum("before").alias("before"),
                                                (F.sum("before") + F.sum("change")).alias("n_docs")),
                        "line-references")
        was, now = F.col("before") >= self.min_docs, F.col("n_docs") >= self.min_docs
        index = replace(self, references=moved.where("n_docs > 0").select("key", "n_docs"))
        n_shards = moved.where(now).count() // SHARD_LINES + 1
        if not self.n_shards / 2 <= n_shards <= 2 * self.n_shards:
            return replace(index, filters=_new_filters(moved.where(now), n_shards), n_shards=n_shards)
        filters = _change(self.filters, moved.where(~was & now), moved.where(was & ~now), self.n_shards)
        return replace(index, filters=stored(filters, "line-filters"))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """`docs` with `text_col` rid of all lines found in at least `min_docs` documents, and
        the added columns n_lines (before) and n_dropped. A null text counts as one empty line.

        The lines to drop come back by a hash of id and text. Null or repeated ids don't matter,
        as a line is dropped everywhere or nowhere; the id only keeps copies of a text apart."""
        text, of = F.col(text_col), F.xxhash64(id_col, text_col)
        lines = (docs.select(of.alias("of"), F.explode(line_keys(text)).alias("key"))
                 .select("of", "key", *_place(F.col("key"), self.n_shards)))
        passed = (lines.join(self.filters, "shard").where(_may_hold(F.col("hash")))
                  .select("of", "key").distinct())
        common = self.references.where(F.col("n_docs") >= self.min_docs).select("key")
        drops = (passed.join(common, "key").groupBy(F.col("of").alias("__of"))
                 .agg(F.collect_set("key").alias("__drop")))
        found = docs.join(drops, of == F.col("__of"), "left")
        rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
        return (found.select(*rest, without_lines(text, F.col("__drop")).alias("__new"))
                .select(*rest, F.col("__new.text").alias(text_col), "__new.n_lines", "__new.n_dropped"))


def _new_filters(common: DataFrame, n_shards: int) -> DataFrame:
    """Stored filters that hold the keys of `common`."""
    none = common.sparkSession.createDataFrame([], "shard int, slots array<smallint>, spare array<bigint>")
    return stored(_change(none, common, common.limit(0), n_shards), "line-filters")


def _change(filters: DataFrame, added: DataFrame, removed: DataFrame, n_shards: int) -> DataFrame:
    """The filters with the keys of `added` inserted and those of `removed` deleted."""
    moves = added.select(*_place(F.col("key"), n_shards), F.lit(True).alias("new")).union(
        removed.select(*_place(F.col("key"), n_shards), F.lit(False)))
    moves = moves.groupBy("shard").agg(
        F.collect_list(F.when(F.col("new"), F.col("hash"))).alias("added"),
        F.collect_list(F.when(~F.col("new"), F.col("hash"))).alias("removed"))
    return (filters.join(moves, "shard", "full")
            .select("shard", _revised("slots", "spare", "added", "removed").alias("f"))
            .select("shard", "f.*"))

