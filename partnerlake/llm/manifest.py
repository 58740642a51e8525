"""A Merkle tree over the rows of a dataset, and proofs that rows belong to it.

The rows of each group form a tree, and the roots of the groups form a tree above them, so one
digest stands for the whole dataset and each group has its own. A proof of a row is the digests
beside its path to the root: whoever knows the root can check a received row without any other.

Proofs are made for many rows at once. A part of neighbouring rows works out which nodes it can't
derive from its own rows, the least set for all its proofs together, and fetches each once. It
then derives the nodes that its rows share and writes out the proof of each row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored

WIDTH = 8           # nodes below a node
PART_ROWS = 4096    # neighbouring rows that are proved together
TOP = -1            # number of the tree over the roots of the groups
ROW_BITS = 33       # of a monotonically increasing id, which hold the row within its partition


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: of each field its length in bytes, a colon and its text, or - if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(digest: Column, before: Column, after: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(F.arrays_zip(before.alias("b"), after.alias("a")), digest,
                       lambda d, level: F.sha2(F.concat(level["b"], d, level["a"]), 256))


def numbered(table: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The stored table with each row's place in the order of some columns, from 0 without gaps.

    Rows are sorted by ranges, and each range starts after the rows of those before it, so no task
    sees more than its own range."""
    rows = stored(table.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    ranges = rows.groupBy(F.shiftright("__at", ROW_BITS).alias("__range")).agg(F.count("*").alias("__n"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = ranges.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    place = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (rows.join(F.broadcast(starts), F.shiftright("__at", ROW_BITS) == F.col("__range"))
            .select(*table.columns, place.alias(name)))


def grow(leaves: DataFrame, widest: int) -> DataFrame:
    """(tree, level, place, width, digest) of all nodes above and including the leaves of any number
    of trees. `width` is the number of nodes on the level, `widest` that of the largest tree's leaves."""
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest")
    nodes = level
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))  # at most WIDTH nodes
        level = stored(level.where("width > 1").groupBy("tree", (F.col("level") + 1).alias("level"),
                                                        F.expr(f"place div {WIDTH}").alias("place"),
                                                        F.expr(f"(width - 1) div {WIDTH} + 1").alias("width"))
                       .agg(F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256).alias("digest")),
                       "tree-level")
        nodes = nodes.union(level)
        widest = (widest - 1) // WIDTH + 1
    return nodes


def missing_nodes(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """The (level, place) of every node that proofs of these leaves need and that can't be derived
    from the leaves themselves."""
    known, level, missing = set(places), 0, []
    while width > 1:
        runs = {p // WIDTH for p in known}
        missing += [(level, p) for r in runs for p in range(r * WIDTH, min(r * WIDTH + WIDTH, width)) if p not in known]
        known, width, level = runs, (width - 1) // WIDTH + 1, level + 1
    return missing


def derive_levels(leaves: Mapping[int, str], fetched: Mapping[tuple[int, int], str], width: int) -> tuple[list, str]:
    """For each level the digests by run of all nodes beside the paths of some leaves, and the root."""
    levels, own = [], dict(leaves)
    while width > 1:
        runs = {r: [own.get(p) or fetched[len(levels), p] for p in range(r * WIDTH, min(r * WIDTH + WIDTH, width))]
                for r in {p // WIDTH for p in own}}
        own = {r: hashlib.sha256("".join(run).encode()).hexdigest() for r, run in runs.items()}
        levels.append(runs)
        width = (width - 1) // WIDTH + 1
    return levels, own[0]


def beside(levels: list, place: int) -> Iterable[tuple[str, str]]:
    """For each level the digests before and after a leaf's path."""
    for runs in levels:
        place, at = divmod(place, WIDTH)
        yield "".join(runs[place][:at]), "".join(runs[place][at + 1:])


@dataclass(frozen=True)
class Manifest:
    """The stored tree over a dataset."""

    rows: DataFrame    # position, tree, place, width, digest and the carried columns
    nodes: DataFrame   # tree, level, place, width, digest
    n_groups: int
    root: str | None   # of a dataset without rows: none

    @classmethod
    def build(cls, table: DataFrame, fields: Sequence[str], group: str, order: str,
              carried: Mapping[str, Column] | None = None) -> Manifest:
        """The tree over the digests of `fields`, with a tree for each value of a group column,
        null first. In a group, rows go by `order`, null first, and equal ones by their digest;
        repeated rows are leaves of their own. `carried` are columns that `prove` shall return."""
        key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        rows = stored(table.select(key.alias("__group"), F.col(order).alias("__order"), row_digest(*fields).alias("digest"),
                                   *(c.alias(f"carried_{name}") for name, c in (carried or {}).items())), "row-digests")
        rows = numbered(rows, ["__group", "__order", "digest"], "position")
        groups = stored(numbered(rows.groupBy("__group").agg(F.min("position").alias("__first"), F.count("*").alias("width")),
                                 ["__group"], "tree"), "row-groups")
        rows = stored(rows.join(groups, "__group").withColumn("place", F.col("position") - F.col("__first"))
                      .drop("__group", "__order", "__first"), "placed-rows")
        n_groups, widest = groups.agg(F.count("*"), F.max("width")).first()
        nodes = grow(rows, widest or 0)
        roots = nodes.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                                F.lit(n_groups).cast("long").alias("width"), "digest")
        top = grow(stored(roots, "group-roots"), n_groups)
        root = top.where("width = 1").first()
        return cls(rows, nodes.union(top), n_groups, root and root["digest"])

    def prove(self) -> DataFrame:
        """For each row its digest, its group's root, the carried columns and its proof: the joined
        digests before and after its path on each level, from the leaf to the root."""
        part, n_groups = F.expr(f"position div {PART_ROWS}").alias("part"), self.n_groups
        rows = self.rows.select(part, *self.rows.columns)
        carried = [c for c in rows.columns if c.startswith("carried_")]

        def needed(rows: pd.DataFrame) -> pd.DataFrame:
            trees = [(t, g["place"], g["width"].iloc[0]) for t, g in rows.groupby("tree")]
            trees.append((TOP, rows["tree"].unique(), n_groups))
            return pd.DataFrame([(rows["part"].iloc[0], tree, level, place) for tree, places, width in trees
                                 for level, place in missing_nodes(map(int, places), int(width))],
                                columns=["part", "tree", "level", "place"])

        def proofs(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
            nodes: dict[int, dict] = {}
            for tree, level, place, digest in fetched[["tree", "level", "place", "digest"]].itertuples(index=False):
                nodes.setdefault(tree, {})[level, place] = digest
            trees = {t: derive_levels(dict(zip(g["place"], g["digest"])), nodes.get(t, {}), int(g["width"].iloc[0]))
                     for t, g in rows.groupby("tree")}
            top, _ = derive_levels({t: root for t, (_, root) in trees.items()}, nodes.get(TOP, {}), n_groups)
            found = [[*zip(*beside(trees[t][0], p), *beside(top, t))] or [(), ()] for t, p in zip(rows["tree"], rows["place"])]
            return rows[["digest", *carried]].assign(group_root=[trees[t][1] for t in rows["tree"]],
                                                     before=[f[0] for f in found], after=[f[1] for f in found])

        places = rows.select("part", "tree", "place", "width").groupBy("part").applyInPandas(
            needed, "part long, tree long, level int, place long")
        fetched = places.join(self.nodes, ["tree", "level", "place"]).select("part", "tree", "level", "place", "digest")
        fields = ", ".join(["digest string", *(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carried),
                            "group_root string, before array<string>, after array<string>"])
        found = rows.groupBy("part").cogroup(fetched.groupBy("part")).applyInPandas(proofs, fields)
        return found.withColumnsRenamed({c: c.removeprefix("carried_") for c in carried})
