"""Connected components of a link table, by repeated re-linking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.session import ensure_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; component is its smallest node.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until every node hangs on its component's smallest. Tables stay as large as
    the links, and no round gathers a node's neighbours. Loops and nulls are ignored."""
    ensure_work_dir(links.sparkSession)
    edges = _tidy(links.select("a", "b").where("a <> b")).checkpoint()
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = _tidy(both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                                  F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = _tidy(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least)).checkpoint()
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free hash, which stay the same once nothing moves."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
