"""Contiguous shards of nearly equal size that never part equal texts.

Equal texts form atomic groups, ordered by a hash. The smallest capacity with which the
ordered groups fit into the wanted number of shards is found by binary search, where each
trial fills shards greedily; then the order is cut. Neighbouring groups are first summed to at
most `UNITS` sizes, so the search takes the same memory and time for any input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNITS = 8192   # runs of neighbouring groups, placed as a whole
CELL_ROWS = 1_000_000  # rows that are numbered together; units with more are parted into cells


def shards_needed(sizes: list[int], capacity: int) -> int:
    """How many shards hold the sizes in their order if each is filled up to the capacity."""
    shards, load = 1, 0
    for size in sizes:
        if load + size > capacity:
            shards, load = shards + 1, 0
        load += size
    return shards


def least_capacity(sizes: list[int], n_shards: int) -> int:
    """The smallest capacity with which the sizes fit, in order, into `n_shards` shards."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sizes, middle) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], n_shards: int) -> list[int]:
    """The indexes at which shards after the first begin; no shard exceeds the least capacity.

    Filling every shard up to the capacity would leave the last ones short or empty. A shard
    therefore ends earlier, once it has its fair share of what was left when it began, but
    never so early that the rest would not fit into the remaining shards."""
    capacity = least_capacity(sizes, n_shards)
    earliest, load = [], 0  # of the last cut first: filled from the end
    for at in range(len(sizes) - 1, -1, -1):
        if load + sizes[at] > capacity:
            earliest.append(at + 1)
            load = 0
        load += sizes[at]
    earliest += [0] * (n_shards - 1 - len(earliest))

    cuts, load, left = [], 0, sum(sizes)
    fair = left / n_shards
    for at, size in enumerate(sizes):
        cuts_left = n_shards - 1 - len(cuts)
        if load and cuts_left and (load + size > capacity or (
                at >= earliest[cuts_left - 1] and load + size / 2 > fair)):
            cuts.append(at)
            left, load = left - load, 0
            fair = left / cuts_left
        load += size
    return cuts


def shard_by_size(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document.

    size is the text's UTF-8 bytes plus 1, slot numbers a shard's rows from 0 without gaps.
    Null texts count as empty; repeated rows and null ids each get a slot of their own. Only
    the sizes and row counts of at most `UNITS` units come to the caller's process."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    h = F.xxhash64(text)
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(h, F.lit(UNITS)).cast("int").alias("unit"))
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("unit").collect()
    cuts = [units[at]["unit"] for at in cut_points([u["size"] for u in units], n_shards)]
    shard = sum(((F.col("unit") >= cut).cast("int") for cut in cuts), F.lit(0))

    # the number of cells of each unit, as one constant array
    parts = {u["unit"]: u["n"] // CELL_ROWS + 1 for u in units}
    n_cells = F.split(F.lit(",".join(str(parts.get(unit, 1)) for unit in range(UNITS))), ",").cast("array<int>")
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.get(n_cells, F.col("unit"))).cast("int"))

    cells = rows.groupBy("unit", "cell").agg(F.count("*").alias("n")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("unit", "cell").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = cells.select("unit", "cell", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("id", "size", "text_crc32"))
    return (rows.withColumn("place", within)
            .join(F.broadcast(cells), ["unit", "cell"])  # short rows: one a unit and one a million documents
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot")))
