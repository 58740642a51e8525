"""Previous and next values along a key's ordered rows, bounded per task.

``lag`` and ``lead`` over a window partitioned by key send all rows of a key to one task,
and adaptive execution cannot split a window. Here the window is partitioned by key and
bucket, so one task holds at most one key's rows of one bucket. The value that crosses a
bucket boundary comes from a small table with one row per key and bucket, whose own window
holds one row per bucket of a key. ``cut_into_ranges`` makes buckets of nearly equal size,
however the rows are spread over keys and time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.session import ensure_work_dir


def cut_into_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "_range") -> DataFrame:
    """Sort the rows by key and order into ranges of nearly equal size and number these in
    ``out``: a bucket for ``shift_within_buckets``. A key with a third of all rows spreads over a
    third of the ranges, even if all its rows are of one minute.

    The cuts come from a sample, so the table is checkpointed: every later step and every
    repeated task must see the same ones."""
    ensure_work_dir(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn(out, F.spark_partition_id()).checkpoint()


def shift_within_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         bucket: str, out: str, direction: int = -1) -> DataFrame:
    """Add ``out``: the ``value`` of the previous (``direction=-1``) or next (``+1``) row of
    the same key in ``order`` (ascending, NULLs first), crossing bucket boundaries.

    ``bucket`` must be non-decreasing along ``order`` within a key (see ``cut_into_ranges``). Also adds ``out + '_exists'``: whether such a row exists."""
    keys = list(keys)
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys, bucket).orderBy(*(asc if direction < 0 else desc))
    local = df.select("*", F.lag(value).over(w).alias("_local"), F.row_number().over(w).alias("_pos"))
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if direction < 0 else F.min_by
    edges = df.groupBy(*keys, bucket).agg(pick(F.col(value), rank).alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(F.col(bucket).asc() if direction < 0 else F.col(bucket).desc())
    carry = edges.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(bucket).alias("_b"),
                         F.lag("_edge").over(wb).alias("_carry"),
                         (F.row_number().over(wb) > 1).alias("_has_carry"))
    cond = None
    for k in keys:
        part = local[k].eqNullSafe(carry[f"_k_{k}"])
        cond = part if cond is None else cond & part
    cond = cond & (local[bucket] == carry["_b"])
    joined = local.join(carry, cond, "left")
    first_in_bucket = F.col("_pos") == 1
    result = joined.select(
        *df.columns,
        F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_local")).alias(out),
        (~first_in_bucket | F.coalesce(F.col("_has_carry"), F.lit(False))).alias(f"{out}_exists"),
    )
    return result
