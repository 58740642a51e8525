"""State "as of" each day of a range, computed in one pass.

A daily snapshot asks: for every day D, which row of each key wins among the rows loaded
up to D? Recomputing the winner for each day would scan the whole history once per day.
Instead the rows are reduced to one winner per key and load day (a map-side combined
aggregate, so a hot key is reduced before the shuffle), and a running maximum over the
few load days of each key carries the winner forward to every day of the range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first_key(cols: Sequence[str]) -> Column:
    """A struct whose maximum is the newest row when sorting the columns descending with
    NULLs first: a NULL value outranks every value of its column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return F.struct(*parts)


def clamp_day(day: Column, first_day: date) -> Column:
    """Load days before the range count as its first day: the first run sees them all."""
    return F.when(day < F.lit(first_day), F.lit(first_day)).otherwise(day)


def winners_by_load_day(rows: DataFrame, keys: Sequence[str], rank: Column, values: Sequence[str],
                        load_day: Column, first_day: date, last_day: date) -> DataFrame:
    """Running winner per key on each of its load days within the range.

    Returns keys, ``load_day`` and the winning ``values`` among all rows loaded on or
    before that day."""
    r = rows.select(*keys, clamp_day(load_day, first_day).alias("load_day"),
                    F.struct(rank.alias("k"), F.struct(*values).alias("v")).alias("_cand"))
    per_day = r.filter(F.col("load_day") <= F.lit(last_day)).groupBy(*keys, "load_day").agg(
        F.max("_cand").alias("_best"))
    w = Window.partitionBy(*keys).orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(*keys, "load_day", F.max("_best").over(w).alias("_run"))
    return running.select(*keys, "load_day", *[F.col(f"_run.v.{v}").alias(v) for v in values])
