"""Join patterns of the dimensional model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich_with_rollups(parent: DataFrame, rollups: Sequence[DataFrame], key: str,
                        defaults: Mapping[str, object]) -> DataFrame:
    """Left-join pre-aggregated children on ``key``; missing counts and flags take
    ``defaults``, other rollup columns stay NULL. Aggregating before the join keeps the
    parent's grain (no fan-out)."""
    out = parent
    for r in rollups:
        out = out.join(r, on=key, how="left")
    return out.fillna(dict(defaults)) if defaults else out


def backfill_key(df: DataFrame, bridge: DataFrame, on: str, key: str,
                 bridge_key: str = "_bridge_key") -> DataFrame:
    """Left join to a bridge; ``key`` is the row's own value, else the bridge's.

    A row that matches several bridge pairs appears once per pair."""
    b = bridge.select(F.col(on), F.col(key).alias(bridge_key))
    joined = df.join(b, on=on, how="left")
    return joined.withColumn(key, F.coalesce(F.col(key), F.col(bridge_key))).drop(bridge_key)


def combine_summaries(*one_row_frames: DataFrame) -> DataFrame:
    """Side by side combination of one-row results."""
    out = one_row_frames[0]
    for other in one_row_frames[1:]:
        out = out.crossJoin(F.broadcast(other))
    return out


def union_preferring(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """All rows of ``a`` plus the rows of ``b`` whose key does not occur in ``a``."""
    return a.unionByName(b.join(a.select(key), on=key, how="left_anti"))


def first_at_or_after(starts: DataFrame, events: DataFrame, key: str, start: str, time: str) -> DataFrame:
    """Rows of ``starts`` with the first event of the same key at or after ``start``, in up to two rows
    each: one from the day of the start, one from the next day with events. Take the earlier.

    Only events of the very same day are paired with a start. For later days one row per key and day
    is enough, which names the first event of the next day, so a busy key adds few rows."""
    same_day = starts.join(events.withColumn("_day", F.to_date(time)).withColumnRenamed(key, "_key"),
                           (F.col(key) == F.col("_key")) & (F.to_date(start) == F.col("_day")) & (F.col(time) >= F.col(start)))
    daily = events.groupBy(F.col(key).alias("_key"), F.to_date(time).alias("_day")).agg(F.min(time).alias(time))
    before = Window.partitionBy("_key").orderBy("_day")
    daily = daily.withColumn("_since", F.lag("_day").over(before))  # a start from then on, but before _day, leads here
    day = F.to_date(start)
    later = starts.join(daily, (F.col(key) == F.col("_key")) & (day < F.col("_day"))
                        & (F.col("_since").isNull() | (day >= F.col("_since"))))
    return same_day.select(*starts.columns, time).union(later.select(*starts.columns, time))
