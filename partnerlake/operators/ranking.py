"""Newest or oldest row per key.

``row_number() == 1`` over a key window is planned by Spark as a partial top-1 limit
before the shuffle and a final one after it, so every map task first reduces its rows to
one per key. A key that holds a third of the feed therefore ships only one row per map
task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def state_order() -> list[Column]:
    """Newest state first: event time (a missing time counts as newest, as in a
    descending warehouse sort), then the higher broker offset, partition and event id."""
    return [
        F.col("event_ts").desc_nulls_first(),
        F.col("kafka_offset").desc_nulls_first(),
        F.col("kafka_partition").desc_nulls_first(),
        F.col("event_id").desc_nulls_first(),
    ]


def delivery_order() -> list[Column]:
    """Winning delivery of one event: the highest offset (missing counts highest), then
    the highest partition, then the latest load."""
    return [
        F.col("kafka_offset").desc_nulls_first(),
        F.col("kafka_partition").desc_nulls_first(),
        F.col("loaded_at").desc_nulls_first(),
    ]


def latest_by_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                  rank_col: str = "_rank") -> DataFrame:
    """One row per key: the first row in ``order``. NULL keys form one group."""
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == 1).drop(rank_col))


def earliest_by_key(df: DataFrame, keys: Sequence[str | Column], time_col: str,
                    tie_breaks: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the oldest by ``time_col`` (NULL last), then ``tie_breaks``."""
    return latest_by_key(df, keys, [F.col(time_col).asc_nulls_last(), *tie_breaks])


def dedup_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; the delivery with the highest offset wins.

    ``dropDuplicates`` cannot choose the winner, so this ranks deliveries instead.
    """
    return latest_by_key(df, [key], delivery_order())


KNOWN_FROM, KNOWN_UNTIL = "_known_from", "_known_until"


def known_over(df: DataFrame, times: Sequence[Column], loaded: str = "loaded_at") -> DataFrame:
    """Rows loaded before the last of some ascending times, each with the first time that knows it."""
    first = F.coalesce(*(F.when(F.col(loaded) < t, t) for t in times))
    return (df.withColumn(KNOWN_FROM, first).filter(F.col(KNOWN_FROM).isNotNull())
            .withColumn(KNOWN_UNTIL, F.lit(None).cast("timestamp_ntz")))


def latest_over(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``latest_by_key`` for all times of ``known_over`` at once: the rows that are first in ``order``
    at some time, and the span of times for which they are.

    One row per key and span is left before whole keys are compared, so a frequent key stays small.
    If rows of ``df`` cease to be known, a key can have several rows at a time, the first among them."""
    spans = latest_by_key(df, [*keys, KNOWN_FROM, KNOWN_UNTIL], order)
    better = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.min(F.when(F.col(KNOWN_UNTIL).isNull(), F.col(KNOWN_FROM))).over(better)
    return (spans.withColumn("_beaten", beaten).withColumn(KNOWN_UNTIL, F.least(KNOWN_UNTIL, "_beaten")).drop("_beaten")
            .filter(F.col(KNOWN_UNTIL).isNull() | (F.col(KNOWN_FROM) < F.col(KNOWN_UNTIL))))


def known_at(df: DataFrame, time: Column) -> DataFrame:
    """The rows of ``known_over`` or ``latest_over`` at one of their times."""
    return df.filter((F.col(KNOWN_FROM) <= time) & (F.col(KNOWN_UNTIL).isNull() | (F.col(KNOWN_UNTIL) > time))).drop(
        KNOWN_FROM, KNOWN_UNTIL)
