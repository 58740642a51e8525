"""Data-quality checks. Each returns the offending rows; an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_columns(df: DataFrame, model: str, unique: Sequence[str] = (), not_null: Sequence[str] = (),
                  accepted: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Failures of column tests on one table, from one scan and one aggregation.

    unique: each non-NULL value seen more than once, with its rows. not_null: the number of
    NULLs, when there are any. accepted: each non-NULL value outside the list of its column
    (exact text), with its rows."""
    accepted = accepted or {}
    columns = dict.fromkeys([*unique, *not_null, *accepted])
    counts = (df.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))).alias("cell"))
        .groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("failures")))

    name, value = F.col("column_name"), F.col("value")
    outside = [(name == c) & ~value.isin(list(allowed)) for c, allowed in accepted.items()]
    failed = F.array(
        F.when(name.isin(list(unique)) & value.isNotNull() & (F.col("failures") > 1), "unique"),
        F.when(name.isin(list(not_null)) & value.isNull(), "not_null"),
        F.when(value.isNotNull() & reduce(Column.__or__, outside, F.lit(False)), "accepted_values"))
    return (counts.select(F.lit(model).alias("model"), "column_name", F.explode(F.array_compact(failed)).alias("test"),
                          "value", "failures"))


def check_freshness(df: DataFrame, ts: str, as_of: Column, limit_hours: int = 6) -> DataFrame:
    """One row when the newest ``ts`` is NULL or older than the limit at ``as_of``."""
    newest = df.agg(F.max(ts).alias("newest_loaded_at"))
    stale = F.col("newest_loaded_at").isNull() | (
        F.col("newest_loaded_at") < F.timestamp_add("HOUR", F.lit(-limit_hours), as_of))
    return newest.filter(stale).select(
        "newest_loaded_at", F.timestamp_diff("SECOND", F.col("newest_loaded_at"), as_of).alias("lag_seconds"))


def check_count_match(pairs: Sequence[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """Pairs of staging and dimension tables whose row counts differ."""
    out = None
    for s_name, s_df, d_name, d_df in pairs:
        s = s_df.agg(F.count(F.lit(1)).alias("staging_rows"))
        dd = d_df.agg(F.count(F.lit(1)).alias("dimension_rows"))
        row = s.crossJoin(dd).select(
            F.lit(s_name).alias("staging_model"), F.lit(d_name).alias("dimension_model"),
            "staging_rows", "dimension_rows",
            (F.col("dimension_rows") - F.col("staging_rows")).alias("difference"))
        out = row if out is None else out.unionByName(row)
    return out.filter(F.col("difference") != 0)


def unify_failures(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
