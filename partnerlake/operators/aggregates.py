"""Aggregations: conditional and distinct counts, sorted name lists, top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import never_null


def distinct_by_condition(df: DataFrame, by: Sequence[str], key: str,
                          rules: Mapping[str, Column], total: str | None = None) -> DataFrame:
    """Distinct ``key`` counts per group for each named predicate.

    Several COUNT(DISTINCT) in one aggregate make Spark expand every row once per count.
    Instead the rows are first reduced to one per group and key, with each predicate
    folded to "any row matched", and the second aggregate counts those flags. Both steps
    are hash aggregates with map-side partial aggregation, so a hot group is combined
    before it is shuffled. NULL keys are not counted.
    """
    flags = [F.max(never_null(p).cast("int")).alias(name) for name, p in rules.items()]
    per_key = df.filter(F.col(key).isNotNull()).groupBy(*by, key).agg(*flags) if flags else \
        df.filter(F.col(key).isNotNull()).select(*by, key).distinct()
    aggs = [F.sum(F.col(name)).cast("bigint").alias(name) for name in rules]
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    grouped = per_key.groupBy(*by) if by else per_key
    out = grouped.agg(*aggs)
    fill = {name: 0 for name in rules}
    return out.fillna(fill) if fill else out


def sorted_name_list(value: Column, separator: str = ", ") -> Column:
    """Distinct non-NULL values sorted by code point and joined; '' when all are NULL.

    The set per group is bounded by the number of distinct values, not by the rows.
    """
    return F.array_join(F.array_sort(F.collect_set(value)), separator)


def any_match(predicate: Column) -> Column:
    """True when any row of the group matches; NULL counts as no match."""
    return F.bool_or(never_null(predicate))
