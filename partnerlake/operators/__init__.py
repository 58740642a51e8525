"""Reusable DataFrame operators.

They take column names, so they work on any change feed, and they are written so that a
single hot key cannot pile all of its rows into one task: rankings are top-1 window
limits that Spark applies before the shuffle, and distinct counts reduce to one row per
group and key before counting.
"""

from partnerlake.operators.ranking import dedup_events, earliest_by_key, latest_by_key, state_order, delivery_order
from partnerlake.operators.arrays import flatten_array
from partnerlake.operators.aggregates import any_match, distinct_by_condition, sorted_name_list
from partnerlake.operators.joins import backfill_key, combine_summaries, enrich_with_rollups, union_preferring

__all__ = [
    "dedup_events", "earliest_by_key", "latest_by_key", "state_order", "delivery_order",
    "flatten_array", "distinct_by_condition", "sorted_name_list",
    "any_match", "backfill_key", "combine_summaries", "enrich_with_rollups", "union_preferring",
]
