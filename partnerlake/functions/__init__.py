"""Column helpers shared by every dataset."""

from partnerlake.functions.columns import (
    array_count, classify, flag01, full_name, text_boolean, never_null,
)
from partnerlake.functions.rates import (
    exact_ratio, rag_status, target_variance,
)
from partnerlake.functions.time import (
    as_timestamp, boundary_diff, calendar_parts, epoch_millis_to_timestamp,
    is_recent, shift_days, text_to_timestamp, week_start,
)
from partnerlake.functions.keys import surrogate_key

__all__ = [
    "array_count", "classify", "flag01", "full_name", "text_boolean", "never_null",
    "exact_ratio", "rag_status", "target_variance",
    "as_timestamp", "boundary_diff", "calendar_parts", "epoch_millis_to_timestamp",
    "is_recent", "shift_days", "text_to_timestamp", "week_start", "surrogate_key",
]
