"""Incremental maintenance of the business state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.operators.ranking import state_order
from partnerlake.plans.staging import business_columns, business_events
from partnerlake.sources.store import TableStore, bucket_of

MERGED_STATE_COLUMNS = ["pro_business_id", "event_id", "event_ts", "kafka_offset", "business_status", "login_status"]


def merge_business_state(store: TableStore, events: DataFrame) -> None:
    """Merge an increment of events into the stored business state: per business the newer row
    stays. Only the parts with businesses of the increment are written again, to new files."""
    change = store.change()
    rows = business_events(events).select(*business_columns()).select(*MERGED_STATE_COLUMNS, "kafka_partition")
    change.merge("business_state", rows, ["pro_business_id"], state_order(), bucket_of("pro_business_id"))
    change.commit()


def merge_by_load_time(events: DataFrame, folder: str, period: str = "yyyy-MM") -> DataFrame:
    """The business state after merging the events of each load period in turn. `period` is a date
    pattern: days, months or years. The result doesn't depend on it, only the number of runs does."""
    spark, loaded = events.sparkSession, F.date_format("loaded_at", period)
    for row in events.select(loaded.alias("period")).distinct().sort("period").collect():
        merge_business_state(TableStore(spark, folder), events.filter(loaded == row.period))
    return TableStore(spark, folder).read("business_state").select(*MERGED_STATE_COLUMNS)
