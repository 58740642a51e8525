"""What KPI scorecards of past times are made of.

Each scorecard needs businesses, contacts and events as they were known at its time. They are ranked
in one pass over the log for all times together and stored with the span of times for which they hold.
One more scorecard then costs a look at these tables, not another ranking of the whole log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.time import as_timestamp
from partnerlake.operators.ranking import (
    KNOWN_FROM, KNOWN_UNTIL, delivery_order, known_at, known_over, latest_over, state_order,
)
from partnerlake.plans import dimensions, facts, staging
from partnerlake.plans.staging import d

STATE_COLUMNS = ["event_id", "event_ts", "kafka_offset", "kafka_partition"]  # read by `state_order`
#: The columns that scorecards read of each stored table.
STORED = {
    "stg_businesses_basic": ["business_status", "program_status", "primary_contact_login_status", "created_at",
                             "program_signup_date"],
    "stg_contacts_basic": ["contact_type", "login_status"],
    "fct_lead_funnel": ["funnel_stage", "seconds_in_stage"],
    "unique_events": ["detail_type", *STATE_COLUMNS, "action", "pro_contact_id", "embedded"],
    "embedded_contacts": [*dimensions.MERGED_CONTACT_COLUMNS, *STATE_COLUMNS],
    "stg_contacts": dimensions.MERGED_CONTACT_COLUMNS,
}


def store_states(events: DataFrame, content_rows: DataFrame, times: Sequence[datetime], path: str) -> dict[str, DataFrame]:
    """Store what the scorecards of some times need, for `states_at`. ``path`` must be new."""
    ascending, stored = [as_timestamp(t) for t in sorted(times)], {}

    def store(name: str, rows: DataFrame, key: str, order: list) -> None:
        found = latest_over(rows, [key], order).select(*STORED[name], KNOWN_FROM, KNOWN_UNTIL)
        found.write.parquet(f"{path}/{name}")
        stored[name] = events.sparkSession.read.schema(found.schema).parquet(f"{path}/{name}")

    def known(rows: DataFrame) -> DataFrame:
        return known_over(rows, ascending)
    store("stg_businesses_basic", known(staging.basic_business_rows(content_rows)), "pro_business_id", staging.landing_order())
    store("stg_contacts_basic", known(staging.basic_contact_rows(content_rows)), "pro_contact_id", staging.landing_order())
    store("fct_lead_funnel", known(facts.lead_funnel_rows(events)), "event_id", delivery_order())
    store("stg_contacts", known(staging.contact_rows(events)), "pro_contact_id", state_order())
    deliveries = events.select(*staging.EVENT_ENVELOPE, "action", d("proContactId").alias("pro_contact_id"),
                               F.struct(*dimensions.embedded_contact_columns()).alias("embedded"))
    store("unique_events", known(deliveries), "event_id", delivery_order())
    unique = stored["unique_events"].select("detail_type", *STATE_COLUMNS, "embedded.*", KNOWN_FROM, KNOWN_UNTIL)
    store("embedded_contacts", dimensions.with_embedded_contact(unique), "pro_contact_id", state_order())
    return stored


def states_at(stored: dict[str, DataFrame], time: datetime) -> dict[str, DataFrame]:
    """The tables of the model graph that a scorecard reads, as they were known at one of the stored times."""
    found = {name: known_at(rows, as_timestamp(time)) for name, rows in stored.items()}
    return {
        **{name: found[name] for name in ("stg_businesses_basic", "stg_contacts_basic", "fct_lead_funnel")},
        "stg_contact_events": staging.keyed_contact_events(found["unique_events"]),
        "dim_contact_merged": dimensions.merge_contacts(found["embedded_contacts"], found["stg_contacts"]),
    }
