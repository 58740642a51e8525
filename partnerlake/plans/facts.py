"""Event facts: one row per event id, the delivery with the highest offset winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import array_count, flag01
from partnerlake.functions.time import boundary_diff
from partnerlake.operators.ranking import dedup_events
from partnerlake.plans.staging import (
    BUSINESS, CONTACT, DEFAULT_DOMAIN, LEAD, d, funnel_stage, of_entity, ts,
)

_DELIVERY = ["kafka_partition", "loaded_at"]


def dealer_event_rows(events: DataFrame) -> DataFrame:
    """Every delivery of a business-master event with array sizes, event flags and campaign
    fields; events without a business id are kept."""
    et = F.col("meta.eventType")
    dt = F.col("detail_type")
    return of_entity(events, BUSINESS).select(
        "event_id", "detail_type", "event_ts", "event_date", "kafka_offset", *_DELIVERY,
        d("proBusinessId").alias("pro_business_id"),
        d("status").alias("business_status"),
        d("loginStatus").alias("login_status"),
        array_count(d("distributors")).alias("distributor_count"),
        array_count(d("programOptIns")).alias("program_opt_in_count"),
        array_count(d("subscriptions")).alias("subscription_count"),
        array_count(d("secondaryBusinessTypes")).alias("secondary_type_count"),
        flag01(et == "created").alias("is_created_event"),
        flag01(et == "updated").alias("is_updated_event"),
        flag01(et == "approved").alias("is_approved_event"),
        flag01(et == "rejected").alias("is_rejected_event"),
        flag01(dt.contains("creation-failed")).alias("is_creation_failed"),
        flag01(dt.contains("update-requested")).alias("is_update_requested"),
        d("utm.utm_source").alias("utm_source"),
        d("utm.utm_medium").alias("utm_medium"),
        d("utm.utm_campaign").alias("utm_campaign"),
        # read by the registration trend report
        d("source").alias("registration_source"),
    )


def fct_dealer_events(events: DataFrame) -> DataFrame:
    """One row per business-master event id."""
    return dedup_events(dealer_event_rows(events)).drop(*_DELIVERY)


FCT_DEALER_EVENTS_COLUMNS = [
    "event_id", "detail_type", "event_ts", "event_date", "kafka_offset", "pro_business_id",
    "business_status", "login_status", "distributor_count", "program_opt_in_count",
    "subscription_count", "secondary_type_count", "is_created_event", "is_updated_event",
    "is_approved_event", "is_rejected_event", "is_creation_failed", "is_update_requested",
    "utm_source", "utm_medium", "utm_campaign",
]


def contact_event_rows(events: DataFrame) -> DataFrame:
    """Every delivery of a keyed contact event with created, updated, login-created and deleted
    flags. The created flag also matches login-created events."""
    dt = F.col("detail_type")
    return of_entity(events, CONTACT).filter(d("proContactId").isNotNull()).select(
        "event_id", "detail_type", "event_ts", "event_date", "kafka_offset", *_DELIVERY,
        d("proContactId").alias("pro_contact_id"),
        d("proBusinessId").alias("pro_business_id"),
        d("contactType").alias("contact_type"),
        d("loginStatus").alias("login_status"),
        flag01(dt.endswith("created.v1")).alias("is_created_event"),
        flag01(dt.endswith("updated.v1")).alias("is_updated_event"),
        flag01(dt.contains("login-created")).alias("is_login_created_event"),
        flag01(dt.contains("deleted")).alias("is_deleted_event"),
    )


def fct_contact_events(events: DataFrame) -> DataFrame:
    """One row per keyed contact event id."""
    return dedup_events(contact_event_rows(events)).drop("kafka_offset", *_DELIVERY)


def funnel_event_types(domain: str = DEFAULT_DOMAIN) -> list[str]:
    """The six event types of the lead funnel."""
    return [f"{domain}.{BUSINESS}.{a}.v1" for a in ("created", "approved", "rejected", "creation-failed")] + \
        [f"{domain}.{LEAD}.{a}.v1" for a in ("approved", "rejected")]


FUNNEL_COLUMNS = [
    "event_id", "detail_type", "event_ts", "event_date", "pro_business_id", "crm_lead_id",
    "sales_rep_name", "business_status", "primary_business_type", "registration_source",
    "funnel_stage", "submission_time", "seconds_in_stage", "failure_reason",
]


def lead_funnel_rows(events: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Every delivery of the six funnel event types with its stage and age, plus the
    delivery columns that decide which copy of an event wins."""
    submission = ts("auditInfo.createdAt")
    rows = events.filter(F.col("detail_type").isin(funnel_event_types(domain))).select(
        "event_id", "detail_type", "event_ts", "event_date", "kafka_offset", *_DELIVERY,
        "entity", "action",
        d("proBusinessId").alias("pro_business_id"),
        d("crmLeadId").alias("crm_lead_id"),
        d("salesRep.name").alias("sales_rep_name"),
        d("status").alias("business_status"),
        d("primaryBusinessType").alias("primary_business_type"),
        d("source").alias("registration_source"),
        submission.alias("submission_time"),
        d("reason").alias("failure_reason"),
    )
    return rows.select(
        "event_id", "detail_type", "event_ts", "event_date", "pro_business_id", "crm_lead_id",
        "sales_rep_name", "business_status", "primary_business_type", "registration_source",
        funnel_stage(F.col("action"), F.col("entity"), F.col("business_status"), extended=False).alias("funnel_stage"),
        "submission_time",
        boundary_diff("SECOND", F.col("submission_time"), F.col("event_ts")).alias("seconds_in_stage"),
        "failure_reason", "kafka_offset", *_DELIVERY,
    )


def fct_lead_funnel(events: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Six business and lead event types mapped to eight funnel stages, with the
    record's age in seconds (from its audit creation time to the event)."""
    return dedup_events(lead_funnel_rows(events, domain)).select(*FUNNEL_COLUMNS)


def fct_reconciliation(stg_reconciliation: DataFrame) -> DataFrame:
    """Reconciler runs with an event date."""
    return stg_reconciliation
