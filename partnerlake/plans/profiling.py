"""Raw-feed profiling: these read every delivery, before deduplication, so they count
deliveries and "ever had this value" rather than current state."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import never_null
from partnerlake.functions.time import is_recent, text_to_timestamp
from partnerlake.operators.joins import combine_summaries
from partnerlake.operators.sequences import shift_within_buckets
from partnerlake.plans.staging import BUSINESS, d, of_entity
from partnerlake.sources import parse


def _distinct_count(df: DataFrame, col: Column, alias: str) -> DataFrame:
    """Exact distinct count of non-NULL values as a one-row frame (group, then count)."""
    return (df.select(col.alias("_v")).filter(F.col("_v").isNotNull()).distinct()
            .agg(F.count(F.lit(1)).alias(alias)))


def feed_profile(landed: DataFrame) -> DataFrame:
    """Rows, parsed events, quarantined and header rows, distinct event ids, duplicate
    deliveries, event-time range and distinct businesses."""
    is_event = ~F.col("is_header") & F.col("metadata_ok") & F.col("content_ok")
    counts = landed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_event).alias("events"),
        F.count_if(~F.col("is_header") & ~(F.col("metadata_ok") & F.col("content_ok"))).alias("quarantined"),
        F.count_if(F.col("is_header")).alias("header_rows"),
        F.min(F.when(is_event, F.col("event_ts"))).alias("first_event_ts"),
        F.max(F.when(is_event, F.col("event_ts"))).alias("last_event_ts"),
    )
    events = landed.filter(is_event)
    ids = _distinct_count(events, F.col("event_id"), "distinct_event_ids")
    businesses = _distinct_count(events, d("proBusinessId"), "distinct_businesses")
    return combine_summaries(counts, ids, businesses).select(
        "raw_rows", "events", "quarantined", "header_rows", "distinct_event_ids",
        (F.col("events") - F.col("distinct_event_ids")).alias("duplicate_deliveries"),
        "first_event_ts", "last_event_ts", "distinct_businesses")


def event_landscape(events: DataFrame) -> DataFrame:
    """Deliveries per event type, source, action, domain, sub-domain and service."""
    return events.groupBy(
        F.col("detail_type"), F.col("content_source").alias("source"), F.col("action"),
        F.col("meta.domain").alias("domain"), F.col("meta.subDomain").alias("sub_domain"),
        F.col("meta.service").alias("service"),
    ).agg(F.count(F.lit(1)).alias("deliveries"))


def value_frequencies(events: DataFrame) -> DataFrame:
    """Deliveries and distinct businesses per business status and login status."""
    rows = of_entity(events, BUSINESS).select(
        d("status").alias("business_status"), d("loginStatus").alias("login_status"),
        d("proBusinessId").alias("pro_business_id"))
    per_business = rows.groupBy("business_status", "login_status", "pro_business_id").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_business.groupBy("business_status", "login_status").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count("pro_business_id").alias("businesses"))
    return out.orderBy(F.col("deliveries").desc(), F.col("business_status").asc_nulls_last(),
                       F.col("login_status").asc_nulls_last())


def entity_frequencies(events: DataFrame) -> DataFrame:
    """Businesses that ever carried each business status."""
    rows = of_entity(events, BUSINESS).filter(d("proBusinessId").isNotNull()).select(
        d("status").alias("business_status"), d("proBusinessId").alias("pro_business_id"))
    return rows.distinct().groupBy("business_status").agg(F.count(F.lit(1)).alias("businesses"))


def changed_field_sets(events: DataFrame) -> DataFrame:
    """Deliveries and event types per exact list of updated fields (order matters)."""
    rows = events.filter(F.col("meta.fieldsUpdated").isNotNull()).select(
        F.col("meta.fieldsUpdated").alias("fields_updated"), "detail_type")
    per_type = rows.groupBy("fields_updated", "detail_type").agg(F.count(F.lit(1)).alias("n"))
    return per_type.groupBy("fields_updated").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count("detail_type").alias("event_types"))


def array_element_profile(events: DataFrame) -> DataFrame:
    """Distributor elements by name and status across every business delivery."""
    rows = of_entity(events, BUSINESS).select(
        d("proBusinessId").alias("pro_business_id"), F.explode(d("distributors")).alias("e"))
    keyed = rows.select(F.col("e.distributorName").alias("distributor_name"),
                        F.col("e.distributorAccountStatus").alias("distributor_status"),
                        "pro_business_id")
    per_business = keyed.groupBy("distributor_name", "distributor_status", "pro_business_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_business.groupBy("distributor_name", "distributor_status").agg(
        F.sum("n").cast("bigint").alias("elements"),
        F.count("pro_business_id").alias("businesses"))


def array_size_histogram(events: DataFrame) -> DataFrame:
    """Business deliveries per size of the distributor list (NULL when absent)."""
    return (of_entity(events, BUSINESS)
            .groupBy(F.array_size(d("distributors")).cast("int").alias("array_size"))
            .agg(F.count(F.lit(1)).alias("deliveries")))


def event_timeline(events: DataFrame) -> DataFrame:
    """Deliveries per day and event type."""
    return events.groupBy("event_date", "detail_type").agg(F.count(F.lit(1)).alias("deliveries"))


def ever_status_kpis(events: DataFrame, as_of: Column) -> DataFrame:
    """Dealers ever active, stale, enrolled or pending in any delivery, and created-event
    deliveries."""
    rows = of_entity(events, BUSINESS)
    login = d("loginStatus")
    recent = is_recent(text_to_timestamp("data.primaryContact.lastLoginDate"), as_of, 30)
    per_business = rows.groupBy(d("proBusinessId").alias("pro_business_id")).agg(
        F.max(never_null((login == "ACTIVE") & recent).cast("int")).alias("a"),
        F.max(never_null((login == "ACTIVE") & ~recent).cast("int")).alias("s"),
        F.max(never_null((d("status") == "ACTIVE") & (d("rewardsAccount.programStatus") == "ACTIVE")).cast("int")).alias("e"),
        F.max(never_null(login == "PENDING").cast("int")).alias("p"),
        F.count_if(F.col("action") == "created").alias("created"),
    )
    known = F.col("pro_business_id").isNotNull()
    return per_business.agg(
        F.count_if(known & (F.col("a") == 1)).alias("ever_active"),
        F.count_if(known & (F.col("s") == 1)).alias("ever_stale"),
        F.count_if(known & (F.col("e") == 1)).alias("ever_enrolled"),
        F.count_if(known & (F.col("p") == 1)).alias("ever_pending"),
        F.coalesce(F.sum("created"), F.lit(0)).cast("bigint").alias("created_deliveries"),
    )


def sample_payloads(raw: DataFrame, detail_type_part: str = "creation-failed", n: int = 5) -> DataFrame:
    """A few raw payloads of one event family for manual inspection, read from the raw
    log: only the envelope id and type are extracted, and the scan stops once ``n``
    parsed events match."""
    from partnerlake.sources.parse import HEADER_METADATA
    content = F.col("record_content")
    is_event = (F.col("record_metadata").isNotNull() & (F.col("record_metadata") != HEADER_METADATA)
                & F.json_object_keys("record_metadata").isNotNull() & F.json_object_keys(content).isNotNull())
    rows = raw.select(F.get_json_object(content, "$.id").alias("event_id"),
                      F.get_json_object(content, "$['detail-type']").alias("detail_type"), content, is_event.alias("_ok"))
    return rows.filter(F.col("_ok") & F.col("detail_type").contains(detail_type_part)).drop("_ok").limit(n)


def inspect_entities(events: DataFrame, entity: str, predicate: Column | None = None,
                     columns: list[Column] | None = None, latest_by: str | None = None) -> DataFrame:
    """Events of one entity for manual inspection: optionally filtered, projected to chosen
    payload columns, and reduced to the newest event per ``latest_by`` key column."""
    from partnerlake.operators.ranking import latest_by_key, state_order
    rows = of_entity(events, entity)
    if predicate is not None:
        rows = rows.filter(predicate)
    if latest_by is not None:
        rows = latest_by_key(rows.withColumn("_key", F.col(latest_by)), ["_key"], state_order()).drop("_key")
    return rows.select(*(columns or [F.col("event_id"), F.col("detail_type"), F.col("event_ts"), F.col("data")]))


#: Default profiles: name, event family (a part of the event type, or a payload struct that must
#: be present) and the payload fields to combine; detail-type is the event's own.
FIELD_PROFILES = (
    ("BUSINESS", "pro-business-master", ("status", "primaryBusinessType", "rewardsAccount.programLevel",
                                         "rewardsAccount.programStatus", "rewardsAccount.achieverLevel",
                                         "rewardsAccount.region", "tseViolator", "termsAccepted", "detail-type")),
    ("CONTACT", "pro-contact-master", ("contactType", "loginStatus", "status", "detail-type")),
    ("UTM", "data.utm", ("utm.utm_source", "utm.utm_medium", "utm.utm_campaign", "utm.utm_content", "utm.utm_term")),
)


def profile_payload_fields(events: DataFrame, profiles=FIELD_PROFILES) -> DataFrame:
    """Deliveries per combination of chosen payload fields, for several profiles in one pass."""
    def entry(name: str, family: str, paths: tuple[str, ...]) -> Column:
        of = (F.col(family).isNotNull() if family.startswith("data.")
              else F.coalesce(F.col("detail_type").contains(family), F.lit(False)))
        values = [(F.col("detail_type") if path == "detail-type" else d(path)).cast("string") for path in paths]
        return F.when(of, F.struct(F.lit(name).alias("profile"), F.array(*values).alias("field_values")))
    entries = F.filter(F.array(*(entry(*p) for p in profiles)), lambda e: e.isNotNull())
    return (events.select(F.explode(entries).alias("e")).groupBy("e.profile", "e.field_values")
            .agg(F.count(F.lit(1)).alias("deliveries")))


OFFSET_BLOCK = 1_000_000  # offsets whose order one task looks at


def missing_offsets(landed: DataFrame) -> DataFrame:
    """Runs of broker offsets that no landed row carries, between the lowest and highest of each
    partition, with the load times beside them. Rows without an offset may explain a gap."""
    partition = ["kafka_topic", "kafka_partition"]
    rows = landed.filter(F.col("metadata_ok") & F.col("kafka_topic").isNotNull() & F.col("kafka_partition").isNotNull())
    unknown = rows.groupBy(*partition).agg(F.count_if(F.col("kafka_offset").isNull()).alias("rows_without_offset"))
    offsets = (rows.filter(F.col("kafka_offset").isNotNull()).groupBy(*partition, "kafka_offset").agg(F.min("loaded_at").alias("loaded_before"))
               .select("*", F.struct("kafka_offset", "loaded_before").alias("_own"),
                       F.floor(F.col("kafka_offset") / OFFSET_BLOCK).alias("_block")))
    following = shift_within_buckets(offsets, partition, ["kafka_offset"], "_own", "_block", "_next", direction=1)
    first, last = F.col("kafka_offset") + 1, F.col("_next.kafka_offset") - 1
    gaps = following.filter(first <= last).select(
        *partition, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        "loaded_before", F.col("_next.loaded_before").alias("loaded_after"))
    return gaps.join(unknown, partition)


CATALOG = "detail_type string, field_path string, json_type string, deliveries long, value_count long, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"


def json_fields(text: str) -> Counter:
    """How often each (path, type) occurs in a JSON object. Array elements add [] to the array's path.
    Text that strict JSON doesn't allow, such as names in single quotes, has no fields."""
    try:
        found, todo = Counter(), list(json.loads(text, strict=False).items())
    except (ValueError, RecursionError):
        return Counter()
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            found[path, "object"] += 1
            todo += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            found[path, "array"] += 1
            todo += [(f"{path}[]", v) for v in value]
        else:
            found[path, {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")] += 1
    return found


def payload_schema_catalog(raw: DataFrame) -> DataFrame:
    """Every field of the feed's events with its types, counts and first and last load time.

    Events nest to any depth, which no fixed number of column expressions covers, so each batch
    of rows is walked in Python and reduced to its distinct fields before anything is shuffled."""
    landed = parse.land(raw)
    rows = parse.events_of(landed).select("detail_type", "loaded_at", "record_content")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple, list] = {}
            for kind, loaded, text in batch.itertuples(index=False):
                for (path, json_type), n in json_fields(text).items():
                    entry = found.setdefault((kind, path, json_type), [0, 0, loaded, loaded])
                    entry[:] = entry[0] + 1, entry[1] + n, min(entry[2], loaded), max(entry[3], loaded)
            yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=[c.split()[0] for c in CATALOG.split(", ")])
    return rows.mapInPandas(walk, CATALOG).groupBy("detail_type", "field_path", "json_type").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("value_count").alias("value_count"),
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"))
