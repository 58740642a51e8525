"""Landing the raw change feed: header rows out, bad records quarantined, envelopes typed.

The raw log holds one broker record per row: the record metadata and the event envelope
as JSON text. Both strings are parsed exactly once, with explicit schemas, into typed
envelope columns plus the nested ``meta`` and ``data`` structs that every later dataset
reads. Stored as Parquet, the nested structs keep column pruning down to single payload
fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlake.functions.time import epoch_millis_to_timestamp, text_to_timestamp
from partnerlake.sources.schemas import CONTENT, EVENT_COLUMNS, METADATA

HEADER_METADATA = "RECORD_METADATA"

#: The content with a field that holds its text where the parse met something unexpected. What the
#: parse accepts must be strict JSON, as `json_object_keys` has it.
CHECKED_CONTENT = T.StructType([*CONTENT.fields, T.StructField("_unexpected", T.StringType())])
STRICT = {"columnNameOfCorruptRecord": "_unexpected", "allowNonNumericNumbers": "false"}

QUARANTINE_METADATA = "METADATA_NOT_JSON_OBJECT"
QUARANTINE_CONTENT = "CONTENT_NOT_JSON_OBJECT"


def _is_json_object(text: Column) -> Column:
    # json_object_keys is NULL for invalid JSON and for any JSON value that is not an object.
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def _dot_part(text: Column, position: int) -> Column:
    return F.try_element_at(F.split(text, r"\."), F.lit(position))


def land(raw: DataFrame) -> DataFrame:
    """Every raw row with its parse: validity flags, typed envelope, ``meta`` and ``data``.

    This is the single parse of the feed. ``events``, ``quarantine`` and the landing-time
    family of staging models are filters over it.
    """
    meta = F.from_json(F.col("record_metadata"), METADATA)
    content = F.from_json(F.col("record_content"), CHECKED_CONTENT, STRICT)
    parsed = raw.select(
        F.col("record_metadata"),
        F.col("record_content"),
        F.col("event_time").alias("landing_event_time"),
        F.col("_loaded_at").alias("loaded_at"),
        F.col("_file_name").alias("file_name"),
        (F.col("record_metadata").isNull() | (F.col("record_metadata") == HEADER_METADATA)).alias("is_header"),
        _is_json_object(F.col("record_metadata")).alias("metadata_ok"),
        meta.alias("_m"),
        content.alias("_c"),
    )
    detail_type = F.col("_c").getField("detail-type")
    event_ts = text_to_timestamp("_c.time")
    # a long content is read a second time only where its parse left doubts
    clean = F.col("_c").isNotNull() & F.col("_c._unexpected").isNull()
    return parsed.select(
        F.col("_c.id").alias("event_id"),
        detail_type.alias("detail_type"),
        _dot_part(detail_type, 2).alias("entity"),
        _dot_part(detail_type, 3).alias("action"),
        event_ts.alias("event_ts"),
        F.to_date(event_ts).alias("event_date"),
        F.col("_c.detail.metadata.eventType").alias("event_type"),
        F.col("_m.topic").alias("kafka_topic"),
        F.col("_m.key").alias("kafka_key"),
        F.col("_m.partition").try_cast("bigint").alias("kafka_partition"),
        F.col("_m.offset").try_cast("bigint").alias("kafka_offset"),
        epoch_millis_to_timestamp(F.col("_m.CreateTime")).alias("create_time"),
        "loaded_at",
        "file_name",
        F.col("_c.source").alias("content_source"),
        F.col("_c.env").alias("env"),
        F.col("_c.region").alias("region"),
        F.col("_c.detail.metadata").alias("meta"),
        F.col("_c.detail.data").alias("data"),
        "landing_event_time",
        "record_metadata",
        "record_content",
        "is_header",
        "metadata_ok",
        F.when(clean, True).otherwise(_is_json_object(F.col("record_content"))).alias("content_ok"),
    )


def without_event_text(landed: DataFrame) -> DataFrame:
    """The parse without the raw strings of parsed events, which the raw log already
    holds; the strings of quarantined and header rows stay for replay."""
    is_event = ~F.col("is_header") & F.col("metadata_ok") & F.col("content_ok")
    return landed.withColumns({
        "record_metadata": F.when(~is_event, F.col("record_metadata")),
        "record_content": F.when(~is_event, F.col("record_content")),
    })


def events_of(landed: DataFrame) -> DataFrame:
    """Parsed events: rows that are not headers and whose two strings are JSON objects.
    Redeliveries and reloaded rows all stay."""
    return landed.filter(~F.col("is_header") & F.col("metadata_ok") & F.col("content_ok"))


def quarantine_of(landed: DataFrame) -> DataFrame:
    """Raw rows that could not be parsed, with the reason, kept for replay."""
    bad = landed.filter(~F.col("is_header") & ~(F.col("metadata_ok") & F.col("content_ok")))
    return bad.select(
        "record_metadata", "record_content", F.col("landing_event_time").alias("event_time"),
        F.col("loaded_at").alias("_loaded_at"), F.col("file_name").alias("_file_name"),
        F.when(~F.col("metadata_ok"), F.lit(QUARANTINE_METADATA))
        .otherwise(F.lit(QUARANTINE_CONTENT)).alias("reason"),
    )


def content_rows_of(landed: DataFrame) -> DataFrame:
    """Rows whose content is a JSON object, headers or not: the input of the models that
    order by landing time."""
    return landed.filter(F.col("content_ok"))


@dataclass
class ParsedFeed:
    events: DataFrame
    quarantine: DataFrame


def parse_cdc_log(raw: DataFrame) -> ParsedFeed:
    """Parse the raw log into typed events (envelope columns only) and a quarantine."""
    landed = land(raw)
    return ParsedFeed(events=events_of(landed).select(*EVENT_COLUMNS),
                      quarantine=quarantine_of(landed))
