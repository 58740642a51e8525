"""Landing files, side-feed loaders and variant landing on small made-up inputs."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from feed_builder import raw_frame
from partnerlake.plans.feed import Feed
from partnerlake.sources import parse, side_feeds


def test_csv_null_tokens_and_times(spark):
    raw = spark.createDataFrame([
        ("L1", "", "NULL", "Acme", "Open", "BUILDER", None, "a@x", "A", "B", "D1", None, "null", "D4", "", None, None,
         "s", "c", "TX", "1", "US", "n", "e", "n", "e", "2026-01-02 03:04:05", "01/05/2026 10:30"),
        ("L1", "", "NULL", "Acme", "Open", "BUILDER", None, "a@x", "A", "B", "D1", None, "null", "D4", "", None, None,
         "s", "c", "TX", "1", "US", "n", "e", "n", "e", "2026-01-02 03:04:05", "01/05/2026 10:30"),
        ("L1", "b9", "77", "Acme", "Converted", "BUILDER", None, "a@x", "A", "B", None, None, None, None, None, None, None,
         "s", "c", "TX", "1", "US", "n", "e", "n", "e", "2026-01-02T03:04:05.000Z", "junk"),
    ], ", ".join(f"{c} string" for c in side_feeds.CRM_COLUMNS))
    rows = sorted(side_feeds.load_crm_leads(raw).collect(), key=lambda r: r.lead_status)
    assert len(rows) == 2  # the exact duplicate collapses
    converted, open_ = rows
    assert open_.business_id is None and open_.erp_account_number is None
    assert open_.distributor_names == ["D1", "D4"]
    assert open_.modified_on == datetime(2026, 1, 5, 10, 30) and open_.is_latest
    assert converted.created_on == datetime(2026, 1, 2, 3, 4, 5) and converted.modified_on is None
    assert not converted.is_latest


def test_variant_landing_round_trip(spark):
    df = spark.createDataFrame([("x", None, "NULL")], "a string, b string, c string")
    out = side_feeds.land_variant(df, "t")
    r = out.select(F.variant_get("payload", "$.a", "string").alias("a"),
                   F.variant_get("payload", "$.c", "string").alias("c"),
                   F.try_variant_get("payload", "$.b", "string").alias("b"), "_source").collect()[0]
    assert (r.a, r.c, r.b, r._source) == ("x", "NULL", None, "t")


def test_inspect_entities(spark):
    from feed_builder import event, raw_frame
    from partnerlake.plans.profiling import inspect_entities
    # made-up events for the test
    rows = [event(1, "e1", "pro-location-master", "created", "2026-06-01T10:00:00Z", {"proLocationId": "l1"}),
            event(2, "e2", "pro-location-master", "updated", "2026-06-02T10:00:00Z", {"proLocationId": "l1"})]
    feed = Feed(spark, "unused", raw=raw_frame(spark, rows))
    latest = inspect_entities(feed.events(), "pro-location-master", latest_by="data.proLocationId").collect()
    assert [r.event_id for r in latest] == ["e2"]


def test_contents_must_be_json_objects(spark):
    """The contents are made up for the test, some damaged on purpose."""
    good = ["{}", '{"id": 1}', "{'id': 'a'}", '{"id": {"q": 1}}', '{"detail": "text"}', '{"detail": {"data": [1]}}', '{"a": 1, "a": 2}']
    bad = [None, "", " ", "null", "12", '"text"', "[]", '[{"id": "a"}]', '{"id": "a"', '{"id": NaN}', '{"x": [1, 2}', "{id: 1}"]
    rows = [{"record_metadata": "{}", "record_content": c, "event_time": None, "_loaded_at": None, "_file_name": None}
            for c in good + bad]
    landed = parse.land(raw_frame(spark, rows)).select("record_content", "content_ok").collect()
    assert {(r.record_content, r.content_ok) for r in landed} == {(c, True) for c in good} | {(c, False) for c in bad}
