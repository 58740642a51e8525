"""Laws: order independence, redelivery invariance, increments equal a rebuild, history
intervals never overlap, and the daily history equals its run-by-run application."""

import os
from datetime import date

from pyspark.sql import functions as F

from compare import normalise
from partnerlake.operators.ranking import dedup_events, state_order
from partnerlake.plans import history, staging
from partnerlake.plans.feed import Feed
from partnerlake.sources import parse
from partnerlake.sources.sinks import merge_latest


def _events(spark, data_dir, folder="sf0.001"):
    raw = spark.read.parquet(os.path.join(data_dir, folder, "cdc_log.parquet"))
    return raw, parse.events_of(parse.land(raw))


def test_input_order_does_not_matter(spark, data_dir):
    raw, events = _events(spark, data_dir)
    shuffled = parse.events_of(parse.land(raw.orderBy(F.rand(7)).repartition(5)))
    a = staging.stg_businesses(events).collect()
    b = staging.stg_businesses(shuffled).collect()
    assert normalise(a) == normalise(b)


def test_lower_offset_redelivery_changes_nothing(spark, data_dir):
    _, events = _events(spark, data_dir)
    cols = ["event_id", "detail_type", "event_ts", "kafka_offset", "kafka_partition", "loaded_at"]
    base = events.select(*cols)
    copies = base.filter(F.col("kafka_offset").isNotNull()).withColumn("kafka_offset", F.col("kafka_offset") - 1000000)
    assert normalise(dedup_events(base).collect()) == normalise(dedup_events(base.unionByName(copies)).collect())


def test_merging_increments_equals_rebuild(spark, data_dir):
    _, events = _events(spark, data_dir)
    rows = staging.business_events(events).select(*staging.business_columns(), "loaded_at")
    cols = ["pro_business_id", "event_id", "event_ts", "kafka_offset", "kafka_partition", "business_status"]
    day = F.to_date("loaded_at")
    cuts = ["2025-10-01", "2026-01-01", "2026-04-01"]
    state = rows.limit(0).select(*cols)
    lo = "1900-01-01"
    for hi in cuts + ["2100-01-01"]:
        inc = rows.filter((day >= lo) & (day < hi)).select(*cols)
        state = merge_latest(state, inc, ["pro_business_id"], state_order())
        state = merge_latest(state, inc, ["pro_business_id"], state_order())  # applying twice changes nothing
        lo = hi
    full = staging.stg_businesses(events).select(*cols[:-2], "business_status")
    assert normalise(state.select(*cols[:-2], "business_status").collect()) == normalise(full.collect())


def test_attribute_history_intervals_do_not_overlap(spark, data_dir):
    feed = Feed(spark, os.path.join(data_dir, "sf0.01"), materialize=False)
    h = feed.attribute_history()
    bad = h.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
    assert bad.count() == 0
    open_versions = h.filter(F.col("valid_to").isNull()).groupBy("pro_business_id", "attribute").count()
    assert open_versions.filter(F.col("count") > 1).count() == 0


def test_daily_snapshot_single_day_equals_range(spark, data_dir):
    feed = Feed(spark, os.path.join(data_dir, "sf0.01"), materialize=False)
    day = date(2026, 6, 15)
    ranged = feed.daily_business_snapshot(date(2026, 6, 10), date(2026, 6, 20)).filter(F.col("snapshot_date") == day)
    single = feed.daily_business_snapshot(day, day)
    assert normalise(ranged.collect()) == normalise(single.collect())


def test_daily_snapshot_last_day_equals_current_profile(spark, data_dir):
    """The snapshot of a day that sees every row equals the profile built at that time."""
    root = os.path.join(data_dir, "sf0.01")
    feed = Feed(spark, root, as_of="2026-07-11 00:00:00", materialize=False)
    snap = feed.daily_business_snapshot(date(2026, 7, 10), date(2026, 7, 10))
    prof = feed.dim_business_profile()
    cols = ["pro_business_id", "total_distributor_count", "active_distributor_count", "total_program_count",
            "active_program_count", "total_subscription_count", "active_subscription_count",
            "days_since_last_login", "health_status"]
    assert normalise(snap.select(*cols).collect()) == normalise(prof.select(*cols).collect())


def test_scd2_run_by_run_equals_backfill(spark, data_dir):
    """Brute force: one snapshot run per day over the dealers built from the rows loaded
    by that day, applied to the stored history, equals the one-pass backfill."""
    from datetime import datetime, timedelta
    root = os.path.join(data_dir, "sf0.01")
    first, last = date(2026, 1, 10), date(2026, 1, 20)
    raw = spark.read.parquet(os.path.join(root, "cdc_log.parquet"))
    cols = ["dealer_id", "valid_from", "valid_to", *history.DEALER_TRACKED]
    hist = None
    d = first
    while d <= last:
        cut = datetime(d.year, d.month, d.day) + timedelta(days=1)
        seen = Feed(spark, root, materialize=False, raw=raw.filter(F.col("_loaded_at") < F.lit(cut)))
        current = seen.dim_dealer().select("dealer_id", "last_updated_at", *history.DEALER_TRACKED)
        if hist is None:
            hist = current.limit(0).select("dealer_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                           F.lit(None).cast("timestamp_ntz").alias("valid_to"), *history.DEALER_TRACKED)
        hist = history.scd2_apply_run(hist, current)
        hist = history.scd2_apply_run(hist, current)  # rerunning a day changes nothing
        hist = spark.createDataFrame(hist.select(*cols).collect(), hist.select(*cols).schema)
        d += timedelta(days=1)
    backfill = Feed(spark, root, materialize=False).scd2_dealer_history(first, last)
    assert normalise(backfill.select(*cols).collect()) == normalise(hist.collect())


def test_daily_snapshot_equals_rebuild_from_rows_loaded_by_that_day(spark, data_dir):
    """The definition, brute force: rebuild the profile and contacts from the rows loaded
    before the next midnight, with that midnight as the reporting time."""
    from datetime import datetime
    root = os.path.join(data_dir, "sf0.01")
    day = date(2026, 3, 15)
    cut = datetime(2026, 3, 16)
    snap = Feed(spark, root, materialize=False).daily_business_snapshot(day, day)
    raw = spark.read.parquet(os.path.join(root, "cdc_log.parquet"))
    seen = Feed(spark, root, as_of=cut, materialize=False, raw=raw.filter(F.col("_loaded_at") < F.lit(cut)))
    prof = seen.dim_business_profile()
    contacts = (seen.dim_contact().filter(F.col("pro_business_id").isNotNull()).groupBy("pro_business_id")
                .agg(F.count(F.lit(1)).alias("contact_count"),
                     F.count_if(F.col("contact_health_status") == "ACTIVE").alias("active_contact_count")))
    want = prof.join(contacts, "pro_business_id", "left").fillna({"contact_count": 0, "active_contact_count": 0})
    cols = ["pro_business_id", "total_distributor_count", "active_distributor_count", "pending_distributor_count",
            "inactive_distributor_count", "total_program_count", "active_program_count", "total_subscription_count",
            "active_subscription_count", "contact_count", "active_contact_count", "days_since_last_login",
            "health_status"]
    assert normalise(snap.select(*cols).collect()) == normalise(want.select(*cols).collect())
