"""Edge cases of the feed, on small made-up inputs."""

import json
from datetime import datetime

import pytest

from feed_builder import event, raw_frame
from partnerlake.plans.feed import Feed

B = "pro-business-master"


def _feed(spark, rows):
    return Feed(spark, "unused", datetime(2026, 7, 1), raw=raw_frame(spark, rows))


def test_empty_input(spark):
    feed = _feed(spark, [])
    assert feed.stg_businesses().count() == 0
    assert feed.fct_lead_funnel().count() == 0
    mart = feed.mart_dealer_adoption().collect()[0]
    assert (mart.total_dealers, mart.active_dealer_rate, mart.rag_active_dealers) == (0, 0.0, "RED")
    conv = feed.metric_dealer_conversion().collect()[0]
    assert (conv.total_funnel_events, conv.rejection_rate_pct, conv.avg_seconds_to_approve) == (0, None, None)
    assert feed.metric_funnel_daily().count() == 0


def test_malformed_records_are_quarantined(spark):
    good = event(1, "e1", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": "b1"})
    cut_off = dict(good, record_content=good["record_content"][:40])  # made-up truncated record
    bad_meta = dict(good, record_metadata="[1, 2]")
    feed = _feed(spark, [good, cut_off, bad_meta])
    reasons = sorted(r.reason for r in feed.quarantine().collect())
    assert reasons == ["CONTENT_NOT_JSON_OBJECT", "METADATA_NOT_JSON_OBJECT"]
    assert feed.events().count() == 1


def test_json_null_key_counts_as_absent(spark):
    rows = [event(1, "e1", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": None, "status": "LEAD"}),
            event(2, "e2", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": "b2", "status": "LEAD"})]
    feed = _feed(spark, rows)
    assert [r.pro_business_id for r in feed.stg_businesses().collect()] == ["b2"]
    assert feed.fct_dealer_events().count() == 2  # the fact keeps events without a business id


def test_null_time_counts_as_newest_and_ties_go_to_the_offset(spark):
    rows = [event(1, "e1", B, "updated", "2026-06-05T10:00:00Z", {"proBusinessId": "b1", "status": "ACTIVE"}),
            event(2, "e2", B, "updated", "not a time", {"proBusinessId": "b1", "status": "LEAD"}),
            event(3, "e3", B, "updated", "2026-06-05T10:00:00Z", {"proBusinessId": "b3", "status": "LEAD"}),
            event(4, "e4", B, "updated", "2026-06-05T10:00:00Z", {"proBusinessId": "b3", "status": "ACTIVE"})]
    rows = {r.pro_business_id: r.event_id for r in _feed(spark, rows).stg_businesses().collect()}
    assert rows == {"b1": "e2", "b3": "e4"}


def test_epoch_text_and_text_booleans(spark):
    rows = [event(1, "e1", B, "created", "1780000000000", {
        "proBusinessId": "b1", "isPrimaryKeyAccount": "TRUE",
        "primaryContact": {"lastLoginDate": "1780000000000"}}),
        event(2, "e2", B, "created", "2026-06-01T10:00:00+00:00", {"proBusinessId": "b2", "isPrimaryKeyAccount": "yes"}),
        event(3, "e3", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": "b3", "isPrimaryKeyAccount": False})]
    got = {r.pro_business_id: r for r in _feed(spark, rows).stg_businesses().collect()}
    assert got["b1"].event_ts == datetime(2026, 5, 28, 20, 26, 40)
    assert got["b1"].primary_contact_last_login == datetime(2026, 5, 28, 20, 26, 40)
    assert (got["b1"].is_primary_key_account, got["b2"].is_primary_key_account,
            got["b3"].is_primary_key_account) == (True, None, False)
    assert got["b2"].event_ts == datetime(2026, 6, 1, 10, 0)


def test_repeated_element_in_one_event_takes_the_last(spark):
    rows = [event(1, "e1", B, "updated", "2026-06-01T10:00:00Z", {"proBusinessId": "b1", "distributors": [
        {"distributorName": "North", "distributorAccountStatus": "ACTIVE"},
        {"distributorName": "North", "distributorAccountStatus": "INACTIVE"}]})]
    feed = _feed(spark, rows)
    links = [(r.distributor_name, r.distributor_account_status) for r in feed.stg_distributors().collect()]
    assert links == [("North", "INACTIVE")]
    elements = {(r.distributor_name, r.distributor_status): r.elements for r in feed.array_element_profile().collect()}
    assert elements == {("North", "ACTIVE"): 1, ("North", "INACTIVE"): 1}


def test_null_account_number_in_reconciliation(spark):
    from partnerlake.plans.reconcile import reconcile_dual_key
    businesses = spark.createDataFrame([("b1", None), ("b2", "A2"), ("b3", "A3"), ("b4", "A4")],
                                       "pro_business_id string, erp_account_number string")
    erp = spark.createDataFrame([("b1", "A1"), ("b2", "A2"), ("b3", "X3"), (None, "A9")],
                                "business_id string, account_number string")
    got = {(r.pro_business_id, r.erp_account_number): r.match_status
           for r in reconcile_dual_key(businesses, erp).collect()}
    assert got == {("b1", "A1"): None, ("b2", "A2"): "MATCHED", ("b3", "X3"): "ACCOUNT_MISMATCH",
                   ("b4", None): "PLATFORM_ONLY", (None, "A9"): "ERP_ONLY"}


def test_approvals_are_exported_once(spark, monkeypatch):
    import tempfile
    from partnerlake.sources.store import Change
    from partnerlake.plans.reconcile import run_account_export
    # made-up approvals for the test
    rows = [event(1, "e1", B, "approved", "2026-06-02T10:00:00Z", {
        "proBusinessId": "b1", "businessName": ' "Pools"\nand, Co ', "primaryBillingLocation": {"address": {"city": "Port Ravel"}},
        "primaryContact": {"email": "a@example.test"}, "distributors": [{"distributorName": "North"}]},
        loaded_at="2026-06-02T11:00:00"),
        event(2, "e2", B, "approved", "2026-06-03T10:00:00Z", {"proBusinessId": "b2"}, loaded_at="2026-06-03T11:00:00")]
    feed = _feed(spark, rows)
    folder = tempfile.mkdtemp(prefix="export-")

    def listed(store, name):
        return [(r.pro_business_id, r.distributor_names) for r in store.read(name).collect()]
    replace = Change.replace  # the first run stops after it has written its files
    monkeypatch.setattr(Change, "replace", lambda self, name, *a, **k: 1 / 0 if name == "bookmark" else replace(self, name, *a, **k))
    with pytest.raises(ZeroDivisionError):
        run_account_export(feed.events(), folder, datetime(2026, 6, 1))
    monkeypatch.undo()
    for _ in range(2):
        store = run_account_export(feed.events(), folder, datetime(2026, 6, 1))
        assert (listed(store, "exports"), listed(store, "rejected")) == ([("b1", "North")], [("b2", None)])
        assert store.read("exports").first().business_name == ' "Pools"\nand, Co '
        assert store.read("bookmark").first().mark == datetime(2026, 6, 3, 11, 0)
        assert len([f for f in store.files() if "exports" in f]) == 1
