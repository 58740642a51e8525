"""The hand-worked feed: a redelivery, a late update, a shared primary contact and a
removed distributor, with results worked out by hand. All data is made up."""

from datetime import datetime

import pytest

from feed_builder import event, header_row, raw_frame
from partnerlake.plans.feed import Feed

B, L, C = "pro-business-master", "pro-business-lead", "pro-contact-master"


def _rows():
    return [
        header_row(),
        event(1, "e1", B, "created", "2026-06-01T10:00:00Z", {
            "proBusinessId": "b1", "status": "LEAD", "loginStatus": "PENDING",
            "primaryContact": {"proContactId": "c1"},
            "distributors": [{"distributorName": "North", "distributorAccountStatus": "ACTIVE"},
                             {"distributorName": "South", "distributorAccountStatus": "PENDING ACTIVE"}]}),
        event(2, "e2", L, "approved", "2026-06-01T10:00:05Z", {"auditInfo": {"createdAt": "2026-06-01T10:00:00Z"}}),
        event(3, "e2", L, "approved", "2026-06-01T10:00:05Z", {"auditInfo": {"createdAt": "2026-06-01T10:00:00Z"}}),
        event(4, "e3", B, "updated", "2026-06-20T09:00:00Z", {
            "proBusinessId": "b1", "status": "ACTIVE", "loginStatus": "ACTIVE",
            "rewardsAccount": {"programStatus": "ACTIVE"},
            "primaryContact": {"proContactId": "c1", "lastLoginDate": "2026-06-01T00:00:00Z"},
            "distributors": [{"distributorName": "North", "distributorAccountStatus": "ACTIVE"}]}),
        event(5, "e4", B, "created", "2026-06-02T08:00:00Z", {
            "proBusinessId": "b2", "status": "GUEST", "loginStatus": "PENDING",
            "primaryContact": {"proContactId": "c1"}}),
        event(6, "e5", B, "creation-failed", "2026-06-02T09:00:00Z", {"reason": "duplicate tax id"}),
        event(7, "e6", L, "rejected", "2026-06-03T09:00:00Z", {}),
        event(8, "e7", C, "created", "2026-06-01T10:59:59Z", {"proContactId": "c1", "contactType": "OWNER", "loginStatus": "PENDING"}),
        event(9, "e8", C, "login-created", "2026-06-01T11:00:01Z", {"proContactId": "c1", "contactType": "OWNER", "loginStatus": "ACTIVE"}),
        event(10, "e9", C, "created", "2026-06-04T09:00:00Z", {"proContactId": "c2", "contactType": "TECHNICIAN", "loginStatus": "PENDING"}),
        event(11, "e10", C, "login-created", "2026-06-05T09:00:00Z", {"proContactId": "c3", "contactType": "TECHNICIAN", "loginStatus": "ACTIVE"}),
        event(12, "e11", B, "updated", "2026-06-10T09:00:00Z", {"proBusinessId": "b1", "status": "LEAD", "loginStatus": "PENDING"}),
    ]


@pytest.fixture(scope="module")
def feed(spark):
    return Feed(spark, "unused", datetime(2026, 7, 1), raw=raw_frame(spark, _rows()))


def test_latest_business_ignores_late_event(feed):
    rows = {r.pro_business_id: r.event_id for r in feed.stg_businesses().collect()}
    assert rows == {"b1": "e3", "b2": "e4"}


def test_removed_distributor_survives(feed):
    rows = sorted((r.distributor_name, r.distributor_account_status) for r in feed.stg_distributors().collect())
    assert rows == [("North", "ACTIVE"), ("South", "PENDING ACTIVE")]


def test_leads_keep_redeliveries(feed):
    ids = sorted(r.event_id for r in feed.stg_leads().collect())
    assert ids == ["e2", "e2", "e6"]


def test_business_profile(feed):
    rows = {r.pro_business_id: r for r in feed.dim_business_profile().collect()}
    assert rows["b1"].health_status == "HEALTHY"
    assert rows["b1"].distributor_names == "North, South"
    assert rows["b1"].days_since_last_login == 30
    assert rows["b2"].health_status == "NOT_ONBOARDED"
    assert rows["b2"].total_distributor_count == 0
    assert rows["b2"].distributor_names is None


def test_contact_dimension_fans_out(feed):
    ids = sorted(r.pro_contact_id for r in feed.dim_contact().collect())
    assert ids == ["c1", "c1", "c2", "c3"]


def test_fact_grains(feed):
    assert feed.fct_dealer_events().count() == 5
    assert feed.fct_contact_events().count() == 4
    assert feed.fct_lead_funnel().count() == 5


def test_dealer_adoption(feed):
    r = feed.metric_dealer_adoption().collect()[0]
    assert (r.active_dealers_30d, r.enrolled_dealers, r.dealers_not_setup, r.inactive_dealers,
            r.new_dealers_created, r.total_dealers) == (1, 1, 1, 0, 2, 2)


def test_dealer_conversion(feed):
    r = feed.metric_dealer_conversion().collect()[0]
    assert (r.guests, r.leads_created, r.leads_approved, r.businesses_approved, r.total_rejected,
            r.creation_failures, r.total_funnel_events) == (1, 1, 1, 0, 1, 1, 5)
    assert r.rejection_rate_pct == 50.0
    assert r.avg_seconds_to_approve == 5.0


def test_user_adoption(feed):
    r = feed.metric_user_adoption().collect()[0]
    assert (r.total_active_users, r.new_technicians, r.users_never_setup, r.inactive_users,
            r.total_contacts_created, r.total_login_created) == (3, 2, 1, 3, 3, 2)
    assert r.first_login_rate_pct == 66.7


def test_contact_onboarding(feed):
    rows = {r.contact_type: r for r in feed.metric_contact_onboarding().collect()}
    tech, owner = rows["TECHNICIAN"], rows["OWNER"]
    assert (tech.total_created, tech.completed_login, tech.first_login_rate_pct, tech.avg_minutes_to_login) == (2, 1, 50.0, 0.0)
    assert (owner.total_created, owner.completed_login, owner.first_login_rate_pct, owner.avg_minutes_to_login) == (1, 1, 100.0, 1.0)


def test_header_and_quarantine(feed):
    r = feed.feed_profile().collect()[0]
    assert (r.raw_rows, r.events, r.quarantined, r.header_rows) == (13, 12, 0, 1)
    assert (r.distinct_event_ids, r.duplicate_deliveries) == (11, 1)


def test_feed_over_a_stored_parse(spark):
    import tempfile
    from partnerlake.plans.feed import store_landed
    path = tempfile.mkdtemp(prefix="stored-parse-") + "/landed"
    store_landed(spark, raw_frame(spark, _rows()), path)
    stored = Feed(spark, "unused", datetime(2026, 7, 1), landed_path=path)
    direct = Feed(spark, "unused", datetime(2026, 7, 1), raw=raw_frame(spark, _rows()))
    for name in ["stg_businesses", "dim_contact", "metric_dealer_conversion", "feed_profile"]:
        a = sorted(map(tuple, getattr(stored, name)().collect()), key=repr)
        b = sorted(map(tuple, getattr(direct, name)().collect()), key=repr)
        assert a == b, name
