"""Reports on event histories take one delivery of each event. The events are made up for the test."""

from feed_builder import event, raw_frame
from partnerlake.plans import dimensions, staging
from partnerlake.plans.feed import Feed

B, C = "pro-business-master", "pro-contact-master"


def _location(name):
    return {"primaryBillingLocation": {"proLocationId": name}, "primaryShippingLocation": {"proLocationId": "dock"}}


def _events(spark):
    """Each event is delivered twice, the second time with other contents."""
    return Feed(spark, "unused", raw=raw_frame(spark, [
        event(1, "e1", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": "b1", "status": "LEAD", **_location("old")}),
        event(2, "e1", B, "created", "2026-06-01T10:00:00Z", {"proBusinessId": "b1", "status": "ACTIVE", **_location("new")}),
        event(3, "e2", C, "created", "2026-06-01T10:00:00Z", {"proContactId": "c1", "email": "old"}),
        event(4, "e2", C, "created", "2026-06-01T10:00:00Z", {"proContactId": "c1", "email": "new"}),
    ])).events()


def test_business_and_contact_events_are_ranked_by_their_own_fields(spark):
    events = _events(spark)
    assert [(r.event_id, r.business_status) for r in staging.stg_business_events(events).collect()] == [("e1", "ACTIVE")]
    assert [(r.event_id, r.email) for r in staging.stg_contact_events(events).collect()] == [("e2", "new")]


def test_both_locations_come_from_one_ranking(spark):
    found = dimensions.dim_location_embedded(_events(spark))
    assert {(r.location_role, r.pro_location_id, r.pro_business_id) for r in found.collect()} == {
        ("BILLING", "new", "b1"), ("SHIPPING", "dock", "b1")}
