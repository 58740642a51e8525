"""Linked account ids, the payload catalog, erased contacts, announced accounts and first logins,
against brute-force versions or rows worked out by hand. All rows are made up for the test."""

import json
import random
from collections import Counter
from datetime import datetime

from feed_builder import event, header_row, raw_frame
from pyspark.sql import functions as F

from partnerlake.operators.joins import first_at_or_after
from partnerlake.plans import consent, profiling, reconcile
from partnerlake.plans.feed import Feed

B, C = "pro-business-master", "pro-contact-master"
T = "2026-06-0{}T10:00:00Z"


def test_linked_ids_equal_a_plain_search(spark):
    pick = random.Random(2)
    def some(kind, n=25):
        return pick.choice([None, " ", *(f"{kind}{i}" for i in range(n))])
    events = [(some("b"), some("l"), some("a"), some("a")) for _ in range(25)]
    crm = [(some("b"), f"l{i % 20}", some("a")) for i in range(25)]
    erp, responses = ([(some("b"), some("a")) for _ in range(12)] for _ in range(2))
    feed = Feed(spark, "unused", raw=raw_frame(spark, [event(i, f"e{i}", B, "updated", T.format(1), {
        "proBusinessId": b, "crmLeadId": lead, "erpAccountNumber": a, "rewardsAccount": {"erpAccountNumber": other}})
        for i, (b, lead, a, other) in enumerate(events)]))
    found = reconcile.link_account_ids(
        feed.events(), spark.createDataFrame(crm, "business_id string, lead_id string, erp_account_number string"),
        spark.createDataFrame(erp, "business_id string, account_number string"),
        spark.createDataFrame(responses, "pro_business_id string, erp_account_number string")).collect()
    kinds = {"b": "BUSINESS", "l": "LEAD", "a": "ACCOUNT"}
    groups = []
    for row in [*events, *crm, *erp, *responses]:
        merged = {v for v in row if v and v.strip()}
        touching = [g for g in groups if g & merged]
        groups = [g for g in groups if not g & merged] + ([merged.union(*touching)] if merged else [])
    expected = set()
    for g in groups:
        count = Counter(v[0] for v in g)
        name = min(g, key=lambda v: ("bla".index(v[0]), v))
        expected |= {(kinds[v[0]], v, name, count["b"], count["l"], count["a"]) for v in g}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_payload_catalog(spark):
    rows = [event(1, "e1", B, "created", T.format(1), {"a": [{"b": 1}, {"b": None}, [True, 2.5]], "c.d": "x", "empty": []}),
            event(2, "e2", B, "created", T.format(2), {"a": "text"}), header_row()]
    found = {(r.field_path.removeprefix("detail.data."), r.json_type): (r.deliveries, r.value_count, r.first_loaded_at.day, r.last_loaded_at.day)
             for r in profiling.payload_schema_catalog(raw_frame(spark, rows)).collect()}
    assert found["id", "string"] == (2, 2, 1, 2) and found["detail", "object"] == (2, 2, 1, 2)
    assert {k: v for k, v in found.items() if k[0][0] in "ac" or k[0] == "empty"} == {
        ("a", "array"): (1, 1, 1, 1), ("a[]", "object"): (1, 2, 1, 1), ("a[].b", "number"): (1, 1, 1, 1), ("a[].b", "null"): (1, 1, 1, 1),
        ("a[]", "array"): (1, 1, 1, 1), ("a[][]", "boolean"): (1, 1, 1, 1), ("a[][]", "number"): (1, 1, 1, 1), ("c.d", "string"): (1, 1, 1, 1),
        ("empty", "array"): (1, 1, 1, 1), ("a", "string"): (1, 1, 2, 2)}


def test_erased_contacts(spark, tmp_path):
    person = {"proContactId": "gone", "firstName": "Ana", "lastName": None, "note": 1}
    rows = [event(1, "e1", C, "created", T.format(1), {**person, "email": "ana@example.com"}),
            event(2, "e2", B, "updated", T.format(2), {"proBusinessId": "b", "amount": 0, "primaryContact": {**person, "locations": [person]}}),
            event(3, "e3", C, "deleted", T.format(3), {"proContactId": "gone"}),
            event(4, "e4", C, "created", T.format(4), {"proContactId": "stays", "firstName": "Bo"}), header_row(),
            {**header_row(), "record_metadata": "{}", "record_content": "{cut"}]
    # digits of numbers must survive, and so must the text of rows without a deleted contact
    rows[1]["record_content"] = rows[1]["record_content"].replace('"amount": 0', '"amount": 1.10e5, "big": 12345678901234567890.123456789')
    raw = raw_frame(spark, rows + rows[:1])
    feed = Feed(spark, "unused", raw=raw)
    cleaned = consent.write_cleaned_log(consent.erase_deleted_contacts(raw, feed.events()), f"{tmp_path}/log")
    found = {json.loads(r.record_metadata).get("offset") if r.record_metadata[0] == "{" else "header": r for r in cleaned.collect()}
    assert cleaned.count() == 7
    assert {k: r.erased_values for k, r in found.items()} == {1: 2, 2: 2, 3: 0, 4: 0, "header": 0, None: None}
    assert found[4].record_content == rows[3]["record_content"] and found["header"].record_content == "RECORD_CONTENT"
    assert found[None].record_content is None
    assert "Ana" not in found[2].record_content and "1.10e5" in found[2].record_content and "12345678901234567890.123456789" in found[2].record_content
    expected = json.loads(rows[1]["record_content"])
    for contact in (expected["detail"]["data"]["primaryContact"], expected["detail"]["data"]["primaryContact"]["locations"][0]):
        contact["firstName"] = None
    assert json.loads(found[2].record_content) == expected
    again = consent.erase_deleted_contacts(cleaned.drop("erased_values"), feed.events())
    assert again.agg(F.sum("erased_values")).first()[0] == 0


def test_accounts_are_announced_once(spark, tmp_path):
    def status(*ids):
        return spark.createDataFrame([(i, "1", datetime(2026, 6, 1)) for i in ids] + [("none", None, None)],
                                     "pro_business_id string, erp_account_number string, account_created_at timestamp_ntz")
    folder = f"{tmp_path}/events"
    for ids, total in ((["a"], 1), (["a"], 1), (["a", "b", "c"], 3), (["b"], 3)):
        assert reconcile.announce_accounts(status(*ids), folder).count() == total


def test_first_event_at_or_after_a_start(spark):
    pick = random.Random(7)
    def time():
        return datetime(2026, 6, pick.randint(1, 9), pick.randint(0, 23))
    starts = [(i, pick.choice("abc"), pick.choice([None, time()])) for i in range(60)]
    events = [(pick.choice("abd"), time()) for _ in range(40)]
    found = first_at_or_after(spark.createDataFrame(starts, "id int, user string, start timestamp_ntz"),
                              spark.createDataFrame(events, "user string, at timestamp_ntz"), "user", "start", "at").collect()
    first = {}
    for r in found:
        first[r.id] = min(first.get(r.id, r.at), r.at)
    expected = {i: min((t for u, t in events if u == user and start and t >= start), default=None) for i, user, start in starts}
    assert first == {i: t for i, t in expected.items() if t}
    assert len({(r.id, r.at.date()) for r in found}) <= 2 * len(first)
