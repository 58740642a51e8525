"""Event tables refreshed batch by batch equal those built from the whole log. All rows are made
up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from feed_builder import event, header_row
from partnerlake.operators.ranking import dedup_events
from partnerlake.sources.store import TableStore

KINDS = [("pro-business-master", "created"), ("pro-business-master", "updated"), ("pro-business-lead", "approved"),
         ("pro-contact-master", "login-created"), ("pro-reconcile", "completed")]


def made_up_log(seed):
    pick = random.Random(seed)
    rows = [header_row(), {**header_row(), "record_metadata": "{}", "record_content": "{cut"}]
    for offset in range(60):
        entity, action = pick.choice(KINDS)
        time = pick.choice([f"2026-06-0{pick.randint(1, 4)}T10:00:00Z", "no time"])
        rows.append(event(offset, pick.choice([None, *(f"e{i}" for i in range(25))]), entity, action, time, {
            "proBusinessId": pick.choice(["b1", "b2", None]), "proContactId": "c1", "runId": "r",
            "primaryContact": {"proContactId": pick.choice(["c1", "c2"])}}, loaded_at="2026-06-05T00:00:00Z"))
    pick.shuffle(rows)
    return rows


def made_up_businesses(seed):
    """Business events with children that come, go and repeat, some out of order."""
    pick = random.Random(seed)
    rows = [header_row()]
    for offset in range(80):
        links = [{"distributorName": pick.choice("AB"), "distributorAccountNumber": pick.choice(["1", None]),
                  "distributorAccountStatus": pick.choice(["ACTIVE", "INACTIVE"])} for _ in range(pick.randrange(3))]
        rows.append(event(offset, f"e{pick.randrange(50)}", "pro-business-master", "updated",
                          f"2026-06-{pick.randint(10, 29)}T10:00:00Z", {
            "proBusinessId": pick.choice([f"b{i}" for i in range(9)] + [None]), "status": pick.choice(["ACTIVE", "LEAD"]),
            "distributors": links, "programOptIns": [{"programName": "STORE CHOICE", "programStatus": f"S{offset}"}],
            "subscriptions": [{"subscriptionId": pick.choice("xy"), "subscriptionName": "POOL MONITOR"}]}))
    pick.shuffle(rows)
    return rows


def test_two_runs_at_once_are_refused(spark, tmp_path):
    one, other = (TableStore(spark, str(tmp_path)).change() for _ in range(2))
    for change in (one, other):
        change.replace("t", spark.range(3), F.lit("all"))
    one.commit()
    with pytest.raises(RuntimeError):
        other.commit()
    store = TableStore(spark, str(tmp_path))
    assert store.read("t").count() == 3 and len(store.files()) == 1
