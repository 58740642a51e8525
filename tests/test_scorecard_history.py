"""Scorecards of several times, made from one ranking of the log, equal those made one by one. All rows
are made up for the test."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from compare import normalise
from feed_builder import event, header_row, raw_frame

from partnerlake import jobs
from partnerlake.functions.time import as_timestamp
from partnerlake.operators.ranking import known_at, known_over, latest_by_key, latest_over
from partnerlake.plans.feed import Feed
from partnerlake.plans.scorecards import states_at

TIMES = [datetime(2026, month, 1) for month in (3, 4, 5, 6)]
KPIS = ["active_dealer_rate", "first_login_rate", "lead_rejection_rate", "lead_approval_hours", "rewards_activation_hours",
        "active_users_per_dealer", "dealer_stickiness", "technician_stickiness", "new_dealer_yoy_growth"]


def made_up_log(seed):
    """Deliveries in any order of loading: repeated ids with other contents, late ones, some without id."""
    pick = random.Random(seed)
    rows = [header_row()]
    kinds = [("pro-business-master", a) for a in ("created", "updated", "approved", "rejected")] + \
        [("pro-contact-master", a) for a in ("created", "login-created")] + [("pro-business-lead", "approved")]
    for offset in range(400):
        entity, action = pick.choice(kinds)
        contact = {"proContactId": f"c{pick.randrange(20)}", "contactType": pick.choice(["OWNER", "TECHNICIAN"]),
                   "loginStatus": pick.choice(["ACTIVE", "PENDING"])}
        data = {"proBusinessId": f"b{pick.randrange(12)}", "status": pick.choice(["ACTIVE", "LEAD"]),
                "auditInfo": {"createdAt": f"2026-01-{pick.randint(10, 28)}T00:00:00Z"}}
        data |= contact if entity == "pro-contact-master" else {
            "primaryContact": contact, "rewardsAccount": {"programSignupDate": f"2026-02-{pick.randint(10, 28)}T00:00:00Z"}}
        rows.append(event(offset, pick.choice([None, *(f"e{i}" for i in range(150))]), entity, action,
                          f"2026-02-{pick.randint(10, 28)}T10:00:00Z", data,
                          loaded_at=f"2026-0{pick.randint(2, 6)}-{pick.randint(10, 28)}T00:00:00Z"))
    pick.shuffle(rows)
    return rows


def test_all_months_equal_single_scorecards(spark, tmp_path):
    root = str(tmp_path)
    raw_frame(spark, made_up_log(7)).coalesce(2).write.parquet(f"{root}/cdc_log.parquet")
    logins = [(f"c{i % 20}", datetime(2026, 2 + i % 5, 1 + i % 28), "web") for i in range(300)]
    spark.createDataFrame(logins, "user_id string, login_time timestamp_ntz, client string").write.parquet(
        f"{root}/login_events.parquet")
    spark.createDataFrame([(name, 0.5, "RATE", "made up") for name in KPIS], "kpi_name string, target_value double, "
                          "target_type string, target_description string").write.parquet(f"{root}/kpi_targets.parquet")
    found = jobs.kpi_scorecard_history(spark, root, TIMES)
    feed = Feed.open(spark, root)
    for time in TIMES:
        expected = feed.as_known_at(time).kpi_scorecard()
        at = found.where(F.col("as_of") == as_timestamp(time)).select(*expected.columns)
        assert normalise(at.collect()) == normalise(expected.collect()), time
    assert found.where("actual is not null").groupBy("kpi_name").agg(F.count_distinct("actual").alias("n")).where("n > 1").count() > 3


def test_the_log_is_ranked_once_for_all_months(spark, tmp_path):
    """A month reads stored rows, not the log, however many months there are."""
    feed = Feed(spark, "unused", raw=raw_frame(spark, made_up_log(8)))
    feed._memo["login_events"] = spark.createDataFrame([], "user_id string, login_time timestamp_ntz, client string")
    states = feed.store_scorecard_states(TIMES, f"{tmp_path}/states")
    for rows in states_at(states, TIMES[1]).values():
        assert all("/states/" in file for file in rows.inputFiles())


def test_latest_over_equals_one_ranking_for_each_time(spark):
    pick = random.Random(3)
    rows = spark.createDataFrame([(pick.choice([None, "a", "b", "c"]), n, datetime(2026, pick.randint(1, 7), 5))
                                  for n in range(60)], "k string, n int, loaded_at timestamp_ntz")
    order = [F.col("n").desc()]
    ranked = latest_over(known_over(rows, [as_timestamp(t) for t in TIMES]), ["k"], order)
    for time in TIMES:
        expected = latest_by_key(rows.where(F.col("loaded_at") < as_timestamp(time)), ["k"], order)
        assert normalise(known_at(ranked, as_timestamp(time)).collect()) == normalise(expected.collect())
