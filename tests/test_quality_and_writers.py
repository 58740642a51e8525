"""Data tests on hand-made rows, and writers on repeated runs."""

import tempfile
from datetime import date


from partnerlake.operators.quality import check_columns
from partnerlake.plans.checks import check_master_rules
from partnerlake.plans.history import write_daily_snapshot
from partnerlake.plans.reconcile import stage_responses
from partnerlake.sources.sinks import write_table


def test_column_failures(spark):
    rows = [("a", "ON"), ("a", "on"), (None, "ON"), (None, None), ("b", "on")]
    table = spark.createDataFrame(rows, "id string, state string")
    found = check_columns(table, "t", unique=["id", "state"], not_null=["id"], accepted={"state": ["ON"]})
    assert {tuple(r) for r in found.collect()} == {
        ("t", "id", "unique", "a", 2), ("t", "id", "not_null", None, 2),
        ("t", "state", "unique", "ON", 2), ("t", "state", "unique", "on", 2),
        ("t", "state", "accepted_values", "on", 2)}
    assert check_columns(table.limit(0), "t", unique=["id"], not_null=["id"]).count() == 0


def test_master_rules(spark):
    good = "0a000000-0000-4000-8000-00000000000"
    rows = [(good + "1", "+15550100000", "l", "c", "G1", "PRIMARY"), (good + "2", None, "l", "c", "G1", "AFFILIATE"),
            (good + "3", "555", "l", None, "G2", "AFFILIATE"), (None, None, None, "c", None, "AFFILIATE")]
    state = spark.createDataFrame(rows, """pro_business_id string, primary_business_phone string,
        billing_location_id string, primary_contact_id string, key_account_type_name string,
        key_account_type_role string""")
    assert {tuple(r) for r in check_master_rules(state).collect()} == {
        (good + "3", "BAD_PHONE", "555"), (good + "3", "NO_PRIMARY_CONTACT", None), (good + "3", "ORPHAN_AFFILIATE", "G2"),
        (None, "BAD_ID", None), (None, "NO_BILLING", None), (None, "ORPHAN_AFFILIATE", None)}


def test_snapshot_rerun_replaces_its_day_alone(spark):
    path = tempfile.mkdtemp(prefix="snapshot-")
    days = "snapshot_date date, pro_business_id string, contact_count long"
    one, two = date(2026, 6, 1), date(2026, 6, 2)
    write_daily_snapshot(spark.createDataFrame([(one, "b1", 1), (two, "b1", 1)], days), path)
    found = write_daily_snapshot(spark.createDataFrame([(two, "b1", 3)], days), path)
    found = found.select("snapshot_date", "contact_count").collect()
    assert {tuple(r) for r in found} == {(one, 1), (two, 3)}


def test_account_responses_are_staged_by_state(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    applied = spark.createDataFrame([("b1", "RETRY"), ("b2", "TERMINAL"), ("b3", "CREATED"), ("b4", "UNKNOWN")],
                                    "pro_business_id string, state string")
    for rows, retry in ((applied, ["b1"]), (applied, ["b1"]), (applied.filter("state <> 'RETRY'"), [])):
        store = stage_responses(rows, folder)
        assert [r[0] for r in store.read("retry").collect()] == retry
        assert [r[0] for r in store.read("terminal").collect()] == ["b2"]


def test_each_folder_is_written_by_few_tasks(spark, tmp_path):
    days = spark.range(0, 400, 1, 8).selectExpr("id", "date_add(date'2026-06-01', cast(id % 10 as int)) AS day")
    write_table(days, f"{tmp_path}/t", ["day"])
    assert len(list(tmp_path.glob("t/day=*"))) == len(list(tmp_path.glob("t/day=*/*.parquet"))) == 10
    assert {r.id for r in spark.read.parquet(f"{tmp_path}/t").collect()} == set(range(400))
