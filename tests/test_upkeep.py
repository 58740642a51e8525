"""Growing logs, failed reads, builds and reports with rows worked out by hand. All rows are made
up for the test."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from feed_builder import event, raw_frame
from pyspark.sql import functions as F

from partnerlake import jobs
from partnerlake.functions.rates import exact_ratio
from partnerlake.functions.time import as_timestamp, text_to_timestamp
from partnerlake.plans import analytics, build, reconcile, trends
from partnerlake.plans.feed import Feed
from partnerlake.sources.sinks import read_existing

B, C = "pro-business-master", "pro-contact-master"
T = "2026-06-0{}T10:00:00Z"


def feed_of(spark, *rows):
    return Feed(spark, "unused", raw=raw_frame(spark, rows))


def test_new_raw_files_are_seen_by_the_next_query_and_build(spark, tmp_path):
    root = str(tmp_path)
    add = lambda *rows: raw_frame(spark, rows).write.mode("append").parquet(f"{root}/cdc_log.parquet")
    spark.createDataFrame([("active_dealer_rate", 0.9, "rate", "x")], "kpi_name string, target_value double, "
                          "target_type string, target_description string").write.parquet(f"{root}/kpi_targets.parquet")
    add(event(1, "e1", B, "created", T.format(1), {"proBusinessId": "b1", "status": "LEAD"}))
    assert jobs.stg_businesses(spark, root).count() == 1
    out = f"{root}/out"  # a log without contact events builds too
    build.run_build(spark, root, out)
    assert build.read_published(spark, out, "vw_dashboard_summary").first().total_dealers == 1
    add(event(2, "e2", B, "created", T.format(2), {"proBusinessId": "b2", "status": "LEAD"}))
    assert jobs.stg_businesses(spark, root).count() == 2
    assert jobs.parse_cdc_log(spark, root).count() == 2  # nothing parsed twice
    first = build.published_dir(spark, out)
    build.run_build(spark, root, out)
    assert build.read_published(spark, out, "vw_dashboard_summary").first().total_dealers == 2
    assert spark.read.parquet(f"{first}/vw_dashboard_summary").first().total_dealers == 1


def test_only_a_missing_table_counts_as_a_first_run(spark, tmp_path):
    assert read_existing(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no table")
    with pytest.raises(Exception):
        read_existing(spark, f"{tmp_path}/broken").count()


def test_login_without_a_readable_time_completes_onboarding(spark):
    person = {"proContactId": "c1", "contactType": "OWNER"}
    row = feed_of(spark, event(1, "e1", C, "created", T.format(1), person),
                  event(2, "e2", C, "login-created", "no time", person)).metric_contact_onboarding().first()
    assert (row.total_created, row.completed_login, row.never_setup, row.avg_minutes_to_login) == (1, 1, 0, None)


def test_changes_at_one_time_make_one_interval(spark):
    rows = [event(i, f"e{i}", B, "updated", T.format(day), {"proBusinessId": "b", "status": status, "loginStatus": "X"})
            for i, day, status in ((1, 1, "LEAD"), (2, 2, "GUEST"), (3, 2, "ACTIVE"))]
    found = analytics.attribute_history(feed_of(spark, *rows).events()).filter("attribute = 'business_status'").collect()
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.value) for r in found) == [(1, 2, "LEAD"), (2, None, "ACTIVE")]


def test_states_padded_with_tabs_and_breaks_are_mapped(spark):
    businesses = spark.createDataFrame([("b1", "\tca\n", "ACTIVE"), ("b2", "California", None)],
                                       "pro_business_id string, billing_state string, login_status string")
    states = spark.createDataFrame([("CA", "California")], "state_code string, state_name string")
    row, = analytics.geographic_coverage(businesses, states).collect()
    assert (row.state_code, row.dealers, row.raw_variants) == ("CA", 2, 2)


def test_small_negative_rates_and_bare_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2026-06-01",)], "t string").select(
            text_to_timestamp("t").alias("t"), exact_ratio(F.lit(-1), F.lit(100000)).alias("r")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == datetime(2026, 6, 1) and str(row.r) == "0.0"


def test_revenue_by_program_status(spark):
    program = lambda s: {"proBusinessId": "b1", "rewardsAccount": {"programStatus": s}}
    events = feed_of(spark, event(1, "e1", B, "created", T.format(2), program("PENDING")),
                     event(2, "e2", B, "updated", T.format(5), program("ACTIVE"))).events()
    businesses = spark.createDataFrame([("b1", "100"), ("b2", "100"), ("b3", None)], "pro_business_id string, erp_account_number string")
    revenue = spark.createDataFrame([("100", date(2026, 6, d), Decimal(d)) for d in (1, 2, 4, 5, 9)] + [
        ("999", date(2026, 6, 1), Decimal(50)), ("100", date(2026, 6, 3), None)],
        "erp_account_number string, revenue_date date, revenue_amount decimal(18,2)")
    found = {r.program_status: (int(r.revenue), r.line_count, r.accounts)
             for r in trends.revenue_by_program_status(revenue, businesses, events).collect()}
    assert found == {None: (51, 2, 2), "PENDING": (6, 2, 1), "ACTIVE": (14, 2, 1)}


def test_revenue_against_a_baseline_month(spark):
    rewards = spark.createDataFrame([("b1", datetime(2026, 1, 31, 9))], "pro_business_id string, program_signup_date timestamp_ntz")
    businesses = spark.createDataFrame([("b1", "100")], "pro_business_id string, erp_account_number string")
    revenue = spark.createDataFrame([("100", date(2025, 8, 3), Decimal(40)), ("100", date(2026, 3, 1), Decimal(50)),
                                     ("7", date(2026, 4, 9), None)], "erp_account_number string, revenue_date date, revenue_amount decimal(18,2)")
    found = trends.revenue_vs_baseline_month(revenue, rewards, businesses).orderBy("revenue_month").collect()
    assert [(r.revenue_month.month, int(r.revenue), int(r.baseline_revenue), r.growth_pct) for r in found] == [
        (2, 0, 40, -100.0), (3, 50, 40, 25.0), (4, 0, 40, -100.0)]


def test_stickiness_by_dealer(spark):
    contacts = spark.createDataFrame([("c1", "b1", "OWNER"), ("c2", None, "CO-OWNER"), ("c3", "b1", "TECHNICIAN")],
                                     "pro_contact_id string, pro_business_id string, contact_type string")
    bridge = spark.createDataFrame([("c1", "b1"), ("c2", "b1"), ("c2", "b2"), ("c3", "b3")], "pro_contact_id string, pro_business_id string")
    logins = spark.createDataFrame([("c1", datetime(2026, 6, 30)), ("c1", datetime(2026, 6, 30)), ("c2", datetime(2026, 6, 10)),
                                    ("c2", datetime(2026, 7, 2)), ("c3", datetime(2026, 6, 30))], "user_id string, login_time timestamp_ntz")
    found = trends.stickiness_by_dealer(logins, contacts, bridge, as_timestamp("2026-07-01")).collect()
    assert {r.pro_business_id: (r.users, r.wau, r.mau, r.stickiness, r.last_login_at.day) for r in found} == {
        "b1": (2, 1, 2, 0.5, 30), "b2": (1, 0, 1, 0.0, 10)}


def test_sources_that_disagree(spark):
    businesses = spark.createDataFrame([("b1", "L1", "Pool Co", "1", "BUILDER", None), ("b2", None, "Spa", "2", None, None)],
                                       "pro_business_id string, crm_lead_id string, business_name string, erp_account_number string, "
                                       "primary_business_type string, key_account_type_name string")
    crm = spark.createDataFrame([("L1", None, "pool co\t", "1", "Retail", "", True), ("L1", None, "Old", "9", None, None, False)],
                                "lead_id string, business_id string, company_name string, erp_account_number string, "
                                "primary_business_type string, key_account_group string, is_latest boolean")
    erp = spark.createDataFrame([("b2", "SPA", "2", None, "A"), ("b2", "Spa", "3", None, None), ("x", "Y", "4", None, None)],
                                "business_id string, account_name string, account_number string, business_type string, key_account string")
    found = {tuple(r[:2]): (r.platform_value, r.crm_values, r.erp_values) for r in reconcile.source_discrepancies(businesses, crm, erp).collect()}
    assert found == {("b1", "business_type"): ("BUILDER", ["Retail"], []), ("b2", "erp_account_number"): ("2", [], ["2", "3"])}


def test_a_replaced_log_file_is_parsed_again(spark, tmp_path):
    root, parts = str(tmp_path), []
    for i in (1, 2):
        rows = [event(k, f"e{k}", B, "created", T.format(1), {"proBusinessId": f"b{k}"}) for k in range(i)]
        raw_frame(spark, rows).coalesce(1).write.parquet(f"{root}/{i}")
        parts += (tmp_path / str(i)).glob("*.parquet")
    log = tmp_path / "cdc_log.parquet"
    log.mkdir()
    (log / "part.parquet").write_bytes(parts[0].read_bytes())
    assert jobs.stg_businesses(spark, root).count() == jobs.dedup_events(spark, root).count() == 1
    (log / "part.parquet").write_bytes(parts[1].read_bytes())
    assert jobs.stg_businesses(spark, root).count() == jobs.dedup_events(spark, root).count() == 2
