"""The scheduled build: staging, dimensions, facts and marts from the raw feed, then the
data tests, the type-2 dealer history, and publication of the dashboard summary.

Every run writes into its own folder. Each model reads the tables written before it, as
a warehouse build does, so nothing is computed twice. Publication is the last step: a
numbered pointer to the run's folder is added only after every table is written and
the blocking checks pass; readers take the newest. A failed run therefore leaves the previous publication in
place, and a rerun with the same input and ``as_of`` writes identical tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.plans import checks, dimensions, history, marts, staging
from partnerlake.plans.feed import REPORT_AS_OF, Feed
from partnerlake.sources.sinks import publish_view, read_existing, write_table

POINTER = "_published"


class BuildFailed(RuntimeError):
    """A blocking data test returned rows; nothing was published."""


@dataclass
class BuildResult:
    build_dir: str
    summary: DataFrame
    warnings: DataFrame


def published_dir(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest published run, or None before the first one."""
    runs = read_existing(spark, f"{out_dir}/{POINTER}")
    return None if runs is None else runs.agg(F.max_by("path", "n")).first()[0]


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    current = published_dir(spark, out_dir)
    if current is None:
        raise FileNotFoundError(f"nothing published under {out_dir}")
    return spark.read.parquet(f"{current}/{table}")


def run_build(spark: SparkSession, root: str, out_dir: str, as_of: datetime | str = REPORT_AS_OF) -> BuildResult:
    """Run the whole build once over the raw tables under ``root``.

    KPI invariants and failures of key columns (repeated or missing keys) block publication.
    Other column tests are recorded as warnings: their accepted-value lists miss statuses that
    the platform sends."""
    feed = Feed(spark, root, as_of)
    run_dir = f"{out_dir}/runs/{uuid.uuid4().hex}"

    def write(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        write_table(df, f"{run_dir}/{name}", [partition_by] if partition_by else [])
        return spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")  # readable without a row too

    # staging
    stg_businesses = write("stg_businesses", feed.stg_businesses())
    stg_businesses_basic = write("stg_businesses_basic", feed.stg_businesses_basic())
    stg_contacts = write("stg_contacts", feed.stg_contacts())
    stg_contacts_basic = write("stg_contacts_basic", feed.stg_contacts_basic())
    stg_distributors = write("stg_distributors", feed.stg_distributors())
    stg_optins = write("stg_program_optins", feed.stg_program_optins())
    stg_subscriptions = write("stg_subscriptions", feed.stg_subscriptions())
    write("stg_leads", feed.stg_leads())
    write("stg_locations", feed.stg_locations())
    write("stg_key_account_types", feed.stg_key_account_types())
    write("stg_reconciliation", feed.stg_reconciliation())
    write("stg_guest_technicians", feed.stg_guest_technicians())
    write("stg_business_events", feed.stg_business_events())
    write("stg_contact_events", feed.stg_contact_events())
    write("kpi_targets", feed.kpi_targets())
    bridge = write("bridge_contact_business", feed.bridge_contact_business())

    # dimensions
    profile = write("dim_business_profile", dimensions.dim_business_profile(
        stg_businesses, stg_distributors, stg_optins, stg_subscriptions, feed.as_of))
    dim_contact = write("dim_contact", dimensions.dim_contact(stg_contacts, bridge, feed.as_of))
    dim_dealer = write("dim_dealer", dimensions.dim_dealer(stg_businesses_basic))
    dim_user = write("dim_user", dimensions.dim_user(stg_contacts_basic))
    dim_date = write("dim_date", feed.dim_date())
    write("dim_contact_merged", dimensions.dim_contact_merged(feed.events(), stg_contacts))
    write("dim_location_embedded", feed.dim_location_embedded())
    write("dim_rewards_program", feed.dim_rewards_program())
    write("dim_sales_rep", feed.dim_sales_rep())

    # facts
    dealer_events = write("fct_dealer_events", feed.fct_dealer_events(), "event_date")
    contact_events = write("fct_contact_events", feed.fct_contact_events(), "event_date")
    funnel = write("fct_lead_funnel", feed.fct_lead_funnel(), "event_date")

    # metrics and marts
    write("metric_dealer_adoption", marts.metric_dealer_adoption(profile, dealer_events, feed.as_of))
    write("metric_dealer_conversion", marts.metric_dealer_conversion(funnel))
    write("metric_user_adoption", marts.metric_user_adoption(dim_contact, contact_events, feed.as_of))
    write("metric_contact_onboarding", marts.metric_contact_onboarding(contact_events))
    write("metric_funnel_daily", marts.metric_funnel_daily(funnel))
    write("metric_program_enrollment", marts.metric_program_enrollment(stg_optins))
    write("metric_distributor_coverage", marts.metric_distributor_coverage(stg_distributors))
    dealer_mart = write("mart_dealer_adoption", marts.mart_dealer_adoption(stg_businesses_basic, feed.as_of))
    user_mart = write("mart_user_adoption", marts.mart_user_adoption(stg_contacts_basic, feed.as_of))
    user_activity = write("int_user_activity", staging.int_user_activity(stg_contacts_basic))
    write("mart_engagement", marts.mart_engagement(user_activity, feed.as_of))
    write("mart_lead_performance", marts.mart_lead_performance(stg_businesses_basic, feed.as_of))
    summary = write("vw_dashboard_summary", marts.vw_dashboard_summary(dealer_mart, user_mart, feed.as_of))

    # data tests
    results = {
        "column_tests": checks.column_tests(stg_contacts_basic, stg_businesses_basic, dim_date, dim_dealer,
                                            dim_user, dealer_mart, user_mart),
        "kpi_invariant_checks": checks.kpi_invariant_checks(dealer_mart, user_mart),
    }
    written = {name: write(f"_checks_{name}", df) for name, df in results.items()}
    blocking = {"kpi_invariant_checks": written["kpi_invariant_checks"],
                "column_tests": checks.key_failures(written["column_tests"])}
    for name, rows in blocking.items():
        if failing := rows.count():
            raise BuildFailed(f"{name} returned {failing} rows; see {run_dir}/_checks_{name}")

    # type-2 dealer history: this run applied to the published history
    previous = published_dir(spark, out_dir)
    current_dealers = dim_dealer.select("dealer_id", "last_updated_at", *history.DEALER_TRACKED)
    if previous is None:
        empty = current_dealers.limit(0).select(
            "dealer_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"), *history.DEALER_TRACKED)
        prior = empty
    else:
        prior = spark.read.parquet(f"{previous}/snap_dealer_status")
    write("snap_dealer_status", history.scd2_apply_run(prior, current_dealers))

    # publish
    n = 0 if previous is None else read_existing(spark, f"{out_dir}/{POINTER}").agg(F.max("n")).first()[0]
    spark.createDataFrame([(n + 1, run_dir)], "n long, path string").coalesce(1).write.mode("append").parquet(
        f"{out_dir}/{POINTER}")
    publish_view(summary, "vw_dashboard_summary")
    return BuildResult(run_dir, summary, written["column_tests"])
