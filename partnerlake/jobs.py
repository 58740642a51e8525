"""One entry point per dataset: ``name(spark, root) -> DataFrame``.

``root`` is the folder holding the raw tables as ``<table>.parquet`` (``cdc_log`` and the
side feeds). Each job builds its dataset lazily from the raw tables; the caller decides
whether to collect, write or publish it. Reporting jobs take ``as_of``, the time that
stands in for the wall clock, so a rerun gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.plans.consent import write_cleaned_log
from partnerlake.plans.feed import REPORT_AS_OF, Feed
from partnerlake.plans.history import write_daily_snapshot
from partnerlake.plans.reconcile import announce_accounts, run_account_export, stage_responses
from partnerlake.session import ensure_work_dir, new_work_path
from partnerlake.sources.schemas import EVENT_COLUMNS

# August 2025 to July 2026
HISTORY_MONTHS = [datetime(2025 + (7 + m) // 12, (7 + m) % 12 + 1, 1) for m in range(12)]


def _feed(spark: SparkSession, root: str, as_of: datetime | str = REPORT_AS_OF) -> Feed:
    return Feed.open(spark, root, as_of)


# --- landing ----------------------------------------------------------------------------------

def parse_cdc_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed event envelopes of the raw feed; header rows dropped, bad records out."""
    return _feed(spark, root).events().select(*EVENT_COLUMNS)


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id; the delivery with the highest offset wins."""
    return _feed(spark, root).unique_events()


# --- staging ----------------------------------------------------------------------------------

def stg_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every business from its newest business-master event."""
    return _feed(spark, root).stg_businesses()


def stg_businesses_basic(spark: SparkSession, root: str) -> DataFrame:
    """Latest business by the loader's event time, account number read under the rewards account."""
    return _feed(spark, root).stg_businesses_basic()


def stg_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every contact; deleted contacts stay."""
    return _feed(spark, root).stg_contacts()


def stg_contacts_basic(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact by the loader's event time."""
    return _feed(spark, root).stg_contacts_basic()


def stg_distributors(spark: SparkSession, root: str) -> DataFrame:
    """Current distributor links per business from every business event; removed links survive."""
    return _feed(spark, root).stg_distributors()


def stg_program_optins(spark: SparkSession, root: str) -> DataFrame:
    """Current program enrolment per business and program."""
    return _feed(spark, root).stg_program_optins()


def stg_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Current subscription per business and subscription id."""
    return _feed(spark, root).stg_subscriptions()


def stg_leads(spark: SparkSession, root: str) -> DataFrame:
    """Every lead decision with seconds from submission; redeliveries kept."""
    return _feed(spark, root).stg_leads()


def stg_locations(spark: SparkSession, root: str) -> DataFrame:
    """Latest standalone location per location id."""
    return _feed(spark, root).stg_locations()


def stg_key_account_types(spark: SparkSession, root: str) -> DataFrame:
    """Latest key-account type per id; events without an id form one row."""
    return _feed(spark, root).stg_key_account_types()


def stg_guest_technicians(spark: SparkSession, root: str) -> DataFrame:
    """Latest guest-technician event per contact id."""
    return _feed(spark, root).stg_guest_technicians()


def stg_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconciler run completions with configuration versions and output locations."""
    return _feed(spark, root).stg_reconciliation()


def stg_business_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated business and lead events with flags and a funnel stage."""
    return _feed(spark, root).stg_business_events()


def stg_contact_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated contact events that carry a contact id."""
    return _feed(spark, root).stg_contact_events()


def int_dealer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active, enrolled and never-set-up flags per business of the landing family."""
    return _feed(spark, root).int_dealer_activity()


def int_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Login and role flags per contact of the landing family."""
    return _feed(spark, root).int_user_activity()


# --- dimensions -------------------------------------------------------------------------------

def dim_business_profile(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Business profile with child rollups, product flags, health and login age."""
    return _feed(spark, root, as_of).dim_business_profile()


def dim_contact(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Contacts with the business resolved through the bridge, health and login age."""
    return _feed(spark, root, as_of).dim_contact()


def bridge_contact_business(spark: SparkSession, root: str) -> DataFrame:
    """Every business and primary-contact pair ever seen."""
    return _feed(spark, root).bridge_contact_business()


def dim_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Landing-family dealer dimension with a hashed key."""
    return _feed(spark, root).dim_dealer()


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Landing-family user dimension with a hashed key and role flags."""
    return _feed(spark, root).dim_user()


def dim_contact_merged(spark: SparkSession, root: str) -> DataFrame:
    """One row per contact; the embedded primary contact wins over the standalone record."""
    return _feed(spark, root).dim_contact_merged()


def dim_location_embedded(spark: SparkSession, root: str) -> DataFrame:
    """Latest billing and shipping locations embedded in business events."""
    return _feed(spark, root).dim_location_embedded()


def dim_rewards_program(spark: SparkSession, root: str) -> DataFrame:
    """Rewards account per business from the newest event carrying one."""
    return _feed(spark, root).dim_rewards_program()


def dim_sales_rep(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales representatives on business and lead events."""
    return _feed(spark, root).dim_sales_rep()


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of the days between the feed's first and last event date."""
    return _feed(spark, root).dim_date()


# --- facts ------------------------------------------------------------------------------------

def fct_dealer_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per business-master event id with array sizes, flags and campaign fields."""
    return _feed(spark, root).fct_dealer_events()


def fct_contact_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per keyed contact event id with event-type flags."""
    return _feed(spark, root).fct_contact_events()


def fct_lead_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel events mapped to eight stages with the record's age in seconds."""
    return _feed(spark, root).fct_lead_funnel()


# --- metrics, marts and views -----------------------------------------------------------------

def metric_dealer_adoption(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dealers active in 30 days, enrolled, not set up, inactive and total; creations."""
    return _feed(spark, root, as_of).metric_dealer_adoption()


def metric_dealer_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Funnel stage counts, rejection rate and mean seconds to approval."""
    return _feed(spark, root).metric_dealer_conversion()


def metric_user_adoption(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active and inactive users, new technicians, never set up and first-login rate."""
    return _feed(spark, root, as_of).metric_user_adoption()


def metric_contact_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Per contact type: created, first login completed, rate and minutes to login."""
    return _feed(spark, root).metric_contact_onboarding()


def metric_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: funnel stage counts, approval rate and mean seconds to approval."""
    return _feed(spark, root).metric_funnel_daily()


def metric_program_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Per program: dealers by opt-in status and activation rate."""
    return _feed(spark, root).metric_program_enrollment()


def metric_distributor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per distributor: dealers by link status and active share."""
    return _feed(spark, root).metric_distributor_coverage()


def mart_dealer_adoption(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Landing-family dealer counts, active rate and status against 0.90."""
    return _feed(spark, root, as_of).mart_dealer_adoption()


def mart_user_adoption(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Landing-family user counts, login rate and status against 0.75."""
    return _feed(spark, root, as_of).mart_user_adoption()


def mart_engagement(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Total, active and active-technician users; stickiness pending."""
    return _feed(spark, root, as_of).mart_engagement()


def mart_lead_performance(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Lead and active counts and mean hours from creation to rewards signup."""
    return _feed(spark, root, as_of).mart_lead_performance()


def vw_dashboard_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Both adoption marts in one row."""
    return _feed(spark, root, as_of).vw_dashboard_summary()


def vw_dealer_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Dealer detail with an activity status."""
    return _feed(spark, root).vw_dealer_adoption()


def vw_user_adoption(spark: SparkSession, root: str) -> DataFrame:
    """User detail with an activity status."""
    return _feed(spark, root).vw_user_adoption()


# --- side feeds, profiling, KPIs, analytics, histories and checks --------------------------


def load_crm_leads(spark: SparkSession, root: str) -> DataFrame:
    """CRM lead versions with null tokens, typed times and the latest version flagged."""
    return _feed(spark, root).crm_leads()


def load_erp_accounts(spark: SparkSession, root: str) -> DataFrame:
    """ERP dealer accounts with null tokens, typed dates, joined phone and a boolean flag."""
    return _feed(spark, root).erp_accounts()


def load_revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """ERP revenue lines, one per invoice line."""
    return _feed(spark, root).revenue_lines()


def load_kpi_targets(spark: SparkSession, root: str) -> DataFrame:
    """KPI targets with the direction of each."""
    return _feed(spark, root).kpi_targets()


def land_side_feed_variant(spark: SparkSession, root: str) -> DataFrame:
    """The CRM export landed schemaless, one semi-structured object per row."""
    return _feed(spark, root).land_side_feed_variant()


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw-feed profile before deduplication."""
    return _feed(spark, root).feed_profile()


def event_landscape(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per event type, source, action, domain, sub-domain and service."""
    return _feed(spark, root).event_landscape()


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and businesses per business status and login status."""
    return _feed(spark, root).value_frequencies()


def entity_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Businesses that ever carried each business status."""
    return _feed(spark, root).entity_frequencies()


def changed_field_sets(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per exact list of updated fields."""
    return _feed(spark, root).changed_field_sets()


def array_element_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distributor elements by name and status across every delivery."""
    return _feed(spark, root).array_element_profile()


def array_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Business deliveries per distributor-list size."""
    return _feed(spark, root).array_size_histogram()


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per day and event type."""
    return _feed(spark, root).event_timeline()


def ever_status_kpis(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dealers ever active, stale, enrolled or pending in the raw feed."""
    return _feed(spark, root, as_of).ever_status_kpis()


def sample_payloads(spark: SparkSession, root: str) -> DataFrame:
    """A few raw creation-failure payloads for inspection."""
    return _feed(spark, root).sample_payloads()


def dealer_adoption_any_contact(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dealer adoption counted on any of a dealer's contacts."""
    return _feed(spark, root, as_of).dealer_adoption_any_contact()


def lead_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Guest-to-lead share, lead rejection rate and approval latency."""
    return _feed(spark, root).lead_conversion_summary()


def user_adoption_extended(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """User adoption with an exact created test and minutes to first login."""
    return _feed(spark, root, as_of).user_adoption_extended()


def dealer_health_scorecard(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Health per dealer and contact with active child counts."""
    return _feed(spark, root, as_of).dealer_health_scorecard()


def funnel_daily_detail(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel with every stage apart and a lead-only approval rate."""
    return _feed(spark, root).funnel_daily_detail()


def registration_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly registrations, failures and sources."""
    return _feed(spark, root).registration_trends()


def program_decline_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per program: activation and decline rates at two places."""
    return _feed(spark, root).program_decline_rates()


def distributor_coverage_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per distributor: dealers by link status and link source."""
    return _feed(spark, root).distributor_coverage_detail()


def approval_latency(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, minimum and maximum seconds to approval."""
    return _feed(spark, root).approval_latency()


def approval_to_activation(spark: SparkSession, root: str) -> DataFrame:
    """Per approval, hours until rewards signup."""
    return _feed(spark, root).approval_to_activation()


def time_to_first_login(spark: SparkSession, root: str) -> DataFrame:
    """Per login-creation event, hours since the first creation record."""
    return _feed(spark, root).time_to_first_login()


def registration_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of registration attempts that failed."""
    return _feed(spark, root).registration_failure_rate()


def sales_rep_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Leads approved and rejected per sales representative."""
    return _feed(spark, root).sales_rep_decisions()


def login_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """First-login rate overall and per contact type."""
    return _feed(spark, root).login_rate_by_type()


def stickiness(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dealer WAU/MAU and technician DAU/MAU against targets."""
    return _feed(spark, root, as_of).stickiness()


def revenue_of_active_dealers(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Last year's revenue of healthy dealers."""
    return _feed(spark, root, as_of).revenue_of_active_dealers()


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Revenue 90 days before and after rewards signup per enrolled dealer."""
    return _feed(spark, root).revenue_growth()


def status_transition(spark: SparkSession, root: str) -> DataFrame:
    """Guest-to-lead and lead-to-active conversion."""
    return _feed(spark, root).status_transition()


def first_login_within(spark: SparkSession, root: str) -> DataFrame:
    """Share of created contacts with a first login within 7 and 14 days."""
    return _feed(spark, root).first_login_within()


def activity_windows(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active dealers and users over 30, 90 and 365 days by segment."""
    return _feed(spark, root, as_of).activity_windows()


def kpi_scorecard(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every KPI with actual, target, variance and status."""
    return _feed(spark, root, as_of).kpi_scorecard()


def dealer_segments(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dealer counts and mean age per attribute value."""
    return _feed(spark, root, as_of).dealer_segments()


def period_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly new registrations with month-over-month change."""
    return _feed(spark, root).period_growth()


def dealer_churn(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active dealers silent for 60 days or more."""
    return _feed(spark, root, as_of).dealer_churn()


def distributor_network(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the distributor network."""
    return _feed(spark, root).distributor_network()


def child_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of distributor links between business events."""
    return _feed(spark, root).child_status_changes()


def optin_time_to_active(spark: SparkSession, root: str) -> DataFrame:
    """Hours from program opt-in to the program showing active."""
    return _feed(spark, root).optin_time_to_active()


def product_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Program and subscription penetration among dealers."""
    return _feed(spark, root).product_penetration()


def contact_depth(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Contacts per dealer by role, deletions and orphans."""
    return _feed(spark, root, as_of).contact_depth()


def funnel_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Funnel outcomes per type, source, rep, weekday and failure reason."""
    return _feed(spark, root).funnel_breakdown()


def campaign_attribution(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Registrations, approvals and enrolments per campaign source."""
    return _feed(spark, root, as_of).campaign_attribution()


def geographic_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Dealers per US state after mapping codes and names."""
    return _feed(spark, root).geographic_coverage()


def reconciliation_health(spark: SparkSession, root: str) -> DataFrame:
    """Reconciler runs per day and configuration changes."""
    return _feed(spark, root).reconciliation_health()


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate rate, broker lag and business-id completeness."""
    return _feed(spark, root).feed_health()


def lead_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per lead from submission to first login."""
    return _feed(spark, root).lead_lifecycle()


def attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Change-only histories of business and login status."""
    return _feed(spark, root).attribute_history()


def key_account_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Key-account role and group primary of every business."""
    return _feed(spark, root).key_account_hierarchy()


def derive_classification(spark: SparkSession, root: str) -> DataFrame:
    """Derived channel against the channel in the feed."""
    return _feed(spark, root).derive_classification()


def reconcile_dual_key(spark: SparkSession, root: str) -> DataFrame:
    """Platform businesses matched to ERP accounts."""
    return _feed(spark, root).reconcile_dual_key()


def resolve_source_of_truth(spark: SparkSession, root: str) -> DataFrame:
    """Golden dealer records by migration milestone."""
    return _feed(spark, root).resolve_source_of_truth()


def _folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Where a job keeps its tables: the given folder, or a new one in the work folder."""
    ensure_work_dir(spark)
    return folder or new_work_path(spark, purpose)


def export_approved_accounts(spark: SparkSession, root: str, mark: datetime = datetime(2026, 6, 1),
                             folder: str | None = None) -> DataFrame:
    """Newly approved businesses for the ERP account-creation feed. They are written as CSV files, and
    the next run over the same folder exports only later approvals; `mark` is for the first."""
    store = run_account_export(_feed(spark, root).events(), _folder(spark, folder, "account-exports"), mark)
    return store.read("exports")


def apply_account_responses(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """ERP responses applied per business. Those to retry and terminal errors are stored for the next
    export and for people to look at."""
    applied = _feed(spark, root).apply_account_responses()
    stage_responses(applied, _folder(spark, folder, "account-responses"))
    return applied


def daily_business_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per business and day: counts, login age and health as each day's build saw them. The days are
    stored one by one; others in the same folder stay as they are."""
    return write_daily_snapshot(_feed(spark, root).daily_business_snapshot(), _folder(spark, folder, "daily-snapshot"))


def obt_business_profile(spark: SparkSession, root: str) -> DataFrame:
    """Business attributes with one day's snapshot measures."""
    return _feed(spark, root).obt_business_profile()


def snapshot_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Adoption KPIs from one day's snapshot."""
    return _feed(spark, root).snapshot_kpis()


def scd2_dealer_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily type-2 history of dealer status columns."""
    return _feed(spark, root).scd2_dealer_history()


def merge_upsert_business_state(spark: SparkSession, root: str) -> DataFrame:
    """Business state maintained by merging the events of each month of load into the stored state."""
    return _feed(spark, root).merge_upsert_business_state()


def column_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the declared column tests."""
    return _feed(spark, root).column_tests()


def kpi_invariant_checks(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Adoption-mart rows with impossible values."""
    return _feed(spark, root, as_of).kpi_invariant_checks()


def check_freshness(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Alert row when the newest landed row is older than six hours."""
    return _feed(spark, root, as_of).check_freshness()


def check_count_match(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Staging and dimension pairs whose row counts differ."""
    return _feed(spark, root, as_of).check_count_match()


def check_master_rules(spark: SparkSession, root: str) -> DataFrame:
    """Business master records breaking a documented rule."""
    return _feed(spark, root).check_master_rules()


# --- the scheduled build ------------------------------------------------------------------------

def hourly_model_build(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Run the scheduled build into a fresh folder below the cluster's checkpoint folder
    and return the published dashboard summary."""
    from partnerlake.plans.build import read_published, run_build
    from partnerlake.session import new_work_path
    out_dir = new_work_path(spark, "build")
    if out_dir is None:
        raise RuntimeError("the build needs a shared folder: set spark.checkpoint.dir")
    run_build(spark, root, out_dir, as_of)
    return read_published(spark, out_dir, "vw_dashboard_summary")


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that could not be parsed, with the reason, kept for replay."""
    return _feed(spark, root).quarantine()


def login_client_mix(spark: SparkSession, root: str) -> DataFrame:
    """Logins, users and logins per user per month and client."""
    return _feed(spark, root).login_client_mix()


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines, revenue and billed accounts per month and product category."""
    return _feed(spark, root).revenue_by_category()


def dim_business_record(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute of every dealer, with its child figures and health."""
    return _feed(spark, root).dim_business_record()


def dim_business_thin(spark: SparkSession, root: str) -> DataFrame:
    """Business attributes without measures."""
    return _feed(spark, root).dim_business_thin()


def dim_contact_thin(spark: SparkSession, root: str) -> DataFrame:
    """Contact attributes with the bridged business, without health or login age."""
    return _feed(spark, root).dim_contact_thin()


# --- trends -----------------------------------------------------------------------------------

def revenue_by_program_status(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by the rewards program status that the dealer had on the invoice date."""
    return _feed(spark, root).revenue_by_program_status()


def revenue_vs_baseline_month(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolled dealer's months after signup against a baseline month."""
    return _feed(spark, root).revenue_vs_baseline_month()


def stickiness_by_dealer(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly over monthly active owners per dealer, and when the last one logged in."""
    return _feed(spark, root, as_of).stickiness_by_dealer()


def profile_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """How often combinations of chosen payload fields occur."""
    return _feed(spark, root).profile_payload_fields()


def source_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Master data that differ between platform, CRM and ERP."""
    return _feed(spark, root).source_discrepancies()


def kpi_scorecard_history(spark: SparkSession, root: str, months: Sequence[datetime] = HISTORY_MONTHS) -> DataFrame:
    """The KPI scorecard as it stood at the start of each month. Each month is computed and
    stored by itself, so adding one leaves the others alone."""
    ensure_work_dir(spark)
    path, feed = new_work_path(spark, "scorecards"), _feed(spark, root)
    states = feed.store_scorecard_states(months, new_work_path(spark, "scorecard-states"))
    for month in months:
        feed.write_scorecard(month, path, states)
    return spark.read.parquet(path).select(
        F.to_timestamp_ntz(F.col("as_of").cast("string"), F.lit("yyyy-MM-dd HH.mm.ss")).alias("as_of"),
        "kpi_name", "actual", "target_value", "variance", "rag_status")


# --- contacts, accounts and places -------------------------------------------------------------

def top_dealer_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The cities with the most dealers in each state."""
    return _feed(spark, root).top_dealer_cities(k)


def login_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users still log in months after their first login."""
    return _feed(spark, root).login_retention()


def missing_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Broker records that never reached the raw log."""
    return _feed(spark, root).missing_offsets()


def payload_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every field that events carry, with its types and when it appeared."""
    return _feed(spark, root).payload_schema_catalog()


def dealer_mailing_list(spark: SparkSession, root: str) -> DataFrame:
    """Dealers that agreed to marketing mail, once per email address."""
    return _feed(spark, root).dealer_mailing_list()


def erase_deleted_contacts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The raw log without the personal data of deleted contacts, stored below `folder` or, if none is
    given, in the work folder."""
    return write_cleaned_log(_feed(spark, root).erase_deleted_contacts(), _folder(spark, folder, "cleaned-log"))


def account_onboarding_status(spark: SparkSession, root: str, as_of=REPORT_AS_OF, folder: str | None = None) -> DataFrame:
    """Every approved dealer's way to its ERP account and active rewards. New accounts are announced
    by events below `folder` or, if none is given, in the work folder."""
    status = _feed(spark, root, as_of).account_onboarding_status()
    announce_accounts(status, _folder(spark, folder, "account-events"))
    return status


def link_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Business ids, CRM leads and ERP accounts that belong together."""
    return _feed(spark, root).link_account_ids()
