"""The model graph over one data set: raw tables in, every dataset out.

A ``Feed`` names the folder holding the raw tables and the reporting time ``as_of``.
The raw change feed is parsed once: the parse is written as Parquet below the cluster's
checkpoint folder and read back, so every dataset of the session starts from typed
columns (with nested column pruning) instead of re-parsing JSON text, and the stored
parse outlives any executor. Without a checkpoint folder the parse stays a lazy plan.

Derived datasets are memoised per ``Feed`` so one report that uses a dataset twice
builds one plan, which lets Spark reuse its shuffles.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.functions.time import as_timestamp
from partnerlake.session import ensure_work_dir, new_work_path
from partnerlake.operators import quality
from partnerlake.operators.ranking import dedup_events
from partnerlake.sources import parse, side_feeds
from partnerlake.sources.schemas import EVENT_COLUMNS
from partnerlake.plans import (
    analytics, checks, consent, dimensions, facts, history, incremental, kpis, marts, profiling, reconcile, scorecards,
    staging, trends,
)

# Default reporting time of the bundled reports.
REPORT_AS_OF = datetime(2026, 7, 1)

PARSE_PARTITIONS = "partnerlake.parse.partitions"

_LANDED: dict[tuple[str, str], tuple[str, tuple, frozenset]] = {}  # parse, state of the source, its files
_FEEDS: dict[tuple, tuple[tuple, "Feed"]] = {}
_LOCK = threading.RLock()


def _parse(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The parse of raw rows, ready to be stored. Parsing is the feed's costliest step and runs
    in as many tasks as the raw files have splits; the setting partnerlake.parse.partitions
    deals the rows out to another number first, for logs that arrive in a few large row groups."""
    n = spark.conf.get(PARSE_PARTITIONS, None)
    return parse.without_event_text(parse.land(raw.repartition(int(n)) if n else raw))


def source_state(spark: SparkSession, source: str) -> tuple:
    """What changes when files of a table come, go or are replaced: the number and size of its
    files and the time of its folder's last change. One call, however many files there are."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    summary = files.getContentSummary(path)
    return summary.getFileCount(), summary.getLength(), files.getFileStatus(path).getModificationTime()


def _source_files(spark: SparkSession, source: str) -> frozenset:
    """(path, size, time of change) of every file, read from the listing alone."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    return frozenset(tuple(r) for r in listed.select("path", "length", "modificationTime").collect())


def landed_table(spark: SparkSession, source: str) -> DataFrame:
    """The stored parse of a raw log, brought up to date: raw files that arrived since the last
    call are parsed and appended, all others are left alone. If files went away or were replaced,
    the log is parsed anew. Lazy if there is no work folder."""
    raw = spark.read.parquet(source)
    if new_work_path(spark, "landed") is None:
        return parse.land(raw)
    key, state = (spark.sparkContext.applicationId, source), source_state(spark, source)
    with _LOCK:
        path, last, known = _LANDED.get(key, ("", None, frozenset()))
        if last != state:
            files = _source_files(spark, source)
            if last is None or known - files:
                path = new_work_path(spark, "landed")
                _parse(spark, raw).write.parquet(path)
            elif new := [f[0] for f in files - known]:
                _parse(spark, spark.read.schema(raw.schema).parquet(*new)).write.mode("append").parquet(path)
            _LANDED[key] = path, state, files
        return spark.read.parquet(path)


def store_landed(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Parse a raw log once and store the parse where every later session can open it
    (``Feed.open(..., landed_path=path)``). The raw strings of parsed events are left in
    the raw log; those of quarantined and header rows are kept. ``path`` must be new."""
    _parse(spark, raw).write.parquet(path)


class Feed:
    """Raw tables of one data set and the datasets derived from them.

    ``Feed.open`` returns one shared instance per session, folder and ``as_of`` until new raw
    files arrive, so a session that runs many reports builds each intermediate plan once."""

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of: datetime | str = REPORT_AS_OF,
             landed_path: str | None = None) -> "Feed":
        """The shared model graph of a data set. ``landed_path`` names a parse stored by
        ``store_landed`` or by the ingestion stream; without it the raw log under ``root``
        is parsed once for the session."""
        key = (spark.sparkContext.applicationId, root.rstrip("/"), str(as_of), landed_path)
        state = source_state(spark, landed_path or f"{key[1]}/cdc_log.parquet")
        with _LOCK:
            known, feed = _FEEDS.get(key, (None, None))
            if known != state:  # the log has changed since
                feed = cls(spark, root, as_of, landed_path=landed_path)
                _FEEDS[key] = state, feed
        return feed

    def __init__(self, spark: SparkSession, root: str, as_of: datetime | str = REPORT_AS_OF,
                 materialize: bool = True, raw: DataFrame | None = None, landed_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of_value = as_of
        self.as_of = as_timestamp(as_of)
        self.materialize = materialize
        self._raw = raw
        self.landed_path = landed_path
        self._memo: dict[str, DataFrame] = {}

    # --- inputs -------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("cdc_log")

    def _m(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def landed(self) -> DataFrame:
        if self.landed_path is not None:
            return self._m("landed", lambda: self.spark.read.parquet(self.landed_path).drop("batch_id"))
        if self._raw is not None:
            return self._m("landed", lambda: parse.land(self._raw))
        if not self.materialize:
            return self._m("landed", lambda: parse.land(self.raw()))
        return self._m("landed", lambda: landed_table(self.spark, f"{self.root}/cdc_log.parquet"))

    def events(self) -> DataFrame:
        return self._m("events", lambda: parse.events_of(self.landed()))

    def unique_events(self) -> DataFrame:
        """The envelope of each event id's delivery with the highest offset."""
        return self._m("unique_events", lambda: dedup_events(self.events().select(*EVENT_COLUMNS)))

    def quarantine(self) -> DataFrame:
        return parse.quarantine_of(self.landed())

    def content_rows(self) -> DataFrame:
        return self._m("content_rows", lambda: parse.content_rows_of(self.landed()))

    # --- staging ------------------------------------------------------------------------

    def business_state(self) -> DataFrame:
        return self._m("business_state", lambda: staging.business_state(self.events()))

    def stg_businesses(self) -> DataFrame:
        return self.business_state().select(*staging.STG_BUSINESSES_COLUMNS)

    def stg_businesses_basic(self) -> DataFrame:
        return self._m("stg_businesses_basic", lambda: staging.stg_businesses_basic(self.content_rows()))

    def stg_contacts(self) -> DataFrame:
        return self._m("stg_contacts", lambda: staging.stg_contacts(self.events()))

    def stg_contacts_basic(self) -> DataFrame:
        return self._m("stg_contacts_basic", lambda: staging.stg_contacts_basic(self.content_rows()))

    def stg_distributors(self) -> DataFrame:
        return self._m("stg_distributors", lambda: staging.stg_distributors(self.events()))

    def stg_program_optins(self) -> DataFrame:
        return self._m("stg_program_optins", lambda: staging.stg_program_optins(self.events()))

    def stg_subscriptions(self) -> DataFrame:
        return self._m("stg_subscriptions", lambda: staging.stg_subscriptions(self.events()))

    def stg_leads(self) -> DataFrame:
        return self._m("stg_leads", lambda: staging.stg_leads(self.events()))

    def stg_locations(self) -> DataFrame:
        return staging.stg_locations(self.events())

    def stg_key_account_types(self) -> DataFrame:
        return staging.stg_key_account_types(self.events())

    def stg_guest_technicians(self) -> DataFrame:
        return staging.stg_guest_technicians(self.events())

    def stg_reconciliation(self) -> DataFrame:
        return self._m("stg_reconciliation", lambda: staging.stg_reconciliation(self.events()))

    def stg_business_events(self) -> DataFrame:
        return self._m("stg_business_events", lambda: staging.stg_business_events(self.events()))

    def stg_contact_events(self) -> DataFrame:
        return self._m("stg_contact_events", lambda: staging.stg_contact_events(self.events()))

    def int_dealer_activity(self) -> DataFrame:
        return staging.int_dealer_activity(self.stg_businesses_basic())

    def int_user_activity(self) -> DataFrame:
        return self._m("int_user_activity", lambda: staging.int_user_activity(self.stg_contacts_basic()))

    # --- dimensions ---------------------------------------------------------------------

    def business_profile(self) -> DataFrame:
        return self._m("business_profile", lambda: dimensions.business_profile(
            self.business_state(), self.stg_distributors(), self.stg_program_optins(),
            self.stg_subscriptions(), self.as_of))

    def dim_business_profile(self) -> DataFrame:
        return self.business_profile().select(*dimensions.DIM_BUSINESS_PROFILE_COLUMNS)

    def dim_business_record(self) -> DataFrame:
        return dimensions.dim_business_record(
            staging.business_records(self.events()), self.stg_distributors(), self.stg_program_optins(),
            self.stg_subscriptions(), self.as_of)

    def bridge_contact_business(self) -> DataFrame:
        return self._m("bridge", lambda: dimensions.bridge_contact_business(self.events()))

    def dim_contact(self) -> DataFrame:
        return self._m("dim_contact", lambda: dimensions.dim_contact(
            self.stg_contacts(), self.bridge_contact_business(), self.as_of))

    def dim_dealer(self) -> DataFrame:
        return self._m("dim_dealer", lambda: dimensions.dim_dealer(self.stg_businesses_basic()))

    def dim_user(self) -> DataFrame:
        return self._m("dim_user", lambda: dimensions.dim_user(self.stg_contacts_basic()))

    def dim_contact_merged(self) -> DataFrame:
        return self._m("dim_contact_merged", lambda: dimensions.dim_contact_merged(
            self.events(), self.stg_contacts()))

    def dim_location_embedded(self) -> DataFrame:
        return dimensions.dim_location_embedded(self.events())

    def dim_rewards_program(self) -> DataFrame:
        return self._m("dim_rewards_program", lambda: dimensions.dim_rewards_program(self.events()))

    def dim_sales_rep(self) -> DataFrame:
        return dimensions.dim_sales_rep(self.events())

    def dim_date(self) -> DataFrame:
        bounds = self.events().agg(F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
        return dimensions.dim_date(F.col("first_day"), F.col("last_day"),
                                   bounds.filter(F.col("first_day").isNotNull()))

    # --- facts --------------------------------------------------------------------------

    def dealer_events(self) -> DataFrame:
        return self._m("dealer_events", lambda: facts.fct_dealer_events(self.events()))

    def fct_dealer_events(self) -> DataFrame:
        return self.dealer_events().select(*facts.FCT_DEALER_EVENTS_COLUMNS)

    def fct_contact_events(self) -> DataFrame:
        return self._m("fct_contact_events", lambda: facts.fct_contact_events(self.events()))

    def fct_lead_funnel(self) -> DataFrame:
        return self._m("fct_lead_funnel", lambda: facts.fct_lead_funnel(self.events()))

    def fct_reconciliation(self) -> DataFrame:
        return facts.fct_reconciliation(self.stg_reconciliation())

    # --- marts --------------------------------------------------------------------------

    def metric_dealer_adoption(self) -> DataFrame:
        return marts.metric_dealer_adoption(self.business_profile(), self.dealer_events(), self.as_of)

    def metric_dealer_conversion(self) -> DataFrame:
        return self._m("metric_dealer_conversion", lambda: marts.metric_dealer_conversion(self.fct_lead_funnel()))

    def metric_user_adoption(self) -> DataFrame:
        return marts.metric_user_adoption(self.dim_contact(), self.fct_contact_events(), self.as_of)

    def metric_contact_onboarding(self) -> DataFrame:
        return marts.metric_contact_onboarding(self.fct_contact_events())

    def metric_funnel_daily(self) -> DataFrame:
        return marts.metric_funnel_daily(self.fct_lead_funnel())

    def metric_program_enrollment(self) -> DataFrame:
        return marts.metric_program_enrollment(self.stg_program_optins())

    def metric_distributor_coverage(self) -> DataFrame:
        return marts.metric_distributor_coverage(self.stg_distributors())

    def mart_dealer_adoption(self) -> DataFrame:
        return self._m("mart_dealer_adoption", lambda: marts.mart_dealer_adoption(self.stg_businesses_basic(), self.as_of))

    def mart_user_adoption(self) -> DataFrame:
        return self._m("mart_user_adoption", lambda: marts.mart_user_adoption(self.stg_contacts_basic(), self.as_of))

    def mart_engagement(self) -> DataFrame:
        return marts.mart_engagement(self.int_user_activity(), self.as_of)

    def mart_lead_performance(self) -> DataFrame:
        return self._m("mart_lead_performance", lambda: marts.mart_lead_performance(self.stg_businesses_basic(), self.as_of))

    def vw_dashboard_summary(self) -> DataFrame:
        return marts.vw_dashboard_summary(self.mart_dealer_adoption(), self.mart_user_adoption(), self.as_of)

    def vw_dealer_adoption(self) -> DataFrame:
        return marts.vw_dealer_adoption(self.dim_dealer())

    def vw_user_adoption(self) -> DataFrame:
        return marts.vw_user_adoption(self.dim_user())

    # --- side feeds -----------------------------------------------------------------------

    def crm_leads(self) -> DataFrame:
        return self._m("crm_leads", lambda: side_feeds.load_crm_leads(self.table("crm_leads")))

    def erp_accounts(self) -> DataFrame:
        return self._m("erp_accounts", lambda: side_feeds.load_erp_accounts(self.table("erp_accounts")))

    def revenue_lines(self) -> DataFrame:
        return self._m("revenue_lines", lambda: side_feeds.load_revenue_lines(self.table("revenue_lines")))

    def login_events(self) -> DataFrame:
        return self._m("login_events", lambda: side_feeds.load_login_events(self.table("login_events")))

    def kpi_targets(self) -> DataFrame:
        return self._m("kpi_targets", lambda: side_feeds.load_kpi_targets(self.table("kpi_targets")))

    def land_side_feed_variant(self, table: str = "crm_leads") -> DataFrame:
        return side_feeds.land_variant(self.table(table), table)

    # --- profiling ------------------------------------------------------------------------

    def feed_profile(self) -> DataFrame:
        return profiling.feed_profile(self.landed())

    def event_landscape(self) -> DataFrame:
        return profiling.event_landscape(self.events())

    def value_frequencies(self) -> DataFrame:
        return profiling.value_frequencies(self.events())

    def entity_frequencies(self) -> DataFrame:
        return profiling.entity_frequencies(self.events())

    def changed_field_sets(self) -> DataFrame:
        return profiling.changed_field_sets(self.events())

    def array_element_profile(self) -> DataFrame:
        return profiling.array_element_profile(self.events())

    def array_size_histogram(self) -> DataFrame:
        return profiling.array_size_histogram(self.events())

    def event_timeline(self) -> DataFrame:
        return profiling.event_timeline(self.events())

    def ever_status_kpis(self) -> DataFrame:
        return profiling.ever_status_kpis(self.events(), self.as_of)

    def sample_payloads(self, detail_type_part: str = "creation-failed", n: int = 5) -> DataFrame:
        return profiling.sample_payloads(self.raw(), detail_type_part, n)

    # --- KPI queries ------------------------------------------------------------------------

    def dealer_adoption_any_contact(self) -> DataFrame:
        return kpis.dealer_adoption_any_contact(self.business_profile(), self.dim_contact_merged(),
                                                self.dim_rewards_program(), self.dealer_events(), self.as_of)

    def lead_conversion_summary(self) -> DataFrame:
        return kpis.lead_conversion_summary(self.fct_lead_funnel(), self.dim_rewards_program(), self.stg_businesses())

    def user_adoption_extended(self) -> DataFrame:
        return self._m("user_adoption_extended", lambda: kpis.user_adoption_extended(
            self.dim_contact_merged(), self.stg_contact_events(), self.as_of))

    def dealer_health_scorecard(self) -> DataFrame:
        return kpis.dealer_health_scorecard(self.business_profile(), self.stg_businesses(), self.dim_contact_merged(),
                                            self.stg_distributors(), self.stg_program_optins(),
                                            self.stg_subscriptions(), self.as_of)

    def funnel_daily_detail(self) -> DataFrame:
        return kpis.funnel_daily_detail(self.fct_lead_funnel())

    def registration_trends(self) -> DataFrame:
        return kpis.registration_trends(self.dealer_events())

    def program_decline_rates(self) -> DataFrame:
        return kpis.program_decline_rates(self.stg_program_optins())

    def distributor_coverage_detail(self) -> DataFrame:
        return kpis.distributor_coverage_detail(self.stg_distributors())

    def approval_latency(self) -> DataFrame:
        return kpis.approval_latency(self.fct_lead_funnel())

    def approval_to_activation(self) -> DataFrame:
        return kpis.approval_to_activation(self.fct_lead_funnel(), self.dim_rewards_program())

    def time_to_first_login(self) -> DataFrame:
        return kpis.time_to_first_login(self.stg_contact_events())

    def registration_failure_rate(self) -> DataFrame:
        return kpis.registration_failure_rate(self.fct_lead_funnel())

    def sales_rep_decisions(self) -> DataFrame:
        return kpis.sales_rep_decisions(self.fct_lead_funnel())

    def login_rate_by_type(self) -> DataFrame:
        return kpis.login_rate_by_type(self.fct_contact_events())

    # --- analytics --------------------------------------------------------------------------

    def stickiness(self) -> DataFrame:
        return self._m("stickiness", lambda: analytics.stickiness(
            self.login_events(), self.dim_contact_merged(), self.as_of))

    def revenue_of_active_dealers(self) -> DataFrame:
        return analytics.revenue_of_active_dealers(self.revenue_lines(), self.business_profile(), self.as_of)

    def revenue_growth(self) -> DataFrame:
        return analytics.revenue_growth(self.revenue_lines(), self.dim_rewards_program(), self.stg_businesses())

    def status_transition(self) -> DataFrame:
        return analytics.status_transition(self.stg_business_events())

    def first_login_within(self) -> DataFrame:
        return analytics.first_login_within(self.stg_contact_events())

    def activity_windows(self) -> DataFrame:
        return analytics.activity_windows(self.business_profile(), self.dim_contact_merged(), self.as_of)

    def kpi_actuals(self) -> DataFrame:
        """One row holding the actual value of every KPI that has a target."""
        from partnerlake.operators.joins import combine_summaries
        dealer = self.mart_dealer_adoption().select(F.col("active_dealer_rate"))
        user = self.mart_user_adoption().select(F.col("first_login_rate"))
        conv = self.metric_dealer_conversion().select(
            (F.col("rejection_rate_pct") / 100).alias("lead_rejection_rate"),
            (F.col("avg_seconds_to_approve") / 3600).alias("lead_approval_hours"))
        lead = self.mart_lead_performance().select(F.col("avg_hours_to_rewards_activation").alias("rewards_activation_hours"))
        ext = self.user_adoption_extended().select(F.col("avg_active_users_per_dealer").alias("active_users_per_dealer"))
        stick = self.stickiness().select("dealer_stickiness", "technician_stickiness")
        return combine_summaries(dealer, user, conv, lead, ext, stick).select(
            "*", F.lit(None).cast("double").alias("new_dealer_yoy_growth"),
            F.lit(None).cast("double").alias("total_active_users_growth"))

    def kpi_scorecard(self) -> DataFrame:
        return analytics.kpi_scorecard(self.kpi_targets(), self.kpi_actuals())

    def dealer_segments(self) -> DataFrame:
        return analytics.dealer_segments(self.business_profile(), self.as_of)

    def period_growth(self) -> DataFrame:
        return analytics.period_growth(self.dealer_events())

    def dealer_churn(self) -> DataFrame:
        return analytics.dealer_churn(self.stg_businesses(), self.dealer_events(), self.as_of)

    def distributor_network(self) -> DataFrame:
        return analytics.distributor_network(self.stg_distributors(), self.business_profile())

    def child_status_changes(self) -> DataFrame:
        return analytics.child_status_changes(self.events())

    def optin_time_to_active(self) -> DataFrame:
        return analytics.optin_time_to_active(self.events())

    def product_penetration(self) -> DataFrame:
        return analytics.product_penetration(self.business_profile(), self.stg_program_optins())

    def contact_depth(self) -> DataFrame:
        return analytics.contact_depth(self.dim_contact())

    def funnel_breakdown(self) -> DataFrame:
        return analytics.funnel_breakdown(self.fct_lead_funnel())

    def campaign_attribution(self) -> DataFrame:
        return analytics.campaign_attribution(self.dealer_events(), self.fct_lead_funnel(), self.business_profile())

    def geographic_coverage(self) -> DataFrame:
        return analytics.geographic_coverage(self.stg_businesses(), self.table("state_codes"))

    def reconciliation_health(self) -> DataFrame:
        return analytics.reconciliation_health(self.stg_reconciliation())

    def feed_health(self) -> DataFrame:
        return analytics.feed_health(self.events())

    def lead_lifecycle(self) -> DataFrame:
        return analytics.lead_lifecycle(self.stg_leads(), self.business_state(), self.crm_leads(),
                                        self.dim_rewards_program(), self.login_events())

    def attribute_history(self) -> DataFrame:
        return analytics.attribute_history(self.events())

    def key_account_hierarchy(self) -> DataFrame:
        return analytics.key_account_hierarchy(self.stg_businesses())

    def derive_classification(self) -> DataFrame:
        return analytics.derive_classification(self.business_state())

    # --- reconciliation and the ERP exchange -----------------------------------------------

    def reconcile_dual_key(self) -> DataFrame:
        return reconcile.reconcile_dual_key(self.stg_businesses(), self.erp_accounts())

    def resolve_source_of_truth(self, milestone: int = 3) -> DataFrame:
        return reconcile.resolve_source_of_truth(self.stg_businesses(), self.erp_accounts(), milestone)

    def export_approved_accounts(self, mark: datetime | str = datetime(2026, 6, 1)) -> DataFrame:
        return reconcile.export_approved_accounts(self.events(), as_timestamp(mark))

    def apply_account_responses(self) -> DataFrame:
        return reconcile.apply_account_responses(self.table("account_responses"))

    # --- histories --------------------------------------------------------------------------

    def snapshot_frame(self, first_day: date, last_day: date) -> DataFrame:
        key = f"snapshot_frame:{first_day}:{last_day}"
        return self._m(key, lambda: history.snapshot_frame(self.events(), first_day, last_day))

    def daily_business_snapshot(self, first_day: date = date(2026, 6, 1), last_day: date = date(2026, 6, 30)) -> DataFrame:
        return self.snapshot_frame(first_day, last_day).select(*history.SNAPSHOT_COLUMNS)

    def obt_business_profile(self, day: date = date(2026, 6, 30)) -> DataFrame:
        return history.obt_business_profile(self.stg_businesses(), self.snapshot_frame(day, day), day)

    def snapshot_kpis(self, day: date = date(2026, 6, 30)) -> DataFrame:
        return history.snapshot_kpis(self.snapshot_frame(day, day), day)

    def scd2_dealer_history(self, first_day: date = date(2025, 7, 1), last_day: date = date(2026, 6, 30)) -> DataFrame:
        return history.scd2_dealer_history(self.content_rows(), first_day, last_day)

    def merge_upsert_business_state(self) -> DataFrame:
        ensure_work_dir(self.spark)
        return incremental.merge_by_load_time(self.events(), new_work_path(self.spark, "business-state"))

    # --- checks -----------------------------------------------------------------------------

    def column_tests(self) -> DataFrame:
        return checks.column_tests(self.stg_contacts_basic(), self.stg_businesses_basic(), self.dim_date(),
                                   self.dim_dealer(), self.dim_user(), self.mart_dealer_adoption(),
                                   self.mart_user_adoption())

    def kpi_invariant_checks(self) -> DataFrame:
        return checks.kpi_invariant_checks(self.mart_dealer_adoption(), self.mart_user_adoption())

    def check_freshness(self, limit_hours: int = 6) -> DataFrame:
        return quality.check_freshness(self.raw(), "_loaded_at", self.as_of, limit_hours)

    def check_count_match(self) -> DataFrame:
        return quality.check_count_match([
            ("stg_contacts", self.stg_contacts(), "dim_contact", self.dim_contact()),
            ("stg_businesses", self.stg_businesses(), "dim_business_profile", self.dim_business_profile()),
        ])

    def check_master_rules(self) -> DataFrame:
        return checks.check_master_rules(self.business_state())

    def login_client_mix(self) -> DataFrame:
        return analytics.login_client_mix(self.login_events())

    def revenue_by_category(self) -> DataFrame:
        return analytics.revenue_by_category(self.revenue_lines())

    def dim_business_thin(self) -> DataFrame:
        return dimensions.dim_business_thin(self.business_state())

    def dim_contact_thin(self) -> DataFrame:
        return dimensions.dim_contact_thin(self.stg_contacts(), self.bridge_contact_business())

    def revenue_by_program_status(self) -> DataFrame:
        return trends.revenue_by_program_status(self.revenue_lines(), self.stg_businesses(), self.events())

    def revenue_vs_baseline_month(self, baseline_month: date = date(2025, 8, 1)) -> DataFrame:
        return trends.revenue_vs_baseline_month(self.revenue_lines(), self.dim_rewards_program(),
                                                self.stg_businesses(), baseline_month)

    def stickiness_by_dealer(self) -> DataFrame:
        return trends.stickiness_by_dealer(self.login_events(), self.dim_contact_merged(),
                                           self.bridge_contact_business(), self.as_of)

    def profile_payload_fields(self) -> DataFrame:
        return profiling.profile_payload_fields(self.events())

    def source_discrepancies(self) -> DataFrame:
        return reconcile.source_discrepancies(self.stg_businesses(), self.crm_leads(), self.erp_accounts())

    def top_dealer_cities(self, k: int = 10) -> DataFrame:
        return analytics.top_dealer_cities(self.business_state(), self.table("state_codes"), k)

    def login_retention(self) -> DataFrame:
        return trends.login_retention(self.login_events(), self.dim_contact_merged())

    def missing_offsets(self) -> DataFrame:
        return profiling.missing_offsets(self.landed())

    def payload_schema_catalog(self) -> DataFrame:
        return profiling.payload_schema_catalog(self.raw())

    def dealer_mailing_list(self) -> DataFrame:
        return consent.dealer_mailing_list(self.business_state())

    def erase_deleted_contacts(self) -> DataFrame:
        return consent.erase_deleted_contacts(self.raw(), self.events())

    def account_onboarding_status(self) -> DataFrame:
        return reconcile.account_onboarding_status(self.events(), self.stg_businesses(), self.table("account_responses"), self.as_of)

    def link_account_ids(self) -> DataFrame:
        return reconcile.link_account_ids(self.events(), self.crm_leads(), self.erp_accounts(), self.table("account_responses"))

    def as_known_at(self, as_of: datetime) -> "Feed":
        """The model graph as it stood at an earlier time: only rows that had been loaded and
        logins that had happened by then."""
        then = Feed(self.spark, self.root, as_of)
        then._memo["landed"] = self.landed().filter(F.col("loaded_at") < then.as_of)
        then._memo["login_events"] = self.login_events().filter(F.col("login_time") < then.as_of)
        return then

    def store_scorecard_states(self, times: Sequence[datetime], path: str) -> dict[str, DataFrame]:
        """Rank the log once for the scorecards of several times; `write_scorecard` reads the result."""
        return scorecards.store_states(self.events(), self.content_rows(), times, path)

    def write_scorecard(self, as_of: datetime, path: str, states: dict[str, DataFrame]) -> None:
        """Add the KPI scorecard of one time to a history table; other times stay as they are.
        ``states`` comes from `store_scorecard_states` for that time, perhaps among others."""
        then = self.as_known_at(as_of)
        then._memo |= scorecards.states_at(states, as_of)
        (then.kpi_scorecard().write.mode("overwrite")
         .parquet(f"{path}/as_of={as_of:%Y-%m-%d %H.%M.%S}"))
