"""KPI queries beyond the marts: adoption on any contact, lead conversion, health
scorecards, funnel detail, registration trends and latency reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import classify, never_null
from partnerlake.functions.rates import exact_ratio
from partnerlake.functions.time import boundary_diff, is_recent, week_start
from partnerlake.operators.aggregates import distinct_by_condition
from partnerlake.operators.joins import combine_summaries
from partnerlake.operators.ranking import earliest_by_key
from partnerlake.plans.dimensions import ACTIVE_WINDOW_DAYS
from partnerlake.plans.marts import APPROVED

STAGE_COLUMNS = {
    "GUEST": "guests", "LEAD_CREATED": "leads_created", "BUSINESS_CREATED": "businesses_created",
    "LEAD_APPROVED": "leads_approved", "BUSINESS_APPROVED": "businesses_approved",
    "LEAD_REJECTED": "leads_rejected", "BUSINESS_REJECTED": "businesses_rejected",
    "CREATION_FAILED": "creation_failed",
}


def _stage_in(names) -> Column:
    return F.col("funnel_stage").isin(list(names))


def dealer_adoption_any_contact(profile: DataFrame, contacts: DataFrame, rewards: DataFrame,
                                dealer_events: DataFrame, as_of: Column) -> DataFrame:
    """Dealer adoption on any of a dealer's contacts; a dealer can be both active and
    inactive."""
    login = F.col("login_status")
    recent = is_recent(F.col("last_login_date"), as_of, ACTIVE_WINDOW_DAYS)
    per_dealer_contacts = contacts.filter(F.col("pro_business_id").isNotNull()).groupBy("pro_business_id").agg(
        F.max(never_null((login == "ACTIVE") & recent).cast("int")).alias("c_active"),
        F.max(never_null((login == "ACTIVE") & ~recent).cast("int")).alias("c_inactive"),
        F.max(never_null(login == "PENDING").cast("int")).alias("c_pending"),
    )
    dealers = (profile.select("pro_business_id", "business_status")
               .join(per_dealer_contacts, "pro_business_id", "left")
               .join(rewards.select("pro_business_id", F.col("program_status").alias("rp_status")),
                     "pro_business_id", "left"))
    counts = dealers.agg(
        F.count_if(F.col("c_active") == 1).alias("active_dealers_30d"),
        F.count_if(F.col("c_inactive") == 1).alias("inactive_dealers"),
        F.count_if(F.col("c_pending") == 1).alias("dealers_not_setup"),
        F.count_if(never_null((F.col("business_status") == "ACTIVE") & (F.col("rp_status") == "ACTIVE"))).alias("enrolled_dealers"),
        F.count(F.lit(1)).alias("total_dealers"),
    )
    created = dealer_events.agg(F.count_if(F.col("is_created_event") == 1).alias("new_dealers_created"))
    return combine_summaries(counts, created).select(
        "active_dealers_30d", "inactive_dealers", "dealers_not_setup", "enrolled_dealers",
        "new_dealers_created", "total_dealers")


def lead_conversion_summary(funnel: DataFrame, rewards: DataFrame, businesses: DataFrame) -> DataFrame:
    """Guest-to-lead share, lead-only rejection rate, approval latency and hours from
    rewards signup to the business's latest event. Absent stages give NULL, not 0."""
    def stage_count(name: str) -> Column:
        n = F.count_if(F.col("funnel_stage") == name)
        return F.when(n > 0, n)
    lead_ok = (F.col("funnel_stage") == "LEAD_APPROVED") & F.col("seconds_in_stage").isNotNull()
    agg = funnel.agg(
        stage_count("GUEST").alias("guests"),
        stage_count("LEAD_CREATED").alias("leads"),
        stage_count("LEAD_APPROVED").alias("leads_approved"),
        stage_count("LEAD_REJECTED").alias("leads_rejected"),
        F.avg(F.when(lead_ok, F.col("seconds_in_stage")).cast("double")).alias("avg_approval_seconds"),
        F.max(F.when(lead_ok, F.col("seconds_in_stage"))).alias("max_approval_seconds"),
    )
    signup = (rewards.filter(F.col("program_signup_date").isNotNull())
              .select("pro_business_id", "program_signup_date")
              .join(businesses.select("pro_business_id", F.col("event_ts").alias("last_event_ts")), "pro_business_id")
              .agg(F.avg(boundary_diff("HOUR", F.col("program_signup_date"), F.col("last_event_ts")).cast("double"))
                   .alias("avg_hours_signup_to_last_event")))
    return combine_summaries(agg, signup).select(
        "guests", "leads", "leads_approved", "leads_rejected",
        exact_ratio(F.col("leads"), F.col("guests") + F.col("leads"), 100, 2).alias("lead_share_pct"),
        exact_ratio(F.col("leads_rejected"), F.col("leads_approved") + F.col("leads_rejected"), 100, 2).alias("lead_rejection_pct"),
        "avg_approval_seconds", "max_approval_seconds", "avg_hours_signup_to_last_event")


def user_adoption_extended(contacts: DataFrame, contact_events: DataFrame, as_of: Column) -> DataFrame:
    """User adoption with an exact created test, minutes to first login and mean active
    users per dealer."""
    active = F.col("login_status") == "ACTIVE"
    stale = ~is_recent(F.col("last_login_date"), as_of, ACTIVE_WINDOW_DAYS)
    dim = contacts.agg(
        F.count_if(never_null(active)).alias("total_active_users"),
        F.count_if(never_null(active & stale)).alias("inactive_users"))
    per_dealer = (contacts.filter(never_null(active) & F.col("pro_business_id").isNotNull())
                  .groupBy("pro_business_id").agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.avg(F.col("n").cast("double")).alias("avg_active_users_per_dealer")))
    per_contact = contact_events.groupBy("pro_contact_id").agg(
        F.min(F.when(F.col("action") == "created", F.col("event_ts"))).alias("created_at"),
        F.min(F.when(F.col("action") == "login-created", F.col("event_ts"))).alias("login_at"),
        F.max((F.col("action") == "created").cast("int")).alias("is_created"),
        F.max((F.col("action") == "login-created").cast("int")).alias("is_login"),
    ).withColumn("minutes", boundary_diff("MINUTE", F.col("created_at"), F.col("login_at")))
    ev = per_contact.agg(
        F.count_if(F.col("is_created") == 1).alias("created"),
        F.count_if(F.col("is_login") == 1).alias("login_created"),
        F.count_if((F.col("is_created") == 1) & (F.col("is_login") == 1)).alias("_both"),
        F.avg(F.col("minutes").cast("double")).alias("avg_minutes_to_login"),
        F.max("minutes").alias("max_minutes_to_login"),
    )
    return combine_summaries(dim, ev, per_dealer).select(
        "total_active_users", "inactive_users", "created", "login_created",
        (F.col("created") - F.col("_both")).alias("users_never_setup"),
        exact_ratio(F.col("_both"), F.col("created"), 100, 1).alias("first_login_rate_pct"),
        "avg_minutes_to_login", "max_minutes_to_login", "avg_active_users_per_dealer")


def dealer_health_scorecard(profile: DataFrame, businesses: DataFrame, contacts: DataFrame,
                            distributors: DataFrame, optins: DataFrame, subscriptions: DataFrame,
                            as_of: Column) -> DataFrame:
    """Per dealer and contact: four-way health from the contact's login and counts of
    active distributors, programs and subscriptions."""
    def active_count(df: DataFrame, status: str, alias: str) -> DataFrame:
        return df.filter(F.col(status) == "ACTIVE").groupBy("pro_business_id").agg(F.count(F.lit(1)).alias(alias))
    dealers = (profile.select("pro_business_id")
               .join(businesses.select("pro_business_id", "business_name"), "pro_business_id", "left")
               .join(active_count(distributors, "distributor_account_status", "active_distributors"), "pro_business_id", "left")
               .join(active_count(optins, "program_status", "active_programs"), "pro_business_id", "left")
               .join(active_count(subscriptions, "subscription_status", "active_subscriptions"), "pro_business_id", "left")
               .fillna({"active_distributors": 0, "active_programs": 0, "active_subscriptions": 0}))
    c = contacts.filter(F.col("pro_business_id").isNotNull()).select(
        "pro_business_id", "pro_contact_id", "contact_type", "login_status", "last_login_date")
    joined = dealers.join(c, "pro_business_id", "left")
    login = F.col("login_status")
    health = classify([
        ((login == "ACTIVE") & is_recent(F.col("last_login_date"), as_of, ACTIVE_WINDOW_DAYS), "HEALTHY"),
        (login == "ACTIVE", "AT_RISK"),
        (login == "PENDING", "NOT_ONBOARDED"),
    ], "UNKNOWN")
    return joined.select("pro_business_id", "business_name", "pro_contact_id", "contact_type",
                         "login_status", health.alias("health"), "active_distributors",
                         "active_programs", "active_subscriptions")


def funnel_daily_detail(funnel: DataFrame) -> DataFrame:
    """Daily funnel with every stage apart and a lead-only approval rate."""
    counts = [F.count_if(F.col("funnel_stage") == s).alias(c) for s, c in STAGE_COLUMNS.items()]
    agg = funnel.groupBy("event_date").agg(*counts, F.count(F.lit(1)).alias("total_events"))
    return agg.select(
        "event_date", *STAGE_COLUMNS.values(), "total_events",
        exact_ratio(F.col("leads_approved"), F.col("leads_approved") + F.col("leads_rejected"), 100, 2)
        .alias("lead_approval_pct"))


def registration_trends(dealer_events: DataFrame) -> DataFrame:
    """Weekly registrations, leads, guests, failures and failure rate, split by source,
    with distributor links of the registrations."""
    rows = dealer_events.filter(((F.col("is_created_event") == 1) | (F.col("is_creation_failed") == 1))
                                & F.col("event_date").isNotNull())
    created = F.col("is_created_event") == 1
    agg = rows.groupBy(week_start(F.col("event_date")).alias("week_start")).agg(
        F.count_if(created).alias("registrations"),
        F.count_if(created & never_null(F.col("business_status") == "LEAD")).alias("leads"),
        F.count_if(created & never_null(F.col("business_status") == "GUEST")).alias("guests"),
        F.count_if(F.col("is_creation_failed") == 1).alias("failures"),
        F.count_if(created & never_null(F.col("registration_source") == "PROWEB")).alias("proweb_registrations"),
        F.count_if(created & never_null(F.col("registration_source") == "MANUAL")).alias("manual_registrations"),
        F.coalesce(F.sum(F.when(created, F.col("distributor_count"))), F.lit(0)).cast("bigint").alias("distributor_links"),
    )
    return agg.select(
        "week_start", "registrations", "leads", "guests", "failures",
        exact_ratio(F.col("failures"), F.col("registrations") + F.col("failures"), 100, 2).alias("failure_pct"),
        "proweb_registrations", "manual_registrations", "distributor_links")


def program_decline_rates(optins: DataFrame) -> DataFrame:
    """Per program: enrolment counts with activation and decline rates at two places."""
    from partnerlake.plans.marts import metric_program_enrollment
    base = metric_program_enrollment(optins, places=2)
    return base.withColumn("decline_rate_pct",
                           exact_ratio(F.col("declined_count"), F.col("total_enrolled"), 100, 2))


def distributor_coverage_detail(distributors: DataFrame) -> DataFrame:
    """Per distributor: dealers in each of four link statuses and by link source."""
    s = F.col("distributor_account_status")
    src = F.col("distributor_source")
    out = distinct_by_condition(distributors, ["distributor_name"], "pro_business_id", {
        "active_dealers": s == "ACTIVE", "pending_active_dealers": s == "PENDING ACTIVE",
        "pending_inactive_dealers": s == "PENDING INACTIVE", "inactive_dealers": s == "INACTIVE",
        "manual_dealers": src == "MANUAL", "proweb_dealers": src == "PROWEB",
    }, total="total_dealers")
    return out.withColumn("total_dealers", F.col("total_dealers").cast("bigint"))


def approval_latency(funnel: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum seconds from submission to approval."""
    rows = funnel.filter(_stage_in(APPROVED) & F.col("seconds_in_stage").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("approvals"),
        F.avg(F.col("seconds_in_stage").cast("double")).alias("avg_seconds"),
        F.min("seconds_in_stage").alias("min_seconds"),
        F.max("seconds_in_stage").alias("max_seconds"))


def approval_to_activation(funnel: DataFrame, rewards: DataFrame) -> DataFrame:
    """Per approval, hours until the business signed up for rewards (may be negative)."""
    approvals = funnel.filter(_stage_in(APPROVED) & F.col("pro_business_id").isNotNull()).select(
        "event_id", "pro_business_id", "funnel_stage", F.col("event_ts").alias("approved_at"))
    signups = rewards.filter(F.col("program_signup_date").isNotNull()).select(
        "pro_business_id", "program_signup_date")
    joined = approvals.join(signups, "pro_business_id")
    return joined.select("event_id", "pro_business_id", "funnel_stage", "approved_at", "program_signup_date",
                         boundary_diff("HOUR", F.col("approved_at"), F.col("program_signup_date")).alias("hours_to_activation"))


def time_to_first_login(contact_events: DataFrame) -> DataFrame:
    """Per login-creation event, hours since the audit time of the contact's first
    creation event."""
    created = contact_events.filter(F.col("action") == "created")
    first_created = earliest_by_key(created, ["pro_contact_id"], "event_ts",
                                    [F.col("event_id").asc_nulls_last()]).select(
        "pro_contact_id", F.col("created_at").alias("first_created_at"))
    logins = contact_events.filter(F.col("action") == "login-created").select(
        "event_id", "pro_contact_id", "contact_type", F.col("event_ts").alias("login_at"))
    joined = logins.join(first_created, "pro_contact_id")
    return joined.select("event_id", "pro_contact_id", "contact_type", "first_created_at", "login_at",
                         boundary_diff("HOUR", F.col("first_created_at"), F.col("login_at")).alias("hours_to_login"))


def registration_failure_rate(funnel: DataFrame) -> DataFrame:
    """Share of registration attempts that failed to create a business."""
    agg = funnel.agg(
        F.count_if(_stage_in(["GUEST", "LEAD_CREATED", "BUSINESS_CREATED"])).alias("created"),
        F.count_if(F.col("funnel_stage") == "CREATION_FAILED").alias("failures"))
    return agg.select("created", "failures",
                      exact_ratio(F.col("failures"), F.col("created") + F.col("failures"), 100, 1).alias("failure_rate_pct"))


def sales_rep_decisions(funnel: DataFrame) -> DataFrame:
    """Leads approved and rejected per named sales representative."""
    rows = funnel.filter(_stage_in(["LEAD_APPROVED", "LEAD_REJECTED"]) & F.col("sales_rep_name").isNotNull())
    return rows.groupBy("sales_rep_name").agg(
        F.count_if(F.col("funnel_stage") == "LEAD_APPROVED").alias("leads_approved"),
        F.count_if(F.col("funnel_stage") == "LEAD_REJECTED").alias("leads_rejected"))


def login_rate_by_type(contact_fact: DataFrame) -> DataFrame:
    """First-login rate overall and by the contact type carried on each event."""
    rows = contact_fact.select("pro_contact_id", "contact_type", "is_created_event", "is_login_created_event")
    per_type_contact = rows.groupBy("contact_type", "pro_contact_id").agg(
        F.max("is_created_event").alias("c"), F.max("is_login_created_event").alias("l"))
    by_type = per_type_contact.groupBy("contact_type").agg(
        F.count_if(F.col("c") == 1).alias("created_contacts"),
        F.count_if(F.col("l") == 1).alias("logged_in_contacts"))
    types_on_created = rows.filter(F.col("is_created_event") == 1).select("contact_type").distinct()
    typed = by_type.join(types_on_created, by_type["contact_type"].eqNullSafe(types_on_created["contact_type"]), "left_semi")
    per_contact = rows.groupBy("pro_contact_id").agg(
        F.max("is_created_event").alias("c"), F.max("is_login_created_event").alias("l"))
    overall = per_contact.agg(
        F.count_if(F.col("c") == 1).alias("created_contacts"),
        F.count_if(F.col("l") == 1).alias("logged_in_contacts")).select(
        F.lit("ALL").alias("contact_type"), "created_contacts", "logged_in_contacts")
    both = typed.unionByName(overall)
    return both.withColumn("login_rate_pct",
                           exact_ratio(F.col("logged_in_contacts"), F.col("created_contacts"), 100, 1))
