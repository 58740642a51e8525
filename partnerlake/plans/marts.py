"""KPI metrics, marts and report views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import classify, never_null
from partnerlake.functions.rates import exact_ratio, rag_status
from partnerlake.functions.time import boundary_diff, is_recent
from partnerlake.operators.aggregates import distinct_by_condition
from partnerlake.operators.joins import combine_summaries
from partnerlake.plans.dimensions import ACTIVE_WINDOW_DAYS

# Targets the marts state next to each KPI.
ACTIVE_DEALER_TARGET = 0.90
FIRST_LOGIN_TARGET = 0.75
DEALER_STICKINESS_TARGET = 0.20
TECHNICIAN_STICKINESS_TARGET = 0.40
LEAD_REJECTION_TARGET = 0.05
LEAD_APPROVAL_HOURS_TARGET = 24.0
REWARDS_ACTIVATION_HOURS_TARGET = 24.0

APPROVED = ["LEAD_APPROVED", "BUSINESS_APPROVED"]
REJECTED = ["LEAD_REJECTED", "BUSINESS_REJECTED"]


def _stage(name: str) -> Column:
    return F.col("funnel_stage") == name


def _stages(names: list[str]) -> Column:
    return F.col("funnel_stage").isin(names)


def metric_dealer_adoption(profile: DataFrame, dealer_events: DataFrame, as_of: Column) -> DataFrame:
    """Distinct dealers active in 30 days, enrolled, not set up, inactive and total,
    plus all-time business creations."""
    login = F.col("login_status")
    recent = is_recent(F.col("primary_contact_last_login"), as_of, ACTIVE_WINDOW_DAYS)
    counts = distinct_by_condition(profile, [], "pro_business_id", {
        "active_dealers_30d": (login == "ACTIVE") & recent,
        "enrolled_dealers": (F.col("business_status") == "ACTIVE") & (F.col("rewards_program_status") == "ACTIVE"),
        "dealers_not_setup": login == "PENDING",
        "inactive_dealers": (login == "ACTIVE") & ~recent,
    }, total="total_dealers")
    created = dealer_events.agg(F.count_if(F.col("is_created_event") == 1).alias("new_dealers_created"))
    return combine_summaries(counts, created).select(
        "active_dealers_30d", "enrolled_dealers", "dealers_not_setup", "inactive_dealers",
        "new_dealers_created", F.col("total_dealers").cast("bigint").alias("total_dealers"))


def metric_dealer_conversion(funnel: DataFrame) -> DataFrame:
    """Stage counts, rejection rate among decisions and mean seconds to approval."""
    approved = _stages(APPROVED)
    agg = funnel.agg(
        F.count_if(_stage("GUEST")).alias("guests"),
        F.count_if(_stage("LEAD_CREATED")).alias("leads_created"),
        F.count_if(_stage("LEAD_APPROVED")).alias("leads_approved"),
        F.count_if(_stage("BUSINESS_APPROVED")).alias("businesses_approved"),
        F.count_if(_stages(REJECTED)).alias("total_rejected"),
        F.count_if(_stage("CREATION_FAILED")).alias("creation_failures"),
        F.sum(F.when(approved, F.col("seconds_in_stage"))).alias("_approve_seconds"),
        F.count(F.when(approved, F.col("seconds_in_stage"))).alias("_approve_n"),
        F.count(F.lit(1)).alias("total_funnel_events"),
    )
    decided = F.col("leads_approved") + F.col("businesses_approved") + F.col("total_rejected")
    return agg.select(
        "guests", "leads_created", "leads_approved", "businesses_approved", "total_rejected",
        "creation_failures",
        exact_ratio(F.col("total_rejected"), decided, 100, 2).alias("rejection_rate_pct"),
        exact_ratio(F.col("_approve_seconds"), F.col("_approve_n"), 1, 1).alias("avg_seconds_to_approve"),
        "total_funnel_events",
    )


def metric_user_adoption(contacts_dim: DataFrame, contact_events: DataFrame, as_of: Column) -> DataFrame:
    """Active and inactive users, new technicians, users never set up, first-login rate.

    Active users are rows of the contact dimension (which fans out through the bridge);
    created contacts include login-created events, as the event flag does."""
    active = F.col("login_status") == "ACTIVE"
    stale = ~is_recent(F.col("last_login_date"), as_of, ACTIVE_WINDOW_DAYS)
    dim_counts = contacts_dim.agg(
        F.count_if(never_null(active)).alias("total_active_users"),
        F.count_if(never_null(active & stale)).alias("inactive_users"),
    )
    per_contact = contact_events.filter(F.col("pro_contact_id").isNotNull()).groupBy("pro_contact_id").agg(
        F.max(F.col("is_created_event")).alias("created"),
        F.max(F.col("is_login_created_event")).alias("login_created"),
        F.max(F.when((F.col("is_created_event") == 1) & (F.col("contact_type") == "TECHNICIAN"), 1).otherwise(0)).alias("technician"),
    )
    ev = per_contact.agg(
        F.count_if(F.col("created") == 1).alias("total_contacts_created"),
        F.count_if(F.col("login_created") == 1).alias("total_login_created"),
        F.count_if(F.col("technician") == 1).alias("new_technicians"),
        F.count_if((F.col("created") == 1) & (F.col("login_created") == 0)).alias("users_never_setup"),
    )
    return combine_summaries(dim_counts, ev).select(
        "total_active_users", "new_technicians", "users_never_setup", "inactive_users",
        exact_ratio(F.col("total_login_created"), F.col("total_contacts_created"), 100, 1).alias("first_login_rate_pct"),
        "total_contacts_created", "total_login_created",
    )


def metric_contact_onboarding(contact_events: DataFrame) -> DataFrame:
    """Per contact type: created, completed first login, never set up, rate and minutes
    to first login. A contact with two types counts in both."""
    created = (contact_events.filter(F.col("is_created_event") == 1)
               .groupBy("pro_contact_id", "contact_type").agg(F.min("event_ts").alias("created_at")))
    login = (contact_events.filter(F.col("is_login_created_event") == 1)
             .groupBy("pro_contact_id").agg(F.min("event_ts").alias("login_at"),
                                             F.count(F.lit(1)).alias("_logins")))
    paired = created.join(login, "pro_contact_id", "left").withColumn(
        "minutes", boundary_diff("MINUTE", F.col("created_at"), F.col("login_at")))
    matched = F.col("_logins").isNotNull()  # a login whose time can't be read is a login too
    # one row per (contact, type) here, so row counts are distinct-contact counts
    per_type = paired.groupBy("contact_type").agg(
        F.count(F.lit(1)).alias("total_created"),
        F.count_if(matched).alias("completed_login"),
        F.sum("minutes").alias("_minutes"),
        F.count("minutes").alias("_minutes_n"),
        F.max("minutes").alias("max_minutes_to_login"),
    )
    return per_type.select(
        "contact_type", "total_created", "completed_login",
        (F.col("total_created") - F.col("completed_login")).alias("never_setup"),
        exact_ratio(F.col("completed_login"), F.col("total_created"), 100, 1).alias("first_login_rate_pct"),
        exact_ratio(F.col("_minutes"), F.col("_minutes_n"), 1, 1).alias("avg_minutes_to_login"),
        "max_minutes_to_login",
    ).orderBy(F.col("total_created").desc(), F.col("contact_type").asc_nulls_last())


def metric_funnel_daily(funnel: DataFrame) -> DataFrame:
    """Per event date: stage counts, approval rate among decisions and mean seconds to
    approval. Days without events are absent."""
    approved = _stages(APPROVED)
    agg = funnel.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_stage("GUEST")).alias("guests"),
        F.count_if(_stage("LEAD_CREATED")).alias("leads_created"),
        F.count_if(approved).alias("approved"),
        F.count_if(_stages(REJECTED)).alias("rejected"),
        F.count_if(_stage("CREATION_FAILED")).alias("failures"),
        F.sum(F.when(approved, F.col("seconds_in_stage"))).alias("_approve_seconds"),
        F.count(F.when(approved, F.col("seconds_in_stage"))).alias("_approve_n"),
    )
    return daily_funnel_rates(agg).orderBy(F.col("event_date").asc_nulls_first())


def daily_funnel_rates(agg: DataFrame) -> DataFrame:
    """Rates of the daily funnel from its additive parts (shared with the stream)."""
    return agg.select(
        "event_date", "total_events", "guests", "leads_created", "approved", "rejected", "failures",
        exact_ratio(F.col("approved"), F.col("approved") + F.col("rejected"), 100, 1).alias("approval_rate_pct"),
        exact_ratio(F.col("_approve_seconds"), F.col("_approve_n"), 1, 1).alias("avg_seconds_to_approve"),
    )


def metric_program_enrollment(optins: DataFrame, places: int = 1) -> DataFrame:
    """Per program: distinct dealers by opt-in status and the activation rate."""
    s = F.col("program_status")
    counts = distinct_by_condition(optins, ["program_name"], "pro_business_id", {
        "active_count": s == "ACTIVE", "pending_count": s == "PENDING",
        "declined_count": s == "DECLINED", "inactive_count": s == "INACTIVE",
    }, total="total_enrolled")
    return counts.select(
        "program_name", "active_count", "pending_count", "declined_count", "inactive_count",
        F.col("total_enrolled").cast("bigint").alias("total_enrolled"),
        exact_ratio(F.col("active_count"), F.col("total_enrolled"), 100, places).alias("activation_rate_pct"),
    )


def metric_distributor_coverage(distributors: DataFrame) -> DataFrame:
    """Per distributor: distinct dealers by link status and the active share."""
    s = F.col("distributor_account_status")
    counts = distinct_by_condition(distributors, ["distributor_name"], "pro_business_id", {
        "active_dealers": s == "ACTIVE", "pending_dealers": s == "PENDING ACTIVE",
        "inactive_dealers": s.isin("INACTIVE", "PENDING INACTIVE"),
    }, total="total_dealers")
    return counts.select(
        "distributor_name", "active_dealers", "pending_dealers", "inactive_dealers",
        F.col("total_dealers").cast("bigint").alias("total_dealers"),
        exact_ratio(F.col("active_dealers"), F.col("total_dealers"), 100, 1).alias("active_rate_pct"),
    ).orderBy(F.col("total_dealers").desc(), F.col("distributor_name").asc_nulls_last())


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def mart_dealer_adoption(basic_businesses: DataFrame, as_of: Column) -> DataFrame:
    """Landing-family dealer adoption: counts, active rate and status against 0.90."""
    login = F.col("primary_contact_login_status")
    agg = basic_businesses.agg(
        F.count(F.lit(1)).alias("total_dealers"),
        F.count_if(never_null(login == "ACTIVE")).alias("active_dealers"),
        F.count_if(never_null((F.col("business_status") == "ACTIVE") & (F.col("program_status") == "ACTIVE"))).alias("enrolled_dealers"),
        F.count_if(never_null(login == "PENDING")).alias("dealers_not_set_up"),
    )
    # exact integer form of active / total >= target
    meets = F.col("active_dealers") * 100 >= F.col("total_dealers") * int(ACTIVE_DEALER_TARGET * 100)
    return agg.select(
        "total_dealers", "active_dealers", "enrolled_dealers", "dealers_not_set_up",
        _zero_if_null(exact_ratio(F.col("active_dealers"), F.col("total_dealers"), 1, 4)).alias("active_dealer_rate"),
        F.lit(ACTIVE_DEALER_TARGET).alias("target_active_rate"),
        F.when((F.col("total_dealers") > 0) & meets, "GREEN")
        .otherwise("RED").alias("rag_active_dealers"),
        as_of.alias("calculated_at"),
    )


def mart_user_adoption(basic_contacts: DataFrame, as_of: Column) -> DataFrame:
    """Landing-family user adoption: counts, login rate and status against 0.75."""
    login = F.col("login_status")
    agg = basic_contacts.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(never_null(login == "ACTIVE")).alias("active_users"),
        F.count_if(never_null(login == "PENDING")).alias("users_never_set_up"),
        F.count_if(never_null(F.col("contact_type") == "TECHNICIAN")).alias("total_technicians"),
    )
    meets = F.col("active_users") * 100 >= F.col("total_users") * int(FIRST_LOGIN_TARGET * 100)
    return agg.select(
        "total_users", "active_users", "users_never_set_up", "total_technicians",
        _zero_if_null(exact_ratio(F.col("active_users"), F.col("total_users"), 1, 4)).alias("first_login_rate"),
        F.lit(FIRST_LOGIN_TARGET).alias("target_first_login_rate"),
        F.when((F.col("total_users") > 0) & meets, "GREEN")
        .otherwise("RED").alias("rag_first_login_rate"),
        as_of.alias("calculated_at"),
    )


def mart_engagement(user_activity: DataFrame, as_of: Column) -> DataFrame:
    """Total, active and active-technician users; stickiness waits for login events."""
    u = user_activity
    # user_id is the key of the activity table, so distinct users are rows
    agg = u.filter(F.col("user_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active")).alias("monthly_active_users"),
        F.count_if(F.col("is_active") & F.col("is_technician")).alias("monthly_active_technicians"),
    )
    return agg.select(
        "total_users", "monthly_active_users", "monthly_active_technicians",
        F.lit(None).cast("double").alias("dealer_stickiness_ratio"),
        F.lit(None).cast("double").alias("technician_stickiness_ratio"),
        F.lit("PENDING_LOGIN_EVENTS").alias("stickiness_data_status"),
        F.lit(DEALER_STICKINESS_TARGET).alias("target_dealer_stickiness"),
        F.lit(TECHNICIAN_STICKINESS_TARGET).alias("target_technician_stickiness"),
        F.lit("PENDING").alias("rag_dealer_stickiness"),
        F.lit("PENDING").alias("rag_technician_stickiness"),
        as_of.alias("calculated_at"),
    )


def mart_lead_performance(basic_businesses: DataFrame, as_of: Column) -> DataFrame:
    """Lead and active counts and mean hours from creation to rewards signup against 24;
    the other lead KPIs are pending."""
    hours = boundary_diff("HOUR", F.col("created_at"), F.col("program_signup_date"))
    agg = basic_businesses.agg(
        F.count_if(never_null(F.col("business_status") == "LEAD")).alias("current_leads"),
        F.count_if(never_null(F.col("business_status") == "ACTIVE")).alias("active_businesses"),
        F.count(F.lit(1)).alias("total_businesses"),
        F.avg(hours.cast("double")).alias("avg_hours_to_rewards_activation"),
    )
    avg = F.col("avg_hours_to_rewards_activation")
    return agg.select(
        "current_leads", "active_businesses", "total_businesses", avg.alias("avg_hours_to_rewards_activation"),
        F.lit(None).cast("double").alias("guest_to_lead_conversion_rate"),
        F.lit(None).cast("double").alias("lead_rejection_rate"),
        F.lit(None).cast("double").alias("avg_hours_to_lead_approval"),
        F.lit("PARTIAL_DATA").alias("lead_data_status"),
        F.lit(LEAD_REJECTION_TARGET).alias("target_rejection_rate"),
        F.lit(LEAD_APPROVAL_HOURS_TARGET).alias("target_approval_hours"),
        F.lit(REWARDS_ACTIVATION_HOURS_TARGET).alias("target_activation_hours"),
        rag_status(avg, REWARDS_ACTIVATION_HOURS_TARGET, higher_is_better=False).alias("rag_rewards_activation"),
        F.lit("PENDING").alias("rag_lead_rejection"),
        F.lit("PENDING").alias("rag_lead_approval"),
        as_of.alias("calculated_at"),
    )


def vw_dashboard_summary(dealer_mart: DataFrame, user_mart: DataFrame, as_of: Column) -> DataFrame:
    """Both adoption marts in one row."""
    d = dealer_mart.select("total_dealers", "active_dealers", "enrolled_dealers", "dealers_not_set_up",
                           "active_dealer_rate", "target_active_rate", "rag_active_dealers")
    u = user_mart.select("total_users", "active_users", "users_never_set_up", "total_technicians",
                         "first_login_rate", "target_first_login_rate", "rag_first_login_rate")
    return combine_summaries(d, u).withColumn("refreshed_at", as_of)


def vw_dealer_adoption(dealers: DataFrame) -> DataFrame:
    """Dealer detail with an activity status: Active, Inactive or Not Set Up."""
    status = classify([
        (F.col("has_active_login"), "Active"),
        (F.col("is_enrolled"), "Inactive"),
        (~F.col("is_enrolled"), "Not Set Up"),
    ], "Unknown")
    return dealers.select("dealer_key", "dealer_id", "dealer_name", "dealer_status", "program_status",
                          "is_enrolled", "has_active_login", "is_key_account", status.alias("activity_status"))


def vw_user_adoption(users: DataFrame) -> DataFrame:
    """User detail with an activity status: Active, Never Set Up or Inactive."""
    status = classify([(F.col("has_logged_in"), "Active"), (F.col("never_set_up"), "Never Set Up")], "Inactive")
    return users.select("user_key", "user_id", "full_name", "email", "role", "login_status",
                        "is_technician", "is_dealer_user", "has_logged_in", "never_set_up",
                        status.alias("activity_status"))
