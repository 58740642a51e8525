"""Analytics over the warehouse: engagement, revenue, conversion, segments, networks,
geography, feed health and entity histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.functions.columns import classify, never_null, strip
from partnerlake.functions.rates import exact_ratio, rag_status, target_variance
from partnerlake.functions.time import boundary_diff, shift_days, text_to_timestamp
from partnerlake.operators.aggregates import distinct_by_condition
from partnerlake.operators.joins import combine_summaries, first_at_or_after
from partnerlake.operators.ranking import latest_by_key
from partnerlake.operators.sequences import cut_into_ranges, shift_within_buckets
from partnerlake.plans.marts import (
    APPROVED, DEALER_STICKINESS_TARGET, REJECTED, TECHNICIAN_STICKINESS_TARGET,
)
from partnerlake.plans.staging import BUSINESS, d, unique_rows

DEALER_ROLES = ["OWNER", "CO-OWNER"]
TECHNICIAN_ROLE = "TECHNICIAN"


def stickiness(logins: DataFrame, contacts: DataFrame, as_of: Column) -> DataFrame:
    """Dealer WAU/MAU and technician DAU/MAU from the login feed, against targets.

    Each user's latest login before ``as_of`` is computed first (a map-side combined
    aggregate), so the join to the contact roles sees one row per user.
    """
    last = (logins.filter(F.col("login_time") < as_of).groupBy("user_id")
            .agg(F.max("login_time").alias("last_login")))
    roles = contacts.select(F.col("pro_contact_id").alias("user_id"), "contact_type")
    users = last.join(roles, "user_id")
    dealer = F.col("contact_type").isin(DEALER_ROLES)
    tech = F.col("contact_type") == TECHNICIAN_ROLE

    def active(days: int, who: Column) -> Column:
        return F.count_if(never_null(who & (F.col("last_login") >= shift_days(as_of, -days))))
    agg = users.agg(
        active(1, dealer).alias("dealer_dau"), active(7, dealer).alias("dealer_wau"),
        active(30, dealer).alias("dealer_mau"), active(1, tech).alias("technician_dau"),
        active(7, tech).alias("technician_wau"), active(30, tech).alias("technician_mau"))
    ds = exact_ratio(F.col("dealer_wau"), F.col("dealer_mau"), 1, 4)
    tsk = exact_ratio(F.col("technician_dau"), F.col("technician_mau"), 1, 4)
    return agg.select(
        "dealer_dau", "dealer_wau", "dealer_mau", "technician_dau", "technician_wau", "technician_mau",
        ds.alias("dealer_stickiness"), tsk.alias("technician_stickiness"),
        rag_status(ds, DEALER_STICKINESS_TARGET).alias("rag_dealer_stickiness"),
        rag_status(tsk, TECHNICIAN_STICKINESS_TARGET).alias("rag_technician_stickiness"))


def cents(amount: Column) -> Column:
    """A two-place decimal amount as a whole number of cents, for exact ratios."""
    return (amount * 100).cast("decimal(38,0)")


def revenue_of_active_dealers(revenue: DataFrame, profile: DataFrame, as_of: Column) -> DataFrame:
    """Last year's revenue of healthy dealers: total, per dealer and key-account share.

    Revenue is summed per account before the join, so a hot account is combined
    map-side and the join sees one row per account.
    """
    day = F.to_date(as_of)
    per_account = (revenue.filter((F.col("revenue_date") >= F.date_sub(day, 365)) & (F.col("revenue_date") < day)
                                  & F.col("revenue_amount").isNotNull())
                   .groupBy("erp_account_number").agg(F.sum("revenue_amount").alias("amount")))
    dealers = profile.filter((F.col("health_status") == "HEALTHY") & F.col("erp_account_number").isNotNull()).select(
        "pro_business_id", "erp_account_number", "key_account_type_name")
    joined = dealers.join(per_account, "erp_account_number", "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("active_dealers"),
        F.count("amount").alias("active_dealers_with_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("active_revenue"),
        F.coalesce(F.sum(F.when(F.col("key_account_type_name").isNotNull(), F.col("amount"))),
                   F.lit(0).cast("decimal(28,2)")).alias("_ka"),
    )
    return agg.select(
        "active_dealers", "active_dealers_with_revenue", "active_revenue",
        F.when(F.col("active_dealers") > 0, F.col("active_revenue").cast("double") / F.col("active_dealers"))
        .alias("revenue_per_active_dealer"),
        exact_ratio(cents(F.col("_ka")), cents(F.col("active_revenue")), 100, 1).alias("key_account_share_pct"))


def revenue_growth(revenue: DataFrame, rewards: DataFrame, businesses: DataFrame, days: int = 90) -> DataFrame:
    """Per enrolled dealer, revenue in the ``days`` before rewards signup against the
    ``days`` from signup on. Lines are pre-summed per account and day before the join."""
    dealers = (rewards.filter(F.col("program_signup_date").isNotNull())
               .select("pro_business_id", F.to_date("program_signup_date").alias("signup_date"))
               .join(businesses.filter(F.col("erp_account_number").isNotNull())
                     .select("pro_business_id", "erp_account_number"), "pro_business_id"))
    daily = (revenue.filter(F.col("revenue_amount").isNotNull())
             .groupBy("erp_account_number", "revenue_date").agg(F.sum("revenue_amount").alias("amount")))
    window = (F.col("revenue_date") >= F.date_sub(F.col("signup_date"), days)) & \
             (F.col("revenue_date") <= F.date_add(F.col("signup_date"), days - 1))
    lines = dealers.join(daily, "erp_account_number").filter(window)
    sums = lines.groupBy("pro_business_id").agg(
        F.sum(F.when(F.col("revenue_date") < F.col("signup_date"), F.col("amount"))).alias("b"),
        F.sum(F.when(F.col("revenue_date") >= F.col("signup_date"), F.col("amount"))).alias("a"))
    zero = F.lit(0).cast("decimal(28,2)")
    out = dealers.join(sums, "pro_business_id", "left").select(
        "pro_business_id", "erp_account_number", "signup_date",
        F.coalesce(F.col("b"), zero).cast("decimal(28,2)").alias("revenue_before"),
        F.coalesce(F.col("a"), zero).cast("decimal(28,2)").alias("revenue_after"))
    return out.withColumn("growth_pct", exact_ratio(
        cents(F.col("revenue_after")) - cents(F.col("revenue_before")), cents(F.col("revenue_before")), 100, 1))


def status_transition(business_events: DataFrame) -> DataFrame:
    """Guest-to-lead and lead-to-active conversion per business: entered, converted,
    dropped, conversion rate and mean hours."""
    rows = business_events.filter(F.col("pro_business_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "pro_business_id", "event_ts", "business_status")

    def one(name: str, start: str, end: str) -> DataFrame:
        entered = (rows.filter(F.col("business_status") == start).groupBy("pro_business_id")
                   .agg(F.min("event_ts").alias("entered_at")))
        moved = (rows.filter(F.col("business_status") == end).join(entered, "pro_business_id")
                 .filter(F.col("event_ts") > F.col("entered_at"))
                 .groupBy("pro_business_id").agg(F.min("event_ts").alias("moved_at")))
        per = entered.join(moved, "pro_business_id", "left").withColumn(
            "hours", boundary_diff("HOUR", F.col("entered_at"), F.col("moved_at")))
        agg = per.agg(F.count(F.lit(1)).alias("entered"), F.count("moved_at").alias("converted"),
                      F.avg(F.col("hours").cast("double")).alias("avg_hours"))
        return agg.select(F.lit(name).alias("transition"), "entered", "converted",
                          (F.col("entered") - F.col("converted")).alias("dropped"),
                          exact_ratio(F.col("converted"), F.col("entered"), 100, 1).alias("conversion_pct"),
                          "avg_hours")
    return one("GUEST_TO_LEAD", "GUEST", "LEAD").unionByName(one("LEAD_TO_ACTIVE", "LEAD", "ACTIVE"))


def first_login_within(contact_events: DataFrame, windows=(7, 14)) -> DataFrame:
    """Share of created contacts whose first login came within each window of days."""
    per = contact_events.groupBy("pro_contact_id").agg(
        F.min(F.when(F.col("action") == "created", F.col("event_ts"))).alias("created_at"),
        F.min(F.when(F.col("action") == "login-created", F.col("event_ts"))).alias("login_at"))
    created = per.filter(F.col("created_at").isNotNull())
    aggs = []
    for w in windows:
        within = F.col("login_at").isNotNull() & (F.col("login_at") <= F.timestamp_add("DAY", F.lit(w), F.col("created_at")))
        aggs.append(F.count_if(within).alias(f"w{w}"))
    agg = created.agg(F.count(F.lit(1)).alias("created"), *aggs)
    parts = [agg.select(F.lit(w).cast("int").alias("window_days"), "created", F.col(f"w{w}").alias("within"))
             for w in windows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("within_pct", exact_ratio(F.col("within"), F.col("created"), 100, 1))


def activity_windows(profile: DataFrame, contacts: DataFrame, as_of: Column, windows=(30, 90, 365)) -> DataFrame:
    """Active dealers (by business type) and users (by role) over several windows."""
    def per_segment(df: DataFrame, entity: str, segment: Column, last: str) -> DataFrame:
        active = F.col("login_status") == "ACTIVE"
        aggs = [F.count_if(never_null(active & (F.col(last) >= shift_days(as_of, -w)))).alias(f"a{w}") for w in windows]
        agg = df.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("total"), *aggs)
        stacked = F.explode(F.array(*[F.struct(F.lit(w).cast("int").alias("window_days"), F.col(f"a{w}").alias("active"))
                                      for w in windows])).alias("w")
        return agg.select(F.lit(entity).alias("entity"), "segment", stacked, "total").select(
            "entity", "segment", "w.window_days", "w.active", "total")
    dealers = per_segment(profile, "DEALER", F.col("primary_business_type"), "primary_contact_last_login")
    users = per_segment(contacts, "USER", F.col("contact_type"), "last_login_date")
    return dealers.unionByName(users)


def kpi_scorecard(targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Every KPI with actual value, target, variance and red/green status. ``actuals``
    is one row with one column per KPI name; targets carry their direction."""
    names = [c for c in actuals.columns]
    stacked = actuals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("kpi_name"), F.col(n).cast("double").alias("actual")) for n in names])).alias("k")
    ).select("k.kpi_name", "k.actual")
    joined = targets.join(F.broadcast(stacked), "kpi_name", "left")
    return joined.select(
        "kpi_name", "actual", "target_value",
        target_variance(F.col("actual"), F.col("target_value")).alias("variance"),
        rag_status(F.col("actual"), F.col("target_value"), F.coalesce(F.col("higher_is_better"), F.lit(True)))
        .alias("rag_status"))


SEGMENT_DIMENSIONS = ["primary_business_type", "customer_class", "sales_channel", "registration_source",
                      "billing_state", "key_account_type_name", "rewards_program_status"]


def dealer_segments(profile_wide: DataFrame, as_of: Column) -> DataFrame:
    """Dealer counts and mean age per value of seven attributes, in one pass."""
    age = F.datediff(F.to_date(as_of), F.to_date(F.col("created_at")))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("value"))
                                for c in SEGMENT_DIMENSIONS])).alias("p")
    rows = profile_wide.select(pairs, age.alias("age"))
    return rows.groupBy("p.dimension", "p.value").agg(
        F.count(F.lit(1)).alias("dealers"), F.avg(F.col("age").cast("double")).alias("avg_age_days"))


def period_growth(dealer_events: DataFrame) -> DataFrame:
    """Monthly new registrations with the change from the month before; months without
    registrations are filled with 0. The previous month is joined, not windowed, so no
    step collects all months into one task."""
    created = dealer_events.filter((F.col("is_created_event") == 1) & F.col("event_date").isNotNull())
    monthly = created.groupBy(F.trunc("event_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_dealers"))
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    filled = months.join(monthly, "month_start", "left").fillna({"new_dealers": 0})
    prev = filled.select(F.add_months("month_start", 1).alias("month_start"), F.col("new_dealers").alias("prev"))
    out = filled.join(prev, "month_start", "left")
    change = F.col("new_dealers") - F.col("prev")
    return out.select("month_start", "new_dealers", change.alias("change"),
                      exact_ratio(change, F.col("prev"), 100, 1).alias("change_pct"))


def dealer_churn(businesses: DataFrame, dealer_events: DataFrame, as_of: Column, days: int = 60) -> DataFrame:
    """Active dealers whose latest business event is ``days`` or more before as_of."""
    last = (dealer_events.filter(F.col("pro_business_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy("pro_business_id").agg(F.max("event_ts").alias("last_event_ts")))
    active = businesses.filter(F.col("business_status") == "ACTIVE").select("pro_business_id")
    joined = active.join(last, "pro_business_id").filter(F.col("last_event_ts") <= shift_days(as_of, -days))
    return joined.select("pro_business_id", "last_event_ts",
                         F.datediff(F.to_date(as_of), F.to_date("last_event_ts")).alias("days_silent"))


def distributor_network(distributors: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean links per dealer, zero/single/multi-distributor dealers, top-five share of
    links and the active share of links."""
    dealers = profile.agg(
        F.avg(F.col("total_distributor_count").cast("double")).alias("avg_links"),
        F.count_if(F.col("total_distributor_count") == 0).alias("zero_dealers"),
        F.count_if(F.col("total_distributor_count") == 1).alias("single_dealers"),
        F.count_if(F.col("total_distributor_count") >= 2).alias("multi_dealers"))
    per_dist = distributors.groupBy("distributor_name", "pro_business_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("distributor_account_status") == "ACTIVE").alias("active_links"))
    by_dist = per_dist.groupBy("distributor_name").agg(
        F.count("pro_business_id").alias("dealers"), F.sum("links").alias("links"),
        F.sum("active_links").alias("active_links"))
    top5 = (by_dist.orderBy(F.col("dealers").desc(), F.col("distributor_name").asc_nulls_last()).limit(5)
            .agg(F.sum("links").alias("top_links")))
    totals = by_dist.agg(F.sum("links").alias("all_links"), F.sum("active_links").alias("active_links"))
    return combine_summaries(dealers, top5, totals).select(
        "avg_links", "zero_dealers", "single_dealers", "multi_dealers",
        exact_ratio(F.coalesce(F.col("top_links"), F.lit(0)), F.col("all_links"), 100, 1).alias("top5_share_pct"),
        exact_ratio(F.col("active_links"), F.col("all_links"), 100, 1).alias("active_link_share_pct"))


def business_history_rows(events: DataFrame, columns: list) -> DataFrame:
    """Business-master events with a business id and a time, one row per event id, with the given
    payload columns."""
    return unique_rows(events, [d("proBusinessId").alias("pro_business_id"), *columns]).filter(
        F.col("detail_type").contains(BUSINESS) & F.col("pro_business_id").isNotNull()
        & F.col("event_ts").isNotNull())


def child_status_changes(events: DataFrame) -> DataFrame:
    """Every status change of a distributor link between the business events that
    contain it; a link's first appearance is no change."""
    rows = business_history_rows(events, [d("distributors").alias("items")]).select(
        "pro_business_id", "event_id", "event_ts", "kafka_offset", F.posexplode("items").alias("pos", "e"))
    elems = rows.select(
        "pro_business_id", "event_id", "event_ts", "kafka_offset", "pos",
        F.col("e.distributorName").alias("distributor_name"),
        F.col("e.distributorAccountNumber").alias("distributor_account_number"),
        F.col("e.distributorAccountStatus").alias("status"))
    link = ["pro_business_id", "distributor_name", "distributor_account_number"]
    per_event = elems.groupBy(*link, "event_id", "event_ts", "kafka_offset").agg(
        F.max_by("status", "pos").alias("new_status"))
    order = ["event_ts", "kafka_offset", "event_id"]
    with_prev = shift_within_buckets(cut_into_ranges(per_event, link, order), link, order, "new_status",
                                     "_range", "previous_status", -1)
    changed = with_prev.filter(F.col("previous_status_exists")
                               & ~F.col("previous_status").eqNullSafe(F.col("new_status")))
    return changed.select(*link, "event_id", "event_ts", "previous_status", "new_status")


def optin_time_to_active(events: DataFrame) -> DataFrame:
    """Per business and program, hours from the opt-in date to the first event showing
    the program active."""
    rows = business_history_rows(events, [d("programOptIns").alias("items")]).select(
        "pro_business_id", "event_ts", "kafka_offset", F.posexplode("items").alias("pos", "e"))
    elems = rows.select("pro_business_id", "event_ts", "kafka_offset", "pos",
                        F.col("e.programName").alias("program_name"),
                        text_to_timestamp("e.programOptInDate").alias("opt_in"),
                        F.col("e.programStatus").alias("status"))
    order = F.struct(F.col("event_ts"), F.coalesce(F.col("kafka_offset"), F.lit(-1)), F.col("pos"))
    per = elems.groupBy("pro_business_id", "program_name").agg(
        F.min_by(F.col("opt_in"), F.when(F.col("opt_in").isNotNull(), order)).alias("opt_in_at"),
        F.min(F.when(F.col("status") == "ACTIVE", F.col("event_ts"))).alias("first_active_at"))
    both = per.filter(F.col("opt_in_at").isNotNull() & F.col("first_active_at").isNotNull())
    return both.select("pro_business_id", "program_name", "opt_in_at", "first_active_at",
                       boundary_diff("HOUR", F.col("opt_in_at"), F.col("first_active_at")).alias("hours_to_active"))


def product_penetration(profile: DataFrame, optins: DataFrame) -> DataFrame:
    """Program and subscription penetration, multi-program share and decline rate."""
    dealers = profile.agg(
        F.count(F.lit(1)).alias("dealers"),
        F.count_if(F.col("active_program_count") > 0).alias("with_active_program"),
        F.count_if(F.col("active_subscription_count") > 0).alias("with_active_subscription"),
        F.count_if(F.col("active_program_count") >= 2).alias("multi_program_dealers"))
    declines = optins.agg(F.count_if(F.col("program_status") == "DECLINED").alias("_declined"),
                          F.count(F.lit(1)).alias("_optins"))
    return combine_summaries(dealers, declines).select(
        "dealers", "with_active_program", "with_active_subscription", "multi_program_dealers",
        exact_ratio(F.col("with_active_program"), F.col("dealers"), 100, 1).alias("program_penetration_pct"),
        exact_ratio(F.col("with_active_subscription"), F.col("dealers"), 100, 1).alias("subscription_penetration_pct"),
        exact_ratio(F.col("multi_program_dealers"), F.col("dealers"), 100, 1).alias("multi_program_share_pct"),
        exact_ratio(F.col("_declined"), F.col("_optins"), 100, 1).alias("decline_rate_pct"))


def contact_depth(contacts_dim: DataFrame) -> DataFrame:
    """Contacts per dealer by role, deletions and activity; contacts without a dealer
    form the NULL group."""
    t = F.col("contact_type")
    h = F.col("contact_health_status")
    out = distinct_by_condition(contacts_dim, ["pro_business_id"], "pro_contact_id", {
        "owners": t.isin("OWNER", "CO-OWNER"), "technicians": t == "TECHNICIAN",
        "other_roles": t.isNull() | ~t.isin("OWNER", "CO-OWNER", "TECHNICIAN"),
        "deleted": h == "DELETED", "active": h == "ACTIVE",
    }, total="contacts")
    return out.select("pro_business_id", F.col("contacts").cast("bigint").alias("contacts"), "owners",
                      "technicians", "other_roles", "deleted", "active")


FUNNEL_DIMENSIONS = ["primary_business_type", "registration_source", "sales_rep_name", "failure_reason"]


def funnel_breakdown(funnel: DataFrame) -> DataFrame:
    """Funnel outcomes per business type, source, sales rep, failure reason and weekday."""
    pairs = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in FUNNEL_DIMENSIONS]
    pairs.append(F.struct(F.lit("weekday").alias("dimension"), F.date_format("event_date", "EEE").alias("value")))
    rows = funnel.select(F.explode(F.array(*pairs)).alias("p"), "funnel_stage", "seconds_in_stage")
    approved = F.col("funnel_stage").isin(APPROVED)
    rejected = F.col("funnel_stage").isin(REJECTED)
    agg = rows.groupBy("p.dimension", "p.value").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(approved).alias("approved"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(F.col("funnel_stage") == "CREATION_FAILED").alias("failures"),
        F.sum(F.when(approved, F.col("seconds_in_stage"))).alias("_s"),
        F.count(F.when(approved, F.col("seconds_in_stage"))).alias("_n"))
    return agg.select("dimension", "value", "events", "approved", "rejected", "failures",
                      exact_ratio(F.col("approved"), F.col("approved") + F.col("rejected"), 100, 1).alias("approval_pct"),
                      exact_ratio(F.col("_s"), F.col("_n"), 1, 1).alias("avg_seconds_to_approve"))


def campaign_attribution(dealer_events: DataFrame, funnel: DataFrame, profile: DataFrame) -> DataFrame:
    """Registrations, approvals and enrolments per campaign source of each business's
    creation event."""
    created = dealer_events.filter((F.col("is_created_event") == 1) & F.col("pro_business_id").isNotNull())
    first = latest_by_key(created, ["pro_business_id"],
                          [F.col("event_ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()]).select(
        "pro_business_id", "utm_source")
    approved = (funnel.filter((F.col("funnel_stage") == "BUSINESS_APPROVED") & F.col("pro_business_id").isNotNull())
                .select("pro_business_id").distinct().withColumn("_approved", F.lit(1)))
    enrolled = profile.filter((F.col("business_status") == "ACTIVE") & (F.col("rewards_program_status") == "ACTIVE")).select(
        "pro_business_id").withColumn("_enrolled", F.lit(1))
    joined = first.join(approved, "pro_business_id", "left").join(enrolled, "pro_business_id", "left")
    agg = joined.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("registrations"), F.count("_approved").alias("approvals"),
        F.count("_enrolled").alias("enrolled"))
    return agg.select("utm_source", "registrations", "approvals", "enrolled",
                      exact_ratio(F.col("approvals"), F.col("registrations"), 100, 1).alias("approval_pct"),
                      exact_ratio(F.col("enrolled"), F.col("registrations"), 100, 1).alias("enrolment_pct"))


def with_state_code(businesses: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Businesses with the code of the state that their billing address names by code or name.

    The lookup is the fixed list of state codes and names, two rows per state, so it is
    broadcast; its size does not grow with the feed."""
    lookup = (state_codes.select(F.upper(F.trim("state_code")).alias("_key"), "state_code")
              .unionByName(state_codes.select(F.upper(F.trim("state_name")).alias("_key"), "state_code"))
              .dropDuplicates(["_key"]))
    keyed = businesses.withColumn("_key", F.upper(strip(F.col("billing_state"))))
    return keyed.join(F.broadcast(lookup), "_key", "left").drop("_key")


def top_dealer_cities(businesses: DataFrame, state_codes: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most dealers in each state; of equal ones the first by name. Dealers
    whose state is unknown are ranked together."""
    cities = with_state_code(businesses.select("billing_state", F.upper(strip(F.col("billing_city"))).alias("city")), state_codes)
    counted = cities.filter(F.col("city") != "").groupBy("state_code", "city").agg(F.count(F.lit(1)).alias("dealers"))
    best = Window.partitionBy("state_code").orderBy(F.desc("dealers"), "city")
    return (counted.withColumn("city_rank", F.row_number().over(best)).filter(F.col("city_rank") <= k)
            .select("state_code", "city", "city_rank", "dealers"))


def geographic_coverage(businesses: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Dealers per US state after mapping codes and names (any case, padded) to codes."""
    mapped = with_state_code(businesses.select("pro_business_id", "billing_state", "login_status"), state_codes)
    per_state = mapped.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("dealers"),
        F.count_if(F.col("login_status") == "ACTIVE").alias("active_login_dealers"),
        F.count_distinct("billing_state").alias("raw_variants"))
    states = state_codes.select("state_code", "state_name")
    known = states.join(per_state, "state_code", "left").fillna(
        {"dealers": 0, "active_login_dealers": 0, "raw_variants": 0})
    unmapped = per_state.filter(F.col("state_code").isNull()).select(
        "state_code", F.lit(None).cast("string").alias("state_name"), "dealers", "active_login_dealers", "raw_variants")
    out = known.unionByName(unmapped)
    return out.select("state_code", "state_name", "dealers", "active_login_dealers",
                      exact_ratio(F.col("active_login_dealers"), F.col("dealers"), 100, 1).alias("login_rate_pct"),
                      "raw_variants")


def reconciliation_health(reconciliation: DataFrame) -> DataFrame:
    """Reconciler runs per day and entity and how often the configuration versions
    changed from the entity's previous run."""
    rows = reconciliation.filter(F.col("run_id").isNotNull())
    first = latest_by_key(rows, ["run_id"], [F.col("event_ts").asc_nulls_last(), F.col("event_id").asc_nulls_last()])
    deliveries = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("deliveries"))
    runs = first.select("run_id", "entity", "event_ts", "dq_structural_version",
                        "gatekeeper_policy_version", "mastering_rules_version").join(deliveries, "run_id")
    versions = F.struct("dq_structural_version", "gatekeeper_policy_version", "mastering_rules_version")
    order = ["_no_time", "event_ts", "run_id"]
    ordered = cut_into_ranges(runs.select("*", versions.alias("_versions"), F.col("event_ts").isNull().alias("_no_time")),
                              ["entity"], order)
    with_prev = shift_within_buckets(ordered, ["entity"], order, "_versions", "_range", "_prev", -1)
    flagged = with_prev.withColumn("_changed", F.col("_prev_exists") & ~F.col("_versions").eqNullSafe(F.col("_prev")))
    return flagged.groupBy(F.to_date("event_ts").alias("event_date"), "entity").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_changed")).alias("config_changes"))


def feed_health(events: DataFrame) -> DataFrame:
    """Duplicate delivery rate, broker lag and completeness of business ids."""
    lag = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("create_time")) / F.lit(1e6)
    is_b = F.col("detail_type").contains(BUSINESS)
    is_c = F.col("detail_type").contains("pro-contact-master")
    has_b = d("proBusinessId").isNotNull()
    agg = events.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(lag).alias("avg_broker_lag_seconds"), F.max(lag).alias("max_broker_lag_seconds"),
        F.count_if(is_b & has_b).alias("_b_with"), F.count_if(is_b).alias("_b"),
        F.count_if(is_c & has_b).alias("_c_with"), F.count_if(is_c).alias("_c"))
    ids = (events.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
           .agg(F.count(F.lit(1)).alias("_ids")))
    return combine_summaries(agg, ids).select(
        exact_ratio(F.col("_rows") - F.col("_ids"), F.col("_rows"), 100, 2).alias("duplicate_rate_pct"),
        "avg_broker_lag_seconds", "max_broker_lag_seconds",
        exact_ratio(F.col("_b_with"), F.col("_b"), 100, 2).alias("business_id_pct"),
        exact_ratio(F.col("_c_with"), F.col("_c"), 100, 2).alias("contact_business_id_pct"))


def _email(text: str) -> Column:
    """An address as it is compared; NULL if blank."""
    return F.nullif(F.lower(strip(F.col(text))), F.lit(""))


def lead_lifecycle(leads: DataFrame, businesses: DataFrame, crm: DataFrame, rewards: DataFrame,
                   logins: DataFrame) -> DataFrame:
    """One row per lead: submission, decision, rewards activation and first login times.

    A lead without a CRM id is known by its email. Its business is the one on its latest event,
    else the business with its CRM id, else the one that the CRM names, else the one with its email."""
    events = leads.select("*", _email("primary_email").alias("email")).withColumn(
        "lead_email", F.when(F.col("crm_lead_id").isNull(), F.col("email")))
    events = events.withColumn("_lead", F.coalesce(F.concat(F.lit("id "), "crm_lead_id"), F.concat(F.lit("email "), "lead_email")))
    events = events.filter(F.col("_lead").isNotNull())
    latest = latest_by_key(events.filter(F.col("pro_business_id").isNotNull()), ["_lead"],
                           [F.col("event_ts").desc_nulls_last(), F.col("pro_business_id")]).select(
        "_lead", F.col("pro_business_id").alias("_from_event"))
    per_lead = events.groupBy("_lead").agg(
        F.first("crm_lead_id").alias("crm_lead_id"), F.first("lead_email").alias("lead_email"),
        F.min("submission_time").alias("submitted_at"), F.min("event_ts").alias("decided_at"),
        F.max(F.col("is_approved").cast("int")).alias("_approved"))
    by_crm = (businesses.filter(F.col("crm_lead_id").isNotNull()).groupBy("crm_lead_id")
              .agg(F.min("pro_business_id").alias("_from_business")))
    from_crm = (crm.filter(F.col("is_latest") & F.col("business_id").isNotNull())
                .groupBy(F.col("lead_id").alias("crm_lead_id")).agg(F.min("business_id").alias("_from_crm")))
    by_email = businesses.select(_email("primary_business_email").alias("email"), "pro_business_id").groupBy("email").agg(
        F.min("pro_business_id").alias("_id"))
    from_email = (events.select("_lead", "email").distinct().join(by_email, "email")
                  .groupBy("_lead").agg(F.min("_id").alias("_from_email")))
    resolved = (per_lead.join(latest, "_lead", "left").join(by_crm, "crm_lead_id", "left").join(from_crm, "crm_lead_id", "left")
                .join(from_email, "_lead", "left")
                .withColumn("pro_business_id", F.coalesce("_from_event", "_from_business", "_from_crm", "_from_email")))
    with_biz = (resolved
                .join(rewards.select("pro_business_id", F.col("program_signup_date").alias("activated_at")),
                      "pro_business_id", "left")
                .join(businesses.select("pro_business_id", F.col("primary_contact_id").alias("user_id")), "pro_business_id", "left"))
    first_login = first_at_or_after(with_biz.select("_lead", "user_id", "submitted_at"), logins.select("user_id", "login_time"),
                                    "user_id", "submitted_at", "login_time").groupBy("_lead").agg(F.min("login_time").alias("first_login_at"))
    return with_biz.join(first_login, "_lead", "left").select(
        "crm_lead_id", "lead_email", "pro_business_id", "submitted_at", "decided_at",
        F.when(F.col("_approved") == 1, "APPROVED").otherwise("REJECTED").alias("decision"), "activated_at", "first_login_at")


def attribute_history(events: DataFrame, attributes: dict[str, str] | None = None) -> DataFrame:
    """Change-only histories of business attributes with validity intervals."""
    attributes = attributes or {"business_status": "status", "login_status": "loginStatus"}
    values = [d(path).alias(name) for name, path in attributes.items()]
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"))
                                for name in attributes])).alias("a")
    # of several events at one time the last one counts, so intervals never share a start
    last_at = latest_by_key(business_history_rows(events, values), ["pro_business_id", "event_ts"],
                            [F.col("kafka_offset").desc_nulls_last(), F.col("event_id").desc_nulls_last()])
    rows = last_at.select(
        "pro_business_id", "event_ts", "kafka_offset", "event_id", pairs).select(
        "pro_business_id", "event_ts", "kafka_offset", "event_id", "a.attribute", "a.value")
    keys = ["pro_business_id", "attribute"]
    order = ["event_ts", "kafka_offset", "event_id"]
    marked = shift_within_buckets(cut_into_ranges(rows, keys, order), keys, order, "value", "_range", "_prev", -1)
    starts = marked.filter(~F.col("_prev_exists") | ~F.col("value").eqNullSafe(F.col("_prev"))).drop(
        "_prev", "_prev_exists")
    ended = shift_within_buckets(starts, keys, order, "event_ts", "_range", "valid_to", +1)
    return ended.select("pro_business_id", "attribute", F.col("event_ts").alias("valid_from"), "valid_to", "value")


def key_account_hierarchy(businesses: DataFrame) -> DataFrame:
    """Key-account role of every business and the primary business of its group."""
    group = F.col("key_account_type_name")
    primary = never_null(F.col("is_primary_key_account"))
    primaries = (businesses.filter(group.isNotNull() & primary).groupBy(group.alias("key_account_group"))
                 .agg(F.min("pro_business_id").alias("group_primary_id")))
    b = businesses.select("pro_business_id", group.alias("key_account_group"),
                          F.when(group.isNull(), "NONE").when(primary, "PRIMARY").otherwise("AFFILIATE").alias("role"))
    return b.join(primaries, "key_account_group", "left").select(
        "pro_business_id", "key_account_group", "role", "group_primary_id")


# Channel implied by each business type.
CHANNEL_BY_BUSINESS_TYPE = {
    "BUILDER": "NEW CONSTRUCTION",
    "RETAILER": "AFTERMARKET",
    "SERVICE": "AFTERMARKET",
    "INTERNET": "AFTERMARKET",
}


def derive_classification(business_state: DataFrame) -> DataFrame:
    """Channel derived from the business type, compared with the channel in the feed."""
    t = F.col("primary_business_type")
    derived = classify([(t == k, v) for k, v in CHANNEL_BY_BUSINESS_TYPE.items()])
    return business_state.select(
        "pro_business_id", "primary_business_type", derived.alias("derived_channel"),
        "feed_channel").withColumn("agrees", never_null(F.col("derived_channel") == F.col("feed_channel")))


def login_client_mix(logins: DataFrame) -> DataFrame:
    """Logins per month and client (web, ios, android; missing client is a group): logins,
    distinct users and logins per user. Users are counted after a per-user reduction, so
    a very active user adds one row per month and client to the shuffle."""
    rows = logins.select(F.trunc(F.to_date("login_time"), "month").alias("month_start"), "client", "user_id")
    per_user = rows.groupBy("month_start", "client", "user_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_user.groupBy("month_start", "client").agg(
        F.sum("n").cast("bigint").alias("logins"), F.count(F.lit(1)).alias("users"))
    return out.withColumn("logins_per_user", F.col("logins") / F.col("users"))


def revenue_by_category(revenue: DataFrame) -> DataFrame:
    """Revenue per month and product category (trimmed, upper-cased; missing is a group):
    invoice lines, exact revenue and distinct billed accounts."""
    rows = revenue.select(F.trunc("revenue_date", "month").alias("month_start"),
                          F.upper(strip(F.col("product_category"))).alias("product_category"),
                          "erp_account_number", "revenue_amount")
    per_account = rows.groupBy("month_start", "product_category", "erp_account_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_amount").alias("amount"))
    return per_account.groupBy("month_start", "product_category").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("accounts"))
