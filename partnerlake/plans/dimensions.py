"""Dimensions: business profile, contacts, the landing-family dealer and user, and the
dimensions assembled from embedded objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import classify, full_name, never_null, text_boolean
from partnerlake.functions.keys import surrogate_key
from partnerlake.functions.time import boundary_diff, is_recent, text_to_timestamp
from partnerlake.operators.aggregates import any_match, sorted_name_list
from partnerlake.operators.joins import backfill_key, enrich_with_rollups, union_preferring
from partnerlake.operators.ranking import state_order, latest_by_key
from partnerlake.plans.staging import BUSINESS, LEAD, d, of_entity, ts, unique_rows

# Product names behind the four product flags of the business profile.
TRADE_EDGE = "TRADE EDGE"
SERVICE_CIRCLE = "SERVICE CIRCLE"
STORE_CHOICE = "STORE CHOICE"
CLEAR_WATER_CARE = "CLEAR WATER CARE"

ACTIVE_WINDOW_DAYS = 30


def distributor_rollup(distributors: DataFrame) -> DataFrame:
    s = F.col("distributor_account_status")
    return distributors.groupBy("pro_business_id").agg(
        F.count(F.lit(1)).alias("total_distributor_count"),
        F.count_if(never_null(s == "ACTIVE")).alias("active_distributor_count"),
        F.count_if(never_null(s == "PENDING ACTIVE")).alias("pending_distributor_count"),
        F.count_if(never_null(s.isin("INACTIVE", "PENDING INACTIVE"))).alias("inactive_distributor_count"),
        sorted_name_list(F.col("distributor_name")).alias("distributor_names"),
    )


def program_rollup(optins: DataFrame) -> DataFrame:
    s = F.col("program_status")
    n = F.col("program_name")
    return optins.groupBy("pro_business_id").agg(
        F.count(F.lit(1)).alias("total_program_count"),
        F.count_if(never_null(s == "ACTIVE")).alias("active_program_count"),
        F.count_if(never_null(s == "PENDING")).alias("pending_program_count"),
        F.count_if(never_null(s == "DECLINED")).alias("declined_program_count"),
        sorted_name_list(n).alias("program_names"),
        any_match((n == TRADE_EDGE) & (s == "ACTIVE")).alias("has_active_trade_edge"),
        any_match(n.contains(SERVICE_CIRCLE) & (s == "ACTIVE")).alias("has_active_service_circle"),
        any_match((n == STORE_CHOICE) & (s == "ACTIVE")).alias("has_active_store_choice"),
    )


def subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    s = F.col("subscription_status")
    n = F.col("subscription_name")
    return subscriptions.groupBy("pro_business_id").agg(
        F.count(F.lit(1)).alias("total_subscription_count"),
        F.count_if(never_null(s == "ACTIVE")).alias("active_subscription_count"),
        sorted_name_list(n).alias("subscription_names"),
        any_match((n == CLEAR_WATER_CARE) & (s == "ACTIVE")).alias("has_active_clear_water_care"),
    )


ROLLUP_DEFAULTS = {
    "total_distributor_count": 0, "active_distributor_count": 0, "pending_distributor_count": 0,
    "inactive_distributor_count": 0, "total_program_count": 0, "active_program_count": 0,
    "pending_program_count": 0, "declined_program_count": 0, "total_subscription_count": 0,
    "active_subscription_count": 0, "has_active_trade_edge": False,
    "has_active_service_circle": False, "has_active_store_choice": False,
    "has_active_clear_water_care": False,
}


def business_health(login: Column, last_login: Column, status: Column, as_of: Column) -> Column:
    return classify([
        ((login == "ACTIVE") & is_recent(last_login, as_of, ACTIVE_WINDOW_DAYS), "HEALTHY"),
        (login == "ACTIVE", "AT_RISK"),
        (login == "PENDING", "NOT_ONBOARDED"),
        (status == "GUEST", "GUEST"),
        (status == "REJECTED", "REJECTED"),
    ], "UNKNOWN")


DIM_BUSINESS_PROFILE_COLUMNS = [
    "pro_business_id", "business_status", "login_status", "primary_contact_last_login",
    "rewards_program_status", "total_distributor_count", "active_distributor_count",
    "pending_distributor_count", "inactive_distributor_count", "distributor_names",
    "total_program_count", "active_program_count", "pending_program_count",
    "declined_program_count", "program_names", "total_subscription_count",
    "active_subscription_count", "subscription_names", "has_active_trade_edge",
    "has_active_service_circle", "has_active_store_choice", "has_active_clear_water_care",
    "health_status", "days_since_last_login",
]


def business_profile(businesses: DataFrame, distributors: DataFrame, optins: DataFrame,
                     subscriptions: DataFrame, as_of: Column) -> DataFrame:
    """Every business column plus child rollups, product flags, health and login age.

    Children are aggregated per business before the joins, so the business grain holds;
    the rollups are one row per business each.
    """
    enriched = enrich_with_rollups(
        businesses, [distributor_rollup(distributors), program_rollup(optins),
                     subscription_rollup(subscriptions)], "pro_business_id", ROLLUP_DEFAULTS)
    return enriched.select(
        "*",
        business_health(F.col("login_status"), F.col("primary_contact_last_login"),
                        F.col("business_status"), as_of).alias("health_status"),
        boundary_diff("DAY", F.col("primary_contact_last_login"), as_of).cast("int").alias("days_since_last_login"),
    )


def dim_business_profile(businesses: DataFrame, distributors: DataFrame, optins: DataFrame,
                         subscriptions: DataFrame, as_of: Column) -> DataFrame:
    """Complete dealer profile: latest state, rollups, product flags, health status."""
    return business_profile(businesses, distributors, optins, subscriptions, as_of).select(
        *DIM_BUSINESS_PROFILE_COLUMNS)


DIM_BUSINESS_RECORD_COLUMNS = [
    *DIM_BUSINESS_PROFILE_COLUMNS,
    "business_name", "registration_source", "primary_business_type", "customer_class", "sales_channel",
    "erp_account_number", "crm_lead_id", "is_primary_key_account", "key_account_type_name",
    "rewards_signup_date", "primary_contact_id", "primary_contact_login_status", "billing_state",
    "sales_rep_name", "sales_rep_email", "utm_source", "created_at", "updated_at", "feed_channel", "website",
    "key_account_type_role", "primary_business_phone", "primary_business_email", "business_segment",
    "doing_business_as", "customer_type", "web_account_id", "marketing_consent", "login_allowed",
    "terms_accepted", "e_statement_enabled", "trade_terms_violated", "rewards_auto_premium",
    "rewards_program_level", "rewards_achiever_level", "rewards_rebate_pay_type", "rewards_region",
    "contact_type", "contact_email", "contact_auth_id", "contact_first_name", "contact_last_name",
    "billing_location_id", "billing_city", "billing_zip", "billing_country", "shipping_location_id",
    "shipping_street_1", "shipping_street_2", "shipping_city", "shipping_state", "shipping_zip",
    "shipping_country", "utm_medium", "utm_campaign",
]


def dim_business_record(records: DataFrame, distributors: DataFrame, optins: DataFrame,
                        subscriptions: DataFrame, as_of: Column) -> DataFrame:
    """All that is known of a dealer in one row: names, segment, consents, contact, addresses,
    loyalty account, sales rep and campaign, with the figures of `dim_business_profile`."""
    return business_profile(records, distributors, optins, subscriptions, as_of).select(
        *DIM_BUSINESS_RECORD_COLUMNS)


def bridge_contact_business(events: DataFrame) -> DataFrame:
    """Every business and primary-contact pair ever seen on business events."""
    pairs = of_entity(events, BUSINESS).select(
        d("proBusinessId").alias("pro_business_id"),
        d("primaryContact.proContactId").alias("pro_contact_id"),
    ).filter(F.col("pro_business_id").isNotNull() & F.col("pro_contact_id").isNotNull())
    return pairs.distinct().withColumn("relationship", F.lit("PRIMARY_CONTACT"))


def contact_health(deleted: Column, login: Column, last_login: Column, as_of: Column) -> Column:
    return classify([
        (deleted, "DELETED"),
        ((login == "ACTIVE") & is_recent(last_login, as_of, ACTIVE_WINDOW_DAYS), "ACTIVE"),
        (login == "ACTIVE", "INACTIVE"),
        (login == "PENDING", "PENDING_SETUP"),
        (login == "NOLOGIN", "NO_LOGIN_REQUIRED"),
    ], "UNKNOWN")


def dim_contact(contacts: DataFrame, bridge: DataFrame, as_of: Column) -> DataFrame:
    """Contacts with the business resolved through the bridge. A contact linked to two
    businesses appears twice, even when it carries its own business id."""
    joined = backfill_key(contacts, bridge.select("pro_contact_id", "pro_business_id"),
                          on="pro_contact_id", key="pro_business_id")
    return joined.select(
        "pro_contact_id", "pro_business_id", "contact_type", "login_status", "last_login_date",
        "is_deleted_event",
        contact_health(F.col("is_deleted_event"), F.col("login_status"), F.col("last_login_date"),
                       as_of).alias("contact_health_status"),
        boundary_diff("DAY", F.col("last_login_date"), as_of).cast("int").alias("days_since_last_login"),
        F.col("event_ts").alias("last_event_time"),
    )


def dim_dealer(basic_businesses: DataFrame) -> DataFrame:
    """Landing-family dealer dimension with a hashed surrogate key."""
    b = basic_businesses
    return b.select(
        surrogate_key(F.col("pro_business_id")).alias("dealer_key"),
        F.col("pro_business_id").alias("dealer_id"),
        F.col("business_name").alias("dealer_name"),
        F.col("business_status").alias("dealer_status"),
        F.col("primary_business_type").alias("business_type"),
        "achiever_level", "program_level", "program_status",
        F.col("rewards_region").alias("sales_region"),
        "erp_account_number",
        never_null((F.col("business_status") == "ACTIVE") & (F.col("program_status") == "ACTIVE")).alias("is_enrolled"),
        never_null(F.col("primary_contact_login_status") == "ACTIVE").alias("has_active_login"),
        F.lit(None).cast("boolean").alias("is_key_account"),
        F.col("created_at").alias("enrollment_date"),
        F.col("event_time").alias("last_updated_at"),
    )


def dim_user(basic_contacts: DataFrame) -> DataFrame:
    """Landing-family user dimension with hashed key, full name and role flags."""
    c = basic_contacts
    role = F.col("contact_type")
    return c.select(
        surrogate_key(F.col("pro_contact_id")).alias("user_key"),
        F.col("pro_contact_id").alias("user_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        role.alias("role"),
        "login_status",
        F.col("status").alias("user_status"),
        never_null(role == "TECHNICIAN").alias("is_technician"),
        never_null(role.isin("OWNER", "CO-OWNER")).alias("is_dealer_user"),
        never_null(F.col("login_status") == "ACTIVE").alias("has_logged_in"),
        never_null(F.col("login_status") == "PENDING").alias("never_set_up"),
        F.col("created_at").alias("registration_date"),
        F.col("event_time").alias("last_updated_at"),
    )


def embedded_contact_columns() -> list[Column]:
    """The primary contact that a business event carries."""
    return [
        d("proBusinessId").alias("pro_business_id"),
        d("primaryContact.proContactId").alias("pro_contact_id"),
        d("primaryContact.contactType").alias("contact_type"),
        d("primaryContact.firstName").alias("first_name"),
        d("primaryContact.lastName").alias("last_name"),
        d("primaryContact.email").alias("email"),
        d("primaryContact.loginStatus").alias("login_status"),
        ts("primaryContact.lastLoginDate").alias("last_login_date"),
    ]


def with_embedded_contact(unique_events: DataFrame) -> DataFrame:
    """The business events that carry a contact."""
    return unique_events.filter(F.col("detail_type").contains(BUSINESS) & F.col("pro_contact_id").isNotNull())


MERGED_CONTACT_COLUMNS = ["pro_contact_id", "pro_business_id", "contact_type", "first_name", "last_name",
                          "email", "login_status", "last_login_date"]


def merge_contacts(embedded_rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per contact: the newest embedded one, else the standalone record."""
    embedded = latest_by_key(embedded_rows, ["pro_contact_id"], state_order()).select(
        *MERGED_CONTACT_COLUMNS, F.lit("EMBEDDED").alias("source"))
    standalone = contacts.select(*MERGED_CONTACT_COLUMNS, F.lit("STANDALONE").alias("source"))
    return union_preferring(embedded, standalone, "pro_contact_id")


def dim_contact_merged(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per contact: the primary contact embedded in the newest business event
    wins over the standalone contact record, whatever their ages."""
    return merge_contacts(with_embedded_contact(unique_rows(events, embedded_contact_columns())), contacts)


def dim_location_embedded(events: DataFrame) -> DataFrame:
    """Latest billing and shipping locations embedded in business events, with the
    business id of their event. One location id can appear under both roles."""
    def location(role: str, path: str) -> Column:
        return F.struct(
            F.lit(role).alias("location_role"),
            d(f"{path}.proLocationId").alias("pro_location_id"),
            d(f"{path}.locationName").alias("location_name"),
            d(f"{path}.locationStatus").alias("location_status"),
            *[d(f"{path}.address.{part}").alias(part) for part in ("city", "state", "zip", "country")])
    rows = unique_rows(events, [
        d("proBusinessId").alias("pro_business_id"),
        F.array(location("BILLING", "primaryBillingLocation"),
                location("SHIPPING", "primaryShippingLocation")).alias("locations")])
    both = rows.filter(F.col("detail_type").contains(BUSINESS)).select(
        "pro_business_id", "event_id", "event_ts", "kafka_offset", "kafka_partition",
        F.inline("locations")).filter(F.col("pro_location_id").isNotNull())
    latest = latest_by_key(both, ["location_role", "pro_location_id"], state_order())
    return latest.select("location_role", "pro_location_id", "pro_business_id", "location_name",
                         "location_status", "city", "state", "zip", "country", "event_ts")


def dim_rewards_program(events: DataFrame) -> DataFrame:
    """Rewards account per business from the newest business event carrying one."""
    rows = of_entity(events, BUSINESS).filter(
        d("proBusinessId").isNotNull() & d("rewardsAccount").isNotNull()).select(
        d("proBusinessId").alias("pro_business_id"),
        "event_id", "event_ts", "kafka_offset", "kafka_partition",
        d("rewardsAccount.erpAccountNumber").alias("erp_account_number"),
        d("rewardsAccount.programLevel").alias("program_level"),
        d("rewardsAccount.achieverLevel").alias("achiever_level"),
        d("rewardsAccount.programStatus").alias("program_status"),
        d("rewardsAccount.rebatePayType").alias("rebate_pay_type"),
        d("rewardsAccount.region").alias("region"),
        text_boolean(d("rewardsAccount.enableAutoPremium")).alias("enable_auto_premium"),
        text_to_timestamp("data.rewardsAccount.programSignupDate").alias("program_signup_date"),
    )
    return latest_by_key(rows, ["pro_business_id"], state_order()).select(
        "pro_business_id", "erp_account_number", "program_level", "achiever_level",
        "program_status", "rebate_pay_type", "region", "enable_auto_premium",
        "program_signup_date", "event_ts")


def dim_sales_rep(events: DataFrame) -> DataFrame:
    """Distinct sales representatives named on business and lead events."""
    rows = events.filter(F.col("detail_type").contains(BUSINESS) | F.col("detail_type").contains(LEAD)).select(
        d("salesRep.email").alias("sales_rep_email"), d("salesRep.name").alias("sales_rep_name"))
    return rows.filter(F.col("sales_rep_email").isNotNull() | F.col("sales_rep_name").isNotNull()).distinct()


def dim_date(first_day: Column, last_day: Column, frame: DataFrame) -> DataFrame:
    """Calendar of every day from ``first_day`` to ``last_day`` (one-row ``frame`` holds
    the two bounds), with Sunday as day 0."""
    from partnerlake.functions.time import calendar_parts
    days = frame.select(F.explode(F.sequence(first_day, last_day)).alias("date_key"))
    parts = calendar_parts(F.col("date_key"))
    return days.select("date_key", *[c.alias(n) for n, c in parts.items()])


BUSINESS_THIN_COLUMNS = [
    "pro_business_id", "business_name", "business_status", "login_status", "registration_source",
    "primary_business_type", "customer_class", "sales_channel", "erp_account_number", "crm_lead_id",
    "is_primary_key_account", "key_account_type_name", "key_account_type_role", "billing_state",
    "sales_rep_name", "sales_rep_email", "utm_source", "feed_channel", "website", "created_at", "updated_at",
]


def dim_business_thin(business_state: DataFrame) -> DataFrame:
    """Business attributes without measures, for joining facts to businesses."""
    return business_state.select(*BUSINESS_THIN_COLUMNS)


def dim_contact_thin(contacts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Contact attributes with the business resolved through the bridge, without health
    or login age."""
    joined = backfill_key(contacts, bridge.select("pro_contact_id", "pro_business_id"),
                          on="pro_contact_id", key="pro_business_id")
    return joined.select("pro_contact_id", "pro_business_id", "contact_type", "first_name", "last_name",
                         "email", "phone_number", "login_status", "contact_status", "created_at", "updated_at")
