"""The build's data tests: declared column tests, KPI invariants and master-data rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.operators.quality import check_columns, unify_failures

CONTACT_TYPES = ["OWNER", "CO-OWNER", "TECHNICIAN", "CSC", "OFFICE ADMIN", "OTHER"]
LOGIN_STATUSES = ["ACTIVE", "PENDING"]
BUSINESS_STATUSES = ["ACTIVE", "LEAD"]

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
E164_PATTERN = r"^\+[1-9][0-9]{7,14}$"


def column_tests(contacts_basic: DataFrame, businesses_basic: DataFrame, dim_date: DataFrame,
                 dim_dealer: DataFrame, dim_user: DataFrame, dealer_mart: DataFrame,
                 user_mart: DataFrame) -> DataFrame:
    """Failures of the declared unique, not-null and accepted-values tests."""
    return unify_failures([
        check_columns(contacts_basic, "stg_contacts_basic", unique=["pro_contact_id"], not_null=["pro_contact_id"],
                      accepted={"contact_type": CONTACT_TYPES, "login_status": LOGIN_STATUSES}),
        check_columns(businesses_basic, "stg_businesses_basic", unique=["pro_business_id"],
                      not_null=["pro_business_id"], accepted={"business_status": BUSINESS_STATUSES}),
        check_columns(dim_date, "dim_date", unique=["date_key"], not_null=["date_key"]),
        check_columns(dim_dealer, "dim_dealer", unique=["dealer_key", "dealer_id"],
                      not_null=["dealer_key", "dealer_id"], accepted={"dealer_status": BUSINESS_STATUSES}),
        check_columns(dim_user, "dim_user", unique=["user_key", "user_id"], not_null=["user_key", "user_id", "role"]),
        check_columns(dealer_mart, "mart_dealer_adoption", not_null=["total_dealers"]),
        check_columns(user_mart, "mart_user_adoption", not_null=["total_users"]),
    ])


KEYS = {"stg_contacts_basic": ["pro_contact_id"], "stg_businesses_basic": ["pro_business_id"], "dim_date": ["date_key"],
        "dim_dealer": ["dealer_key", "dealer_id"], "dim_user": ["user_key", "user_id"]}


def key_failures(failures: DataFrame) -> DataFrame:
    """The column-test failures that break a key: a repeated or missing value in its column."""
    is_key = [(F.col("model") == model) & F.col("column_name").isin(columns) for model, columns in KEYS.items()]
    return failures.filter(F.col("test").isin("unique", "not_null") & F.greatest(*is_key))


def kpi_invariant_checks(dealer_mart: DataFrame, user_mart: DataFrame) -> DataFrame:
    """Mart rows with parts above totals or rates outside zero to one."""
    dealers = dealer_mart.filter(
        (F.col("active_dealers") > F.col("total_dealers")) | (F.col("enrolled_dealers") > F.col("total_dealers"))
        | (F.col("active_dealer_rate") < 0) | (F.col("active_dealer_rate") > 1)).select(
        F.lit("mart_dealer_adoption").alias("mart"), F.col("total_dealers").alias("total"),
        F.col("active_dealers").alias("part_a"), F.col("enrolled_dealers").alias("part_b"),
        F.col("active_dealer_rate").alias("rate"))
    users = user_mart.filter(
        (F.col("active_users") > F.col("total_users")) | (F.col("users_never_set_up") > F.col("total_users"))
        | (F.col("first_login_rate") < 0) | (F.col("first_login_rate") > 1)).select(
        F.lit("mart_user_adoption").alias("mart"), F.col("total_users").alias("total"),
        F.col("active_users").alias("part_a"), F.col("users_never_set_up").alias("part_b"),
        F.col("first_login_rate").alias("rate"))
    return dealers.unionByName(users)


def check_master_rules(business_state: DataFrame) -> DataFrame:
    """Business master records breaking a documented rule, one row per rule broken."""
    group, phone = F.col("key_account_type_name"), F.col("primary_business_phone")
    primaries = (business_state.filter(F.col("key_account_type_role") == "PRIMARY")
                 .select(group.alias("_group")).distinct())

    def rule(broken: Column, name: str, value: Column) -> Column:
        return F.when(broken, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))
    rules = F.array(
        rule(~F.coalesce(F.col("pro_business_id").rlike(UUID_PATTERN), F.lit(False)), "BAD_ID", F.col("pro_business_id")),
        rule(~phone.rlike(E164_PATTERN), "BAD_PHONE", phone),
        rule(F.col("billing_location_id").isNull(), "NO_BILLING", F.lit(None)),
        rule(F.col("primary_contact_id").isNull(), "NO_PRIMARY_CONTACT", F.lit(None)),
        rule((F.col("key_account_type_role") == "AFFILIATE") & F.col("_group").isNull(), "ORPHAN_AFFILIATE", group))
    return (business_state.join(primaries, group == F.col("_group"), "left")
            .select("pro_business_id", F.explode(F.array_compact(rules)).alias("broken"))
            .select("pro_business_id", "broken.*"))
