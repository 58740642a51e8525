"""Dealer reports over time: revenue by program status and against a baseline month, users who
stopped logging in, and the KPI scorecard of past months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.functions.rates import exact_ratio
from partnerlake.functions.time import shift_days
from partnerlake.operators.ranking import latest_by_key, state_order
from partnerlake.plans.analytics import DEALER_ROLES, business_history_rows, cents
from partnerlake.plans.staging import d

MONEY = "decimal(28,2)"


def revenue_by_program_status(revenue: DataFrame, businesses: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue per month and the rewards program status that the billed dealer had on the invoice
    date; NULL for accounts without a dealer or a status.

    Lines are summed per account and day, and a dealer's events reduced to one per day, before
    the two meet, so a large account stays small."""
    daily = (revenue.filter(F.col("revenue_amount").isNotNull()).groupBy("erp_account_number", "revenue_date")
             .agg(F.sum("revenue_amount").alias("amount"), F.count(F.lit(1)).alias("lines")))
    owners = (businesses.filter(F.col("erp_account_number").isNotNull()).groupBy("erp_account_number")
              .agg(F.min("pro_business_id").alias("pro_business_id")))
    states = latest_by_key(business_history_rows(events, [d("rewardsAccount.programStatus").alias("program_status")]),
                           ["pro_business_id", "event_date"], state_order())
    following = Window.partitionBy("pro_business_id").orderBy("event_date")
    states = states.select(F.col("pro_business_id").alias("_of"), "program_status", F.col("event_date").alias("_from"),
                           F.lead("event_date").over(following).alias("_to"))
    valid = (F.col("pro_business_id") == F.col("_of")) & (F.col("revenue_date") >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col("revenue_date") < F.col("_to")))
    per_account = (daily.join(owners, "erp_account_number", "left").join(states, valid, "left")
                   .groupBy(F.trunc("revenue_date", "month").alias("revenue_month"), "program_status", "erp_account_number")
                   .agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines")))
    return per_account.groupBy("revenue_month", "program_status").agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.sum("lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("accounts"))


def revenue_vs_baseline_month(revenue: DataFrame, rewards: DataFrame, businesses: DataFrame,
                              baseline_month: date = date(2025, 8, 1)) -> DataFrame:
    """Per enrolled dealer, the revenue of every month after rewards signup against that of the
    baseline month. Months without invoices count as zero."""
    signed = (rewards.filter(F.col("program_signup_date").isNotNull())
              .select("pro_business_id", F.to_date("program_signup_date").alias("signup_date")))
    dealers = signed.join(businesses.filter(F.col("erp_account_number").isNotNull())
                          .select("pro_business_id", "erp_account_number"), "pro_business_id")
    last = revenue.agg(F.trunc(F.max("revenue_date"), "month").alias("_last"))  # one row
    first = F.add_months(F.trunc("signup_date", "month"), 1)
    months = (dealers.crossJoin(F.broadcast(last)).filter(first <= F.col("_last"))
              .withColumn("revenue_month", F.explode(F.sequence(first, F.col("_last"), F.expr("INTERVAL 1 MONTH")))))
    monthly = (revenue.filter(F.col("revenue_amount").isNotNull())
               .groupBy("erp_account_number", F.trunc("revenue_date", "month").alias("revenue_month"))
               .agg(F.sum("revenue_amount").cast(MONEY).alias("amount")))
    base = monthly.filter(F.col("revenue_month") == F.lit(baseline_month)).select(
        "erp_account_number", F.col("amount").alias("_base"))
    zero = F.lit(0).cast(MONEY)
    out = months.join(monthly, ["erp_account_number", "revenue_month"], "left").join(base, "erp_account_number", "left")
    out = out.select("pro_business_id", "erp_account_number", "signup_date", "revenue_month",
                     F.coalesce("amount", zero).alias("revenue"), F.coalesce("_base", zero).alias("baseline_revenue"))
    return out.withColumn("growth_pct", exact_ratio(
        cents(F.col("revenue")) - cents(F.col("baseline_revenue")), cents(F.col("baseline_revenue")), 100, 1))


def stickiness_by_dealer(logins: DataFrame, contacts: DataFrame, bridge: DataFrame, as_of: Column) -> DataFrame:
    """Weekly over monthly active users per dealer, over its owners and co-owners, with the last
    login of any of them."""
    owners = contacts.filter(F.col("contact_type").isin(DEALER_ROLES)).select("pro_contact_id", "pro_business_id")
    linked = bridge.join(owners.select("pro_contact_id"), "pro_contact_id", "left_semi").select(*owners.columns)
    users = owners.union(linked).filter(F.col("pro_business_id").isNotNull()).distinct()
    last = (logins.filter(F.col("login_time") < as_of).groupBy(F.col("user_id").alias("pro_contact_id"))
            .agg(F.max("login_time").alias("last_login")))

    def active(days: int) -> Column:
        return F.count_if(F.col("last_login") >= shift_days(as_of, -days))
    out = users.join(last, "pro_contact_id", "left").groupBy("pro_business_id").agg(
        F.count(F.lit(1)).alias("users"), active(7).alias("wau"), active(30).alias("mau"),
        F.max("last_login").alias("last_login_at"))
    return out.select("pro_business_id", "users", "wau", "mau",
                      exact_ratio(F.col("wau"), F.col("mau"), 1, 4).alias("stickiness"), "last_login_at")


def login_retention(logins: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per month of first login and contact type, how many users logged in again in each later month.
    Months in which none of them came back are listed too."""
    months = logins.select("user_id", F.trunc("login_time", "month").alias("month")).distinct()
    types = contacts.select(F.col("pro_contact_id").alias("user_id"), "contact_type")
    users = (months.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("_months"))
             .join(types, "user_id", "left"))  # a user has at most as many months as the calendar
    later = F.months_between(F.col("_month"), F.col("cohort_month")).cast("int")
    active = (users.select("cohort_month", "contact_type", F.explode("_months").alias("_month"))
              .groupBy("cohort_month", "contact_type", later.alias("months_later")).agg(F.count(F.lit(1)).alias("_active")))
    last = months.agg(F.max("month").alias("_month"))  # one row
    cohorts = (users.groupBy("cohort_month", "contact_type").agg(F.count(F.lit(1)).alias("users"))
               .crossJoin(F.broadcast(last)).withColumn("months_later", F.explode(F.sequence(F.lit(0), later))).drop("_month"))
    same = [cohorts[c].eqNullSafe(active[c]) for c in ("cohort_month", "contact_type", "months_later")]
    return cohorts.join(active, same, "left").select(
        cohorts["cohort_month"], cohorts["contact_type"], cohorts["months_later"], "users",
        F.coalesce("_active", F.lit(0)).alias("active_users")).withColumn(
        "retention_pct", exact_ratio(F.col("active_users"), F.col("users"), 100, 1))
