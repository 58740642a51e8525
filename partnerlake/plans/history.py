"""Histories: the daily periodic business snapshot and the type-2 dealer history.

Both are defined run by run ("what did the build of day D see"). The backfill functions
compute all runs of a date range in one job with the as-of operators; the ``*_run``
functions apply a single day to a stored table, for the daily schedule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlake.functions.columns import never_null
from partnerlake.functions.time import boundary_diff
from partnerlake.operators.asof import newest_first_key, winners_by_load_day
from partnerlake.plans.dimensions import ACTIVE_WINDOW_DAYS, business_health
from partnerlake.sources.store import TableStore, day_of
from partnerlake.plans.staging import BUSINESS, business_events, contact_events, d, of_entity, ts

STATE_RANK = ["event_ts", "kafka_offset", "kafka_partition", "event_id"]
LANDING_RANK = ["event_time", "kafka_offset", "kafka_partition"]

SNAPSHOT_COLUMNS = [
    "snapshot_date", "pro_business_id", "total_distributor_count", "active_distributor_count",
    "pending_distributor_count", "inactive_distributor_count", "total_program_count",
    "active_program_count", "total_subscription_count", "active_subscription_count",
    "contact_count", "active_contact_count", "days_since_last_login", "health_status",
]


def _load_day() -> Column:
    return F.to_date("loaded_at")


_VALUE_FIELDS = {
    "business_status": "string", "login_status": "string", "last_login": "timestamp_ntz",
    "status": "string", "own_business_id": "string", "is_deleted": "boolean",
}


def _as_of_rows(kind: str, k1: Column, k2: Column, k3: Column, position: Column, **values: Column):
    """Rows of one kind for the shared as-of pass: a typed key triple, the rank and the
    value fields (those a kind does not use are NULL)."""
    vals = [(values.get(name, F.lit(None))).cast(t).alias(name) for name, t in _VALUE_FIELDS.items()]
    return [F.lit(kind).alias("kind"), k1.cast("string").alias("k1"), k2.cast("string").alias("k2"),
            k3.cast("string").alias("k3"), *[F.col(c) for c in STATE_RANK], F.col("loaded_at"),
            position.cast("int").alias("position"), *vals]


def snapshot_frame(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per day of the range and business: the snapshot measures plus the business state
    the day's build saw (login and business status).

    A child or contact adds to the counts of its business from the day on which its state was
    loaded until the day of its next state. Only these two days get a row, one that adds and one
    that takes off, and running sums over the days of a business give its counts. So no step has a
    row for each child and day."""
    none = F.lit(None)
    biz = business_events(events)
    elements = [d("proBusinessId").alias("_b"), *[F.col(c) for c in STATE_RANK], "loaded_at"]

    def children(kind: str, array: str, key: str, second: Column, status: str) -> DataFrame:
        rows = biz.select(*elements, F.posexplode(d(array)).alias("_pos", "e"))
        return rows.select(*_as_of_rows(kind, F.col("_b"), F.col(f"e.{key}"), second, F.col("_pos"), status=F.col(f"e.{status}")))
    parts = [
        biz.select(*_as_of_rows("B", d("proBusinessId"), none, none, F.lit(0),
                                business_status=d("status"), login_status=d("loginStatus"),
                                last_login=ts("primaryContact.lastLoginDate"))),
        children("D", "distributors", "distributorName", F.col("e.distributorAccountNumber"), "distributorAccountStatus"),
        children("P", "programOptIns", "programName", none, "programStatus"),
        children("S", "subscriptions", "subscriptionId", none, "subscriptionStatus"),
        contact_events(events).select(*_as_of_rows(
            "C", d("proContactId"), none, none, F.lit(0), own_business_id=d("proBusinessId"),
            login_status=d("loginStatus"), last_login=ts("lastLoginDate"),
            is_deleted=never_null(F.col("detail_type").contains("deleted")))),
        biz.filter(d("primaryContact.proContactId").isNotNull())
        .select(*_as_of_rows("R", d("proBusinessId"), d("primaryContact.proContactId"), none, F.lit(0))),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rank = F.struct(newest_first_key(STATE_RANK), F.col("position"))
    keys = ["kind", "k1", "k2", "k3"]
    following = F.lead("load_day").over(Window.partitionBy(*keys).orderBy("load_day"))
    end = F.date_add(F.lit(last_day), 1)
    states = winners_by_load_day(rows, keys, rank, list(_VALUE_FIELDS), _load_day(), first_day, last_day).select(
        "*", F.col("load_day").alias("from_day"), F.coalesce(following, end).alias("to_day"))

    kind, status, business = F.col("kind"), F.col("status"), F.col("k1").alias("pro_business_id")
    counted = {
        "total_distributor_count": kind == "D",
        "active_distributor_count": (kind == "D") & (status == "ACTIVE"),
        "pending_distributor_count": (kind == "D") & (status == "PENDING ACTIVE"),
        "inactive_distributor_count": (kind == "D") & status.isin("INACTIVE", "PENDING INACTIVE"),
        "total_program_count": kind == "P", "active_program_count": (kind == "P") & (status == "ACTIVE"),
        "total_subscription_count": kind == "S", "active_subscription_count": (kind == "S") & (status == "ACTIVE"),
    }
    child_changes = _changes(states.filter(kind.isin("D", "P", "S")).select(
        business, "from_day", "to_day", *(never_null(c).cast("int").alias(name) for name, c in counted.items())))
    contact_changes = _changes(_contact_intervals(states), "active_until")
    # one row for each day and business with a state, which carries the state of that day
    state = ["business_status", "login_status", "last_login"]
    days = states.filter(kind == "B").select(
        business, F.explode(F.sequence("from_day", F.date_sub("to_day", 1))).alias("snapshot_date"), F.struct(*state).alias("_state"))
    every = days.unionByName(child_changes, True).unionByName(contact_changes, True)
    measures = SNAPSHOT_COLUMNS[2:12]
    daily = every.groupBy("pro_business_id", "snapshot_date").agg(
        F.max("_state").alias("_state"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))
    so_far = Window.partitionBy("pro_business_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.select("pro_business_id", "snapshot_date", "_state", *(F.sum(m).over(so_far).alias(m) for m in measures))
    as_of = F.timestamp_add("DAY", F.lit(1), F.col("snapshot_date").cast("timestamp_ntz"))
    return summed.filter(F.col("_state").isNotNull()).select("*", "_state.*").select(
        *SNAPSHOT_COLUMNS[:12],
        boundary_diff("DAY", F.col("last_login"), as_of).cast("int").alias("days_since_last_login"),
        business_health(F.col("login_status"), F.col("last_login"), F.col("business_status"), as_of).alias("health_status"),
        "login_status", "business_status")


def _changes(intervals: DataFrame, active_until: str | None = None) -> DataFrame:
    """What intervals add to each business on their first day and take off after their last. Amounts
    whose name starts with active can end on an earlier day."""
    amounts = [c for c in intervals.columns if c.endswith("_count")]
    early = {a for a in amounts if active_until and a.startswith("active")}

    def change(day: str, sign: int, of) -> Column:
        return F.struct(F.col(day).alias("day"), *((F.col(a) * sign if a in of else F.lit(0)).alias(a) for a in amounts))
    changes = [change("from_day", 1, amounts), change("to_day", -1, set(amounts) - early)]
    if early:
        changes.append(change(active_until, -1, early))
    return intervals.select("pro_business_id", F.explode(F.array(*changes)).alias("_at")).groupBy(
        "pro_business_id", F.col("_at.day").alias("snapshot_date")).agg(*(F.sum(f"_at.{a}").alias(a) for a in amounts))


def _contact_intervals(states: DataFrame) -> DataFrame:
    """From when to when each contact counts for a business, whether it is active at first, and until when.

    As in the contact dimension, a contact counts once for each business that named it as primary
    contact, always for its own business if it has one, and once for that if no business named it."""
    named = states.filter("kind = 'R'").groupBy(F.col("k2").alias("_contact"), F.col("k1").alias("_by")).agg(F.min("from_day").alias("_since"))
    unnamed = named.groupBy("_contact").agg(F.min("_since").alias("_till"))  # before that day no business had named it
    named = named.withColumn("_till", F.lit(None).cast("date")).unionByName(unnamed, True)
    rows = states.filter("kind = 'C'").join(named, F.col("k1") == F.col("_contact"), "left").select(
        F.coalesce("own_business_id", "_by").alias("pro_business_id"), F.greatest("from_day", "_since").alias("from_day"),
        F.least("to_day", "_till").alias("to_day"), F.when(~F.col("is_deleted") & (F.col("login_status") == "ACTIVE"),
                                                           F.date_add(F.to_date("last_login"), ACTIVE_WINDOW_DAYS)).alias("_active"))
    rows = rows.filter(F.col("pro_business_id").isNotNull() & (F.col("from_day") < F.col("to_day")))
    active = never_null(F.col("_active") > F.col("from_day"))
    return rows.select("pro_business_id", "from_day", "to_day", F.lit(1).alias("contact_count"), active.cast("int").alias("active_contact_count"),
                       F.when(active, F.least("to_day", "_active")).otherwise(F.col("to_day")).alias("active_until"))


def daily_business_snapshot(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row per business per day: child and contact counts, login age and health, as
    the build of that day saw them (rows loaded before the next midnight)."""
    return snapshot_frame(events, first_day, last_day).select(*SNAPSHOT_COLUMNS)


def write_daily_snapshot(snapshot: DataFrame, folder: str) -> DataFrame:
    """Store snapshot days, replacing only the days present in ``snapshot``, and return all days."""
    change = TableStore(snapshot.sparkSession, folder).change()
    change.replace("snapshot", snapshot, day_of("snapshot_date"), None)
    change.commit()
    return change.read("snapshot")


def snapshot_kpis(snapshot: DataFrame, day: date) -> DataFrame:
    """Active and inactive dealers by whole days since login, and the mean active
    contacts among dealers with any, for one snapshot day."""
    rows = snapshot.filter(F.col("snapshot_date") == F.lit(day))
    active_login = F.col("login_status") == "ACTIVE"
    days = F.col("days_since_last_login")
    agg = rows.agg(
        F.count_if(never_null(active_login & (days <= 30))).alias("active_dealers"),
        F.count_if(never_null(active_login & (days.isNull() | (days > 30)))).alias("inactive_dealers"),
        F.avg(F.when(F.col("active_contact_count") > 0, F.col("active_contact_count").cast("double")))
        .alias("avg_active_contacts"))
    return agg.select(F.lit(day).alias("snapshot_date"), "active_dealers", "inactive_dealers", "avg_active_contacts")


def obt_business_profile(businesses: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """One wide row per business: attributes with the snapshot measures of one day."""
    measures = snapshot.filter(F.col("snapshot_date") == F.lit(day)).select(
        "pro_business_id", "total_distributor_count", "active_program_count", "contact_count",
        "active_contact_count", "days_since_last_login", "health_status")
    return businesses.select("pro_business_id", "business_name", "business_status", "login_status",
                             "primary_business_type", "billing_state", "erp_account_number").join(
        measures, "pro_business_id", "left")


# --- type-2 dealer history ---------------------------------------------------------------------

DEALER_TRACKED = ["dealer_name", "dealer_status", "business_type", "achiever_level", "program_level",
                  "program_status", "sales_region", "is_enrolled", "has_active_login"]


def dealer_rows(content_rows: DataFrame) -> DataFrame:
    """Landing-family business rows with the dealer-dimension columns of each row."""
    rows = of_entity(content_rows, BUSINESS).filter(d("proBusinessId").isNotNull())
    status = d("status")
    program = d("rewardsAccount.programStatus")
    return rows.select(
        d("proBusinessId").alias("dealer_id"), F.col("landing_event_time").alias("event_time"),
        "kafka_offset", "kafka_partition", "loaded_at",
        d("businessName").alias("dealer_name"), status.alias("dealer_status"),
        d("primaryBusinessType").alias("business_type"), d("rewardsAccount.achieverLevel").alias("achiever_level"),
        d("rewardsAccount.programLevel").alias("program_level"), program.alias("program_status"),
        d("rewardsAccount.region").alias("sales_region"),
        never_null((status == "ACTIVE") & (program == "ACTIVE")).alias("is_enrolled"),
        never_null(d("primaryContact.loginStatus") == "ACTIVE").alias("has_active_login"),
        F.col("landing_event_time").alias("last_updated_at"))


def scd2_dealer_history(content_rows: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Type-2 history of the dealer columns as daily snapshot runs keep it: a run adds a
    version for a new dealer or when the dealer's last-updated time is newer than the
    open version's; other changes between runs are missed, and dealers never close."""
    winners = winners_by_load_day(dealer_rows(content_rows), ["dealer_id"], newest_first_key(LANDING_RANK),
                                  [*DEALER_TRACKED, "last_updated_at"], _load_day(), first_day, last_day)
    w = Window.partitionBy("dealer_id").orderBy("load_day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    first_value = F.first("last_updated_at").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    flagged = winners.select(
        "*", F.row_number().over(w).alias("_n"), F.max("last_updated_at").over(before).alias("_prev_max"),
        first_value.alias("_first"))
    versions = flagged.filter((F.col("_n") == 1) | (
        F.col("_first").isNotNull() & (F.col("last_updated_at") > F.col("_prev_max"))))
    w2 = Window.partitionBy("dealer_id").orderBy("load_day")
    return versions.select("dealer_id", F.col("last_updated_at").alias("valid_from"),
                           F.lead("last_updated_at").over(w2).alias("valid_to"), *DEALER_TRACKED)


def scd2_apply_run(history: DataFrame, current: DataFrame, key: str = "dealer_id",
                   updated_at: str = "last_updated_at", tracked: list[str] | None = None) -> DataFrame:
    """Apply one snapshot run to a stored type-2 history (timestamp strategy).

    ``history`` has ``key``, ``valid_from``, ``valid_to`` and the tracked columns;
    ``current`` is the dimension as the run sees it. A new key opens a version; a newer
    ``updated_at`` closes the open version and opens another. Applying the same run
    twice changes nothing."""
    tracked = tracked or DEALER_TRACKED
    open_rows = history.filter(F.col("valid_to").isNull()).select(key, F.col("valid_from").alias("_open_from"))
    cur = current.select(key, F.col(updated_at).alias("_updated"), *tracked)
    cmp = cur.join(open_rows, key, "left")
    brand_new = cmp.filter(F.col("_open_from").isNull()).join(history.select(key).distinct(), key, "left_anti")
    newer = cmp.filter(F.col("_updated") > F.col("_open_from"))
    inserts = brand_new.unionByName(newer).select(
        key, F.col("_updated").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), *tracked)
    closing = newer.select(key, F.col("_open_from").alias("valid_from"), F.col("_updated").alias("_close_at"))
    updated = history.join(closing, [key, "valid_from"], "left").select(
        key, "valid_from",
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to")).alias("valid_to"), *tracked)
    return updated.unionByName(inserts)
