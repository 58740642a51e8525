"""Cross-source work: matching platform businesses to ERP accounts, golden records, and
the account-creation exchange with the ERP."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import strip
from partnerlake.functions.time import as_timestamp, boundary_diff
from partnerlake.operators.components import connected_components
from partnerlake.operators.ranking import state_order, latest_by_key
from partnerlake.plans.staging import BUSINESS, DEFAULT_DOMAIN, LEAD, d
from partnerlake.sources.store import TableStore, day_of


def reconcile_dual_key(businesses: DataFrame, erp: DataFrame) -> DataFrame:
    """Full outer match on business id with an account-number check: MATCHED,
    ACCOUNT_MISMATCH, PLATFORM_ONLY or ERP_ONLY. Both sides present with a missing number
    gives NULL, as the rule has no case for it."""
    p = businesses.select("pro_business_id", F.col("erp_account_number").alias("platform_account_number"))
    e = erp.select(F.col("business_id").alias("erp_business_id"), F.col("account_number").alias("erp_account_number"))
    joined = p.join(e, p["pro_business_id"] == e["erp_business_id"], "full")
    both = F.col("pro_business_id").isNotNull() & F.col("erp_business_id").isNotNull()
    status = (F.when(both & (F.col("platform_account_number") == F.col("erp_account_number")), "MATCHED")
              .when(both & (F.col("platform_account_number") != F.col("erp_account_number")), "ACCOUNT_MISMATCH")
              .when(both, F.lit(None).cast("string"))
              .when(F.col("pro_business_id").isNotNull(), "PLATFORM_ONLY")
              .otherwise("ERP_ONLY"))
    return joined.select("pro_business_id", "platform_account_number", "erp_business_id",
                         "erp_account_number", status.alias("match_status"))


def resolve_source_of_truth(businesses: DataFrame, erp: DataFrame, milestone: int = 3) -> DataFrame:
    """One golden dealer record, choosing ERP or platform values field by field by the
    migration milestone (1-5)."""
    e = erp.select(F.col("business_id").alias("pro_business_id"), "account_name",
                   F.col("sales_channel").alias("erp_sales_channel"), "account_number")
    joined = businesses.select("pro_business_id", "business_name", "sales_channel", "business_status").join(
        e, "pro_business_id", "left")
    if milestone < 4:
        name = F.coalesce(F.col("account_name"), F.col("business_name"))
    else:
        name = F.coalesce(F.col("business_name"), F.col("account_name"))
    channel = F.col("erp_sales_channel") if milestone < 2 else F.col("sales_channel")
    return joined.select("pro_business_id", name.alias("dealer_name"), channel.alias("sales_channel"),
                         "business_status", F.col("account_number").alias("erp_account_number"))


EXPORT_COLUMNS = ["pro_business_id", "business_name", "primary_business_email", "billing_street",
                  "billing_city", "billing_state", "billing_zip", "billing_country", "contact_first_name",
                  "contact_last_name", "contact_email", "distributor_names", "export_date"]


#: Compared fields: name, and its column on the platform, in the CRM and in the ERP.
SHARED_FIELDS = (
    ("business_name", "business_name", "company_name", "account_name"),
    ("erp_account_number", "erp_account_number", "erp_account_number", "account_number"),
    ("business_type", "primary_business_type", "primary_business_type", "business_type"),
    ("key_account", "key_account_type_name", "key_account_group", "key_account"),
)


def source_discrepancies(businesses: DataFrame, crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Fields of a business whose values differ between or within platform, CRM and ERP, apart
    from case and surrounding white space. Missing values never differ."""
    def values(rows: DataFrame, source: str, columns: tuple[str, ...]) -> DataFrame:
        pairs = F.explode(F.array(*(F.struct(F.lit(f[0]).alias("field"), F.col(c).alias("value"))
                                    for f, c in zip(SHARED_FIELDS, columns)))).alias("p")
        return rows.select("pro_business_id", F.lit(source).alias("source"), pairs).select(
            "pro_business_id", "source", "p.*").filter(strip(F.col("value")) != "")

    platform, of_crm, of_erp = zip(*(f[1:] for f in SHARED_FIELDS))
    ids = businesses.select("pro_business_id")
    latest = crm.filter(F.col("is_latest"))
    by_lead = businesses.select("pro_business_id", F.col("crm_lead_id").alias("lead_id"))
    leads = (latest.withColumn("pro_business_id", F.col("business_id")).join(ids, "pro_business_id")
             .select("pro_business_id", *of_crm)
             .union(latest.filter(F.col("business_id").isNull()).join(by_lead, "lead_id").select("pro_business_id", *of_crm)))
    accounts = erp.withColumn("pro_business_id", F.col("business_id")).join(ids, "pro_business_id")
    plain = F.lower(strip(F.col("value")))

    def texts(source: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("source") == source, F.col("value"))))
    return (values(businesses, "platform", platform).union(values(leads, "crm", of_crm))
            .union(values(accounts, "erp", of_erp)).groupBy("pro_business_id", "field")
            .agg(F.max(F.when(F.col("source") == "platform", F.col("value"))).alias("platform_value"),
                 texts("crm").alias("crm_values"), texts("erp").alias("erp_values"),
                 (F.min(plain) != F.max(plain)).alias("_differ"))
            .filter("_differ").drop("_differ"))


def approvals_since(events: DataFrame, mark: Column) -> DataFrame:
    """Approvals of businesses with an id that were loaded after the bookmark."""
    return events.filter(F.col("detail_type").endswith(f".{BUSINESS}.approved.v1")
                         & d("proBusinessId").isNotNull() & (F.col("loaded_at") > mark))


def approved_account_candidates(events: DataFrame, mark: Column, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Newest approval per business loaded after the bookmark, with its export fields
    and a validity flag."""
    rows = approvals_since(events, mark)
    addr = "primaryBillingLocation.address"
    projected = rows.select(
        d("proBusinessId").alias("pro_business_id"), "event_id", "event_ts", "kafka_offset", "kafka_partition",
        "loaded_at",
        d("businessName").alias("business_name"), d("primaryBusinessEmail").alias("primary_business_email"),
        d(f"{addr}.streetLine1").alias("billing_street"), d(f"{addr}.city").alias("billing_city"),
        d(f"{addr}.state").alias("billing_state"), d(f"{addr}.zip").alias("billing_zip"),
        d(f"{addr}.country").alias("billing_country"),
        d("primaryContact.firstName").alias("contact_first_name"),
        d("primaryContact.lastName").alias("contact_last_name"),
        d("primaryContact.email").alias("contact_email"),
        F.array_join(F.array_sort(F.array_distinct(F.filter(
            F.transform(d("distributors"), lambda e: e["distributorName"]), lambda n: n.isNotNull()))), ", ")
        .alias("distributor_names"))
    newest = latest_by_key(projected, ["pro_business_id"], state_order())
    return newest.select(*EXPORT_COLUMNS[:-1], F.to_date("loaded_at").alias("export_date"),
                         (F.col("billing_city").isNotNull() & F.col("contact_email").isNotNull()).alias("is_valid"))


def export_approved_accounts(events: DataFrame, mark: Column) -> DataFrame:
    """Valid newly approved businesses, flattened for the ERP account-creation feed."""
    return approved_account_candidates(events, mark).filter(F.col("is_valid")).select(*EXPORT_COLUMNS)


def run_account_export(events: DataFrame, folder: str, default_mark: datetime) -> TableStore:
    """Export the approvals loaded since the last run: valid ones as CSV files for each export date, the
    others to a set of rejected businesses.

    Both sets and the new bookmark take effect together. A run that fails before leaves all as it was,
    so its approvals are exported by the next run, once. The ERP takes the files that the returned
    store lists for `exports`."""
    change = TableStore(events.sparkSession, folder).change()
    mark = change.read("bookmark").first()[0] if change.parts("bookmark") else default_mark
    candidates = approved_account_candidates(events, as_timestamp(mark))
    run = F.lit(f"{change.version + 1:012d} ")
    change.replace("exports", candidates.filter("is_valid").select(*EXPORT_COLUMNS), F.concat(run, day_of("export_date")), form="csv")
    change.replace("rejected", candidates.filter("NOT is_valid").select(*EXPORT_COLUMNS), F.concat(run, day_of("export_date")))
    newest = approvals_since(events, as_timestamp(mark)).agg(F.coalesce(F.max("loaded_at"), as_timestamp(mark)).alias("mark"))
    change.replace("bookmark", newest, F.lit("all"), ["all"])
    change.commit()
    return change


def apply_account_responses(responses: DataFrame) -> DataFrame:
    """Per business: the account number of its earliest success, or its latest error
    classified as RETRY, TERMINAL or UNKNOWN, with attempts and the last response time."""
    r = responses.distinct()
    success = F.col("outcome") == "SUCCESS"
    error = F.col("outcome") == "ERROR"
    err_order = F.struct(F.col("received_at"), F.coalesce(F.col("retryable") == "N", F.lit(False)))
    per = r.groupBy("pro_business_id").agg(
        F.max(success.cast("int")).alias("_ok"),
        F.min_by(F.col("erp_account_number"), F.when(success, F.col("received_at"))).alias("_account"),
        F.max_by(F.struct("error_code", "error_message", "retryable"), F.when(error, err_order)).alias("_err"),
        F.count_distinct("run_id", "file_name").alias("attempts"),
        F.max("received_at").alias("last_received_at"))
    ok = F.col("_ok") == 1
    state = (F.when(ok, "CREATED").when(F.col("_err.retryable") == "Y", "RETRY")
             .when(F.col("_err.retryable") == "N", "TERMINAL").otherwise("UNKNOWN"))
    return per.select(
        "pro_business_id", state.alias("state"),
        F.when(ok, F.col("_account")).alias("erp_account_number"),
        F.when(~ok, F.col("_err.error_code")).alias("error_code"),
        F.when(~ok, F.regexp_replace(F.col("_err.error_message"), r"^\s+|\s+$", "")).alias("error_message"),
        "attempts", "last_received_at")


def stage_responses(applied: DataFrame, folder: str) -> TableStore:
    """Store the businesses to be exported again (`retry`) and those whose errors people must look at
    (`terminal`). Both sets are replaced together."""
    change = TableStore(applied.sparkSession, folder).change()
    for name in ("retry", "terminal"):
        change.replace(name, applied.filter(F.col("state") == name.upper()), F.lit("all"), ["all"])
    change.commit()
    return change


# --- following accounts through the exchange ------------------------------------------------------

def account_onboarding_status(events: DataFrame, businesses: DataFrame, responses: DataFrame, as_of: Column) -> DataFrame:
    """Where each approved dealer stands on its way to an ERP account and active rewards. The hours to
    the account run on while there is none."""
    approved = (events.filter(F.col("detail_type").endswith(f".{BUSINESS}.approved.v1") & d("proBusinessId").isNotNull())
                .groupBy(d("proBusinessId").alias("pro_business_id")).agg(F.min("event_ts").alias("approved_at"), F.lit(True).alias("_approved")))
    answered = apply_account_responses(responses).select("pro_business_id", "state", "attempts", "erp_account_number", "error_code")
    created = (responses.filter(F.col("outcome") == "SUCCESS").groupBy("pro_business_id")
               .agg(F.min("received_at").alias("account_created_at")))
    known = businesses.select("pro_business_id", F.col("erp_account_number").alias("_account"), "rewards_program_status")
    rows = (approved.join(answered, "pro_business_id", "full").join(created, "pro_business_id", "left")
            .join(known, "pro_business_id", "left"))
    stage = (F.when(F.col("_approved").isNull(), "NOT_APPROVED").when(F.col("state").isNull(), "WAITING")
             .when(F.col("state") != "CREATED", F.col("state"))
             .when(~F.coalesce(F.col("erp_account_number") == F.col("_account"), F.lit(False)), "NOT_RECORDED")
             .when(~F.coalesce(F.col("rewards_program_status") == "ACTIVE", F.lit(False)), "NOT_ACTIVATED").otherwise("DONE"))
    return rows.select("pro_business_id", "approved_at", stage.alias("stage"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
                       "erp_account_number", "error_code", "account_created_at",
                       boundary_diff("HOUR", F.col("approved_at"), F.coalesce("account_created_at", as_of)).alias("hours_to_account"))


def announce_accounts(status: DataFrame, folder: str) -> DataFrame:
    """Write one account-created event for each business that got its account since the last run, and
    return all events so far. Each run adds one part, complete or not at all, so a run that is repeated
    or was stopped never writes an event twice."""
    store = TableStore(status.sparkSession, folder)
    new = status.filter(F.col("account_created_at").isNotNull()).select("pro_business_id", "erp_account_number", "account_created_at")
    if store.parts("account_created"):
        new = new.join(store.read("account_created"), "pro_business_id", "left_anti")
    change = store.change()
    change.replace("account_created", new, F.lit(f"{store.version + 1:012d}"))
    if len(change.parts("account_created")) > len(store.parts("account_created")):
        change.commit()
    return change.read("account_created")


#: Types of linked ids in the order in which they name a group, and the columns that count them.
ID_TYPES = {"BUSINESS": "businesses", "LEAD": "leads", "ACCOUNT": "accounts"}


def link_account_ids(events: DataFrame, crm: DataFrame, erp: DataFrame, responses: DataFrame) -> DataFrame:
    """Which business ids, CRM leads and ERP accounts belong together, directly or through others.

    Ids on one row are linked. A group is named by its smallest business id, else lead, else account,
    so ids are compared with the number of their type in front."""
    def ids(rows: DataFrame, *of: tuple[int, Column]) -> DataFrame:
        nodes = [F.when(strip(c) != "", F.concat(F.lit(str(kind)), c)) for kind, c in of]
        return rows.select(F.array_compact(F.array(*nodes)).alias("ids"))
    masters = events.filter(F.col("detail_type").contains(BUSINESS) | F.col("detail_type").contains(LEAD))
    rows = (ids(masters, (0, d("proBusinessId")), (1, d("crmLeadId")), (2, d("erpAccountNumber")), (2, d("rewardsAccount.erpAccountNumber")))
            .union(ids(crm, (0, F.col("business_id")), (1, F.col("lead_id")), (2, F.col("erp_account_number"))))
            .union(ids(erp, (0, F.col("business_id")), (2, F.col("account_number"))))
            .union(ids(responses, (0, F.col("pro_business_id")), (2, F.col("erp_account_number"))))).distinct()
    links = rows.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 3)).alias("b")).filter("size(ids) > 1")
    nodes = rows.select(F.explode("ids").alias("node")).distinct()
    grouped = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    kind = F.substring("node", 1, 1)
    sizes = grouped.groupBy("component").agg(*(F.count_if(kind == str(i)).alias(c) for i, c in enumerate(ID_TYPES.values())))
    return grouped.join(sizes, "component").select(
        F.element_at(F.array(*map(F.lit, ID_TYPES)), kind.cast("int") + 1).alias("id_type"), F.expr("substring(node, 2)").alias("id_value"),
        F.expr("substring(component, 2)").alias("group_id"), *ID_TYPES.values())
