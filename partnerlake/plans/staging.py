"""Staging models: typed, deduplicated views of the parsed events.

Two families exist side by side. The *state* family orders a key's events by payload
time, then broker offset; the *landing* family (``*_basic``) orders by the loader's raw
event-time column and reads the account number under the rewards account. Both are kept
because the KPI marts of each family depend on their own definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.functions.columns import array_count, classify, never_null, text_boolean
from partnerlake.functions.time import boundary_diff, text_to_timestamp
from partnerlake.operators.arrays import flatten_array
from partnerlake.operators.ranking import dedup_events, state_order, latest_by_key

BUSINESS = "pro-business-master"
LEAD = "pro-business-lead"
CONTACT = "pro-contact-master"
GUEST_TECHNICIAN = "pro-guest-technician-master"
LOCATION = "pro-location-master"
KEY_ACCOUNT_TYPE = "pro-key-account-type-master"
RECONCILE = "pro-reconcile"

DEFAULT_DOMAIN = "partnernet"

ENVELOPE = ["event_id", "detail_type", "event_ts", "kafka_offset", "kafka_partition"]

def landing_order() -> list[Column]:
    """Landing family: newest raw event-time column first, then offset and partition."""
    return [
        F.col("event_time").desc_nulls_first(),
        F.col("kafka_offset").desc_nulls_first(),
        F.col("kafka_partition").desc_nulls_first(),
    ]


def d(path: str) -> Column:
    """A payload field of the event."""
    return F.col(f"data.{path}")


def ts(path: str) -> Column:
    """A payload time text, typed by the event-time text rule."""
    return text_to_timestamp(f"data.{path}")


def of_entity(events: DataFrame, entity: str) -> DataFrame:
    return events.filter(F.col("detail_type").contains(entity))


#: The columns that order deliveries and events, which every report on events needs.
EVENT_ENVELOPE = ["event_id", "detail_type", "event_ts", "event_date", "kafka_offset", "kafka_partition", "loaded_at"]


def unique_rows(events: DataFrame, columns: list) -> DataFrame:
    """One row per event id over the whole feed, with the envelope and ``columns``.

    The projection comes before the ranking, so only the payload fields that a report needs are
    sorted and shuffled; callers filter an entity afterwards."""
    return dedup_events(events.select(*EVENT_ENVELOPE, *columns))


# --- businesses -------------------------------------------------------------------------

def business_columns() -> list[Column]:
    """Business fields of the state family, including those only some reports read."""
    return [
        d("proBusinessId").alias("pro_business_id"),
        *[F.col(c) for c in ENVELOPE],
        d("businessName").alias("business_name"),
        d("status").alias("business_status"),
        d("loginStatus").alias("login_status"),
        d("source").alias("registration_source"),
        d("primaryBusinessType").alias("primary_business_type"),
        d("customerClass").alias("customer_class"),
        d("salesChannel").alias("sales_channel"),
        d("erpAccountNumber").alias("erp_account_number"),
        d("crmLeadId").alias("crm_lead_id"),
        text_boolean(d("isPrimaryKeyAccount")).alias("is_primary_key_account"),
        d("keyAccountTypeName").alias("key_account_type_name"),
        d("rewardsAccount.programStatus").alias("rewards_program_status"),
        ts("rewardsAccount.programSignupDate").alias("rewards_signup_date"),
        d("primaryContact.proContactId").alias("primary_contact_id"),
        d("primaryContact.loginStatus").alias("primary_contact_login_status"),
        ts("primaryContact.lastLoginDate").alias("primary_contact_last_login"),
        d("primaryBillingLocation.address.state").alias("billing_state"),
        d("salesRep.name").alias("sales_rep_name"),
        d("salesRep.email").alias("sales_rep_email"),
        d("utm.utm_source").alias("utm_source"),
        ts("auditInfo.createdAt").alias("created_at"),
        ts("auditInfo.updatedAt").alias("updated_at"),
        d("reason").alias("failure_reason"),
        array_count(d("distributors")).alias("distributor_count"),
        array_count(d("programOptIns")).alias("program_opt_in_count"),
        array_count(d("subscriptions")).alias("subscription_count"),
        array_count(d("secondaryBusinessTypes")).alias("secondary_type_count"),
        # read by the validation, classification and export reports
        d("channel").alias("feed_channel"),
        d("website").alias("website"),
        d("keyAccountTypeRole").alias("key_account_type_role"),
        d("primaryBusinessPhoneNumber").alias("primary_business_phone"),
        d("primaryBillingLocation.proLocationId").alias("billing_location_id"),
        # read by the mailing list and the reports by city and lead
        d("primaryBillingLocation.address.city").alias("billing_city"),
        d("primaryBusinessEmail").alias("primary_business_email"),
        text_boolean(d("isMarComConsent")).alias("marketing_consent"),
        d("businessSegment").alias("business_segment"),
        d("primaryContact.firstName").alias("contact_first_name"),
        d("primaryContact.lastName").alias("contact_last_name"),
        d("primaryShippingLocation.address.streetLine1").alias("shipping_street_1"),
        d("primaryShippingLocation.address.streetLine2").alias("shipping_street_2"),
        *[d(f"primaryShippingLocation.address.{part}").alias(f"shipping_{part}") for part in ("city", "state", "zip", "country")],
    ]


def business_record_columns() -> list[Column]:
    """What a dealer's own record holds beyond `business_columns`."""
    texts = {
        "doing_business_as": "doingBusinessAs", "customer_type": "customerType", "web_account_id": "webAccountId",
        "rewards_program_level": "rewardsAccount.programLevel", "rewards_achiever_level": "rewardsAccount.achieverLevel",
        "rewards_rebate_pay_type": "rewardsAccount.rebatePayType", "rewards_region": "rewardsAccount.region",
        "contact_type": "primaryContact.contactType", "contact_email": "primaryContact.email",
        "contact_auth_id": "primaryContact.authSubId", "billing_zip": "primaryBillingLocation.address.zip",
        "billing_country": "primaryBillingLocation.address.country",
        "shipping_location_id": "primaryShippingLocation.proLocationId",
        "utm_medium": "utm.utm_medium", "utm_campaign": "utm.utm_campaign",
    }
    flags = {
        "login_allowed": "isProLoginAllowed", "terms_accepted": "termsAccepted", "e_statement_enabled": "eStatementEnabled",
        "trade_terms_violated": "tseViolator", "rewards_auto_premium": "rewardsAccount.enableAutoPremium",
    }
    return [*(d(path).alias(name) for name, path in texts.items()),
            *(text_boolean(d(path)).alias(name) for name, path in flags.items())]


STG_BUSINESSES_COLUMNS = [
    "pro_business_id", "event_id", "detail_type", "event_ts", "kafka_offset", "business_name",
    "business_status", "login_status", "registration_source", "primary_business_type",
    "customer_class", "sales_channel", "erp_account_number", "crm_lead_id",
    "is_primary_key_account", "key_account_type_name", "rewards_program_status",
    "rewards_signup_date", "primary_contact_id", "primary_contact_login_status",
    "primary_contact_last_login", "billing_state", "sales_rep_name", "sales_rep_email",
    "utm_source", "created_at", "updated_at", "failure_reason", "distributor_count",
    "program_opt_in_count", "subscription_count", "secondary_type_count",
]


def business_events(events: DataFrame) -> DataFrame:
    """Business-master events that carry a business id (JSON null counts as absent)."""
    return of_entity(events, BUSINESS).filter(d("proBusinessId").isNotNull())


def business_state(events: DataFrame) -> DataFrame:
    """Latest business state with every business field any report reads."""
    return latest_by_key(business_events(events).select(*business_columns()),
                         ["pro_business_id"], state_order())


def business_records(events: DataFrame) -> DataFrame:
    """Latest business state with all attributes of the dealer's record."""
    return latest_by_key(business_events(events).select(*business_columns(), *business_record_columns()),
                         ["pro_business_id"], state_order())


def stg_businesses(events: DataFrame) -> DataFrame:
    """Latest state of every business from its newest business-master event."""
    return business_state(events).select(*STG_BUSINESSES_COLUMNS)


#: What orders rows of the landing family, beside their event time, and when they were loaded.
LANDING_COLUMNS = ["kafka_offset", "kafka_partition", "loaded_at"]


def basic_business_rows(content_rows: DataFrame) -> DataFrame:
    """Every row of a business in the landing family."""
    return of_entity(content_rows, BUSINESS).filter(d("proBusinessId").isNotNull()).select(
        d("proBusinessId").alias("pro_business_id"),
        "event_id", *LANDING_COLUMNS,
        d("businessName").alias("business_name"),
        d("status").alias("business_status"),
        d("primaryBusinessType").alias("primary_business_type"),
        d("rewardsAccount.erpAccountNumber").alias("erp_account_number"),
        d("rewardsAccount.programLevel").alias("program_level"),
        d("rewardsAccount.programStatus").alias("program_status"),
        d("rewardsAccount.achieverLevel").alias("achiever_level"),
        d("rewardsAccount.region").alias("rewards_region"),
        ts("rewardsAccount.programSignupDate").alias("program_signup_date"),
        d("primaryContact.proContactId").alias("primary_contact_id"),
        d("primaryContact.loginStatus").alias("primary_contact_login_status"),
        ts("primaryContact.lastLoginDate").alias("primary_contact_last_login"),
        ts("auditInfo.createdAt").alias("created_at"),
        F.col("meta.eventType").alias("event_type"),
        F.col("landing_event_time").alias("event_time"),
    )


def stg_businesses_basic(content_rows: DataFrame) -> DataFrame:
    """Latest business by the loader's event-time column (landing family)."""
    return latest_by_key(basic_business_rows(content_rows), ["pro_business_id"], landing_order()).drop(*LANDING_COLUMNS)


# --- children of businesses ---------------------------------------------------------------

def _flattened(events: DataFrame, array_path: str) -> DataFrame:
    rows = business_events(events).select(
        d("proBusinessId").alias("pro_business_id"), "event_id", "event_ts", "kafka_offset",
        "kafka_partition", F.col(f"data.{array_path}").alias("_items"))
    return flatten_array(rows, "_items", ["pro_business_id", "event_id", "event_ts",
                                          "kafka_offset", "kafka_partition"], element="e")


def element_order() -> list[Column]:
    """Newest element first: by its event, then the later place in the event's array."""
    return [*state_order(), F.col("position").desc()]


#: What identifies a child of a business, beside which `element_order` picks the current row.
DISTRIBUTOR_KEY = ["pro_business_id", "distributor_name", "distributor_account_number"]
PROGRAM_KEY = ["pro_business_id", "program_name"]
SUBSCRIPTION_KEY = ["pro_business_id", "subscription_id"]

ELEMENT_ORDER_COLUMNS = ["kafka_offset", "kafka_partition", "position"]


def distributor_elements(events: DataFrame) -> DataFrame:
    """Every distributor link of every business event, with what `element_order` needs."""
    return _flattened(events, "distributors").select(
        "pro_business_id",
        F.col("e.distributorName").alias("distributor_name"),
        F.col("e.distributorAccountNumber").alias("distributor_account_number"),
        F.col("e.distributorAccountStatus").alias("distributor_account_status"),
        F.col("e.source").alias("distributor_source"),
        text_to_timestamp("e.activeDate").alias("active_date"),
        "event_id", "event_ts", *ELEMENT_ORDER_COLUMNS,
    )


def program_elements(events: DataFrame) -> DataFrame:
    """Every program enrolment of every business event."""
    return _flattened(events, "programOptIns").select(
        "pro_business_id",
        F.col("e.programName").alias("program_name"),
        F.col("e.programStatus").alias("program_status"),
        text_to_timestamp("e.programOptInDate").alias("program_opt_in_date"),
        text_to_timestamp("e.programStartDate").alias("program_start_date"),
        F.col("e.source").alias("optin_source"),
        F.col("e.erpAccountNumber").alias("erp_account_number"),
        "event_id", "event_ts", *ELEMENT_ORDER_COLUMNS,
    )


def subscription_elements(events: DataFrame) -> DataFrame:
    """Every subscription of every business event."""
    return _flattened(events, "subscriptions").select(
        "pro_business_id",
        F.col("e.subscriptionId").alias("subscription_id"),
        F.col("e.subscriptionName").alias("subscription_name"),
        F.col("e.subscriptionStatus").alias("subscription_status"),
        text_to_timestamp("e.programStartDate").alias("program_start_date"),
        F.col("e.source").alias("subscription_source"),
        "event_id", "event_ts", *ELEMENT_ORDER_COLUMNS,
    )


def stg_distributors(events: DataFrame) -> DataFrame:
    """Current distributor link per business, name and account number, from every
    business event ever received: a link removed later keeps its last row."""
    return latest_by_key(distributor_elements(events), DISTRIBUTOR_KEY, element_order()).drop(*ELEMENT_ORDER_COLUMNS)


def stg_program_optins(events: DataFrame) -> DataFrame:
    """Current program enrolment per business and program; the newest element wins."""
    return latest_by_key(program_elements(events), PROGRAM_KEY, element_order()).drop(*ELEMENT_ORDER_COLUMNS)


def stg_subscriptions(events: DataFrame) -> DataFrame:
    """Current subscription per business and subscription id; the newest element wins."""
    return latest_by_key(subscription_elements(events), SUBSCRIPTION_KEY, element_order()).drop(*ELEMENT_ORDER_COLUMNS)


# --- leads ---------------------------------------------------------------------------------

def stg_leads(events: DataFrame) -> DataFrame:
    """Every lead decision, redeliveries included, with seconds from submission."""
    submission = ts("auditInfo.createdAt")
    rows = of_entity(events, LEAD).select(
        "event_id", "detail_type", "event_ts", "kafka_offset",
        d("proBusinessId").alias("pro_business_id"),
        d("crmLeadId").alias("crm_lead_id"),
        d("primaryBusinessEmail").alias("primary_email"),
        d("status").alias("lead_status"),
        d("salesRep.name").alias("sales_rep_name"),
        d("rejectionReason").alias("rejection_reason"),
        submission.alias("submission_time"),
        never_null(F.col("detail_type").contains("approved")).alias("is_approved"),
        never_null(F.col("detail_type").contains("rejected")).alias("is_rejected"),
    )
    return rows.withColumn("seconds_to_decision",
                           boundary_diff("SECOND", F.col("submission_time"), F.col("event_ts")))


# --- contacts ------------------------------------------------------------------------------

def contact_events(events: DataFrame) -> DataFrame:
    return of_entity(events, CONTACT).filter(d("proContactId").isNotNull())


def contact_rows(events: DataFrame) -> DataFrame:
    """Every state that contact events gave a contact."""
    dt = F.col("detail_type")
    return contact_events(events).select(
        d("proContactId").alias("pro_contact_id"),
        *[F.col(c) for c in ENVELOPE], "loaded_at",
        d("proBusinessId").alias("pro_business_id"),
        d("contactType").alias("contact_type"),
        d("firstName").alias("first_name"),
        d("lastName").alias("last_name"),
        d("email").alias("email"),
        d("phoneNumber").alias("phone_number"),
        d("loginStatus").alias("login_status"),
        d("username").alias("username"),
        ts("lastLoginDate").alias("last_login_date"),
        d("status").alias("contact_status"),
        ts("auditInfo.createdAt").alias("created_at"),
        ts("auditInfo.updatedAt").alias("updated_at"),
        array_count(d("locations")).alias("location_count"),
        array_count(d("userSubscriptions")).alias("user_subscription_count"),
        never_null(dt.contains("created")).alias("is_created_event"),
        never_null(dt.contains("updated")).alias("is_updated_event"),
        never_null(dt.contains("login-created")).alias("is_login_created_event"),
        never_null(dt.contains("deleted")).alias("is_deleted_event"),
    )


def stg_contacts(events: DataFrame) -> DataFrame:
    """Latest state of every contact; deleted contacts stay."""
    return latest_by_key(contact_rows(events), ["pro_contact_id"], state_order()).drop("kafka_partition", "loaded_at")


def basic_contact_rows(content_rows: DataFrame) -> DataFrame:
    """Every row of a contact in the landing family."""
    return of_entity(content_rows, CONTACT).filter(d("proContactId").isNotNull()).select(
        d("proContactId").alias("pro_contact_id"),
        "event_id", *LANDING_COLUMNS,
        d("firstName").alias("first_name"),
        d("lastName").alias("last_name"),
        d("email").alias("email"),
        d("contactType").alias("contact_type"),
        d("loginStatus").alias("login_status"),
        d("status").alias("status"),
        ts("auditInfo.createdAt").alias("created_at"),
        ts("auditInfo.updatedAt").alias("updated_at"),
        F.col("meta.eventType").alias("event_type"),
        F.col("landing_event_time").alias("event_time"),
    )


def stg_contacts_basic(content_rows: DataFrame) -> DataFrame:
    """Latest contact by the loader's event-time column (landing family)."""
    return latest_by_key(basic_contact_rows(content_rows), ["pro_contact_id"], landing_order()).drop(*LANDING_COLUMNS)


def keyed_contact_events(unique_events: DataFrame) -> DataFrame:
    """The contact events that carry a contact id."""
    return unique_events.filter(F.col("detail_type").contains(CONTACT) & F.col("pro_contact_id").isNotNull())


def stg_contact_events(events: DataFrame) -> DataFrame:
    """Every deduplicated contact event that carries a contact id."""
    rows = unique_rows(events, [
        "action",
        d("proContactId").alias("pro_contact_id"),
        d("proBusinessId").alias("pro_business_id"),
        d("contactType").alias("contact_type"),
        d("loginStatus").alias("login_status"),
        ts("lastLoginDate").alias("last_login_date"),
        d("email").alias("email"),
        ts("auditInfo.createdAt").alias("created_at"),
    ])
    return keyed_contact_events(rows).select(
        "event_id", "detail_type", "action", "event_ts", "pro_contact_id", "pro_business_id", "contact_type",
        "login_status", "last_login_date", "email", "created_at")


def stg_guest_technicians(events: DataFrame) -> DataFrame:
    """Latest guest-technician event per contact id; events without an id form one
    NULL-keyed row."""
    rows = of_entity(events, GUEST_TECHNICIAN).select(
        d("proContactId").alias("pro_contact_id"),
        d("firstName").alias("first_name"),
        d("lastName").alias("last_name"),
        d("email").alias("email"),
        d("contactType").alias("contact_type"),
        d("loginStatus").alias("login_status"),
        "action", *ENVELOPE,
    )
    return latest_by_key(rows, ["pro_contact_id"], state_order()).select(
        "pro_contact_id", "first_name", "last_name", "email", "contact_type", "login_status",
        "action", "event_id", "event_ts")


# --- other entities ------------------------------------------------------------------------

def stg_locations(events: DataFrame) -> DataFrame:
    """Latest standalone location per location id."""
    rows = of_entity(events, LOCATION).filter(d("proLocationId").isNotNull()).select(
        d("proLocationId").alias("pro_location_id"),
        d("proBusinessId").alias("pro_business_id"),
        d("locationType").alias("location_type"),
        d("locationName").alias("location_name"),
        d("locationStatus").alias("location_status"),
        d("address.streetLine1").alias("street_line1"),
        d("address.city").alias("city"),
        d("address.state").alias("state"),
        d("address.zip").alias("zip"),
        d("address.country").alias("country"),
        text_boolean(d("hideAddress")).alias("hide_address"),
        text_boolean(d("hideLocation")).alias("hide_location"),
        text_boolean(d("isEmailLeadsEnabled")).alias("is_email_leads_enabled"),
        d("phoneNumber").alias("phone_number"),
        d("leadManagementEmail").alias("lead_management_email"),
        array_count(d("serviceZipCodes")).alias("service_zip_count"),
        *ENVELOPE,
    )
    return latest_by_key(rows, ["pro_location_id"], state_order()).drop(
        "detail_type", "kafka_offset", "kafka_partition")


def stg_key_account_types(events: DataFrame) -> DataFrame:
    """Latest key-account type per id; events without an id form one NULL-keyed row."""
    rows = of_entity(events, KEY_ACCOUNT_TYPE).select(
        d("keyAccountTypeId").alias("key_account_type_id"),
        d("keyAccountTypeName").alias("key_account_type_name"),
        d("keyAccountTypeRole").alias("key_account_type_role"),
        d("customerClass").alias("customer_class"),
        d("salesChannel").alias("sales_channel"),
        d("programName").alias("program_name"),
        d("achieverLevel").alias("achiever_level"),
        text_boolean(d("enablePremium")).alias("enable_premium"),
        text_boolean(d("overrideAchieverLevelRole")).alias("override_achiever_level_role"),
        text_boolean(d("eStatementEnabled")).alias("e_statement_enabled"),
        text_boolean(d("printStatements")).alias("print_statements"),
        ts("auditInfo.updatedAt").alias("updated_at"),
        *ENVELOPE,
    )
    return latest_by_key(rows, ["key_account_type_id"], state_order()).drop(
        "detail_type", "kafka_offset", "kafka_partition")


def stg_reconciliation(events: DataFrame) -> DataFrame:
    """Reconciler run completions, redeliveries included."""
    return of_entity(events, RECONCILE).select(
        "event_id", "event_ts", "event_date",
        d("runId").alias("run_id"),
        d("entity").alias("entity"),
        d("domains").alias("domains"),
        d("config.dqStructural").alias("dq_structural_version"),
        d("config.gatekeeperPolicy").alias("gatekeeper_policy_version"),
        d("config.masteringRules").alias("mastering_rules_version"),
        d("decisionsPrefix").alias("decisions_prefix"),
        d("diffsPrefix").alias("diffs_prefix"),
        d("identityLinkagePrefix").alias("identity_linkage_prefix"),
    )


# --- business and lead events with a funnel stage -------------------------------------------

def funnel_stage(action: Column, entity: Column, status: Column, extended: bool) -> Column:
    """Funnel stage of a business or lead event, first matching rule wins."""
    is_lead = entity == LEAD
    is_business = entity == BUSINESS
    rules = [
        ((action == "created") & (status == "GUEST"), "GUEST"),
        ((action == "created") & (status == "LEAD"), "LEAD_CREATED"),
        (action == "created", "BUSINESS_CREATED"),
        (is_lead & (action == "approved"), "LEAD_APPROVED"),
        (is_business & (action == "approved"), "BUSINESS_APPROVED"),
        (is_lead & (action == "rejected"), "LEAD_REJECTED"),
        (is_business & (action == "rejected"), "BUSINESS_REJECTED"),
        (action == "creation-failed", "CREATION_FAILED"),
    ]
    if extended:
        rules += [(action == "update-requested", "UPDATE_REQUESTED"), (action == "updated", "UPDATED")]
    return classify(rules)


def stg_business_events(events: DataFrame) -> DataFrame:
    """Deduplicated business and lead events with flags and a funnel stage."""
    rows = unique_rows(events, [
        "entity", "action",
        d("proBusinessId").alias("pro_business_id"),
        d("status").alias("business_status"),
    ])
    deduped = rows.filter(F.col("detail_type").contains(BUSINESS) | F.col("detail_type").contains(LEAD))
    a = F.col("action")
    e = F.col("entity")
    return deduped.select(
        "event_id", "detail_type", "event_ts", "pro_business_id", "business_status",
        never_null(a == "created").alias("is_created"),
        never_null(a == "updated").alias("is_updated"),
        never_null(a == "approved").alias("is_approved"),
        never_null(a == "rejected").alias("is_rejected"),
        never_null(a == "creation-failed").alias("is_creation_failed"),
        never_null(a == "update-requested").alias("is_update_requested"),
        never_null(e == LEAD).alias("is_lead_event"),
        never_null(e == BUSINESS).alias("is_business_event"),
        funnel_stage(a, e, F.col("business_status"), extended=True).alias("stage"),
    )


# --- landing-family activity ------------------------------------------------------------------

def int_dealer_activity(basic_businesses: DataFrame) -> DataFrame:
    """Active, enrolled and never-set-up flags per business of the landing family."""
    b = basic_businesses
    return b.select(
        "pro_business_id", "business_name", "business_status", "program_status",
        "erp_account_number",
        never_null(F.col("primary_contact_login_status") == "ACTIVE").alias("is_active"),
        never_null((F.col("business_status") == "ACTIVE") & (F.col("program_status") == "ACTIVE")).alias("is_enrolled"),
        never_null(F.col("primary_contact_login_status") == "PENDING").alias("never_set_up"),
        F.col("created_at").alias("enrollment_date"),
        F.col("event_time").alias("last_event_time"),
    )


def int_user_activity(basic_contacts: DataFrame) -> DataFrame:
    """Login and role flags per contact of the landing family, and hours to login
    creation when the latest event is a login creation."""
    c = basic_contacts
    return c.select(
        F.col("pro_contact_id").alias("user_id"), "contact_type", "login_status",
        never_null(F.col("login_status") == "ACTIVE").alias("is_active"),
        never_null(F.col("login_status") == "PENDING").alias("never_set_up"),
        never_null(F.col("contact_type") == "TECHNICIAN").alias("is_technician"),
        never_null(F.col("contact_type").isin("OWNER", "CO-OWNER")).alias("is_dealer_user"),
        F.col("created_at").alias("registration_date"),
        "event_time", "event_type",
        F.when(F.col("event_type") == "login-created",
               boundary_diff("HOUR", F.col("created_at"), F.col("event_time"))).alias("hours_to_login_creation"),
    )
