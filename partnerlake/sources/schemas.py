"""Explicit schemas of the change feed.

Every JSON leaf is declared as text and typed later by the staging models, so a number,
a boolean or a quoted boolean in the payload all arrive intact. Arrays whose elements are
only counted are declared as arrays of text, which accepts elements of any shape.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _struct(*fields) -> T.StructType:
    out = []
    for f in fields:
        if isinstance(f, T.StructField):
            out.append(f)
        else:
            out.extend(_s(f))
    return T.StructType(out)


TEXT_ARRAY = T.ArrayType(T.StringType())

AUDIT = _struct("createdAt", "createdBy", "updatedAt", "updatedBy")

ADDRESS = _struct("streetLine1", "streetLine2", "city", "state", "zip", "country")

METADATA = _struct(
    "CreateTime", "key", "offset", "partition", "topic",
)

EVENT_METADATA = _struct(
    "eventType", "domain", "subDomain", "service", "correlationId", "payloadVersion",
    T.StructField("fieldsUpdated", TEXT_ARRAY),
)

REWARDS_ACCOUNT = _struct(
    "erpAccountNumber", "programLevel", "achieverLevel", "programStatus", "rebatePayType",
    "region", "source", "enableAutoPremium", "overrideAchieverLevelRoll", "programSignupDate",
    "programLevelStartDate", "achieverLevelStartDate",
    T.StructField("auditInfo", AUDIT),
)

PRIMARY_CONTACT = _struct(
    "proContactId", "contactType", "firstName", "lastName", "email", "phoneNumber",
    "loginStatus", "username", "authSubId", "webUserId", "lastLoginDate", "source", "status",
    T.StructField("auditInfo", AUDIT),
)

EMBEDDED_LOCATION = _struct(
    "proLocationId", "locationName", "locationStatus",
    T.StructField("address", ADDRESS),
    "hideAddress", "hideLocation", "isEmailLeadsEnabled",
)

DISTRIBUTOR = _struct(
    "distributorName", "distributorAccountNumber", "distributorAccountStatus",
    "erpAccountNumber", "source", "activeDate", T.StructField("auditInfo", AUDIT),
)

PROGRAM_OPT_IN = _struct(
    "programName", "programStatus", "programOptInDate", "programStartDate", "source",
    "erpAccountNumber", "proBusinessId", T.StructField("auditInfo", AUDIT),
)

SUBSCRIPTION = _struct(
    "subscriptionId", "subscriptionName", "subscriptionStatus", "programStartDate", "source",
    "proBusinessId", T.StructField("auditInfo", AUDIT),
)

USER_SUBSCRIPTION = _struct("subscriptionName", "subscriptionUserRole", "status")

RECONCILE_CONFIG = _struct("dqStructural", "gatekeeperPolicy", "masteringRules")

# Union of the payloads of every entity: business and lead, contact and guest technician,
# location, key-account type and reconciler run.
PAYLOAD = _struct(
    # business and lead
    "proBusinessId", "businessName", "doingBusinessAs", "status", "loginStatus", "source",
    "customerType", "primaryBusinessType", T.StructField("secondaryBusinessTypes", TEXT_ARRAY),
    "businessSegment", "channel", "customerClass", "salesChannel", "primaryBusinessEmail",
    "primaryBusinessPhoneNumber", "website", "isPrimaryKeyAccount", "keyAccountTypeName",
    "keyAccountTypeRole", "erpAccountNumber", "crmLeadId", "webAccountId", "isProLoginAllowed",
    "termsAccepted", "eStatementEnabled", "isMarComConsent", "tseViolator", "reason",
    "rejectionReason",
    T.StructField("auditInfo", AUDIT),
    T.StructField("rewardsAccount", REWARDS_ACCOUNT),
    T.StructField("primaryContact", PRIMARY_CONTACT),
    T.StructField("primaryBillingLocation", EMBEDDED_LOCATION),
    T.StructField("primaryShippingLocation", EMBEDDED_LOCATION),
    T.StructField("salesRep", _struct("name", "email")),
    T.StructField("utm", _struct("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")),
    T.StructField("distributors", T.ArrayType(DISTRIBUTOR)),
    T.StructField("programOptIns", T.ArrayType(PROGRAM_OPT_IN)),
    T.StructField("subscriptions", T.ArrayType(SUBSCRIPTION)),
    # contact and guest technician
    "proContactId", "contactType", "firstName", "lastName", "email", "phoneNumber", "username",
    "authSubId", "webUserId", "lastLoginDate", "subscriptionUserId", "otherContactTypeDescription",
    T.StructField("locations", TEXT_ARRAY),
    T.StructField("userSubscriptions", T.ArrayType(USER_SUBSCRIPTION)),
    # location
    "proLocationId", "locationType", "locationName", "locationStatus",
    T.StructField("address", ADDRESS),
    "hideAddress", "hideLocation", "isEmailLeadsEnabled", "leadManagementEmail",
    T.StructField("serviceZipCodes", TEXT_ARRAY),
    # key-account type
    "keyAccountTypeId", "programName", "achieverLevel", "enablePremium",
    "overrideAchieverLevelRole", "printStatements",
    # reconciler run
    "runId", "entity", T.StructField("domains", TEXT_ARRAY),
    T.StructField("config", RECONCILE_CONFIG),
    "decisionsPrefix", "diffsPrefix", "identityLinkagePrefix",
)

CONTENT = _struct(
    "id", "detail-type", "time", "source", "env", "region",
    T.StructField("detail", T.StructType([
        T.StructField("metadata", EVENT_METADATA),
        T.StructField("data", PAYLOAD),
    ])),
)

RAW_LOG = T.StructType([
    T.StructField("record_metadata", T.StringType()),
    T.StructField("record_content", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("_loaded_at", T.TimestampNTZType()),
    T.StructField("_file_name", T.StringType()),
])

# Columns of a parsed event, in order (the payload structs follow internally).
EVENT_COLUMNS = [
    "event_id", "detail_type", "entity", "action", "event_ts", "event_date", "event_type",
    "kafka_topic", "kafka_key", "kafka_partition", "kafka_offset", "create_time",
    "loaded_at", "file_name",
]
