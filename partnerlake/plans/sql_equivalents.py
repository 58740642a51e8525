"""The core datasets restated as plain SQL over the raw tables (DuckDB dialect).

Each constant computes the same result as the dataset it is named after, from the raw
tables registered as views under their own names (``cdc_log``, ``crm_leads``, ...). The
SQL reads the JSON text directly, so comparing it with the DataFrame jobs checks the
parsing and typing independently of the Spark code. The tests run both and compare.
"""

from __future__ import annotations


def _event_time(text: str) -> str:
    """The event-time text rule: digits are epoch milliseconds, zoned ISO text is
    shifted to UTC, other ISO text is read as UTC, the rest is NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN "
        f"CASE WHEN TRY_CAST({text} AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN epoch_ms(TRY_CAST({text} AS BIGINT)) END "
        f"WHEN regexp_matches({text}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({text} AS TIMESTAMP) END"
    )


def j(path: str, doc: str = "c") -> str:
    """Text at a JSON path of the event content (``$.`` prefix implied)."""
    return f"json_extract_string({doc}, '$.{path}')"


def jd(path: str) -> str:
    return j(f"detail.data.{path}")


def jts(path: str) -> str:
    return _event_time(jd(path))


def jbool(path: str) -> str:
    return f"CASE lower({jd(path)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def jarray_size(path: str, doc: str = "c") -> str:
    """Array length; NULL when absent or not an array."""
    return (f"CASE WHEN json_type({doc}, '$.{path}') = 'ARRAY' "
            f"THEN CAST(json_array_length({doc}, '$.{path}') AS INTEGER) END")


def jcount(path: str) -> str:
    return f"coalesce({jarray_size('detail.data.' + path)}, 0)"


def boundary(unit: str, a: str, b: str) -> str:
    size = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}[unit]
    return (f"(floor(epoch_us({b}) / {size}) - floor(epoch_us({a}) / {size}))::BIGINT")


def ratio(num: str, den: str, scale: int = 100, places: int = 1) -> str:
    """round(scale * num / den, places) half away from zero with integer arithmetic."""
    m = scale * 10 ** places
    n = f"(CAST({num} AS HUGEINT) * {m})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10 ** places} END")


STATE_ORDER = ("event_ts DESC NULLS FIRST, kafka_offset DESC NULLS FIRST, "
               "kafka_partition DESC NULLS FIRST, event_id DESC NULLS FIRST")
DELIVERY_ORDER = "kafka_offset DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, loaded_at DESC NULLS FIRST"

# Parsed events (all deliveries), with the raw content kept as ``c``.
EVENTS_CTE = f"""
landed AS (
  SELECT *,
    (record_metadata IS NULL OR record_metadata = 'RECORD_METADATA') AS is_header,
    CASE WHEN json_valid(record_metadata) THEN json_type(record_metadata) = 'OBJECT' ELSE false END AS metadata_ok,
    CASE WHEN json_valid(record_content) THEN json_type(record_content) = 'OBJECT' ELSE false END AS content_ok
  FROM cdc_log
),
parsed AS (
  SELECT
    {j('id', 'record_content')} AS event_id,
    json_extract_string(record_content, '$."detail-type"') AS detail_type,
    {_event_time(j('time', 'record_content'))} AS event_ts,
    {j('detail.metadata.eventType', 'record_content')} AS event_type,
    {j('topic', 'record_metadata')} AS kafka_topic,
    {j('key', 'record_metadata')} AS kafka_key,
    TRY_CAST({j('partition', 'record_metadata')} AS BIGINT) AS kafka_partition,
    TRY_CAST({j('offset', 'record_metadata')} AS BIGINT) AS kafka_offset,
    {_event_time(j('CreateTime', 'record_metadata'))} AS create_time,
    _loaded_at AS loaded_at, _file_name AS file_name, event_time AS landing_event_time,
    record_content AS c, record_metadata, is_header, metadata_ok, content_ok
  FROM landed WHERE content_ok
),
content_rows AS (
  SELECT *, CAST(event_ts AS DATE) AS event_date,
    CASE WHEN len(string_split(detail_type, '.')) >= 2 THEN string_split(detail_type, '.')[2] END AS entity,
    CASE WHEN len(string_split(detail_type, '.')) >= 3 THEN string_split(detail_type, '.')[3] END AS action
  FROM parsed
),
events AS (
  SELECT * FROM content_rows WHERE NOT is_header AND metadata_ok
)"""

EVENT_COLUMNS = ("event_id, detail_type, entity, action, event_ts, event_date, event_type, kafka_topic, "
                 "kafka_key, kafka_partition, kafka_offset, create_time, loaded_at, file_name")

PARSE_CDC_LOG_SQL = f"WITH {EVENTS_CTE} SELECT {EVENT_COLUMNS} FROM events"

DEDUP_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT {EVENT_COLUMNS} FROM events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1"""

BUSINESS_STATE_CTE = f"""{EVENTS_CTE},
business_state AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_id, detail_type, event_ts, kafka_offset, kafka_partition,
    {jd('businessName')} AS business_name, {jd('status')} AS business_status,
    {jd('loginStatus')} AS login_status, {jd('source')} AS registration_source,
    {jd('primaryBusinessType')} AS primary_business_type, {jd('customerClass')} AS customer_class,
    {jd('salesChannel')} AS sales_channel, {jd('erpAccountNumber')} AS erp_account_number,
    {jd('crmLeadId')} AS crm_lead_id, {jbool('isPrimaryKeyAccount')} AS is_primary_key_account,
    {jd('keyAccountTypeName')} AS key_account_type_name,
    {jd('rewardsAccount.programStatus')} AS rewards_program_status,
    {jts('rewardsAccount.programSignupDate')} AS rewards_signup_date,
    {jd('primaryContact.proContactId')} AS primary_contact_id,
    {jd('primaryContact.loginStatus')} AS primary_contact_login_status,
    {jts('primaryContact.lastLoginDate')} AS primary_contact_last_login,
    {jd('primaryBillingLocation.address.state')} AS billing_state,
    {jd('salesRep.name')} AS sales_rep_name, {jd('salesRep.email')} AS sales_rep_email,
    {jd('utm.utm_source')} AS utm_source, {jts('auditInfo.createdAt')} AS created_at,
    {jts('auditInfo.updatedAt')} AS updated_at, {jd('reason')} AS failure_reason,
    {jcount('distributors')} AS distributor_count, {jcount('programOptIns')} AS program_opt_in_count,
    {jcount('subscriptions')} AS subscription_count, {jcount('secondaryBusinessTypes')} AS secondary_type_count
  FROM events
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY {STATE_ORDER}) = 1
)"""

STG_BUSINESSES_SQL = f"WITH {BUSINESS_STATE_CTE} SELECT * EXCLUDE (kafka_partition) FROM business_state"


def _children_cte(name: str, path: str, fields: str, keys: str) -> str:
    return f"""{name} AS (
  SELECT * FROM (
    SELECT {jd('proBusinessId')} AS pro_business_id, event_id, event_ts, kafka_offset, kafka_partition,
      pos, json_extract(c, '$.detail.data.{path}[' || pos || ']') AS e
    FROM events, (SELECT unnest(range(coalesce({jarray_size('detail.data.' + path)}, 0))) AS pos)
    WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
  ) x, LATERAL (SELECT {fields})
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {STATE_ORDER}, pos DESC) = 1
)"""


def _e(field: str) -> str:
    return f"json_extract_string(e, '$.{field}')"


DISTRIBUTORS_CTE = _children_cte(
    "distributors", "distributors",
    f"{_e('distributorName')} AS distributor_name, {_e('distributorAccountNumber')} AS distributor_account_number, "
    f"{_e('distributorAccountStatus')} AS distributor_account_status, {_e('source')} AS distributor_source, "
    f"{_event_time(_e('activeDate'))} AS active_date",
    "pro_business_id, distributor_name, distributor_account_number")

OPTINS_CTE = _children_cte(
    "optins", "programOptIns",
    f"{_e('programName')} AS program_name, {_e('programStatus')} AS program_status, "
    f"{_event_time(_e('programOptInDate'))} AS program_opt_in_date, "
    f"{_event_time(_e('programStartDate'))} AS program_start_date, {_e('source')} AS optin_source, "
    f"{_e('erpAccountNumber')} AS erp_account_number",
    "pro_business_id, program_name")

SUBSCRIPTIONS_CTE = _children_cte(
    "subscriptions", "subscriptions",
    f"{_e('subscriptionId')} AS subscription_id, {_e('subscriptionName')} AS subscription_name, "
    f"{_e('subscriptionStatus')} AS subscription_status, "
    f"{_event_time(_e('programStartDate'))} AS program_start_date, {_e('source')} AS subscription_source",
    "pro_business_id, subscription_id")

STG_DISTRIBUTORS_SQL = f"""WITH {EVENTS_CTE}, {DISTRIBUTORS_CTE}
SELECT pro_business_id, distributor_name, distributor_account_number, distributor_account_status,
  distributor_source, active_date, event_id, event_ts FROM distributors"""

STG_PROGRAM_OPTINS_SQL = f"""WITH {EVENTS_CTE}, {OPTINS_CTE}
SELECT pro_business_id, program_name, program_status, program_opt_in_date, program_start_date,
  optin_source, erp_account_number, event_id, event_ts FROM optins"""

STG_SUBSCRIPTIONS_SQL = f"""WITH {EVENTS_CTE}, {SUBSCRIPTIONS_CTE}
SELECT pro_business_id, subscription_id, subscription_name, subscription_status, program_start_date,
  subscription_source, event_id, event_ts FROM subscriptions"""

DIM_BUSINESS_PROFILE_SQL = f"""WITH {BUSINESS_STATE_CTE}, {DISTRIBUTORS_CTE}, {OPTINS_CTE}, {SUBSCRIPTIONS_CTE},
dr AS (SELECT pro_business_id, count(*) AS total_distributor_count,
    count(*) FILTER (WHERE distributor_account_status = 'ACTIVE') AS active_distributor_count,
    count(*) FILTER (WHERE distributor_account_status = 'PENDING ACTIVE') AS pending_distributor_count,
    count(*) FILTER (WHERE distributor_account_status IN ('INACTIVE', 'PENDING INACTIVE')) AS inactive_distributor_count,
    coalesce(array_to_string(list_sort(list_distinct(list(distributor_name))), ', '), '') AS distributor_names
  FROM distributors GROUP BY 1),
pr AS (SELECT pro_business_id, count(*) AS total_program_count,
    count(*) FILTER (WHERE program_status = 'ACTIVE') AS active_program_count,
    count(*) FILTER (WHERE program_status = 'PENDING') AS pending_program_count,
    count(*) FILTER (WHERE program_status = 'DECLINED') AS declined_program_count,
    coalesce(array_to_string(list_sort(list_distinct(list(program_name))), ', '), '') AS program_names,
    coalesce(bool_or(program_name = 'TRADE EDGE' AND program_status = 'ACTIVE'), false) AS has_active_trade_edge,
    coalesce(bool_or(contains(program_name, 'SERVICE CIRCLE') AND program_status = 'ACTIVE'), false) AS has_active_service_circle,
    coalesce(bool_or(program_name = 'STORE CHOICE' AND program_status = 'ACTIVE'), false) AS has_active_store_choice
  FROM optins GROUP BY 1),
sr AS (SELECT pro_business_id, count(*) AS total_subscription_count,
    count(*) FILTER (WHERE subscription_status = 'ACTIVE') AS active_subscription_count,
    coalesce(array_to_string(list_sort(list_distinct(list(subscription_name))), ', '), '') AS subscription_names,
    coalesce(bool_or(subscription_name = 'CLEAR WATER CARE' AND subscription_status = 'ACTIVE'), false) AS has_active_clear_water_care
  FROM subscriptions GROUP BY 1)
SELECT b.pro_business_id, business_status, login_status, primary_contact_last_login, rewards_program_status,
  coalesce(total_distributor_count, 0) AS total_distributor_count,
  coalesce(active_distributor_count, 0) AS active_distributor_count,
  coalesce(pending_distributor_count, 0) AS pending_distributor_count,
  coalesce(inactive_distributor_count, 0) AS inactive_distributor_count, distributor_names,
  coalesce(total_program_count, 0) AS total_program_count, coalesce(active_program_count, 0) AS active_program_count,
  coalesce(pending_program_count, 0) AS pending_program_count,
  coalesce(declined_program_count, 0) AS declined_program_count, program_names,
  coalesce(total_subscription_count, 0) AS total_subscription_count,
  coalesce(active_subscription_count, 0) AS active_subscription_count, subscription_names,
  coalesce(has_active_trade_edge, false) AS has_active_trade_edge,
  coalesce(has_active_service_circle, false) AS has_active_service_circle,
  coalesce(has_active_store_choice, false) AS has_active_store_choice,
  coalesce(has_active_clear_water_care, false) AS has_active_clear_water_care,
  CASE WHEN login_status = 'ACTIVE' AND primary_contact_last_login >= TIMESTAMP '2026-06-01 00:00:00' THEN 'HEALTHY'
       WHEN login_status = 'ACTIVE' THEN 'AT_RISK' WHEN login_status = 'PENDING' THEN 'NOT_ONBOARDED'
       WHEN business_status = 'GUEST' THEN 'GUEST' WHEN business_status = 'REJECTED' THEN 'REJECTED'
       ELSE 'UNKNOWN' END AS health_status,
  CAST(date_diff('day', CAST(primary_contact_last_login AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_last_login
FROM business_state b LEFT JOIN dr USING (pro_business_id) LEFT JOIN pr USING (pro_business_id)
LEFT JOIN sr USING (pro_business_id)"""

FUNNEL_CTE = f"""{EVENTS_CTE},
funnel AS (
  SELECT event_id, detail_type, event_ts, event_date, {jd('proBusinessId')} AS pro_business_id,
    {jd('crmLeadId')} AS crm_lead_id, {jd('salesRep.name')} AS sales_rep_name,
    {jd('status')} AS business_status, {jd('primaryBusinessType')} AS primary_business_type,
    {jd('source')} AS registration_source,
    CASE WHEN action = 'created' AND {jd('status')} = 'GUEST' THEN 'GUEST'
         WHEN action = 'created' AND {jd('status')} = 'LEAD' THEN 'LEAD_CREATED'
         WHEN action = 'created' THEN 'BUSINESS_CREATED'
         WHEN entity = 'pro-business-lead' AND action = 'approved' THEN 'LEAD_APPROVED'
         WHEN entity = 'pro-business-master' AND action = 'approved' THEN 'BUSINESS_APPROVED'
         WHEN entity = 'pro-business-lead' AND action = 'rejected' THEN 'LEAD_REJECTED'
         WHEN entity = 'pro-business-master' AND action = 'rejected' THEN 'BUSINESS_REJECTED'
         WHEN action = 'creation-failed' THEN 'CREATION_FAILED' END AS funnel_stage,
    {jts('auditInfo.createdAt')} AS submission_time,
    {boundary('second', jts('auditInfo.createdAt'), 'event_ts')} AS seconds_in_stage,
    {jd('reason')} AS failure_reason
  FROM events
  WHERE detail_type IN ('partnernet.pro-business-master.created.v1', 'partnernet.pro-business-master.approved.v1',
    'partnernet.pro-business-master.rejected.v1', 'partnernet.pro-business-master.creation-failed.v1',
    'partnernet.pro-business-lead.approved.v1', 'partnernet.pro-business-lead.rejected.v1')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
)"""

FCT_LEAD_FUNNEL_SQL = f"WITH {FUNNEL_CTE} SELECT * FROM funnel"

METRIC_FUNNEL_DAILY_SQL = f"""WITH {FUNNEL_CTE},
daily AS (
  SELECT event_date, count(*) AS total_events,
    count(*) FILTER (WHERE funnel_stage = 'GUEST') AS guests,
    count(*) FILTER (WHERE funnel_stage = 'LEAD_CREATED') AS leads_created,
    count(*) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS approved,
    count(*) FILTER (WHERE funnel_stage IN ('LEAD_REJECTED', 'BUSINESS_REJECTED')) AS rejected,
    count(*) FILTER (WHERE funnel_stage = 'CREATION_FAILED') AS failures,
    sum(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS s,
    count(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS n
  FROM funnel GROUP BY event_date
)
SELECT event_date, total_events, guests, leads_created, approved, rejected, failures,
  {ratio('approved', 'approved + rejected', 100, 1)} AS approval_rate_pct,
  {ratio('s', 'n', 1, 1)} AS avg_seconds_to_approve
FROM daily ORDER BY event_date NULLS FIRST"""

METRIC_DEALER_CONVERSION_SQL = f"""WITH {FUNNEL_CTE},
agg AS (
  SELECT count(*) FILTER (WHERE funnel_stage = 'GUEST') AS guests,
    count(*) FILTER (WHERE funnel_stage = 'LEAD_CREATED') AS leads_created,
    count(*) FILTER (WHERE funnel_stage = 'LEAD_APPROVED') AS leads_approved,
    count(*) FILTER (WHERE funnel_stage = 'BUSINESS_APPROVED') AS businesses_approved,
    count(*) FILTER (WHERE funnel_stage IN ('LEAD_REJECTED', 'BUSINESS_REJECTED')) AS total_rejected,
    count(*) FILTER (WHERE funnel_stage = 'CREATION_FAILED') AS creation_failures,
    sum(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS s,
    count(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS n,
    count(*) AS total_funnel_events
  FROM funnel
)
SELECT guests, leads_created, leads_approved, businesses_approved, total_rejected, creation_failures,
  {ratio('total_rejected', 'leads_approved + businesses_approved + total_rejected', 100, 2)} AS rejection_rate_pct,
  {ratio('s', 'n', 1, 1)} AS avg_seconds_to_approve, total_funnel_events
FROM agg"""

FCT_DEALER_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, detail_type, event_ts, event_date, kafka_offset, {jd('proBusinessId')} AS pro_business_id,
  {jd('status')} AS business_status, {jd('loginStatus')} AS login_status,
  {jcount('distributors')} AS distributor_count, {jcount('programOptIns')} AS program_opt_in_count,
  {jcount('subscriptions')} AS subscription_count, {jcount('secondaryBusinessTypes')} AS secondary_type_count,
  CAST(coalesce(event_type = 'created', false) AS INTEGER) AS is_created_event,
  CAST(coalesce(event_type = 'updated', false) AS INTEGER) AS is_updated_event,
  CAST(coalesce(event_type = 'approved', false) AS INTEGER) AS is_approved_event,
  CAST(coalesce(event_type = 'rejected', false) AS INTEGER) AS is_rejected_event,
  CAST(contains(detail_type, 'creation-failed') AS INTEGER) AS is_creation_failed,
  CAST(contains(detail_type, 'update-requested') AS INTEGER) AS is_update_requested,
  {jd('utm.utm_source')} AS utm_source, {jd('utm.utm_medium')} AS utm_medium, {jd('utm.utm_campaign')} AS utm_campaign
FROM events WHERE contains(detail_type, 'pro-business-master')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1"""

CONTACT_FACT_CTE = f"""{EVENTS_CTE},
contact_fact AS (
  SELECT event_id, detail_type, event_ts, event_date, {jd('proContactId')} AS pro_contact_id,
    {jd('proBusinessId')} AS pro_business_id, {jd('contactType')} AS contact_type,
    {jd('loginStatus')} AS login_status,
    CAST(ends_with(detail_type, 'created.v1') AS INTEGER) AS is_created_event,
    CAST(ends_with(detail_type, 'updated.v1') AS INTEGER) AS is_updated_event,
    CAST(contains(detail_type, 'login-created') AS INTEGER) AS is_login_created_event,
    CAST(contains(detail_type, 'deleted') AS INTEGER) AS is_deleted_event
  FROM events WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
)"""

FCT_CONTACT_EVENTS_SQL = f"WITH {CONTACT_FACT_CTE} SELECT * FROM contact_fact"

METRIC_CONTACT_ONBOARDING_SQL = f"""WITH {CONTACT_FACT_CTE},
created AS (SELECT pro_contact_id, contact_type, min(event_ts) AS created_at FROM contact_fact
            WHERE is_created_event = 1 GROUP BY ALL),
login AS (SELECT pro_contact_id, min(event_ts) AS login_at, count(*) AS logins FROM contact_fact
          WHERE is_login_created_event = 1 GROUP BY ALL),
paired AS (SELECT c.*, l.logins, {boundary('minute', 'created_at', 'login_at')} AS minutes
           FROM created c LEFT JOIN login l USING (pro_contact_id)),
agg AS (SELECT contact_type, count(DISTINCT pro_contact_id) AS total_created,
          count(DISTINCT pro_contact_id) FILTER (WHERE logins > 0) AS completed_login,
          sum(minutes) AS s, count(minutes) AS n, max(minutes) AS max_minutes_to_login
        FROM paired GROUP BY contact_type)
SELECT contact_type, total_created, completed_login, total_created - completed_login AS never_setup,
  {ratio('completed_login', 'total_created', 100, 1)} AS first_login_rate_pct,
  {ratio('s', 'n', 1, 1)} AS avg_minutes_to_login, max_minutes_to_login
FROM agg ORDER BY total_created DESC"""

STG_BUSINESSES_BASIC_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('proBusinessId')} AS pro_business_id, event_id, {jd('businessName')} AS business_name,
  {jd('status')} AS business_status, {jd('primaryBusinessType')} AS primary_business_type,
  {jd('rewardsAccount.erpAccountNumber')} AS erp_account_number,
  {jd('rewardsAccount.programLevel')} AS program_level, {jd('rewardsAccount.programStatus')} AS program_status,
  {jd('rewardsAccount.achieverLevel')} AS achiever_level, {jd('rewardsAccount.region')} AS rewards_region,
  {jts('rewardsAccount.programSignupDate')} AS program_signup_date,
  {jd('primaryContact.proContactId')} AS primary_contact_id,
  {jd('primaryContact.loginStatus')} AS primary_contact_login_status,
  {jts('primaryContact.lastLoginDate')} AS primary_contact_last_login,
  {jts('auditInfo.createdAt')} AS created_at, event_type, landing_event_time AS event_time
FROM content_rows
WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY landing_event_time DESC NULLS FIRST,
  kafka_offset DESC NULLS FIRST, kafka_partition DESC NULLS FIRST) = 1"""

MART_DEALER_ADOPTION_SQL = f"""WITH b AS ({STG_BUSINESSES_BASIC_SQL}),
agg AS (SELECT count(*) AS total_dealers,
  count(*) FILTER (WHERE primary_contact_login_status = 'ACTIVE') AS active_dealers,
  count(*) FILTER (WHERE business_status = 'ACTIVE' AND program_status = 'ACTIVE') AS enrolled_dealers,
  count(*) FILTER (WHERE primary_contact_login_status = 'PENDING') AS dealers_not_set_up FROM b)
SELECT total_dealers, active_dealers, enrolled_dealers, dealers_not_set_up,
  coalesce({ratio('active_dealers', 'total_dealers', 1, 4)}, 0.0) AS active_dealer_rate,
  0.90::DOUBLE AS target_active_rate,
  CASE WHEN total_dealers > 0 AND active_dealers * 100 >= total_dealers * 90 THEN 'GREEN' ELSE 'RED' END AS rag_active_dealers,
  TIMESTAMP '2026-07-01 00:00:00' AS calculated_at
FROM agg"""

CONTACT_STATE_CTE = f"""{EVENTS_CTE},
contact_state AS (
  SELECT {jd('proContactId')} AS pro_contact_id, event_id, detail_type, event_ts, kafka_offset,
    {jd('proBusinessId')} AS pro_business_id, {jd('contactType')} AS contact_type,
    {jd('firstName')} AS first_name, {jd('lastName')} AS last_name, {jd('email')} AS email,
    {jd('phoneNumber')} AS phone_number, {jd('loginStatus')} AS login_status, {jd('username')} AS username,
    {jts('lastLoginDate')} AS last_login_date, {jd('status')} AS contact_status,
    {jts('auditInfo.createdAt')} AS created_at, {jts('auditInfo.updatedAt')} AS updated_at,
    {jcount('locations')} AS location_count, {jcount('userSubscriptions')} AS user_subscription_count,
    contains(detail_type, 'created') AS is_created_event, contains(detail_type, 'updated') AS is_updated_event,
    contains(detail_type, 'login-created') AS is_login_created_event,
    contains(detail_type, 'deleted') AS is_deleted_event
  FROM events
  WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY {STATE_ORDER}) = 1
)"""

STG_CONTACTS_SQL = f"WITH {CONTACT_STATE_CTE} SELECT * FROM contact_state"

BRIDGE_CTE = f"""bridge AS (
  SELECT DISTINCT {jd('proBusinessId')} AS pro_business_id, {jd('primaryContact.proContactId')} AS pro_contact_id,
    'PRIMARY_CONTACT' AS relationship
  FROM events
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
    AND {jd('primaryContact.proContactId')} IS NOT NULL
)"""

BRIDGE_CONTACT_BUSINESS_SQL = f"WITH {EVENTS_CTE}, {BRIDGE_CTE} SELECT * FROM bridge"

DIM_CONTACT_CTE = f"""{CONTACT_STATE_CTE}, {BRIDGE_CTE},
dim_contact AS (
  SELECT c.pro_contact_id, coalesce(c.pro_business_id, b.pro_business_id) AS pro_business_id, contact_type,
    login_status, last_login_date, is_deleted_event,
    CASE WHEN is_deleted_event THEN 'DELETED'
         WHEN login_status = 'ACTIVE' AND last_login_date >= TIMESTAMP '2026-06-01 00:00:00' THEN 'ACTIVE'
         WHEN login_status = 'ACTIVE' THEN 'INACTIVE' WHEN login_status = 'PENDING' THEN 'PENDING_SETUP'
         WHEN login_status = 'NOLOGIN' THEN 'NO_LOGIN_REQUIRED' ELSE 'UNKNOWN' END AS contact_health_status,
    CAST(date_diff('day', CAST(last_login_date AS DATE), DATE '2026-07-01') AS INTEGER) AS days_since_last_login,
    event_ts AS last_event_time
  FROM contact_state c LEFT JOIN bridge b ON c.pro_contact_id = b.pro_contact_id
)"""

DIM_CONTACT_SQL = f"WITH {DIM_CONTACT_CTE} SELECT * FROM dim_contact"

METRIC_USER_ADOPTION_SQL = f"""WITH {DIM_CONTACT_CTE},
contact_fact AS (
  SELECT event_id, {jd('proContactId')} AS pro_contact_id, {jd('contactType')} AS contact_type,
    CAST(ends_with(detail_type, 'created.v1') AS INTEGER) AS is_created_event,
    CAST(contains(detail_type, 'login-created') AS INTEGER) AS is_login_created_event
  FROM events WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
),
per_contact AS (
  SELECT pro_contact_id, max(is_created_event) AS created, max(is_login_created_event) AS login_created,
    max(CASE WHEN is_created_event = 1 AND contact_type = 'TECHNICIAN' THEN 1 ELSE 0 END) AS technician
  FROM contact_fact GROUP BY pro_contact_id
),
ev AS (
  SELECT count(*) FILTER (WHERE created = 1) AS total_contacts_created,
    count(*) FILTER (WHERE login_created = 1) AS total_login_created,
    count(*) FILTER (WHERE technician = 1) AS new_technicians,
    count(*) FILTER (WHERE created = 1 AND login_created = 0) AS users_never_setup
  FROM per_contact
),
dim AS (
  SELECT count(*) FILTER (WHERE login_status = 'ACTIVE') AS total_active_users,
    count(*) FILTER (WHERE login_status = 'ACTIVE' AND (last_login_date < TIMESTAMP '2026-06-01 00:00:00'
      OR last_login_date IS NULL)) AS inactive_users
  FROM dim_contact
)
SELECT total_active_users, new_technicians, users_never_setup, inactive_users,
  {ratio('total_login_created', 'total_contacts_created', 100, 1)} AS first_login_rate_pct,
  total_contacts_created, total_login_created
FROM dim, ev"""

STG_LEADS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, detail_type, event_ts, kafka_offset, {jd('proBusinessId')} AS pro_business_id,
  {jd('crmLeadId')} AS crm_lead_id, {jd('primaryBusinessEmail')} AS primary_email, {jd('status')} AS lead_status,
  {jd('salesRep.name')} AS sales_rep_name, {jd('rejectionReason')} AS rejection_reason,
  {jts('auditInfo.createdAt')} AS submission_time,
  coalesce(contains(detail_type, 'approved'), false) AS is_approved,
  coalesce(contains(detail_type, 'rejected'), false) AS is_rejected,
  {boundary('second', jts('auditInfo.createdAt'), 'event_ts')} AS seconds_to_decision
FROM events WHERE contains(detail_type, 'pro-business-lead')"""

STG_CONTACTS_BASIC_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('proContactId')} AS pro_contact_id, event_id, {jd('firstName')} AS first_name,
  {jd('lastName')} AS last_name, {jd('email')} AS email, {jd('contactType')} AS contact_type,
  {jd('loginStatus')} AS login_status, {jd('status')} AS status, {jts('auditInfo.createdAt')} AS created_at,
  {jts('auditInfo.updatedAt')} AS updated_at, event_type, landing_event_time AS event_time
FROM content_rows
WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY landing_event_time DESC NULLS FIRST,
  kafka_offset DESC NULLS FIRST, kafka_partition DESC NULLS FIRST) = 1"""

DIM_DEALER_SQL = f"""WITH b AS ({STG_BUSINESSES_BASIC_SQL})
SELECT md5(pro_business_id) AS dealer_key, pro_business_id AS dealer_id, business_name AS dealer_name,
  business_status AS dealer_status, primary_business_type AS business_type, achiever_level, program_level,
  program_status, rewards_region AS sales_region, erp_account_number,
  coalesce(business_status = 'ACTIVE' AND program_status = 'ACTIVE', false) AS is_enrolled,
  coalesce(primary_contact_login_status = 'ACTIVE', false) AS has_active_login,
  CAST(NULL AS BOOLEAN) AS is_key_account, created_at AS enrollment_date, event_time AS last_updated_at
FROM b"""

DIM_USER_SQL = f"""WITH c AS ({STG_CONTACTS_BASIC_SQL})
SELECT md5(pro_contact_id) AS user_key, pro_contact_id AS user_id, first_name || ' ' || last_name AS full_name,
  email, contact_type AS role, login_status, status AS user_status,
  coalesce(contact_type = 'TECHNICIAN', false) AS is_technician,
  coalesce(contact_type IN ('OWNER', 'CO-OWNER'), false) AS is_dealer_user,
  coalesce(login_status = 'ACTIVE', false) AS has_logged_in, coalesce(login_status = 'PENDING', false) AS never_set_up,
  created_at AS registration_date, event_time AS last_updated_at
FROM c"""

MART_USER_ADOPTION_SQL = f"""WITH c AS ({STG_CONTACTS_BASIC_SQL}),
agg AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE login_status = 'ACTIVE') AS active_users,
  count(*) FILTER (WHERE login_status = 'PENDING') AS users_never_set_up,
  count(*) FILTER (WHERE contact_type = 'TECHNICIAN') AS total_technicians FROM c)
SELECT total_users, active_users, users_never_set_up, total_technicians,
  coalesce({ratio('active_users', 'total_users', 1, 4)}, 0.0) AS first_login_rate,
  0.75::DOUBLE AS target_first_login_rate,
  CASE WHEN total_users > 0 AND active_users * 100 >= total_users * 75 THEN 'GREEN' ELSE 'RED' END AS rag_first_login_rate,
  TIMESTAMP '2026-07-01 00:00:00' AS calculated_at
FROM agg"""

EVENT_LANDSCAPE_SQL = f"""WITH {EVENTS_CTE}
SELECT detail_type, {j('source')} AS source, action, {j('detail.metadata.domain')} AS domain,
  {j('detail.metadata.subDomain')} AS sub_domain, {j('detail.metadata.service')} AS service, count(*) AS deliveries
FROM events GROUP BY ALL"""

EVENT_TIMELINE_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date, detail_type, count(*) AS deliveries FROM events GROUP BY ALL"""

ARRAY_SIZE_HISTOGRAM_SQL = f"""WITH {EVENTS_CTE}
SELECT {jarray_size('detail.data.distributors')} AS array_size, count(*) AS deliveries
FROM events WHERE contains(detail_type, 'pro-business-master') GROUP BY ALL"""

VALUE_FREQUENCIES_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('status')} AS business_status, {jd('loginStatus')} AS login_status, count(*) AS deliveries,
  count(DISTINCT {jd('proBusinessId')}) AS businesses
FROM events WHERE contains(detail_type, 'pro-business-master') GROUP BY ALL ORDER BY deliveries DESC"""

ENTITY_FREQUENCIES_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('status')} AS business_status, count(DISTINCT {jd('proBusinessId')}) AS businesses
FROM events WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL GROUP BY ALL"""

REGISTRATION_FAILURE_RATE_SQL = f"""WITH {FUNNEL_CTE},
agg AS (SELECT count(*) FILTER (WHERE funnel_stage IN ('GUEST', 'LEAD_CREATED', 'BUSINESS_CREATED')) AS created,
  count(*) FILTER (WHERE funnel_stage = 'CREATION_FAILED') AS failures FROM funnel)
SELECT created, failures, {ratio('failures', 'created + failures', 100, 1)} AS failure_rate_pct FROM agg"""

SALES_REP_DECISIONS_SQL = f"""WITH {FUNNEL_CTE}
SELECT sales_rep_name, count(*) FILTER (WHERE funnel_stage = 'LEAD_APPROVED') AS leads_approved,
  count(*) FILTER (WHERE funnel_stage = 'LEAD_REJECTED') AS leads_rejected
FROM funnel WHERE funnel_stage IN ('LEAD_APPROVED', 'LEAD_REJECTED') AND sales_rep_name IS NOT NULL
GROUP BY sales_rep_name"""

APPROVAL_LATENCY_SQL = f"""WITH {FUNNEL_CTE}
SELECT count(*) AS approvals, avg(seconds_in_stage)::DOUBLE AS avg_seconds, min(seconds_in_stage) AS min_seconds,
  max(seconds_in_stage) AS max_seconds
FROM funnel WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED') AND seconds_in_stage IS NOT NULL"""

FUNNEL_DAILY_DETAIL_SQL = f"""WITH {FUNNEL_CTE},
d AS (SELECT event_date,
  count(*) FILTER (WHERE funnel_stage = 'GUEST') AS guests,
  count(*) FILTER (WHERE funnel_stage = 'LEAD_CREATED') AS leads_created,
  count(*) FILTER (WHERE funnel_stage = 'BUSINESS_CREATED') AS businesses_created,
  count(*) FILTER (WHERE funnel_stage = 'LEAD_APPROVED') AS leads_approved,
  count(*) FILTER (WHERE funnel_stage = 'BUSINESS_APPROVED') AS businesses_approved,
  count(*) FILTER (WHERE funnel_stage = 'LEAD_REJECTED') AS leads_rejected,
  count(*) FILTER (WHERE funnel_stage = 'BUSINESS_REJECTED') AS businesses_rejected,
  count(*) FILTER (WHERE funnel_stage = 'CREATION_FAILED') AS creation_failed,
  count(*) AS total_events FROM funnel GROUP BY event_date)
SELECT *, {ratio('leads_approved', 'leads_approved + leads_rejected', 100, 2)} AS lead_approval_pct FROM d"""

LOAD_REVENUE_LINES_SQL = """SELECT DISTINCT line_id, erp_account_number, revenue_date, revenue_amount, product_category
FROM revenue_lines"""

LOAD_KPI_TARGETS_SQL = """SELECT kpi_name, target_value, target_type, target_description,
  CASE WHEN kpi_name IN ('lead_rejection_rate', 'lead_approval_hours', 'rewards_activation_hours') THEN false
       WHEN kpi_name IN ('active_dealer_rate', 'new_dealer_yoy_growth', 'total_active_users_growth',
         'first_login_rate', 'active_users_per_dealer', 'dealer_stickiness', 'technician_stickiness') THEN true
  END AS higher_is_better
FROM kpi_targets"""

METRIC_PROGRAM_ENROLLMENT_SQL = f"""WITH {EVENTS_CTE}, {OPTINS_CTE},
agg AS (SELECT program_name,
  count(DISTINCT pro_business_id) FILTER (WHERE program_status = 'ACTIVE') AS active_count,
  count(DISTINCT pro_business_id) FILTER (WHERE program_status = 'PENDING') AS pending_count,
  count(DISTINCT pro_business_id) FILTER (WHERE program_status = 'DECLINED') AS declined_count,
  count(DISTINCT pro_business_id) FILTER (WHERE program_status = 'INACTIVE') AS inactive_count,
  count(DISTINCT pro_business_id) AS total_enrolled
  FROM optins GROUP BY program_name)
SELECT *, {ratio('active_count', 'total_enrolled', 100, 1)} AS activation_rate_pct FROM agg"""

METRIC_DISTRIBUTOR_COVERAGE_SQL = f"""WITH {EVENTS_CTE}, {DISTRIBUTORS_CTE},
agg AS (SELECT distributor_name,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'ACTIVE') AS active_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'PENDING ACTIVE') AS pending_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status IN ('INACTIVE', 'PENDING INACTIVE')) AS inactive_dealers,
  count(DISTINCT pro_business_id) AS total_dealers
  FROM distributors GROUP BY distributor_name)
SELECT *, {ratio('active_dealers', 'total_dealers', 100, 1)} AS active_rate_pct FROM agg
ORDER BY total_dealers DESC"""

FEED_PROFILE_SQL = f"""WITH {EVENTS_CTE},
l AS (SELECT count(*) AS raw_rows,
  count(*) FILTER (WHERE NOT is_header AND NOT (metadata_ok AND content_ok)) AS quarantined,
  count(*) FILTER (WHERE is_header) AS header_rows FROM landed),
e AS (SELECT count(*) AS events, count(DISTINCT event_id) AS distinct_event_ids, min(event_ts) AS first_event_ts,
  max(event_ts) AS last_event_ts, count(DISTINCT {jd('proBusinessId')}) AS distinct_businesses FROM events)
SELECT raw_rows, events, quarantined, header_rows, distinct_event_ids, events - distinct_event_ids AS duplicate_deliveries,
  first_event_ts, last_event_ts, distinct_businesses FROM l, e"""

LOGIN_CLIENT_MIX_SQL = """WITH l AS (SELECT DISTINCT user_id, login_time, client FROM login_events),
a AS (SELECT date_trunc('month', login_time)::DATE AS month_start, client, count(*) AS logins,
  count(DISTINCT user_id) AS users FROM l GROUP BY ALL)
SELECT month_start, client, logins, users, logins / users AS logins_per_user FROM a"""

REVENUE_BY_CATEGORY_SQL = """WITH r AS (SELECT DISTINCT line_id, erp_account_number, revenue_date, revenue_amount, product_category
  FROM revenue_lines)
SELECT date_trunc('month', revenue_date)::DATE AS month_start, upper(trim(product_category, ' \t\n\r\x0b\x0c')) AS product_category,
  count(*) AS lines, CAST(coalesce(sum(revenue_amount), 0) AS DECIMAL(28,2)) AS revenue,
  count(DISTINCT erp_account_number) AS accounts
FROM r GROUP BY ALL"""

DEDUPED_CTE = f"""{EVENTS_CTE},
deduped AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
)"""

STG_BUSINESS_EVENTS_SQL = f"""WITH {DEDUPED_CTE}
SELECT event_id, detail_type, event_ts, {jd('proBusinessId')} AS pro_business_id, {jd('status')} AS business_status,
  coalesce(action = 'created', false) AS is_created, coalesce(action = 'updated', false) AS is_updated,
  coalesce(action = 'approved', false) AS is_approved, coalesce(action = 'rejected', false) AS is_rejected,
  coalesce(action = 'creation-failed', false) AS is_creation_failed,
  coalesce(action = 'update-requested', false) AS is_update_requested,
  coalesce(entity = 'pro-business-lead', false) AS is_lead_event,
  coalesce(entity = 'pro-business-master', false) AS is_business_event,
  CASE WHEN action = 'created' AND {jd('status')} = 'GUEST' THEN 'GUEST'
       WHEN action = 'created' AND {jd('status')} = 'LEAD' THEN 'LEAD_CREATED'
       WHEN action = 'created' THEN 'BUSINESS_CREATED'
       WHEN entity = 'pro-business-lead' AND action = 'approved' THEN 'LEAD_APPROVED'
       WHEN entity = 'pro-business-master' AND action = 'approved' THEN 'BUSINESS_APPROVED'
       WHEN entity = 'pro-business-lead' AND action = 'rejected' THEN 'LEAD_REJECTED'
       WHEN entity = 'pro-business-master' AND action = 'rejected' THEN 'BUSINESS_REJECTED'
       WHEN action = 'creation-failed' THEN 'CREATION_FAILED'
       WHEN action = 'update-requested' THEN 'UPDATE_REQUESTED'
       WHEN action = 'updated' THEN 'UPDATED' END AS stage
FROM deduped WHERE contains(detail_type, 'pro-business-master') OR contains(detail_type, 'pro-business-lead')"""

CONTACT_EVENTS_CTE = f"""{DEDUPED_CTE},
contact_events AS (
  SELECT event_id, detail_type, action, event_ts, {jd('proContactId')} AS pro_contact_id,
    {jd('proBusinessId')} AS pro_business_id, {jd('contactType')} AS contact_type, {jd('loginStatus')} AS login_status,
    {jts('lastLoginDate')} AS last_login_date, {jd('email')} AS email, {jts('auditInfo.createdAt')} AS created_at
  FROM deduped WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
)"""

STG_CONTACT_EVENTS_SQL = f"WITH {CONTACT_EVENTS_CTE} SELECT * FROM contact_events"

TIME_TO_FIRST_LOGIN_SQL = f"""WITH {CONTACT_EVENTS_CTE},
first_created AS (
  SELECT pro_contact_id, created_at AS first_created_at FROM contact_events WHERE action = 'created'
  QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY event_ts ASC NULLS LAST, event_id) = 1
)
SELECT l.event_id, l.pro_contact_id, l.contact_type, f.first_created_at, l.event_ts AS login_at,
  {boundary('hour', 'f.first_created_at', 'l.event_ts')} AS hours_to_login
FROM contact_events l JOIN first_created f USING (pro_contact_id) WHERE l.action = 'login-created'"""

FIRST_LOGIN_WITHIN_SQL = f"""WITH {CONTACT_EVENTS_CTE},
per AS (SELECT pro_contact_id, min(event_ts) FILTER (WHERE action = 'created') AS created_at,
  min(event_ts) FILTER (WHERE action = 'login-created') AS login_at FROM contact_events GROUP BY 1),
w AS (SELECT unnest([7, 14]) AS window_days),
agg AS (SELECT window_days::INTEGER AS window_days, count(*) AS created,
  count(*) FILTER (WHERE login_at IS NOT NULL AND login_at <= created_at + to_days(window_days)) AS within
  FROM per, w WHERE created_at IS NOT NULL GROUP BY window_days)
SELECT window_days, created, within, {ratio('within', 'created', 100, 1)} AS within_pct FROM agg"""

LOGIN_RATE_BY_TYPE_SQL = f"""WITH {CONTACT_FACT_CTE},
typed AS (SELECT contact_type, count(DISTINCT pro_contact_id) FILTER (WHERE is_created_event = 1) AS created_contacts,
    count(DISTINCT pro_contact_id) FILTER (WHERE is_login_created_event = 1) AS logged_in_contacts
  FROM contact_fact GROUP BY contact_type
  HAVING count(*) FILTER (WHERE is_created_event = 1) > 0),
overall AS (SELECT 'ALL' AS contact_type, count(DISTINCT pro_contact_id) FILTER (WHERE is_created_event = 1) AS created_contacts,
    count(DISTINCT pro_contact_id) FILTER (WHERE is_login_created_event = 1) AS logged_in_contacts FROM contact_fact),
both_ AS (SELECT * FROM typed UNION ALL SELECT * FROM overall)
SELECT *, {ratio('logged_in_contacts', 'created_contacts', 100, 1)} AS login_rate_pct FROM both_"""

REGISTRATION_TRENDS_SQL = f"""WITH {EVENTS_CTE},
fact AS (
  SELECT event_date, {jd('status')} AS business_status, {jd('source')} AS registration_source,
    {jcount('distributors')} AS distributor_count, coalesce(event_type = 'created', false) AS created,
    contains(detail_type, 'creation-failed') AS failed
  FROM events WHERE contains(detail_type, 'pro-business-master')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
),
agg AS (SELECT date_trunc('week', event_date)::DATE AS week_start,
  count(*) FILTER (WHERE created) AS registrations,
  count(*) FILTER (WHERE created AND business_status = 'LEAD') AS leads,
  count(*) FILTER (WHERE created AND business_status = 'GUEST') AS guests,
  count(*) FILTER (WHERE failed) AS failures,
  count(*) FILTER (WHERE created AND registration_source = 'PROWEB') AS proweb_registrations,
  count(*) FILTER (WHERE created AND registration_source = 'MANUAL') AS manual_registrations,
  coalesce(sum(distributor_count) FILTER (WHERE created), 0) AS distributor_links
  FROM fact WHERE (created OR failed) AND event_date IS NOT NULL GROUP BY 1)
SELECT week_start, registrations, leads, guests, failures,
  {ratio('failures', 'registrations + failures', 100, 2)} AS failure_pct, proweb_registrations,
  manual_registrations, distributor_links FROM agg"""


def _null_tokens(col: str) -> str:
    return f"CASE WHEN {col} IN ('', 'NULL', 'null') THEN NULL ELSE {col} END AS {col}"


LOAD_ERP_ACCOUNTS_SQL = f"""WITH clean AS (SELECT DISTINCT {', '.join(_null_tokens(c) for c in [
    'account_number', 'business_id', 'account_name', 'email', 'trading_name', 'account_status', 'sales_channel',
    'customer_class', 'area_code', 'phone', 'city', 'state', 'postal_code', 'country', 'business_type',
    'service_centre_flag', 'key_account', 'program_start_date', 'program_end_date'])} FROM erp_accounts)
SELECT account_number, business_id, account_name, email, trading_name, account_status, sales_channel, customer_class,
  area_code || '-' || phone AS phone_number, city, state, postal_code, country, business_type,
  CASE service_centre_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_service_centre, key_account,
  CASE WHEN regexp_full_match(program_start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(program_start_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(program_start_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(program_start_date, '%m/%d/%Y')::DATE
  END AS program_start_date,
  CASE WHEN regexp_full_match(program_end_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(program_end_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(program_end_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(program_end_date, '%m/%d/%Y')::DATE
  END AS program_end_date
FROM clean"""

APPLY_ACCOUNT_RESPONSES_SQL = """WITH r AS (SELECT DISTINCT * FROM account_responses),
per AS (SELECT pro_business_id,
  bool_or(outcome = 'SUCCESS') AS ok,
  arg_min(erp_account_number, received_at) FILTER (WHERE outcome = 'SUCCESS') AS account,
  arg_max(error_code, (received_at, coalesce(retryable = 'N', false))) FILTER (WHERE outcome = 'ERROR') AS code,
  arg_max(error_message, (received_at, coalesce(retryable = 'N', false))) FILTER (WHERE outcome = 'ERROR') AS msg,
  arg_max(retryable, (received_at, coalesce(retryable = 'N', false))) FILTER (WHERE outcome = 'ERROR') AS retry,
  count(DISTINCT (run_id, file_name)) AS attempts, max(received_at) AS last_received_at
  FROM r GROUP BY pro_business_id)
SELECT pro_business_id,
  CASE WHEN ok THEN 'CREATED' WHEN retry = 'Y' THEN 'RETRY' WHEN retry = 'N' THEN 'TERMINAL' ELSE 'UNKNOWN' END AS state,
  CASE WHEN ok THEN account END AS erp_account_number, CASE WHEN NOT ok THEN code END AS error_code,
  CASE WHEN NOT ok THEN regexp_replace(msg, '^\\s+|\\s+$', '', 'g') END AS error_message, attempts, last_received_at
FROM per"""

RECONCILE_DUAL_KEY_SQL = f"""WITH {BUSINESS_STATE_CTE},
erp AS (SELECT DISTINCT {', '.join(_null_tokens(c) for c in [
    'account_number', 'business_id', 'account_name', 'email', 'trading_name', 'account_status', 'sales_channel',
    'customer_class', 'area_code', 'phone', 'city', 'state', 'postal_code', 'country', 'business_type',
    'service_centre_flag', 'key_account', 'program_start_date', 'program_end_date'])} FROM erp_accounts)
SELECT p.pro_business_id, p.erp_account_number AS platform_account_number, e.business_id AS erp_business_id,
  e.account_number AS erp_account_number,
  CASE WHEN p.pro_business_id IS NOT NULL AND e.business_id IS NOT NULL THEN
         CASE WHEN p.erp_account_number = e.account_number THEN 'MATCHED'
              WHEN p.erp_account_number <> e.account_number THEN 'ACCOUNT_MISMATCH' END
       WHEN p.pro_business_id IS NOT NULL THEN 'PLATFORM_ONLY' ELSE 'ERP_ONLY' END AS match_status
FROM business_state p FULL OUTER JOIN erp e ON p.pro_business_id = e.business_id"""

STICKINESS_SQL = f"""WITH {EVENTS_CTE},
embedded_latest AS (
  SELECT e.pro_contact_id, e.contact_type FROM (
    SELECT {jd('primaryContact.proContactId')} AS pro_contact_id, {jd('primaryContact.contactType')} AS contact_type,
      event_id, event_ts, kafka_offset, kafka_partition
    FROM events WHERE contains(detail_type, 'pro-business-master') AND {jd('primaryContact.proContactId')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1) e
  QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY {STATE_ORDER}) = 1
),
standalone AS (
  SELECT {jd('proContactId')} AS pro_contact_id, {jd('contactType')} AS contact_type FROM events
  WHERE contains(detail_type, 'pro-contact-master') AND {jd('proContactId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {jd('proContactId')} ORDER BY {STATE_ORDER}) = 1
),
roles AS (SELECT * FROM embedded_latest UNION ALL
  SELECT * FROM standalone WHERE pro_contact_id NOT IN (SELECT pro_contact_id FROM embedded_latest)),
last AS (SELECT user_id, max(login_time) AS last_login FROM (SELECT DISTINCT * FROM login_events)
  WHERE login_time < TIMESTAMP '2026-07-01 00:00:00' GROUP BY user_id),
u AS (SELECT l.last_login, r.contact_type FROM last l JOIN roles r ON l.user_id = r.pro_contact_id),
agg AS (SELECT
  count(*) FILTER (WHERE contact_type IN ('OWNER', 'CO-OWNER') AND last_login >= TIMESTAMP '2026-06-30 00:00:00') AS dealer_dau,
  count(*) FILTER (WHERE contact_type IN ('OWNER', 'CO-OWNER') AND last_login >= TIMESTAMP '2026-06-24 00:00:00') AS dealer_wau,
  count(*) FILTER (WHERE contact_type IN ('OWNER', 'CO-OWNER') AND last_login >= TIMESTAMP '2026-06-01 00:00:00') AS dealer_mau,
  count(*) FILTER (WHERE contact_type = 'TECHNICIAN' AND last_login >= TIMESTAMP '2026-06-30 00:00:00') AS technician_dau,
  count(*) FILTER (WHERE contact_type = 'TECHNICIAN' AND last_login >= TIMESTAMP '2026-06-24 00:00:00') AS technician_wau,
  count(*) FILTER (WHERE contact_type = 'TECHNICIAN' AND last_login >= TIMESTAMP '2026-06-01 00:00:00') AS technician_mau
  FROM u),
r AS (SELECT *, {ratio('dealer_wau', 'dealer_mau', 1, 4)} AS dealer_stickiness,
  {ratio('technician_dau', 'technician_mau', 1, 4)} AS technician_stickiness FROM agg)
SELECT *, CASE WHEN dealer_stickiness IS NULL THEN 'PENDING' WHEN dealer_stickiness >= 0.2 THEN 'GREEN' ELSE 'RED' END AS rag_dealer_stickiness,
  CASE WHEN technician_stickiness IS NULL THEN 'PENDING' WHEN technician_stickiness >= 0.4 THEN 'GREEN' ELSE 'RED' END AS rag_technician_stickiness
FROM r"""

GEOGRAPHIC_COVERAGE_SQL = f"""WITH {BUSINESS_STATE_CTE},
lookup AS (SELECT DISTINCT ON (key) key, state_code FROM (
  SELECT upper(trim(state_code)) AS key, state_code FROM state_codes UNION ALL
  SELECT upper(trim(state_name)) AS key, state_code FROM state_codes)),
mapped AS (SELECT b.billing_state, b.login_status, l.state_code FROM business_state b
  LEFT JOIN lookup l ON upper(trim(b.billing_state, ' \t\n\r\x0b\x0c')) = l.key),
per AS (SELECT state_code, count(*) AS dealers, count(*) FILTER (WHERE login_status = 'ACTIVE') AS active_login_dealers,
  count(DISTINCT billing_state) AS raw_variants FROM mapped GROUP BY state_code),
out AS (SELECT s.state_code, s.state_name, coalesce(p.dealers, 0) AS dealers,
    coalesce(p.active_login_dealers, 0) AS active_login_dealers, coalesce(p.raw_variants, 0) AS raw_variants
  FROM state_codes s LEFT JOIN per p USING (state_code)
  UNION ALL SELECT NULL, NULL, dealers, active_login_dealers, raw_variants FROM per WHERE state_code IS NULL)
SELECT state_code, state_name, dealers, active_login_dealers,
  {ratio('active_login_dealers', 'dealers', 100, 1)} AS login_rate_pct, raw_variants FROM out"""

REWARDS_CTE = f"""rewards AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, {jd('rewardsAccount.erpAccountNumber')} AS erp_account_number,
    {jd('rewardsAccount.programLevel')} AS program_level, {jd('rewardsAccount.achieverLevel')} AS achiever_level,
    {jd('rewardsAccount.programStatus')} AS program_status, {jd('rewardsAccount.rebatePayType')} AS rebate_pay_type,
    {jd('rewardsAccount.region')} AS region, {jbool('rewardsAccount.enableAutoPremium')} AS enable_auto_premium,
    {jts('rewardsAccount.programSignupDate')} AS program_signup_date, event_ts
  FROM events
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
    AND json_type(c, '$.detail.data.rewardsAccount') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY {STATE_ORDER}) = 1
)"""

DIM_REWARDS_PROGRAM_SQL = f"WITH {EVENTS_CTE}, {REWARDS_CTE} SELECT * FROM rewards"

DIM_SALES_REP_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT {jd('salesRep.email')} AS sales_rep_email, {jd('salesRep.name')} AS sales_rep_name
FROM events
WHERE (contains(detail_type, 'pro-business-master') OR contains(detail_type, 'pro-business-lead'))
  AND ({jd('salesRep.email')} IS NOT NULL OR {jd('salesRep.name')} IS NOT NULL)"""

STG_LOCATIONS_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('proLocationId')} AS pro_location_id, {jd('proBusinessId')} AS pro_business_id,
  {jd('locationType')} AS location_type, {jd('locationName')} AS location_name,
  {jd('locationStatus')} AS location_status, {jd('address.streetLine1')} AS street_line1,
  {jd('address.city')} AS city, {jd('address.state')} AS state, {jd('address.zip')} AS zip,
  {jd('address.country')} AS country, {jbool('hideAddress')} AS hide_address, {jbool('hideLocation')} AS hide_location,
  {jbool('isEmailLeadsEnabled')} AS is_email_leads_enabled, {jd('phoneNumber')} AS phone_number,
  {jd('leadManagementEmail')} AS lead_management_email, {jcount('serviceZipCodes')} AS service_zip_count,
  event_id, event_ts
FROM events WHERE contains(detail_type, 'pro-location-master') AND {jd('proLocationId')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pro_location_id ORDER BY {STATE_ORDER}) = 1"""

STG_KEY_ACCOUNT_TYPES_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('keyAccountTypeId')} AS key_account_type_id, {jd('keyAccountTypeName')} AS key_account_type_name,
  {jd('keyAccountTypeRole')} AS key_account_type_role, {jd('customerClass')} AS customer_class,
  {jd('salesChannel')} AS sales_channel, {jd('programName')} AS program_name, {jd('achieverLevel')} AS achiever_level,
  {jbool('enablePremium')} AS enable_premium, {jbool('overrideAchieverLevelRole')} AS override_achiever_level_role,
  {jbool('eStatementEnabled')} AS e_statement_enabled, {jbool('printStatements')} AS print_statements,
  {jts('auditInfo.updatedAt')} AS updated_at, event_id, event_ts
FROM events WHERE contains(detail_type, 'pro-key-account-type-master')
QUALIFY row_number() OVER (PARTITION BY key_account_type_id ORDER BY {STATE_ORDER}) = 1"""

STG_GUEST_TECHNICIANS_SQL = f"""WITH {EVENTS_CTE}
SELECT {jd('proContactId')} AS pro_contact_id, {jd('firstName')} AS first_name, {jd('lastName')} AS last_name,
  {jd('email')} AS email, {jd('contactType')} AS contact_type, {jd('loginStatus')} AS login_status, action,
  event_id, event_ts
FROM events WHERE contains(detail_type, 'pro-guest-technician-master')
QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY {STATE_ORDER}) = 1"""

STG_RECONCILIATION_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, event_ts, event_date, {jd('runId')} AS run_id, {jd('entity')} AS entity,
  CASE WHEN json_type(c, '$.detail.data.domains') = 'ARRAY'
       THEN CAST(json_extract(c, '$.detail.data.domains') AS VARCHAR[]) END AS domains,
  {jd('config.dqStructural')} AS dq_structural_version, {jd('config.gatekeeperPolicy')} AS gatekeeper_policy_version,
  {jd('config.masteringRules')} AS mastering_rules_version, {jd('decisionsPrefix')} AS decisions_prefix,
  {jd('diffsPrefix')} AS diffs_prefix, {jd('identityLinkagePrefix')} AS identity_linkage_prefix
FROM events WHERE contains(detail_type, 'pro-reconcile')"""

INT_DEALER_ACTIVITY_SQL = f"""WITH b AS ({STG_BUSINESSES_BASIC_SQL})
SELECT pro_business_id, business_name, business_status, program_status, erp_account_number,
  coalesce(primary_contact_login_status = 'ACTIVE', false) AS is_active,
  coalesce(business_status = 'ACTIVE' AND program_status = 'ACTIVE', false) AS is_enrolled,
  coalesce(primary_contact_login_status = 'PENDING', false) AS never_set_up,
  created_at AS enrollment_date, event_time AS last_event_time
FROM b"""

INT_USER_ACTIVITY_SQL = f"""WITH c AS ({STG_CONTACTS_BASIC_SQL})
SELECT pro_contact_id AS user_id, contact_type, login_status, coalesce(login_status = 'ACTIVE', false) AS is_active,
  coalesce(login_status = 'PENDING', false) AS never_set_up, coalesce(contact_type = 'TECHNICIAN', false) AS is_technician,
  coalesce(contact_type IN ('OWNER', 'CO-OWNER'), false) AS is_dealer_user, created_at AS registration_date,
  event_time, event_type,
  CASE WHEN event_type = 'login-created' THEN {boundary('hour', 'created_at', 'event_time')} END AS hours_to_login_creation
FROM c"""

VW_DEALER_ADOPTION_SQL = f"""WITH d AS ({DIM_DEALER_SQL})
SELECT dealer_key, dealer_id, dealer_name, dealer_status, program_status, is_enrolled, has_active_login, is_key_account,
  CASE WHEN has_active_login THEN 'Active' WHEN is_enrolled THEN 'Inactive' WHEN NOT is_enrolled THEN 'Not Set Up'
       ELSE 'Unknown' END AS activity_status
FROM d"""

VW_USER_ADOPTION_SQL = f"""WITH u AS ({DIM_USER_SQL})
SELECT user_key, user_id, full_name, email, role, login_status, is_technician, is_dealer_user, has_logged_in, never_set_up,
  CASE WHEN has_logged_in THEN 'Active' WHEN never_set_up THEN 'Never Set Up' ELSE 'Inactive' END AS activity_status
FROM u"""

MART_LEAD_PERFORMANCE_SQL = f"""WITH b AS ({STG_BUSINESSES_BASIC_SQL}),
agg AS (SELECT count(*) FILTER (WHERE business_status = 'LEAD') AS current_leads,
  count(*) FILTER (WHERE business_status = 'ACTIVE') AS active_businesses, count(*) AS total_businesses,
  avg({boundary('hour', 'created_at', 'program_signup_date')})::DOUBLE AS avg_hours_to_rewards_activation FROM b)
SELECT current_leads, active_businesses, total_businesses, avg_hours_to_rewards_activation,
  NULL::DOUBLE AS guest_to_lead_conversion_rate, NULL::DOUBLE AS lead_rejection_rate,
  NULL::DOUBLE AS avg_hours_to_lead_approval, 'PARTIAL_DATA' AS lead_data_status, 0.05::DOUBLE AS target_rejection_rate,
  24.0::DOUBLE AS target_approval_hours, 24.0::DOUBLE AS target_activation_hours,
  CASE WHEN avg_hours_to_rewards_activation IS NULL THEN 'PENDING' WHEN avg_hours_to_rewards_activation <= 24 THEN 'GREEN'
       ELSE 'RED' END AS rag_rewards_activation, 'PENDING' AS rag_lead_rejection, 'PENDING' AS rag_lead_approval,
  TIMESTAMP '2026-07-01 00:00:00' AS calculated_at
FROM agg"""

VW_DASHBOARD_SUMMARY_SQL = f"""WITH d AS ({MART_DEALER_ADOPTION_SQL}), u AS ({MART_USER_ADOPTION_SQL})
SELECT total_dealers, active_dealers, enrolled_dealers, dealers_not_set_up, active_dealer_rate, target_active_rate,
  rag_active_dealers, total_users, active_users, users_never_set_up, total_technicians, first_login_rate,
  target_first_login_rate, rag_first_login_rate, TIMESTAMP '2026-07-01 00:00:00' AS refreshed_at
FROM d, u"""

METRIC_DEALER_ADOPTION_SQL = f"""WITH p AS ({DIM_BUSINESS_PROFILE_SQL}), f AS ({FCT_DEALER_EVENTS_SQL})
SELECT
  count(DISTINCT pro_business_id) FILTER (WHERE login_status = 'ACTIVE' AND primary_contact_last_login >= TIMESTAMP '2026-06-01') AS active_dealers_30d,
  count(DISTINCT pro_business_id) FILTER (WHERE business_status = 'ACTIVE' AND rewards_program_status = 'ACTIVE') AS enrolled_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE login_status = 'PENDING') AS dealers_not_setup,
  count(DISTINCT pro_business_id) FILTER (WHERE login_status = 'ACTIVE' AND (primary_contact_last_login < TIMESTAMP '2026-06-01'
    OR primary_contact_last_login IS NULL)) AS inactive_dealers,
  (SELECT count(*) FROM f WHERE is_created_event = 1) AS new_dealers_created,
  count(DISTINCT pro_business_id) AS total_dealers
FROM p"""

PROGRAM_DECLINE_RATES_SQL = f"""WITH m AS ({METRIC_PROGRAM_ENROLLMENT_SQL})
SELECT program_name, active_count, pending_count, declined_count, inactive_count, total_enrolled,
  {ratio('active_count', 'total_enrolled', 100, 2)} AS activation_rate_pct,
  {ratio('declined_count', 'total_enrolled', 100, 2)} AS decline_rate_pct
FROM m"""

DISTRIBUTOR_COVERAGE_DETAIL_SQL = f"""WITH {EVENTS_CTE}, {DISTRIBUTORS_CTE}
SELECT distributor_name,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'ACTIVE') AS active_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'PENDING ACTIVE') AS pending_active_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'PENDING INACTIVE') AS pending_inactive_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_account_status = 'INACTIVE') AS inactive_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_source = 'MANUAL') AS manual_dealers,
  count(DISTINCT pro_business_id) FILTER (WHERE distributor_source = 'PROWEB') AS proweb_dealers,
  count(DISTINCT pro_business_id) AS total_dealers
FROM distributors GROUP BY distributor_name"""

APPROVAL_TO_ACTIVATION_SQL = f"""WITH {FUNNEL_CTE}, {REWARDS_CTE}
SELECT f.event_id, f.pro_business_id, f.funnel_stage, f.event_ts AS approved_at, r.program_signup_date,
  {boundary('hour', 'f.event_ts', 'r.program_signup_date')} AS hours_to_activation
FROM funnel f JOIN rewards r ON f.pro_business_id = r.pro_business_id
WHERE f.funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED') AND r.program_signup_date IS NOT NULL"""

KEY_ACCOUNT_HIERARCHY_SQL = f"""WITH {BUSINESS_STATE_CTE},
prim AS (SELECT key_account_type_name AS g, min(pro_business_id) AS group_primary_id FROM business_state
  WHERE key_account_type_name IS NOT NULL AND coalesce(is_primary_key_account, false) GROUP BY 1)
SELECT pro_business_id, key_account_type_name AS key_account_group,
  CASE WHEN key_account_type_name IS NULL THEN 'NONE' WHEN coalesce(is_primary_key_account, false) THEN 'PRIMARY'
       ELSE 'AFFILIATE' END AS role, group_primary_id
FROM business_state LEFT JOIN prim ON key_account_type_name = g"""

PERIOD_GROWTH_SQL = f"""WITH f AS ({FCT_DEALER_EVENTS_SQL}),
m AS (SELECT date_trunc('month', event_date)::DATE AS month_start, count(*) AS new_dealers FROM f
  WHERE is_created_event = 1 AND event_date IS NOT NULL GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month_start) FROM m), (SELECT max(month_start) FROM m),
  INTERVAL 1 MONTH))::DATE AS month_start),
filled AS (SELECT month_start, coalesce(new_dealers, 0) AS new_dealers FROM months LEFT JOIN m USING (month_start)),
w AS (SELECT *, lag(new_dealers) OVER (ORDER BY month_start) AS prev FROM filled)
SELECT month_start, new_dealers, new_dealers - prev AS change, {ratio('new_dealers - prev', 'prev', 100, 1)} AS change_pct
FROM w"""

DEALER_CHURN_SQL = f"""WITH {BUSINESS_STATE_CTE},
fact AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_ts FROM events WHERE contains(detail_type, 'pro-business-master')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1
),
last AS (SELECT pro_business_id, max(event_ts) AS last_event_ts FROM fact
  WHERE pro_business_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1)
SELECT b.pro_business_id, l.last_event_ts,
  CAST(date_diff('day', CAST(l.last_event_ts AS DATE), DATE '2026-07-01') AS INTEGER) AS days_silent
FROM business_state b JOIN last l USING (pro_business_id)
WHERE b.business_status = 'ACTIVE' AND l.last_event_ts <= TIMESTAMP '2026-05-02 00:00:00'"""

LATEST_BUSINESS_DOC_CTE = f"""latest_doc AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, c FROM events
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY {STATE_ORDER}) = 1
)"""

DIM_CONTACT_MERGED_SQL = f"""WITH {CONTACT_STATE_CTE},
deduped AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER}) = 1),
embedded AS (
  SELECT {jd('primaryContact.proContactId')} AS pro_contact_id, {jd('proBusinessId')} AS pro_business_id,
    {jd('primaryContact.contactType')} AS contact_type, {jd('primaryContact.firstName')} AS first_name,
    {jd('primaryContact.lastName')} AS last_name, {jd('primaryContact.email')} AS email,
    {jd('primaryContact.loginStatus')} AS login_status, {jts('primaryContact.lastLoginDate')} AS last_login_date,
    'EMBEDDED' AS source
  FROM deduped WHERE contains(detail_type, 'pro-business-master') AND {jd('primaryContact.proContactId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_contact_id ORDER BY {STATE_ORDER}) = 1
)
SELECT * FROM embedded
UNION ALL
SELECT pro_contact_id, pro_business_id, contact_type, first_name, last_name, email, login_status, last_login_date,
  'STANDALONE' AS source
FROM contact_state WHERE pro_contact_id NOT IN (SELECT pro_contact_id FROM embedded)"""

DIM_LOCATION_EMBEDDED_SQL = f"""WITH {DEDUPED_CTE},
roles AS (
  SELECT 'BILLING' AS location_role, {jd('primaryBillingLocation.proLocationId')} AS pro_location_id,
    {jd('proBusinessId')} AS pro_business_id, {jd('primaryBillingLocation.locationName')} AS location_name,
    {jd('primaryBillingLocation.locationStatus')} AS location_status, {jd('primaryBillingLocation.address.city')} AS city,
    {jd('primaryBillingLocation.address.state')} AS state, {jd('primaryBillingLocation.address.zip')} AS zip,
    {jd('primaryBillingLocation.address.country')} AS country, event_ts, kafka_offset, kafka_partition, event_id
  FROM deduped WHERE contains(detail_type, 'pro-business-master')
  UNION ALL
  SELECT 'SHIPPING', {jd('primaryShippingLocation.proLocationId')}, {jd('proBusinessId')},
    {jd('primaryShippingLocation.locationName')}, {jd('primaryShippingLocation.locationStatus')},
    {jd('primaryShippingLocation.address.city')}, {jd('primaryShippingLocation.address.state')},
    {jd('primaryShippingLocation.address.zip')}, {jd('primaryShippingLocation.address.country')},
    event_ts, kafka_offset, kafka_partition, event_id
  FROM deduped WHERE contains(detail_type, 'pro-business-master')
)
SELECT location_role, pro_location_id, pro_business_id, location_name, location_status, city, state, zip, country, event_ts
FROM roles WHERE pro_location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_role, pro_location_id ORDER BY {STATE_ORDER}) = 1"""

MART_ENGAGEMENT_SQL = f"""WITH u AS ({INT_USER_ACTIVITY_SQL})
SELECT count(DISTINCT user_id) AS total_users, count(DISTINCT user_id) FILTER (WHERE is_active) AS monthly_active_users,
  count(DISTINCT user_id) FILTER (WHERE is_active AND is_technician) AS monthly_active_technicians,
  NULL::DOUBLE AS dealer_stickiness_ratio, NULL::DOUBLE AS technician_stickiness_ratio,
  'PENDING_LOGIN_EVENTS' AS stickiness_data_status, 0.20::DOUBLE AS target_dealer_stickiness,
  0.40::DOUBLE AS target_technician_stickiness, 'PENDING' AS rag_dealer_stickiness, 'PENDING' AS rag_technician_stickiness,
  TIMESTAMP '2026-07-01 00:00:00' AS calculated_at
FROM u"""

DERIVE_CLASSIFICATION_SQL = f"""WITH {BUSINESS_STATE_CTE}, {LATEST_BUSINESS_DOC_CTE},
d AS (SELECT b.pro_business_id, b.primary_business_type,
  CASE b.primary_business_type WHEN 'BUILDER' THEN 'NEW CONSTRUCTION' WHEN 'RETAILER' THEN 'AFTERMARKET'
    WHEN 'SERVICE' THEN 'AFTERMARKET' WHEN 'INTERNET' THEN 'AFTERMARKET' END AS derived_channel,
  {jd('channel')} AS feed_channel
  FROM business_state b JOIN latest_doc l USING (pro_business_id))
SELECT *, coalesce(derived_channel = feed_channel, false) AS agrees FROM d"""

RESOLVE_SOURCE_OF_TRUTH_SQL = f"""WITH {BUSINESS_STATE_CTE},
erp AS ({LOAD_ERP_ACCOUNTS_SQL})
SELECT b.pro_business_id, coalesce(e.account_name, b.business_name) AS dealer_name, b.sales_channel,
  b.business_status, e.account_number AS erp_account_number
FROM business_state b LEFT JOIN erp e ON b.pro_business_id = e.business_id"""

PRODUCT_PENETRATION_SQL = f"""WITH p AS ({DIM_BUSINESS_PROFILE_SQL}), {EVENTS_CTE.strip()}, {OPTINS_CTE},
a AS (SELECT count(*) AS dealers, count(*) FILTER (WHERE active_program_count > 0) AS with_active_program,
  count(*) FILTER (WHERE active_subscription_count > 0) AS with_active_subscription,
  count(*) FILTER (WHERE active_program_count >= 2) AS multi_program_dealers FROM p),
o AS (SELECT count(*) FILTER (WHERE program_status = 'DECLINED') AS declined, count(*) AS optins FROM optins)
SELECT dealers, with_active_program, with_active_subscription, multi_program_dealers,
  {ratio('with_active_program', 'dealers', 100, 1)} AS program_penetration_pct,
  {ratio('with_active_subscription', 'dealers', 100, 1)} AS subscription_penetration_pct,
  {ratio('multi_program_dealers', 'dealers', 100, 1)} AS multi_program_share_pct,
  {ratio('declined', 'optins', 100, 1)} AS decline_rate_pct
FROM a, o"""

CONTACT_DEPTH_SQL = f"""WITH {DIM_CONTACT_CTE}
SELECT pro_business_id, count(DISTINCT pro_contact_id) AS contacts,
  count(DISTINCT pro_contact_id) FILTER (WHERE contact_type IN ('OWNER', 'CO-OWNER')) AS owners,
  count(DISTINCT pro_contact_id) FILTER (WHERE contact_type = 'TECHNICIAN') AS technicians,
  count(DISTINCT pro_contact_id) FILTER (WHERE contact_type IS NULL OR contact_type NOT IN ('OWNER', 'CO-OWNER', 'TECHNICIAN')) AS other_roles,
  count(DISTINCT pro_contact_id) FILTER (WHERE contact_health_status = 'DELETED') AS deleted,
  count(DISTINCT pro_contact_id) FILTER (WHERE contact_health_status = 'ACTIVE') AS active
FROM dim_contact GROUP BY pro_business_id"""

STATUS_TRANSITION_SQL = f"""WITH {DEDUPED_CTE},
rows_ AS (SELECT {jd('proBusinessId')} AS pro_business_id, event_ts, {jd('status')} AS business_status FROM deduped
  WHERE (contains(detail_type, 'pro-business-master') OR contains(detail_type, 'pro-business-lead'))
    AND {jd('proBusinessId')} IS NOT NULL AND event_ts IS NOT NULL),
t AS (SELECT * FROM (VALUES ('GUEST_TO_LEAD', 'GUEST', 'LEAD', 1), ('LEAD_TO_ACTIVE', 'LEAD', 'ACTIVE', 2)) v(transition, s0, s1, o)),
entered AS (SELECT t.transition, t.s1, r.pro_business_id, min(r.event_ts) AS entered_at FROM t
  JOIN rows_ r ON r.business_status = t.s0 GROUP BY ALL),
moved AS (SELECT e.transition, e.pro_business_id, e.entered_at, min(r.event_ts) AS moved_at FROM entered e
  LEFT JOIN rows_ r ON r.pro_business_id = e.pro_business_id AND r.business_status = e.s1 AND r.event_ts > e.entered_at
  GROUP BY ALL),
agg AS (SELECT transition, count(*) AS entered, count(moved_at) AS converted,
  avg({boundary('hour', 'entered_at', 'moved_at')})::DOUBLE AS avg_hours FROM moved GROUP BY transition)
SELECT t.transition, coalesce(entered, 0) AS entered, coalesce(converted, 0) AS converted,
  coalesce(entered, 0) - coalesce(converted, 0) AS dropped, {ratio('converted', 'entered', 100, 1)} AS conversion_pct,
  avg_hours
FROM t LEFT JOIN agg USING (transition)"""

EVER_STATUS_KPIS_SQL = f"""WITH {EVENTS_CTE},
b AS (SELECT {jd('proBusinessId')} AS id, {jd('loginStatus')} AS login, {jd('status')} AS status,
  {jd('rewardsAccount.programStatus')} AS program, {jts('primaryContact.lastLoginDate')} AS last_login, action
  FROM events WHERE contains(detail_type, 'pro-business-master'))
SELECT count(DISTINCT id) FILTER (WHERE login = 'ACTIVE' AND last_login >= TIMESTAMP '2026-06-01') AS ever_active,
  count(DISTINCT id) FILTER (WHERE login = 'ACTIVE' AND (last_login < TIMESTAMP '2026-06-01' OR last_login IS NULL)) AS ever_stale,
  count(DISTINCT id) FILTER (WHERE status = 'ACTIVE' AND program = 'ACTIVE') AS ever_enrolled,
  count(DISTINCT id) FILTER (WHERE login = 'PENDING') AS ever_pending,
  count(*) FILTER (WHERE action = 'created') AS created_deliveries
FROM b"""

ARRAY_ELEMENT_PROFILE_SQL = f"""WITH {EVENTS_CTE},
e AS (SELECT {jd('proBusinessId')} AS pro_business_id, json_extract(c, '$.detail.data.distributors[' || pos || ']') AS el
  FROM events, (SELECT unnest(range(coalesce({jarray_size('detail.data.distributors')}, 0))) AS pos)
  WHERE contains(detail_type, 'pro-business-master'))
SELECT json_extract_string(el, '$.distributorName') AS distributor_name,
  json_extract_string(el, '$.distributorAccountStatus') AS distributor_status, count(*) AS elements,
  count(DISTINCT pro_business_id) AS businesses
FROM e GROUP BY ALL"""

FEED_HEALTH_SQL = f"""WITH {EVENTS_CTE},
a AS (SELECT count(*) AS n, count(DISTINCT event_id) AS ids,
  avg(epoch_us(create_time) - epoch_us(event_ts)) / 1e6 AS avg_lag, max(epoch_us(create_time) - epoch_us(event_ts)) / 1e6 AS max_lag,
  count(*) FILTER (WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL) AS bw,
  count(*) FILTER (WHERE contains(detail_type, 'pro-business-master')) AS b,
  count(*) FILTER (WHERE contains(detail_type, 'pro-contact-master') AND {jd('proBusinessId')} IS NOT NULL) AS cw,
  count(*) FILTER (WHERE contains(detail_type, 'pro-contact-master')) AS cc FROM events)
SELECT {ratio('n - ids', 'n', 100, 2)} AS duplicate_rate_pct, avg_lag AS avg_broker_lag_seconds,
  max_lag AS max_broker_lag_seconds, {ratio('bw', 'b', 100, 2)} AS business_id_pct,
  {ratio('cw', 'cc', 100, 2)} AS contact_business_id_pct
FROM a"""

CHECK_FRESHNESS_SQL = """SELECT max(_loaded_at) AS newest_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(_loaded_at))) // 1000000 AS lag_seconds
FROM cdc_log HAVING max(_loaded_at) IS NULL OR max(_loaded_at) < TIMESTAMP '2026-06-30 18:00:00'"""

MERGE_UPSERT_BUSINESS_STATE_SQL = f"""WITH {BUSINESS_STATE_CTE}
SELECT pro_business_id, event_id, event_ts, kafka_offset, business_status, login_status FROM business_state"""

APPEND_AFTER_TIME_MARK_SQL = f"""WITH {EVENTS_CTE},
t AS (SELECT event_id, detail_type, event_ts, kafka_partition, kafka_offset, loaded_at FROM events
  WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00'),
n AS (SELECT event_id, detail_type, event_ts, kafka_partition, kafka_offset, loaded_at FROM events
  WHERE loaded_at >= TIMESTAMP '2026-01-01 00:00:00')
SELECT * FROM t
UNION ALL
SELECT * FROM n WHERE (SELECT max(event_ts) FROM t) IS NULL OR event_ts > (SELECT max(event_ts) FROM t)"""

APPEND_AFTER_OFFSET_MARK_SQL = f"""WITH {EVENTS_CTE},
t AS (SELECT event_id, detail_type, event_ts, kafka_topic, kafka_partition, kafka_offset, loaded_at FROM events
  WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00'),
n AS (SELECT event_id, detail_type, event_ts, kafka_topic, kafka_partition, kafka_offset, loaded_at FROM events
  WHERE loaded_at >= TIMESTAMP '2026-01-01 00:00:00'),
marks AS (SELECT kafka_topic, kafka_partition, max(kafka_offset) AS mark FROM t GROUP BY ALL)
SELECT * FROM t
UNION ALL
SELECT n.* FROM n LEFT JOIN marks m ON n.kafka_topic IS NOT DISTINCT FROM m.kafka_topic
  AND n.kafka_partition IS NOT DISTINCT FROM m.kafka_partition
WHERE n.kafka_offset IS NULL OR m.mark IS NULL OR n.kafka_offset > m.mark"""

APPEND_WIDENED_BATCH_SQL = f"""WITH {BUSINESS_STATE_CTE}, {LATEST_BUSINESS_DOC_CTE},
b AS (SELECT s.*, {jd('website')} AS website FROM business_state s JOIN latest_doc USING (pro_business_id))
SELECT pro_business_id, event_id, business_status, NULL::VARCHAR AS website, NULL::VARCHAR AS utm_source FROM b
WHERE created_at < TIMESTAMP '2026-01-01 00:00:00'
UNION ALL
SELECT pro_business_id, event_id, business_status, website, utm_source FROM b
WHERE NOT (created_at < TIMESTAMP '2026-01-01 00:00:00') OR created_at IS NULL"""

CHANGED_FIELD_SETS_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(json_extract(c, '$.detail.metadata.fieldsUpdated') AS VARCHAR[]) AS fields_updated, count(*) AS deliveries,
  count(DISTINCT detail_type) AS event_types
FROM events WHERE json_type(c, '$.detail.metadata.fieldsUpdated') = 'ARRAY' GROUP BY ALL"""

FUNNEL_BREAKDOWN_SQL = f"""WITH {FUNNEL_CTE},
pairs AS (
  SELECT 'primary_business_type' AS dimension, primary_business_type AS value, funnel_stage, seconds_in_stage FROM funnel
  UNION ALL SELECT 'registration_source', registration_source, funnel_stage, seconds_in_stage FROM funnel
  UNION ALL SELECT 'sales_rep_name', sales_rep_name, funnel_stage, seconds_in_stage FROM funnel
  UNION ALL SELECT 'failure_reason', failure_reason, funnel_stage, seconds_in_stage FROM funnel
  UNION ALL SELECT 'weekday', strftime(event_date, '%a'), funnel_stage, seconds_in_stage FROM funnel),
agg AS (SELECT dimension, value, count(*) AS events,
  count(*) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS approved,
  count(*) FILTER (WHERE funnel_stage IN ('LEAD_REJECTED', 'BUSINESS_REJECTED')) AS rejected,
  count(*) FILTER (WHERE funnel_stage = 'CREATION_FAILED') AS failures,
  sum(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS s,
  count(seconds_in_stage) FILTER (WHERE funnel_stage IN ('LEAD_APPROVED', 'BUSINESS_APPROVED')) AS n
  FROM pairs GROUP BY ALL)
SELECT dimension, value, events, approved, rejected, failures,
  {ratio('approved', 'approved + rejected', 100, 1)} AS approval_pct, {ratio('s', 'n', 1, 1)} AS avg_seconds_to_approve
FROM agg"""

DEALER_SEGMENTS_SQL = f"""WITH {BUSINESS_STATE_CTE},
pairs AS (
  SELECT 'primary_business_type' AS dimension, primary_business_type AS value, created_at FROM business_state
  UNION ALL SELECT 'customer_class', customer_class, created_at FROM business_state
  UNION ALL SELECT 'sales_channel', sales_channel, created_at FROM business_state
  UNION ALL SELECT 'registration_source', registration_source, created_at FROM business_state
  UNION ALL SELECT 'billing_state', billing_state, created_at FROM business_state
  UNION ALL SELECT 'key_account_type_name', key_account_type_name, created_at FROM business_state
  UNION ALL SELECT 'rewards_program_status', rewards_program_status, created_at FROM business_state)
SELECT dimension, value, count(*) AS dealers,
  avg(date_diff('day', CAST(created_at AS DATE), DATE '2026-07-01'))::DOUBLE AS avg_age_days
FROM pairs GROUP BY ALL"""

KPI_INVARIANT_CHECKS_SQL = f"""WITH d AS ({MART_DEALER_ADOPTION_SQL}), u AS ({MART_USER_ADOPTION_SQL})
SELECT 'mart_dealer_adoption' AS mart, total_dealers AS total, active_dealers AS part_a, enrolled_dealers AS part_b,
  active_dealer_rate AS rate FROM d
WHERE active_dealers > total_dealers OR enrolled_dealers > total_dealers OR active_dealer_rate < 0 OR active_dealer_rate > 1
UNION ALL
SELECT 'mart_user_adoption', total_users, active_users, users_never_set_up, first_login_rate FROM u
WHERE active_users > total_users OR users_never_set_up > total_users OR first_login_rate < 0 OR first_login_rate > 1"""

CHECK_COUNT_MATCH_SQL = f"""WITH {DIM_CONTACT_CTE},
pairs AS (SELECT 'stg_contacts' AS staging_model, 'dim_contact' AS dimension_model,
    (SELECT count(*) FROM contact_state) AS staging_rows, (SELECT count(*) FROM dim_contact) AS dimension_rows
  UNION ALL SELECT 'stg_businesses', 'dim_business_profile',
    (SELECT count(*) FROM (SELECT DISTINCT {jd('proBusinessId')} FROM events
       WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL)),
    (SELECT count(*) FROM (SELECT DISTINCT {jd('proBusinessId')} FROM events
       WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL)))
SELECT staging_model, dimension_model, staging_rows, dimension_rows, dimension_rows - staging_rows AS difference
FROM pairs WHERE dimension_rows <> staging_rows"""

LEAD_CONVERSION_SUMMARY_SQL = f"""WITH {BUSINESS_STATE_CTE}, {REWARDS_CTE}, {FUNNEL_CTE.split(EVENTS_CTE, 1)[1].lstrip(",").strip()},
a AS (SELECT nullif(count(*) FILTER (WHERE funnel_stage = 'GUEST'), 0) AS guests,
  nullif(count(*) FILTER (WHERE funnel_stage = 'LEAD_CREATED'), 0) AS leads,
  nullif(count(*) FILTER (WHERE funnel_stage = 'LEAD_APPROVED'), 0) AS leads_approved,
  nullif(count(*) FILTER (WHERE funnel_stage = 'LEAD_REJECTED'), 0) AS leads_rejected,
  avg(seconds_in_stage) FILTER (WHERE funnel_stage = 'LEAD_APPROVED')::DOUBLE AS avg_approval_seconds,
  max(seconds_in_stage) FILTER (WHERE funnel_stage = 'LEAD_APPROVED') AS max_approval_seconds FROM funnel),
h AS (SELECT avg({boundary('hour', 'r.program_signup_date', 'b.event_ts')})::DOUBLE AS avg_hours_signup_to_last_event
  FROM rewards r JOIN business_state b USING (pro_business_id) WHERE r.program_signup_date IS NOT NULL)
SELECT guests, leads, leads_approved, leads_rejected, {ratio('leads', 'guests + leads', 100, 2)} AS lead_share_pct,
  {ratio('leads_rejected', 'leads_approved + leads_rejected', 100, 2)} AS lead_rejection_pct,
  avg_approval_seconds, max_approval_seconds, avg_hours_signup_to_last_event
FROM a, h"""

REVENUE_GROWTH_SQL = f"""WITH {BUSINESS_STATE_CTE}, {REWARDS_CTE},
d AS (SELECT r.pro_business_id, b.erp_account_number, CAST(r.program_signup_date AS DATE) AS signup_date
  FROM rewards r JOIN business_state b USING (pro_business_id)
  WHERE r.program_signup_date IS NOT NULL AND b.erp_account_number IS NOT NULL),
lines AS (SELECT DISTINCT line_id, erp_account_number, revenue_date, revenue_amount FROM revenue_lines),
s AS (SELECT d.pro_business_id,
  coalesce(sum(l.revenue_amount) FILTER (WHERE l.revenue_date >= d.signup_date - 90 AND l.revenue_date < d.signup_date), 0) AS b,
  coalesce(sum(l.revenue_amount) FILTER (WHERE l.revenue_date >= d.signup_date AND l.revenue_date <= d.signup_date + 89), 0) AS a
  FROM d LEFT JOIN lines l ON l.erp_account_number = d.erp_account_number GROUP BY 1)
SELECT d.pro_business_id, d.erp_account_number, d.signup_date, CAST(s.b AS DECIMAL(28,2)) AS revenue_before,
  CAST(s.a AS DECIMAL(28,2)) AS revenue_after,
  {ratio('(s.a - s.b) * 100', 's.b * 100', 100, 1)} AS growth_pct
FROM d JOIN s USING (pro_business_id)"""

DEALER_ADOPTION_ANY_CONTACT_SQL = f"""WITH p AS ({DIM_BUSINESS_PROFILE_SQL}), m AS ({DIM_CONTACT_MERGED_SQL}),
r AS ({DIM_REWARDS_PROGRAM_SQL}), f AS ({FCT_DEALER_EVENTS_SQL}),
c AS (SELECT pro_business_id,
    bool_or(login_status = 'ACTIVE' AND last_login_date >= TIMESTAMP '2026-06-01') AS a,
    bool_or(login_status = 'ACTIVE' AND (last_login_date < TIMESTAMP '2026-06-01' OR last_login_date IS NULL)) AS i,
    bool_or(login_status = 'PENDING') AS pe
  FROM m WHERE pro_business_id IS NOT NULL GROUP BY 1)
SELECT count(*) FILTER (WHERE c.a) AS active_dealers_30d, count(*) FILTER (WHERE c.i) AS inactive_dealers,
  count(*) FILTER (WHERE c.pe) AS dealers_not_setup,
  count(*) FILTER (WHERE p.business_status = 'ACTIVE' AND r.program_status = 'ACTIVE') AS enrolled_dealers,
  (SELECT count(*) FROM f WHERE is_created_event = 1) AS new_dealers_created, count(*) AS total_dealers
FROM p LEFT JOIN c ON c.pro_business_id = p.pro_business_id LEFT JOIN r ON r.pro_business_id = p.pro_business_id"""

USER_ADOPTION_EXTENDED_SQL = f"""WITH m AS ({DIM_CONTACT_MERGED_SQL}), e AS ({STG_CONTACT_EVENTS_SQL}),
dim AS (SELECT count(*) FILTER (WHERE login_status = 'ACTIVE') AS total_active_users,
  count(*) FILTER (WHERE login_status = 'ACTIVE' AND (last_login_date < TIMESTAMP '2026-06-01' OR last_login_date IS NULL)) AS inactive_users
  FROM m),
per AS (SELECT pro_contact_id, min(event_ts) FILTER (WHERE action = 'created') AS c_at,
  min(event_ts) FILTER (WHERE action = 'login-created') AS l_at, bool_or(action = 'created') AS is_c,
  bool_or(action = 'login-created') AS is_l FROM e GROUP BY 1),
ev AS (SELECT count(*) FILTER (WHERE is_c) AS created, count(*) FILTER (WHERE is_l) AS login_created,
  count(*) FILTER (WHERE is_c AND is_l) AS both_, avg({boundary('minute', 'c_at', 'l_at')})::DOUBLE AS avg_minutes_to_login,
  max({boundary('minute', 'c_at', 'l_at')}) AS max_minutes_to_login FROM per),
pd AS (SELECT avg(n)::DOUBLE AS avg_active_users_per_dealer FROM (SELECT pro_business_id, count(*) AS n FROM m
  WHERE login_status = 'ACTIVE' AND pro_business_id IS NOT NULL GROUP BY 1))
SELECT total_active_users, inactive_users, created, login_created, created - both_ AS users_never_setup,
  {ratio('both_', 'created', 100, 1)} AS first_login_rate_pct, avg_minutes_to_login, max_minutes_to_login,
  avg_active_users_per_dealer
FROM dim, ev, pd"""

DEALER_HEALTH_SCORECARD_SQL = f"""WITH p AS ({DIM_BUSINESS_PROFILE_SQL}), b AS ({STG_BUSINESSES_SQL}), m AS ({DIM_CONTACT_MERGED_SQL}),
d AS ({STG_DISTRIBUTORS_SQL}), o AS ({STG_PROGRAM_OPTINS_SQL}), s AS ({STG_SUBSCRIPTIONS_SQL}),
da AS (SELECT pro_business_id, count(*) AS n FROM d WHERE distributor_account_status = 'ACTIVE' GROUP BY 1),
oa AS (SELECT pro_business_id, count(*) AS n FROM o WHERE program_status = 'ACTIVE' GROUP BY 1),
sa AS (SELECT pro_business_id, count(*) AS n FROM s WHERE subscription_status = 'ACTIVE' GROUP BY 1)
SELECT p.pro_business_id, b.business_name, m.pro_contact_id, m.contact_type, m.login_status,
  CASE WHEN m.login_status = 'ACTIVE' AND m.last_login_date >= TIMESTAMP '2026-06-01' THEN 'HEALTHY'
       WHEN m.login_status = 'ACTIVE' THEN 'AT_RISK' WHEN m.login_status = 'PENDING' THEN 'NOT_ONBOARDED'
       ELSE 'UNKNOWN' END AS health,
  coalesce(da.n, 0) AS active_distributors, coalesce(oa.n, 0) AS active_programs, coalesce(sa.n, 0) AS active_subscriptions
FROM p LEFT JOIN b ON b.pro_business_id = p.pro_business_id LEFT JOIN da ON da.pro_business_id = p.pro_business_id
LEFT JOIN oa ON oa.pro_business_id = p.pro_business_id LEFT JOIN sa ON sa.pro_business_id = p.pro_business_id
LEFT JOIN m ON m.pro_business_id = p.pro_business_id"""

ACTIVITY_WINDOWS_SQL = f"""WITH {BUSINESS_STATE_CTE}, m AS ({DIM_CONTACT_MERGED_SQL}),
w AS (SELECT unnest([30, 90, 365]) AS window_days)
SELECT 'DEALER' AS entity, primary_business_type AS segment, w.window_days::INTEGER AS window_days,
  count(*) FILTER (WHERE login_status = 'ACTIVE'
    AND primary_contact_last_login >= TIMESTAMP '2026-07-01 00:00:00' - to_days(w.window_days)) AS active,
  count(*) AS total
FROM business_state, w GROUP BY ALL
UNION ALL
SELECT 'USER', contact_type, w.window_days::INTEGER,
  count(*) FILTER (WHERE login_status = 'ACTIVE' AND last_login_date >= TIMESTAMP '2026-07-01 00:00:00' - to_days(w.window_days)),
  count(*)
FROM m, w GROUP BY ALL"""

DISTRIBUTOR_NETWORK_SQL = f"""WITH p AS ({DIM_BUSINESS_PROFILE_SQL}), d AS ({STG_DISTRIBUTORS_SQL}),
a AS (SELECT avg(total_distributor_count)::DOUBLE AS avg_links,
  count(*) FILTER (WHERE total_distributor_count = 0) AS zero_dealers,
  count(*) FILTER (WHERE total_distributor_count = 1) AS single_dealers,
  count(*) FILTER (WHERE total_distributor_count >= 2) AS multi_dealers FROM p),
bd AS (SELECT distributor_name, count(DISTINCT pro_business_id) AS dealers, count(*) AS links,
  count(*) FILTER (WHERE distributor_account_status = 'ACTIVE') AS active_links FROM d GROUP BY 1),
top AS (SELECT sum(links) AS top_links FROM (SELECT * FROM bd ORDER BY dealers DESC, distributor_name ASC NULLS LAST LIMIT 5)),
tot AS (SELECT sum(links) AS all_links, sum(active_links) AS active_links FROM bd)
SELECT avg_links, zero_dealers, single_dealers, multi_dealers,
  {ratio('coalesce(top_links, 0)', 'all_links', 100, 1)} AS top5_share_pct,
  {ratio('active_links', 'all_links', 100, 1)} AS active_link_share_pct
FROM a, top, tot"""

CAMPAIGN_ATTRIBUTION_SQL = f"""WITH f AS ({FCT_DEALER_EVENTS_SQL}), fu AS ({FCT_LEAD_FUNNEL_SQL}), p AS ({DIM_BUSINESS_PROFILE_SQL}),
first AS (SELECT pro_business_id, utm_source FROM f WHERE is_created_event = 1 AND pro_business_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST) = 1),
ap AS (SELECT DISTINCT pro_business_id FROM fu WHERE funnel_stage = 'BUSINESS_APPROVED' AND pro_business_id IS NOT NULL),
en AS (SELECT pro_business_id FROM p WHERE business_status = 'ACTIVE' AND rewards_program_status = 'ACTIVE'),
agg AS (SELECT first.utm_source, count(*) AS registrations, count(ap.pro_business_id) AS approvals,
  count(en.pro_business_id) AS enrolled
  FROM first LEFT JOIN ap ON ap.pro_business_id = first.pro_business_id
  LEFT JOIN en ON en.pro_business_id = first.pro_business_id GROUP BY 1)
SELECT utm_source, registrations, approvals, enrolled, {ratio('approvals', 'registrations', 100, 1)} AS approval_pct,
  {ratio('enrolled', 'registrations', 100, 1)} AS enrolment_pct
FROM agg"""

REVENUE_OF_ACTIVE_DEALERS_SQL = f"""WITH {BUSINESS_STATE_CTE}, p AS ({DIM_BUSINESS_PROFILE_SQL}),
lines AS (SELECT DISTINCT line_id, erp_account_number, revenue_date, revenue_amount FROM revenue_lines),
per AS (SELECT erp_account_number, sum(revenue_amount) AS amount FROM lines
  WHERE revenue_date >= DATE '2026-07-01' - 365 AND revenue_date < DATE '2026-07-01' AND revenue_amount IS NOT NULL GROUP BY 1),
d AS (SELECT b.pro_business_id, b.erp_account_number, b.key_account_type_name FROM business_state b
  JOIN p ON p.pro_business_id = b.pro_business_id WHERE p.health_status = 'HEALTHY' AND b.erp_account_number IS NOT NULL),
j AS (SELECT d.*, per.amount FROM d LEFT JOIN per ON per.erp_account_number = d.erp_account_number),
t AS (SELECT count(*) AS active_dealers, count(amount) AS active_dealers_with_revenue,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS active_revenue,
  coalesce(sum(amount) FILTER (WHERE key_account_type_name IS NOT NULL), 0) AS ka FROM j)
SELECT active_dealers, active_dealers_with_revenue, active_revenue,
  CASE WHEN active_dealers > 0 THEN CAST(active_revenue AS DOUBLE) / active_dealers END AS revenue_per_active_dealer,
  {ratio('ka * 100', 'active_revenue * 100', 100, 1)} AS key_account_share_pct
FROM t"""

EXPORT_APPROVED_ACCOUNTS_SQL = f"""WITH {EVENTS_CTE},
cand AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, c, loaded_at FROM events
  WHERE ends_with(detail_type, '.pro-business-master.approved.v1') AND {jd('proBusinessId')} IS NOT NULL
    AND loaded_at > TIMESTAMP '2026-06-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY {STATE_ORDER}) = 1
),
names AS (
  SELECT pro_business_id, string_agg(DISTINCT n, ', ' ORDER BY n) AS distributor_names
  FROM (SELECT pro_business_id, json_extract_string(c, '$.detail.data.distributors[' || pos || '].distributorName') AS n
        FROM cand, (SELECT unnest(range(coalesce({jarray_size('detail.data.distributors')}, 0))) AS pos))
  WHERE n IS NOT NULL GROUP BY 1
)
SELECT cand.pro_business_id, {jd('businessName')} AS business_name, {jd('primaryBusinessEmail')} AS primary_business_email,
  {jd('primaryBillingLocation.address.streetLine1')} AS billing_street, {jd('primaryBillingLocation.address.city')} AS billing_city,
  {jd('primaryBillingLocation.address.state')} AS billing_state, {jd('primaryBillingLocation.address.zip')} AS billing_zip,
  {jd('primaryBillingLocation.address.country')} AS billing_country,
  {jd('primaryContact.firstName')} AS contact_first_name, {jd('primaryContact.lastName')} AS contact_last_name,
  {jd('primaryContact.email')} AS contact_email,
  CASE WHEN json_type(c, '$.detail.data.distributors') = 'ARRAY' THEN coalesce(names.distributor_names, '') END AS distributor_names,
  CAST(loaded_at AS DATE) AS export_date
FROM cand LEFT JOIN names ON names.pro_business_id = cand.pro_business_id
WHERE {jd('primaryBillingLocation.address.city')} IS NOT NULL AND {jd('primaryContact.email')} IS NOT NULL"""

CHECK_MASTER_RULES_SQL = f"""WITH {EVENTS_CTE}, {LATEST_BUSINESS_DOC_CTE},
b AS (SELECT pro_business_id, {jd('primaryBusinessPhoneNumber')} AS phone,
  {jd('primaryBillingLocation.proLocationId')} AS billing_id, {jd('primaryContact.proContactId')} AS contact_id,
  {jd('keyAccountTypeRole')} AS role, {jd('keyAccountTypeName')} AS grp FROM latest_doc),
prim AS (SELECT DISTINCT grp FROM b WHERE role = 'PRIMARY')
SELECT pro_business_id, 'BAD_ID' AS rule, pro_business_id AS value FROM b
  WHERE NOT regexp_full_match(pro_business_id, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')
UNION ALL SELECT pro_business_id, 'BAD_PHONE', phone FROM b
  WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\\+[1-9][0-9]{{7,14}}')
UNION ALL SELECT pro_business_id, 'NO_BILLING', NULL FROM b WHERE billing_id IS NULL
UNION ALL SELECT pro_business_id, 'NO_PRIMARY_CONTACT', NULL FROM b WHERE contact_id IS NULL
UNION ALL SELECT pro_business_id, 'ORPHAN_AFFILIATE', grp FROM b
  WHERE role = 'AFFILIATE' AND (grp IS NULL OR grp NOT IN (SELECT grp FROM prim WHERE grp IS NOT NULL))"""

OPTIN_TIME_TO_ACTIVE_SQL = f"""WITH {DEDUPED_CTE},
el AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_ts, kafka_offset, pos,
    json_extract_string(c, '$.detail.data.programOptIns[' || pos || '].programName') AS program_name,
    {_event_time("json_extract_string(c, '$.detail.data.programOptIns[' || pos || '].programOptInDate')")} AS opt_in,
    json_extract_string(c, '$.detail.data.programOptIns[' || pos || '].programStatus') AS status
  FROM deduped, (SELECT unnest(range(coalesce({jarray_size('detail.data.programOptIns')}, 0))) AS pos)
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL AND event_ts IS NOT NULL
),
per AS (SELECT pro_business_id, program_name,
  arg_min(opt_in, (event_ts, coalesce(kafka_offset, -1), pos)) FILTER (WHERE opt_in IS NOT NULL) AS opt_in_at,
  min(event_ts) FILTER (WHERE status = 'ACTIVE') AS first_active_at FROM el GROUP BY ALL)
SELECT pro_business_id, program_name, opt_in_at, first_active_at,
  {boundary('hour', 'opt_in_at', 'first_active_at')} AS hours_to_active
FROM per WHERE opt_in_at IS NOT NULL AND first_active_at IS NOT NULL"""

ATTRIBUTE_HISTORY_SQL = f"""WITH {DEDUPED_CTE},
rows_ AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_ts, kafka_offset, event_id, 'business_status' AS attribute,
    {jd('status')} AS value FROM deduped
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT {jd('proBusinessId')}, event_ts, kafka_offset, event_id, 'login_status', {jd('loginStatus')} FROM deduped
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL AND event_ts IS NOT NULL
),
last_at AS (SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY pro_business_id, attribute, event_ts
  ORDER BY kafka_offset DESC NULLS LAST, event_id DESC NULLS LAST) = 1),
marked AS (SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS n FROM last_at
  WINDOW w AS (PARTITION BY pro_business_id, attribute ORDER BY event_ts, kafka_offset NULLS FIRST, event_id)),
starts AS (SELECT * FROM marked WHERE n = 1 OR value IS DISTINCT FROM prev)
SELECT pro_business_id, attribute, event_ts AS valid_from,
  lead(event_ts) OVER (PARTITION BY pro_business_id, attribute ORDER BY event_ts, kafka_offset NULLS FIRST, event_id) AS valid_to,
  value
FROM starts"""

CHILD_STATUS_CHANGES_SQL = f"""WITH {DEDUPED_CTE},
el AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_id, event_ts, kafka_offset, pos,
    json_extract_string(c, '$.detail.data.distributors[' || pos || '].distributorName') AS distributor_name,
    json_extract_string(c, '$.detail.data.distributors[' || pos || '].distributorAccountNumber') AS distributor_account_number,
    json_extract_string(c, '$.detail.data.distributors[' || pos || '].distributorAccountStatus') AS status
  FROM deduped, (SELECT unnest(range(coalesce({jarray_size('detail.data.distributors')}, 0))) AS pos)
  WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL AND event_ts IS NOT NULL
),
per AS (SELECT pro_business_id, distributor_name, distributor_account_number, event_id, event_ts, kafka_offset,
  arg_max(status, pos) AS new_status FROM el GROUP BY ALL),
w AS (SELECT *, lag(new_status) OVER x AS previous_status, row_number() OVER x AS n FROM per
  WINDOW x AS (PARTITION BY pro_business_id, distributor_name, distributor_account_number
               ORDER BY event_ts, kafka_offset NULLS FIRST, event_id))
SELECT pro_business_id, distributor_name, distributor_account_number, event_id, event_ts, previous_status, new_status
FROM w WHERE n > 1 AND new_status IS DISTINCT FROM previous_status"""

CDC_QUARANTINE_SQL = f"""WITH {EVENTS_CTE}
SELECT record_metadata, record_content, event_time, _loaded_at, _file_name,
  CASE WHEN NOT metadata_ok THEN 'METADATA_NOT_JSON_OBJECT' ELSE 'CONTENT_NOT_JSON_OBJECT' END AS reason
FROM landed WHERE NOT is_header AND NOT (metadata_ok AND content_ok)"""

LOAD_CRM_LEADS_SQL = f"""WITH clean AS (SELECT DISTINCT {', '.join(_null_tokens(c) for c in [
    'lead_id', 'business_id', 'account_number', 'company_name', 'lead_status', 'primary_business_type',
    'secondary_business_type', 'email', 'first_name', 'last_name', 'distributor_1', 'distributor_2', 'distributor_3',
    'distributor_4', 'distributor_5', 'key_account_group', 'key_account_role', 'ship_street', 'ship_city', 'ship_state',
    'ship_zip', 'ship_country', 'created_by_name', 'created_by_email', 'modified_by_name', 'modified_by_email',
    'created_on', 'modified_on'])} FROM crm_leads),
typed AS (SELECT lead_id, business_id, account_number AS erp_account_number, company_name, lead_status,
  primary_business_type, email, first_name, last_name,
  list_filter([distributor_1, distributor_2, distributor_3, distributor_4, distributor_5], lambda x: x IS NOT NULL) AS distributor_names,
  key_account_group, key_account_role, ship_city, ship_state, ship_zip,
  {{created}} AS created_on, {{modified}} AS modified_on FROM clean)
SELECT *, max(modified_on) OVER (PARTITION BY lead_id) IS NULL
  OR coalesce(modified_on = max(modified_on) OVER (PARTITION BY lead_id), false) AS is_latest
FROM typed"""


def _crm_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%gZ') "
            f"WHEN regexp_full_match({col}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END")


LOAD_CRM_LEADS_SQL = LOAD_CRM_LEADS_SQL.replace("{created}", _crm_time("created_on")).replace(
    "{modified}", _crm_time("modified_on"))

RECONCILIATION_HEALTH_SQL = f"""WITH r AS ({STG_RECONCILIATION_SQL}),
k AS (SELECT * FROM r WHERE run_id IS NOT NULL),
first AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST) = 1),
dl AS (SELECT run_id, count(*) AS deliveries FROM k GROUP BY 1),
runs AS (SELECT f.*, dl.deliveries,
  lag((dq_structural_version, gatekeeper_policy_version, mastering_rules_version)) OVER w AS prev,
  row_number() OVER w AS n
  FROM first f JOIN dl USING (run_id)
  WINDOW w AS (PARTITION BY entity ORDER BY event_ts ASC NULLS LAST, run_id))
SELECT CAST(event_ts AS DATE) AS event_date, entity, sum(deliveries)::BIGINT AS deliveries, count(*) AS runs,
  count(*) FILTER (WHERE n > 1 AND (dq_structural_version, gatekeeper_policy_version, mastering_rules_version) IS DISTINCT FROM prev) AS config_changes
FROM runs GROUP BY ALL"""

DIM_DATE_SQL = f"""WITH {EVENTS_CTE},
b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM events),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date_key FROM b WHERE lo IS NOT NULL)
SELECT date_key, CAST(dayofweek(date_key) AS INTEGER) AS day_of_week, strftime(date_key, '%a') AS day_name,
  CAST(dayofmonth(date_key) AS INTEGER) AS day_of_month, CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
  CAST(month(date_key) AS INTEGER) AS month, strftime(date_key, '%b') AS month_name,
  CAST(quarter(date_key) AS INTEGER) AS quarter, CAST(year(date_key) AS INTEGER) AS year,
  dayofweek(date_key) IN (0, 6) AS is_weekend
FROM d"""

DIM_BUSINESS_THIN_SQL = f"""WITH {BUSINESS_STATE_CTE}, {LATEST_BUSINESS_DOC_CTE}
SELECT b.pro_business_id, business_name, business_status, login_status, registration_source, primary_business_type,
  customer_class, sales_channel, erp_account_number, crm_lead_id, is_primary_key_account, key_account_type_name,
  {jd('keyAccountTypeRole')} AS key_account_type_role, billing_state, sales_rep_name, sales_rep_email, utm_source,
  {jd('channel')} AS feed_channel, {jd('website')} AS website, created_at, updated_at
FROM business_state b JOIN latest_doc l ON l.pro_business_id = b.pro_business_id"""

DIM_BUSINESS_RECORD_SQL = f"""WITH {BUSINESS_STATE_CTE}, {LATEST_BUSINESS_DOC_CTE}, profile AS ({DIM_BUSINESS_PROFILE_SQL})
SELECT p.*, b.* EXCLUDE (pro_business_id, business_status, login_status, primary_contact_last_login, rewards_program_status,
    event_id, detail_type, event_ts, kafka_offset, kafka_partition, failure_reason, distributor_count, program_opt_in_count,
    subscription_count, secondary_type_count),
  {jd('channel')} AS feed_channel, {jd('website')} AS website, {jd('keyAccountTypeRole')} AS key_account_type_role,
  {jd('primaryBusinessPhoneNumber')} AS primary_business_phone, {jd('primaryBusinessEmail')} AS primary_business_email,
  {jd('businessSegment')} AS business_segment, {jd('doingBusinessAs')} AS doing_business_as,
  {jd('customerType')} AS customer_type, {jd('webAccountId')} AS web_account_id,
  {jbool('isMarComConsent')} AS marketing_consent, {jbool('isProLoginAllowed')} AS login_allowed,
  {jbool('termsAccepted')} AS terms_accepted, {jbool('eStatementEnabled')} AS e_statement_enabled,
  {jbool('tseViolator')} AS trade_terms_violated, {jbool('rewardsAccount.enableAutoPremium')} AS rewards_auto_premium,
  {jd('rewardsAccount.programLevel')} AS rewards_program_level, {jd('rewardsAccount.achieverLevel')} AS rewards_achiever_level,
  {jd('rewardsAccount.rebatePayType')} AS rewards_rebate_pay_type, {jd('rewardsAccount.region')} AS rewards_region,
  {jd('primaryContact.contactType')} AS contact_type, {jd('primaryContact.email')} AS contact_email,
  {jd('primaryContact.authSubId')} AS contact_auth_id, {jd('primaryContact.firstName')} AS contact_first_name,
  {jd('primaryContact.lastName')} AS contact_last_name, {jd('primaryBillingLocation.proLocationId')} AS billing_location_id,
  {jd('primaryBillingLocation.address.city')} AS billing_city, {jd('primaryBillingLocation.address.zip')} AS billing_zip,
  {jd('primaryBillingLocation.address.country')} AS billing_country,
  {jd('primaryShippingLocation.proLocationId')} AS shipping_location_id,
  {jd('primaryShippingLocation.address.streetLine1')} AS shipping_street_1,
  {jd('primaryShippingLocation.address.streetLine2')} AS shipping_street_2,
  {jd('primaryShippingLocation.address.city')} AS shipping_city, {jd('primaryShippingLocation.address.state')} AS shipping_state,
  {jd('primaryShippingLocation.address.zip')} AS shipping_zip, {jd('primaryShippingLocation.address.country')} AS shipping_country,
  {jd('utm.utm_medium')} AS utm_medium, {jd('utm.utm_campaign')} AS utm_campaign
FROM profile p JOIN business_state b ON b.pro_business_id = p.pro_business_id
JOIN latest_doc l ON l.pro_business_id = p.pro_business_id"""

DIM_CONTACT_THIN_SQL = f"""WITH {CONTACT_STATE_CTE}, {BRIDGE_CTE}
SELECT c.pro_contact_id, coalesce(c.pro_business_id, b.pro_business_id) AS pro_business_id, contact_type, first_name,
  last_name, email, phone_number, login_status, contact_status, created_at, updated_at
FROM contact_state c LEFT JOIN bridge b ON c.pro_contact_id = b.pro_contact_id"""


def _unique(model: str, table: str, col: str) -> str:
    return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'unique' AS test, CAST({col} AS VARCHAR) AS value, "
            f"count(*) AS failures FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1")


def _not_null(model: str, table: str, col: str) -> str:
    return (f"SELECT '{model}', '{col}', 'not_null', NULL, count(*) FROM {table} WHERE {col} IS NULL "
            f"HAVING count(*) > 0")


def _accepted(model: str, table: str, col: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT '{model}', '{col}', 'accepted_values', CAST({col} AS VARCHAR), count(*) FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN ({listed}) GROUP BY {col}")


COLUMN_TESTS_SQL = "WITH " + ", ".join([
    f"cb AS ({STG_CONTACTS_BASIC_SQL})", f"bb AS ({STG_BUSINESSES_BASIC_SQL})", f"dd AS ({DIM_DATE_SQL})",
    f"dl AS ({DIM_DEALER_SQL})", f"du AS ({DIM_USER_SQL})", f"md AS ({MART_DEALER_ADOPTION_SQL})",
    f"mu AS ({MART_USER_ADOPTION_SQL})"]) + "\n" + "\nUNION ALL\n".join([
    _unique("stg_contacts_basic", "cb", "pro_contact_id"), _not_null("stg_contacts_basic", "cb", "pro_contact_id"),
    _accepted("stg_contacts_basic", "cb", "contact_type", ["OWNER", "CO-OWNER", "TECHNICIAN", "CSC", "OFFICE ADMIN", "OTHER"]),
    _accepted("stg_contacts_basic", "cb", "login_status", ["ACTIVE", "PENDING"]),
    _unique("stg_businesses_basic", "bb", "pro_business_id"), _not_null("stg_businesses_basic", "bb", "pro_business_id"),
    _accepted("stg_businesses_basic", "bb", "business_status", ["ACTIVE", "LEAD"]),
    _unique("dim_date", "dd", "date_key"), _not_null("dim_date", "dd", "date_key"),
    _unique("dim_dealer", "dl", "dealer_key"), _not_null("dim_dealer", "dl", "dealer_key"),
    _unique("dim_dealer", "dl", "dealer_id"), _not_null("dim_dealer", "dl", "dealer_id"),
    _accepted("dim_dealer", "dl", "dealer_status", ["ACTIVE", "LEAD"]),
    _unique("dim_user", "du", "user_key"), _not_null("dim_user", "du", "user_key"),
    _unique("dim_user", "du", "user_id"), _not_null("dim_user", "du", "user_id"), _not_null("dim_user", "du", "role"),
    _not_null("mart_dealer_adoption", "md", "total_dealers"), _not_null("mart_user_adoption", "mu", "total_users"),
])

KPI_SCORECARD_SQL = f"""WITH d AS ({MART_DEALER_ADOPTION_SQL}), u AS ({MART_USER_ADOPTION_SQL}),
c AS ({METRIC_DEALER_CONVERSION_SQL}), l AS ({MART_LEAD_PERFORMANCE_SQL}), e AS ({USER_ADOPTION_EXTENDED_SQL}),
s AS ({STICKINESS_SQL}), t AS ({LOAD_KPI_TARGETS_SQL}),
a AS (
  SELECT 'active_dealer_rate' AS kpi_name, active_dealer_rate AS actual FROM d
  UNION ALL SELECT 'first_login_rate', first_login_rate FROM u
  UNION ALL SELECT 'lead_rejection_rate', rejection_rate_pct / 100 FROM c
  UNION ALL SELECT 'lead_approval_hours', avg_seconds_to_approve / 3600 FROM c
  UNION ALL SELECT 'rewards_activation_hours', avg_hours_to_rewards_activation FROM l
  UNION ALL SELECT 'active_users_per_dealer', avg_active_users_per_dealer FROM e
  UNION ALL SELECT 'dealer_stickiness', dealer_stickiness FROM s
  UNION ALL SELECT 'technician_stickiness', technician_stickiness FROM s
  UNION ALL SELECT 'new_dealer_yoy_growth', NULL UNION ALL SELECT 'total_active_users_growth', NULL)
SELECT t.kpi_name, a.actual::DOUBLE AS actual, t.target_value, round(a.actual - t.target_value, 4) AS variance,
  CASE WHEN a.actual IS NULL THEN 'PENDING'
       WHEN coalesce(t.higher_is_better, true) AND a.actual >= t.target_value THEN 'GREEN'
       WHEN NOT coalesce(t.higher_is_better, true) AND a.actual <= t.target_value THEN 'GREEN'
       ELSE 'RED' END AS rag_status
FROM t LEFT JOIN a ON a.kpi_name = t.kpi_name"""

_WHITE = "' \t\n\r\x0b\x0c'"

# The newest event of each business with its whole content.
_BUSINESS_DOCS_CTE = f"""docs AS (
  SELECT {jd('proBusinessId')} AS pro_business_id, event_ts, kafka_offset, kafka_partition, event_id, c,
    nullif(lower(trim({jd('primaryBusinessEmail')}, {_WHITE})), '') AS email
  FROM events WHERE contains(detail_type, 'pro-business-master') AND {jd('proBusinessId')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pro_business_id ORDER BY {STATE_ORDER}) = 1)"""

LEAD_LIFECYCLE_SQL = f"""WITH {BUSINESS_STATE_CTE}, {REWARDS_CTE}, {_BUSINESS_DOCS_CTE}, crm AS ({LOAD_CRM_LEADS_SQL}),
leads AS (SELECT *, nullif(lower(trim(primary_email, {_WHITE})), '') AS email FROM ({STG_LEADS_SQL})),
keyed AS (SELECT *, CASE WHEN crm_lead_id IS NULL THEN email END AS lead_email FROM leads WHERE coalesce(crm_lead_id, email) IS NOT NULL),
per AS (SELECT crm_lead_id, lead_email, min(submission_time) AS submitted_at, min(event_ts) AS decided_at,
  bool_or(is_approved) AS approved FROM keyed GROUP BY ALL),
found AS (
  SELECT crm_lead_id, lead_email, 1 AS step, pro_business_id AS id FROM keyed WHERE pro_business_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY crm_lead_id, lead_email ORDER BY event_ts DESC NULLS LAST) = 1
  UNION ALL SELECT k.crm_lead_id, lead_email, 2, b.pro_business_id FROM keyed k JOIN business_state b ON b.crm_lead_id = k.crm_lead_id
  UNION ALL SELECT crm_lead_id, lead_email, 3, business_id FROM keyed JOIN crm ON lead_id = crm_lead_id WHERE is_latest AND business_id IS NOT NULL
  UNION ALL SELECT crm_lead_id, lead_email, 4, d.pro_business_id FROM keyed k JOIN docs d ON d.email = k.email),
ids AS (SELECT crm_lead_id, lead_email, arg_min(id, (step, id)) AS pro_business_id FROM found GROUP BY ALL)
SELECT per.crm_lead_id, per.lead_email, ids.pro_business_id, submitted_at, decided_at,
  CASE WHEN approved THEN 'APPROVED' ELSE 'REJECTED' END AS decision, r.program_signup_date AS activated_at,
  (SELECT min(login_time) FROM login_events WHERE user_id = b.primary_contact_id AND login_time >= submitted_at) AS first_login_at
FROM per LEFT JOIN ids ON ids.crm_lead_id IS NOT DISTINCT FROM per.crm_lead_id AND ids.lead_email IS NOT DISTINCT FROM per.lead_email
LEFT JOIN rewards r ON r.pro_business_id = ids.pro_business_id LEFT JOIN business_state b ON b.pro_business_id = ids.pro_business_id"""

TOP_DEALER_CITIES_SQL = f"""WITH {EVENTS_CTE}, {_BUSINESS_DOCS_CTE},
places AS (SELECT upper(trim({jd('primaryBillingLocation.address.state')}, {_WHITE})) AS state,
  upper(trim({jd('primaryBillingLocation.address.city')}, {_WHITE})) AS city FROM docs),
counted AS (SELECT min(s.state_code) AS state_code, city, count(DISTINCT p.rowid) AS dealers
  FROM (SELECT row_number() OVER () AS rowid, * FROM places) p
  LEFT JOIN state_codes s ON state IN (upper(trim(s.state_code)), upper(trim(s.state_name))) WHERE city <> '' GROUP BY s.state_code, city)
SELECT state_code, city, CAST(row_number() OVER (PARTITION BY state_code ORDER BY dealers DESC, city) AS INTEGER) AS city_rank, dealers
FROM counted QUALIFY city_rank <= 10"""

LOGIN_RETENTION_SQL = f"""WITH contacts AS ({DIM_CONTACT_MERGED_SQL}),
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', login_time) AS DATE) AS month FROM login_events),
users AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY 1),
typed AS (SELECT u.*, c.contact_type FROM users u LEFT JOIN contacts c ON c.pro_contact_id = u.user_id),
grid AS (SELECT cohort_month, contact_type, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM months)) + 1)) AS INTEGER)
  AS months_later, users FROM (SELECT cohort_month, contact_type, count(*) AS users FROM typed GROUP BY ALL)),
active AS (SELECT g.*, (SELECT count(*) FROM typed t JOIN months m ON m.user_id = t.user_id WHERE t.cohort_month = g.cohort_month
  AND t.contact_type IS NOT DISTINCT FROM g.contact_type AND datediff('month', t.cohort_month, m.month) = g.months_later) AS active_users FROM grid g)
SELECT *, {ratio('active_users', 'users', 100, 1)} AS retention_pct FROM active"""

MISSING_OFFSETS_SQL = f"""WITH rows AS (
  SELECT {j('topic', 'record_metadata')} AS kafka_topic, TRY_CAST({j('partition', 'record_metadata')} AS BIGINT) AS kafka_partition,
    TRY_CAST({j('offset', 'record_metadata')} AS BIGINT) AS o, _loaded_at
  FROM (SELECT * FROM cdc_log WHERE CASE WHEN json_valid(record_metadata) THEN json_type(record_metadata) = 'OBJECT' ELSE false END)),
offsets AS (SELECT kafka_topic, kafka_partition, o, min(_loaded_at) AS since FROM rows WHERE o IS NOT NULL GROUP BY ALL),
following AS (SELECT *, lead(o) OVER w AS next_o, lead(since) OVER w AS next_since FROM offsets WINDOW w AS (PARTITION BY kafka_topic, kafka_partition ORDER BY o))
SELECT kafka_topic, kafka_partition, o + 1 AS first_missing, next_o - 1 AS last_missing, next_o - o - 1 AS missing, since AS loaded_before,
  next_since AS loaded_after, (SELECT count(*) FROM rows r WHERE r.o IS NULL AND r.kafka_topic = f.kafka_topic AND r.kafka_partition = f.kafka_partition)
  AS rows_without_offset
FROM following f WHERE next_o > o + 1 AND kafka_topic IS NOT NULL AND kafka_partition IS NOT NULL"""

DEALER_MAILING_LIST_SQL = f"""WITH {EVENTS_CTE}, {_BUSINESS_DOCS_CTE},
asked AS (SELECT *, {jbool('isMarComConsent')} AS agreed FROM docs WHERE email IS NOT NULL),
listed AS (SELECT email, count(*) AS businesses FROM asked GROUP BY 1 HAVING bool_or(agreed) AND coalesce(bool_and(agreed), false))
SELECT email, businesses, pro_business_id, {jd('businessName')} AS business_name, {jd('status')} AS business_status,
  {jd('primaryBusinessType')} AS primary_business_type, {jd('businessSegment')} AS business_segment,
  {jd('primaryContact.firstName')} AS contact_first_name, {jd('primaryContact.lastName')} AS contact_last_name,
  {jd('primaryShippingLocation.address.streetLine1')} AS shipping_street_1, {jd('primaryShippingLocation.address.streetLine2')} AS shipping_street_2,
  {jd('primaryShippingLocation.address.city')} AS shipping_city, {jd('primaryShippingLocation.address.state')} AS shipping_state,
  {jd('primaryShippingLocation.address.zip')} AS shipping_zip, {jd('primaryShippingLocation.address.country')} AS shipping_country
FROM asked JOIN listed USING (email) WHERE agreed QUALIFY row_number() OVER (PARTITION BY email ORDER BY {STATE_ORDER}) = 1"""

ACCOUNT_ONBOARDING_STATUS_SQL = f"""WITH {BUSINESS_STATE_CTE}, answers AS ({APPLY_ACCOUNT_RESPONSES_SQL}),
approved AS (SELECT {jd('proBusinessId')} AS id, min(event_ts) AS approved_at, true AS yes FROM events
  WHERE suffix(detail_type, '.pro-business-master.approved.v1') AND {jd('proBusinessId')} IS NOT NULL GROUP BY 1),
both_sides AS (SELECT coalesce(id, pro_business_id) AS of, * FROM approved FULL JOIN answers ON id = pro_business_id),
created AS (SELECT *, (SELECT min(received_at) FROM account_responses r WHERE r.pro_business_id = of AND outcome = 'SUCCESS') AS account_created_at FROM both_sides)
SELECT of AS pro_business_id, approved_at, CASE WHEN yes IS NULL THEN 'NOT_APPROVED' WHEN state IS NULL THEN 'WAITING' WHEN state <> 'CREATED' THEN state
    WHEN a.erp_account_number = b.erp_account_number IS NOT TRUE THEN 'NOT_RECORDED'
    WHEN b.rewards_program_status = 'ACTIVE' IS NOT TRUE THEN 'NOT_ACTIVATED' ELSE 'DONE' END AS stage,
  coalesce(attempts, 0) AS attempts, a.erp_account_number, error_code, account_created_at,
  {boundary('hour', 'approved_at', "coalesce(account_created_at, TIMESTAMP '2026-07-01')")} AS hours_to_account
FROM created a LEFT JOIN business_state b ON b.pro_business_id = a.of"""


def _cut(sql: str, cut: str) -> str:
    """The same SQL over the rows loaded before ``cut`` only."""
    return sql.replace("FROM cdc_log", f"FROM (SELECT * FROM cdc_log WHERE _loaded_at < TIMESTAMP '{cut}') cdc_cut")


_SNAPSHOT_0630 = f"""p AS ({_cut(DIM_BUSINESS_PROFILE_SQL, '2026-07-01 00:00:00')}),
dc AS ({_cut(DIM_CONTACT_SQL, '2026-07-01 00:00:00')}),
cc AS (SELECT pro_business_id, count(*) AS contact_count,
  count(*) FILTER (WHERE contact_health_status = 'ACTIVE') AS active_contact_count
  FROM dc WHERE pro_business_id IS NOT NULL GROUP BY 1),
snap AS (SELECT p.*, coalesce(cc.contact_count, 0) AS contact_count,
  coalesce(cc.active_contact_count, 0) AS active_contact_count
  FROM p LEFT JOIN cc ON cc.pro_business_id = p.pro_business_id)"""

OBT_BUSINESS_PROFILE_SQL = f"""WITH {BUSINESS_STATE_CTE}, {_SNAPSHOT_0630}
SELECT b.pro_business_id, b.business_name, b.business_status, b.login_status, b.primary_business_type, b.billing_state,
  b.erp_account_number, s.total_distributor_count, s.active_program_count, s.contact_count, s.active_contact_count,
  s.days_since_last_login, s.health_status
FROM business_state b LEFT JOIN snap s ON s.pro_business_id = b.pro_business_id"""

SNAPSHOT_KPIS_SQL = f"""WITH {_SNAPSHOT_0630}
SELECT DATE '2026-06-30' AS snapshot_date,
  count(*) FILTER (WHERE login_status = 'ACTIVE' AND days_since_last_login <= 30) AS active_dealers,
  count(*) FILTER (WHERE login_status = 'ACTIVE' AND (days_since_last_login > 30 OR days_since_last_login IS NULL)) AS inactive_dealers,
  avg(active_contact_count) FILTER (WHERE active_contact_count > 0)::DOUBLE AS avg_active_contacts
FROM snap"""

# The dealer, contact and funnel facts in one list.
EVENT_LIST_SQL = " UNION ALL ".join(
    f"SELECT '{fact}' AS fact, event_id, detail_type, event_ts, event_date, pro_business_id FROM ({facts})"
    for fact, facts in (("DEALER", FCT_DEALER_EVENTS_SQL), ("CONTACT", FCT_CONTACT_EVENTS_SQL),
                        ("LEAD", FCT_LEAD_FUNNEL_SQL)))
