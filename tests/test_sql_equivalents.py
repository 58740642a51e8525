"""Each dataset with a SQL restatement equals it on the shared tables and on the table
set with nulls, repeats and duplicate keys."""

import os

import pytest

from compare import diff, duckdb_rows
from partnerlake import jobs
from partnerlake.plans import sql_equivalents as sql

CASES = {
    "parse_cdc_log": sql.PARSE_CDC_LOG_SQL,
    "top_dealer_cities": sql.TOP_DEALER_CITIES_SQL,
    "login_retention": sql.LOGIN_RETENTION_SQL,
    "missing_offsets": sql.MISSING_OFFSETS_SQL,
    "dealer_mailing_list": sql.DEALER_MAILING_LIST_SQL,
    "account_onboarding_status": sql.ACCOUNT_ONBOARDING_STATUS_SQL,
    "dedup_events": sql.DEDUP_EVENTS_SQL,
    "stg_businesses": sql.STG_BUSINESSES_SQL,
    "stg_distributors": sql.STG_DISTRIBUTORS_SQL,
    "stg_program_optins": sql.STG_PROGRAM_OPTINS_SQL,
    "stg_subscriptions": sql.STG_SUBSCRIPTIONS_SQL,
    "dim_business_profile": sql.DIM_BUSINESS_PROFILE_SQL,
    "fct_lead_funnel": sql.FCT_LEAD_FUNNEL_SQL,
    "metric_funnel_daily": sql.METRIC_FUNNEL_DAILY_SQL,
    "metric_dealer_conversion": sql.METRIC_DEALER_CONVERSION_SQL,
    "fct_dealer_events": sql.FCT_DEALER_EVENTS_SQL,
    "fct_contact_events": sql.FCT_CONTACT_EVENTS_SQL,
    "metric_contact_onboarding": sql.METRIC_CONTACT_ONBOARDING_SQL,
    "stg_businesses_basic": sql.STG_BUSINESSES_BASIC_SQL,
    "mart_dealer_adoption": sql.MART_DEALER_ADOPTION_SQL,
    "stg_contacts": sql.STG_CONTACTS_SQL,
    "bridge_contact_business": sql.BRIDGE_CONTACT_BUSINESS_SQL,
    "dim_contact": sql.DIM_CONTACT_SQL,
    "metric_user_adoption": sql.METRIC_USER_ADOPTION_SQL,
    "stg_leads": sql.STG_LEADS_SQL,
    "stg_contacts_basic": sql.STG_CONTACTS_BASIC_SQL,
    "dim_dealer": sql.DIM_DEALER_SQL,
    "dim_user": sql.DIM_USER_SQL,
    "mart_user_adoption": sql.MART_USER_ADOPTION_SQL,
    "event_landscape": sql.EVENT_LANDSCAPE_SQL,
    "event_timeline": sql.EVENT_TIMELINE_SQL,
    "array_size_histogram": sql.ARRAY_SIZE_HISTOGRAM_SQL,
    "value_frequencies": sql.VALUE_FREQUENCIES_SQL,
    "entity_frequencies": sql.ENTITY_FREQUENCIES_SQL,
    "registration_failure_rate": sql.REGISTRATION_FAILURE_RATE_SQL,
    "sales_rep_decisions": sql.SALES_REP_DECISIONS_SQL,
    "approval_latency": sql.APPROVAL_LATENCY_SQL,
    "funnel_daily_detail": sql.FUNNEL_DAILY_DETAIL_SQL,
    "load_revenue_lines": sql.LOAD_REVENUE_LINES_SQL,
    "load_kpi_targets": sql.LOAD_KPI_TARGETS_SQL,
    "metric_program_enrollment": sql.METRIC_PROGRAM_ENROLLMENT_SQL,
    "metric_distributor_coverage": sql.METRIC_DISTRIBUTOR_COVERAGE_SQL,
    "feed_profile": sql.FEED_PROFILE_SQL,
    "login_client_mix": sql.LOGIN_CLIENT_MIX_SQL,
    "revenue_by_category": sql.REVENUE_BY_CATEGORY_SQL,
    "stg_business_events": sql.STG_BUSINESS_EVENTS_SQL,
    "stg_contact_events": sql.STG_CONTACT_EVENTS_SQL,
    "time_to_first_login": sql.TIME_TO_FIRST_LOGIN_SQL,
    "first_login_within": sql.FIRST_LOGIN_WITHIN_SQL,
    "login_rate_by_type": sql.LOGIN_RATE_BY_TYPE_SQL,
    "registration_trends": sql.REGISTRATION_TRENDS_SQL,
    "load_erp_accounts": sql.LOAD_ERP_ACCOUNTS_SQL,
    "apply_account_responses": sql.APPLY_ACCOUNT_RESPONSES_SQL,
    "reconcile_dual_key": sql.RECONCILE_DUAL_KEY_SQL,
    "stickiness": sql.STICKINESS_SQL,
    "geographic_coverage": sql.GEOGRAPHIC_COVERAGE_SQL,
    "dim_rewards_program": sql.DIM_REWARDS_PROGRAM_SQL,
    "dim_sales_rep": sql.DIM_SALES_REP_SQL,
    "stg_locations": sql.STG_LOCATIONS_SQL,
    "stg_key_account_types": sql.STG_KEY_ACCOUNT_TYPES_SQL,
    "stg_guest_technicians": sql.STG_GUEST_TECHNICIANS_SQL,
    "stg_reconciliation": sql.STG_RECONCILIATION_SQL,
    "int_dealer_activity": sql.INT_DEALER_ACTIVITY_SQL,
    "int_user_activity": sql.INT_USER_ACTIVITY_SQL,
    "vw_dealer_adoption": sql.VW_DEALER_ADOPTION_SQL,
    "vw_user_adoption": sql.VW_USER_ADOPTION_SQL,
    "mart_lead_performance": sql.MART_LEAD_PERFORMANCE_SQL,
    "vw_dashboard_summary": sql.VW_DASHBOARD_SUMMARY_SQL,
    "metric_dealer_adoption": sql.METRIC_DEALER_ADOPTION_SQL,
    "program_decline_rates": sql.PROGRAM_DECLINE_RATES_SQL,
    "distributor_coverage_detail": sql.DISTRIBUTOR_COVERAGE_DETAIL_SQL,
    "approval_to_activation": sql.APPROVAL_TO_ACTIVATION_SQL,
    "key_account_hierarchy": sql.KEY_ACCOUNT_HIERARCHY_SQL,
    "period_growth": sql.PERIOD_GROWTH_SQL,
    "dealer_churn": sql.DEALER_CHURN_SQL,
    "dim_contact_merged": sql.DIM_CONTACT_MERGED_SQL,
    "dim_location_embedded": sql.DIM_LOCATION_EMBEDDED_SQL,
    "mart_engagement": sql.MART_ENGAGEMENT_SQL,
    "derive_classification": sql.DERIVE_CLASSIFICATION_SQL,
    "resolve_source_of_truth": sql.RESOLVE_SOURCE_OF_TRUTH_SQL,
    "product_penetration": sql.PRODUCT_PENETRATION_SQL,
    "contact_depth": sql.CONTACT_DEPTH_SQL,
    "status_transition": sql.STATUS_TRANSITION_SQL,
    "ever_status_kpis": sql.EVER_STATUS_KPIS_SQL,
    "array_element_profile": sql.ARRAY_ELEMENT_PROFILE_SQL,
    "feed_health": sql.FEED_HEALTH_SQL,
    "check_freshness": sql.CHECK_FRESHNESS_SQL,
    "merge_upsert_business_state": sql.MERGE_UPSERT_BUSINESS_STATE_SQL,
    "changed_field_sets": sql.CHANGED_FIELD_SETS_SQL,
    "funnel_breakdown": sql.FUNNEL_BREAKDOWN_SQL,
    "dealer_segments": sql.DEALER_SEGMENTS_SQL,
    "kpi_invariant_checks": sql.KPI_INVARIANT_CHECKS_SQL,
    "check_count_match": sql.CHECK_COUNT_MATCH_SQL,
    "lead_conversion_summary": sql.LEAD_CONVERSION_SUMMARY_SQL,
    "revenue_growth": sql.REVENUE_GROWTH_SQL,
    "dealer_adoption_any_contact": sql.DEALER_ADOPTION_ANY_CONTACT_SQL,
    "user_adoption_extended": sql.USER_ADOPTION_EXTENDED_SQL,
    "dealer_health_scorecard": sql.DEALER_HEALTH_SCORECARD_SQL,
    "activity_windows": sql.ACTIVITY_WINDOWS_SQL,
    "distributor_network": sql.DISTRIBUTOR_NETWORK_SQL,
    "campaign_attribution": sql.CAMPAIGN_ATTRIBUTION_SQL,
    "revenue_of_active_dealers": sql.REVENUE_OF_ACTIVE_DEALERS_SQL,
    "export_approved_accounts": sql.EXPORT_APPROVED_ACCOUNTS_SQL,
    "check_master_rules": sql.CHECK_MASTER_RULES_SQL,
    "optin_time_to_active": sql.OPTIN_TIME_TO_ACTIVE_SQL,
    "attribute_history": sql.ATTRIBUTE_HISTORY_SQL,
    "child_status_changes": sql.CHILD_STATUS_CHANGES_SQL,
    "cdc_quarantine": sql.CDC_QUARANTINE_SQL,
    "load_crm_leads": sql.LOAD_CRM_LEADS_SQL,
    "reconciliation_health": sql.RECONCILIATION_HEALTH_SQL,
    "dim_date": sql.DIM_DATE_SQL,
    "dim_business_record": sql.DIM_BUSINESS_RECORD_SQL,
    "dim_business_thin": sql.DIM_BUSINESS_THIN_SQL,
    "dim_contact_thin": sql.DIM_CONTACT_THIN_SQL,
    "column_tests": sql.COLUMN_TESTS_SQL,
    "kpi_scorecard": sql.KPI_SCORECARD_SQL,
    "lead_lifecycle": sql.LEAD_LIFECYCLE_SQL,
    "obt_business_profile": sql.OBT_BUSINESS_PROFILE_SQL,
    "snapshot_kpis": sql.SNAPSHOT_KPIS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, CASES[name])
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
