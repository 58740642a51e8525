"""Side feeds: CRM leads, ERP accounts, ERP revenue, KPI targets, and schemaless landing.

CRM and ERP exports arrive as text. Empty text, ``NULL`` and ``null`` all mean missing;
every loader turns them into real NULLs before anything else, then collapses exact
duplicate rows, then types the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlake.sources.sinks import write_table

# Text that the exports use for a missing value.
NULL_TOKENS = ["", "NULL", "null"]

# KPI targets where a lower value is better; the other known targets are higher-is-better.
LOWER_IS_BETTER = ["lead_rejection_rate", "lead_approval_hours", "rewards_activation_hours"]
HIGHER_IS_BETTER = ["active_dealer_rate", "new_dealer_yoy_growth", "total_active_users_growth",
                    "first_login_rate", "active_users_per_dealer", "dealer_stickiness",
                    "technician_stickiness"]

CRM_COLUMNS = [
    "lead_id", "business_id", "account_number", "company_name", "lead_status",
    "primary_business_type", "secondary_business_type", "email", "first_name", "last_name",
    "distributor_1", "distributor_2", "distributor_3", "distributor_4", "distributor_5",
    "key_account_group", "key_account_role", "ship_street", "ship_city", "ship_state",
    "ship_zip", "ship_country", "created_by_name", "created_by_email", "modified_by_name",
    "modified_by_email", "created_on", "modified_on",
]

ERP_COLUMNS = [
    "account_number", "business_id", "account_name", "email", "trading_name", "account_status",
    "sales_channel", "customer_class", "area_code", "phone", "city", "state", "postal_code",
    "country", "business_type", "service_centre_flag", "key_account", "program_start_date",
    "program_end_date",
]


def null_token(c: Column) -> Column:
    """A text value with the export's null tokens turned into NULL."""
    return F.when(~c.isin(NULL_TOKENS), c)


def clean_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[null_token(F.col(c).cast("string")).alias(c) for c in columns])


def read_csv_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Comma-separated export files, each with a header line. Quoted fields may hold commas,
    doubled quotes and line breaks; all fields are text, with their white space."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "PERMISSIVE").option("maxCharsPerColumn", -1)
            .schema(schema).csv(path))


def _timestamp_formats(text: Column, formats: Sequence[tuple[str, str]]) -> Column:
    """Parse text with the first format whose shape matches; NULL otherwise."""
    out = None
    for shape, pattern in formats:
        parsed = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
        out = F.when(text.rlike(shape), parsed) if out is None else out.when(text.rlike(shape), parsed)
    return out


# Shapes and patterns of the CRM export's time texts.
CRM_TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "MM/dd/yyyy HH:mm"),
]

# Shapes and patterns of the ERP export's dates.
ERP_DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
]


def crm_time(text: Column) -> Column:
    return _timestamp_formats(text, CRM_TIME_FORMATS)


def erp_date(text: Column) -> Column:
    out = None
    for shape, pattern in ERP_DATE_FORMATS:
        parsed = F.try_to_timestamp(text, F.lit(pattern)).cast("date")
        out = F.when(text.rlike(shape), parsed) if out is None else out.when(text.rlike(shape), parsed)
    return out


CRM_LEAD_OUTPUT = [
    "lead_id", "business_id", "erp_account_number", "company_name", "lead_status", "primary_business_type",
    "email", "first_name", "last_name", "distributor_names", "key_account_group", "key_account_role",
    "ship_city", "ship_state", "ship_zip", "created_on", "modified_on",
]


def load_crm_leads(raw: DataFrame) -> DataFrame:
    """CRM lead versions: null tokens to NULL, exact duplicates collapsed, typed times,
    distributor columns as a list, and the latest version of each lead flagged."""
    clean = clean_tokens(raw, CRM_COLUMNS).distinct()
    typed = clean.select(
        "lead_id", "business_id", F.col("account_number").alias("erp_account_number"),
        "company_name", "lead_status", "primary_business_type", "email", "first_name", "last_name",
        F.filter(F.array(*[F.col(f"distributor_{i}") for i in range(1, 6)]), lambda x: x.isNotNull())
        .alias("distributor_names"),
        "key_account_group", "key_account_role", "ship_city", "ship_state", "ship_zip",
        crm_time(F.col("created_on")).alias("created_on"),
        crm_time(F.col("modified_on")).alias("modified_on"),
    )
    # newest version per lead by aggregate and join: the aggregate combines map-side and
    # the join of a hot lead is split by adaptive execution, unlike a window
    newest = typed.groupBy("lead_id").agg(F.max("modified_on").alias("_newest"))
    joined = typed.join(newest, typed["lead_id"].eqNullSafe(newest["lead_id"]), "left").drop(newest["lead_id"])
    latest = F.col("_newest").isNull() | F.coalesce(F.col("modified_on") == F.col("_newest"), F.lit(False))
    return joined.select(*CRM_LEAD_OUTPUT, latest.alias("is_latest"))


def load_erp_accounts(raw: DataFrame) -> DataFrame:
    """ERP dealer accounts: null tokens, exact duplicates collapsed, joined phone, a
    boolean service-centre flag and typed program dates."""
    clean = clean_tokens(raw, ERP_COLUMNS).distinct()
    return clean.select(
        "account_number", "business_id", "account_name", "email", "trading_name",
        "account_status", "sales_channel", "customer_class",
        F.concat(F.col("area_code"), F.lit("-"), F.col("phone")).alias("phone_number"),
        "city", "state", "postal_code", "country", "business_type",
        F.when(F.col("service_centre_flag") == "Y", F.lit(True))
        .when(F.col("service_centre_flag") == "N", F.lit(False)).alias("is_service_centre"),
        "key_account",
        erp_date(F.col("program_start_date")).alias("program_start_date"),
        erp_date(F.col("program_end_date")).alias("program_end_date"),
    )


def load_revenue_lines(raw: DataFrame) -> DataFrame:
    """ERP invoice lines, one per line id (repeated deliveries are identical)."""
    return raw.select("line_id", "erp_account_number", "revenue_date", "revenue_amount",
                      "product_category").dropDuplicates(["line_id"])


def load_kpi_targets(raw: DataFrame) -> DataFrame:
    """KPI targets typed for joins with KPI results, with the direction of each."""
    name = F.col("kpi_name")
    return raw.select(
        "kpi_name", F.col("target_value").cast("double").alias("target_value"),
        "target_type", "target_description",
        F.when(name.isin(LOWER_IS_BETTER), F.lit(False))
        .when(name.isin(HIGHER_IS_BETTER), F.lit(True)).alias("higher_is_better"))


def load_login_events(raw: DataFrame) -> DataFrame:
    """User logins with identical repeated records collapsed."""
    return raw.select("user_id", "login_time", "client").distinct()


def land_variant(df: DataFrame, source: str) -> DataFrame:
    """Land any table schemaless: each row becomes one semi-structured object holding its
    non-NULL columns as text, for profiling before a typed schema exists."""
    as_text = F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return df.select(
        F.parse_json(F.to_json(as_text)).alias("payload"),
        F.lit(source).alias("_source"),
        F.localtimestamp().alias("_loaded_at"),
    )


REVENUE_COLUMNS = ["line_id", "erp_account_number", "revenue_date", "revenue_amount", "product_category"]


def load_export_files(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """Load the export files of the feeds CRM, ERP and REVENUE, each from its folder.

    Writes a typed table per feed below ``out_dir`` and returns every record as (feed, fields),
    with the exports' null tokens as NULL."""
    columns = {"CRM": CRM_COLUMNS, "ERP": ERP_COLUMNS, "REVENUE": REVENUE_COLUMNS}
    records = None
    for feed, folder in folders.items():
        rows = clean_tokens(read_csv_feed(spark, folder, columns[feed]), columns[feed])
        if feed == "REVENUE":
            typed = load_revenue_lines(rows.withColumns({
                "line_id": F.col("line_id").cast("bigint"), "revenue_date": F.col("revenue_date").cast("date"),
                "revenue_amount": F.col("revenue_amount").cast("decimal(18,2)")}))
        else:
            typed = load_crm_leads(rows) if feed == "CRM" else load_erp_accounts(rows)
        write_table(typed, f"{out_dir}/{feed.lower()}")
        part = rows.select(F.lit(feed).alias("feed"), F.array(*columns[feed]).alias("fields"))
        records = part if records is None else records.union(part)
    return records
