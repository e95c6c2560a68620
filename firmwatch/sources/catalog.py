"""Table definitions: declared schemas for inputs, and the layers and keys of stored tables."""

from pyspark.sql import DataFrame, SparkSession

# External input tables. Schemas are never inferred, because company numbers have leading zeros.
INPUT_SCHEMAS = {
    "register_lines": "file_path STRING, line_no BIGINT, line STRING",
    "companies_raw": """
        companynumber STRING, companyname STRING, companystatus STRING, companycategory STRING,
        regaddress_addressline1 STRING, regaddress_posttown STRING, regaddress_postcode STRING,
        incorporationdate STRING, accounts_nextduedate STRING, confstmtnextduedate STRING,
        siccode_sictext_1 STRING""",
    "sample_targets": "company_number STRING",
    "company_enrichment": """
        company_number STRING, profile STRING, officers STRING, filing_history STRING, fetched_at TIMESTAMP""",
    # A history is either a single row with a null start_index, or one row per page to keep row size bounded.
    "officer_appointments": """
        officer_id STRING, officer_name STRING, appointments STRING, total_results INT,
        pages_complete BOOLEAN, fetched_at TIMESTAMP, start_index INT""",
    "api_responses": """
        response_id BIGINT, request_key STRING, endpoint STRING, start_index INT, attempt INT, status INT,
        body STRING, fetched_at TIMESTAMP""",
    "document_responses": """
        response_id BIGINT, doc_url STRING, media_type STRING, status INT, payload BINARY, fetched_at TIMESTAMP""",
    "accounts_documents": """
        company_number STRING, filing_date DATE, accounts_type STRING, doc_format STRING, doc_text STRING,
        char_count INT, fetched_at TIMESTAMP""",
    "accounts_pdfs": """
        company_number STRING, filing_date DATE, accounts_type STRING, pdf_bytes BINARY, size_bytes INT,
        fetched_at TIMESTAMP""",
    "accounts_scans": """
        scan_id BIGINT, company_number STRING, filing_date DATE, accounts_type STRING, pdf_bytes BINARY,
        fetched_at TIMESTAMP""",
    "model_calls": """
        call_id BIGINT, company_number STRING, query_type STRING, prompt_version STRING, model STRING,
        response STRING, in_tokens BIGINT, out_tokens BIGINT, called_at TIMESTAMP""",
    "model_answers": """
        company_number STRING, model STRING, response STRING, failed BOOLEAN, error STRING,
        pdf_sha256 STRING, prompt_version STRING, answered_at TIMESTAMP""",
    "extraction_labels": """
        company_number STRING, going_concern_true BOOLEAN, related_party_true BOOLEAN,
        auditor_resignation_true BOOLEAN, accounts_kind_true STRING, notes STRING""",
}

# Tables maintained by the streaming jobs.
STREAMED_SCHEMAS = {
    "company_responses": """
        request_key STRING, endpoint STRING, start_index INT, fetched_at TIMESTAMP, response_id BIGINT, status INT,
        body STRING""",
    "rescored_companies": "company_number STRING, old_score INT, new_score INT, old_tier STRING, new_tier STRING",
    "history_pages": """
        officer_id STRING, start_index INT, fetched_at TIMESTAMP, response_id BIGINT, item_count BIGINT,
        total_results INT""",
    "history_progress": """
        officer_id STRING, page_count BIGINT, item_count BIGINT, next_index BIGINT, total_results INT,
        complete BOOLEAN""",
    "status_observations": """
        response_id BIGINT, company_number STRING, fetched_at TIMESTAMP, new_status STRING, old_status STRING""",
    "api_rate_windows": "window_start TIMESTAMP, calls BIGINT, throttled BIGINT, failed BIGINT, over_limit BOOLEAN",
    "inference_spend": """
        call_date DATE, query_type STRING, calls BIGINT, in_tokens BIGINT, out_tokens BIGINT, cost_gbp DOUBLE,
        over_budget BOOLEAN""",
}

# Tables that read as empty until first written, so that the register can be scored without any enrichment.
OPTIONAL_TABLES = frozenset(
    {
        *STREAMED_SCHEMAS,
        "company_enrichment",
        "officer_appointments",
        "accounts_documents",
        "accounts_pdfs",
        "accounts_scans",
        "model_calls",
        "model_answers",
    }
)

LAYERS = {
    "bronze": (
        "companies_raw",
        "sample_targets",
        "company_enrichment",
        "officer_appointments",
        "accounts_documents",
        "accounts_pdfs",
        "model_answers",
    ),
    "silver": (
        "companies",
        "company_live",
        "officers",
        "filings",
        "appointment_links",
        "pdf_digests",
    ),
    "gold": (
        "director_network_risk",
        "company_network_flag",
        "extracted_flags",
        "fact_risk_flag",
        "dim_company",
        "dim_officer",
        "dim_sic",
        "fact_filing",
        "predicted_warnings",
        "predicted_kinds",
    ),
    "work_lists": ("pending_companies", "pending_officers", "pending_documents"),
    "dashboard": (
        "portfolio_kpis",
        "tier_distribution",
        "flag_volume",
        "watchlist",
        "director_summary",
        "director_insolvency_ranking",
    ),
    "monitoring": (
        "enrichment_baseline",
        "status_baseline",
        "score_baseline",
        "company_baseline",
        "director_baseline",
        "extraction_baseline",
        "company_responses",
        "rescored_companies",
        "history_pages",
        "history_progress",
        "status_observations",
        "api_rate_windows",
        "inference_spend",
    ),
    "reports": (
        "rejected_lines",
        "skipped_companies",
        "history_problems",
        "skipped_texts",
        "refused_pdfs",
        "refused_scans",
        "outdated_readings",
        "rejected_replies",
        "cleaning_losses",
        "pending_work",
        "purged_rows",
        "rotation_baseline",
        "extraction_metrics",
        "insolvency_weights",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Primary keys of the tables that support upserts.
PRIMARY_KEYS = {
    "company_enrichment": ("company_number",),
    "accounts_pdfs": ("company_number",),
    "extracted_flags": ("company_number",),
    "company_responses": ("request_key", "endpoint"),
    "rescored_companies": ("company_number",),
    "history_progress": ("officer_id",),
    "status_observations": ("company_number", "response_id"),
    "api_rate_windows": ("window_start",),
    "inference_spend": ("call_date", "query_type"),
}

# Lookup key of each table that streams query per micro-batch. Tables are sorted by it for Parquet data skipping.
LOOKUP_KEYS = {
    "company_enrichment": "company_number",
    "company_responses": "request_key",
    "history_pages": "officer_id",
    "status_observations": "company_number",
    "director_baseline": "officer_id",
    **{
        f"{name}_baseline": "company_number"
        for name in ("enrichment", "status", "score", "company", "extraction")
    },
}

# Fully rebuilt tables that are joined on company number, and bucketed by it when bucketing is enabled.
BUCKETED_TABLES = frozenset(
    {
        "companies",
        "company_live",
        "officers",
        "company_network_flag",
        "fact_risk_flag",
        "dim_company",
    }
)

# Dimension keys enforced by the star schema.
DIMENSION_KEYS = {
    "dim_company": "company_number",
    "dim_officer": "officer_id",
    "dim_sic": "sic_code",
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema, built so the optimizer can prune joins with it."""
    schema = {**INPUT_SCHEMAS, **STREAMED_SCHEMAS}[name]
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
