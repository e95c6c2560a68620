"""Queries for the silver tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.operators import register
from firmwatch.operators.merge import union_all
from firmwatch.plans import build, ingest
from firmwatch.queries.settings import create_book


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed register, deduplicated by company, with overdue filing flags."""
    return create_book(spark, data_dir)["companies"]


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored live API profile into typed columns."""
    return create_book(spark, data_dir)["company_live"]


def flatten_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored officer lists into one typed row per appointment."""
    return create_book(spark, data_dir)["officers"]


def flatten_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored filing histories into one row per filing."""
    return create_book(spark, data_dir)["filings"]


def flatten_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored officer histories into one officer-to-company link per item."""
    return create_book(spark, data_dir)["appointment_links"]


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four silver tables and summarize them per company."""
    catalog = create_book(spark, data_dir)
    build.build_silver(catalog)
    silver_dfs = [
        catalog["companies"].selectExpr(
            "company_number", "true AS registered", "is_active", "accounts_overdue"
        ),
        catalog["company_live"].selectExpr(
            "company_number", "true AS enriched", "officers_truncated"
        ),
        catalog["officers"].select("company_number", "is_active_officer"),
        catalog["filings"].selectExpr("company_number", "true AS filed", "filing_date"),
    ]
    agg_exprs = [
        "count(registered) > 0 AS in_register",
        "count(enriched) > 0 AS is_enriched",
        "max(is_active) AS is_active",
        "max(accounts_overdue) AS accounts_overdue",
        "max(officers_truncated) AS officers_truncated",
        "count(is_active_officer) AS officer_rows",
        "count_if(is_active_officer) AS active_officer_rows",
        "count(filed) AS filing_rows",
        "max(filing_date) AS last_filing_date",
    ]
    summary_df = (
        union_all(silver_dfs).groupBy("company_number").agg(*map(F.expr, agg_exprs))
    )
    # Join the status after aggregating: a string column would force a sort aggregate instead of a hash aggregate.
    statuses_df = catalog["company_live"].select("company_number", "live_status")
    insert_index = summary_df.columns.index("officers_truncated")
    return summary_df.join(statuses_df, "company_number", "left").select(
        *summary_df.columns[:insert_index],
        "live_status",
        *summary_df.columns[insert_index:]
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, validate its keys and return the company dimension."""
    catalog = create_book(spark, data_dir)
    build.build_star_schema(catalog)
    return catalog["dim_company"]


def dim_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the officer dimension: one row per identified human officer, with their network risk class."""
    return create_book(spark, data_dir)["dim_officer"]


def dim_sic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector dimension: one description per SIC code."""
    return create_book(spark, data_dir)["dim_sic"]


def fact_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing fact table, which excludes filings without a date."""
    return create_book(spark, data_dir)["fact_filing"]


def register_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new download against the stored register and return added, removed and changed companies."""
    catalog = create_book(spark, data_dir)
    return register.diff_snapshots(
        catalog["companies"], register.clean_companies(ingest.preview_register(catalog))
    )
