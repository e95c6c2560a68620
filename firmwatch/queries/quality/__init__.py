"""Data quality queries for completeness, consistency, sampling bias and rule coverage."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import quality, rule_review
from firmwatch.operators.merge import union_all
from firmwatch.plans import ingest
from firmwatch.plans.book import load_risk_signals
from firmwatch.queries.settings import create_book

# Key column of each input table that has no enforced primary key.
UNENFORCED_KEYS = {
    "companies_raw": "companynumber",
    "sample_targets": "company_number",
    "extraction_labels": "company_number",
}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate company numbers in the input tables that have no enforced primary key."""
    catalog = create_book(spark, data_dir)
    return union_all(
        quality.key_violations(catalog[table_name], key_col).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )
        for table_name, key_col in UNENFORCED_KEYS.items()
    )


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the new and stored registers, including values that common null tokens would nullify."""
    return ingest.profile_register(create_book(spark, data_dir))


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ten known data quality issues in the enriched data."""
    catalog = create_book(spark, data_dir)
    return quality.audit_source_quality(
        catalog["companies"],
        catalog["company_live"],
        catalog["officers"],
        catalog["filings"],
        catalog["officer_appointments"],
        catalog["appointment_links"],
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched companies the network rule can assess, with exclusion reasons for the rest."""
    catalog = create_book(spark, data_dir)
    return quality.compute_network_coverage(
        catalog["company_live"], catalog["officers"], catalog["company_network_flag"]
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction coverage of enriched companies by incorporation year, with reasons for missing flags."""
    catalog = create_book(spark, data_dir)
    return quality.compute_extraction_coverage(
        catalog["companies"],
        catalog["company_live"],
        catalog["latest_accounts"],
        catalog["pdf_digests"],
        catalog["extracted_flags"],
    )


def cohort_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overdue rates of enriched and non-enriched companies."""
    return quality.compute_cohort_bias(create_book(spark, data_dir)["fact_risk_flag"])


def bulk_live_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the register snapshot's status and overdue values against the live API values."""
    catalog = create_book(spark, data_dir)
    return quality.compare_register_to_live(
        catalog["companies"], catalog["company_live"]
    )


def flag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flag, count the companies that would drop to a lower risk tier without it."""
    return rule_review.compute_flag_influence(
        create_book(spark, data_dir)["fact_risk_flag"]
    )


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of flags co-occurs on the same company."""
    return rule_review.compute_flag_overlap(
        create_book(spark, data_dir)["fact_risk_flag"]
    )


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find struck-off, insolvent and dormant companies that the corresponding rule does not flag."""
    return rule_review.find_rule_blind_spots(
        load_risk_signals(create_book(spark, data_dir))
    )
