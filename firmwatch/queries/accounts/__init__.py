"""Queries for disclosure extraction from accounts, extraction accuracy and inference cost."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import (
    disclosures,
    evaluation,
    extraction,
    quality,
    search,
    usage,
)
from firmwatch.operators.inference import DIGEST_MODEL
from firmwatch.plans import assess, reading
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS
from firmwatch.queries.settings import create_book

SEARCH_QUERIES = (
    "material uncertainty going concern",
    "auditor resigned dispute",
    "director loan unpaid",
)


def infer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the local digest model and return the stored raw response or error for each PDF."""
    catalog = create_book(spark, data_dir)
    reading.ask_model(catalog, DIGEST_MODEL)
    return reading.get_latest_model_responses(catalog, DIGEST_MODEL.name).select(
        "company_number", "model", "response", "failed", "error"
    )


def scanned_accounts_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three disclosure flags and evidence for each stored PDF, or the reason local extraction failed."""
    return reading.analyze_accounts(create_book(spark, data_dir))


def accounts_reread_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and analyze newly landed PDFs, then return each company's PDF and disclosure flags."""
    return reading.reread_accounts(create_book(spark, data_dir))


def parse_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged extraction response into flags and evidence, or a rejection reason."""
    return extraction.parse_extractions(create_book(spark, data_dir)["model_calls"])


def flag_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each company's latest valid model response and return the extracted flags table."""
    catalog = create_book(spark, data_dir)
    reading.extract_flags(catalog)
    return catalog["extracted_flags"]


def extract_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three disclosure flags from each stored accounts text using the default phrase rules."""
    return disclosures.extract_disclosures(
        create_book(spark, data_dir)["accounts_documents"]
    )


def extraction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate extracted flags against manual labels and return the stored metrics, even if quality gates fail."""
    catalog = create_book(spark, data_dir)
    assess.evaluate_extraction(catalog)
    return catalog["extraction_metrics"]


def disclosure_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction metrics for the default phrase rules as a baseline for the model."""
    labels_df = create_book(spark, data_dir)["extraction_labels"]
    return evaluation.extraction_metrics(
        extract_disclosures(spark, data_dir), labels_df
    )


def extraction_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flag rates by prompt version, overall and on the companies common to the versions."""
    return evaluation.prompt_comparison(
        extraction.parse_extraction_replies(create_book(spark, data_dir)["model_calls"])
    )


def prompt_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against manual labels per prompt version, to evaluate prompt changes."""
    catalog = create_book(spark, data_dir)
    predictions_df = evaluation.get_latest_flags_by_prompt(
        extraction.parse_extraction_replies(catalog["model_calls"])
    )
    return evaluation.extraction_metrics(
        predictions_df, catalog["extraction_labels"], by=["prompt_version"]
    )


def flag_rates_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each extracted flag by accounts kind."""
    return evaluation.extraction_flag_rates(
        create_book(spark, data_dir)["extracted_flags"], by=["accounts_kind"]
    )


def evidence_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extracted flag's evidence quote appears in the company's accounts."""
    catalog = create_book(spark, data_dir)
    return evaluation.evidence_grounding(
        catalog["extracted_flags"], catalog["accounts_documents"]
    )


def result_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the extracted flags and the manual labels, compared as sets."""
    catalog = create_book(spark, data_dir)
    return quality.result_set_diff(
        catalog["extracted_flags"].select(
            "company_number", *DISCLOSURE_EVIDENCE_COLUMNS
        ),
        catalog["extraction_labels"].select(
            "company_number", *(f"{flag}_true" for flag in DISCLOSURE_EVIDENCE_COLUMNS)
        ),
    )


def inference_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model call count and the mean, p95 and total cost, per query type and overall."""
    return usage.inference_cost(create_book(spark, data_dir)["model_calls"])


def accounts_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching accounts documents for each of the three predefined search queries."""
    return search.search_accounts(
        create_book(spark, data_dir)["accounts_documents"], SEARCH_QUERIES
    )
