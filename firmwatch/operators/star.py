"""Dimension tables and the filing fact table, which form a star schema with the risk fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.officers import IS_IDENTIFIED_HUMAN

_PERSON_ATTRIBUTES = ("officer_name", "nationality", "dob_year", "dob_month")

# Officer columns needed to build the officer dimension.
PERSON_COLUMNS = ("company_number", "officer_id", "is_corporate", *_PERSON_ATTRIBUTES)

# Live profile values take precedence over register values.
CURRENT_STATUS_EXPR = "coalesce(live_status, company_status) AS company_status"
CREATION_DATE_EXPR = (
    "coalesce(date_of_creation, incorporation_date) AS date_of_creation"
)


def dim_company(companies: DataFrame, live_profiles: DataFrame) -> DataFrame:
    """Build one row per register company, preferring the live status and creation date but keeping the register name."""
    profiles = live_profiles.selectExpr(
        "company_number",
        "live_status",
        "company_type",
        "date_of_creation",
        "true AS found",
    )
    return companies.join(profiles, "company_number", "left").selectExpr(
        "company_number",
        "company_name",
        CURRENT_STATUS_EXPR,
        "company_type",
        "incorporation_date",
        CREATION_DATE_EXPR,
        "postcode_key",
        "post_town",
        "sic_code",
        "found IS NOT NULL AS is_enriched",
    )


def dim_officer(officers: DataFrame, directors: DataFrame) -> DataFrame:
    """Build one row per identified human officer, active or resigned. Network columns are null without an appointment history."""
    people = (
        officers.filter(IS_IDENTIFIED_HUMAN)
        .groupBy("officer_id")
        .agg(
            *(F.expr(f"max({name}) AS {name}") for name in _PERSON_ATTRIBUTES),
            F.expr("count(DISTINCT company_number) AS appointments_in_book"),
        )
    )
    network_risk = directors.selectExpr(
        "officer_id", "insolvent_companies", "classification AS network_classification"
    )
    return people.join(network_risk, "officer_id", "left")


def dim_sic(companies: DataFrame) -> DataFrame:
    """Build one row per SIC code, taking the lexicographic maximum of its descriptions in the register."""
    return (
        companies.filter("sic_code IS NOT NULL")
        .groupBy("sic_code")
        .agg(
            F.expr(
                "max(nullif(trim(split_part(sic_text, ' - ', 2)), '')) AS sic_description"
            )
        )
    )


def fact_filing(filings: DataFrame) -> DataFrame:
    """Build the filing fact table from the filings with a non-null filing date."""
    return filings.filter("filing_date IS NOT NULL")
