"""Build the fetcher's worklists: sample companies and find the records that are not stored yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal
from firmwatch.operators.officers import IS_SERVING_HUMAN
from firmwatch.operators.ranking import SortOrder, limit_rows, rank_top_n, with_position

SAMPLE_SIZE = 300

# Number of keys the fetcher processes per run.
COMPANY_BATCH_SIZE = 300
OFFICER_BATCH_SIZE = 500

# Officer columns needed to build the officer worklist.
OFFICER_COLUMNS = (
    "company_number",
    "officer_id",
    "officer_name",
    "is_corporate",
    "is_active_officer",
)


def draw_seeded_sample(
    df: DataFrame, key: str, seed: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible random sample of the distinct values of ``key``, returned as ``company_number``.

    Keys are ranked by a seeded hash, so a smaller sample is a prefix of a larger one with the same seed.
    Taking the lowest company numbers instead would bias the sample to the oldest companies.
    """
    company_numbers = (
        df.filter(f"{key} IS NOT NULL")
        .selectExpr(f"{key} AS company_number")
        .distinct()
    )
    hashed_keys = company_numbers.selectExpr(
        "company_number", f"md5(concat(company_number, {sql_literal(seed)})) AS draw"
    )
    return rank_top_n(hashed_keys, ["draw", "company_number"], size).select(
        "company_number", "position", "draw"
    )


def get_sample_keys(sample: DataFrame) -> DataFrame:
    """Return the sample's non-null company numbers, deduplicated so that repeated keys don't skew a join."""
    return (
        sample.filter("company_number IS NOT NULL").select("company_number").distinct()
    )


def filter_by_company(df: DataFrame, company_number: str | None) -> DataFrame:
    """Filter to one company, or return all rows when ``company_number`` is None."""
    return (
        df
        if company_number is None
        else df.filter(F.col("company_number") == company_number)
    )


def pending_companies(
    raw_companies: DataFrame,
    processed: DataFrame,
    sample: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Find sampled register companies with no stored enrichment. ``limit`` keeps the lowest company numbers."""
    pending = (
        raw_companies.selectExpr("companynumber AS company_number")
        .distinct()
        .join(get_sample_keys(sample), "company_number")
        .join(processed, "company_number", "left_anti")
    )
    return limit_rows(pending, ["company_number"], limit)


def get_sampled_officers(officers: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the active, identified human officers of sampled companies, with the minimum name per ``officer_id``."""
    return (
        officers.filter(IS_SERVING_HUMAN)
        .join(get_sample_keys(sample), "company_number", "left_semi")
        .groupBy("officer_id")
        .agg(F.expr("min(officer_name) AS officer_name"))
    )


def pending_officers(
    officers: DataFrame,
    processed: DataFrame,
    sample: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Find officers of sampled companies with no stored appointment history. ``limit`` keeps the lowest IDs."""
    processed_ids = processed.select("officer_id").distinct()
    pending = get_sampled_officers(officers, sample).join(
        processed_ids, "officer_id", "left_anti"
    )
    return limit_rows(pending, ["officer_id"], limit)


def pending_documents(
    latest_accounts: DataFrame,
    processed: DataFrame,
    sample: DataFrame | None = None,
    company_number: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Find the latest accounts filings of companies with no stored document. ``limit`` keeps the newest filings."""
    pending = filter_by_company(latest_accounts, company_number).join(
        processed, "company_number", "left_anti"
    )
    if sample is not None:
        pending = pending.join(get_sample_keys(sample), "company_number", "left_semi")
    return limit_rows(pending, newest_first_order(), limit)


def newest_first_order() -> list[Column | str]:
    """Return the sort order for fetching documents: descending filing date, nulls first."""
    return [F.desc_nulls_first("filing_date"), "company_number"]


def assign_batches(pending: DataFrame, order: SortOrder, batch_size: int) -> DataFrame:
    """Add each row's ``position`` in fetch order and its ``batch_no``, both 1-based."""
    return with_position(pending, order).selectExpr(
        "*", f"(position - 1) div {batch_size} + 1 AS batch_no"
    )
