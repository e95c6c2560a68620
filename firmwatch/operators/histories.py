"""Assemble officers' appointment histories from paginated API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.payloads import parse_items, parse_object
from firmwatch.functions.sql import evaluate_once
from firmwatch.functions.values import parse_integer
from firmwatch.operators.chains import follow_pagination_chains
from firmwatch.operators.merge import deduplicate_by_max
from firmwatch.operators.responses import RECENCY_ORDER, outcome_expr
from firmwatch.operators.skew import salted_join
from firmwatch.session import checkpoint

PAGE_KEY = ["officer_id", "start_index"]

# Selects one row per officer from the history table, whether the history is stored whole or in pages.
IS_FIRST_PAGE = "coalesce(start_index, 0) = 0"

_PAGE_FIELDS = "total_results STRING, items ARRAY<STRING>"
_LINK_FIELDS = "appointed_to STRUCT<company_number STRING, company_status STRING>, officer_role STRING"
_IS_CHAIN_UNBROKEN = "last_page.outcome IN ('ok', 'absent')"


def parse_page_headers(responses: DataFrame) -> DataFrame:
    """Extract the pagination metadata and outcome of each appointments response, dropping the body."""
    parsed_body = parse_object("if(status = 200, body, NULL)", _PAGE_FIELDS)
    return (
        responses.filter("endpoint = 'appointments'")
        .withColumn("parsed", F.expr(evaluate_once(parsed_body)))
        .selectExpr(
            "request_key AS officer_id",
            "coalesce(start_index, 0) AS start_index",
            *RECENCY_ORDER,
            f"{outcome_expr('status', 'parsed IS NOT NULL')} AS outcome",
            "CAST(coalesce(array_size(parsed.items), 0) AS BIGINT) AS item_count",
            f"{parse_integer('parsed.total_results')} AS total_results",
        )
    )


def build_page_chains(responses: DataFrame) -> DataFrame:
    """Return the headers of the pages that make up each history; see :func:`follow_pagination_chains`.

    A chain ends at a page that is missing, unusable or empty, or once it reaches ``total_results`` items.
    """
    pages = deduplicate_by_max(parse_page_headers(responses), PAGE_KEY, RECENCY_ORDER)
    end_index = "start_index + item_count"
    next_index = (
        f"if(item_count > 0 AND {end_index} < total_results, {end_index}, NULL)"
    )
    return follow_pagination_chains(
        checkpoint(pages.withColumn("next_index", F.expr(next_index)))
    )


def stitch_pages(responses: DataFrame) -> DataFrame:
    """Return each officer's appointments with their position, skipping histories with a throttled or failed page."""
    pages = (
        build_page_chains(responses)
        .filter(f"{_IS_CHAIN_UNBROKEN} AND item_count > 0")
        .select(*PAGE_KEY, "response_id")
    )
    return (
        pages.join(_get_response_bodies(responses), "response_id")
        .selectExpr(
            *PAGE_KEY,
            f"posexplode({parse_items('body', _LINK_FIELDS)}) AS (place, item)",
        )
        .selectExpr(
            "officer_id",
            "1L + start_index + place AS position",
            "item.appointed_to.company_number AS linked_company_number",
            "item.appointed_to.company_status AS linked_company_status",
            "item.officer_role",
        )
    )


def build_history_rows(
    chains: DataFrame, targets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build one history table row per page, with the raw body, for each target with an unbroken chain.

    The row at offset 0 carries the first page's other fields, or the JSON text ``null`` for an unknown officer.
    """
    pages = chains.filter(
        f"{_IS_CHAIN_UNBROKEN} AND (start_index = 0 OR item_count > 0)"
    )
    return (
        salted_join(pages, targets, "officer_id", spread_by="start_index")
        .join(_get_response_bodies(responses), "response_id", "left")
        .selectExpr(
            "officer_id",
            "officer_name",
            "coalesce(body, 'null') AS appointments",
            "first_page.total_results",
            f"{_is_chain_complete_expr()} AS pages_complete",
            "fetched_at",
            "start_index",
        )
    )


def history_problems(chains: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the targets that are still pending (``not_landed``, ``retry``, ``failed``) or stored ``incomplete``."""
    problem_expr = f"""CASE
        WHEN last_page IS NULL THEN 'not_landed'
        WHEN NOT {_IS_CHAIN_UNBROKEN} THEN last_page.outcome
        WHEN NOT {_is_chain_complete_expr()} THEN 'incomplete'
    END"""
    return (
        targets.join(chains.filter("start_index = 0"), "officer_id", "left")
        .selectExpr(
            "officer_id",
            f"{problem_expr} AS problem",
            "coalesce(last_page.start_index + last_page.item_count, 0) AS resume_index",
        )
        .filter("problem IS NOT NULL")
    )


def count_history_items(histories: DataFrame) -> DataFrame:
    """Return one row per stored officer, with ``item_count`` summed over all of their pages."""
    page_item_count = f"coalesce(array_size({parse_items('appointments')}), 0)"
    return (
        histories.withColumn("items", F.expr(page_item_count))
        .groupBy("officer_id", "officer_name", "total_results", "pages_complete")
        .agg(F.expr("sum(items) AS item_count"))
        .select(
            "officer_id",
            "officer_name",
            "total_results",
            "item_count",
            "pages_complete",
        )
    )


def check_page_completeness(histories: DataFrame) -> DataFrame:
    """Return :func:`count_history_items` with ``pages_complete`` recomputed from the items actually stored."""
    return count_history_items(histories).withColumn(
        "pages_complete", F.expr(_is_complete_expr("item_count", "total_results"))
    )


def history_progress(headers: DataFrame) -> DataFrame:
    """Return each officer's page and item counts and the offset to resume from, given usable page ``headers``."""
    latest_headers = deduplicate_by_max(headers, PAGE_KEY, RECENCY_ORDER).select(
        *PAGE_KEY, "item_count", "total_results"
    )
    pages = checkpoint(
        latest_headers.withColumn(
            "next_index", F.expr("if(item_count > 0, start_index + item_count, NULL)")
        )
    )
    received_counts = pages.groupBy("officer_id").agg(
        F.expr("count(*) AS page_count"), F.expr("sum(item_count) AS item_count")
    )
    chain_bounds = (
        follow_pagination_chains(pages)
        .filter("start_index = 0")
        .select("officer_id", "first_page", "last_page")
    )
    return received_counts.join(chain_bounds, "officer_id", "left").selectExpr(
        "officer_id",
        "page_count",
        "item_count",
        "coalesce(last_page.start_index + last_page.item_count, 0) AS next_index",
        "first_page.total_results",
        f"first_page IS NOT NULL AND {_is_chain_complete_expr()} AS complete",
    )


def _is_complete_expr(item_count: str, total_results: str) -> str:
    return f"coalesce({item_count} >= {total_results}, true)"


def _is_chain_complete_expr() -> str:
    return _is_complete_expr(
        "last_page.start_index + last_page.item_count", "first_page.total_results"
    )


def _get_response_bodies(responses: DataFrame) -> DataFrame:
    successful_responses = responses.filter(
        "endpoint = 'appointments' AND status = 200"
    )
    return successful_responses.select("response_id", "body").dropDuplicates(
        ["response_id"]
    )
