"""Portfolio-level risk aggregations by sector, location, month and snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal
from firmwatch.operators.shares import count_companies
from firmwatch.policy import get_lookback_start
from firmwatch.session import checkpoint


def aggregate_risk_by_sector_town(
    risk_fact: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate risk by sector and town, by sector, by town and overall.

    Rows are pre-aggregated by sector and town, so the cube does not expand every company row four times.
    """
    towns = companies.selectExpr(
        "company_number",
        "coalesce(nullif(upper(trim(post_town)), ''), '(none)') AS town",
    )
    sector_town_stats = count_companies(
        risk_fact.join(towns, "company_number").withColumn(
            "sector", F.expr("coalesce(nullif(sic_code, ''), '(none)')")
        ),
        ["sector", "town"],
        "count_if(is_enriched) AS enriched",
        "count_if(risk_tier = 'High') AS high_risk",
        "count_if(risk_tier = 'Medium') AS medium_risk",
        "sum(risk_score) AS points",
        "max(risk_score) AS max_score",
    )
    count_columns = ["companies", "enriched", "high_risk", "medium_risk"]
    level_expr = (
        "concat_ws('_', nvl2(sector, 'sector', NULL), nvl2(town, 'town', NULL))"
    )
    return (
        sector_town_stats.cube("sector", "town")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in [*count_columns, "points"]),
            F.expr("max(max_score) AS max_score"),
        )
        .selectExpr(
            f"coalesce(nullif({level_expr}, ''), 'all') AS level",
            "coalesce(sector, '(all)') AS sector",
            "coalesce(town, '(all)') AS town",
            *count_columns,
            "points / companies AS mean_score",
            "max_score",
        )
    )


def find_shared_addresses(
    risk_fact: DataFrame,
    companies: DataFrame,
    as_of: date,
    min_companies: int = 5,
    top_n: int = 3,
) -> DataFrame:
    """Find postcodes shared by many companies, such as formation agents' offices, and list the ``top_n`` riskiest at each.

    Spark applies the rank limit in each task before the shuffle, so a very common postcode does not cause skew.
    """
    postcodes = companies.filter("postcode_key <> ''").selectExpr(
        "company_number",
        "postcode_key",
        f"incorporation_date >= {sql_literal(get_lookback_start(as_of))} AS is_new",
    )
    risk_with_postcode = checkpoint(
        risk_fact.select("company_number", "sic_code", "risk_score", "risk_tier").join(
            postcodes, "company_number"
        )
    )
    postcode_stats = count_companies(
        risk_with_postcode,
        ["postcode_key"],
        "count_if(risk_tier = 'High') AS high_risk",
        "count_if(is_new) AS new_companies",
        "count(DISTINCT sic_code) AS sectors",
        "avg(risk_score) AS mean_score",
    )
    rank_expr = "row_number() OVER (PARTITION BY postcode_key ORDER BY risk_score DESC, company_number)"
    company_list_expr = "array_join(sort_array(collect_list(struct(place, company_number))).company_number, ',')"
    top_companies = (
        risk_with_postcode.withColumn("place", F.expr(rank_expr))
        .filter(f"place <= {top_n}")
        .groupBy("postcode_key")
        .agg(F.expr(f"{company_list_expr} AS top_companies"))
    )
    return postcode_stats.filter(f"companies >= {min_companies}").join(
        top_companies, "postcode_key"
    )


def aggregate_filing_activity(
    filings: DataFrame, risk_fact: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Count dated filings by month, category and current risk tier, with a rolling total over calendar months."""
    trailing_sum_expr = f"""sum(filings) OVER (
        PARTITION BY filing_category, risk_tier
        ORDER BY 12 * year(filing_month) + month(filing_month)
        RANGE BETWEEN {trailing_months - 1} PRECEDING AND CURRENT ROW)"""
    return (
        filings.filter("filing_date IS NOT NULL")
        .selectExpr(
            "company_number",
            "trunc(filing_date, 'MONTH') AS filing_month",
            "coalesce(filing_category, '(none)') AS filing_category",
        )
        .join(risk_fact.select("company_number", "risk_tier"), "company_number")
        .groupBy("filing_month", "filing_category", "risk_tier")
        .agg(
            F.expr("count(*) AS filings"),
            F.expr("count(DISTINCT company_number) AS companies"),
        )
        .withColumn("trailing_filings", F.expr(trailing_sum_expr))
    )


def compute_tier_migration(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Count tier transitions between two risk fact snapshots; a company missing from one has tier ``Absent`` there."""
    old_tiers = old_fact.selectExpr(
        "company_number", "risk_tier AS old_tier", "risk_score AS old_score"
    )
    new_tiers = new_fact.selectExpr(
        "company_number", "risk_tier AS new_tier", "risk_score AS new_score"
    )
    transitions = old_tiers.join(new_tiers, "company_number", "full").fillna(
        "Absent", ["old_tier", "new_tier"]
    )
    return count_companies(
        transitions,
        ["old_tier", "new_tier"],
        "sum(coalesce(new_score, 0) - coalesce(old_score, 0)) AS score_change",
    )
