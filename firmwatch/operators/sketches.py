"""Fast profiling of the whole register using mergeable sketches and partial aggregates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal
from firmwatch.operators.officers import IS_IDENTIFIED_HUMAN
from firmwatch.session import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_sector_reach(
    companies: DataFrame, officers: DataFrame, links: DataFrame
) -> DataFrame:
    """Count companies and estimate distinct officers and their linked companies, per sector and overall.

    Each officer's appointment history is aggregated into an HLL sketch before the sector join, so a nominee
    who serves in every sector adds one sketch per sector instead of a full copy of a long history.
    """
    company_sectors = companies.filter("sic_code IS NOT NULL").select(
        "company_number", "sic_code"
    )
    appointments = checkpoint(
        officers.filter(IS_IDENTIFIED_HUMAN)
        .select("company_number", "officer_id")
        .join(company_sectors, "company_number")
    )
    history_sketches = (
        links.filter("linked_company_number IS NOT NULL")
        .groupBy("officer_id")
        .agg(
            F.expr(
                f"hll_sketch_agg(xxhash64(linked_company_number), {HLL_PRECISION_BITS}) AS reached"
            )
        )
    )
    company_counts = appointments.groupBy("sic_code").agg(
        F.expr("count(DISTINCT company_number) AS companies")
    )
    return (
        appointments.select("sic_code", "officer_id")
        .distinct()
        .join(history_sketches, "officer_id", "left")
        .groupBy("sic_code")
        .agg(
            F.expr(f"hll_sketch_agg(officer_id, {HLL_PRECISION_BITS}) AS people"),
            F.expr("hll_union_agg(reached) AS reached"),
        )
        .join(company_counts, "sic_code")
        .rollup("sic_code")
        .agg(
            F.expr("sum(companies) AS companies"),
            F.expr("hll_sketch_estimate(hll_union_agg(people)) AS officers"),
            # Skip empty sketches: an empty union has Spark's default precision, which must not be mixed with ours.
            F.expr(
                "hll_sketch_estimate(hll_union_agg(if(hll_sketch_estimate(reached) > 0, reached, NULL)))"
                " AS reached_companies"
            ),
        )
        .fillna("(all)", ["sic_code"])
    )


def overdue_quantiles(companies: DataFrame, as_of: date) -> DataFrame:
    """Compute approximate quantiles and the maximum of days past due for overdue accounts, per sector and overall."""
    return (
        companies.filter("accounts_overdue")
        .selectExpr(
            "coalesce(sic_code, '(none)') AS sic_code",
            f"datediff({sql_literal(as_of)}, accounts_next_due) AS days",
        )
        .rollup("sic_code")
        .agg(
            F.expr("count(*) AS companies"),
            F.expr(
                f"percentile_approx(days, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
            F.expr("max(days) AS max_days"),
        )
        .selectExpr(
            "coalesce(sic_code, '(all)') AS sic_code",
            "companies",
            "quantiles[0] AS p50_days",
            "quantiles[1] AS p90_days",
            "quantiles[2] AS p99_days",
            "max_days",
        )
    )


def find_frequent_officers(officers: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find officers with at least ``1 / one_in`` of all appointments, typically nominees, agents or professionals.

    Exact counts are used because partial aggregation already reduces each hot key to one row per task.
    A frequent-items sketch would have to merge every task's summary in a single task.
    """
    counts = (
        officers.filter("officer_id IS NOT NULL")
        .groupBy("officer_id")
        .agg(F.expr("count(*) AS appointments"))
    )
    total = counts.selectExpr("sum(appointments)").scalar()
    return counts.withColumn("all_appointments", total).filter(
        f"{one_in} * appointments >= all_appointments"
    )
