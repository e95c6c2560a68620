"""Queries for risk scores, exports, the dashboard and portfolio-level reports."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import (
    masking,
    names,
    officers,
    portfolio,
    register,
    reports,
    scoring,
    sketches,
)
from firmwatch.operators.worklists import get_sample_keys
from firmwatch.plans import build, ingest, publish, refresh, rotation
from firmwatch.plans.book import (
    PARSED_TABLES,
    TableCatalog,
    score_companies,
    load_risk_signals,
)
from firmwatch.queries.settings import EXAMPLE_SALT, SAMPLE_SEED, create_book
from firmwatch.session import new_scratch_dir
from firmwatch.sources.exports import ExportStore

ALIAS_WIDTHS = (4, 6, masking.ALIAS_WIDTH, 12)

SELECTED_TIERS = ("High", "Medium")
SELECTED_FLAGS = ("Accounts overdue", "Network risk (high)", "Going concern (AI)")


def risk_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the risk fact table: twelve flags, a score and a tier for each register company."""
    catalog = create_book(spark, data_dir)
    build.build_risk_fact(catalog)
    return catalog["fact_risk_flag"]


def flag_evidence_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each risk score by contributing flag, with its source and evidence."""
    return scoring.build_evidence_trail(load_risk_signals(create_book(spark, data_dir)))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by risk score."""
    return reports.build_watchlist(
        publish.build_company_report(create_book(spark, data_dir))
    )


def flags_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flags into one row per company and triggered flag, with its label and severity."""
    return reports.unpivot_flags(create_book(spark, data_dir)["fact_risk_flag"])


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and share of the register for each risk tier."""
    return reports.compute_tier_distribution(
        create_book(spark, data_dir)["fact_risk_flag"]
    )


def flag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that trigger each flag."""
    return reports.flag_volume(flags_long(spark, data_dir))


def slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the report to the High and Medium tiers and three selected flags."""
    catalog = create_book(spark, data_dir)
    catalog.pin("fact_risk_flag")
    fact_df = catalog["fact_risk_flag"]
    return reports.filter_report(
        fact_df, reports.unpivot_flags(fact_df), SELECTED_TIERS, SELECTED_FLAGS
    )


def mask_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each officer's metrics, pseudonymized with a salted alias."""
    return masking.mask_directors(
        create_book(spark, data_dir)["director_network_risk"], EXAMPLE_SALT
    )


def alias_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed aliases and alias collisions at the published width and three other widths."""
    directors_df = create_book(spark, data_dir)["director_network_risk"]
    return masking.count_alias_violations(
        masking.mask_directors(directors_df, EXAMPLE_SALT, max(ALIAS_WIDTHS)),
        ALIAS_WIDTHS,
    )


def director_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company counts per director alias and risk label, sorted by insolvency count descending."""
    return reports.director_summary(mask_directors(spark, data_dir))


def director_insolvency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all director aliases by insolvent company count."""
    return reports.rank_directors_by_insolvency(mask_directors(spark, data_dir))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new export and read back the wide company risk table."""
    return _publish_exports(create_book(spark, data_dir)).read("company_risk")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables from a new export and return the portfolio KPIs."""
    catalog = create_book(spark, data_dir)
    publish.refresh_dashboard(catalog, _publish_exports(catalog))
    return catalog["portfolio_kpis"]


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile four control totals between a new export and its source tables."""
    catalog = create_book(spark, data_dir)
    catalog.pin(*PARSED_TABLES)
    return publish.reconcile(catalog, _publish_exports(catalog))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the new download and the landed responses, and return the watchlist."""
    return refresh.refresh_warehouse(
        create_book(spark, data_dir),
        ExportStore(spark, new_scratch_dir(spark)),
        EXAMPLE_SALT,
    )


def sample_rotation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sample with a new one of the same size and return each company's score before and after."""
    catalog = create_book(spark, data_dir)
    sample_size = get_sample_keys(catalog["sample_targets"]).count()
    return rotation.rotate_sample(
        catalog,
        ExportStore(spark, new_scratch_dir(spark)),
        EXAMPLE_SALT,
        SAMPLE_SEED,
        sample_size,
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how companies would move between risk tiers if the new download replaced the stored register."""
    catalog = create_book(spark, data_dir)
    catalog.pin(*PARSED_TABLES)
    companies_df = register.with_overdue_flags(
        register.clean_companies(ingest.preview_register(catalog)), catalog.as_of
    )
    return portfolio.compute_tier_migration(
        catalog["fact_risk_flag"], score_companies(catalog, companies=companies_df)
    )


def sector_town_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by sector, by town, by both and overall."""
    catalog = create_book(spark, data_dir)
    return portfolio.aggregate_risk_by_sector_town(
        catalog["fact_risk_flag"], catalog["companies"]
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes shared by five or more companies, with the three highest-risk companies at each."""
    catalog = create_book(spark, data_dir)
    return portfolio.find_shared_addresses(
        catalog["fact_risk_flag"], catalog["companies"], catalog.as_of
    )


def filing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings by month, category and current risk tier, with a trailing twelve-month total."""
    catalog = create_book(spark, data_dir)
    return portfolio.aggregate_filing_activity(
        catalog["filings"], catalog["fact_risk_flag"]
    )


def approx_overdue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of time past due for overdue accounts, per sector and overall."""
    catalog = create_book(spark, data_dir)
    return sketches.overdue_quantiles(catalog["companies"], catalog.as_of)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active companies whose name is a fuzzy match for a failed company's name."""
    return names.find_similar_company_names(create_book(spark, data_dir)["companies"])


def phoenix_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active companies that have both a similar name to and an officer in common with a failed company."""
    catalog = create_book(spark, data_dir)
    appointments_df = officers.get_known_appointments(
        catalog["officers"], catalog["appointment_links"]
    )
    return names.find_phoenix_companies(
        names.find_similar_company_names(catalog["companies"]), appointments_df
    )


def _publish_exports(catalog: TableCatalog) -> ExportStore:
    export_store = ExportStore(catalog.spark, new_scratch_dir(catalog.spark))
    publish.export_reports(catalog, export_store, EXAMPLE_SALT)
    return export_store
