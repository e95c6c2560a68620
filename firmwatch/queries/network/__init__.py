"""Queries for officers, the network risk rule and its calibration, and the officer-company graph."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import calibration, flatten, network, officers, sketches
from firmwatch.operators.graph import boards, clusters, spread
from firmwatch.plans import assess, build
from firmwatch.queries.settings import create_book


def officer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent appointments and resignations of human officers per company."""
    return create_book(spark, data_dir)["officer_turnover"]


def turnover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month ends in the last two years at which each company's turnover flag would have triggered."""
    catalog = create_book(spark, data_dir)
    return officers.backtest_turnover_flag(catalog["officers"], catalog.as_of)


def director_network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each officer's linked, insolvent and dissolved company counts and network risk class."""
    return create_book(spark, data_dir)["director_network_risk"]


def network_risk_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the network tables and return the risk level each company inherits from its officers."""
    catalog = create_book(spark, data_dir)
    build.build_network_risk(catalog)
    return catalog["company_network_flag"].drop("worst_officer_id")


def unflagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose network flag misses a risky officer who serves them according to appointment history."""
    catalog = create_book(spark, data_dir)
    catalog.pin("human_posts", "director_network_risk")
    appointments_df = flatten.flatten_history_appointments(
        catalog["officer_appointments"]
    )
    return network.find_unflagged_exposure(
        appointments_df,
        catalog["director_network_risk"],
        catalog["companies"],
        catalog["company_network_flag"],
    )


def volume_adjusted_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each officer's insolvency count with the expected count for their portfolio size."""
    return network.compute_volume_adjusted_risk(
        create_book(spark, data_dir)["director_network_risk"]
    )


def calibration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company counts for each active human officer."""
    return create_book(spark, data_dir)["calibration_profile"]


def calibration_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration population counts, used to detect stale histories."""
    catalog = create_book(spark, data_dir)
    catalog.pin("human_posts", "officer_portfolios")
    return calibration.calibration_sanity(
        catalog["human_posts"],
        catalog["officer_portfolios"],
        catalog["calibration_profile"],
    )


def naive_rule_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of officers flagged when dissolved companies count as failures."""
    return calibration.naive_rule_rate(calibration_profile(spark, data_dir))


def ratio_rule_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the officer flag rate when adverse companies must also make up half of the portfolio."""
    return calibration.ratio_rule_rate(calibration_profile(spark, data_dir))


def insolvent_rule_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the officer flag rate when only insolvencies count, using the naive rule's threshold."""
    return calibration.insolvent_rule_rate(calibration_profile(spark, data_dir))


def final_rule_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the officers in the high and medium risk bands of the final rule."""
    return calibration.final_rule_bands(calibration_profile(spark, data_dir))


def company_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the companies flagged by the naive and final rules on the same population."""
    catalog = create_book(spark, data_dir)
    catalog.pin("human_posts", "officer_portfolios")
    return calibration.company_rule_comparison(
        catalog["human_posts"], catalog["calibration_profile"]
    )


def network_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row comparing all versions of the network rule at officer and company level."""
    return assess.recalibrate_network(create_book(spark, data_dir)).comparison


def top_linked_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five active officers by linked company count."""
    return calibration.top_linked_directors(calibration_profile(spark, data_dir))


def top_inflated_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five active officers whose failure count is most inflated by including dissolutions."""
    return calibration.top_inflated_directors(calibration_profile(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the officers and companies that each of 160 candidate network rules would flag."""
    catalog = create_book(spark, data_dir)
    catalog.pin("human_posts", "officer_portfolios")
    return calibration.threshold_sweep(
        catalog["human_posts"], catalog["calibration_profile"]
    )


def co_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find officer pairs who served together on at least two boards, with their shared insolvency count."""
    return boards.find_co_director_pairs(
        create_book(spark, data_dir)["appointment_links"]
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies linked by shared human officers."""
    catalog = create_book(spark, data_dir)
    return clusters.find_network_components(
        catalog["officers"], catalog["appointment_links"]
    )


def officer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster officer IDs that belong to the same person and count that person's insolvent companies."""
    catalog = create_book(spark, data_dir)
    return clusters.cluster_officer_identities(
        catalog["officers"], catalog["appointment_links"]
    )


def insolvency_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared-officer hops from each company to the nearest insolvent company."""
    return spread.compute_insolvency_distance(
        create_book(spark, data_dir)["link_statuses"]
    )


def insolvency_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate insolvency exposure through the graph and return it for each officer and company."""
    return spread.propagate_insolvency_exposure(
        create_book(spark, data_dir)["link_statuses"]
    )


def approx_sector_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct officers per sector and the distinct companies in their appointment histories."""
    catalog = create_book(spark, data_dir)
    return sketches.estimate_sector_reach(
        catalog["companies"], catalog["officers"], catalog["appointment_links"]
    )


def approx_frequent_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find officers who hold at least 0.1% of all appointments."""
    return sketches.find_frequent_officers(create_book(spark, data_dir)["officers"])
